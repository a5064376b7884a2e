"""Several drone bases per region, so that every detection lies within drone
reach of one base and no base could be left out.

1. Spots: detections are counted on a grid of about one kilometre.  All further
   steps work on these spots, whose number depends on the ground that burns
   and not on the number of detections.
2. Seeding: every occupied cell of about `cell_km` gives one base at the mean
   position of its detections.
3. Clustering: each spot joins the nearest base of its own and the neighbouring
   cells, and each base moves to the mean position of its detections, until the
   distances no longer shrink.
4. Coverage: while spots are out of reach, the one with the most detections in
   each cell becomes a base.
5. Thinning: a base goes if every spot in its reach also has another one.  Of
   bases that share spots only one goes at a time, so none loses its last base.

Spots count as in reach if all of their ground is, so the detections are too.
Rows near the 180th meridian get bases on their own side of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, KM_PER_DEGREE_LATITUDE, FireConfig
from firescope.functions.geo import haversine_km
from firescope.session import reused

SPOT_KM = 1.0
LEAST_GAIN = 0.01


def _row(lat: Column, km: float) -> Column:
    return F.floor(lat / F.lit(km / KM_PER_DEGREE_LATITUDE))


def _row_centre(row: Column, km: float) -> Column:
    return (row + F.lit(0.5)) * F.lit(km / KM_PER_DEGREE_LATITUDE)


def _col_width(row: Column, km: float) -> Column:
    """Degrees of longitude that a cell of this row spans; near the poles cells get narrower instead."""
    return F.lit(km / KM_PER_DEGREE_LATITUDE) / F.greatest(F.cos(F.radians(_row_centre(row, km))), F.lit(0.01))


def _col(lon: Column, row: Column, km: float) -> Column:
    return F.floor(lon / _col_width(row, km))


def _mean_position(lat: str, lon: str) -> list[Column]:
    return [(F.sum(F.col(c) * F.col("w")) / F.sum("w")).alias(name) for c, name in ((lat, "b_lat"), (lon, "b_lon"))]


def places(tagged: DataFrame) -> DataFrame:
    """Distinct places per region with their detection counts and the spot that holds them."""
    row = _row(F.col("latitude"), SPOT_KM)
    return tagged.groupBy("region", "latitude", "longitude").agg(F.count(F.lit(1)).alias("w")).withColumns(
        {"s_row": row, "s_col": _col(F.col("longitude"), row, SPOT_KM)})


def _spots(all_places: DataFrame, cell_km: float) -> DataFrame:
    """Detections per spot, with its centre and the cell that holds the centre."""
    counted = all_places.groupBy("region", "s_row", "s_col").agg(F.sum("w").alias("w"))
    centred = counted.withColumns({"lat": _row_centre(F.col("s_row"), SPOT_KM),
                                   "lon": (F.col("s_col") + 0.5) * _col_width(F.col("s_row"), SPOT_KM)})
    row = _row(F.col("lat"), cell_km)
    return centred.withColumns({"k_row": row, "k_col": _col(F.col("lon"), row, cell_km)})


def _near(spots: DataFrame, bases: DataFrame, cell_km: float) -> DataFrame:
    """Each spot with every base in its own and the neighbouring cells; without one, a row without a base.

    The bases are copied to the cells around them, as there are far fewer of them than spots.
    """
    row = _row(F.col("b_lat"), cell_km)
    around = F.array(*[F.struct((row + r).alias("k_row"), (_col(F.col("b_lon"), row + r, cell_km) + c).alias("k_col"))
                       for r in (-1, 0, 1) for c in (-1, 0, 1)])
    reachable = bases.select("region", "base_id", "b_lat", "b_lon", F.inline(around))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon"))
    return spots.join(reachable, ["region", "k_row", "k_col"], "left").withColumn("dist", distance)


def _nearest(spots: DataFrame, bases: DataFrame, cell_km: float) -> DataFrame:
    """Each spot with its nearest base, ties to the smaller id."""
    best = F.min(F.when(F.col("base_id").isNotNull(), F.struct("dist", "base_id"))).alias("best")
    return _near(spots, bases, cell_km).groupBy(*spots.columns).agg(best).select(*spots.columns, "best.dist", "best.base_id")


def _clustered(spots: DataFrame, bases: DataFrame, cell_km: float) -> DataFrame:
    """Bases moved to the middle of the spots nearest to them, until this gains less than a hundredth."""
    before = math.inf
    while True:
        spread = F.sum(F.col("w") * F.col("dist") * F.col("dist")).alias("spread")
        moved = reused(_nearest(spots, bases, cell_km).filter("base_id is not null").groupBy("region", "base_id").agg(
            *_mean_position("lat", "lon"), spread))
        now = moved.agg(F.sum("spread")).first()[0] or 0.0
        if now >= before * (1 - LEAST_GAIN):
            return bases
        before, bases = now, moved.drop("spread")


def _covering(spots: DataFrame, bases: DataFrame, cell_km: float, reach: float) -> DataFrame:
    """The bases and as many new ones as it takes to have a base within reach of every spot."""
    added = 0
    while True:
        far = _nearest(spots, bases, cell_km).filter(F.col("dist").isNull() | (F.col("dist") > reach))
        heaviest = F.max_by(F.struct("lat", "lon"), F.struct("w", "s_row", "s_col")).alias("spot")
        new = reused(far.groupBy("region", "k_row", "k_col").agg(heaviest))
        if new.isEmpty():
            return bases
        added += 1
        bases = reused(bases.union(new.select("region", _base_id(added), F.col("spot.lat"), F.col("spot.lon"))))


def _base_id(added: int) -> Column:
    return F.format_string("%s:%d:%d:%d", "region", "k_row", "k_col", F.lit(added)).alias("base_id")


def _thinned(spots: DataFrame, bases: DataFrame, cell_km: float, reach: float) -> DataFrame:
    """The bases without those that no spot needs, least used ones first.

    Spots with the same bases in reach form one area, so the rounds work on
    areas, which are few.
    """
    in_reach = _near(spots, bases, cell_km).filter(F.col("dist") <= reach)
    areas = in_reach.groupBy("region", "s_row", "s_col").agg(F.first("w").alias("w"), F.sort_array(F.collect_list("base_id")).alias("area"))
    areas = areas.groupBy("area").agg(F.sum("w").alias("w"))
    links = areas.select("area", "w", F.explode("area").alias("base_id"))
    use = links.groupBy("base_id").agg(F.sum("w").alias("use"))
    links = reused(links.drop("w").join(use, "base_id"))
    while True:
        shared = links.join(links.groupBy("area").agg(F.count(F.lit(1)).alias("n")), "area")
        spare = reused(shared.groupBy("base_id", "use").agg(F.min("n").alias("n"), F.collect_list("area").alias("areas"))
                       .filter("n > 1").select("base_id", "use", F.explode("areas").alias("area")))
        if spare.isEmpty():
            return bases.join(links.select("base_id").distinct(), "base_id", "left_semi")
        first = spare.groupBy("area").agg(F.min(F.struct("use", "base_id")).alias("first"))
        gone = (spare.join(first, "area").groupBy("base_id").agg(F.bool_and(F.col("first.base_id") == F.col("base_id")).alias("goes"))
                .filter("goes"))
        links = reused(links.join(gone, "base_id", "left_anti"))


def place_bases(tagged: DataFrame, cfg: FireConfig = DEFAULT_CONFIG, cell_km: float = 33.0) -> DataFrame:
    """Bases per region with their location, detections served and farthest reach.

    `cell_km` must be at least the drone's reach, so that neighbouring cells hold every base in reach.
    """
    radius = float(cfg.drone.coverage_radius_km)
    reach = radius - SPOT_KM * 0.72  # half a spot's diagonal and a little for the curvature
    if cell_km * 0.95 < radius:
        raise ValueError("cells must be larger than the drone's reach")
    all_places = reused(places(tagged))
    spots = reused(_spots(all_places, cell_km))
    seeds = spots.groupBy("region", "k_row", "k_col").agg(*_mean_position("lat", "lon")).select("region", _base_id(0), "b_lat", "b_lon")
    bases = _covering(spots, _clustered(spots, reused(seeds), cell_km), cell_km, reach)
    bases = reused(_thinned(spots, bases, cell_km, reach))
    served = _nearest(spots, bases, cell_km).select("region", "s_row", "s_col", "base_id").join(bases.drop("region"), "base_id")
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("b_lat"), F.col("b_lon"))
    return all_places.join(served, ["region", "s_row", "s_col"]).groupBy("region", "base_id", "b_lat", "b_lon").agg(
        F.sum("w").cast("long").alias("detections"), F.max(distance).alias("farthest")).select(
        "region", "base_id", F.round("b_lat", 6).alias("base_latitude"), F.round("b_lon", 6).alias("base_longitude"),
        "detections", F.round("farthest", 3).alias("max_distance_km"))
