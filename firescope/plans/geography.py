"""Spatial reports: zone assignment of points, zone overlaps, the national box,
a weekly density grid, pixels that burn persistently, platform agreement per
pixel and the share of detections within a station's drone reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.columns import exact, present, round_half_up, week_start
from firescope.functions.geo import haversine_km, in_box, in_box_flag
from firescope.functions.rules import platform
from firescope.operators.zones import with_province, zone_cells
from firescope.plans import reports


def zone_lookup_points(detections: DataFrame, zones: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct present point with its winning zone_id and province label."""
    points = detections.filter(present("latitude") & present("longitude")).select("latitude", "longitude").distinct()
    return with_province(points, zones, cfg, zone_id="zone_id").select("latitude", "longitude", "zone_id", "province")


def region_mapping(tagged: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """(province, region) pairs in use, with country and detection count."""
    return tagged.groupBy("province", "region").agg(F.count(F.lit(1)).alias("detections")).select(
        "province", "region", F.lit(cfg.country).alias("country"), "detections")


def zone_overlaps(zones: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of zone boxes that touch or overlap, the winner first, with the shared box.

    Candidate pairs come from zones sharing a grid cell (an equi-join on the
    cell), so boxes far apart are never compared.
    """
    cells = zone_cells(zones, cfg.zone_cell_degrees).select("cell_lat", "cell_lon", F.explode("boxes").alias("b"))
    a = cells.select("cell_lat", "cell_lon", F.col("b").alias("a"))
    b = cells.select("cell_lat", "cell_lon", F.col("b").alias("o"))
    pairs = a.join(b, ["cell_lat", "cell_lon"]).filter(F.col("a.priority") < F.col("o.priority"))
    box = pairs.select(
        F.col("a.zone_id").alias("first_zone_id"), F.col("o.zone_id").alias("second_zone_id"),
        F.greatest("a.south", "o.south").alias("south"), F.least("a.north", "o.north").alias("north"),
        F.greatest("a.west", "o.west").alias("west"), F.least("a.east", "o.east").alias("east"),
        (F.col("a.zone") == F.col("o.zone")).alias("same_name"),
    ).distinct()
    return box.filter((F.col("south") <= F.col("north")) & (F.col("west") <= F.col("east")))


def geofence_split(valid_rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid rows inside and outside the national box per date and stored satellite."""
    inside = in_box_flag(cfg.national_box)
    return valid_rows.groupBy("acq_date", "satellite").agg(
        F.count_if(inside).alias("inside_rows"), F.count_if(~inside).alias("outside_rows"))


def grid_heatmap(valid_rows: DataFrame, cell: float = 0.25, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly detections, summed and peak power per grid cell inside the national box."""
    rows = valid_rows.filter(in_box(cfg.national_box))
    return rows.groupBy(
        week_start("acq_date").alias("week_start"),
        (F.lit(cell) * F.floor(F.col("latitude") / F.lit(cell))).alias("cell_south"),
        (F.lit(cell) * F.floor(F.col("longitude") / F.lit(cell))).alias("cell_west"),
    ).agg(
        F.count(F.lit(1)).alias("detections"),
        round_half_up(F.sum(exact("frp")), 2).alias("total_frp"),
        F.max("frp").alias("max_frp"),
    )


def persistent_hotspots(valid_rows: DataFrame, min_days: int = 5) -> DataFrame:
    """Exact pixels seen on at least `min_days` distinct dates."""
    per_day = valid_rows.groupBy("latitude", "longitude", "acq_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact("frp")).alias("s"))
    return (
        per_day.groupBy("latitude", "longitude").agg(
            F.count(F.lit(1)).alias("days"), F.sum("n").alias("detections"),
            F.sum("s").alias("s"), F.min("acq_date").alias("first_date"), F.max("acq_date").alias("last_date"))
        .filter(F.col("days") >= min_days)
        .select("latitude", "longitude", F.col("days").cast("long"), F.col("detections").cast("long"),
                round_half_up("s", 2).alias("total_frp"), "first_date", "last_date")
    )


def pair_agreement(valid_rows: DataFrame) -> DataFrame:
    """Per day, pixels seen by both platforms, by Terra only and by Aqua only."""
    p = platform("satellite")
    per_pixel = valid_rows.filter(p != "Other").groupBy("acq_date", "latitude", "longitude").agg(
        F.max((p == "Terra").cast("int")).alias("t"), F.max((p == "Aqua").cast("int")).alias("a"))
    return per_pixel.groupBy("acq_date").agg(
        F.count_if((F.col("t") == 1) & (F.col("a") == 1)).alias("both"),
        F.count_if((F.col("t") == 1) & (F.col("a") == 0)).alias("terra_only"),
        F.count_if((F.col("t") == 0) & (F.col("a") == 1)).alias("aqua_only"),
    )


def response_reach(tagged: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each province's detections within drone reach of its station.

    The station table has one row per province label, bounded by the zone
    count plus the fallback labels, so it is broadcast to the row-level join.
    """
    stations = reports.weighted_centroids(tagged).select(
        "province", F.col("centroid_latitude").alias("s_lat"), F.col("centroid_longitude").alias("s_lon"))
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon"))
    radius = float(cfg.drone.coverage_radius_km)
    return (
        tagged.join(F.broadcast(stations), "province")
        .groupBy("province").agg(
            F.count(F.lit(1)).alias("detections"),
            F.count_if(F.coalesce(d <= F.lit(radius), F.lit(False))).alias("within_reach"))
        .select("province", "detections", "within_reach",
                round_half_up(F.col("within_reach") / F.col("detections"), 4).alias("share"))
    )


def coverage_gaps(tagged_with_zone: DataFrame) -> DataFrame:
    """Valid detections no zone box holds, per fallback label and date, with their extent.

    These rows get a latitude-band label instead of a zone; their bounds show
    where new zone boxes would be needed.  The gap test sits inside the
    aggregates rather than in a filter, so the zone match is evaluated once
    per row (a filter on it would be pushed below the match and repeat it).
    """
    gap = F.col("zone_id").isNull()

    def on_gap(c: str) -> F.Column:
        return F.when(gap, F.col(c))

    return (
        tagged_with_zone.groupBy(F.col("province").alias("fallback_label"), "acq_date").agg(
            F.count_if(gap).alias("detections"),
            round_half_up(F.sum(exact(on_gap("frp"))), 2).alias("total_frp"),
            F.min(on_gap("latitude")).alias("south"), F.max(on_gap("latitude")).alias("north"),
            F.min(on_gap("longitude")).alias("west"), F.max(on_gap("longitude")).alias("east"),
        )
        .filter(F.col("detections") > 0)
    )


def response_times(tagged: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flight time from each province's station to its detections at drone speed.

    Per province: detections, mean and longest flight in minutes (2 decimals),
    and the share of detections reached within the ideal response time
    (4 decimals).  The station table is bounded by the province labels and
    broadcast, as in `response_reach`.
    """
    stations = reports.weighted_centroids(tagged).select(
        "province", F.col("centroid_latitude").alias("s_lat"), F.col("centroid_longitude").alias("s_lon"))
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon"))
    minutes = km / F.lit(float(cfg.drone.speed_kmh)) * F.lit(60.0)
    ideal = F.lit(float(cfg.drone.ideal_response_time_min))
    return (
        tagged.join(F.broadcast(stations), "province")
        .withColumn("_min", minutes)
        .groupBy("province").agg(
            F.count(F.lit(1)).alias("detections"),
            F.avg("_min").alias("_avg"), F.max("_min").alias("_max"),
            F.count_if(F.col("_min") <= ideal).alias("_ok"))
        .select("province", "detections",
                round_half_up("_avg", 2).alias("avg_flight_min"), round_half_up("_max", 2).alias("max_flight_min"),
                round_half_up(F.col("_ok") / F.col("detections"), 4).alias("within_ideal_share"))
    )
