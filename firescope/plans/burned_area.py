"""Ground covered by at least one detection's pixel, per province.

A pixel is a rectangle around its point.  The map is cut into small tiles and
every rectangle into the parts that lie in them, with edges on a grid of two
metres.  Equal parts count once from there on, and blocks of neighbouring
tiles are measured together.  A tile with a single part is as large as that
part; in the others, the edges span a small raster on which the covered fields
add up.  Where many pixels overlap, whole fields are settled by one part each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.functions.columns import round_half_up

KM_PER_DEGREE = 111.32
TILE = 0.05  # degrees
STEPS = 2800  # of a tile: two metres each
BLOCK = 8  # tiles along each side of what one call gets
FIELD = 175  # steps along each side of a field of a tile
DENSE = 500  # parts from which a tile is looked at by fields
PART = ["south", "north", "west", "east"]


def _side(c: str) -> Column:
    """Length of a pixel's side in km; 1 where it is missing or not positive."""
    return F.when((F.col(c) > 0) & ~F.isnan(c), F.col(c)).otherwise(1.0)


def _parts(tagged: DataFrame) -> DataFrame:
    """Distinct parts of pixels: province, tile row and column, and edges in steps from the tile's corner."""
    height = _side("track") / KM_PER_DEGREE
    width = _side("scan") / (KM_PER_DEGREE * F.cos(F.radians("latitude")))
    edge = {"south": F.col("latitude") - height / 2, "north": F.col("latitude") + height / 2,
            "west": F.col("longitude") - width / 2, "east": F.col("longitude") + width / 2}
    pixels = tagged.select("province", *[F.round(e / TILE * STEPS).cast("long").alias(c) for c, e in edge.items()])

    def tiles(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / STEPS), F.floor((F.col(high) - 1) / STEPS)))

    cut = pixels.filter("south < north and west < east").withColumn("row", tiles("south", "north")).withColumn("column", tiles("west", "east"))
    inside = {c: F.greatest(F.least(F.col(c) - F.col(t) * STEPS, F.lit(STEPS)), F.lit(0)).cast("int") for c, t in
              (("south", "row"), ("north", "row"), ("west", "column"), ("east", "column"))}
    return cut.select("province", "row", "column", *[e.alias(c) for c, e in inside.items()]).distinct()


def _row_km2(row: np.ndarray | int, steps: np.ndarray) -> np.ndarray:
    """Area of a field one step wide from the tile's south edge up to each of `steps`."""
    latitude = np.radians((row + steps / STEPS) * TILE)
    return KM_PER_DEGREE**2 * TILE / STEPS * np.degrees(np.sin(latitude))


def _under(low: np.ndarray, high: np.ndarray, left: np.ndarray, right: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """Whether some rectangle covers each field of a raster; rectangles end before `high` and `right`."""
    depth = np.zeros((rows + 1, columns + 1), np.int32)
    for y, x, sign in ((low, left, 1), (high, right, 1), (low, right, -1), (high, left, -1)):
        np.add.at(depth, (y, x), sign)
    np.cumsum(depth, axis=0, out=depth)
    np.cumsum(depth, axis=1, out=depth)
    return depth[:-1, :-1] > 0


def _raster_km2(row: int, south: np.ndarray, north: np.ndarray, west: np.ndarray, east: np.ndarray) -> float:
    """Area under parts of one tile, by the raster that their edges span."""
    ys, xs = np.unique(np.r_[south, north]), np.unique(np.r_[west, east])
    covered = _under(*(np.searchsorted(*c) for c in ((ys, south), (ys, north), (xs, west), (xs, east))), len(ys) - 1, len(xs) - 1)
    return float(np.diff(_row_km2(row, ys)) @ (covered @ np.diff(xs)))


def _covered_km2(row: int, south: np.ndarray, north: np.ndarray, west: np.ndarray, east: np.ndarray) -> float:
    """Area under the parts of one tile.

    Where there are many, most fields of the tile lie in a single part as a
    whole; only the other fields need a raster, each of its own.
    """
    if len(south) <= DENSE:
        return _raster_km2(row, south, north, west, east)
    low, left = -(-south // FIELD), -(-west // FIELD)
    n = STEPS // FIELD
    whole = _under(low, np.maximum(north // FIELD, low), left, np.maximum(east // FIELD, left), n, n)
    touched = _under(south // FIELD, -(-north // FIELD), west // FIELD, -(-east // FIELD), n, n)
    km2 = float(np.diff(_row_km2(row, np.arange(n + 1) * FIELD)) @ whole.sum(axis=1)) * FIELD
    for y, x in np.argwhere(touched & ~whole) * FIELD:
        inside = (south < y + FIELD) & (north > y) & (west < x + FIELD) & (east > x)
        km2 += _raster_km2(row, *(np.clip(c[inside], at, at + FIELD) for c, at in ((south, y), (north, y), (west, x), (east, x))))
    return km2


def _covered(block: pa.Table) -> pa.Table:
    """Area under the parts of a block of tiles of one province."""
    row, column = block["row"].to_numpy(), block["column"].to_numpy()
    order = np.lexsort((column, row))
    row, column, south, north, west, east = (v[order] for v in (row, column, *(block[c].to_numpy() for c in PART)))
    first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(column) != 0)])
    end = np.r_[first[1:], len(row)]
    alone = first[end - first == 1]
    km2 = float(((_row_km2(row[alone], north[alone]) - _row_km2(row[alone], south[alone])) * (east[alone] - west[alone])).sum())
    for a, b in zip(first, end, strict=True):
        if b - a > 1:
            km2 += _covered_km2(row[a], south[a:b], north[a:b], west[a:b], east[a:b])
    return pa.table({"province": block["province"][:1], "km2": pa.array([km2])})


def burned_area(tagged: DataFrame) -> DataFrame:
    """Per province of `tagged` (valid rows with province): its row count as reported area, and the ground its pixels cover.

    Repeated rows do not change `burned_km2`; edges are exact to a metre.
    """
    blocks = _parts(tagged).groupBy("province", F.floor(F.col("row") / BLOCK).alias("block_row"), F.floor(F.col("column") / BLOCK).alias("block_column"))
    burned = blocks.applyInArrow(_covered, "province string, km2 double").groupBy("province").agg(F.sum("km2").alias("km2"))
    reported = tagged.groupBy("province").agg(F.count("*").alias("area_afectada_km2"))
    return reported.join(burned, "province").select("province", "area_afectada_km2", round_half_up("km2", 4).alias("burned_km2"))
