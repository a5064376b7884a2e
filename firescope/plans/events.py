"""Fire events: connected chains of nearby detections on the same or adjacent days.

Two detections are linked when their latitudes and their longitudes each differ
by at most `reach` degrees and their dates by at most `days` days.  Events are
the connected groups.  No pair of detections is ever enumerated:

* rows collapse to points (latitude, longitude, date) with their counts,
  stored once because two steps read them;
* points fall in square grid cells whose side is the reach (plus a hair, so
  points exactly `reach` apart still count as linked); all points of one cell
  and date are within reach of each other, so a (cell, date) is one node;
* nodes fall in blocks of `BLOCK` x `BLOCK` cells and as many days.  A block
  also gets the nodes just beyond its upper edges, so two neighbouring nodes
  always meet in some block.  Each block finds its own groups;
* a node that lies in several blocks joins their groups.  Only these nodes, a
  small share of all, go to `connected_components`.

A hot pixel counts as one point per date and a dense cluster as one node per
cell and date; a block holds a bounded piece of ground and time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firescope.functions.columns import exact, round_half_up
from firescope.operators.components import connected_components
from firescope.session import stored

EPSILON = 1e-9
BLOCK = 32
#: A node is one number: its day, then the row and the column of its cell, each counted from a middle value.
ROW_BITS, COLUMN_BITS = 20, 21
ROW, DAY = 1 << COLUMN_BITS, 1 << (ROW_BITS + COLUMN_BITS)
ROW_MIDDLE, COLUMN_MIDDLE = 1 << (ROW_BITS - 1), 1 << (COLUMN_BITS - 1)


def points(rows: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude, date) with row count, power sum and footprint."""
    return rows.groupBy("latitude", "longitude", "acq_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact("frp")).alias("frp_sum"),
        F.avg(F.col("scan") * F.col("track")).alias("footprint"))


def _day(node: Column) -> Column:
    return F.shiftright(node, ROW_BITS + COLUMN_BITS)


def _row(node: Column) -> Column:
    return F.shiftright(node, COLUMN_BITS).bitwiseAND(F.lit(2 * ROW_MIDDLE - 1)) - ROW_MIDDLE


def _column(node: Column) -> Column:
    return node.bitwiseAND(F.lit(2 * COLUMN_MIDDLE - 1)) - COLUMN_MIDDLE


def _with_node(pts: DataFrame, cell: float) -> DataFrame:
    if 180 / cell >= COLUMN_MIDDLE:
        raise ValueError("the reach is too small for the numbers of its cells")
    row, column = (F.floor(F.col(c) / F.lit(cell)) for c in ("latitude", "longitude"))
    return pts.withColumn("node", F.unix_date("acq_date").cast("long") * DAY + (row + ROW_MIDDLE) * ROW + column + COLUMN_MIDDLE)


def _lowest(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups `low` (each item's smallest member) after items `a` and `b` are linked."""
    while True:
        one, other = low[a], low[b]
        apart = one != other
        if not apart.any():
            return low
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(low, np.maximum(one, other), np.minimum(one, other))
        while (low[low] != low).any():
            low = low[low]


def _members(pairs: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of the node of every pair: (number of the pair, place of the point)."""
    n = size[pairs]
    pair = np.repeat(np.arange(len(pairs)), n)
    return pair, np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + first[pairs][pair]


def _within_reach(x: np.ndarray, y: np.ndarray, first: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, r: float) -> np.ndarray:
    """Whether some point of node `a` has a point of node `b` with smaller x + r and y + r, for each pair.

    The points of a pair are sorted by x, and the least y of `b` so far is read at each point of `a`.
    """
    of_a, at_a = _members(a, first, size)
    of_b, at_b = _members(b, first, size)
    heights = np.append(np.unique(y[at_b]), np.inf)
    pair = np.r_[of_b, of_a]
    asks = np.repeat([False, True], [len(of_b), len(of_a)])
    height = np.r_[np.searchsorted(heights, y[at_b]), np.full(len(of_a), len(heights) - 1)]
    order = np.lexsort((asks, np.r_[x[at_b], x[at_a] + r], pair))
    shift = pair[order] * len(heights)  # later pairs start below all earlier ones
    least = heights[np.minimum.accumulate(height[order] - shift) + shift]
    found = asks[order] & (least <= np.r_[np.full(len(of_b), -np.inf), y[at_a] + r][order])
    return np.bincount(pair[order][found], minlength=len(a)) > 0


def _block_groups(reach: float, days: int):
    """Groups of the nodes of one block from its points: (node, the smallest node of its group)."""
    r = reach + EPSILON

    def groups(block: pa.Table) -> pa.Table:
        node = block["node"].to_numpy()
        order = np.argsort(node)
        lat, lon = block["latitude"].to_numpy()[order], block["longitude"].to_numpy()[order]
        nodes, first, size = np.unique(node[order], return_index=True, return_counts=True)
        south, north, west, east = (f.reduceat(v, first) for v in (lat, lon) for f in (np.minimum, np.maximum))

        def neighbours(step: int) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(nodes, nodes + step), len(nodes) - 1)
            a = np.flatnonzero(nodes[at] == nodes + step)
            return a, at[a]

        links = [neighbours(d * DAY) for d in range(1, days + 1)]
        for d in range(-days, days + 1):
            for step, low, high in ((ROW, south, north), (1, west, east)):
                a, b = neighbours(d * DAY + step)
                near = low[b] - high[a] <= r
                links.append((a[near], b[near]))
        low = _lowest(np.arange(len(nodes)), *(np.concatenate(side) for side in zip(*links, strict=True)))
        for d in range(-days, days + 1):  # cells that touch at a corner, unless they are linked by now
            for step, x, least, most in ((ROW + 1, lon, west, east), (ROW - 1, -lon, -east, -west)):
                a, b = neighbours(d * DAY + step)
                open_ = (low[a] != low[b]) & (south[b] <= north[a] + r) & (least[b] <= most[a] + r)
                a, b = a[open_], b[open_]
                if len(a):
                    near = _within_reach(x, lat, first, size, a, b, r)
                    low = _lowest(low, a[near], b[near])
        return pa.table({"node": nodes, "low": nodes[low]})

    return groups


def _node_groups(pts: DataFrame, reach: float, days: int) -> DataFrame:
    """Every node of `pts` with the smallest node of its event: (node, label)."""
    span = max(BLOCK, days)
    node = F.col("node")

    def blocks(c: Column, size: int, edge: int) -> Column:
        return F.array_distinct(F.array(F.floor(c / size), F.floor((c - edge) / size)))

    placed = pts.select("latitude", "longitude", "node", F.explode(blocks(_day(node), span, days)).alias("block_day")) \
        .select("*", F.explode(blocks(_row(node), BLOCK, 1)).alias("block_row")) \
        .select("*", F.explode(blocks(_column(node), BLOCK, 1)).alias("block_column"))
    groups = stored(placed.groupBy("block_day", "block_row", "block_column").applyInArrow(_block_groups(reach, days), "node long, low long"))
    in_several = (F.pmod(_day(node), F.lit(span)) < days) | (F.pmod(_row(node), F.lit(BLOCK)) == 0) | (F.pmod(_column(node), F.lit(BLOCK)) == 0)
    shared = groups.filter(in_several).select(node.alias("src"), F.col("low").alias("dst"))
    joined = connected_components(shared.select(F.col("dst").alias("low")), shared, "low")
    return groups.join(joined, "low", "left").groupBy("node").agg(F.min(F.coalesce("label", "low")).alias("label"))


def event_labels(rows: DataFrame, reach: float = 0.02, days: int = 1) -> DataFrame:
    """Points of `rows` with the event label of their component, its smallest node."""
    pts = stored(_with_node(points(rows), reach + EPSILON))
    return pts.join(_node_groups(pts, reach, days), "node")


def event_summary(labelled: DataFrame) -> DataFrame:
    """One row per event: dates, rows, distinct pixels, power and bounds."""
    per_pixel = labelled.groupBy("label", "latitude", "longitude").agg(
        F.sum("n").alias("n"), F.sum("frp_sum").alias("frp_sum"),
        F.min("acq_date").alias("first"), F.max("acq_date").alias("last"))
    return per_pixel.groupBy("label").agg(
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.sum("n").cast("long").alias("detections"), F.count(F.lit(1)).cast("long").alias("pixels"),
        round_half_up(F.sum("frp_sum"), 2).alias("total_frp"),
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"),
    ).drop("label")


def event_daily_growth(labelled: DataFrame) -> DataFrame:
    """Per event and date: detections, new and cumulative pixels, new footprint
    area, daily and cumulative power.

    The event id is the smallest (date, cell) node of the event, encoded as a
    number: days since 1970 times 10^10 plus the cell indexes.  A pixel counts
    as new on the first date the event shows it; its footprint (mean scan x
    track of that date) adds to the area then.
    """
    first_seen = labelled.groupBy("label", "latitude", "longitude").agg(
        F.min(F.struct("acq_date", "footprint")).alias("_f"))
    new_px = first_seen.groupBy("label", F.col("_f.acq_date").alias("acq_date")).agg(
        F.count(F.lit(1)).alias("new_pixels"), F.sum("_f.footprint").alias("new_area"))
    daily = labelled.groupBy("label", "acq_date").agg(
        F.sum("n").alias("detections"), F.sum("frp_sum").alias("daily_frp"))
    w = Window.partitionBy("label").orderBy("acq_date").rowsBetween(Window.unboundedPreceding, 0)
    j = daily.join(new_px, ["label", "acq_date"], "left").fillna({"new_pixels": 0, "new_area": 0.0})
    label = F.col("label")
    event_id = (_day(label) * F.lit(10_000_000_000)
                + (_row(label) + F.lit(50_000)) * F.lit(100_000) + (_column(label) + F.lit(50_000)))
    return j.select(
        event_id.alias("event_id"), "acq_date",
        F.col("detections").cast("long"),
        F.col("new_pixels").cast("long"),
        F.sum("new_pixels").over(w).cast("long").alias("cumulative_pixels"),
        round_half_up(F.sum("new_area").over(w), 2).alias("cumulative_area_km2"),
        round_half_up("daily_frp", 2).alias("daily_frp"),
        round_half_up(F.sum("daily_frp").over(w), 2).alias("cumulative_frp"),
    )
