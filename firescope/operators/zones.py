"""First-match lookup of points in ordered, overlapping, inclusive zone boxes.

Spark has no range join, so the lookup is an equi-join on a grid cell:

1. every zone box is spread over the grid cells it touches, and each cell keeps
   the boxes touching it as one array sorted by priority (one row per cell);
2. every point computes its own cell and joins that table on the cell key;
3. the first box of the cell's priority-sorted array that really holds the
   point wins: an unrolled `coalesce(when(holds(box_i), box_i), ...)` over the
   array's slots when cells hold few boxes (it stays in generated code), else
   `array_min(filter(boxes, holds))` (struct ordering compares priority first).

Monotonicity of floor(x / cell) guarantees that a point inside a box lands in one
of the box's cells, so no candidate is lost and edges stay inclusive.

The cell table grows with the zones, not with the detections.  It is broadcast
only after its row count and estimated size are checked against limits; above
them the join is a shuffle join on the cell key, where adaptive execution
splits hot cells.  The detections
side is never shuffled when the table is broadcast, so a hot pixel costs nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.columns import col

ZONE_FIELDS = ["priority", "zone_id", "zone", "region", "south", "north", "west", "east"]


def _cell(value: Column, cell_degrees: float) -> Column:
    return F.floor(value / F.lit(cell_degrees))


def zone_cells(zones: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """One row per grid cell touched by a zone: cell_lat, cell_lon, boxes (array)."""
    spread = zones.select(
        *ZONE_FIELDS,
        F.explode(F.sequence(_cell(F.col("south"), cell_degrees), _cell(F.col("north"), cell_degrees))).alias("cell_lat"),
    ).select(
        "*",
        F.explode(F.sequence(_cell(F.col("west"), cell_degrees), _cell(F.col("east"), cell_degrees))).alias("cell_lon"),
    )
    return spread.groupBy("cell_lat", "cell_lon").agg(
        F.array_sort(F.collect_list(F.struct(*ZONE_FIELDS))).alias("boxes")
    )


# Bytes per cell row and per candidate box in the broadcast cell table, a
# generous estimate of the JVM row size (key, array header; box fields with
# a name and a region of typical length).
CELL_ROW_BYTES = 48
BOX_ENTRY_BYTES = 160


def _lookup_table(zones: DataFrame, cfg: FireConfig) -> tuple[DataFrame, int]:
    """The cell table, broadcast when its row count and estimated bytes are
    both under their limits (otherwise left for a shuffle join), and the
    largest number of candidate boxes in one cell."""
    cells = zone_cells(zones, cfg.zone_cell_degrees)
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("boxes")).alias("m"),
                      F.max(F.size("boxes")).alias("k")).first()
    n, m, k = int(stats["n"] or 0), int(stats["m"] or 0), int(stats["k"] or 0)
    estimated = n * CELL_ROW_BYTES + m * BOX_ENTRY_BYTES
    if n <= cfg.zone_cells_broadcast_limit and estimated <= cfg.zone_cells_broadcast_bytes:
        return F.broadcast(cells), k
    return cells, k


# Cells with at most this many candidate boxes are matched by an unrolled
# expression that stays inside whole-stage code generation; denser cells use
# an array filter with a lambda, which Spark evaluates without generated code.
UNROLL_LIMIT = 16


def _first_holding_box(boxes: Column, lat: Column, lon: Column, k: int) -> Column:
    """The lowest-priority box of `boxes` (sorted by priority) holding the point."""
    def holds(b: Column) -> Column:
        return (b["south"] <= lat) & (lat <= b["north"]) & (b["west"] <= lon) & (lon <= b["east"])

    if k <= UNROLL_LIMIT:
        slots = [F.try_element_at(boxes, F.lit(i + 1)) for i in range(max(k, 1))]
        return F.coalesce(*[F.when(holds(b), b) for b in slots])
    return F.array_min(F.filter(boxes, holds))


def assign_zones(df: DataFrame, zones: DataFrame, cfg: FireConfig = DEFAULT_CONFIG,
                 lat: str = "latitude", lon: str = "longitude", prefix: str = "_z_") -> DataFrame:
    """Add the winning zone's fields as `<prefix>zone_id`, `<prefix>zone`, `<prefix>region`.

    All three are NULL when no box holds the point or a coordinate is NULL.
    """
    cells, k = _lookup_table(zones, cfg)
    keyed = df.withColumns({
        f"{prefix}cell_lat": _cell(col(lat), cfg.zone_cell_degrees),
        f"{prefix}cell_lon": _cell(col(lon), cfg.zone_cell_degrees),
    })
    joined = keyed.join(
        cells.withColumnsRenamed({"cell_lat": f"{prefix}cell_lat", "cell_lon": f"{prefix}cell_lon",
                                  "boxes": f"{prefix}boxes"}),
        on=[f"{prefix}cell_lat", f"{prefix}cell_lon"],
        how="left",
    )
    hit = _first_holding_box(F.col(f"{prefix}boxes"), col(lat), col(lon), k)
    return (
        joined.withColumn(f"{prefix}hit", hit)
        .withColumns({
            f"{prefix}zone_id": F.col(f"{prefix}hit.zone_id"),
            f"{prefix}zone": F.col(f"{prefix}hit.zone"),
            f"{prefix}region": F.col(f"{prefix}hit.region"),
        })
        .drop(f"{prefix}cell_lat", f"{prefix}cell_lon", f"{prefix}boxes", f"{prefix}hit")
    )


def fallback_label(lat: str | Column, cfg: FireConfig = DEFAULT_CONFIG) -> Column:
    """Label for a point no box holds: south, north or middle band by latitude."""
    fb = cfg.fallback
    la = col(lat)
    return (
        F.when(la <= F.lit(fb.south_max_latitude), F.lit(fb.south_label))
        .when(la > F.lit(fb.north_min_latitude), F.lit(fb.north_label))
        .otherwise(F.lit(fb.middle_label))
    )


def with_province(df: DataFrame, zones: DataFrame, cfg: FireConfig = DEFAULT_CONFIG,
                  lat: str = "latitude", lon: str = "longitude",
                  region: str | None = None, zone_id: str | None = None) -> DataFrame:
    """Add `province` (winning zone name or fallback label, never NULL for a
    present point), optionally `region` (zone region, default region when the
    zone has none or the point fell back) and the winning `zone_id`."""
    p = "_z_"
    tagged = assign_zones(df, zones, cfg, lat, lon, prefix=p)
    matched = F.col(f"{p}zone_id").isNotNull()
    # Zone names are never NULL and the fallback always gives a label, so the
    # province is written as a non-nullable expression: Catalyst then drops
    # `province IS NOT NULL` filters instead of re-evaluating the match.
    cols = {"province": F.coalesce(F.when(matched, F.col(f"{p}zone")), fallback_label(lat, cfg))}
    if region:
        cols[region] = F.when(matched, F.coalesce(F.col(f"{p}region"), F.lit(cfg.fallback.default_region))) \
            .otherwise(F.lit(cfg.fallback.default_region))
    if zone_id:
        cols[zone_id] = F.col(f"{p}zone_id")
    return tagged.withColumns(cols).drop(f"{p}zone_id", f"{p}zone", f"{p}region")
