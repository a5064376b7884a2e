"""Keyed merge: one surviving row per natural key, later arrivals winning.

The winner of a key is the maximum of a struct whose leading fields are the
ranking columns, so the choice is one aggregation that Spark combines map-side;
a key repeated many times never gathers its rows in one task.  Struct ordering
puts NULL below every value, which makes NULLs lowest.  The result does not
depend on how rows are split into batches, so merging a batch twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], rank_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest (rank_cols..., other columns)."""
    others = [c for c in df.columns if c not in key and c not in rank_cols]
    winner = F.max(F.struct(*[F.col(c) for c in rank_cols + others])).alias("_w")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in rank_cols + others]) \
        .select(*df.columns)


def merge_by_key(existing: DataFrame | None, incoming: DataFrame, key: list[str], rank_cols: list[str]) -> DataFrame:
    """Insert new keys and replace existing ones by the ranking of `latest_per_key`."""
    rows = incoming if existing is None else existing.unionByName(incoming)
    return latest_per_key(rows, key, rank_cols)
