"""Collapsing repeated deliveries of the same detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.schema import READING_COLUMNS


def first_delivery(df: DataFrame, reading_cols: list[str] = READING_COLUMNS) -> DataFrame:
    """One row per distinct reading (NULL equal to NULL), keeping the delivery
    with the earliest received_at, ties to the smallest source_file.

    A plain aggregation: the earliest (received_at, source_file) pair is a
    struct minimum, which Spark combines map-side before the shuffle.  Spark
    sorts rows for it, and the hash as first key settles nearly all comparisons.
    """
    first = F.min(F.struct("received_at", "source_file")).alias("_first")
    return (
        df.groupBy(F.xxhash64(*reading_cols), *reading_cols).agg(first)
        .select(*reading_cols, F.col("_first.source_file").alias("source_file"),
                F.col("_first.received_at").alias("received_at"))
    )
