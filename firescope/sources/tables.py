"""Readers of the delivered tables and writers of the layer tables (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firescope.schema import DETECTION_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread input that arrives in fewer partitions than the session runs at once.

    A big file written as one row group cannot be split by the reader, so every
    write before the first shuffle would run as a single task.  Only then is
    the input repartitioned round robin to the default parallelism; input that
    already arrives in enough partitions, as multi-file data does, is returned
    untouched and pays no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A delivered table stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered detections, columns bound by name."""
    return read_table(spark, tables_dir, "detections").select(*DETECTION_COLUMNS)


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def read_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_text")


def replace_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing whatever the folder held before, also partitions that the new rows lack."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
