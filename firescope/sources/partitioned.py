"""Date-partitioned tables: replace only the dates a run holds, and merge
arriving rows into a table keyed by a natural key.

Both rely on dynamic partition overwrite: a write replaces exactly the
partitions present in its rows and leaves every other partition's files as
they are, so a backfill or a late delivery rewrites only its own dates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firescope.session import checkpoint_root


def write_date_partitions(df: DataFrame, path: str, date_col: str = "acq_date") -> None:
    """Write rows under one folder per date, replacing only the dates present.

    Every writing task sorts its rows by date, so the rows are first brought
    together by date in pieces of even size, which also makes fewer files.
    """
    (df.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))


def rows_per_partition(spark: SparkSession, path: str, date_col: str = "acq_date") -> DataFrame:
    """Rows stored per date partition, read back from the folder."""
    return spark.read.parquet(path).groupBy(date_col).agg(F.count(F.lit(1)).alias("row_count"))


def merge_date_partitions(spark: SparkSession, path: str, incoming: DataFrame, merge, date_col: str = "acq_date",
                          table_exists: bool = True) -> None:
    """Merge `incoming` into a date-partitioned table with `merge(existing, incoming)`.

    Only the dates present in `incoming` are listed, read and rewritten.  The merged
    rows are checkpointed into the session's shared checkpoint folder before
    the overwrite, which cuts their lineage to the partitions being replaced.
    """
    checkpoint_root(spark)
    if table_exists:
        existing = read_touched_partitions(spark, path, date_col, incoming, incoming.schema)
        merged = merge(existing.select(*incoming.columns), incoming)
    else:
        merged = merge(None, incoming)
    write_date_partitions(merged.checkpoint(eager=True), path, date_col)


def written_partition_paths(root: str, column: str, written: DataFrame) -> list[str]:
    """Folders `root/column=value` of the partitions `written` just wrote.

    Reading only these folders lists just the partitions a batch touched,
    instead of every partition of the table.  The values are the few dates
    of one batch, so they are brought to the driver to build the paths.
    """
    return [f"{root.rstrip('/')}/{column}={row[0]}" for row in written.select(column).distinct().collect()]


def read_touched_partitions(spark: SparkSession, root: str, column: str, touched: DataFrame,
                            schema: T.StructType) -> DataFrame:
    """Rows of the `column=value` folders under `root` for the values in `touched`.

    Only those folders are listed (one brace glob), not the whole table; values
    without a folder contribute nothing, and when none exists the result is
    empty.  The values are the few dates of one batch, brought to the driver
    to build the glob.
    """
    values = [str(r[0]) for r in touched.select(column).distinct().collect() if r[0] is not None]
    empty = spark.createDataFrame([], schema)
    if not values:
        return empty
    pattern = f"{root.rstrip('/')}/{column}={{{','.join(values)}}}"
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # taking any other failure for an empty table would lose its rows in the merge
        return empty
