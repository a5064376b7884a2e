"""Tables that every run replaces as a whole, without a moment in which none is there.

A run writes a new version into a folder of its own and names it current only
when it is complete, so a run that fails leaves readers the previous version.
`SLOTS` folders take turns: the folder of a version is written again `SLOTS`
runs later, which is how long a reader may take.  One run at a time may replace
a table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.sources.tables import replace_parquet

SLOTS = 3
Result = TypeVar("Result")


def version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/slot{version % SLOTS}"


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the version that readers see; None before the first complete run."""
    try:
        named = spark.read.schema("version long").parquet(f"{root.rstrip('/')}/current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # a pointer that can't be read is no missing table
        return None
    return named.agg(F.max("version")).first()[0]


def current_folder(spark: SparkSession, root: str) -> str:
    """Folder of the version that readers see."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return version_folder(root, version)


def replace_version(spark: SparkSession, root: str, write: Callable[[str], Result]) -> Result:
    """Let `write` fill the folder of the next version, replacing what it holds, then make that version current."""
    version = (current_version(spark, root) or 0) + 1
    result = write(version_folder(root, version))
    spark.range(version, version + 1, 1, 1).select(F.col("id").alias("version")).write.mode("append").parquet(f"{root.rstrip('/')}/current")
    return result


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table under `root` by the rows of `df`, which may come from its last version; returns the new table."""
    spark = df.sparkSession
    replace_version(spark, root, lambda folder: replace_parquet(df, folder, partition_by))
    return spark.read.schema(df.schema).parquet(current_folder(spark, root)).select(*df.columns)
