"""Incremental ingestion of delivered files with Structured Streaming.

Delivered files land in an inbox folder; a file stream picks them up in
arrival order, a few files per micro-batch.  Progress lives in the stream's
checkpoint, so a stopped job resumes where it stopped.  Every micro-batch is
written under its own batch id with an overwrite, so a batch replayed after a
failure replaces its own earlier output instead of adding to it: each row
lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firescope.config import DEFAULT_CONFIG, STATUS_REJECTED, STATUS_VALID, FireConfig
from firescope.functions.rules import is_valid, quality_score
from firescope.plans import layers
from firescope.schema import DETECTION_COLUMNS, DETECTION_SCHEMA

INGESTED_COLUMNS = DETECTION_COLUMNS + ["validation_status", "data_quality_score"]


def delivered_stream(spark: SparkSession, inbox: str, max_files_per_batch: int = 50) -> DataFrame:
    """Detections of the files arriving in `inbox` (at any folder depth), oldest first."""
    return (
        spark.readStream.schema(DETECTION_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(inbox)
        .select(*DETECTION_COLUMNS)
    )


def classify(batch: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Status and score of each arriving row; NaN as NULL, text as delivered."""
    typed = layers.landing(batch).withColumn("_ok", is_valid(cfg.rules))
    return typed.select(
        *DETECTION_COLUMNS,
        F.when(F.col("_ok"), F.lit(STATUS_VALID)).otherwise(F.lit(STATUS_REJECTED)).alias("validation_status"),
        F.when(F.col("_ok"), quality_score("confidence", cfg.scores))
        .otherwise(F.lit(cfg.scores.rejected_score)).alias("data_quality_score"),
    )


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace the output of one micro-batch (idempotent on replay)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(root, batch_id))


def ingest_batch_writer(out_root: str, cfg: FireConfig = DEFAULT_CONFIG) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: bronze and quarantine rows of one batch, in one write."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(classify(batch, cfg), out_root, batch_id, partition_by=["validation_status"])
    return write


def start_ingest(spark: SparkSession, inbox: str, out_root: str, checkpoint: str,
                 cfg: FireConfig = DEFAULT_CONFIG, max_files_per_batch: int = 50,
                 available_now: bool = True) -> StreamingQuery:
    """Start (or resume) validating arriving files into bronze and quarantine."""
    writer = delivered_stream(spark, inbox, max_files_per_batch).writeStream \
        .foreachBatch(ingest_batch_writer(out_root, cfg)) \
        .option("checkpointLocation", checkpoint) \
        .queryName(f"ingest_{abs(hash(out_root)) % 10**8}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, out_root: str, status: str | None = None) -> DataFrame:
    """Bronze (status 'valid'), quarantine ('rejected') or both, over all batches."""
    df = spark.read.option("basePath", out_root).parquet(out_root)
    if status:
        df = df.filter(F.col("validation_status") == status)
    return df.select(*INGESTED_COLUMNS)
