"""The daily fire summary kept current while detections stream in.

The summary's detection ordinal and distinct count need every row of a date,
so they cannot be updated from a running aggregate.  Each micro-batch instead:

1. appends its valid rows to a bronze store partitioned by acq_date (and by
   batch id, so a replayed batch replaces its own rows);
2. re-summarises only the dates the batch touched, listing and reading just
   those date folders, and replaces those dates in the summary table.

Late rows land in the partition of their own acq_date and refresh that date.
Work per batch grows with the dates it touches, not with the whole history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from firescope.config import DEFAULT_CONFIG, DEFAULT_RUN_TS, FireConfig
from firescope.functions.rules import valid_filter
from firescope.plans import layers, reports
from firescope.schema import DAILY_SUMMARY_COLUMNS, DETECTION_COLUMNS, DETECTION_SCHEMA
from firescope.sources.partitioned import write_date_partitions, written_partition_paths
from firescope.streaming.ingest import delivered_stream


STORED_SCHEMA = T.StructType(DETECTION_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def daily_batch_writer(spark: SparkSession, zones: DataFrame, bronze_root: str, summary_root: str,
                       run_ts: datetime = DEFAULT_RUN_TS, cfg: FireConfig = DEFAULT_CONFIG
                       ) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        valid = layers.landing(batch.filter(valid_filter(cfg.rules))).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (valid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("acq_date", "batch_id").parquet(bronze_root))
        paths = written_partition_paths(bronze_root, "acq_date", valid)
        if not paths:
            return
        rows = spark.read.schema(STORED_SCHEMA).option("basePath", bronze_root).parquet(*paths) \
            .select(*DETECTION_COLUMNS)
        summary = reports.daily_summary(layers.enriched(layers.bronze(rows, run_ts, cfg), zones, cfg), cfg,
                                        order=False)
        write_date_partitions(summary, summary_root)
    return write


def start_daily_summary(spark: SparkSession, inbox: str, zones: DataFrame, bronze_root: str, summary_root: str,
                        checkpoint: str, run_ts: datetime = DEFAULT_RUN_TS, cfg: FireConfig = DEFAULT_CONFIG,
                        max_files_per_batch: int = 50, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the streaming daily summary."""
    writer = delivered_stream(spark, inbox, max_files_per_batch).writeStream \
        .foreachBatch(daily_batch_writer(spark, zones, bronze_root, summary_root, run_ts, cfg)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """The current daily summary, ordered as the batch report is."""
    return spark.read.parquet(summary_root).select(*DAILY_SUMMARY_COLUMNS).orderBy(*reports.daily_order())
