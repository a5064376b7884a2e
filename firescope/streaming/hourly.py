"""Hourly detection counts per province in acquisition-time windows, kept by a
stateful streaming aggregation.

Event time is the acquisition hour.  Rows arrive up to weeks late, so the
watermark allows 30 days of lateness: a window keeps accepting rows until the
newest event time seen passes its end by 30 days, and its state is dropped
after that.  The query emits updated windows each micro-batch; the sink keeps
every batch's updates under its batch id, and the current value of a window
is its update from the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.columns import exact, hour_timestamp, round_half_up
from firescope.functions.rules import acq_hour, valid_filter
from firescope.operators.zones import with_province
from firescope.plans import layers
from firescope.streaming.ingest import delivered_stream, write_batch


def hourly_windows(stream: DataFrame, zones: DataFrame, lateness: str = "30 days",
                   cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming aggregate of rows and power per (province, acquisition hour)."""
    rows = layers.landing(stream.filter(valid_filter(cfg.rules))).withColumn("hour", acq_hour("acq_time")) \
        .filter(F.col("hour").isNotNull())
    timed = with_province(rows, zones, cfg).withColumn("event_time", hour_timestamp("acq_date", "hour"))
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy("province", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("detections"), F.sum(exact("frp")).alias("frp_sum"))
        .select("province", F.col("window.start").alias("window_start"), "detections", "frp_sum")
    )


def updates_writer(out_root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)
    return write


def start_hourly_counts(spark: SparkSession, inbox: str, zones: DataFrame, out_root: str, checkpoint: str,
                        cfg: FireConfig = DEFAULT_CONFIG, max_files_per_batch: int = 50,
                        available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the windowed counts; state is kept in the checkpoint."""
    writer = hourly_windows(delivered_stream(spark, inbox, max_files_per_batch), zones, cfg=cfg).writeStream \
        .outputMode("update").foreachBatch(updates_writer(out_root)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current value of every window: its update from the latest batch.

    The latest update is a struct maximum led by the batch id, one aggregation.
    """
    updates = spark.read.option("basePath", out_root).parquet(out_root)
    last = F.max(F.struct("batch_id", "detections", "frp_sum")).alias("_u")
    return updates.groupBy("province", "window_start").agg(last).select(
        "province", "window_start", F.col("_u.detections").cast("long").alias("detections"),
        round_half_up("_u.frp_sum", 2).alias("total_frp"))
