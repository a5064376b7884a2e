"""Delivery audits: what each file brought, how late detections arrive, which
detections were delivered more than once, and which rows a lateness allowance
would have refused.

Every audit pre-aggregates rows to a small table (per file, per file and date,
per reading) before anything is joined or ordered, so the row-level work is a
map-side-combined aggregation and only file-level tables take part in windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.columns import nan_to_null, utc_date
from firescope.functions.rules import is_valid, quality_score
from firescope.operators.dedup import first_delivery
from firescope.schema import DETECTION_COLUMNS, DOUBLE_COLUMNS, READING_COLUMNS
from firescope.session import reused


def _lag_days() -> F.Column:
    return F.datediff(utc_date("received_at"), F.col("acq_date"))


def file_audit(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per delivered file: arrival time, row counts, date range and largest lag."""
    ok = is_valid(cfg.rules)
    return detections.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("rejected_rows"),
        F.min("acq_date").alias("first_acq_date"),
        F.max("acq_date").alias("last_acq_date"),
        F.max(_lag_days()).cast("int").alias("max_lag_days"),
    )


def lag_profile(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and valid rows per (acq_date, lag in days)."""
    return (
        detections.filter(F.col("acq_date").isNotNull())
        .groupBy("acq_date", _lag_days().cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_valid(cfg.rules)).alias("valid_rows"))
    )


def redelivered(detections: DataFrame) -> DataFrame:
    """Readings found in two or more files, with copies and first/last arrival.

    Readings compare exactly; Spark groups NULL with NULL and NaN with NaN.
    Few readings repeat within one task, so rows are brought together by
    reading as they are, which shuffles them once, and then combined.
    """
    per_reading = detections.repartition(*READING_COLUMNS).groupBy(*READING_COLUMNS).agg(
        F.size(F.collect_set(F.struct("source_file"))).alias("files"), F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    return per_reading.filter(F.col("files") >= 2).select(
        *[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in READING_COLUMNS],
        F.col("files").cast("long"), F.col("copies").cast("long"), "first_received_at", "last_received_at")


def deduplicated(valid_rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct valid reading, from its first delivery, with its score."""
    return first_delivery(valid_rows).select(
        *DETECTION_COLUMNS, quality_score("confidence", cfg.scores).alias("data_quality_score"))


def late_rows(detections: DataFrame, allowance_days: int = 3, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per file, valid rows and those older than the watermark when it arrived.

    The watermark at a file's arrival is the latest valid acq_date of files
    received strictly earlier, minus the allowance.  Rows are first reduced
    to (file, date) counts, computed once; the running maximum is taken per
    arrival day, and within a day per arrival time, so no window spans the
    whole table.
    """
    ok = is_valid(cfg.rules)
    per_file_date = reused(detections.groupBy("source_file", "received_at", "acq_date").agg(
        F.count_if(ok).alias("n_valid")))
    files = per_file_date.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.sum("n_valid").alias("valid_rows"),
        F.max(F.when(F.col("n_valid") > 0, F.col("acq_date"))).alias("max_valid_date"),
    )
    by_time = files.groupBy("received_at").agg(F.max("max_valid_date").alias("m")) \
        .withColumn("day", utc_date("received_at"))
    by_day = by_time.groupBy("day").agg(F.max("m").alias("day_max"))
    before_day = by_day.withColumn(
        "prior_days_max",
        F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("day", "prior_days_max")
    within_day = by_time.withColumn(
        "prior_same_day_max",
        F.max("m").over(Window.partitionBy("day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)),
    )
    marks = within_day.join(before_day, "day").select(
        "received_at",
        F.date_sub(F.greatest("prior_days_max", "prior_same_day_max"), allowance_days).alias("watermark"),
    )
    file_marks = files.join(marks, "received_at")
    late = per_file_date.join(file_marks.select("source_file", "watermark"), "source_file").groupBy("source_file").agg(
        F.sum(F.when(F.col("acq_date") < F.col("watermark"), F.col("n_valid")).otherwise(0)).alias("too_late"))
    return file_marks.join(late, "source_file").select(
        "source_file", "received_at", F.col("valid_rows").cast("long"), F.col("too_late").cast("long"))
