"""High-intensity alerts raised as delivered files stream in.

An alert is keyed by (acq_date, latitude, longitude, acq_time, satellite).  A
micro-batch reduces its candidates to one row per key (earliest arrival, and
the greatest power of that arrival), drops keys already alerted by earlier
batches unless the same arrival goes on with a greater power, and stores the new alerts partitioned by acq_date and batch id.  The
check against earlier alerts lists and reads only the dates the batch touches, and a
replayed batch replaces its own alerts, so no alert is raised twice or lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.geo import in_box
from firescope.functions.rules import valid_filter
from firescope.operators.zones import with_province
from firescope.plans import layers
from firescope.sources.partitioned import read_touched_partitions
from firescope.streaming.ingest import delivered_stream

ALERT_KEY = ["acq_date", "latitude", "longitude", "acq_time", "satellite"]
ALERT_COLUMNS = ALERT_KEY + ["province", "frp", "alerted_at"]
ALERT_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("acq_time", T.StringType()), T.StructField("satellite", T.StringType()),
    T.StructField("province", T.StringType()), T.StructField("frp", T.DoubleType()),
    T.StructField("alerted_at", T.TimestampType()), T.StructField("acq_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


def candidates(rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid, in-box rows at or above the high-intensity power."""
    return layers.landing(rows.filter(valid_filter(cfg.rules))).filter(
        in_box(cfg.national_box) & (F.col("frp") >= cfg.intensity.high_frp))


def first_sightings(cands: DataFrame) -> DataFrame:
    """One row per alert key: earliest arrival and the greatest power of that arrival."""
    first = F.min(F.struct(F.col("received_at"), (-F.col("frp")).alias("neg_frp"))).alias("_f")
    return cands.groupBy(*ALERT_KEY).agg(first).select(
        *ALERT_KEY, (-F.col("_f.neg_frp")).alias("frp"), F.col("_f.received_at").alias("alerted_at"))


def alert_batch_writer(spark: SparkSession, zones: DataFrame, alerts_root: str,
                       cfg: FireConfig = DEFAULT_CONFIG) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = first_sightings(candidates(batch, cfg))
        earlier = read_touched_partitions(spark, alerts_root, "acq_date", seen, ALERT_SCHEMA) \
            .filter(F.col("batch_id") < batch_id) \
            .select(*[F.col(k).alias(f"_e_{k}") for k in [*ALERT_KEY, "frp", "alerted_at"]])
        cond = reduce(lambda a, b: a & b, [seen[k].eqNullSafe(earlier[f"_e_{k}"]) for k in ALERT_KEY])
        cond = cond & ((earlier["_e_alerted_at"] != seen["alerted_at"]) | (earlier["_e_frp"] >= seen["frp"]))
        new = seen.join(earlier, cond, "left_anti")
        tagged = with_province(new, zones, cfg).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (tagged.select(*ALERT_COLUMNS, "batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("acq_date", "batch_id").parquet(alerts_root))
    return write


def start_alerts(spark: SparkSession, inbox: str, zones: DataFrame, alerts_root: str, checkpoint: str,
                 cfg: FireConfig = DEFAULT_CONFIG, max_files_per_batch: int = 50,
                 available_now: bool = True) -> StreamingQuery:
    """Start (or resume) raising high-intensity alerts from arriving files."""
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("append").partitionBy("acq_date", "batch_id") \
        .parquet(alerts_root)
    writer = delivered_stream(spark, inbox, max_files_per_batch).writeStream \
        .foreachBatch(alert_batch_writer(spark, zones, alerts_root, cfg)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Every alert raised so far, once, with the greatest power of the arrival that raised it."""
    stored = spark.read.schema(ALERT_SCHEMA).parquet(alerts_root)
    latest = F.max_by(F.struct("province", "frp", "alerted_at"), "frp").alias("_a")
    return stored.groupBy(*ALERT_KEY).agg(latest).select(*ALERT_KEY, "_a.province", "_a.frp", "_a.alerted_at")
