"""Province trends through the season and top-k reports.

Rows are first reduced to one row per (province, date); every window runs on
that small table, partitioned by province, so no window partition grows with
the number of detections.  Power sums are carried as decimals, so running and
rolling totals are exact before their final rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.columns import exact, round_half_up, utc_date, week_start
from firescope.functions.rules import risk_priority
from firescope.session import reused


def province_days(tagged: DataFrame) -> DataFrame:
    """One row per (province, date) with rows, exact power sum and date ordinal."""
    return tagged.groupBy("province", "acq_date").agg(
        F.count(F.lit(1)).alias("detections"), F.sum(exact("frp")).alias("frp_sum"),
    ).withColumn("day", F.unix_date("acq_date"))


def running_frp(tagged: DataFrame) -> DataFrame:
    """Daily and cumulative power per province, day by day."""
    w = Window.partitionBy("province").orderBy("acq_date").rowsBetween(Window.unboundedPreceding, 0)
    return province_days(tagged).select(
        "province", "acq_date", "detections",
        F.round("frp_sum", 2).cast("double").alias("daily_frp"),
        F.round(F.sum("frp_sum").over(w), 2).cast("double").alias("running_frp"),
    )


def report_revisions(tagged: DataFrame) -> DataFrame:
    """What each (date, province) report said on every UTC date on which rows of it arrived.

    A revision counts all rows received up to that date, repeated and re-sent
    ones each time.  Rows without arrival time are taken as known from the start.
    """
    arrived = tagged.groupBy("acq_date", "province", utc_date("received_at").alias("known_on")).agg(
        F.count("*").alias("added_fires"), F.sum(exact("frp")).alias("frp_sum"))
    by_date = Window.partitionBy("acq_date", "province").orderBy(F.asc_nulls_first("known_on"))
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    return arrived.select("acq_date", "province", "known_on", F.row_number().over(by_date).alias("revision"), F.sum("added_fires").over(so_far).alias("total_fires"),
                          "added_fires", F.round(F.sum("frp_sum").over(so_far), 2).cast("double").alias("total_frp"))


def rolling_7day(tagged: DataFrame, days: int = 7) -> DataFrame:
    """Rows and power over the `days` calendar days ending on each active date."""
    w = Window.partitionBy("province").orderBy("day").rangeBetween(-(days - 1), 0)
    return province_days(tagged).select(
        "province", "acq_date",
        F.sum("detections").over(w).cast("long").alias("detections_7d"),
        F.round(F.sum("frp_sum").over(w), 2).cast("double").alias("frp_7d"),
    )


def daily_anomalies(tagged: DataFrame, baseline_days: int = 14, k: int = 3) -> DataFrame:
    """Province-days whose count exceeds the mean plus k standard deviations of
    the previous `baseline_days` calendar days (days without rows count 0).

    Sums of counts and of squared counts over a range window give the mean and
    population deviation; the threshold test is done in integers, so it is exact.
    The season's first day is one number read from the small daily table.
    """
    daily = reused(province_days(tagged))
    w = Window.partitionBy("province").orderBy("day").rangeBetween(-baseline_days, -1)
    n = F.col("detections").cast("decimal(12,0)")  # squares of large counts pass 64 bits
    s = F.coalesce(F.sum(n).over(w), F.lit(0))
    q = F.coalesce(F.sum(n * n).over(w), F.lit(0))
    first_day = daily.agg(F.min("day")).first()[0]
    stats = daily.select("province", "acq_date", "day", "detections", s.alias("s"), q.alias("q")) \
        .withColumn("first_day", F.lit(first_day))
    b = F.lit(baseline_days)
    excess = b * F.col("detections").cast("decimal(12,0)") - F.col("s")
    spread = b * F.col("q") - F.col("s") * F.col("s")
    flagged = stats.filter(
        (F.col("day") >= F.col("first_day") + baseline_days)
        & (F.col("detections") > 0)
        & (excess > 0)
        & (excess * excess > F.lit(k * k) * spread)
    )
    mean = F.col("s").cast("double") / b
    return flagged.select(
        "province", "acq_date", F.col("detections").cast("long"),
        mean.alias("baseline_mean"),
        F.sqrt(F.greatest(F.lit(0.0), spread.cast("double")) / (b * b)).alias("baseline_sd"),
    )


def weekly_rollup(tagged_with_region: DataFrame) -> DataFrame:
    """Weekly rows and power per province, per region and overall.

    The finest level is aggregated from the rows once; the coarser levels are
    aggregated from that small table instead of expanding every row.
    """
    fine = reused(tagged_with_region.groupBy(week_start("acq_date").alias("week_start"), "region", "province").agg(
        F.count(F.lit(1)).alias("detections"), F.sum(exact("frp")).alias("s")))
    by_region = fine.groupBy("week_start", "region").agg(F.sum("detections").alias("detections"),
                                                          F.sum("s").alias("s"))
    by_week = fine.groupBy("week_start").agg(F.sum("detections").alias("detections"), F.sum("s").alias("s"))
    cols = ["week_start", "level", "region", "province", "detections", "total_frp"]

    def shape(df: DataFrame, level: str) -> DataFrame:
        out = df.withColumn("level", F.lit(level))
        for c in ("region", "province"):
            if c not in df.columns:
                out = out.withColumn(c, F.lit(None).cast("string"))
        return out.withColumns({
            "detections": F.col("detections").cast("long"),
            "total_frp": F.round("s", 2).cast("double"),
        }).select(*cols)

    return shape(fine, "province").unionByName(shape(by_region, "region")).unionByName(shape(by_week, "week"))


def priority_timeline(tagged: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dates on which a province's cumulative risk priority changes."""
    w = Window.partitionBy("province").orderBy("acq_date")
    cum = province_days(tagged).withColumn(
        "cumulative_frp", F.round(F.sum("frp_sum").over(w.rowsBetween(Window.unboundedPreceding, 0)), 2).cast("double"))
    labelled = cum.withColumn("risk_priority", risk_priority("cumulative_frp", cfg.risk)) \
        .withColumn("_prev", F.lag("risk_priority").over(w))
    return labelled.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("risk_priority"))).select(
        "province", "acq_date", "cumulative_frp", "risk_priority")


def season_window(tagged: DataFrame) -> DataFrame:
    """First and last dates, active days and longest run of consecutive active days."""
    days = reused(province_days(tagged).select("province", "acq_date", "day"))
    islands = days.withColumn(
        "island", F.col("day") - F.row_number().over(Window.partitionBy("province").orderBy("day")))
    runs = islands.groupBy("province", "island").agg(F.count(F.lit(1)).alias("run"))
    span = days.groupBy("province").agg(
        F.min("acq_date").alias("first_date"), F.max("acq_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("active_days"))
    longest = runs.groupBy("province").agg(F.max("run").cast("long").alias("longest_streak"))
    return span.join(longest, "province").select("province", "first_date", "last_date", "active_days",
                                                 "longest_streak")


def top_fire_days(tagged: DataFrame, k: int = 10) -> DataFrame:
    """The k (date, province) groups with the largest power sum.

    orderBy + limit is planned as a map-side top-k (TakeOrderedAndProject);
    the rank is numbered on the k survivors only.
    """
    groups = tagged.groupBy("acq_date", "province").agg(
        F.sum(exact("frp")).alias("s"), F.count(F.lit(1)).alias("detections"))
    order = [F.desc("s"), F.asc("acq_date"), F.asc("province")]
    top = groups.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "acq_date", "province", round_half_up("s", 2).alias("total_frp"), F.col("detections").cast("long"))


TOP_DETECTION_ORDER = ["acq_date", "acq_time", "latitude", "longitude", "satellite", "confidence",
                       "brightness", "scan", "track", "instrument", "version", "bright_t31", "daynight",
                       "source_file", "received_at"]


def contenders(tagged: DataFrame, k: int) -> DataFrame:
    """Rows of `tagged` that may be among the k most powerful of their province, and few others.

    Each province's rows are dealt into 64 parts.  At least k rows reach the k-th
    largest of the parts' maxima, so weaker rows are out.
    """
    part = F.pmod(F.xxhash64("latitude", "longitude", "acq_date", "frp"), F.lit(64)).alias("part")
    most = tagged.groupBy("province", part).agg(F.max("frp").alias("most"))
    least = most.groupBy("province").agg(F.get(F.sort_array(F.collect_list("most"), asc=False), F.lit(k - 1)).alias("least"))
    return tagged.join(F.broadcast(least), "province", "left").filter("least is null or frp >= least").drop("least")


def top_detections(tagged: DataFrame, k: int = 3) -> DataFrame:
    """The k most powerful detections of each province.

    Only rows that may be among them are sorted.
    """
    order = [F.col("frp").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in TOP_DETECTION_ORDER]
    w = Window.partitionBy("province").orderBy(*order)
    return (
        contenders(tagged, k).withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("province", F.col("rank").cast("int"), "acq_date", "acq_time", "latitude", "longitude",
                "satellite", "confidence", "frp")
    )
