"""Sketches, samples and fitted models over valid detections.

Everything here is a mergeable aggregate: HyperLogLog++ for distinct pixels,
the Greenwald-Khanna style summary behind percentile_approx for quantiles,
and sufficient statistics (co-moments) for least squares.  Each is combined
map-side, so a province holding most rows adds no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.functions.columns import exact
from firescope.session import reused


def approx_distinct_pixels(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct (latitude, longitude) per province and day.

    The estimate is capped by the exact row count, which it can never exceed.
    """
    return tagged.groupBy("province", "acq_date").agg(
        F.count(F.lit(1)).alias("detections"),
        F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).alias("_approx"),
    ).select("province", "acq_date", "detections",
             F.least(F.col("_approx"), F.col("detections")).cast("long").alias("approx_pixels"))


def frp_quantiles(tagged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of power per province.

    With accuracy a, the rank error is at most n / a, well inside 1 % of n.
    """
    q = F.percentile_approx("frp", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return tagged.groupBy("province").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "province", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


COPIES = 10_000


def bernoulli_sample(tagged: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Each row kept with probability `fraction`, decided by a hash of its values and its number among equal rows.

    Every province is sampled at the same rate, so each is represented in
    proportion to its rows.  The same seed gives the same rows however the
    input is split into files and tasks, and copies of a row are drawn each for
    itself.  Copies are counted first and numbered in runs of `COPIES`, so any
    number of them may be equal.  Few rows repeat within one task, so rows are
    brought together before they are counted; no task then holds a whole piece
    of a file in memory.
    """
    counted = tagged.repartition(*tagged.columns).groupBy(*tagged.columns).agg(F.count("*").alias("_n"))
    runs = counted.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPIES))))
    first = F.col("_run") * COPIES
    row = F.xxhash64(F.lit(seed), *sorted(tagged.columns))
    drawn = F.filter(F.sequence(first + 1, F.least(first + COPIES, "_n")), lambda i: F.pmod(F.xxhash64("_row", i), F.lit(1_000_000)) < round(fraction * 1_000_000))
    return runs.withColumn("_row", row).withColumn("_copy", F.explode(drawn)).select(*tagged.columns)


def log_frp_fit(valid_rows: DataFrame) -> DataFrame:
    """Least-squares line ln(frp) = intercept + slope * brightness, with R^2."""
    x, y = F.col("brightness"), F.log(F.col("frp"))
    rows = valid_rows.filter(x.isNotNull() & ~F.isnan(x))
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    slope = F.col("cxy") / F.col("vx")
    return agg.select(
        F.col("n").cast("long"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def daily_series(tagged: DataFrame) -> DataFrame:
    """Summed power per province for every calendar day of the season, zeros included.

    The calendar spans the first to the last acquisition date of all rows; it
    is bounded by the number of days, not by the number of detections.
    """
    daily = reused(tagged.groupBy("province", "acq_date").agg(F.sum(exact("frp")).cast("double").alias("frp")))
    lo, hi = daily.agg(F.min("acq_date"), F.max("acq_date")).first()
    grid = daily.select("province").distinct().select(
        "province", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("acq_date"))
    return grid.join(daily, ["province", "acq_date"], "left").select(
        "province", "acq_date", F.coalesce("frp", F.lit(0.0)).alias("frp"))


def frp_forecast(tagged: DataFrame, horizon: int = 7, level_days: int = 7) -> DataFrame:
    """Forecast each province's daily power for the next `horizon` days.

    Trend-adjusted moving average: the level is the mean of the last
    `level_days` days, the slope a least-squares fit over the whole history
    (days without detections count as zero); the level is centred on its
    window, projected forward by the slope and never below zero.  The fit is a handful of aggregates per province over the daily
    series, which is bounded by the number of days.
    """
    series = reused(daily_series(tagged).withColumn("t", F.unix_date("acq_date")))
    t_last = series.agg(F.max("t")).first()[0]
    in_level = F.col("t") > F.col("t_last") - level_days
    fit = series.withColumn("t_last", F.lit(t_last)).groupBy("province", "t_last").agg(
        F.coalesce(F.regr_slope("frp", "t"), F.lit(0.0)).alias("slope"),
        F.avg(F.when(in_level, F.col("frp"))).alias("level"),
        F.count(F.lit(1)).alias("days_used"))
    ahead = fit.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    centre_offset = (level_days - 1) / 2.0
    projected = F.col("level") + F.col("slope") * (F.col("horizon_days") + F.lit(centre_offset))
    return ahead.select(
        "province",
        F.date_from_unix_date((F.col("t_last") + F.col("horizon_days")).cast("int")).alias("forecast_date"),
        F.col("horizon_days").cast("int"),
        F.round(F.greatest(F.lit(0.0), projected), 2).alias("forecast_frp"),
        F.round("level", 2).alias("recent_level_frp"),
        F.round("slope", 4).alias("trend_per_day"),
        F.col("days_used").cast("long"),
    )
