"""Profiles of valid detections by platform, pass, hour of day and thermal contrast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.functions.columns import exact, present, round_half_up
from firescope.functions.rules import acq_hour, pass_label, platform


def satellite_daily(valid_rows: DataFrame) -> DataFrame:
    """Detections and summed power per date and normalised platform."""
    return valid_rows.groupBy("acq_date", platform("satellite").alias("platform")).agg(
        F.count(F.lit(1)).alias("detections"), round_half_up(F.sum(exact("frp")), 2).alias("total_frp"))


def day_night(tagged: DataFrame) -> DataFrame:
    """Detections and mean power per province and pass (D / N, case-folded)."""
    return tagged.groupBy("province", pass_label("daynight").alias("pass")).agg(
        F.count(F.lit(1)).alias("detections"), round_half_up(F.avg("frp"), 2).alias("avg_frp"))


def hourly(valid_rows: DataFrame) -> DataFrame:
    """Detections and mean power per UTC hour, padded and unpadded times alike."""
    return valid_rows.groupBy(acq_hour("acq_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("detections"), round_half_up(F.avg("frp"), 2).alias("avg_frp"))


def thermal_contrast(tagged: DataFrame) -> DataFrame:
    """Mean fire-channel minus background-channel temperature per province."""
    measured = present("brightness") & present("bright_t31")
    diff = F.when(measured, F.col("brightness") - F.col("bright_t31"))
    return tagged.groupBy("province").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_if(measured).alias("measured"),
        round_half_up(F.avg(diff), 2).alias("avg_contrast"),
    )
