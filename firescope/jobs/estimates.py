"""Approximate, sampled and model-based jobs over valid detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.jobs.sql import VALID_ROWS
from firescope.plans import estimates, layers
from firescope.sources.tables import read_detections, read_zones


def _tagged(spark: SparkSession, tables_dir: str, cfg: FireConfig) -> DataFrame:
    return layers.valid_with_province(read_detections(spark, tables_dir), read_zones(spark, tables_dir), cfg)


def approx_distinct_pixels(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct burning pixels per province and day."""
    return estimates.approx_distinct_pixels(_tagged(spark, tables_dir, cfg))


def frp_quantiles_by_zone(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median, 90th and 99th percentile of power per province."""
    return estimates.frp_quantiles(_tagged(spark, tables_dir, cfg))


def stratified_detection_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20250101,
                                cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """A one-percent Bernoulli sample of valid detections with their province."""
    return estimates.bernoulli_sample(_tagged(spark, tables_dir, cfg), fraction, seed)


def brightness_frp_fit(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Least-squares line from brightness temperature to log power."""
    return estimates.log_frp_fit(layers.valid_readings(read_detections(spark, tables_dir), cfg))


def province_frp_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7,
                          cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Next days' power per province from its recent trend, for drone readiness."""
    return estimates.frp_forecast(_tagged(spark, tables_dir, cfg), horizon)


# ---------------------------------------------------------------- expected-result SQL

BRIGHTNESS_FRP_FIT_SQL = f"""
SELECT count(*)::BIGINT AS n, regr_slope(ln(frp), brightness) AS slope,
       regr_intercept(ln(frp), brightness) AS intercept, regr_r2(ln(frp), brightness) AS r2
FROM ({VALID_ROWS}) v WHERE brightness IS NOT NULL"""
