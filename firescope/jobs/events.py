"""Fire event jobs: connected chains of nearby detections and their daily growth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.geo import in_box
from firescope.plans import events, layers
from firescope.plans.bases import place_bases
from firescope.plans.next_day import next_day_risk
from firescope.plans.stations import rollout_plan
from firescope.sources.tables import read_detections, read_zones


def _in_box_valid(spark: SparkSession, tables_dir: str, cfg: FireConfig) -> DataFrame:
    return layers.valid_readings(read_detections(spark, tables_dir), cfg).filter(in_box(cfg.national_box))


def fire_event_clusters(spark: SparkSession, tables_dir: str, reach: float = 0.02, days: int = 1,
                        cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per fire event: dates, detections, pixels, power and bounds."""
    return events.event_summary(events.event_labels(_in_box_valid(spark, tables_dir, cfg), reach, days))


def fire_event_daily_growth(spark: SparkSession, tables_dir: str, reach: float = 0.02, days: int = 1,
                            cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per fire event and day: new and cumulative pixels, area and power."""
    return events.event_daily_growth(events.event_labels(_in_box_valid(spark, tables_dir, cfg), reach, days))


def multi_base_placement(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drone bases per region so every valid detection is within drone reach of one."""
    tagged = layers.valid_with_province(read_detections(spark, tables_dir), read_zones(spark, tables_dir), cfg,
                                        region=True)
    return place_bases(tagged, cfg)


def station_rollout_plan(spark: SparkSession, tables_dir: str, stations: int = 20, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sites for a limited number of drone stations in building order, each adding the most power within reach."""
    return rollout_plan(layers.valid_readings(read_detections(spark, tables_dir), cfg), stations, cfg=cfg)


def next_day_fire_risk(spark: SparkSession, tables_dir: str, first: date = date(2025, 2, 15), last: date = date(2025, 2, 28),
                       cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected detections of every quarter-degree cell on each day, learnt from the days before it."""
    return next_day_risk(layers.valid_readings(read_detections(spark, tables_dir), cfg), first, last, cfg)
