"""Physical plan shape: built-in expressions only, filters at the scan, no
shuffle of detections for the zone lookup, map-side top-k."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from firescope.jobs import reports, trends
from firescope.operators.dedup import first_delivery
from firescope.plans import layers
from firescope.plans.delivery import redelivered
from firescope.plans.estimates import bernoulli_sample
from firescope.plans.stations import SiteGrid, reached_patches
from firescope.plans.trends import contenders
from firescope.sources.tables import read_detections


def _plan(df, extended: bool = False) -> str:
    """The physical plan, or all plans, as `explain()` prints them."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended)
    return out.getvalue()


def test_validity_filter_reaches_the_scan(spark, sf0001):
    p = _plan(layers.bronze(read_detections(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(frp), IsNotNull(confidence)" in p or "GreaterThan(frp,0.0)" in p
    assert "GreaterThan(confidence,30)" in p


def test_zone_lookup_broadcasts_the_cell_table(spark, sf0001):
    p = _plan(reports.province_metrics(spark, sf0001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_risk_has_no_window_and_no_sort_merge_join(spark, sf0001):
    p = _plan(reports.regional_risk_plan(spark, sf0001))
    assert "Window" not in p and "SortMergeJoin" not in p


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = _plan(trends.top_detections_per_province(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p


def test_zone_match_is_never_repeated_in_a_filter(spark, sf0001):
    from firescope.jobs import delivery
    from firescope.plans import reports as report_plans
    from firescope.plans.layers import bronze, silver
    from firescope.sources.tables import read_zones

    risk = report_plans.regional_risk(silver(bronze(read_detections(spark, sf0001)), read_zones(spark, sf0001)))
    for df in (risk, delivery.zone_coverage_gaps(spark, sf0001), reports.province_metrics(spark, sf0001)):
        assert not [line for line in _plan(df).splitlines() if "Filter" in line and "element_at" in line]


def test_top_detections_sort_few_rows_and_keep_ties(spark):
    """Made-up rows: a large province with ties at the top, and one with fewer rows than asked for."""
    rows = spark.range(5000).selectExpr("'a' as province", "cast(id as double) as latitude", "-60.0 as longitude", "least(id, 4990) * 1.0D as frp") \
        .union(spark.range(2).selectExpr("'b'", "cast(id as double)", "-60.0", "1.0D")).withColumn("acq_date", F.lit("2025-01-01").cast("date"))
    kept = contenders(rows, 3)
    assert kept.filter("province = 'a'").count() < 1000
    assert kept.filter("frp = 4990").count() == 10
    assert kept.filter("province = 'b'").count() == 2


def test_redelivered_readings_are_shuffled_once(spark, sf0001):
    assert _plan(redelivered(read_detections(spark, sf0001))).count("Exchange") == 1


def test_distance_to_sites_is_one_expression(spark, sf0001):
    """One formula for each site tried made the step slow; all plans together hold fewer than there are sites."""
    patches = reached_patches(layers.valid_readings(read_detections(spark, sf0001)), SiteGrid(), 25.0)
    assert _plan(patches, extended=True).lower().count("asin(") < 21


def test_deliveries_are_sorted_by_a_hash_first(spark, sf0001):
    """Many detections share a latitude, so sorting by the readings alone compares column after column."""
    lines = _plan(first_delivery(read_detections(spark, sf0001))).splitlines()
    sorts = [line for line in lines if " Sort [" in line]
    assert sorts and all("latitude" not in line.split(" Sort [")[1].split(",")[0] for line in sorts)


def test_equal_signed_zeros_are_one_reading(spark, sf0001):
    """Made-up rows: the same reading on the equator, once with a negative zero."""
    row = layers.valid_readings(read_detections(spark, sf0001)).limit(1)
    both = row.withColumn("latitude", F.lit(0.0)).union(row.withColumn("latitude", F.lit(-0.0)))
    assert first_delivery(both).count() == 1


def test_sampled_rows_are_counted_after_the_shuffle(spark, sf0001):
    below = _plan(bernoulli_sample(layers.valid_readings(read_detections(spark, sf0001)))).split("Exchange")
    assert len(below) == 2 and "Aggregate" not in below[1]
