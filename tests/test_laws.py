"""Laws the layers and reports must keep, checked on the odd copy of the tables."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from firescope.config import FireConfig
from firescope.plans import layers, reports
from firescope.sources.tables import read_detections, read_zones


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_split_is_a_partition_of_the_input(spark, odd):
    det = read_detections(spark, odd)
    v = layers.validated(det)
    n = det.count()
    assert v.count() == n
    assert layers.bronze(det).count() + layers.rejected(det).count() == n


def test_split_does_not_depend_on_partitioning(spark, odd):
    det = read_detections(spark, odd)
    a = layers.validated(det).groupBy("validation_status", "data_quality_score").count()
    b = layers.validated(det.repartition(13, "frp")).groupBy("validation_status", "data_quality_score").count()
    assert _rows(a) == _rows(b)


def test_fire_id_runs_one_to_n(spark, odd):
    e = layers.enriched(layers.bronze(read_detections(spark, odd)), read_zones(spark, odd))
    g = e.groupBy("acq_date", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.min("fire_id").alias("lo"), F.max("fire_id").alias("hi"),
        F.count_distinct("fire_id").alias("d"))
    assert g.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_daily_summary_laws(spark, odd):
    e = layers.enriched(layers.bronze(read_detections(spark, odd)), read_zones(spark, odd))
    d = reports.daily_summary(e, order=False)
    bad = d.filter(
        (F.col("high_intensity_fires") + F.col("medium_intensity_fires") + F.col("low_intensity_fires")
         != F.col("total_fires")) | (F.col("unique_fires") > F.col("total_fires")))
    assert bad.count() == 0
    assert d.agg(F.sum("total_fires")).first()[0] == e.count()


def test_report_sums_do_not_depend_on_row_order(spark):
    columns = ("acq_date string, satellite string, province string, region string, fire_id long, intensity_level string, confidence int, "
               "data_quality_score int, brightness double, bright_t31 double, frp double, latitude double, longitude double, validation_status string")
    powers = [1e16, 1.0, 1.0]  # as doubles, 1e16 + 1 + 1 is 1e16, but 1 + 1 + 1e16 is more
    found = set()
    for order in (powers, powers[::-1]):
        rows = [("2025-01-01", "Aqua", "P", "R", 1, "high", 90, 3, 300.0, 290.0, frp, -1.0, -1.0, "valid") for frp in order]
        df = spark.createDataFrame(rows, columns).coalesce(1)
        found.add((reports.daily_summary(df).first().total_frp, reports.regional_risk(df).first().intensidad_ponderada))
    assert found == {(1e16 + 2, 1e16 + 2)}


def test_centroid_inside_its_points(spark, odd):
    tagged = layers.valid_with_province(read_detections(spark, odd), read_zones(spark, odd))
    cen = reports.weighted_centroids(tagged)
    bounds = tagged.groupBy("province").agg(F.min("latitude").alias("s"), F.max("latitude").alias("n"),
                                            F.min("longitude").alias("w"), F.max("longitude").alias("e"))
    j = cen.join(bounds, "province")
    eps = 1e-6
    out = j.filter((F.col("centroid_latitude") < F.col("s") - eps) | (F.col("centroid_latitude") > F.col("n") + eps)
                   | (F.col("centroid_longitude") < F.col("w") - eps)
                   | (F.col("centroid_longitude") > F.col("e") + eps))
    assert out.count() == 0


def test_risk_is_one_aggregation_equal_to_metrics_join_centroids(spark, odd):
    tagged = layers.silver(layers.bronze(read_detections(spark, odd)), read_zones(spark, odd))
    risk = reports.regional_risk(tagged, order=False)
    joined = reports.province_metrics(tagged).join(reports.weighted_centroids(tagged), "province")
    cols = joined.columns
    assert _rows(risk.select(*cols)) == _rows(joined.select(*cols))


def test_zone_lookup_shuffle_path_equals_broadcast_path(spark, odd):
    det = read_detections(spark, odd)
    zones = read_zones(spark, odd)
    a = layers.valid_with_province(det, zones, FireConfig(), region=True)
    b = layers.valid_with_province(det, zones, FireConfig(zone_cells_broadcast_limit=0), region=True)
    assert _rows(a) == _rows(b)


def test_repeated_run_gives_identical_tables(spark, sf0001):
    det = read_detections(spark, sf0001)
    zones = read_zones(spark, sf0001)
    a = layers.enriched(layers.bronze(det), zones)
    b = layers.enriched(layers.bronze(det.repartition(5)), zones)
    assert _rows(a) == _rows(b)
