"""Storage and delivery jobs on small inputs made up for the tests."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Row

from firescope.plans import trends
from firescope.plans.delivery import redelivered
from firescope.schema import DETECTION_SCHEMA
from firescope.session import new_run_dir
from firescope.sources.csv_files import read_csv_text, write_csv
from firescope.sources.tables import read_zones, replace_parquet
from firescope.streaming import alerts


def _detection(**values):
    base = {"latitude": -30.0, "longitude": -60.0, "brightness": 320.0, "scan": 1.0, "track": 1.0, "acq_date": date(2025, 1, 5),
            "acq_time": "0412", "satellite": "Terra", "instrument": "MODIS", "confidence": 80, "version": "6.1", "bright_t31": 290.0,
            "frp": 60.0, "daynight": "N", "source_file": "f", "received_at": datetime(2025, 1, 6, tzinfo=UTC)}
    return Row(**(base | values))


def test_csv_export_keeps_line_breaks_and_empty_text(spark):
    rows = [("a\nb", ""), (None, 'say "x", y'), (" z ", None)]
    path = new_run_dir(spark, "csv-test") + "/out"
    write_csv(spark.createDataFrame(rows, "p string, q string"), path)
    assert sorted(map(tuple, read_csv_text(spark, path, ["p", "q"]).collect()), key=str) == sorted(rows, key=str)


def test_replacing_a_table_leaves_only_new_rows(spark):
    path = new_run_dir(spark, "replace-test") + "/t"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_parquet(spark.range(10).selectExpr("id", "id % 2 as side"), path, ["side"])
        replace_parquet(spark.range(4).selectExpr("id", "0 as side"), path, ["side"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(path).count() == 4


def test_exact_ties_rank_by_date_and_huge_days_pass(spark):
    rows = [(date(2025, 1, 2), "A", 0.1), (date(2025, 1, 2), "A", 0.2), (date(2025, 1, 2), "A", 0.3), (date(2025, 1, 1), "A", 0.6)]
    top = trends.top_fire_days(spark.createDataFrame(rows, "acq_date date, province string, frp double")).collect()
    assert [r.acq_date.day for r in top] == [1, 2]


def test_an_arrival_cut_into_two_batches_gives_its_greatest_power(spark, sf0001):
    root = new_run_dir(spark, "alerts-test") + "/alerts"
    spark.createDataFrame([], alerts.ALERT_SCHEMA).write.partitionBy("acq_date", "batch_id").parquet(root)
    write = alerts.alert_batch_writer(spark, read_zones(spark, sf0001), root)
    later = datetime(2025, 1, 9, tzinfo=UTC)
    for batch, (frp, at) in enumerate([(60.0, None), (90.0, None), (500.0, later)]):
        write(spark.createDataFrame([_detection(frp=frp, **({"received_at": at} if at else {}))], DETECTION_SCHEMA), batch)
    assert [r.frp for r in alerts.read_alerts(spark, root).collect()] == [90.0]


# Archived lines made up for the test: two that mended reading rules accept, one they don't, and a valid one.
LINES = [("f.csv", 1, "-30,5", "-60", "2025-01-05", "80", "12,5"), ("f.csv", 2, "-30", "-60", "05/01/2025", "80", "5"), ("f.csv", 2, "-30", "-60", "05/01/2025", "80", "5"),
         ("f.csv", 3, "-30", "-60", "31/02/2025", "80", "5"), ("f.csv", 4, "-30", "-60", "2025-01-05", "80", "7.5"), ("g.csv", 1, "-30", "-60", "2025-01-05", "9", "7.5")]


def test_redelivered_counts_files_and_copies(spark):
    """Made-up rows: one reading three times in two files, with a missing value, and one twice in the same file."""
    again = [_detection(brightness=None, source_file=f) for f in ("f", "f", "g")]
    rows = spark.createDataFrame([*again, _detection(frp=61.0), _detection(frp=61.0)], DETECTION_SCHEMA)
    assert [(r.frp, r.files, r.copies) for r in redelivered(rows).collect()] == [(60.0, 2, 3)]
