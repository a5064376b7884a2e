"""Streaming jobs on a small inbox of delivery files written by the test.

The deliveries are made up for the test: three files arrive first, a fourth
(with a row acquired days earlier) arrives after the first run stopped.
"""

from __future__ import annotations

import os
import time
from datetime import date, datetime, timedelta, timezone

from firescope.schema import DETECTION_SCHEMA
from firescope.streaming import hourly, ingest

T0 = datetime(2025, 1, 10, 12, 0, tzinfo=timezone.utc)


def _row(day, hhmm, frp, conf, name, received, lat=-30.0, lon=-60.0):
    return (lat, lon, 330.0, 1.0, 1.0, day, hhmm, "Aqua", "MODIS", conf, "6.1", 290.0, frp, "D", name, received)


def _deliver(spark, inbox, name, rows, rank):
    path = os.path.join(inbox, name)
    spark.createDataFrame(rows, DETECTION_SCHEMA).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + rank
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _files(spark, inbox):
    d1, d2 = date(2025, 1, 9), date(2025, 1, 10)
    _deliver(spark, inbox, "f1", [_row(d1, "0412", 60.0, 90, "f1", T0), _row(d1, "412", 10.0, 20, "f1", T0)], 1)
    _deliver(spark, inbox, "f2", [_row(d2, "1405", 25.0, 55, "f2", T0 + timedelta(hours=1))] * 2, 2)
    _deliver(spark, inbox, "f3", [_row(d2, "1410", float("nan"), 90, "f3", T0 + timedelta(hours=2))], 3)


def test_ingest_resumes_and_counts_each_row_once(spark, tmp_path):
    inbox, out, ckpt = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(inbox)
    _files(spark, inbox)
    ingest.start_ingest(spark, inbox, out, ckpt, max_files_per_batch=1).awaitTermination()
    first = ingest.read_ingested(spark, out)
    assert first.count() == 5
    late = [_row(date(2025, 1, 2), "0100", 80.0, 85, "f4_late", T0 + timedelta(days=3))]
    _deliver(spark, inbox, "f4", late, 4)
    ingest.start_ingest(spark, inbox, out, ckpt, max_files_per_batch=1).awaitTermination()
    rows = ingest.read_ingested(spark, out).collect()
    assert len(rows) == 6
    status = sorted((r.source_file, r.validation_status, r.data_quality_score) for r in rows)
    assert status == [("f1", "rejected", 0), ("f1", "valid", 100), ("f2", "valid", 75), ("f2", "valid", 75),
                      ("f3", "rejected", 0), ("f4_late", "valid", 100)]
    assert all(r.frp is None for r in rows if r.source_file == "f3")


def test_hourly_windows_take_late_rows(spark, tmp_path):
    from firescope.sources.tables import read_zones

    inbox, out, ckpt = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(inbox)
    _files(spark, inbox)
    zones = read_zones(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    hourly.start_hourly_counts(spark, inbox, zones, out, ckpt, max_files_per_batch=1).awaitTermination()
    late = [_row(date(2025, 1, 2), "0100", 80.0, 85, "f4_late", T0 + timedelta(days=3))]
    _deliver(spark, inbox, "f4", late, 4)
    hourly.start_hourly_counts(spark, inbox, zones, out, ckpt, max_files_per_batch=1).awaitTermination()
    got = {(r.window_start.replace(tzinfo=None) if r.window_start.tzinfo is None else
            r.window_start.astimezone(timezone.utc).replace(tzinfo=None)): (r.detections, r.total_frp)
           for r in hourly.read_hourly_counts(spark, out).collect()}
    assert sum(v[0] for v in got.values()) == 4
    assert sorted(v for v in got.values()) == [(1, 60.0), (1, 80.0), (2, 50.0)]


def test_alert_once_per_detection_even_when_resent(spark, tmp_path):
    from firescope.sources.tables import read_zones
    from firescope.streaming import alerts

    inbox, out, ckpt = str(tmp_path / "inbox"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    os.makedirs(inbox)
    d = date(2025, 1, 9)
    hot = _row(d, "0412", 70.0, 90, "a1", T0)
    _deliver(spark, inbox, "a1", [hot, _row(d, "0412", 55.0, 90, "a1", T0)], 1)
    # The same detection re-sent later, plus one outside the national box.
    resent = _row(d, "0412", 70.0, 90, "a2_resend", T0 + timedelta(days=1))
    outside = _row(d, "0500", 90.0, 90, "a2_resend", T0 + timedelta(days=1), lat=-10.0)
    zones = read_zones(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    alerts.start_alerts(spark, inbox, zones, out, ckpt, max_files_per_batch=1).awaitTermination()
    _deliver(spark, inbox, "a2", [resent, outside], 2)
    alerts.start_alerts(spark, inbox, zones, out, ckpt, max_files_per_batch=1).awaitTermination()
    rows = alerts.read_alerts(spark, out).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.acq_time, r.frp) == ("0412", 70.0)
    # The test session runs in UTC, so collected timestamps are UTC wall times.
    assert r.alerted_at.replace(tzinfo=None) == T0.replace(tzinfo=None)


def test_streaming_daily_summary_equals_the_batch_summary(spark, tmp_path):
    from collections import Counter

    from firescope.plans import layers, reports
    from firescope.sources.tables import read_zones
    from firescope.streaming import daily

    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _files(spark, inbox)
    zones = read_zones(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    bronze_root, summary_root, ckpt = str(tmp_path / "b"), str(tmp_path / "s"), str(tmp_path / "c")
    daily.start_daily_summary(spark, inbox, zones, bronze_root, summary_root, ckpt, max_files_per_batch=1) \
        .awaitTermination()
    late = [_row(date(2025, 1, 9), "0300", 40.0, 85, "f4_late", T0 + timedelta(days=3))]
    _deliver(spark, inbox, "f4", late, 4)
    daily.start_daily_summary(spark, inbox, zones, bronze_root, summary_root, ckpt, max_files_per_batch=1) \
        .awaitTermination()
    every = spark.read.option("recursiveFileLookup", "true").parquet(inbox)
    batch = reports.daily_summary(layers.enriched(layers.bronze(every), zones), order=False)
    assert Counter(map(tuple, daily.read_summary(spark, summary_root).collect())) == \
        Counter(map(tuple, batch.collect()))
