"""Sources and sinks: round trips in fresh folders, replacement semantics,
partition-scoped overwrites, idempotent merges and table defaults."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from firescope.plans import layers
from firescope.schema import BRONZE_SCHEMA, DETECTION_SCHEMA
from firescope.sources import catalog, csv_files
from firescope.sources.partitioned import write_date_partitions
from firescope.sources.tables import read_detections


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="firescope-test-")


def test_quarantine_folder_is_replaced_even_when_empty(spark, sf0001):
    path = os.path.join(_fresh(), "quarantine")
    det = read_detections(spark, sf0001)
    csv_files.write_csv(layers.rejected(det), path)
    assert csv_files.read_csv_typed(spark, path, BRONZE_SCHEMA).count() > 0
    csv_files.write_csv(layers.rejected(det.limit(0)), path)
    assert csv_files.read_csv_typed(spark, path, BRONZE_SCHEMA).count() == 0


def test_csv_round_trip_keeps_spaces_commas_accents_and_nulls(spark):
    # Made-up row with awkward text for the round trip.
    row = (-30.5, None, 300.25, 1.0, 1.0, date(2025, 1, 2), " 412", "Terra, EOS ", "MODIS", 80, 'v"6.1"', 290.0,
           12.5, "Día", "entrega.csv", datetime(2025, 1, 3, 4, 5, 6, 789000, tzinfo=timezone.utc))
    df = spark.createDataFrame([row], DETECTION_SCHEMA)
    path = os.path.join(_fresh(), "out")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv_typed(spark, path, DETECTION_SCHEMA)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_csv_binds_columns_by_header_name(spark):
    path = os.path.join(_fresh(), "in")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("frp,extra,latitude,acq_date\n12.5,x,-30.1,2025-01-02\nNA,y,,2025-02-30\n")
    back = csv_files.read_csv_typed(spark, path, DETECTION_SCHEMA.__class__(
        [DETECTION_SCHEMA["latitude"], DETECTION_SCHEMA["acq_date"], DETECTION_SCHEMA["frp"]]))
    assert [tuple(r) for r in back.collect()] == [(-30.1, date(2025, 1, 2), 12.5), (None, None, None)]


def test_bronze_table_defaults_fill_missing_lineage(spark, sf0001):
    name = "bronze_defaults_test"
    catalog.create_bronze_table(spark, name, os.path.join(_fresh(), "bronze"))
    rows = layers.valid_readings(read_detections(spark, sf0001)).limit(3)
    catalog.insert_without_lineage(spark, name, rows)
    got = spark.table(name).select("validation_status", "ingested_at", "processing_date").collect()
    assert len(got) == 3 and all(r.validation_status == "valid" and r.ingested_at and r.processing_date for r in got)
    catalog.replace_table_contents(layers.bronze(read_detections(spark, sf0001)), name)
    assert spark.table(name).count() == layers.bronze(read_detections(spark, sf0001)).count()
    assert spark.table(name).filter(F.col("validation_status") != "valid").count() == 0


def test_delivered_csv_parses_like_the_archive(spark):
    import pytest

    folder = os.path.join(_fresh(), "delivery")
    os.makedirs(folder)
    # Made-up delivery with a decimal comma, a fractional confidence, an
    # impossible date and a missing-value token.
    with open(os.path.join(folder, "fire_a.csv"), "w") as f:
        f.write("latitude,longitude,acq_date,confidence,frp,satellite\n"
                "-30.5,-60.25,2025-01-02,85.0,12.5, Aqua\n"
                '"-30,5",-60.25,2025-02-30,85.5,NA,Terra\n')
    rows = {r.satellite: r for r in csv_files.read_delivered_csv(spark, folder).collect()}
    good, bad = rows[" Aqua"], rows["Terra"]
    assert (good.latitude, good.longitude, good.acq_date, good.confidence, good.frp, good.source_file) == \
        (-30.5, -60.25, date(2025, 1, 2), 85, 12.5, "fire_a.csv")
    assert (bad.latitude, bad.longitude, bad.acq_date, bad.confidence, bad.frp) == (None, -60.25, None, None, None)
    assert good.received_at is not None
    with pytest.raises(ValueError):
        csv_files.read_delivered_csv(spark, folder, strict=True)


def test_csv_export_is_cut_into_files_of_bounded_length(spark, monkeypatch):
    """A file is read by one task, so one long writing task must not make one long file."""
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    path = os.path.join(_fresh(), "out")
    csv_files.write_csv(spark.range(25).coalesce(1).selectExpr("id", "'a\nb' as note"), path)
    assert len(glob.glob(f"{path}/*.csv")) == 3
    assert sorted(int(r.id) for r in csv_files.read_csv_text(spark, path, ["id", "note"]).collect() if r.note == "a\nb") == list(range(25))


def test_date_partitions_are_gathered_before_writing(spark):
    """Rows of a date that are spread over many tasks end up in one file while they are few."""
    path = os.path.join(_fresh(), "bronze")
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "date_add(date'2025-01-01', cast(id % 4 as int)) as acq_date")
    write_date_partitions(rows, path)
    assert len(glob.glob(f"{path}/acq_date=*/*.parquet")) == 4
    assert spark.read.parquet(path).count() == 400
