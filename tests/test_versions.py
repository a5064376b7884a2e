"""Replaced tables, the published catalog, snapshots and CSV folders with differing headers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from firescope.session import new_run_dir
from firescope.sources import csv_files, versions


def test_a_failed_write_leaves_the_old_version(spark):
    root = new_run_dir(spark, "versions-test")
    assert versions.current_version(spark, root) is None
    assert versions.replace_table(spark.range(5), root).count() == 5

    def fail(folder):
        spark.range(3).write.mode("overwrite").parquet(folder)
        raise RuntimeError("made up for the test")

    with pytest.raises(RuntimeError):
        versions.replace_version(spark, root, fail)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up for the test"))).alias("id"))
    with pytest.raises(Exception, match="made up"):
        versions.replace_table(broken, root)
    held = spark.read.parquet(versions.current_folder(spark, root))
    assert held.count() == 5
    for _ in range(4):  # every version reads the one before, and folders take turns
        held = versions.replace_table(held.union(spark.range(1)), root)
    assert held.count() == 9
    assert len([d for d in os.listdir(root.removeprefix("file:")) if d.startswith("slot")]) == versions.SLOTS


def _tables(spark, rows, zones):
    folder = new_run_dir(spark, "tables-test")
    rows.write.parquet(f"{folder}/detections.parquet")
    zones.write.parquet(f"{folder}/zones.parquet")
    return folder


def test_csv_files_of_a_folder_bind_by_their_own_headers(spark):
    """Deliveries made up for the test; two swap their first columns."""
    folder = new_run_dir(spark, "csv-folder-test")
    for name, text in {"a.csv": "latitude,longitude,frp\n-30,-60,5\n-31,-61,6\n", "b.csv": "longitude,latitude,frp,extra\r\n-60,-30,5,x\r\n", "c.csv": "frp\n7\n", "d.csv": "latitude,longitude\n"}.items():
        with open(os.path.join(folder.removeprefix("file:"), name), "w", newline="") as file:
            file.write(text)
    got = csv_files.read_delivered_csv(spark, folder).select("latitude", "longitude", "frp", "source_file").collect()
    assert sorted(map(tuple, got), key=str) == [(-30.0, -60.0, 5.0, "a.csv"), (-30.0, -60.0, 5.0, "b.csv"), (-31.0, -61.0, 6.0, "a.csv"), (None, None, 7.0, "c.csv")]
    text = csv_files.read_csv_text(spark, folder, ["longitude", "frp"]).collect()
    assert sorted(map(tuple, text), key=str) == [("-60", "5"), ("-60", "5"), ("-61", "6"), (None, "7")]
