"""Results do not depend on the session time zone: dates of instants are UTC
dates, weeks start on Monday, acquisition hours are UTC hours."""

from __future__ import annotations

import pytest

from compare import assert_same
from firescope.jobs import delivery, trends


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("module,job", [
    (delivery, "late_arrival_profile"), (delivery, "file_delivery_audit"), (delivery, "grid_heatmap"),
    (delivery, "late_row_reconciliation"), (trends, "weekly_region_rollup"),
])
def test_same_result_in_any_session_zone(spark, sf0001, far_zone, module, job):
    assert_same(getattr(module, job)(spark, sf0001), getattr(module, job.upper() + "_SQL"), sf0001)
