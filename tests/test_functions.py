"""Column builders on hand-picked edge values."""

from __future__ import annotations

from datetime import date, datetime, timezone

from firescope.functions.columns import cut, round_half_up, utc_date, week_start
from firescope.functions.rules import acq_hour, pass_label, platform


def _one(spark, values, ddl, expr):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], ddl).select(expr).collect()]


def test_rounding_half_away_from_zero(spark):
    values = [1.005, 2.675, -2.5, 2.5, 0.125, -0.125, None]
    assert _one(spark, values, "v double", round_half_up("v", 2)) == [1.01, 2.68, -2.5, 2.5, 0.13, -0.13, None]
    assert _one(spark, [2.5, -2.5, 0.5], "v double", round_half_up("v", 0)) == [3.0, -3.0, 1.0]


def test_text_cut_counts_characters_not_bytes(spark):
    assert _one(spark, ["Ñacurutú del Río", "abc", None], "v string", cut("v", 5)) == ["Ñacur", "abc", None]


def test_utc_date_and_week_start(spark):
    ts = [datetime(2025, 1, 5, 23, 30, tzinfo=timezone.utc), datetime(2025, 1, 6, 0, 30, tzinfo=timezone.utc)]
    assert _one(spark, ts, "v timestamp", utc_date("v")) == [date(2025, 1, 5), date(2025, 1, 6)]
    days = [date(2025, 1, 5), date(2025, 1, 6), date(2025, 1, 12)]
    assert _one(spark, days, "v date", week_start("v")) == [date(2024, 12, 30), date(2025, 1, 6), date(2025, 1, 6)]


def test_platform_pass_and_hour(spark):
    sats = [" Aqua", "AQUA", "terra ", "Terra-EOS-AM1-reprocessed", "NOAA-20", None]
    assert _one(spark, sats, "v string", platform("v")) == ["Aqua", "Aqua", "Terra", "Terra", "Other", "Other"]
    assert _one(spark, ["d", " N ", None], "v string", pass_label("v")) == ["D", "N", None]
    times = ["0412", "412", " 5 ", "2359", "12:30", "", None]
    assert _one(spark, times, "v string", acq_hour("v")) == [4, 4, 0, 23, None, None, None]
