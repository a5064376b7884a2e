"""Property tests: operators against plain Python definitions on generated input.

The inputs are generated for the tests: random boxes with distinct priorities
and points on and off their edges; rows with repeated keys, NULLs, NaNs and
fully tied copies.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from firescope.config import FireConfig
from firescope.operators.zones import with_province
from firescope.plans import layers
from firescope.schema import DETECTION_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

quarter = st.integers(-8, 8).map(lambda i: i * 0.25)


@st.composite
def boxes(draw):
    n = draw(st.integers(1, 6))
    out = []
    for i in range(n):
        s, w = draw(quarter), draw(quarter)
        out.append((100 + i, i + 1, f"z{i % 4}", draw(st.sampled_from(["A", "B", None])),
                    s, s + draw(st.integers(0, 8)) * 0.25, w, w + draw(st.integers(0, 8)) * 0.25))
    return out


def first_match(pt, bx):
    hits = [b for b in sorted(bx, key=lambda b: b[1]) if b[4] <= pt[0] <= b[5] and b[6] <= pt[1] <= b[7]]
    return hits[0] if hits else None


@SETTINGS
@given(bx=boxes(), pts=st.lists(st.tuples(quarter, quarter), min_size=1, max_size=25),
       cell=st.sampled_from([0.25, 0.5, 1.0, 3.0]), unrolled=st.booleans())
def test_zone_lookup_is_first_match(spark, bx, pts, cell, unrolled):
    import firescope.operators.zones as zones_module

    zones = spark.createDataFrame(bx, "zone_id bigint, priority int, zone string, region string, "
                                      "south double, north double, west double, east double")
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    before = zones_module.UNROLL_LIMIT
    zones_module.UNROLL_LIMIT = 16 if unrolled else 0
    try:
        got = {(r.latitude, r.longitude): (r.zone_id, r.province, r.region) for r in
               with_province(df, zones, FireConfig(zone_cell_degrees=cell), region="region",
                             zone_id="zone_id").collect()}
    finally:
        zones_module.UNROLL_LIMIT = before
    for p in pts:
        b = first_match(p, bx)
        if b is None:
            label = "Patagonia" if p[0] <= -35 else "Norte" if p[0] > -28 else "Pampa"
            assert got[p] == (None, label, "Patagonia")
        else:
            assert got[p] == (b[0], b[2], b[3] or "Patagonia")


row_values = st.tuples(
    st.sampled_from([date(2025, 1, 1), date(2025, 1, 2), None]),
    st.sampled_from([-30.0, -31.5, None]),
    st.sampled_from(["0412", "412", "1405", None]),
    st.sampled_from(["Aqua", "Terra", None]),
    st.sampled_from([1.0, 2.5, None]),
)


reading = st.tuples(
    st.sampled_from([-30.0, None, math.nan]),
    st.sampled_from([-60.0, None, math.nan]),
    st.sampled_from([date(2025, 1, 1), None]),
    st.sampled_from([None, 0, 30, 31, 80, 100]),
    st.sampled_from([None, math.nan, -1.0, 0.0, 0.5, 25.0, 50.0]),
)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=30))
def test_split_puts_every_row_on_exactly_one_side(spark, rows):
    received = datetime(2025, 1, 3, tzinfo=timezone.utc)
    full = [(la, lo, 300.0, 1.0, 1.0, d, "1200", "Aqua", "MODIS", c, "6.1", 290.0, f, "D", "p.csv", received)
            for la, lo, d, c, f in rows]
    df = spark.createDataFrame(full, DETECTION_SCHEMA)
    v = layers.validated(df).select("validation_status", "data_quality_score").collect()
    assert len(v) == len(rows)

    def ok(la, lo, d, c, f):
        present = [x is not None and not (isinstance(x, float) and math.isnan(x)) for x in (la, lo, f)]
        return all(present) and d is not None and c is not None and c > 30 and f > 0

    want_valid = sum(ok(*r) for r in rows)
    assert sum(r.validation_status == "valid" for r in v) == want_valid
    assert layers.bronze(df).count() == want_valid
    assert all((r.data_quality_score == 0) == (r.validation_status == "rejected") for r in v)


def test_column_profile_counts_signed_zero_once(spark):
    from firescope.plans.audits import column_profile

    # Made-up readings: two zeros of opposite sign, a NaN and a NULL.
    df = spark.createDataFrame([(0.0,), (-0.0,), (math.nan,), (None,)], "frp double")
    row = column_profile(df, ["frp"]).first()
    assert (row.rows, row.nulls, row.nans, row.distinct_values) == (4, 1, 1, 2)
