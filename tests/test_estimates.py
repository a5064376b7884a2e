"""Approximate and model-based jobs checked against exact brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from firescope.jobs import estimates


def _tagged(spark, d):
    from firescope.plans import layers
    from firescope.sources.tables import read_detections, read_zones

    return layers.valid_with_province(read_detections(spark, d), read_zones(spark, d))


def test_approx_pixels_close_to_exact(spark, sf001):
    exact = _tagged(spark, sf001).groupBy("province", "acq_date").agg(
        F.count_distinct("latitude", "longitude").alias("exact"))
    got = estimates.approx_distinct_pixels(spark, sf001).join(exact, ["province", "acq_date"])
    rows = got.collect()
    assert all(r.approx_pixels <= r.detections for r in rows)
    weight = sum(r.detections for r in rows)
    good = sum(r.detections for r in rows if abs(r.approx_pixels - r.exact) <= 0.05 * r.exact)
    assert good >= 0.95 * weight


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    values = defaultdict(list)
    for r in _tagged(spark, sf001).select("province", "frp").collect():
        values[r.province].append(r.frp)
    for r in estimates.frp_quantiles_by_zone(spark, sf001).collect():
        v = sorted(values[r.province])
        n = len(v)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sample_rate_per_province_and_repeatable(spark, sf001):
    n = dict(_tagged(spark, sf001).groupBy("province").count().collect())
    a = estimates.stratified_detection_sample(spark, sf001)
    k = dict(a.groupBy("province").count().collect())
    for p, total in n.items():
        assert abs(k.get(p, 0) - 0.01 * total) <= 4 * math.sqrt(0.0099 * total) + 1
    b = estimates.stratified_detection_sample(spark, sf001)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_forecast_matches_numpy(spark, sf001):
    daily = defaultdict(dict)
    rows = _tagged(spark, sf001).groupBy("province", "acq_date").agg(F.sum("frp").alias("s")).collect()
    for r in rows:
        daily[r.province][r.acq_date.toordinal()] = r.s
    lo = min(d for p in daily.values() for d in p)
    hi = max(d for p in daily.values() for d in p)
    got = {(r.province, r.horizon_days): r.forecast_frp
           for r in estimates.province_frp_forecast(spark, sf001).collect()}
    for p, series in daily.items():
        t = np.arange(lo, hi + 1)
        y = np.array([series.get(int(d), 0.0) for d in t])
        slope = np.polyfit(t.astype(float), y, 1)[0]
        level = y[-7:].mean()
        for h in range(1, 8):
            want = max(0.0, level + slope * (h + 3.0))
            assert abs(got[(p, h)] - round(want, 2)) <= 0.011, (p, h)
    assert lo < hi
