"""Station rollout, burned area, next-day risk, merged history and samples against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from firescope.jobs import events, reports
from firescope.plans import layers
from firescope.plans.burned_area import DENSE, STEPS, _covered_km2, _row_km2, burned_area
from firescope.plans.estimates import bernoulli_sample
from firescope.plans.next_day import next_day_risk
from firescope.plans.stations import SiteGrid, reached_patches, rollout_plan
from firescope.sources.tables import read_detections


def _km(lat1, lon1, lat2, lon2):
    a = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.minimum(1, np.sqrt(a)))


def test_rollout_equals_brute_force(spark, sf0001):
    valid = layers.valid_readings(read_detections(spark, sf0001))
    got = events.station_rollout_plan(spark, sf0001).collect()
    rows = valid.filter("latitude between -55 and -21 and longitude between -73 and -53").select("latitude", "longitude", "frp").toPandas()
    lat, lon, frp = rows.latitude.to_numpy(), rows.longitude.to_numpy(), rows.frp.to_numpy()
    sites = [(-54.875 + 0.25 * i, -72.875 + 0.25 * j) for i in range(136) for j in range(80)]
    reach = {s: near for s in sites if (near := frozenset(np.flatnonzero(_km(lat, lon, *s) <= 25).tolist()))}
    left, covered = set(range(len(frp))), 0.0
    for order, r in enumerate(got, 1):
        gains = {s: round(math.fsum(frp[i] for i in near & left), 2) for s, near in reach.items()}
        best = min(gains, key=lambda s: (-gains[s], s))
        new = reach[best] & left
        left -= new
        covered += math.fsum(frp[i] for i in new)
        assert (r.build_order, r.latitude, r.longitude, r.new_detections) == (order, *best, len(new))
        assert abs(r.new_frp - gains[best]) < 0.011 and abs(r.covered_share - covered / frp.sum()) < 1e-9
    assert len(got) == 20
    assert rollout_plan(valid.limit(0)).count() == 0
    few = rollout_plan(valid.filter("latitude between -55 and -21 and longitude between -73 and -53").limit(1)).collect()
    assert [(r.build_order, r.new_detections, r.covered_share) for r in few] == [(1, 1, 1.0)]


def test_burned_area_counts_every_spot_once(spark):
    height = 1 / 111.32
    rows = [("one", -30.0, -60.0, 1.0, 1.0)] * 3 + [("two", -30.0, -60.0, 1.0, 1.0), ("two", -30.0 + height / 2, -60.0, 1.0, 1.0)]
    rows += [("far", -40.0, -60.0, 2.0, 3.0), ("far", -41.0, -60.0, None, float("nan")), ("far", -42.0, -60.0, -1.0, 0.0), ("wide", -50.02, -70.01, 30.0, 20.0)]
    got = burned_area(spark.createDataFrame(rows, "province string, latitude double, longitude double, scan double, track double")).collect()
    expected = {"one": (3, 1.0), "two": (2, 1.5), "far": (3, 8.0), "wide": (1, 600.0)}
    assert {r.province: r.area_afectada_km2 for r in got} == {p: n for p, (n, _) in expected.items()}
    assert all(abs(r.burned_km2 / expected[r.province][1] - 1) < 0.004 for r in got)


def test_burned_area_equals_a_raster(spark):
    chance = np.random.default_rng(3)
    rows = [("p", -30 + y, -60 + x, s, t) for y, x, s, t in zip(*chance.uniform(0, 0.12, (2, 300)), chance.uniform(1, 3, 300), chance.uniform(1, 2, 300), strict=True)]
    got = burned_area(spark.createDataFrame([tuple(map(lambda v: v if isinstance(v, str) else float(v), r)) for r in rows], "province string, latitude double, longitude double, scan double, track double")).first()
    ys, xs = np.meshgrid(np.arange(-30.05, -29.8, 0.0005), np.arange(-60.05, -59.8, 0.0005), indexing="ij")
    covered = np.zeros(ys.shape, bool)
    for _, lat, lon, scan, track in rows:
        covered |= (abs(ys - lat) <= track / 2 / 111.32) & (abs(xs - lon) <= scan / 2 / (111.32 * math.cos(math.radians(lat))))
    assert abs(got.burned_km2 / ((0.0005 * 111.32) ** 2 * (covered * np.cos(np.radians(ys))).sum()) - 1) < 0.01


def test_burned_area_of_a_dense_tile():
    """So many pixels in part of a tile that its fields are looked at one by one."""
    chance = np.random.default_rng(5)
    south, west = chance.integers(0, 1200, (2, 900))
    north, east = south + chance.integers(100, 700, 900), west + chance.integers(100, 900, 900)
    covered = np.zeros((STEPS, STEPS), bool)
    for s, n, w, e in zip(south, north, west, east, strict=True):
        covered[s:n, w:e] = True
    assert len(south) > DENSE
    exact = np.diff(_row_km2(-700, np.arange(STEPS + 1))) @ covered.sum(axis=1)
    assert math.isclose(_covered_km2(-700, south, north, west, east), exact, rel_tol=1e-9)


def test_burned_area_cuts_pixels_once(spark, capsys):
    """Each row is cut into tiles by a single pass, in latitude and in longitude."""
    burned_area(spark.createDataFrame([("p", -30.0, -60.0, 1.0, 1.0)], "province string, latitude double, longitude double, scan double, track double")).explain()
    assert capsys.readouterr().out.count("Generate explode") == 2


def test_burned_area_on_a_table(spark, sf0001):
    rows = {r.province: r for r in reports.province_burned_area(spark, sf0001).collect()}
    summed = {r.province: r.area_afectada_km2 for r in reports.province_metrics(spark, sf0001).collect()}
    assert {p: r.area_afectada_km2 for p, r in rows.items()} == summed


def test_next_day_risk_finds_fires_and_knows_no_future(spark, sf001):
    valid = layers.valid_readings(read_detections(spark, sf001))
    got = events.next_day_fire_risk(spark, sf001).toPandas()
    assert len(got) == 14 * 136 * 80 and (got.expected_detections >= 0).all()
    shares = [day.nlargest(544, "expected_detections").detections.sum() / day.detections.sum() for _, day in got.groupby("acq_date") if day.detections.sum()]
    assert np.mean(shares) >= 0.3
    split = date(2025, 2, 20)
    changed = next_day_risk(valid.filter(F.col("acq_date") < F.lit(split)), date(2025, 2, 15), date(2025, 2, 28)).toPandas()
    keys = ["acq_date", "cell_south", "cell_west"]
    both = got[got.acq_date <= split].merge(changed, on=keys)
    assert len(both) == 6 * 136 * 80
    assert (both.expected_detections_x == both.expected_detections_y).all()
    inside = valid.filter(F.col("acq_date").between(F.lit(split), F.lit(split + timedelta(8))) & F.expr("latitude >= -55 and latitude < -21 and longitude >= -73 and longitude < -53"))
    assert got[got.acq_date >= split].detections.sum() == inside.count()


@pytest.mark.parametrize("parts", [1, 7])
def test_copies_are_sampled_each_for_itself(spark, parts):
    rows = spark.range(40_000).selectExpr("if(id < 20000, 0, id) as v", "'p' as province").repartition(parts)
    kept = sorted(r.v for r in bernoulli_sample(rows, 0.01, 5).collect())
    copies = kept.count(0)
    assert 130 <= copies <= 270 and 130 <= len(kept) - copies <= 270
    assert kept == sorted(r.v for r in bernoulli_sample(rows.repartition(3), 0.01, 5).collect())


def test_places_know_every_site_within_reach(spark):
    """Made-up places all over the grid and on its edges, against the distance to every site."""
    chance, grid = np.random.default_rng(5), SiteGrid()
    places = [*zip(chance.uniform(-55, -21, 300).tolist(), chance.uniform(-73, -53, 300).tolist(), strict=True),
              (-55.0, -73.0), (-55.0, -53.0), (-21.0, -73.0), (-21.0, -53.0), (-54.875, -72.875)]
    rows = spark.createDataFrame([(*p, float(i + 1)) for i, p in enumerate(places)], "latitude double, longitude double, frp double")
    lat, lon = np.array([grid.place(s) for s in range(grid.rows * grid.columns)]).T
    want = Counter(tuple(np.flatnonzero(_km(*p, lat, lon) <= 25.0).tolist()) for p in places)
    assert {tuple(r.sites): r.n for r in reached_patches(rows, grid, 25.0).collect()} == want
