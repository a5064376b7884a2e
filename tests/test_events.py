"""Fire events and drone bases checked against brute-force versions.

The brute force links every pair of points within reach directly (bucketed by
grid only to keep the test fast) and unions them; the Spark job never
enumerates pairs.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np

from firescope.config import NATIONAL_BOX
from firescope.functions.geo import in_box
from firescope.jobs import events as jobs
from firescope.operators.components import connected_components
from firescope.plans import events, layers
from firescope.plans.bases import place_bases
from firescope.schema import DETECTION_SCHEMA
from firescope.sources.tables import read_detections

REACH = 0.02 + 1e-9


def brute_force_events(rows):
    pts = defaultdict(lambda: [0, 0.0])
    for la, lo, d, frp in rows:
        k = (la, lo, d.toordinal())
        pts[k][0] += 1
        pts[k][1] += frp
    keys = list(pts)
    parent = list(range(len(keys)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    grid = defaultdict(list)
    for i, (la, lo, d) in enumerate(keys):
        grid[(math.floor(la / 0.02), math.floor(lo / 0.02), d)].append(i)
    for i, (la, lo, d) in enumerate(keys):
        gy, gx = math.floor(la / 0.02), math.floor(lo / 0.02)
        for ey in range(-2, 3):
            for ex in range(-2, 3):
                for ed in (-1, 0, 1):
                    for j in grid.get((gy + ey, gx + ex, d + ed), []):
                        la2, lo2, _ = keys[j]
                        if j > i and abs(la - la2) <= REACH and abs(lo - lo2) <= REACH:
                            a, b = find(i), find(j)
                            if a != b:
                                parent[a] = b
    comp = defaultdict(list)
    for i in range(len(keys)):
        comp[find(i)].append(keys[i])
    out = Counter()
    for ks in comp.values():
        out[(min(k[2] for k in ks), max(k[2] for k in ks), sum(pts[k][0] for k in ks),
             len({(k[0], k[1]) for k in ks}), min(k[0] for k in ks), max(k[0] for k in ks),
             min(k[1] for k in ks), max(k[1] for k in ks))] += 1
    return out


def _have(rows):
    return Counter((r.first_date.toordinal(), r.last_date.toordinal(), r.detections, r.pixels, r.south, r.north,
                    r.west, r.east) for r in rows)


def test_events_match_brute_force(spark, sf0001):
    got = jobs.fire_event_clusters(spark, sf0001).collect()
    rows = layers.valid_readings(read_detections(spark, sf0001)).filter(in_box(NATIONAL_BOX)) \
        .select("latitude", "longitude", "acq_date", "frp").collect()
    assert _have(got) == brute_force_events([tuple(r) for r in rows])
    assert sum(r.detections for r in got) == len(rows)


def _det(lat, lon, d, frp=10.0):
    return (lat, lon, 330.0, 1.0, 1.0, d, "1200", "Aqua", "MODIS", 80, "6.1", 290.0, frp, "D", "t.csv",
            datetime(2025, 1, 20, tzinfo=timezone.utc))


def test_events_edge_cases(spark):
    # Made-up points: exact reach apart, diagonal neighbours, a two-day gap,
    # a chain across cells and repeated rows.
    d1, d2, d4 = date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 4)
    pts = [
        (-30.0, -60.0, d1), (-30.02, -60.0, d1),            # exactly reach apart: one event
        (-31.0, -61.0, d1), (-30.981, -60.981, d2),         # diagonal, next day: one event
        (-32.0, -62.0, d1), (-32.0, -62.0, d4),             # two days apart: two events
        (-33.0, -63.0, d1), (-33.015, -63.015, d1), (-33.03, -63.03, d1), (-33.045, -63.045, d1),  # chain
        (-34.0, -64.0, d1), (-34.0, -64.0, d1),             # repeated row
        (-35.0, -65.0, d1), (-35.021, -65.0, d1),           # just beyond reach: two events
    ]
    df = spark.createDataFrame([_det(a, b, d) for a, b, d in pts], DETECTION_SCHEMA)
    got = events.event_summary(events.event_labels(df)).collect()
    assert _have(got) == brute_force_events([(a, b, d, 10.0) for a, b, d in pts])
    assert len(got) == 8


def test_events_across_blocks_of_ground_and_time(spark):
    """Made-up scattered points, just dense enough for long chains, on both sides of the blocks' edges."""
    chance = np.random.default_rng(5)
    pts = [(round(float(a), 4), round(float(b), 4), date(2025, 1, 1) + timedelta(int(d))) for a, b, d in
           zip(chance.uniform(-30.9, -30, 9000), chance.uniform(-60.9, -60, 9000), chance.integers(0, 40, 9000), strict=True)]
    df = spark.createDataFrame([_det(a, b, d) for a, b, d in pts], DETECTION_SCHEMA)
    got = events.event_summary(events.event_labels(df)).collect()
    assert _have(got) == brute_force_events([(a, b, d, 10.0) for a, b, d in pts])
    assert len(got) > 100


def test_few_links_of_a_large_fire_leave_their_block(spark, monkeypatch):
    """Only nodes on the edges of blocks go through the rounds that join groups."""
    handed = []

    def counted(nodes, edges, *more):
        handed.append(edges.count())
        return connected_components(nodes, edges, *more)

    monkeypatch.setattr(events, "connected_components", counted)
    pts = [(-30 + i * 0.02, -60 + j * 0.02, date(2025, 1, d)) for i in range(40) for j in range(40) for d in (1, 2, 3)]
    df = spark.createDataFrame([_det(a, b, d) for a, b, d in pts], DETECTION_SCHEMA)
    assert events.event_labels(df).select("label").distinct().count() == 1
    assert sum(handed) < len(pts) / 4


def _km(lat, lon, other_lat, other_lon):
    """Distances of all points (rows) to all others (columns)."""
    lat, lon, other_lat, other_lon = (np.radians(np.asarray(x, float)) for x in (lat, lon, other_lat, other_lon))
    a = (np.sin((lat[:, None] - other_lat) / 2) ** 2
         + np.cos(lat[:, None]) * np.cos(other_lat) * np.sin((lon[:, None] - other_lon) / 2) ** 2)
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def _assert_covered_and_thin(points, bases):
    """Every detection has a base of its region in reach, and each base is the only one for some spot."""
    assert sum(b.detections for b in bases) == len(points)
    for region in {p[0] for p in points}:
        own = [b for b in bases if b.region == region]
        lat, lon = zip(*[p[1:] for p in points if p[0] == region], strict=True)
        km = _km(lat, lon, [b.base_latitude for b in own], [b.base_longitude for b in own])
        assert km.min(axis=1).max() <= 25.0 + 1e-3
        # a spot is up to 0.71 km from its detections and in reach as a whole or not at all
        surely = km <= 25.0 - 1.5
        assert not any(surely[:, np.arange(len(own)) != i].any(axis=1).all() for i in range(len(own)))


def test_bases_cover_every_detection(spark, sf0001):
    from firescope.sources.tables import read_zones

    tagged = layers.valid_with_province(read_detections(spark, sf0001), read_zones(spark, sf0001), region=True)
    points = [tuple(p) for p in tagged.select("region", "latitude", "longitude").collect()]
    _assert_covered_and_thin(points, jobs.multi_base_placement(spark, sf0001).collect())


def test_bases_of_dense_and_odd_places(spark):
    """A dense field, far north, both sides of the 180th meridian, a lone fire, and no rows at all."""
    chance = np.random.default_rng(3)
    points = [("a", float(la), float(lo)) for la, lo in zip(chance.uniform(-31, -30, 600), chance.uniform(-61, -60, 600), strict=True)]
    points += [("b", 89.9, 10.0), ("b", 89.9, -170.0), ("b", 0.0, 180.0), ("b", 0.0, -180.0), ("c", -40.0, -65.0), ("c", -40.0, -65.0)]
    rows = spark.createDataFrame(points, "region string, latitude double, longitude double")
    bases = place_bases(rows).collect()
    _assert_covered_and_thin([p for p in points if p[0] != "b"], [b for b in bases if b.region != "b"])
    assert sum(b.detections for b in bases if b.region == "b") == 4
    assert all(b.max_distance_km <= 25 for b in bases)
    assert place_bases(rows.limit(0)).count() == 0


def test_daily_growth_adds_up(spark, sf0001):
    g = jobs.fire_event_daily_growth(spark, sf0001).collect()
    clusters = jobs.fire_event_clusters(spark, sf0001).collect()
    assert sum(r.detections for r in g) == sum(r.detections for r in clusters)
    last = {}
    for r in sorted(g, key=lambda r: (r.event_id, r.acq_date)):
        assert r.cumulative_pixels >= last.get(r.event_id, 0)
        last[r.event_id] = r.cumulative_pixels
    assert sorted(last.values()) == sorted(r.pixels for r in clusters)


def test_growth_names_an_event_by_its_first_day_and_cell(spark):
    """The number holds the day and the cell of the event's smallest node, also when its points lie in two blocks."""
    pts = [(-30.0, -60.0, date(2025, 1, d)) for d in range(1, 32)] + [(-30.01, -60.0, date(2025, 1, 1))]
    df = spark.createDataFrame([_det(a, b, d) for a, b, d in pts], DETECTION_SCHEMA)
    rows = events.event_daily_growth(events.event_labels(df)).collect()
    day = (date(2025, 1, 1) - date(1970, 1, 1)).days
    row, column = min(math.floor(la / REACH) for la, _, _ in pts), math.floor(-60.0 / REACH)
    assert {r.event_id for r in rows} == {day * 10**10 + (row + 50_000) * 10**5 + column + 50_000}
    assert max(r.cumulative_pixels for r in rows) == 2
