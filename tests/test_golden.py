"""Hand-derived expectations on small inputs built by the tests.

The ten detections below are made up for the tests.  They exercise every
validity rule, the score and intensity bands, first-match zones, the fallback
label, text ordering of acq_time and the station arithmetic.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from firescope.plans import layers, reports
from firescope.plans.geography import zone_lookup_points
from firescope.schema import DETECTION_SCHEMA

RECEIVED = datetime(2024, 1, 4, 6, 0, tzinfo=timezone.utc)

# Province boxes of the published reports, in match order:
# (priority, name, south, north, west, east, region).
PROVINCE_BOXES = [
    (1, "Buenos Aires", -41.0, -33.5, -63.5, -56.5, "Pampa"),
    (2, "Córdoba", -35.0, -29.5, -65.5, -61.5, "Pampa"),
    (3, "Santa Fe", -34.5, -28.0, -62.5, -58.5, "Pampa"),
    (4, "Entre Ríos", -34.0, -30.0, -60.0, -57.5, "Pampa"),
    (5, "Corrientes", -30.5, -27.0, -59.0, -56.0, "Norte"),
    (6, "Misiones", -28.0, -25.5, -56.0, -53.5, "Norte"),
    (7, "Chaco", -28.0, -24.0, -63.0, -58.5, "Norte"),
    (8, "Formosa", -26.5, -24.0, -60.0, -57.5, "Norte"),
    (9, "Salta", -26.0, -22.0, -66.0, -63.5, "Norte"),
    (10, "Jujuy", -24.5, -21.5, -66.0, -64.0, "Norte"),
    (11, "Tucumán", -28.5, -26.0, -66.0, -64.0, "Norte"),
    (12, "Santiago del Estero", -30.0, -24.0, -65.0, -61.0, "Norte"),
    (13, "Catamarca", -29.0, -24.0, -67.5, -64.5, "Norte"),
    (14, "La Rioja", -32.0, -28.0, -68.0, -65.5, "Patagonia"),
    (15, "San Juan", -32.0, -28.0, -70.0, -67.5, "Patagonia"),
    (16, "Mendoza", -37.0, -32.0, -70.0, -67.0, "Patagonia"),
    (17, "San Luis", -35.0, -32.0, -67.0, -64.5, "Patagonia"),
    (18, "La Pampa", -39.0, -35.0, -67.0, -62.0, "Patagonia"),
    (19, "Neuquén", -40.0, -36.0, -71.0, -68.0, "Patagonia"),
    (20, "Río Negro", -42.0, -38.0, -71.0, -62.0, "Patagonia"),
    (21, "Chubut", -46.0, -42.0, -72.0, -64.0, "Patagonia"),
    (22, "Santa Cruz", -52.0, -46.0, -73.0, -65.0, "Patagonia"),
    (23, "Tierra del Fuego", -55.0, -52.0, -73.0, -65.0, "Patagonia"),
]


def zones_df(spark):
    rows = [(1000 + p, p, name, region, s, n, w, e) for p, name, s, n, w, e, region in PROVINCE_BOXES]
    return spark.createDataFrame(
        rows, "zone_id bigint, priority int, zone string, region string, south double, north double, "
              "west double, east double")


def det(lat, lon, bright, scan, track, d, t, sat, conf, t31, frp, dn):
    return (lat, lon, bright, scan, track, d, t, sat, "MODIS", conf, "6.1NRT", t31, frp, dn, "golden.csv", RECEIVED)


GOLDEN = [
    det(-37.0, -60.0, 320.0, 1.0, 1.0, date(2024, 1, 1), "412", "Terra", 80, 290.0, 50.0, "N"),
    det(-37.0, -60.0, 330.0, 1.0, 1.0, date(2024, 1, 1), "1405", "Terra", 79, 295.0, 20.0, "D"),
    det(-38.0, -59.0, 310.0, 2.0, 1.5, date(2024, 1, 1), "1405", "Terra", 31, 300.0, 10.0, "D"),
    det(-23.0, -65.0, 400.0, 1.0, 1.0, date(2024, 1, 2), "1730", "Aqua", 50, 305.0, 1000.0, "D"),
    det(-10.0, -50.0, 350.0, 1.0, 1.0, date(2024, 1, 2), "1735", "Aqua", 49, 301.0, 500.0, "D"),
    det(-37.0, -60.0, 320.0, 1.0, 1.0, date(2024, 1, 3), "1400", "Terra", 90, 290.0, 0.0, "D"),
    det(-37.0, -60.0, 320.0, 1.0, 1.0, date(2024, 1, 3), "1401", "Terra", 30, 290.0, 5.0, "D"),
    det(None, -60.0, 320.0, 1.0, 1.0, date(2024, 1, 3), "1402", "Terra", 90, 290.0, 5.0, "D"),
    det(-37.0, None, 320.0, 1.0, 1.0, None, "1403", "Terra", 90, 290.0, 5.0, "D"),
    det(-37.0, -60.0, 320.0, 1.0, 1.0, date(2024, 1, 3), "1404", "Terra", 90, 290.0, float("nan"), "D"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, DETECTION_SCHEMA)


def test_split_keeps_every_row_once(golden):
    v = layers.validated(golden).groupBy("validation_status").count()
    assert {r[0]: r[1] for r in v.collect()} == {"valid": 5, "rejected": 5}
    scores = sorted(r[0] for r in layers.bronze(golden).select("data_quality_score").collect())
    assert scores == [50, 50, 75, 75, 100]
    rej = layers.rejected(golden).select("data_quality_score").distinct().collect()
    assert [r[0] for r in rej] == [0]


def test_geofenced_and_cleaned(golden):
    g = layers.geofenced(golden)
    assert g.count() == 4
    c = layers.cleaned(g).select("acq_time", "latitude", "intensity_level", "fire_id").collect()
    got = sorted((r.latitude, r.acq_time, r.intensity_level, r.fire_id) for r in c)
    assert got == [(-38.0, "1405", "Baja", 1), (-37.0, "1405", "Media", 1), (-37.0, "412", "Alta", 2),
                   (-23.0, "1730", "Alta", 1)]


def test_enriched_labels(spark, golden):
    e = layers.enriched(layers.bronze(golden), zones_df(spark)).collect()
    got = sorted((r.confidence, r.province, r.region, r.intensity_level, r.fire_id, r.country) for r in e)
    assert got == [
        (31, "Buenos Aires", "Pampa", "Baja", 1, "Argentina"),
        (49, "Norte", "Patagonia", "Alta", 1, "Argentina"),
        (50, "Salta", "Norte", "Alta", 1, "Argentina"),
        (79, "Buenos Aires", "Pampa", "Media", 1, "Argentina"),
        (80, "Buenos Aires", "Pampa", "Alta", 2, "Argentina"),
    ]


def test_daily_summary(spark, golden):
    e = layers.enriched(layers.bronze(golden), zones_df(spark))
    rows = [tuple(r) for r in reports.daily_summary(e).collect()]
    assert rows == [
        (date(2024, 1, 2), "Aqua", "Norte", "Patagonia", 1, 1, 500.0, 500.0, 500.0, 1, 0, 0, 49.0, 50.0, 350.0,
         301.0),
        (date(2024, 1, 2), "Aqua", "Salta", "Norte", 1, 1, 1000.0, 1000.0, 1000.0, 1, 0, 0, 50.0, 75.0, 400.0, 305.0),
        (date(2024, 1, 1), "Terra", "Buenos Aires", "Pampa", 3, 2, 26.67, 50.0, 80.0, 1, 1, 1, 63.3, 75.0, 320.0,
         295.0),
    ]


def test_regional_risk(spark, golden):
    e = layers.enriched(layers.bronze(golden), zones_df(spark))
    rows = [tuple(r) for r in reports.regional_risk(e).collect()]
    assert rows == [
        ("Salta", 1, 1, 1000.0, 1000.0, 50.0, 1000.0, -23.0, -65.0, 25, 60, 25, 15, "Alta",
         "POINT(-65.000000 -23.000000)", -90.0, -40.0, -48.0, 2.0),
        ("Norte", 1, 1, 500.0, 500.0, 49.0, 500.0, -10.0, -50.0, 25, 60, 25, 15, "Media",
         "POINT(-50.000000 -10.000000)", -75.0, -25.0, -35.0, 15.0),
        ("Buenos Aires", 3, 3, 80.0, 26.67, 63.3, 50.0, -37.125, -59.875, 25, 60, 25, 15, "Baja",
         "POINT(-59.875000 -37.125000)", -84.875, -34.875, -62.125, -12.125),
    ]


def test_geofenced_append_doubles_in_box_rows(spark, golden):
    both = layers.with_geofenced_append(golden)
    assert both.count() == 9
    e = layers.enriched(both, zones_df(spark))
    risk = {r.province: r for r in reports.regional_risk(e).collect()}
    assert risk["Buenos Aires"].total_incendios == 6 and risk["Buenos Aires"].intensidad_ponderada == 160.0
    assert risk["Salta"].total_incendios == 2 and risk["Salta"].intensidad_ponderada == 2000.0
    assert risk["Norte"].total_incendios == 1
    daily = {r.province: r for r in reports.daily_summary(e).collect()}
    assert daily["Buenos Aires"].unique_fires == 4


# Points (latitude, longitude) and the label the ordered boxes give them,
# including overlaps, shared edges and the three fallback bands.
BOUNDARY_POINTS = {
    "Buenos Aires": [(-37, -60), (-34, -62), (-33.5, -60)],
    "Córdoba": [(-32, -64), (-31, -62)],
    "Santa Fe": [(-31, -60.5), (-32, -58.5), (-33.499999, -60)],
    "Entre Ríos": [(-32, -58)],
    "Corrientes": [(-28.5, -57.5), (-27.5, -56)],
    "Misiones": [(-27, -54.5)],
    "Chaco": [(-27, -60.5), (-25, -59)],
    "Formosa": [(-25, -58)],
    "Salta": [(-25, -65.5), (-22, -65)],
    "Jujuy": [(-21.75, -65)],
    "Tucumán": [(-27, -65.25)],
    "Santiago del Estero": [(-28.5, -63.5)],
    "Catamarca": [(-27, -67)],
    "La Rioja": [(-30, -67), (-30, -67.75)],
    "San Juan": [(-30, -69)],
    "Mendoza": [(-34, -68.5), (-36.5, -69)],
    "San Luis": [(-33.5, -66)],
    "La Pampa": [(-37, -65)],
    "Neuquén": [(-38.5, -70)],
    "Río Negro": [(-40.5, -67), (-42, -68)],
    "Chubut": [(-44, -68), (-46, -68)],
    "Santa Cruz": [(-49, -70), (-52, -68)],
    "Tierra del Fuego": [(-54, -68)],
    "Patagonia": [(-45, -60), (-35, -55)],
    "Norte": [(-22, -55)],
    "Pampa": [(-32, -55), (-28, -53.25)],
}


@pytest.mark.parametrize("cell", [1.0, 0.25, 3.0])
def test_first_match_zone_boundaries(spark, cell):
    from firescope.config import FireConfig

    pts = [(float(a), float(b)) for pts in BOUNDARY_POINTS.values() for a, b in pts]
    rows = [det(a, b, 300.0, 1.0, 1.0, date(2024, 1, 1), "1200", "Aqua", 90, 290.0, 10.0, "D") for a, b in pts]
    df = spark.createDataFrame(rows, DETECTION_SCHEMA)
    got = {(r.latitude, r.longitude): r.province
           for r in zone_lookup_points(df, zones_df(spark), FireConfig(zone_cell_degrees=cell)).collect()}
    want = {(float(a), float(b)): name for name, pts in BOUNDARY_POINTS.items() for a, b in pts}
    assert got == want


def test_score_and_intensity_bands(spark):
    from firescope.functions.rules import intensity_level, quality_score

    df = spark.createDataFrame([(c,) for c in [None, 30, 31, 49, 50, 79, 80]], "confidence int")
    got = [r[0] for r in df.select(quality_score("confidence")).collect()]
    assert got == [50, 50, 50, 50, 75, 75, 100]
    f = spark.createDataFrame([(x,) for x in [None, -1.0, 0.0, 19.99, 20.0, 49.99, 50.0]], "frp double")
    got = [r[0] for r in f.select(intensity_level("frp")).collect()]
    assert got == ["Baja", "Baja", "Baja", "Baja", "Media", "Media", "Alta"]


def test_text_is_cut_not_trimmed(spark):
    rows = [det(-37.0, -60.0, 300.0, 1.0, 1.0, date(2024, 1, 1), "1200", "abcdefghijklm", 90, 290.0, 10.0,
                " dDay ")]
    out = layers.retyped(spark.createDataFrame(rows, DETECTION_SCHEMA)).select("satellite", "daynight").first()
    assert out.satellite == "abcdefghij" and out.daynight == " dDay"


def test_risk_priority_uses_rounded_sum(spark):
    rows = [det(-37.0, -60.0, 300.0, 1.0, 1.0, date(2024, 1, 1), "1200", "Aqua", 90, 290.0, f, "D")
            for f in (499.996,)]
    e = layers.enriched(layers.bronze(spark.createDataFrame(rows, DETECTION_SCHEMA)), zones_df(spark))
    r = reports.regional_risk(e).first()
    assert r.intensidad_ponderada == 500.0 and r.risk_priority == "Media"
