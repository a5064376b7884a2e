"""Report jobs: each reads the delivered tables from a folder and returns the
report as a DataFrame.  `*_SQL` constants state the same result in DuckDB SQL
over the delivered tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, DEFAULT_RUN_TS, FireConfig
from firescope.functions.rules import acq_time_number
from firescope.jobs.sql import INTENSITY, SCORE, VALID_ROWS, rnd, tagged_rows
from firescope.operators.dedup import first_delivery
from firescope.plans import layers, reports
from firescope.plans.burned_area import burned_area
from firescope.session import table_dir
from firescope.sources.tables import read_detections, read_zones
from firescope.sources.versions import replace_table


def _tagged_valid(spark: SparkSession, tables_dir: str, cfg: FireConfig, region: bool = False) -> DataFrame:
    return layers.valid_with_province(read_detections(spark, tables_dir), read_zones(spark, tables_dir), cfg, region)


def _tagged_bronze(spark: SparkSession, tables_dir: str, cfg: FireConfig, run_ts: datetime) -> DataFrame:
    """Bronze rows retyped and tagged like the enriched layer, without fire_id."""
    b = layers.bronze(read_detections(spark, tables_dir), run_ts, cfg)
    return layers.silver(b, read_zones(spark, tables_dir), cfg)


# ---------------------------------------------------------------- daily summary

def _written(spark: SparkSession, df: DataFrame, label: str, order: list) -> DataFrame:
    """Replace a report's table; read it back in report order."""
    return replace_table(df, table_dir(spark, label)).orderBy(*order)


def daily_fire_summary(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                       cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily summary per date, satellite, province and region over the enriched layer;
    written as the daily table and read back."""
    b = layers.bronze(read_detections(spark, tables_dir), run_ts, cfg)
    daily = reports.daily_summary(layers.enriched(b, read_zones(spark, tables_dir), cfg), cfg, order=False)
    return _written(spark, daily, "daily", reports.daily_order())


def daily_summary_time_ordered(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                               cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily summary whose fire_id follows true time order (acq_time read as HHMM)."""
    b = layers.bronze(read_detections(spark, tables_dir), run_ts, cfg)
    e = layers.enriched(b, read_zones(spark, tables_dir), cfg, time_col=acq_time_number("acq_time"))
    return reports.daily_summary(e, cfg)


def daily_summary_deduplicated(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                               cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily summary after collapsing repeated and re-sent detections."""
    valid = layers.valid_readings(read_detections(spark, tables_dir), cfg)
    b = layers.bronze(first_delivery(valid), run_ts, cfg)
    # Deduplication only shrinks groups: find hot groups on the rows before it.
    return reports.daily_summary(layers.enriched(b, read_zones(spark, tables_dir), cfg, sizing=valid), cfg)


def daily_distinct_locations(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                             cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per daily group, rows and distinct detection places."""
    s = layers.with_province(layers.retyped(layers.valid_readings(read_detections(spark, tables_dir), cfg), cfg),
                             read_zones(spark, tables_dir), cfg, region="region")
    return reports.distinct_locations(s)


# ---------------------------------------------------------------- province measures

def province_burned_area(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ground that each province's fires covered, every spot once, next to the area the risk report gives."""
    return burned_area(_tagged_valid(spark, tables_dir, cfg))


def regional_risk_plan(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                       cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Provinces ranked by weighted intensity, each with a proposed drone station;
    written as the risk table and read back."""
    risk = reports.regional_risk(_tagged_bronze(spark, tables_dir, cfg, run_ts), cfg, order=False)
    return _written(spark, risk, "risk", reports.risk_order())


def risk_from_geofenced(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                        cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """The risk ranking computed only from detections inside the national box."""
    g = layers.geofenced(read_detections(spark, tables_dir), run_ts, cfg)
    return reports.regional_risk(layers.silver(g, read_zones(spark, tables_dir), cfg), cfg)


def province_metrics(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-province count, power statistics and weighted intensity."""
    return reports.province_metrics(_tagged_valid(spark, tables_dir, cfg))


def weighted_centroids(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Power-weighted centroid per province."""
    return reports.weighted_centroids(_tagged_valid(spark, tables_dir, cfg))


STATION_WINDOW = (date(2025, 1, 1), date(2025, 1, 7))


def station_plan(spark: SparkSession, tables_dir: str, from_date: date = STATION_WINDOW[0],
                 to_date: date = STATION_WINDOW[1], cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drone station plan for the detections of a window of acquisition dates."""
    det = read_detections(spark, tables_dir).filter(F.col("acq_date").between(F.lit(from_date), F.lit(to_date)))
    rows = layers.valid_with_province(det, read_zones(spark, tables_dir), cfg)
    return reports.station_plan(rows, cfg)


def coverage_box_km(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Coverage box with the drone radius converted from km to degrees."""
    return reports.coverage_box_km(_tagged_valid(spark, tables_dir, cfg), cfg)


def province_footprint_area(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reported area next to the summed pixel footprint, per province."""
    return reports.footprint_area(_tagged_valid(spark, tables_dir, cfg))


# ---------------------------------------------------------------- expected-result SQL

_CUT_VALID = f"""
    SELECT latitude, longitude, brightness, scan, track, acq_date,
           substring(acq_time, 1, 10) AS acq_time, substring(satellite, 1, 10) AS satellite,
           substring(instrument, 1, 10) AS instrument, confidence, substring(version, 1, 10) AS version,
           bright_t31, frp, substring(daynight, 1, 5) AS daynight, source_file, received_at
    FROM ({VALID_ROWS}) v"""

_ORDINAL_TAIL = """satellite ASC NULLS LAST, brightness ASC NULLS LAST, scan ASC NULLS LAST,
        track ASC NULLS LAST, instrument ASC NULLS LAST, confidence ASC NULLS LAST, version ASC NULLS LAST,
        bright_t31 ASC NULLS LAST, frp ASC NULLS LAST, daynight ASC NULLS LAST, source_file ASC NULLS LAST,
        received_at ASC NULLS LAST"""


def _daily_sql(source_sql: str, time_key: str = "acq_time ASC NULLS LAST", tail: str = "") -> str:
    return f"""
WITH {tagged_rows(source_sql)},
e AS (
    SELECT *, {INTENSITY} AS intensity_level, {SCORE} AS data_quality_score,
           row_number() OVER (PARTITION BY acq_date, latitude, longitude
                              ORDER BY {time_key}, {_ORDINAL_TAIL}{tail}) AS fire_id
    FROM tagged)
SELECT acq_date, satellite, province, region,
       count(*)::BIGINT AS total_fires, count(DISTINCT fire_id)::BIGINT AS unique_fires,
       {rnd('avg(frp)', 2)} AS avg_frp, {rnd('max(frp)', 2)} AS max_frp, {rnd('sum(frp)', 2)} AS total_frp,
       count(*) FILTER (WHERE intensity_level = 'Alta')::BIGINT AS high_intensity_fires,
       count(*) FILTER (WHERE intensity_level = 'Media')::BIGINT AS medium_intensity_fires,
       count(*) FILTER (WHERE intensity_level = 'Baja')::BIGINT AS low_intensity_fires,
       {rnd('avg(confidence)', 1)} AS avg_confidence, {rnd('avg(data_quality_score)', 1)} AS avg_quality_score,
       {rnd('avg(brightness)', 2)} AS avg_brightness, {rnd('avg(bright_t31)', 2)} AS avg_bright_t31
FROM e GROUP BY acq_date, satellite, province, region
ORDER BY acq_date DESC NULLS FIRST, total_fires DESC"""


DAILY_FIRE_SUMMARY_SQL = _daily_sql(_CUT_VALID)

DAILY_SUMMARY_TIME_ORDERED_SQL = _daily_sql(
    _CUT_VALID,
    time_key="CASE WHEN regexp_full_match(trim(acq_time), '[0-9]+') THEN TRY_CAST(trim(acq_time) AS BIGINT) END ASC NULLS LAST",
    tail=", acq_time ASC NULLS LAST",
)

_DEDUP_VALID = f"""
    SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite, instrument,
           confidence, version, bright_t31, frp, daynight,
           min(struct_pack(r := received_at, f := source_file)).f AS source_file,
           min(received_at) AS received_at
    FROM ({VALID_ROWS}) v
    GROUP BY ALL"""

DAILY_SUMMARY_DEDUPLICATED_SQL = _daily_sql(f"""
    SELECT latitude, longitude, brightness, scan, track, acq_date,
           substring(acq_time, 1, 10) AS acq_time, substring(satellite, 1, 10) AS satellite,
           substring(instrument, 1, 10) AS instrument, confidence, substring(version, 1, 10) AS version,
           bright_t31, frp, substring(daynight, 1, 5) AS daynight, source_file, received_at
    FROM ({_DEDUP_VALID}) d""")

DAILY_DISTINCT_LOCATIONS_SQL = f"""
WITH {tagged_rows(_CUT_VALID)}
SELECT acq_date, satellite, province, region, count(*)::BIGINT AS total_fires,
       count(DISTINCT (latitude, longitude))::BIGINT AS distinct_locations
FROM tagged GROUP BY ALL"""


def _risk_sql(source_sql: str) -> str:
    clat = "round(CAST(sum(latitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)"
    clon = "round(CAST(sum(longitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)"
    return f"""
WITH {tagged_rows(source_sql)},
a AS (
    SELECT province, count(*) AS n, sum(frp) AS s_frp, avg(frp) AS a_frp, avg(confidence) AS a_conf,
           max(frp) AS m_frp, {clat} AS clat, {clon} AS clon
    FROM tagged WHERE province IS NOT NULL AND frp > 0 GROUP BY province)
SELECT province, n::BIGINT AS total_incendios, n::BIGINT AS area_afectada_km2,
       {rnd('s_frp', 2)} AS intensidad_ponderada, {rnd('a_frp', 2)} AS avg_frp,
       {rnd('a_conf', 1)} AS avg_confidence, m_frp AS max_frp,
       clat::DOUBLE AS centroid_latitude, clon::DOUBLE AS centroid_longitude,
       25 AS drone_battery_duration_min, 60 AS drone_speed_kmh, 25 AS drone_coverage_radius_km,
       15 AS ideal_response_time_min,
       CASE WHEN {rnd('s_frp', 2)} >= 1000 THEN 'Alta' WHEN {rnd('s_frp', 2)} >= 500 THEN 'Media' ELSE 'Baja' END
           AS risk_priority,
       concat('POINT(', CAST(clon AS DECIMAL(38,6))::VARCHAR, ' ', CAST(clat AS DECIMAL(38,6))::VARCHAR, ')')
           AS station_location,
       (clon - 25)::DOUBLE AS coverage_west, (clon + 25)::DOUBLE AS coverage_east,
       (clat - 25)::DOUBLE AS coverage_south, (clat + 25)::DOUBLE AS coverage_north
FROM a
ORDER BY intensidad_ponderada DESC, area_afectada_km2 DESC"""


REGIONAL_RISK_PLAN_SQL = _risk_sql(VALID_ROWS)
RISK_FROM_GEOFENCED_SQL = _risk_sql(
    f"SELECT * FROM ({VALID_ROWS}) v WHERE latitude BETWEEN -55 AND -21 AND longitude BETWEEN -73 AND -53")

PROVINCE_METRICS_SQL = f"""
WITH {tagged_rows(VALID_ROWS)}
SELECT province, count(*)::BIGINT AS total_incendios, count(*)::BIGINT AS area_afectada_km2,
       {rnd('sum(frp)', 2)} AS intensidad_ponderada, {rnd('avg(frp)', 2)} AS avg_frp,
       {rnd('avg(confidence)', 1)} AS avg_confidence, max(frp) AS max_frp
FROM tagged GROUP BY province"""

_CENTROIDS = """
    round(CAST(sum(latitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)::DOUBLE AS centroid_latitude,
    round(CAST(sum(longitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)::DOUBLE AS centroid_longitude"""

WEIGHTED_CENTROIDS_SQL = f"""
WITH {tagged_rows(VALID_ROWS)}
SELECT province, {_CENTROIDS} FROM tagged GROUP BY province"""

STATION_PLAN_SQL = f"""
WITH {tagged_rows(VALID_ROWS + " AND acq_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-07'")},
a AS (SELECT province, sum(frp) AS s_frp,
             round(CAST(sum(latitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6) AS clat,
             round(CAST(sum(longitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6) AS clon
      FROM tagged GROUP BY province)
SELECT province, clat::DOUBLE AS centroid_latitude, clon::DOUBLE AS centroid_longitude,
       25 AS drone_battery_duration_min, 60 AS drone_speed_kmh, 25 AS drone_coverage_radius_km,
       15 AS ideal_response_time_min,
       CASE WHEN {rnd('s_frp', 2)} >= 1000 THEN 'Alta' WHEN {rnd('s_frp', 2)} >= 500 THEN 'Media' ELSE 'Baja' END
           AS risk_priority,
       concat('POINT(', CAST(clon AS DECIMAL(38,6))::VARCHAR, ' ', CAST(clat AS DECIMAL(38,6))::VARCHAR, ')')
           AS station_location,
       (clon - 25)::DOUBLE AS coverage_west, (clon + 25)::DOUBLE AS coverage_east,
       (clat - 25)::DOUBLE AS coverage_south, (clat + 25)::DOUBLE AS coverage_north
FROM a"""

COVERAGE_BOX_KM_SQL = f"""
WITH {tagged_rows(VALID_ROWS)},
c AS (SELECT province, {_CENTROIDS} FROM tagged GROUP BY province)
SELECT province, centroid_latitude, centroid_longitude,
       {rnd('centroid_longitude - 25 / (111.32 * cos(radians(centroid_latitude)))', 6)} AS coverage_west,
       {rnd('centroid_longitude + 25 / (111.32 * cos(radians(centroid_latitude)))', 6)} AS coverage_east,
       {rnd('centroid_latitude - 25 / 111.32', 6)} AS coverage_south,
       {rnd('centroid_latitude + 25 / 111.32', 6)} AS coverage_north
FROM c"""

PROVINCE_FOOTPRINT_AREA_SQL = f"""
WITH {tagged_rows(VALID_ROWS)}
SELECT province, count(*)::BIGINT AS area_afectada_km2,
       {rnd('coalesce(sum(scan * track), 0)', 2)} AS footprint_km2
FROM tagged GROUP BY province"""
