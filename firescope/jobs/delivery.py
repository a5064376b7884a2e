"""Delivery, geography and profile jobs over the delivered detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.jobs.sql import SCORE, TYPED_SELECT, VALID_FLAG, VALID_ROWS, rnd, tagged_rows
from firescope.operators.zones import with_province
from firescope.plans import delivery, geography, layers, profiles
from firescope.session import table_dir
from firescope.sources.tables import read_detections, read_zones
from firescope.sources.versions import replace_table


def _valid(spark: SparkSession, tables_dir: str, cfg: FireConfig) -> DataFrame:
    return layers.valid_readings(read_detections(spark, tables_dir), cfg)


def _tagged(spark: SparkSession, tables_dir: str, cfg: FireConfig, region: bool = False) -> DataFrame:
    return layers.valid_with_province(read_detections(spark, tables_dir), read_zones(spark, tables_dir), cfg, region)


# ---------------------------------------------------------------- deliveries

def file_delivery_audit(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per delivered file: rows, valid and rejected counts, date range and lag."""
    return delivery.file_audit(read_detections(spark, tables_dir), cfg)


def late_arrival_profile(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many detections arrive how many days after acquisition."""
    return delivery.lag_profile(read_detections(spark, tables_dir), cfg)


def redelivered_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections delivered in more than one file."""
    return delivery.redelivered(read_detections(spark, tables_dir))


def deduplicated_bronze(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze with repeats and resends collapsed to their first delivery; written and read back."""
    return replace_table(delivery.deduplicated(_valid(spark, tables_dir, cfg), cfg), table_dir(spark, "bronze_deduplicated"))


def late_row_reconciliation(spark: SparkSession, tables_dir: str, allowance_days: int = 3,
                            cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid rows per file that a three-day lateness allowance would refuse."""
    return delivery.late_rows(read_detections(spark, tables_dir), allowance_days, cfg)


# ---------------------------------------------------------------- geography

def zone_lookup_points(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct detection point with its zone or fallback label."""
    return geography.zone_lookup_points(read_detections(spark, tables_dir), read_zones(spark, tables_dir), cfg)


def region_mapping(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Province labels in use with region, country and valid detection count."""
    return geography.region_mapping(_tagged(spark, tables_dir, cfg, region=True), cfg)


def zone_overlap_audit(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overlapping zone boxes and the winner of their shared area."""
    return geography.zone_overlaps(read_zones(spark, tables_dir), cfg)


def geofence_outside_report(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid detections inside and outside the national box per day and satellite."""
    return geography.geofence_split(_valid(spark, tables_dir, cfg), cfg)


def grid_heatmap(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly detection density on a quarter-degree grid inside the national box."""
    return geography.grid_heatmap(_valid(spark, tables_dir, cfg), 0.25, cfg)


def persistent_hotspots(spark: SparkSession, tables_dir: str, min_days: int = 5,
                        cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact pixels burning on many days, likely static heat sources."""
    return geography.persistent_hotspots(_valid(spark, tables_dir, cfg), min_days)


def satellite_pair_agreement(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, pixels both platforms detected and pixels only one did."""
    return geography.pair_agreement(_valid(spark, tables_dir, cfg))


def response_reach(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each province's detections within drone reach of its station."""
    return geography.response_reach(_tagged(spark, tables_dir, cfg), cfg)


def zone_coverage_gaps(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid detections that no zone box holds, per fallback label and day."""
    det = layers.valid_readings(read_detections(spark, tables_dir), cfg)
    tagged = with_province(det, read_zones(spark, tables_dir), cfg, zone_id="zone_id")
    return geography.coverage_gaps(tagged)


def response_time_profile(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drone flight minutes from each province's station to its detections."""
    return geography.response_times(_tagged(spark, tables_dir, cfg), cfg)


# ---------------------------------------------------------------- profiles

def satellite_daily_counts(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Detections and total power per platform and day."""
    return profiles.satellite_daily(_valid(spark, tables_dir, cfg))


def day_night_profile(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Day and night passes per province with their mean power."""
    return profiles.day_night(_tagged(spark, tables_dir, cfg))


def hourly_detection_profile(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Detections and mean power by UTC hour of acquisition."""
    return profiles.hourly(_valid(spark, tables_dir, cfg))


def thermal_contrast_by_zone(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean fire minus background channel temperature per province."""
    return profiles.thermal_contrast(_tagged(spark, tables_dir, cfg))


# ---------------------------------------------------------------- expected-result SQL

_LAG = "(CAST(timezone('UTC', received_at) AS DATE) - acq_date)"

FILE_DELIVERY_AUDIT_SQL = f"""
SELECT source_file, max(received_at) AS received_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {VALID_FLAG})::BIGINT AS valid_rows,
       count(*) FILTER (WHERE NOT {VALID_FLAG})::BIGINT AS rejected_rows,
       min(acq_date) AS first_acq_date, max(acq_date) AS last_acq_date,
       max({_LAG})::INTEGER AS max_lag_days
FROM detections GROUP BY source_file"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT acq_date, {_LAG}::INTEGER AS lag_days, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {VALID_FLAG})::BIGINT AS valid_rows
FROM detections WHERE acq_date IS NOT NULL GROUP BY 1, 2"""

_READING = ("latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite, instrument, "
            "confidence, version, bright_t31, frp, daynight")

REDELIVERED_DETECTIONS_SQL = f"""
SELECT {TYPED_SELECT.split(', source_file')[0].replace('latitude, longitude,', '''
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,''')},
       count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM detections GROUP BY {_READING} HAVING count(DISTINCT source_file) >= 2"""

DEDUPLICATED_BRONZE_SQL = f"""
SELECT {_READING}, min(struct_pack(r := received_at, f := source_file)).f AS source_file,
       min(received_at) AS received_at, {SCORE} AS data_quality_score
FROM ({VALID_ROWS}) v GROUP BY ALL"""

LATE_ROW_RECONCILIATION_SQL = f"""
WITH f AS (
    SELECT source_file, max(received_at) AS received_at,
           count(*) FILTER (WHERE {VALID_FLAG}) AS valid_rows,
           max(acq_date) FILTER (WHERE {VALID_FLAG}) AS max_valid_date
    FROM detections GROUP BY source_file),
w AS (
    SELECT f.source_file, f.received_at, f.valid_rows,
           (SELECT max(g.max_valid_date) FROM f g WHERE g.received_at < f.received_at) - INTERVAL 3 DAY AS watermark
    FROM f)
SELECT w.source_file, w.received_at, w.valid_rows::BIGINT AS valid_rows,
       (SELECT count(*) FROM detections d WHERE d.source_file = w.source_file AND {VALID_FLAG}
            AND d.acq_date < w.watermark)::BIGINT AS too_late
FROM w"""

ZONE_LOOKUP_POINTS_SQL = f"""
WITH {tagged_rows("SELECT DISTINCT latitude, longitude FROM detections WHERE NOT isnan(latitude) AND NOT isnan(longitude)")}
SELECT latitude, longitude, zone_id, province FROM tagged"""

REGION_MAPPING_SQL = f"""
WITH {tagged_rows(VALID_ROWS)}
SELECT province, region, 'Argentina' AS country, count(*)::BIGINT AS detections FROM tagged GROUP BY 1, 2"""

ZONE_OVERLAP_AUDIT_SQL = """
SELECT a.zone_id AS first_zone_id, b.zone_id AS second_zone_id,
       greatest(a.south, b.south) AS south, least(a.north, b.north) AS north,
       greatest(a.west, b.west) AS west, least(a.east, b.east) AS east, a.zone = b.zone AS same_name
FROM zones a JOIN zones b ON a.priority < b.priority
WHERE greatest(a.south, b.south) <= least(a.north, b.north) AND greatest(a.west, b.west) <= least(a.east, b.east)"""

_INSIDE = "(latitude BETWEEN -55 AND -21 AND longitude BETWEEN -73 AND -53)"

GEOFENCE_OUTSIDE_REPORT_SQL = f"""
SELECT acq_date, satellite, count(*) FILTER (WHERE {_INSIDE})::BIGINT AS inside_rows,
       count(*) FILTER (WHERE NOT {_INSIDE})::BIGINT AS outside_rows
FROM ({VALID_ROWS}) v GROUP BY 1, 2"""

GRID_HEATMAP_SQL = f"""
SELECT date_trunc('week', acq_date)::DATE AS week_start, 0.25 * floor(latitude / 0.25) AS cell_south,
       0.25 * floor(longitude / 0.25) AS cell_west, count(*)::BIGINT AS detections,
       {rnd('sum(frp)', 2)} AS total_frp, max(frp) AS max_frp
FROM ({VALID_ROWS}) v WHERE {_INSIDE} GROUP BY 1, 2, 3"""

PERSISTENT_HOTSPOTS_SQL = f"""
SELECT latitude, longitude, count(DISTINCT acq_date)::BIGINT AS days, count(*)::BIGINT AS detections,
       {rnd('sum(frp)', 2)} AS total_frp, min(acq_date) AS first_date, max(acq_date) AS last_date
FROM ({VALID_ROWS}) v GROUP BY 1, 2 HAVING count(DISTINCT acq_date) >= 5"""

_PLATFORM = ("CASE WHEN starts_with(lower(trim(satellite)), 'terra') THEN 'Terra' "
             "WHEN starts_with(lower(trim(satellite)), 'aqua') THEN 'Aqua' ELSE 'Other' END")

SATELLITE_PAIR_AGREEMENT_SQL = f"""
WITH p AS (
    SELECT acq_date, latitude, longitude, bool_or({_PLATFORM} = 'Terra') AS t, bool_or({_PLATFORM} = 'Aqua') AS a
    FROM ({VALID_ROWS}) v WHERE {_PLATFORM} <> 'Other' GROUP BY 1, 2, 3)
SELECT acq_date, count(*) FILTER (WHERE t AND a)::BIGINT AS both,
       count(*) FILTER (WHERE t AND NOT a)::BIGINT AS terra_only,
       count(*) FILTER (WHERE a AND NOT t)::BIGINT AS aqua_only
FROM p GROUP BY acq_date"""

RESPONSE_REACH_SQL = f"""
WITH {tagged_rows(VALID_ROWS)},
s AS (SELECT province,
             round(CAST(sum(latitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)::DOUBLE AS slat,
             round(CAST(sum(longitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)::DOUBLE AS slon
      FROM tagged GROUP BY province),
d AS (SELECT t.province,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s.slat - t.latitude) / 2), 2)
                 + cos(radians(t.latitude)) * cos(radians(s.slat)) * pow(sin(radians(s.slon - t.longitude) / 2), 2))))
                 AS km
      FROM tagged t JOIN s USING (province))
SELECT province, count(*)::BIGINT AS detections, count(*) FILTER (WHERE km <= 25)::BIGINT AS within_reach,
       {rnd('count(*) FILTER (WHERE km <= 25) / count(*)', 4)} AS share
FROM d GROUP BY province"""

SATELLITE_DAILY_COUNTS_SQL = f"""
SELECT acq_date, {_PLATFORM} AS platform, count(*)::BIGINT AS detections, {rnd('sum(frp)', 2)} AS total_frp
FROM ({VALID_ROWS}) v GROUP BY 1, 2"""

DAY_NIGHT_PROFILE_SQL = f"""
WITH {tagged_rows(VALID_ROWS)}
SELECT province, upper(trim(daynight)) AS pass, count(*)::BIGINT AS detections, {rnd('avg(frp)', 2)} AS avg_frp
FROM tagged GROUP BY 1, 2"""

HOURLY_DETECTION_PROFILE_SQL = f"""
SELECT CASE WHEN regexp_full_match(trim(acq_time), '[0-9]+') THEN (TRY_CAST(trim(acq_time) AS BIGINT) // 100)::INTEGER
       END AS hour, count(*)::BIGINT AS detections, {rnd('avg(frp)', 2)} AS avg_frp
FROM ({VALID_ROWS}) v GROUP BY 1"""

THERMAL_CONTRAST_BY_ZONE_SQL = f"""
WITH {tagged_rows(VALID_ROWS)}
SELECT province, count(*)::BIGINT AS detections,
       count(*) FILTER (WHERE brightness IS NOT NULL AND bright_t31 IS NOT NULL
                        AND NOT isnan(bright_t31))::BIGINT AS measured,
       {rnd('avg(brightness - bright_t31) FILTER (WHERE NOT isnan(bright_t31))', 2)} AS avg_contrast
FROM tagged GROUP BY province"""


ZONE_COVERAGE_GAPS_SQL = f"""
WITH {tagged_rows(VALID_ROWS)}
SELECT province AS fallback_label, acq_date, count(*)::BIGINT AS detections, {rnd('sum(frp)', 2)} AS total_frp,
       min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east
FROM tagged WHERE zone_id IS NULL GROUP BY 1, 2"""

RESPONSE_TIME_PROFILE_SQL = f"""
WITH {tagged_rows(VALID_ROWS)},
s AS (SELECT province,
             round(CAST(sum(latitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)::DOUBLE AS slat,
             round(CAST(sum(longitude * frp) / nullif(sum(frp), 0) AS DECIMAL(38,10)), 6)::DOUBLE AS slon
      FROM tagged GROUP BY province),
d AS (SELECT t.province,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s.slat - t.latitude) / 2), 2)
                 + cos(radians(t.latitude)) * cos(radians(s.slat)) * pow(sin(radians(s.slon - t.longitude) / 2), 2))))
                 / 60.0 * 60.0 AS m
      FROM tagged t JOIN s USING (province))
SELECT province, count(*)::BIGINT AS detections, {rnd('avg(m)', 2)} AS avg_flight_min, {rnd('max(m)', 2)} AS max_flight_min,
       {rnd('count(*) FILTER (WHERE m <= 15) / count(*)', 4)} AS within_ideal_share
FROM d GROUP BY province"""
