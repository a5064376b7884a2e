"""Trend and top-k jobs over valid detections tagged with their province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.jobs.sql import VALID_ROWS, rnd, tagged_rows
from firescope.plans import layers, trends
from firescope.sources.tables import read_detections, read_zones


def _tagged(spark: SparkSession, tables_dir: str, cfg: FireConfig, region: bool = False) -> DataFrame:
    return layers.valid_with_province(read_detections(spark, tables_dir), read_zones(spark, tables_dir), cfg, region)


def province_running_frp(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cumulative power per province through the season, day by day."""
    return trends.running_frp(_tagged(spark, tables_dir, cfg))


def province_rolling_7day(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seven-day moving detection count and power per province."""
    return trends.rolling_7day(_tagged(spark, tables_dir, cfg))


def province_daily_anomalies(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Province-days whose count jumps far above the previous two weeks."""
    return trends.daily_anomalies(_tagged(spark, tables_dir, cfg))


def daily_report_revisions(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each day's and province's reported figures changed with every date on which rows of it arrived."""
    return trends.report_revisions(_tagged(spark, tables_dir, cfg))


def weekly_region_rollup(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly counts and power by province, by region and overall."""
    return trends.weekly_rollup(_tagged(spark, tables_dir, cfg, region=True))


def risk_priority_timeline(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dates on which each province's cumulative risk priority changes."""
    return trends.priority_timeline(_tagged(spark, tables_dir, cfg), cfg)


def zone_season_window(spark: SparkSession, tables_dir: str, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Season window per province: first and last dates, active days, longest streak."""
    return trends.season_window(_tagged(spark, tables_dir, cfg))


def top_fire_days(spark: SparkSession, tables_dir: str, k: int = 10, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ten province-days with the most fire radiative power."""
    return trends.top_fire_days(_tagged(spark, tables_dir, cfg), k)


def top_detections_per_province(spark: SparkSession, tables_dir: str, k: int = 3,
                                cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """The three most powerful detections in each province."""
    return trends.top_detections(_tagged(spark, tables_dir, cfg), k)


# ---------------------------------------------------------------- expected-result SQL

DAILY_REPORT_REVISIONS_SQL = f"""
WITH {tagged_rows(VALID_ROWS)},
d AS (SELECT acq_date, province, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS known_on, count(*) AS n, sum(CAST(frp AS DECIMAL(38,10))) AS s
      FROM tagged GROUP BY ALL)
SELECT acq_date, province, known_on, row_number() OVER w AS revision, (sum(n) OVER w)::BIGINT AS total_fires, n AS added_fires, {rnd('sum(s) OVER w', 2)} AS total_frp
FROM d WINDOW w AS (PARTITION BY acq_date, province ORDER BY known_on NULLS FIRST)"""

_DAYS = f"""
WITH {tagged_rows(VALID_ROWS)},
d AS (SELECT province, acq_date, count(*) AS detections, sum(CAST(frp AS DECIMAL(38,10))) AS s
      FROM tagged GROUP BY 1, 2)"""

PROVINCE_RUNNING_FRP_SQL = f"""{_DAYS}
SELECT province, acq_date, detections::BIGINT AS detections, round(s, 2)::DOUBLE AS daily_frp,
       round(sum(s) OVER (PARTITION BY province ORDER BY acq_date), 2)::DOUBLE AS running_frp
FROM d"""

PROVINCE_ROLLING_7DAY_SQL = f"""{_DAYS}
SELECT province, acq_date,
       sum(detections) OVER w::BIGINT AS detections_7d, round(sum(s) OVER w, 2)::DOUBLE AS frp_7d
FROM d WINDOW w AS (PARTITION BY province ORDER BY acq_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

PROVINCE_DAILY_ANOMALIES_SQL = f"""{_DAYS},
cal AS (SELECT p.province, c.day::DATE AS acq_date
        FROM (SELECT DISTINCT province FROM d) p,
             range((SELECT min(acq_date) FROM d) - INTERVAL 14 DAY, (SELECT max(acq_date) FROM d) + INTERVAL 1 DAY,
                   INTERVAL 1 DAY) c(day)),
full_days AS (SELECT cal.province, cal.acq_date, coalesce(d.detections, 0) AS n
              FROM cal LEFT JOIN d USING (province, acq_date)),
b AS (SELECT province, acq_date, n,
             avg(n) OVER w AS m, stddev_pop(n) OVER w AS sd, count(*) OVER w AS k
      FROM full_days
      WINDOW w AS (PARTITION BY province ORDER BY acq_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT province, acq_date, n::BIGINT AS detections, m AS baseline_mean, sd AS baseline_sd
FROM b
WHERE acq_date >= (SELECT min(acq_date) FROM tagged) + INTERVAL 14 DAY AND n > 0 AND n > m + 3 * sd"""

WEEKLY_REGION_ROLLUP_SQL = f"""
WITH {tagged_rows(VALID_ROWS)},
w AS (SELECT date_trunc('week', acq_date)::DATE AS week_start, region, province, frp FROM tagged)
SELECT week_start, 'province' AS level, region, province, count(*)::BIGINT AS detections,
       round(sum(CAST(frp AS DECIMAL(38,10))), 2)::DOUBLE AS total_frp FROM w GROUP BY 1, 3, 4
UNION ALL
SELECT week_start, 'region', region, NULL, count(*)::BIGINT,
       round(sum(CAST(frp AS DECIMAL(38,10))), 2)::DOUBLE FROM w GROUP BY 1, 3
UNION ALL
SELECT week_start, 'week', NULL, NULL, count(*)::BIGINT,
       round(sum(CAST(frp AS DECIMAL(38,10))), 2)::DOUBLE FROM w GROUP BY 1"""

RISK_PRIORITY_TIMELINE_SQL = f"""{_DAYS},
c AS (SELECT province, acq_date,
             round(sum(s) OVER (PARTITION BY province ORDER BY acq_date), 2)::DOUBLE AS cumulative_frp
      FROM d),
l AS (SELECT *, CASE WHEN cumulative_frp >= 1000 THEN 'Alta' WHEN cumulative_frp >= 500 THEN 'Media'
                     ELSE 'Baja' END AS risk_priority FROM c),
p AS (SELECT *, lag(risk_priority) OVER (PARTITION BY province ORDER BY acq_date) AS prev FROM l)
SELECT province, acq_date, cumulative_frp, risk_priority FROM p WHERE prev IS NULL OR prev <> risk_priority"""

ZONE_SEASON_WINDOW_SQL = f"""{_DAYS},
i AS (SELECT province, acq_date,
             acq_date - CAST(row_number() OVER (PARTITION BY province ORDER BY acq_date) AS INTEGER) AS island
      FROM d),
r AS (SELECT province, island, count(*) AS run FROM i GROUP BY 1, 2)
SELECT province, min(acq_date) AS first_date, max(acq_date) AS last_date, count(*)::BIGINT AS active_days,
       (SELECT max(run) FROM r WHERE r.province = d.province)::BIGINT AS longest_streak
FROM d GROUP BY province"""

TOP_FIRE_DAYS_SQL = f"""
WITH {tagged_rows(VALID_ROWS)},
g AS (SELECT acq_date, province, sum(frp::DECIMAL(28,10)) AS s, count(*) AS detections FROM tagged GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY s DESC, acq_date, province) AS INTEGER) AS rank, acq_date, province,
       {rnd('s', 2)} AS total_frp, detections::BIGINT AS detections
FROM g ORDER BY s DESC, acq_date, province LIMIT 10"""

TOP_DETECTIONS_PER_PROVINCE_SQL = f"""
WITH {tagged_rows(VALID_ROWS)},
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY frp DESC NULLS LAST,
          acq_date ASC NULLS LAST, acq_time ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
          satellite ASC NULLS LAST, confidence ASC NULLS LAST, brightness ASC NULLS LAST, scan ASC NULLS LAST,
          track ASC NULLS LAST, instrument ASC NULLS LAST, version ASC NULLS LAST, bright_t31 ASC NULLS LAST,
          daynight ASC NULLS LAST, source_file ASC NULLS LAST, received_at ASC NULLS LAST) AS rank
      FROM tagged)
SELECT province, rank::INTEGER AS rank, acq_date, acq_time, latitude, longitude, satellite, confidence, frp
FROM r WHERE rank <= 3"""
