"""The detection layers: landing, bronze / quarantine, geofenced, cleaned, silver,
enriched.  Each is a pure DataFrame -> DataFrame function; writing happens in
`firescope.sources` and `firescope.plans.refresh`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, DEFAULT_RUN_TS, STATUS_REJECTED, STATUS_VALID, FireConfig
from firescope.functions.columns import cut, doubles_without_nan, ts_literal, utc_date
from firescope.functions.geo import in_box
from firescope.functions.rules import intensity_level, is_valid, quality_score, valid_filter
from firescope.operators.ordinal import number_rows
from firescope.operators.zones import with_province
from firescope.schema import BRONZE_COLUMNS, DETECTION_COLUMNS


def landing(detections: DataFrame) -> DataFrame:
    """Every delivered row, typed: NaN becomes NULL, text exactly as delivered."""
    return detections.select(*DETECTION_COLUMNS).withColumns(doubles_without_nan())


def _stamp(df: DataFrame, run_ts: datetime, status: Column, score: Column) -> DataFrame:
    ts = ts_literal(run_ts)
    return df.withColumns({
        "ingested_at": ts,
        "validation_status": status,
        "processing_date": utc_date(ts),
        "data_quality_score": score,
    }).select(*BRONZE_COLUMNS)


def validated(detections: DataFrame, run_ts: datetime = DEFAULT_RUN_TS,
              cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row once, stamped 'valid' or 'rejected' with lineage and a score.

    The flag is computed NULL-free, so filtering on the status splits the input
    into two disjoint sides that together hold every row.
    """
    typed = landing(detections).withColumn("_ok", is_valid(cfg.rules))
    status = F.when(F.col("_ok"), F.lit(STATUS_VALID)).otherwise(F.lit(STATUS_REJECTED))
    score = F.when(F.col("_ok"), quality_score("confidence", cfg.scores)).otherwise(F.lit(cfg.scores.rejected_score))
    return _stamp(typed, run_ts, status, score)


def bronze(detections: DataFrame, run_ts: datetime = DEFAULT_RUN_TS, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid rows only, stamped.  The filter is written so it reaches the scan."""
    typed = landing(detections.filter(valid_filter(cfg.rules)))
    return _stamp(typed, run_ts, F.lit(STATUS_VALID), quality_score("confidence", cfg.scores))


def rejected(detections: DataFrame, run_ts: datetime = DEFAULT_RUN_TS, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing any rule, stamped 'rejected' with score 0."""
    return validated(detections, run_ts, cfg).filter(F.col("validation_status") == STATUS_REJECTED)


def geofenced(detections: DataFrame, run_ts: datetime = DEFAULT_RUN_TS, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid rows inside the national box; others are dropped, not quarantined."""
    return bronze(detections, run_ts, cfg).filter(in_box(cfg.national_box))


def with_geofenced_append(detections: DataFrame, run_ts: datetime = DEFAULT_RUN_TS,
                          cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze plus the geofenced rows appended again by column name, no dedup."""
    return bronze(detections, run_ts, cfg).unionByName(geofenced(detections, run_ts, cfg))


def ordinal_order(time_col: Column | None = None) -> list[Column]:
    """Order inside a (date, place) group: acq_time as text, satellite, then the
    other detection columns in table order, NULLs last everywhere."""
    first = time_col if time_col is not None else F.col("acq_time")
    rest = [c for c in DETECTION_COLUMNS if c not in ("acq_date", "latitude", "longitude", "acq_time", "satellite")]
    order = [first.asc_nulls_last(), F.col("satellite").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in rest]
    if time_col is not None:
        order.append(F.col("acq_time").asc_nulls_last())
    return order


def with_fire_id(df: DataFrame, cfg: FireConfig = DEFAULT_CONFIG, time_col: Column | None = None,
                 sizing: DataFrame | None = None) -> DataFrame:
    """Ordinal of each detection among those of the same date and exact place."""
    return number_rows(df, ["acq_date", "latitude", "longitude"], ordinal_order(time_col),
                       out_col="fire_id", hot_group_rows=cfg.hot_group_rows, sizing=sizing)


def cleaned(geofenced_rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Geofenced rows re-checked (status, confidence, power), with intensity and fire_id."""
    kept = geofenced_rows.filter(
        (F.col("validation_status") == STATUS_VALID)
        & (F.col("confidence") > cfg.rules.min_confidence)
        & (F.col("frp") > cfg.rules.min_frp)
    ).withColumn("intensity_level", intensity_level("frp", cfg.intensity))
    return with_fire_id(kept, cfg)


def retyped(df: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Text cut to its declared width (no trimming or case change), NaN as NULL."""
    w = cfg.widths
    return df.withColumns(doubles_without_nan()).withColumns({
        "acq_time": cut("acq_time", w.acq_time),
        "satellite": cut("satellite", w.satellite),
        "instrument": cut("instrument", w.instrument),
        "version": cut("version", w.version),
        "daynight": cut("daynight", w.daynight),
    })


def silver(bronze_rows: DataFrame, zones: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bronze retyped and tagged with the province of the first zone holding it."""
    return with_province(retyped(bronze_rows, cfg), zones, cfg).select(*BRONZE_COLUMNS, "province")


def enriched(bronze_rows: DataFrame, zones: DataFrame, cfg: FireConfig = DEFAULT_CONFIG,
             time_col: Column | None = None, sizing: DataFrame | None = None) -> DataFrame:
    """Silver plus country, region, intensity level and fire_id.

    The ordinal is computed before the zone lookup: it does not depend on the
    province, and the lookup (a broadcast join) then runs once per row.
    `sizing` optionally names cheaper upstream rows for finding hot groups.
    """
    numbered = with_fire_id(retyped(bronze_rows, cfg), cfg, time_col, sizing)
    tagged = with_province(numbered, zones, cfg, region="region")
    return tagged.withColumns({
        "country": F.lit(cfg.country),
        "intensity_level": intensity_level("frp", cfg.intensity),
    }).select(*BRONZE_COLUMNS, "province", "country", "region", "intensity_level", "fire_id")


def valid_readings(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid rows with NaN as NULL and text as stored; no lineage columns."""
    return landing(detections.filter(valid_filter(cfg.rules)))


def valid_with_province(detections: DataFrame, zones: DataFrame, cfg: FireConfig = DEFAULT_CONFIG,
                        region: bool = False) -> DataFrame:
    """Valid rows tagged with province (and region), the input of most reports."""
    return with_province(valid_readings(detections, cfg), zones, cfg, region="region" if region else None)
