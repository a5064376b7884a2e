"""Gold reports: the daily fire summary, the province risk ranking with a
drone station per province, and the province-level measures they are made of.

Aggregations are single `groupBy().agg()` passes: Spark combines them map-side,
so a province or day holding a large share of the rows costs no more than any
other.  Means are carried as (sum, count) pairs where two aggregation levels
are needed, and every rounding happens once, on the final value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, STATUS_VALID, FireConfig
from firescope.functions.columns import exact, round_half_up
from firescope.functions.geo import decimal_text, km_to_lat_degrees, km_to_lon_degrees
from firescope.functions.rules import risk_priority
from firescope.schema import DAILY_SUMMARY_COLUMNS, RISK_COLUMNS

DAILY_KEYS = ["acq_date", "satellite", "province", "region"]


def daily_order() -> list[Column]:
    """Newest date first, then most detections; the group keys break ties."""
    return [F.desc_nulls_first("acq_date"), F.desc("total_fires"), *[F.asc_nulls_last(k) for k in DAILY_KEYS[1:]]]


def risk_order() -> list[Column]:
    """Highest weighted intensity first, then largest area; the province breaks ties."""
    return [F.desc_nulls_last("intensidad_ponderada"), F.desc("area_afectada_km2"), F.asc("province")]


def _safe_avg(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n)


def daily_summary(enriched_rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG,
                  order: bool = True) -> DataFrame:
    """One row per (acq_date, satellite, province, region) with counts, power
    statistics, the intensity mix and mean readings.

    `unique_fires` is an exact distinct count of fire_id.  Rather than a
    distinct aggregate (which expands every row), rows are first combined per
    (group, fire_id) and then per group: two small map-side-combined passes.
    """
    lv = cfg.intensity
    level = F.col("intensity_level")
    per_id = enriched_rows.groupBy(*DAILY_KEYS, "fire_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact("frp")).alias("s_frp"), F.count("frp").alias("n_frp"), F.max("frp").alias("m_frp"),
        F.count_if(level == lv.high_label).alias("n_high"),
        F.count_if(level == lv.medium_label).alias("n_medium"),
        F.count_if(level == lv.low_label).alias("n_low"),
        F.sum("confidence").alias("s_conf"), F.count("confidence").alias("n_conf"),
        F.sum("data_quality_score").alias("s_score"), F.count("data_quality_score").alias("n_score"),
        F.sum(exact("brightness")).alias("s_bright"), F.count("brightness").alias("n_bright"),
        F.sum(exact("bright_t31")).alias("s_t31"), F.count("bright_t31").alias("n_t31"),
    )
    g = per_id.groupBy(*DAILY_KEYS).agg(
        F.sum("n").alias("total_fires"),
        F.count("fire_id").alias("unique_fires"),
        F.sum("s_frp").alias("s_frp"), F.sum("n_frp").alias("n_frp"), F.max("m_frp").alias("m_frp"),
        F.sum("n_high").alias("high_intensity_fires"),
        F.sum("n_medium").alias("medium_intensity_fires"),
        F.sum("n_low").alias("low_intensity_fires"),
        F.sum("s_conf").alias("s_conf"), F.sum("n_conf").alias("n_conf"),
        F.sum("s_score").alias("s_score"), F.sum("n_score").alias("n_score"),
        F.sum("s_bright").alias("s_bright"), F.sum("n_bright").alias("n_bright"),
        F.sum("s_t31").alias("s_t31"), F.sum("n_t31").alias("n_t31"),
    )
    out = g.select(
        *DAILY_KEYS,
        F.col("total_fires").cast("long").alias("total_fires"),
        F.col("unique_fires").cast("long").alias("unique_fires"),
        round_half_up(_safe_avg(F.col("s_frp"), F.col("n_frp")), 2).alias("avg_frp"),
        round_half_up("m_frp", 2).alias("max_frp"),
        round_half_up("s_frp", 2).alias("total_frp"),
        F.col("high_intensity_fires").cast("long").alias("high_intensity_fires"),
        F.col("medium_intensity_fires").cast("long").alias("medium_intensity_fires"),
        F.col("low_intensity_fires").cast("long").alias("low_intensity_fires"),
        round_half_up(_safe_avg(F.col("s_conf"), F.col("n_conf")), 1).alias("avg_confidence"),
        round_half_up(_safe_avg(F.col("s_score"), F.col("n_score")), 1).alias("avg_quality_score"),
        round_half_up(_safe_avg(F.col("s_bright"), F.col("n_bright")), 2).alias("avg_brightness"),
        round_half_up(_safe_avg(F.col("s_t31"), F.col("n_t31")), 2).alias("avg_bright_t31"),
    ).select(*DAILY_SUMMARY_COLUMNS)
    return out.orderBy(*daily_order()) if order else out


def risk_input(tagged: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows the risk ranking reads: province present, status valid, power > 0."""
    return tagged.filter(
        F.col("province").isNotNull()
        & (F.col("validation_status") == STATUS_VALID)
        & (F.col("frp") > cfg.rules.min_frp)
    )


def _province_aggregates(rows: DataFrame) -> DataFrame:
    """Everything the province measures need, in one map-side-combined pass; sums do not depend on the order of the rows."""
    return rows.groupBy("province").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact("frp")).cast("double").alias("s_frp"),
        _safe_avg(F.sum(exact("frp")), F.count("frp")).alias("a_frp"),
        F.avg("confidence").alias("a_conf"),
        F.max("frp").alias("m_frp"),
        F.sum(exact(F.col("latitude") * F.col("frp"))).cast("double").alias("s_lat_frp"),
        F.sum(exact(F.col("longitude") * F.col("frp"))).cast("double").alias("s_lon_frp"),
    )


def _centroid(weighted: str, weight: str) -> Column:
    """Weighted mean rounded to 6 decimals as decimal; NULL when the weight is 0."""
    w = F.col(weight)
    return F.round(F.when(w != 0, F.col(weighted) / w).cast("decimal(38,10)"), 6)


def province_metrics(rows: DataFrame, min_detections: int = 1) -> DataFrame:
    """Per province: count, area (one km2 per detection), summed, mean and max power."""
    a = _province_aggregates(rows).filter(F.col("n") >= min_detections)
    return a.select(
        "province",
        F.col("n").cast("long").alias("total_incendios"),
        F.col("n").cast("long").alias("area_afectada_km2"),
        round_half_up("s_frp", 2).alias("intensidad_ponderada"),
        round_half_up("a_frp", 2).alias("avg_frp"),
        round_half_up("a_conf", 1).alias("avg_confidence"),
        F.col("m_frp").alias("max_frp"),
    )


def weighted_centroids(rows: DataFrame) -> DataFrame:
    """Power-weighted centroid of each province's detections (6 decimals)."""
    a = _province_aggregates(rows)
    return a.select(
        "province",
        _centroid("s_lat_frp", "s_frp").cast("double").alias("centroid_latitude"),
        _centroid("s_lon_frp", "s_frp").cast("double").alias("centroid_longitude"),
    )


def _station_columns(clat: Column, clon: Column, rounded_sum: Column, cfg: FireConfig) -> list[Column]:
    d = cfg.drone
    r = F.lit(d.coverage_radius_km)
    return [
        F.lit(d.battery_duration_min).cast("int").alias("drone_battery_duration_min"),
        F.lit(d.speed_kmh).cast("int").alias("drone_speed_kmh"),
        F.lit(d.coverage_radius_km).cast("int").alias("drone_coverage_radius_km"),
        F.lit(d.ideal_response_time_min).cast("int").alias("ideal_response_time_min"),
        risk_priority(rounded_sum, cfg.risk).alias("risk_priority"),
        F.concat_ws("", F.lit("POINT("), decimal_text(clon, 6), F.lit(" "), decimal_text(clat, 6), F.lit(")"))
        .alias("station_location"),
        (clon - r).cast("double").alias("coverage_west"),
        (clon + r).cast("double").alias("coverage_east"),
        (clat - r).cast("double").alias("coverage_south"),
        (clat + r).cast("double").alias("coverage_north"),
    ]


def regional_risk(rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG, min_detections: int = 1,
                  order: bool = True) -> DataFrame:
    """Province ranking by weighted intensity with a proposed drone station.

    The metrics and the centroids come from one aggregation; there is no join.
    """
    a = _province_aggregates(risk_input(rows, cfg)).filter(F.col("n") >= min_detections)
    clat, clon = _centroid("s_lat_frp", "s_frp"), _centroid("s_lon_frp", "s_frp")
    rounded_sum = round_half_up("s_frp", 2)
    out = a.select(
        "province",
        F.col("n").cast("long").alias("total_incendios"),
        F.col("n").cast("long").alias("area_afectada_km2"),
        rounded_sum.alias("intensidad_ponderada"),
        round_half_up("a_frp", 2).alias("avg_frp"),
        round_half_up("a_conf", 1).alias("avg_confidence"),
        F.col("m_frp").alias("max_frp"),
        clat.cast("double").alias("centroid_latitude"),
        clon.cast("double").alias("centroid_longitude"),
        *_station_columns(clat, clon, rounded_sum, cfg),
    ).filter(F.col("total_incendios") > 0).select(*RISK_COLUMNS)
    return out.orderBy(*risk_order()) if order else out


def station_plan(rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Centroid, drone constants, priority, WKT point and coverage box per province."""
    a = _province_aggregates(rows)
    clat, clon = _centroid("s_lat_frp", "s_frp"), _centroid("s_lon_frp", "s_frp")
    return a.select(
        "province",
        clat.cast("double").alias("centroid_latitude"),
        clon.cast("double").alias("centroid_longitude"),
        *_station_columns(clat, clon, round_half_up("s_frp", 2), cfg),
    )


def coverage_box_km(rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Coverage box with the drone radius converted from km to degrees."""
    cen = weighted_centroids(rows)
    km = float(cfg.drone.coverage_radius_km)
    dlat = F.lit(km_to_lat_degrees(km))
    dlon = km_to_lon_degrees(km, "centroid_latitude")
    lat, lon = F.col("centroid_latitude"), F.col("centroid_longitude")
    return cen.select(
        "province", "centroid_latitude", "centroid_longitude",
        round_half_up(lon - dlon, 6).alias("coverage_west"),
        round_half_up(lon + dlon, 6).alias("coverage_east"),
        round_half_up(lat - dlat, 6).alias("coverage_south"),
        round_half_up(lat + dlat, 6).alias("coverage_north"),
    )


def footprint_area(rows: DataFrame) -> DataFrame:
    """Reported area (one km2 per detection) next to the summed pixel footprint."""
    return rows.groupBy("province").agg(
        F.count(F.lit(1)).cast("long").alias("area_afectada_km2"),
        F.coalesce(F.sum(exact(F.col("scan") * F.col("track"))), F.lit(0)).alias("_fp"),
    ).select("province", "area_afectada_km2", round_half_up("_fp", 2).alias("footprint_km2"))


def distinct_locations(enriched_like: DataFrame) -> DataFrame:
    """Per daily group, rows and distinct (latitude, longitude) places."""
    return enriched_like.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("total_fires"),
        F.count_distinct("latitude", "longitude").cast("long").alias("distinct_locations"),
    )
