"""Data-quality audits of the delivered detections: stage counts, rule failures,
key violations, value profiles and the score / intensity bands in use.

Each audit is one aggregation pass.  Profiles over many columns unpivot the
columns into (column, value) pairs so one grouping handles them all, instead of
one distinct aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, STATUS_REJECTED, FireConfig
from firescope.functions.columns import cut, nan_to_null
from firescope.functions.rules import intensity_level, is_valid, quality_score, validity_conditions
from firescope.schema import DETECTION_COLUMNS, DOUBLE_COLUMNS, NATURAL_KEY, TEXT_COLUMNS


def stage_counts(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: extracted, valid and rejected row counts."""
    ok = is_valid(cfg.rules)
    return detections.agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(ok).alias("valid"),
        F.count_if(~ok).alias("rejected"),
    )


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Rejected rows per validation status (one row, or none without rejects)."""
    return (
        validated.filter(F.col("validation_status") == STATUS_REJECTED)
        .groupBy("validation_status").agg(F.count(F.lit(1)).alias("rows"))
    )


def rule_failure_counts(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing each validity rule, and rows failing only that rule."""
    conds = validity_conditions(cfg.rules)
    aggs = []
    for name, ok in conds.items():
        others = [c for n, c in conds.items() if n != name]
        all_others = others[0]
        for c in others[1:]:
            all_others = all_others & c
        aggs += [F.count_if(~ok).alias(f"{name}__failed"), F.count_if(~ok & all_others).alias(f"{name}__only")]
    wide = detections.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}__failed").alias("failed"),
                 F.col(f"{name}__only").alias("only_failure"))
        for name in conds
    ])
    return wide.select(F.inline(rows))


def key_violations(valid_rows: DataFrame, key: list[str] = NATURAL_KEY) -> DataFrame:
    """Natural keys that repeat or have a NULL part (NULLs group together)."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return (
        valid_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
        .filter((F.col("row_count") > 1) | any_null)
        .select("acq_date", "latitude", "longitude", "acq_time", "row_count")
    )


def score_bands(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct confidence value with its score band and row count."""
    return detections.groupBy("confidence").agg(F.count(F.lit(1)).alias("rows")).select(
        "confidence", quality_score("confidence", cfg.scores).alias("data_quality_score"), "rows")


def intensity_bands(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct power value (NaN as NULL) with its intensity level and row count."""
    return (
        detections.select(nan_to_null("frp").alias("frp"))
        .groupBy("frp").agg(F.count(F.lit(1)).alias("rows"))
        .select("frp", intensity_level("frp", cfg.intensity).alias("intensity_level"), "rows")
    )


def quality_intensity_matrix(valid_rows: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score band by intensity level counts for valid rows."""
    lv = cfg.intensity
    level = intensity_level("frp", lv)
    return valid_rows.groupBy(quality_score("confidence", cfg.scores).alias("data_quality_score")).agg(
        F.count_if(level == lv.high_label).alias("alta"),
        F.count_if(level == lv.medium_label).alias("media"),
        F.count_if(level == lv.low_label).alias("baja"),
        F.count(F.lit(1)).alias("total"),
    )


def confidence_histogram(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ten-point confidence bands (100 joins band 90) with total and valid rows."""
    c = F.col("confidence")
    band = F.when(c == 100, F.lit(90)).otherwise(F.floor(c / F.lit(10)) * 10).cast("int")
    return (
        detections.filter(c.isNotNull())
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_valid(cfg.rules)).alias("valid_rows"))
    )


def column_profile(detections: DataFrame, columns: list[str] = DETECTION_COLUMNS) -> DataFrame:
    """Per column: rows, NULLs, NaNs (doubles) and distinct non-NULL values.

    Every (column, value) pair is produced once per row and grouped; NaN is one
    value.  The first grouping collapses repeats map-side, the second counts
    distinct values per column.
    """
    def as_text(c: str) -> F.Column:
        # Doubles: -0.0 equals 0.0, so both print as one value.  Local times can name two instants.
        x = F.unix_micros(c) if kinds[c] == "timestamp" else F.col(c)
        return (F.when(x == 0, F.lit(0.0)).otherwise(x) if c in DOUBLE_COLUMNS else x).cast("string")

    kinds = dict(detections.dtypes)
    pairs = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                 as_text(c).alias("value"),
                 (F.isnan(F.col(c)) if c in DOUBLE_COLUMNS else F.lit(False)).alias("is_nan"))
        for i, c in enumerate(columns)
    ])
    long_form = detections.select(F.inline(pairs))
    per_value = long_form.groupBy("pos", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_nan")).alias("n_nan"))
    return (
        per_value.groupBy("pos", "column_name").agg(
            F.sum("n").cast("long").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
            F.sum("n_nan").cast("long").alias("nans"),
            F.count("value").cast("long").alias("distinct_values"),
        )
        .orderBy("pos").drop("pos")
    )


TEXT_WIDTH_COLUMNS = ["satellite", "instrument", "version", "daynight", "acq_time"]


def text_variants(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored variants of the coded text columns, normalised, with a width check."""
    widths = {"acq_time": cfg.widths.acq_time, "satellite": cfg.widths.satellite,
              "instrument": cfg.widths.instrument, "version": cfg.widths.version,
              "daynight": cfg.widths.daynight}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(widths[c]).alias("width"))
        for c in TEXT_WIDTH_COLUMNS
    ])
    return (
        detections.select(F.inline(pairs))
        .groupBy("column_name", "value", "width").agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "column_name", "value", "rows",
            F.lower(F.trim(F.col("value"))).alias("normalized"),
            F.coalesce(F.char_length("value") > F.col("width"), F.lit(False)).alias("too_wide"),
        )
    )


def typed_detections(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row retyped as the silver layer does: NaN as NULL, text cut to width."""
    w = cfg.widths
    widths = {"acq_time": w.acq_time, "satellite": w.satellite, "instrument": w.instrument,
              "version": w.version, "daynight": w.daynight}
    return detections.select(*[
        nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS
        else cut(c, widths[c]).alias(c) if c in TEXT_COLUMNS
        else F.col(c)
        for c in DETECTION_COLUMNS
    ])


def rule_failures_by_file(detections: DataFrame, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per delivered file: rows, rejected rows and rows failing each validity rule.

    One aggregation over the rows; it tells which deliveries bring which defects.
    """
    conds = validity_conditions(cfg.rules)
    ok = is_valid(cfg.rules)
    return detections.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("rejected_rows"),
        *[F.count_if(~c).alias(f"failed_{name}") for name, c in conds.items()],
    )
