"""Domain rules of the detection feed as Column builders.

Validity, quality score, intensity, risk priority and the normalised platform and
pass labels.  Every rule is a built-in expression; nothing here needs a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firescope.config import IntensityBands, RiskBands, ScoreBands, ValidationRules
from firescope.functions.columns import col, normalized_text, present


def validity_conditions(rules: ValidationRules = ValidationRules()) -> dict[str, Column]:
    """The five validity rules by name.  Each is NULL-free: a missing value fails."""
    frp, conf = F.col("frp"), F.col("confidence")
    return {
        "frp_positive": F.coalesce(present(frp) & (frp > F.lit(rules.min_frp)), F.lit(False)),
        "confidence_above_30": F.coalesce(conf > F.lit(rules.min_confidence), F.lit(False)),
        "latitude_present": present("latitude"),
        "longitude_present": present("longitude"),
        "acq_date_present": F.col("acq_date").isNotNull(),
    }


def is_valid(rules: ValidationRules = ValidationRules()) -> Column:
    """Boolean validity flag, never NULL, so a split puts every row on one side."""
    conds = list(validity_conditions(rules).values())
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def valid_filter(rules: ValidationRules = ValidationRules()) -> Column:
    """The validity rule written as plain comparisons, for filters.

    Unlike is_valid() it carries no coalesce, so Catalyst can push every
    conjunct into the Parquet scan; a NULL comparison drops the row either way.
    """
    frp, conf = F.col("frp"), F.col("confidence")
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        (frp > F.lit(rules.min_frp)) & ~F.isnan(frp)
        & (conf > F.lit(rules.min_confidence))
        & lat.isNotNull() & ~F.isnan(lat)
        & lon.isNotNull() & ~F.isnan(lon)
        & F.col("acq_date").isNotNull()
    )


def quality_score(confidence: str | Column = "confidence", bands: ScoreBands = ScoreBands()) -> Column:
    """Quality score band of a confidence value (NULL falls to the low band)."""
    c = col(confidence)
    return (
        F.when(c >= bands.high_confidence, F.lit(bands.high_score))
        .when(c >= bands.medium_confidence, F.lit(bands.medium_score))
        .otherwise(F.lit(bands.low_score))
        .cast("int")
    )


def intensity_level(frp: str | Column = "frp", bands: IntensityBands = IntensityBands()) -> Column:
    """Intensity label of a power value; NULL, zero and negatives are low."""
    f = col(frp)
    return (
        F.when(f >= bands.high_frp, F.lit(bands.high_label))
        .when(f >= bands.medium_frp, F.lit(bands.medium_label))
        .otherwise(F.lit(bands.low_label))
    )


def risk_priority(rounded_sum: str | Column, bands: RiskBands = RiskBands()) -> Column:
    """Risk label from a province's rounded summed power."""
    s = col(rounded_sum)
    return (
        F.when(s >= bands.high_frp_sum, F.lit(bands.high_label))
        .when(s >= bands.medium_frp_sum, F.lit(bands.medium_label))
        .otherwise(F.lit(bands.low_label))
    )


def platform(satellite: str | Column = "satellite") -> Column:
    """'Terra' or 'Aqua' whatever the case, spacing or suffix; else 'Other'."""
    s = normalized_text(satellite)
    return (
        F.when(s.startswith("terra"), F.lit("Terra"))
        .when(s.startswith("aqua"), F.lit("Aqua"))
        .otherwise(F.lit("Other"))
    )


def pass_label(daynight: str | Column = "daynight") -> Column:
    """Day/night pass, trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col(daynight)))


def acq_hour(acq_time: str | Column = "acq_time") -> Column:
    """Hour of an HHMM text time, padded or not ('0412' and '412' give 4).

    NULL when the trimmed text is empty or not all digits.
    """
    t = F.trim(col(acq_time))
    digits = t.rlike("^[0-9]+$")
    return F.when(digits, F.floor(t.try_cast("long") / F.lit(100)).cast("int"))


def acq_time_number(acq_time: str | Column = "acq_time") -> Column:
    """HHMM text time read as an integer; NULL when not all digits."""
    t = F.trim(col(acq_time))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))
