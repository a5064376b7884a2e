"""Generic Column builders: NaN handling, rounding, UTC dates, text widths.

All builders return JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from firescope.schema import DOUBLE_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value (NULL included) is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN (non-double columns: not NULL)."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)


def doubles_without_nan(columns=DOUBLE_COLUMNS) -> dict[str, Column]:
    """withColumns map turning NaN into NULL in every listed double column."""
    return {c: nan_to_null(c) for c in columns}


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero on the decimal value, returned as double.

    Going through decimal(38,10) first makes 1.005 round to 1.01, as a decimal
    database does, instead of following the binary double's expansion.
    """
    return F.round(exact(c), scale).cast("double")


def exact(c: str | Column) -> Column:
    """A double as a decimal, whose sums do not depend on the order of the rows."""
    return col(c).cast("decimal(38,10)")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def cut(c: str | Column, width: int) -> Column:
    """First `width` characters of a text value; NULL stays NULL."""
    return F.substring(col(c), 1, width)


def normalized_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text (NULL for NULL)."""
    return F.lower(F.trim(col(c)))


def ts_literal(ts: datetime) -> Column:
    """Timestamp literal for a run time; naive datetimes are taken as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts).cast("timestamp")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col(d)).cast("date")


def hour_timestamp(d: str | Column, hour: str | Column) -> Column:
    """UTC instant at `hour` o'clock of date `d`, independent of the session zone."""
    seconds = F.unix_date(col(d)).cast("long") * F.lit(86400) + col(hour).cast("long") * F.lit(3600)
    return F.timestamp_seconds(seconds)
