"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets.  Doubles match when they differ by at most
`tol` (one unit in the last printed place of the rounded measures), timestamps
are compared as UTC instants.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["detections", "zones", "feed_text"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, tol_digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, tol_digits)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, tol_digits: int = 6, float_slack: float = 0.0) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ:\n spark  {s_cols}\n duckdb {d_cols}"
    if float_slack:
        return _assert_close(s_rows, d_rows, float_slack)
    a = Counter(tuple(_norm(v, tol_digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, tol_digits) for v in r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}\n only spark: {only_s}\n only duckdb: {only_d}")
    return len(s_rows)


def _key(r):
    return tuple("" if v is None else (round(v, 0) if isinstance(v, float) else str(v)) for v in r)


def _assert_close(s_rows, d_rows, slack):
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for x, y in zip(s_sorted, d_sorted):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= slack, f"{x} vs {y}"
            else:
                assert _norm(u, 9) == _norm(v, 9), f"{x} vs {y}"
    return len(s_rows)
