"""CSV files: delivery input, exports and the quarantine folder.

Reading binds columns by header name, never by position: every field is read
as text and cast by name, so a delivery with reordered or extra columns still
loads.  Writing keeps surrounding spaces and quotes per RFC 4180, and NULL is an
empty field; doubles are printed in their shortest round-trip form.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firescope.functions.parsing import MISSING_TOKENS

#: Stands for a quoted empty text while reading, which Spark would turn into NULL.
_EMPTY_TEXT = "\ue000"

#: A file whose fields may hold line breaks is read by one task, so exports are cut into files of this many rows.
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder, replacing whatever it held (even with no rows)."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files under `path`, those with the same header line together.

    One pass reads the first line of every file.  The driver gets the names of
    the files, which Spark lists there for any scan, and no more.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
                                         F.monotonically_increasing_id().alias("place"))
    firsts = lines.filter("at = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    files = firsts.groupBy(F.rtrim("header").alias("header")).agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [r.files for r in files.collect()]


def _read_by_name(spark: SparkSession, path: str, columns: list[str], **options: str) -> DataFrame:
    """All files under `path` as text, each bound by its own header; absent columns are NULL.

    Spark binds every file of a scan by the header of one, so files with
    different headers get scans of their own.  `_file` and `_mtime` tell where a row came from.
    """
    parts = []
    for files in files_by_header(spark, path):
        raw = spark.read.options(**_CSV_OPTIONS, **options).csv(files)
        present = set(raw.columns)
        parts.append(raw.select(*[F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c) for c in columns],
                                F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_modification_time").alias("_mtime")))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns) + ", _file string, _mtime timestamp")
    return reduce(DataFrame.union, parts)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every listed column as text, bound by the header of each file; absent columns are NULL."""
    raw = _read_by_name(spark, path, columns, multiLine="true", emptyValue=_EMPTY_TEXT, lineSep="\n")
    return raw.select(*[F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) for c in columns])


def delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole CSV files of a folder for `csv_records`: (file_id, file_name, content).

    The folder is partitioned by file_id and file_name, one file in each place.
    """
    files = spark.read.schema("value string, file_id long, file_name string").text(path, wholetext=True)
    return files.select("file_id", "file_name", F.col("value").alias("content"))


def csv_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """The records of whole CSV files: (file_id, source_file, record_no, columns as text).

    `files` has file_id, file_name and content.  Every file binds its fields by
    its own header, so files may order, lack and add columns as they like; an
    absent field is NULL.  Quoted fields may hold commas, line breaks and
    doubled quotes.  Blank lines are no records.  The task holds one file at a
    time, and records are numbered from 1.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for file_id, name, content in zip(*(batch.column(c).to_pylist() for c in ("file_id", "file_name", "content")), strict=True):
                lines = [row for row in csv.reader(io.StringIO(content or "", newline="")) if row]
                if len(lines) < 2:
                    continue
                place = {c.strip().lstrip("\ufeff"): i for i, c in enumerate(lines[0])}
                found = [place.get(c, 1 << 30) for c in columns]
                rows = [[row[i] if i < len(row) else None for i in found] for row in lines[1:]]
                n = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id] * n, pa.int64()), pa.array([name] * n, pa.string()), pa.array(range(1, n + 1), pa.int64()),
                     *(pa.array(c, pa.string()) for c in zip(*rows, strict=True))], ["file_id", "source_file", "record_no", *columns])

    shape = "file_id long, source_file string, record_no long, " + ", ".join(f"{c} string" for c in columns)
    return files.select("file_id", "file_name", "content").mapInArrow(read, shape)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read a header CSV folder and cast each named column to its type.

    Missing-value tokens become NULL.  A value that does not fit its type
    becomes NULL too (so validation can quarantine the row), unless `strict`,
    where it fails the read.
    """
    text = read_csv_text(spark, path, [f.name for f in schema.fields])
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
            continue
        cleaned = F.when(~F.lower(F.trim(c)).isin(MISSING_TOKENS), F.trim(c))
        if isinstance(f.dataType, T.TimestampType):
            typed = F.try_to_timestamp(cleaned, F.lit(_CSV_OPTIONS["timestampFormat"]))
        elif strict:
            typed = cleaned.cast(f.dataType)
        else:
            typed = cleaned.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
    return text.select(*cols)


def read_delivered_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Delivered detection CSV files as typed detections, bound by header name.

    Numbers and dates follow the delivery parsing rules (trimmed; missing
    tokens are NULL; decimals with a point, whole-number confidence, real
    yyyy-mm-dd dates); a value of another form becomes NULL, so validation
    quarantines its row, or fails the read when `strict`.  Text is kept as
    delivered.  `source_file` is each row's file name and `received_at` the
    file's modification time, from Spark's file metadata, unless the rows
    carry values of their own.
    """
    from firescope.functions.parsing import parse_date, parse_decimal, parse_integer, unparseable
    from firescope.schema import DETECTION_COLUMNS, DETECTION_SCHEMA

    meta = _read_by_name(spark, path, DETECTION_COLUMNS)
    cols, checks = [], []
    for f in DETECTION_SCHEMA.fields:
        if f.name == "source_file":
            typed = F.coalesce(F.col(f.name), F.col("_file"))
        elif isinstance(f.dataType, T.StringType):
            typed = F.col(f.name)
        elif isinstance(f.dataType, T.TimestampType):
            cleaned = F.when(~F.lower(F.trim(f.name)).isin(MISSING_TOKENS), F.trim(f.name))
            typed = F.coalesce(F.try_to_timestamp(cleaned, F.lit(_CSV_OPTIONS["timestampFormat"])), F.col("_mtime"))
        else:
            parser = {T.IntegerType: parse_integer, T.DateType: parse_date}.get(type(f.dataType), parse_decimal)
            typed = parser(f.name)
            checks.append(unparseable(f.name, typed))
        cols.append(typed.alias(f.name))
    out = meta.select(*cols, *[c.alias(f"_bad{i}") for i, c in enumerate(checks)])
    if strict and checks:
        bad = out.filter(" OR ".join(f"_bad{i}" for i in range(len(checks)))).limit(1).count()
        if bad:
            raise ValueError(f"unparseable values in delivered CSV under {path}")
    return out.select(*DETECTION_COLUMNS)
