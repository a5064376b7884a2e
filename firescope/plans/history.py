"""One history of all detections, whatever source they came by."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.functions.parsing import WHITE_SPACE

KEYS = ["acq_date", "latitude", "longitude", "acq_time"]


def merged_history(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per detection with its number of records in each source and its greatest readings.

    `sources` maps the name of a count column to valid records.  Records with
    the same date, place and time of day are one detection; times compare as
    numbers, and those that are missing or no number of up to four digits are equal.
    """
    time = F.btrim("acq_time", F.lit(WHITE_SPACE))
    number = F.when(time.rlike("^[0-9]{1,4}$"), time.try_cast("int")).alias("acq_time")
    one = reduce(DataFrame.union, [rows.select(*KEYS[:3], number, "frp", "confidence", F.lit(name).alias("source")) for name, rows in sources.items()])
    return one.groupBy(*KEYS).agg(*[F.count_if(F.col("source") == name).alias(name) for name in sources], F.max("frp").alias("max_frp"), F.max("confidence").alias("max_confidence"))
