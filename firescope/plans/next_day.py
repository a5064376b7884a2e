"""Where fires are likely the next day, cell by cell of a quarter-degree grid.

The number of detections of a day is explained by what a cell and its
neighbours had in the days before it: a linear model over counts of the last
1, 3, 7 and 28 days.  For each forecast day the model is fitted on the earlier days
alone.  Its sums of products are whole numbers added up by Spark, so rows dated on or
after a day cannot change its forecast in any digit.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, Box, FireConfig
from firescope.session import reused

CELL = 0.25
SPANS = (1, 3, 7, 28)
TRAINING_DAYS = 28


def _on_grid(valid: DataFrame, box: Box) -> DataFrame:
    """(y, x, day) of the rows inside the box, its north and east edges left out."""
    inside = (F.col("latitude") >= box.south) & (F.col("latitude") < box.north) & (F.col("longitude") >= box.west) & (F.col("longitude") < box.east)
    return valid.filter(inside).select(F.floor((F.col("latitude") - box.south) / CELL).alias("y"), F.floor((F.col("longitude") - box.west) / CELL).alias("x"), F.unix_date("acq_date").alias("day"))


def _features(valid: DataFrame, box: Box, first: int, last: int) -> tuple[DataFrame, list[str]]:
    """One row per cell and day: its detections and the counts of the days before it, here and in the 3 x 3 cells around."""
    rows, columns = round((box.north - box.south) / CELL), round((box.east - box.west) / CELL)
    counts = _on_grid(valid, box).filter(F.col("day").between(first - max(SPANS), last)).groupBy("y", "x", "day").agg(F.count("*").alias("n"))
    beside = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    around = counts.withColumn("dy", beside).withColumn("dx", beside).groupBy((F.col("y") + F.col("dy")).alias("y"), (F.col("x") + F.col("dx")).alias("x"), "day").agg(F.sum("n").alias("near"))
    cells = valid.sparkSession.range(rows * columns).select(F.floor(F.col("id") / columns).alias("y"), (F.col("id") % columns).alias("x"))
    every = cells.withColumn("day", F.explode(F.sequence(F.lit(first - max(SPANS)), F.lit(last))))
    held = every.join(counts, ["y", "x", "day"], "left").join(around, ["y", "x", "day"], "left").fillna(0, ["n", "near"])

    def before(c: str, span: int) -> Column:
        return F.sum(c).over(Window.partitionBy("y", "x").orderBy("day").rowsBetween(-span, -1))

    named = {f"{c}{span}": before(c, span) for c in ("n", "near") for span in SPANS}
    return held.withColumns(named).filter(F.col("day") >= first), list(named)


def next_day_risk(valid: DataFrame, first: date, last: date, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """Detections and expected detections of every cell and day from `first` to `last`, those without fires included."""
    box, start = cfg.national_box, (first - timedelta(TRAINING_DAYS) - date(1970, 1, 1)).days
    end = (last - date(1970, 1, 1)).days
    table, names = _features(valid, box, start, end)
    table = reused(table)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = table.groupBy("day").agg(*[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i, j in pairs],
                                    *[F.sum(F.col(c) * F.col("n")).alias(f"t{i}") for i, c in enumerate(names)]).collect()
    weights = []
    for day in range(start + TRAINING_DAYS, end + 1):
        past = [r for r in sums if r.day < day]
        products, targets = np.zeros((len(names),) * 2), np.array([float(sum(r[f"t{i}"] for r in past)) for i in range(len(names))])
        for i, j in pairs:
            products[i, j] = products[j, i] = sum(r[f"p{i}_{j}"] for r in past)
        steady = np.eye(len(names)) * (1 + products.trace() * 1e-4)  # keeps weights small where counts say the same
        weights.append((day, np.linalg.solve(products + steady, targets).tolist()))
    fitted = valid.sparkSession.createDataFrame(weights, "day int, weights array<double>")
    foreseen = sum((F.col(c) * F.col("weights")[i] for i, c in enumerate(names)), F.lit(0.0))
    return table.join(F.broadcast(fitted), "day").select(
        F.date_from_unix_date("day").alias("acq_date"), (box.south + F.col("y") * CELL).alias("cell_south"), (box.west + F.col("x") * CELL).alias("cell_west"),
        F.col("n").alias("detections"), F.greatest(foreseen, F.lit(0.0)).alias("expected_detections"))
