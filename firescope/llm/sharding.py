"""Uniformly random sharding with exact shard sizes.

A random order of all rows would put each block of rows into the shards in
hypergeometric numbers.  So those numbers are drawn first, one small matrix of
blocks by shards, and the rows follow it:

1. every block puts its rows in random order and deals them to the shards in
   the drawn numbers;
2. the rows travel to their shards;
3. every shard puts what arrived in random order again, which gives the slots.

All orders come from hashes of the rows and a seed, so a repeated run, or a
task that runs again after an executor is lost, places every row alike.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most blocks, and most cells of all shards together; bounds what the driver draws and what is broadcast.
MAX_BLOCKS = 1 << 16


def hypergeometric(chance: random.Random, total: int, marked: int, taken: int) -> int:
    """How many of `taken` rows, drawn from `total` without replacement, are among its `marked`.

    Inverts the distribution function around its mean; exact up to the
    rounding of doubles at any size.
    """
    if not total:
        return 0
    share = marked / total
    spread = math.sqrt(taken * share * (1 - share) * (total - taken) / max(1, total - 1))
    low = max(0, taken + marked - total, math.floor(taken * share - 12 * spread - 12))
    high = min(taken, marked, math.ceil(taken * share + 12 * spread + 12))
    k = np.arange(low, high, dtype=float)
    steps = np.log(marked - k) + np.log(taken - k) - np.log(k + 1) - np.log(total - marked - taken + k + 1)
    logs = np.r_[0.0, np.cumsum(steps)]
    below = np.cumsum(np.exp(logs - logs.max()))
    return low + min(int(np.searchsorted(below, chance.random() * below[-1], "right")), high - low)


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, as a uniformly random order of all rows would give."""
    chance, room, rest, matrix = random.Random(seed), list(shards), sum(shards), []
    for size in blocks:
        total, left, row = rest, size, []
        for shard, free in enumerate(room):
            row.append(hypergeometric(chance, total, free, left))
            total, left = total - free, left - row[-1]
            room[shard] -= row[-1]
        rest -= size
        matrix.append(row)
    return matrix


def _table(spark: SparkSession, rows: list[list[int]]) -> DataFrame:
    """(block, bounds) from a small list of lists, without a Python data source."""
    rows_json = F.from_json(F.lit(json.dumps(rows)), "array<array<long>>")
    return spark.range(1).select(F.posexplode(rows_json).alias("_block", "_bounds"))


def shard_rows(df: DataFrame, shards: int = 16, seed: int = 7, block_rows: int = 10_000) -> DataFrame:
    """`df` with `shard` (int, from 0) and `slot` (long, gapless from 0 in each shard) added.

    Shard sizes differ by one row at most.  Any row may hold nulls; rows equal
    in all columns are interchangeable.  An empty table stays empty.  Columns
    named shard or slot are replaced.  Map columns cannot be hashed and are
    refused by Spark.
    """
    spark, df = df.sparkSession, df.drop("shard", "slot")
    key = df.withColumn("_key", F.xxhash64(F.lit(seed), *df.columns))
    total = df.count()
    n_blocks = min(MAX_BLOCKS, max(1, -(-total // block_rows)))
    block = F.pmod("_key", F.lit(n_blocks)).cast("int")
    counts = {r[0]: r[1] for r in key.groupBy(block).count().collect()}
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([counts.get(b, 0) for b in range(n_blocks)], room, seed)
    bounds = F.broadcast(_table(spark, [list(accumulate(row)) for row in matrix]))

    in_block = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(1), "_key"), "_key")
    cells = max(1, min(MAX_BLOCKS, -(-total // block_rows)) // shards)
    dealt = (key.withColumn("_block", block).withColumn("_rank", F.row_number().over(in_block))
             .join(bounds, "_block")
             .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_rank"))))
             .withColumn("_again", F.xxhash64(F.lit(2), "_key"))
             .withColumn("_cell", F.floor((F.col("_again") / F.lit(2.0**64) + 0.5) * cells))
             .drop("_block", "_bounds", "_rank"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(dealt.groupBy("shard", "_cell").count()
                          .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    in_cell = Window.partitionBy("shard", "_cell").orderBy("_again", "_key")
    return (dealt.withColumn("_rank", F.row_number().over(in_cell)).join(offsets, ["shard", "_cell"])
            .select(*df.columns, "shard", (F.col("_offset") + F.col("_rank") - 1).alias("slot")))
