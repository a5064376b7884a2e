"""Exact top-k inner products by distributed histogram selection.

For each query the k-th highest score is found first.  All tasks score their
vectors and count scores in the bins of the query's current range; the summed
histogram shows the bin that holds the k-th score, which becomes the next
range, until a bin is one value wide.  A last pass keeps the scores that reach
this value and ranks them, ties by the smaller id.

A task's own k best are all that can matter in either pass, so it reports no
more than k entries for a query.  Queries go out in blocks of a fixed size.
Each block's result is written before the next one starts, so the driver never
holds more than one block, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firescope.session import new_run_dir

RESULT = "query_id long, rank int, vec_id long, score long"
QUERY_BLOCK = 4096
BINS = 4096
ROWS_AT_ONCE = 2048


def scaled_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(id, vector) with each component x as floor(scale * x).

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return df.filter(F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector ends in zeros, a longer one meets nothing there."""
    sizes = np.diff(vectors.offsets.to_numpy())
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int64)
    fits = place < width
    out[row[fits], place[fits]] = vectors.flatten().to_numpy()[fits]
    return out


def _best(queries: np.ndarray, own: np.ndarray, k: int, report: Callable, schema: str) -> Callable:
    """A task that scores its vectors and reports on each query's k best of a run of rows."""
    names = [c.split()[0] for c in schema.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"), queries.shape[1])
                order = np.argsort(ids)
                ids, vectors = ids[order], vectors[order]
                safe = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1]) < 2**53
                scores = (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64) if safe else queries @ vectors.T
                far = np.iinfo(np.int64).min
                scores[own[:, None] == ids[None, :]] = far
                kth = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                query, at = np.nonzero((scores >= kth[:, None]) & (scores > far))
                value = scores[query, at]
                by = np.lexsort((at, -value, query))
                query, at, value = query[by], at[by], value[by]
                begins = np.searchsorted(query, np.arange(len(queries)))
                top = np.arange(len(query)) - begins[query] < k
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in report(query[top], ids[at[top]], value[top])], names)

    return score


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's k best other rows by inner product: (query_id, rank, vec_id, score).

    `vectors` has `id` (long) and `vector` (array of long); `is_query` picks
    the queries among them.  Higher scores come first, ties by smaller id.
    With fewer than k candidates all are returned; without queries, nothing.
    Rows with a query's id are never its candidates.  Of queries with the same
    id the one with the smallest vector counts; other rows count each by
    itself.  Scores that may not fit 64 bits raise an error.
    """
    spark = vectors.sparkSession
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    largest, longest, n_queries = vectors.agg(
        F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))), F.max(F.when(is_query, size)),
        F.count_if(is_query)).first()
    if (largest or 0) * (longest or 0) >= 2**62:
        raise ValueError("the components are too large for scores of 64 bits")
    if not n_queries:
        return spark.createDataFrame([], RESULT)
    folder, n_blocks = new_run_dir(spark, "top-scores"), -(-n_queries // (QUERY_BLOCK // 2))
    for block in range(n_blocks):
        mine = vectors.filter(is_query & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block))
        rows = mine.groupBy("id").agg(F.min("vector").alias("vector")).collect()
        if rows:
            _block(vectors, rows, int(largest or 0), k).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder)


def _block(vectors: DataFrame, rows: list, largest: int, k: int) -> DataFrame:
    own = np.array([r["id"] for r in rows])
    queries = np.zeros((len(rows), max(len(r["vector"]) for r in rows)), np.int64)
    for i, r in enumerate(rows):
        queries[i, :len(r["vector"])] = r["vector"]
    high = np.abs(queries).sum(axis=1) * largest
    low, width = -high, np.maximum(1, -(-(2 * high + 1) // BINS))
    while True:
        def bins(query, _, value, low=low, width=width):
            bin_no = np.clip((value - low[query]) // width[query], -1, BINS)
            pairs, counts = np.unique(np.c_[query, bin_no], axis=0, return_counts=True)
            return pairs[:, 0], pairs[:, 1], counts

        shape = "query long, bin long, n long"
        histogram = vectors.mapInArrow(_best(queries, own, k, bins, shape), shape).groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        reached = histogram.withColumn("upto", F.sum("n").over(down)).filter(F.col("upto") >= k).groupBy("query").agg(F.max("bin").alias("bin"))
        found = {r["query"]: r["bin"] for r in reached.collect()}
        for q in range(len(rows)):  # a query with fewer than k candidates keeps its lowest bound
            low[q] += found.get(q, 0) * width[q]
        if (width == 1).all():
            break
        few = np.array([q not in found for q in range(len(rows))])
        width = np.where(few, 1, np.maximum(1, -(-width // BINS)))

    def keep(query, ids, value):
        reaches = value >= low[query]
        return own[query[reaches]], ids[reaches], value[reaches]

    shape = "query_id long, vec_id long, score long"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(_best(queries, own, k, keep, shape), shape).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
