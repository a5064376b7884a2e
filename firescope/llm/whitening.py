"""Whitened embeddings: coordinates on the principal components, each with variance 1.

Two passes over the vectors give exact whole-number sums: first of every
dimension, then of the products of what is left after the rounded mean is
taken away, so large means cost no digits.  Only these sums, whose size depends
on the number of dimensions alone, come to the driver.  `contour_eigen` finds
the components there, and a third pass projects the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.llm.contour_eigen import largest_eigenpairs

ROWS_AT_ONCE = 2048
EXACT = 2.0**53
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def grid_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(id, vector) with each entry c as floor(scale * c) + offset.

    Rows whose vector is null or holds a null or non-finite entry are left out.
    """
    sound = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return df.filter(F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + offset).alias("vector"))


def _matrices(batches: Iterator[pa.RecordBatch], width: int, missing: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a few thousand rows at a time; entries that a vector lacks are `missing`."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            vectors = part.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            out = np.full((len(sizes), width), missing, np.int64)
            out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
            yield part.column("id"), out


def _sums(vectors: DataFrame, width: int, missing: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over all rows of the whole numbers that `values` adds up for a block of rows, as Python integers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = None, 0.0
        for _, block in _matrices(batches, width, missing):
            new = values(block)
            size += float(np.abs(new).max(initial=0))
            if size >= 2.0**62:
                raise OverflowError("the entries are too large for exact sums")
            total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["cell", "value"])

    cells = vectors.mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    found = {r["cell"]: int(r["value"]) for r in cells.collect()}
    return np.array([found[c] for c in range(len(found))], object)


def covariance(vectors: DataFrame, width: int, missing: int = 0) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums of each dimension (exact) and covariance with divisor n."""
    sums = _sums(vectors, width, missing, lambda block: np.r_[block.sum(axis=0), len(block)])
    n, sums = int(sums[-1]), sums[:-1]
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)

    def products(block: np.ndarray) -> np.ndarray:
        left = block - centre
        if float(np.abs(left).max(initial=0)) ** 2 * len(left) >= EXACT:
            raise OverflowError("the entries are too large for exact products")
        return (left.T.astype(float) @ left.astype(float)).astype(np.int64)

    both = _sums(vectors, width, missing, products).reshape(width, width)
    rest = sums - n * centre.astype(object)
    return n, sums, ((n * both - np.outer(rest, rest)) / (n * n)).astype(float)


def whiten(vectors: DataFrame, components: int = 32, missing: int = 0) -> DataFrame:
    """Coordinates of `vectors` (id, vector of whole numbers) on the largest components of their covariance.

    One row for each vector and component, numbered from 1 by falling variance:
    `whitened` has mean 0 and variance 1; `explained` is the component's share
    of the whole variance.  `deviation` is the sum over dimensions of (n x - S)^2,
    with the number of vectors n and the sum S, or null if that exceeds 64 bits.
    `identity_error` is the largest entry of the whitened covariance minus the
    identity.

    Components without variance are left out, so vectors that are all equal
    give no rows, as does an empty table.  Rows that repeat an id or a vector
    count each time.  A vector shorter than the longest ends in `missing`.
    Entries more than about 2 million from their mean stop the job with an error.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    n, sums, cov = covariance(vectors, width, missing)
    values, axes = largest_eigenpairs(cov, components)
    weights = axes / np.sqrt(values)
    error = float(np.abs(weights.T @ cov @ weights - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(cov) if len(values) else values
    whole = np.array([s // n for s in sums], np.int64)
    part = np.array([s % n for s in sums], np.int64)  # x - S / n is (x - whole) - part / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for ids, block in _matrices(batches, width, missing):
            left = block - whole
            rough = ((n * left.astype(float) - part) ** 2).sum(axis=1)
            exact = ((n * left - part) ** 2).sum(axis=1)
            deviation = pa.array(np.repeat(exact, k), mask=np.repeat(rough >= 2.0**63 * (1 - 1e-9), k))
            rows = len(block)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)), deviation,
                 pa.array(((left - part / n) @ weights).reshape(-1)), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                [c.split()[0] for c in WHITENED.split(", ")])

    return vectors.mapInArrow(project, WHITENED)
