"""Removal of lines that repeat or nearly repeat an earlier line of the corpus.

Exact set-similarity join over lines.  A line's tokens are its distinct word
shingles, ordered by rarity in the whole corpus.  Two similar lines share one
of their first few tokens (prefix filter), their sizes are close (length
filter), and the places of the shared token leave room for the overlap they
need (positional filter).  Pairs that pass all three are verified, and the
later line goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.llm.similar_sets import KEY, each_piece, least_overlap, search_blocks, shared_records
from firescope.llm.text_arrays import group_starts, shingles, slices, word_bounds, word_hashes


def later_matches(sizes: list[int], sets: list[list[int]], percent: int, keys: list | None = None,
                  settled: Sequence[bool] | None = None) -> list[int]:
    """Positions of sets that are at least `percent` similar to an earlier one.

    Tokens stand in one common order, rarest first.  `sizes` are the full set
    sizes; `sets` may leave out tokens that no other set has.  Sets with equal
    `keys` are not compared.  Those `settled` are known to have an earlier
    match; later ones are compared with them, and they are not returned.
    """
    keys, settled = keys or list(range(len(sets))), settled or [False] * len(sets)
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    whole, later = [frozenset(s) for s in sets], []
    for this, tokens in enumerate(sets):
        n, tried, matched = sizes[this], set(), settled[this]
        prefix = tokens[:len(tokens) - least_overlap(n, percent) + 1]
        for place, token in enumerate(prefix):
            for other, there in () if matched else index[token]:
                m = sizes[other]
                if other in tried or keys[other] == keys[this] or 100 * min(n, m) < percent * max(n, m):
                    continue
                tried.add(other)  # the first token they share, so none before it counts
                need = -(-percent * (n + m) // (100 + percent))
                if min(len(tokens) - place, len(sets[other]) - there) >= need and len(whole[this] & whole[other]) >= need:
                    matched = True
                    break
            index[token].append((this, place))
        if matched and not settled[this]:
            later.append(this)
    return later


def _read(width: int):
    def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for first, data, offsets in slices(batch.column("text")):
            docs = batch.column("doc_id").slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False)
            starts, ends, text = word_bounds(data, offsets)
            breaks = np.flatnonzero(data == 10)
            before = np.searchsorted(breaks, starts)
            line = before + text  # one number for each line of the slice
            begins = group_starts(line)
            keys = np.zeros(len(begins), KEY)
            keys["doc"] = docs[text[begins]]
            keys["line"] = before[begins] - np.searchsorted(breaks, offsets[text[begins]])
            record = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(line)]))
            yield keys, *shingles(word_hashes(data, starts, ends), record, width)

    return read


def _match_pieces(percent: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in each_piece(batches):
            sets, keys = [np.frombuffer(t, "<u8").tolist() for t in piece["tokens"]], list(zip(piece["doc_id"], piece["line"], strict=True))
            later = later_matches(piece["n"], sets, percent, keys, piece["settled"])
            if later:
                kinds = {"record": pa.int64(), "doc_id": pa.int64(), "line": pa.int32()}
                yield pa.RecordBatch.from_arrays([pa.array([piece[c][i] for i in later], kind) for c, kind in kinds.items()], list(kinds))

    return match


def repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Lines to remove: (doc_id, line), with lines counted from 0.

    A line goes when some earlier line (smaller doc_id, or the same document
    further up) has the same words or shingles at least `percent` per cent
    similar.  Lines without words never match.  Lines with fewer than `width`
    words match only when all their words agree.
    """
    records = shared_records(docs.select(F.col("doc_id").cast("long"), "text"), _read(width), percent)
    near = search_blocks(records, _match_pieces(percent), "record long, doc_id long, line int", lambda found, _: found.select("record").distinct())
    return records.filter("first_doc is not null").select("doc_id", "line").union(near.select("doc_id", "line")).distinct()


def drop_repeated_lines(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with repeated lines cut from `text`, and `n_lines` and `n_removed` (long) added.

    The remaining lines keep their order and bytes; a text that loses all its
    lines becomes empty and a null text stays null with no lines.  doc_id must
    not be null; rows that repeat one are not matched with each other, and
    lose the lines that any of them loses.  Columns of those names are replaced.
    """
    gone = repeated_lines(docs, width, percent).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, F.col("doc_id") == F.col("_id"), "left")
            .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
            .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("_id", "_gone"))
