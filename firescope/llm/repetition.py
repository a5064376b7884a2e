"""Quality rules on repeated text, found with a suffix array.

The words of each text get a suffix array by prefix doubling, and neighbours in
it get their longest common prefix.  Every run of neighbours that share a
prefix is a repeated passage; the spans of all passages long enough are
joined, which gives the share of the text that repeats and its longest repeat.

A slice of about 2 MB of texts is worked on at once with array operations;
ranks start from the text's number, so suffixes of different texts never meet.
Most texts have no long repeat at all.  Those show in the three-word windows
that the base rules count anyway, and need no suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.llm.text_arrays import SPACE, WORD_FACTORS, group_starts, mix, slices, word_bounds, word_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(values: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which values occur more than once, or did so before."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def _spread(flags: np.ndarray, width: int) -> np.ndarray:
    """Words inside any flagged window of `width` words."""
    inside = flags.copy()
    for j in range(1, width):
        inside[j:] |= flags[:-j]
    return inside


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words from it on that stands elsewhere in its text.

    `words` are numbers or hashes, `text` ascending text numbers.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1] + text.astype(np.int64) * n
    rank = np.unique(rank, return_inverse=True)[1]
    begins = group_starts(text)
    sizes = np.diff(np.r_[begins, n])
    left = np.repeat(begins + sizes, sizes) - np.arange(n)
    levels, reach = [rank], 1
    while True:  # ranks by the first `reach` words
        follows = np.zeros(n, np.int64)
        more = np.flatnonzero(left > reach)
        follows[more] = rank[more + reach] + 1
        distinct, rank = np.unique(rank * (n + 1) + follows, return_inverse=True)
        if len(distinct) == n:
            break
        levels.append(rank)
        reach *= 2
    order = np.argsort(rank)
    here, there = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(0, n - 1), np.int64)
    for level in reversed(range(len(levels))):
        ranks = np.r_[levels[level], -1]  # a suffix that has ended matches nothing
        same = (ranks[np.minimum(here, n)] == ranks[np.minimum(there, n)]) & (here < n) & (there < n)
        step = same * (1 << level)
        here, there, common = here + step, there + step, common + step
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def repetition_counts(data: np.ndarray, offsets: np.ndarray, least: int) -> dict[str, np.ndarray]:
    """The `COUNTS` of each text of a slice; `least` is the fewest words that make a repeated passage."""
    n_texts = len(offsets) - 1
    starts, ends, text = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    breaks = np.r_[-1, np.flatnonzero(data == 10), len(data)]
    after = np.searchsorted(breaks, starts)  # the line break that follows each word
    firsts = group_starts(after + text)
    whose, after = text[firsts], after[firsts]
    line_starts = np.maximum(offsets[whose], breaks[after - 1] + 1)
    line_ends = np.minimum(offsets[whose + 1], breaks[after])
    lines = mix(word_hashes(data, line_starts, line_ends) + mix(whose))

    windows = np.zeros(len(words), bool)
    whole = np.flatnonzero(text[2:] == text[:-2])
    three = sum((words[whole + j] * WORD_FACTORS[j] for j in range(3)), mix(text[whole]))
    windows[whole] = _repeated(mix(three))
    repeated = _spread(windows, 3)

    covered, longest = np.zeros(len(words), bool), np.zeros(n_texts, np.int64)
    run = np.convolve(windows, np.ones(least - 2, int))[:len(windows)] == least - 2 if len(words) else windows
    suspects = np.isin(text, np.unique(text[run]))
    if suspects.any():
        lengths = np.zeros(len(words), np.int64)
        lengths[suspects] = longest_repeats(words[suspects], text[suspects])
        passages = np.flatnonzero(lengths >= least)
        change = np.bincount(passages, minlength=len(words) + 1) - np.bincount(passages + lengths[passages], minlength=len(words) + 1)
        covered = np.cumsum(change)[:-1] > 0
        np.maximum.at(longest, text[passages], lengths[passages])
    return dict(zip(COUNTS, (
        np.bincount(text, minlength=n_texts), _per_text(~SPACE[data] & (data & 0xC0 != 0x80), offsets), _per_text(SYMBOLS[data], offsets),
        np.bincount(whose[_repeated(lines, later_only=True)], minlength=n_texts), np.bincount(text[repeated], minlength=n_texts), np.bincount(text[covered], minlength=n_texts), longest), strict=True))


def repetition_rules(docs: DataFrame, least: int = 10, most_covered: float = 0.3, longest: int = 100) -> DataFrame:
    """Counts and verdict for each document: (doc_id, counts, base_failed, kept).

    `docs` needs doc_id and text.  A document fails the base rules with fewer
    than 50 words, or when more than half of them stand in three-word windows
    that repeat.  It is kept if it passes them, repeated passages of `least`
    words or more cover at most `most_covered` of its words, and none of them
    is longer than `longest` words.  A null text counts as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in slices(batch.column("text")):
                counts = repetition_counts(data, offsets, least)
                ids = batch.column("doc_id").slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("n_covered_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
