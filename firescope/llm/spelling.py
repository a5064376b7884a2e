"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Every word is marked with a terminator and rotated to each of its places.  A
rotation without its last character is the word with that character left out,
so the words that share it differ there only: by a replacement from each other,
and by a deletion from the shorter word that has it as a whole rotation.  Such
a range of rotations holds at most one word for each letter of the alphabet,
whatever the corpus, and one row for each member leaves it: how many neighbours
it has there and the most frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.session import reused

LETTERS = "A-Za-zÀ-ÿ"
TERMINATOR = "$"  # no letter
BYTES_AT_ONCE = 1 << 23


def _drop_letters(doc: np.ndarray, word: np.ndarray, times: np.ndarray, names: list[str], ids: list[int | None], every: int) -> tuple[np.ndarray, Counter]:
    """Which (document, word) pairs lose a letter, and what their words become."""
    seeds = [crc32(f"{'' if i is None else i}:".encode()) for i in ids]
    spelt = [n.encode() for n in names]
    marks = np.fromiter(map(crc32, map(spelt.__getitem__, word.tolist()), map(seeds.__getitem__, doc.tolist())), np.int64, len(doc))
    hit = marks % every == 0
    changed: Counter = Counter()
    for mark, w, n in zip(marks[hit].tolist(), word[hit].tolist(), times[hit].tolist(), strict=True):
        at = mark % len(names[w])
        changed[names[w][:at] + names[w][at + 1:]] += n
    return hit, changed


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5, drop_every: int | None = None) -> DataFrame:
    """(word, n): runs of Latin letters in the texts of `docs` (doc_id, text), A-Z as a-z.

    Only words of `least_letters` or more that occur `least_count` times in all
    are returned.  A null text has no words.  With `drop_every`, the words of a
    document whose checksum of "doc_id:word" it divides lose one letter, chosen
    by that checksum, before they count: known misspellings, to measure how
    many are found.  A null doc_id counts as an empty one there.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            span = (np.cumsum(sizes) - sizes) // BYTES_AT_ONCE
            for part in np.unique(span):
                a, b = np.searchsorted(span, [part, part + 1])
                words = pc.ascii_split_whitespace(pc.ascii_lower(pc.replace_substring_regex(texts[a:b], f"[^{LETTERS}]+", " ")))
                coded = words.flatten().dictionary_encode()
                names, index = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
                changed: Counter = Counter()
                if drop_every:
                    row = np.repeat(np.arange(b - a), np.diff(words.offsets.to_numpy()))
                    pairs, times = np.unique(row * len(names) + index, return_counts=True)
                    doc, index = np.divmod(pairs, len(names))
                    real = np.array([bool(n) for n in names])[index]
                    doc, index, times = doc[real], index[real], times[real]
                    hit, changed = _drop_letters(doc, index, times, names, batch.column("doc_id")[a:b].to_pylist(), drop_every)
                    totals = np.bincount(index[~hit], times[~hit], len(names)).astype(np.int64)
                else:
                    totals = np.bincount(index, minlength=len(names))
                column = pa.array([*names, *changed], pa.string())
                n = pa.array(np.r_[totals, np.fromiter(changed.values(), np.int64, len(changed))].astype(np.int64))
                keep = pc.and_(pc.greater_equal(pc.utf8_length(column), least_letters), pc.greater(n, 0))
                yield pa.RecordBatch.from_arrays([column.filter(keep), n.filter(keep)], ["word", "n"])

    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Each word under every rotation that leaves out one letter, and under its whole rotations.

    `gap` is true for a left-out letter, `first` if it doesn't repeat the letter
    before it.  Leaving out either of two equal letters in a row gives the same
    shorter word, which has to count once.
    """
    place, size = F.col("place"), F.length("word")
    letter = F.substr("word", place + 1, F.lit(1))
    gaps = words.filter(size > 0).select("word", "n", F.explode(F.sequence(F.lit(0), size - 1)).alias("place")).select(
        F.concat(F.substr("word", place + 2), F.lit(TERMINATOR), F.substr("word", F.lit(1), place)).alias("rotation"), F.lit(True).alias("gap"),
        ((place == 0) | (F.substr("word", place, F.lit(1)) != letter)).alias("first"), "word", "n")
    whole = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("place")).select(
        F.concat(F.substr("word", place + 1), F.lit(TERMINATOR), F.substr("word", F.lit(1), place)).alias("rotation"), F.lit(False).alias("gap"),
        F.lit(True).alias("first"), "word", "n")
    return gaps.union(whole)


def _near(a: Column, b: Column) -> Column:
    """Two words of one range differ by a replacement, or by the first of equal letters that one lacks."""
    return (a["word"] != b["word"]) & (a["gap"] | b["gap"]) & ((a["gap"] & b["gap"]) | (a["first"] & b["first"]))


def near_words(words: DataFrame) -> DataFrame:
    """For each of `words` (word, n) with a neighbour: `n_near` and the most frequent one, `near_word` and `near_n`.

    Neighbours differ by exactly one inserted, deleted or replaced character;
    of equally frequent ones the first in code-point order counts.
    """
    member = F.struct("word", "n", "gap", "first")
    ranges = _rotations(words).groupBy("rotation").agg(F.collect_list(member).alias("members")).filter(F.size("members") > 1)

    def found(a: Column) -> Column:
        others = F.filter("members", lambda b: _near(a, b))
        best = F.array_min(F.transform(others, lambda b: F.struct((-b["n"]).alias("rank"), b["word"].alias("word"))))
        return F.struct(a["word"].alias("word"), F.size(others).cast("long").alias("count"), best.alias("best"))

    return (ranges.select(F.inline(F.transform("members", found))).filter("count > 0")
            .groupBy("word").agg(F.sum("count").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.rank")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of `forms` (word, form): the end of its chain of forms.

    Every round doubles the steps taken, and forms grow more frequent at each
    step, so a few rounds reach the end.
    """
    roots = reused(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reused(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The likely right form of each of `words` (word, n; each word once).

    `form` is the most frequent neighbour if it occurs `ratio` times as often as
    the word, else null; `root` follows forms to the last one and is the word
    itself without a form.  Also n, n_near (0 without neighbours) and form_n.
    An empty table gives an empty one.  `ratio` has to be above 1.
    """
    likely = F.col("near_n") >= ratio * F.col("n")
    judged = reused(words.select("word", "n").join(near_words(words), "word", "left").select(
        "word", F.when(likely, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("near_n")).alias("form_n")))
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
