"""Sharding, mixing, top scores and repetition rules on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from firescope.llm.repetition import longest_repeats, repetition_rules
from firescope.llm.sharding import communication_matrix, hypergeometric, shard_rows
from firescope.llm.source_mix import mix_sources, mixed_documents
from firescope.llm.top_scores import scaled_vectors, top_scores


def test_shards_are_exact_gapless_and_repeatable(spark):
    rows = [(i // 2, None if i % 7 == 0 else f"t{i % 50}", i) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    first = shard_rows(df, shards=8, block_rows=100).collect()
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shard_rows(df.repartition(5), shards=8, block_rows=100).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    assert shard_rows(df.limit(0)).count() == 0


def test_matrix_has_the_right_margins_and_mean():
    matrix = communication_matrix([70, 0, 130, 300], [200, 200, 100], seed=1)
    assert [sum(r) for r in matrix] == [70, 0, 130, 300]
    assert [sum(c) for c in zip(*matrix, strict=True)] == [200, 200, 100]
    chance = random.Random(5)
    draws = [hypergeometric(chance, 1000, 300, 50) for _ in range(4000)]
    assert abs(np.mean(draws) - 15) < 0.3
    assert abs(np.var(draws) - 50 * 0.3 * 0.7 * 950 / 999) < 0.8


def _targets(sizes):
    """Shares by weight, with the excess over three times a source dealt out again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, target, free = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, set(order)
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in order if s not in free)
        target = {s: left * weight[s] / sum(weight[x] for x in free) if s in free else 3 * sizes[s] for s in order}
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            return target
        free -= over


def test_mix_meets_its_targets(spark):
    chance = random.Random(2)
    rows = [(i, " ".join(["w"] * chance.randrange(0, 60)), None if i % 11 == 0 else f"s{i % 5 if i % 40 else 9}") for i in range(800)]
    rows.append((900, None, "empty"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    mix = mix_sources(docs).groupBy("doc_id", "size", "target").agg(F.sum("words").alias("taken")).collect()
    source_of, targets = {r[0]: r[2] for r in rows}, _targets(sizes)
    assert len(mix) == len(rows)
    for r in mix:
        assert r.taken <= 3 * r["size"]
        assert abs(r.target - targets[source_of[r.doc_id]]) < 1e-6
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 5 + 0.002 * targets[s] for s in sizes)
    words = Counter()
    for r in mixed_documents(docs).collect():
        words[r.source] += len(r.text.split())
    assert words == Counter(taken)
    assert mix_sources(docs.limit(0)).count() == 0


def test_sources_of_any_size_meet_their_targets(spark):
    """Sixty small sources beside one that fills nearly all slots, which then hold several words each."""
    rows = [(i, "w " * 100, f"s{i:02}") for i in range(60)] + [(100 + i, "w " * 3000, "z") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, slots=2000).groupBy("source_size", "doc_id", "target").agg(F.sum("words").alias("taken")).collect()
    assert all(r.taken == r.target == 300 for r in got if r.doc_id < 60)
    big = [r for r in got if r.doc_id >= 100]
    assert abs(sum(r.taken for r in big) - big[0].target) <= 200 and all(r.taken <= 9000 for r in big)


def test_mix_of_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, " ", "a")], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r["size"], r.words, r.target) for r in mix_sources(docs).collect()) == [(1, 0, 0, 0.0), (2, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert mixed_documents(docs).count() == 0


def test_top_scores_equal_brute_force(spark):
    chance = random.Random(4)
    rows = [(i, [chance.uniform(-1, 1) for _ in range(6)]) for i in range(60)]
    rows += [(i, [0.5] * 6) for i in range(60, 100)]  # ties
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (210, [0.25] * 4)]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    sound = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows if i < 200 or i == 210}
    expected = []
    for q in (i for i in sound if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=False)), i) for i, v in sound.items() if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, top_scores(vectors, F.col("id") % 10 == 0, 7).collect())) == sorted(expected)
    few = vectors.filter("id < 3")
    assert top_scores(few, F.col("id") == 0, 7).count() == 2
    assert top_scores(few, F.col("id") == 9, 7).count() == 0


def test_top_scores_in_several_blocks_and_with_repeated_ids(spark, monkeypatch):
    rows = [(i, [i % 13, -i % 7, 3]) for i in range(90)] + [(0, [0, 0, 3]), (30, [9, 9, 9]), (7, [50, 50, 50]), (7, [50, 50, 50])]
    expected = []
    for q in range(0, 90, 3):
        own = min(v for i, v in rows if i == q)
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, v in rows if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:4], 1)]
    monkeypatch.setattr("firescope.llm.top_scores.QUERY_BLOCK", 16)
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    assert sorted(map(tuple, top_scores(vectors, F.col("id") % 3 == 0, 4).collect())) == sorted(expected)
    assert top_scores(vectors.limit(0), F.col("id") % 3 == 0, 4).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        top_scores(vectors.union(spark.createDataFrame([(3, [2**40])], vectors.schema)), F.col("id") == 3)


def test_longest_repeats_equal_brute_force():
    chance = random.Random(6)
    for _ in range(30):
        texts = [[chance.randrange(3) for _ in range(chance.randrange(1, 25))] for _ in range(3)]
        expected = []
        for t in texts:
            for i in range(len(t)):
                best = 0
                for j in range(len(t)):
                    k = 0
                    while i != j and max(i, j) + k < len(t) and t[i + k] == t[j + k]:
                        k += 1
                    best = max(best, k)
                expected.append(best)
        got = longest_repeats(np.array([w for t in texts for w in t]), np.repeat(np.arange(3), [len(t) for t in texts]))
        assert got.tolist() == expected


def test_repetition_rules(spark):
    clean = " ".join(f"w{i}" for i in range(300))
    passage = " ".join(f"p{i}" for i in range(120))
    texts = [None, "", "few words", clean, f"{clean} {passage} x {passage}", "spam ham " * 200, "a # b\na # b\n\n a # b\n" + clean, "é" * 9 + " " + clean]
    got = {r.doc_id: r for r in repetition_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(8)] == [False, False, False, True, False, False, True, True]
    assert [got[i].base_failed for i in range(8)] == [True, True, True, False, False, True, False, False]
    assert got[4].longest_repeat == 120
    assert got[4].n_covered_words == 240
    assert got[6].n_dup_lines == 1
    assert got[6].n_symbols == 3
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
