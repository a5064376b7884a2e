"""Packed token ids, spelling variants and whitened vectors against brute-force versions."""

import io
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from firescope.llm import jobs
from firescope.llm.contour_eigen import count_above, largest_eigenpairs
from firescope.llm.packed_ids import BLOCK, Reader, Writer, least_bits, pack, unpack
from firescope.llm.spelling import count_words, spelling_variants
from firescope.llm.token_files import read_token_files, write_token_files
from firescope.llm.whitening import grid_vectors, whiten
from firescope.session import new_run_dir


@pytest.mark.parametrize("vocabulary", [2, 3, 129, 49408, 50257, 1 << 17, 1 << 32])
@pytest.mark.parametrize("count", [0, 1, 7, 8, 1001])
def test_ids_survive_packing(vocabulary, count):
    bits = least_bits(vocabulary)
    ids = np.random.default_rng(count).integers(0, vocabulary, count, np.uint64).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-count * bits // 8)
    assert unpack(packed, bits, count).tolist() == ids.tolist()


def test_any_document_of_a_file_is_read_alone():
    chance = np.random.default_rng(3)
    docs = [chance.integers(0, 50000, n) for n in (0, 5, BLOCK - 5, 1, 3 * BLOCK, 0, 17)]
    file = io.BytesIO()
    out = Writer(file, 50000)
    for number, ids in enumerate(docs):
        out.add(number or None, ids)
    assert out.finish() == sum(map(len, docs))
    held = Reader(file)
    assert held.doc_ids == [None, 1, 2, 3, 4, 5, 6]
    for number in (6, 0, 4, 2, 3, 1, 5):
        assert held.document(number).tolist() == docs[number].tolist()
    with pytest.raises(ValueError):
        Reader(io.BytesIO(file.getvalue()[:-1]))
    with pytest.raises(ValueError):
        Writer(io.BytesIO(), 100).add(1, np.array([128]))


# Texts made up for the test: null, empty, only white space, special tokens, accents, other scripts, long words.
TEXTS = [None, "", " \n\t ", "Don't PANIC, it's 1999!", "a<|endoftext|>b <|EndOfText|>", "été   x y", "山火事の記録 ไฟป่า",
         "ÀÉÎÕÜ-Þorn, Straße's ÿ ŸÑandú×÷ø", "x" * 5000, "wort " * 3000]


@pytest.mark.parametrize(("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_the_ids_of_every_text(spark, name, by_word):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        tokenizer = file.read()
    rows = [((i * 7) % 50 if i % 13 else None, TEXTS[i % len(TEXTS)], i) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    folder = new_run_dir(spark, "test-ids")
    manifest = write_token_files(docs, folder, tokenizer, 2, by_word, file_ids=5000)
    got = read_token_files(spark, folder, manifest).orderBy("start", "n_tokens").collect()
    library = Tokenizer.from_str(tokenizer)
    expected = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows]
    assert manifest.count() > 1
    assert [r.doc_id for r in got] == sorted((i for i, _ in expected), key=lambda i: (i is not None, i))
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((i, np.array(e, "<u4").tobytes()) for i, e in expected)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    empty = write_token_files(docs.limit(0), new_run_dir(spark, "test-ids"), tokenizer, 2, by_word)
    assert read_token_files(spark, folder, empty).count() == 0


def test_document_token_ids_on_a_table(spark, odd):
    docs = sorted(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for doc_id, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = jobs.document_token_ids(spark, odd).collect()
    if len({d.doc_id for d in docs}) == len(docs):
        assert sorted(map(tuple, got)) == expected
    else:
        assert Counter((g[0], *g[2:]) for g in got) == Counter((e[0], *e[2:]) for e in expected)


def _near(a, b):
    """Edit distance one, by trying every single edit position."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _variants(n):
    """Brute force over all pairs of words."""
    near = {w: [x for x in n if _near(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= 5 * n[w] else None
    def root(w):
        return w if form[w] is None else root(form[w])
    return sorted(((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n), key=lambda r: r[0])


def test_variants_equal_brute_force(spark):
    chance = random.Random(8)
    words = {"".join(chance.choice("aabé") for _ in range(chance.randrange(1, 7))): 5 ** chance.randrange(5) for _ in range(300)}
    words |= {"aaaa": 7, "aaa": 7, "": 9}
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    assert sorted(map(tuple, spelling_variants(table).collect())) == _variants(words)
    assert spelling_variants(table.limit(0)).count() == 0


def _counted(rows, every):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if every and h % every == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


@pytest.mark.parametrize("every", [None, 3])
def test_counted_words(spark, every):
    texts = [None, "", "1 2 -", "Straße STRASSE\nÉcoles écoles×x " * 4, "hillside Hillside, hill-side " * 9, "z" * 70000]
    rows = [(i if i % 5 else None, texts[i % len(texts)]) for i in range(60)]
    got = count_words(spark.createDataFrame(rows, "doc_id long, text string"), drop_every=every)
    assert {r.word: r.n for r in got.collect()} == _counted(rows, every)


def test_word_variants_on_a_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    words = _counted([tuple(r) for r in rows], 199)
    got = {r.word: r for r in jobs.word_variants(spark, odd).collect()}
    assert {w: r.n for w, r in got.items()} == words
    by_shape = defaultdict(set)
    for w in words:
        for i in range(len(w)):
            by_shape[w[:i] + "*" + w[i + 1:]].add(w)
            by_shape[w[:i] + w[i + 1:]].add(w)
        by_shape[w].add(w)
    for w in random.Random(1).sample(sorted(words), min(300, len(words))):
        shapes = [w, *(w[:i] + "*" + w[i + 1:] for i in range(len(w))), *(w[:i] + w[i + 1:] for i in range(len(w)))]
        near = {x for s in shapes for x in by_shape[s] if _near(w, x)}
        assert got[w].n_near == len(near)


@pytest.mark.parametrize("spectrum", [[3.0] * 9, list(range(1, 41)), [10.0**-i for i in range(12)], [7.0] * 15 + [2.0] * 20, [5.0, 0, 0, 0], [1e6, *(1 + i * 1e-7 for i in range(30))]])
def test_eigenpairs_equal_the_spectrum(spectrum):
    turn = np.linalg.qr(np.random.default_rng(len(spectrum)).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    expected = [e for e in sorted(spectrum, reverse=True)[:16] if e > 1e-11 * max(spectrum)]
    values, vectors = largest_eigenpairs(matrix, 16)
    assert np.allclose(values[:len(expected)], expected, rtol=1e-9, atol=1e-12 * max(spectrum))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * max(spectrum)
    for shift in (0.5, 2.5, 6.5):
        assert count_above(matrix, shift) == sum(e > shift for e in spectrum)


def test_whitened_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(5)
    sound = [(i, (chance.standard_normal(5) * [1, 2, 3, 4, 5]).tolist()) for i in range(300)]
    odd_rows = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5)]
    sound += [sound[0], (7, [0.5, 0.25]), (950, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in sound + odd_rows], "vec_id long, v array<double>, component string").repartition(4)
    got = whiten(grid_vectors(table, "vec_id", "v"), 3, missing=1_000_000).collect()
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in [*v, *[0.0] * (5 - len(v))]] for _, v in sound])
    n, left = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(left.T @ left / n)
    assert len(got) == 3 * n
    deviations = Counter((i, sum(int(n * a - s) ** 2 for a, s in zip(row, x.sum(axis=0).tolist(), strict=True))) for (i, _), row in zip(sound, x.tolist(), strict=True))
    for k in (1, 2, 3):
        mine = sorted((r.vec_id, abs(r.whitened)) for r in got if r.component == k)
        expected = sorted(zip([i for i, _ in sound], np.abs(left @ axes[:, -k] / np.sqrt(values[-k])).tolist(), strict=True))
        assert np.allclose(mine, expected, atol=1e-8)
        assert Counter((r.vec_id, r.deviation) for r in got if r.component == k) == deviations
        assert {r.n for r in got} == {n}
        assert np.allclose([r.explained for r in got if r.component == k], values[-k] / values.sum())
    assert max(r.identity_error for r in got) < 1e-9
    assert whiten(grid_vectors(table.limit(0), "vec_id", "v")).count() == 0
    assert whiten(grid_vectors(table.filter("vec_id = 0"), "vec_id", "v")).count() == 0


def test_whitening_keeps_far_means_and_refuses_what_it_cannot_sum(spark):
    rows = [(i, [1e9 + i % 3, float(i % 2)]) for i in range(60)]
    got = whiten(grid_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v"), 2).collect()
    assert max(r.identity_error for r in got) < 1e-9
    first = np.array([r.whitened for r in got if r.component == 1])
    assert abs(first.mean()) < 1e-9 and abs(first.var() - 1) < 1e-9
    far = spark.createDataFrame([(1, [1e12]), (2, [-1e12])], "vec_id long, v array<double>")
    with pytest.raises(Exception, match="too large"):
        whiten(grid_vectors(far, "vec_id", "v")).count()
