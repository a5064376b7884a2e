"""Set-similarity operators against brute force on made-up rows."""

import random
import re
from types import SimpleNamespace

import pytest

from firescope.llm import similar_sets
from firescope.llm.line_dedup import _read, drop_repeated_lines
from firescope.llm.shingle_join import similar_documents, similar_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id long, text string, n_lines int"


def _tokens(text, width, fold=False):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if fold else text or "")
    return set(zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else {tuple(words)} if words else set()


def _similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def _texts():
    """Made-up texts: copies, near copies, edits of one word, common passages and odd rows."""
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(chance.choices(vocabulary, k=60)) + "\n" + " ".join(chance.choices(vocabulary, k=40)) for _ in range(12)]
    texts = [None, "", " \n\t", "one", "one", "One", "two words", "two  words\n", "é ü é ü é ü", "x " * 500, "x " * 700]
    for b in base:
        words = b.split(" ")
        for edits in (0, 1, 3, 9):
            changed = list(words)
            for place in chance.sample(range(len(words)), edits):
                changed[place] = chance.choice(vocabulary)
            texts.append(" ".join(changed))
        texts.append(base[0].split("\n")[0] + "\n" + " ".join(chance.choices(vocabulary, k=50)))
    return [(i * 3, t, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(params=[None, 150], ids=["whole blocks", "blocks in chunks"])
def block_tokens(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(similar_sets, "BLOCK_TOKENS", request.param)


def test_similar_documents_equal_brute_force(spark, rows, block_tokens):
    sets = {i: _tokens(t, 4, fold=True) for i, t, _ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and _similar(sets[a], sets[b], 85) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = similar_documents(spark.createDataFrame(rows, SHAPE), 4, 85).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), group[i]) for i in sets)


def test_repeated_lines_equal_brute_force(spark, rows, block_tokens):
    lines, gone = [], {}
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            tokens = _tokens(line, 5)
            gone.setdefault(doc, []).append(any(_similar(tokens, other, 80) for other in lines))
            lines.append(tokens)
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, SHAPE)).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        kept = None if text is None else "\n".join(x for x, out in zip(text.split("\n"), gone[doc], strict=True) if not out)
        assert (got[doc].text, got[doc].n_removed) == (kept, sum(gone[doc])), doc
        assert got[doc].n_lines == (0 if text is None else len(gone[doc]))


def test_a_frequent_line_reaches_its_hash_range_once_a_slice(monkeypatch):
    """A made-up text in which a third of the lines are equal and all others share a passage."""
    import pyarrow as pa

    monkeypatch.setattr(similar_sets, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = "\n".join("hello" if i % 3 == 0 else f"one passage that all share {i}" for i in range(9000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, text]})
    packets = [row for out in similar_sets._scatter(_read(5), 6)(iter([batch])) for row in out.to_pylist()]
    prints = [len(p["tokens"]) // 8 for p in packets if 64 <= p["part"] < 128]
    tokens = [len(p["tokens"]) // 5 for p in packets if p["part"] < 64]
    assert sum(prints) == 6001
    assert sum(tokens) == 6002


def test_empty_tables_and_repeated_ids(spark):
    none = spark.createDataFrame([], SHAPE)
    assert similar_documents(none).count() == 0
    assert drop_repeated_lines(none).count() == 0
    text = "a b c d e f g h"
    twice = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, text, 0)], SHAPE)
    assert sorted((r.doc_id, r.component_id) for r in similar_documents(twice).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(twice).collect()) == [(1, text), (1, text), (2, "")]


def test_links_span_groups_with_few_edges():
    import numpy as np

    common = list(range(100))
    sets = [np.array(common[:100 - i % 5] + [1000 + i]) for i in range(60)]
    links = similar_links([len(s) for s in sets], sets, 80)
    assert len(links) == 59


@pytest.mark.parametrize("seed", range(40))
def test_links_connect_what_brute_force_connects(seed):
    """Made-up groups of sets around common bases, in random order."""
    import numpy as np

    chance = random.Random(seed)
    percent, sets = chance.choice([50, 70, 85]), []
    for _ in range(4):
        base = [chance.randrange(60) for _ in range(chance.randint(1, 30))]
        sets += [{chance.randrange(80) if chance.random() < 0.1 else t for t in base} for _ in range(chance.randint(1, 12))]
    chance.shuffle(sets)

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
        return group

    similar = {(a, b) for a in range(len(sets)) for b in range(a) if _similar(sets[a], sets[b], percent)}
    links = similar_links([len(s) for s in sets], [np.array(sorted(s)) for s in sets], percent)
    assert groups(links) == groups(similar) and {(max(x), min(x)) for x in links} <= similar
