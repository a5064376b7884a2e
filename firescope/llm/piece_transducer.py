"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model file is compiled into a transducer with three parts: the normaliser
(a space becomes the mark U+2581, and one is put in front), an arc for each
piece, and byte arcs for characters without a piece.  Composed with an input it
is a lattice of arcs between character positions, and the encoding is its
shortest path in the tropical semiring: costs add along a path and the least
total wins.

In a unigram model an arc costs the piece's negative log probability.  A BPE
model has no path costs of its own; its encodings are exactly the paths on
which no two neighbours would have been merged differently.  There an arc
costs nothing after a predecessor that it can stand beside, and infinity after
any other, so one finite path remains.  This gives the ids of the reference
merge procedure, and only short neighbour pairs are ever merged to find out.

No piece reaches across a word border, so each word is solved once per task
and remembered.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
WORD_CACHE, PAIR_CACHE = 1 << 19, 1 << 20
UNKNOWN_COST = 100.0  # more than any piece costs
PIECE_RUN = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class Transducer:
    """A compiled SentencePiece model whose normaliser is the identity with marked spaces."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models with the identity normaliser and marked spaces are supported")
        self.kind, self.prefix = model.trainer_spec.model_type, rules.add_dummy_prefix
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.pieces = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece reaches across words")
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # longest piece by its first four characters
        for piece in self.ids:
            if len(piece) > 3:
                self.reach[piece[:4]] = max(self.reach.get(piece[:4], 4), len(piece))
        self.output = [p.piece.replace(MARK, " ").encode() if p.type in (NORMAL, USER_DEFINED) else
                       bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else " \u2047 ".encode() if p.type == UNKNOWN else b"" for p in model.pieces]
        self.apart: dict[int, bool] = {}
        self.halves = lru_cache(maxsize=None)(self._halves)
        self.word = lru_cache(maxsize=WORD_CACHE)(self._finite_path if self.kind == BPE else self._shortest_path)

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge completes this one; None for a character, or if merging never gives the piece."""
        parts = list(self.pieces[piece])
        while len(parts) > 1:
            pairs = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids]
            if not pairs:
                return None
            if len(parts) == 2:
                return self.ids[parts[0]], self.ids[parts[1]]
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side.

        Goes back through the merges that made them, latest first.  Each step
        shows two pieces that once met at the border; had their own merge come
        before the one that parted them, it would have crossed the border.
        """
        parted, by_right = -math.inf, False
        while True:
            joined = self.ids.get(self.pieces[left] + self.pieces[right])
            if joined is not None and (self.scores[joined] > parted or (by_right and self.scores[joined] == parted)):
                return False
            a, b = self.halves(left), self.halves(right)
            if a is None and b is None:
                return True
            by_right = a is None or (b is not None and self.scores[right] <= self.scores[left])
            if by_right:
                parted, right = self.scores[right], b[0]
            else:
                parted, left = self.scores[left], a[1]

    def _finite_path(self, word: str) -> tuple[int, ...]:
        """Ids along the one path of finite cost that a BPE model leaves in the lattice of a marked word.

        Looks depth first, longest pieces first.  A stretch of the word has one
        finite path only, so no position is entered twice.
        """
        if len(self.apart) > PAIR_CACHE:
            self.apart.clear()
        ids, apart, reach, size, length = self.ids, self.apart, self.reach, len(self.pieces), len(word)
        path: list[tuple[int, int, int]] = []  # start, end and piece of each arc
        left: set[int] = set()  # positions that lead nowhere
        start = 0
        last, end = -1, min(length, reach.get(word[:4], 3))
        while start < length:
            while end > start:
                piece = ids.get(word[start:end])
                if piece is not None and end not in left:
                    key = last * size + piece
                    fits = apart.get(key)
                    if fits is None:
                        fits = apart[key] = (len(self.pieces[piece]) == 1 or self.halves(piece) is not None) and (last < 0 or self._stay_apart(last, piece))
                    if fits:
                        break
                end -= 1
            else:
                if word[start] in ids:  # a dead end: go back and take a shorter piece
                    start, end, _ = path.pop()
                    left.add(end)
                    end -= 1
                    last = path[-1][2] if path else -1
                    continue
                piece, end = -1, start + 1
            path.append((start, end, piece))
            start, last = end, piece
            end = min(length, start + reach.get(word[start:start + 4], 3))
        return tuple(i for a, b, piece in path for i in ([piece] if piece >= 0 else self._spelled(word[a:b])))

    def _shortest_path(self, word: str) -> tuple[int, ...]:
        """Ids along the cheapest path through the lattice of a marked word."""
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)]  # cost of each position, and start and piece of its last arc
        for end in range(1, len(word) + 1):
            arcs = [(best[end - 1][0] + UNKNOWN_COST, end - 1, -1)]
            for start in range(max(0, end - self.longest), end):
                piece = self.ids.get(word[start:end])
                if piece is not None:
                    arcs.append((best[start][0] - self.scores[piece], start, piece))
            best.append(min(arcs))
        path, end = [], len(word)
        while end:
            _, start, piece = best[end]
            path.append([piece] if piece >= 0 else self._spelled(word[start:end]))
            end = start
        return tuple(i for part in reversed(path) for i in part)

    def _spelled(self, character: str) -> list[int]:
        codes = [self.bytes.get(b) for b in character.encode()]
        return [self.unknown] if None in codes else codes

    def normalise(self, text: str) -> str:
        return (MARK if self.prefix and text else "") + text.replace(" ", MARK)

    def encode(self, text: str) -> list[int]:
        word, ids = self.word, []
        for w in PIECE_RUN.findall(self.normalise(text)):
            ids += word(w)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`; bytes that are not UTF-8 become U+FFFD."""
        output = self.output
        text = b"".join([output[i] for i in ids]).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _transducer(model_file: str) -> Transducer:
    return Transducer(model_file)


def _shipped(docs: DataFrame, model_file: str) -> str:
    """Send the model file to every executor; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """`docs` with `ids` (array of int), `n_ids` and `exact` instead of the text.

    `exact` says whether decoding the ids gives the text again.  A null text
    gives null ids and an empty one no ids.  Columns with those names are
    replaced.
    """
    name = _shipped(docs, model_file)
    kept = [c for c in docs.columns if c not in (text_col, "ids", "n_ids", "exact")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _transducer(SparkFiles.get(name))
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                texts = batch.column(text_col).to_pylist()
                ids = [None if t is None else model.encode(t) for t in texts]
                exact = [None if t is None else model.decode(i) == t for t, i in zip(texts, ids, strict=True)]
                ends = np.cumsum([0, *(len(i or ()) for i in ids)], dtype=np.int32)
                flat = pa.array(np.fromiter((x for i in ids for x in i or ()), np.int32, int(ends[-1])))
                absent = pa.array([i is None for i in ids], pa.bool_())
                rows = pa.ListArray.from_arrays(pa.array(ends), flat, mask=absent)
                sizes = pa.array([None if i is None else len(i) for i in ids], pa.int32())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), rows, sizes, pa.array(exact, pa.bool_())], [*kept, "ids", "n_ids", "exact"])

    shape = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("n_ids", "integer").add("exact", "boolean")
    return docs.select(*kept, text_col).mapInArrow(encode, shape)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` with `text`, decoded from `ids`, in place of them; null ids give a null text."""
    name = _shipped(encoded, model_file)
    kept = [c for c in encoded.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _transducer(SparkFiles.get(name))
        for batch in batches:
            texts = [None if i is None else model.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return encoded.select(*kept, "ids").mapInArrow(decode, encoded.select(*kept).schema.add("text", "string"))
