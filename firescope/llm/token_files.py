"""Texts encoded to token ids and kept in bit-packed files, in order of doc_id.

Each text is encoded once, where it is read, and only its ids move on: they are
written to the run folder, put in order of doc_id by Spark and written by every
task to a file of its own (see `packed_ids`).  A manifest names the files of
the attempts that finished, with their order; others are never read.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firescope.llm.packed_ids import Reader, Writer
from firescope.llm.text_arrays import group_starts
from firescope.llm.warc import file_system
from firescope.session import new_run_dir

KNOWN_WORDS, LONG_WORD, WORDS_AT_ONCE = 800_000, 40, 5_000
BYTES_AT_ONCE, IDS_AT_ONCE = 1 << 22, 1 << 20
FILE_IDS = 1 << 27
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS_FIRST = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)((?!')[!-/:-@\[-`{-~][!-~]*)?")
MANIFEST = "part int, path string, docs long, ids long"


class WordEncoder:
    """Encodes many texts, each different word once.

    It suits tokenizers that drop white space and part letters from what
    follows them, so that the ids of a text are those of its words one after
    the other, and those of "hill-top," the ids of "hill" and of "-top,".  Letters
    skip the library's search for such places, which takes most of its time.
    Ids of short words are kept for the next texts, up to `KNOWN_WORDS` of them.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer
        letters = ACCENTED + ACCENTED[1:-1].upper()
        self.spelled = str.maketrans({c: split.pre_tokenize_str(c)[0][0] for c in letters} if split else {})  # as the model's pieces write them

    def _learn(self, words: list[str]) -> None:
        parts = {w: found.groups("") if (found := LETTERS_FIRST.fullmatch(w)) else ("", w) for w in words}
        heads = list({head for head, _ in parts.values() if head and head not in self.known})
        rests = list({rest for _, rest in parts.values() if rest and rest not in self.known})
        normal, model = self.tokenizer.normalizer, self.tokenizer.model
        plain = " ".join(heads)
        plain = (normal.normalize_str(plain) if normal else plain).translate(self.spelled).split(" ") if heads else []
        learnt = {h: array("I", [t.id for t in model.tokenize(p)]).tobytes() for h, p in zip(heads, plain, strict=True)}
        for rest, found in zip(rests, self.tokenizer.encode_batch_fast(rests, add_special_tokens=False), strict=True):
            learnt[rest] = array("I", found.ids).tobytes()
        learnt[""] = b""
        for word, (head, rest) in parts.items():
            self.known[word] = (learnt[head] if head in learnt else self.known[head]) + (learnt[rest] if rest in learnt else self.known[rest])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        for first in range(0, len(new), WORDS_AT_ONCE):  # the library's results take far more memory than their ids
            self._learn(new[first:first + WORDS_AT_ONCE])
        pieces = [self.known[w] for w in distinct]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))  # the first ones met are the common ones
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        index = coded.indices.to_numpy()
        taken = sizes[index]
        ends = np.r_[0, np.cumsum(taken)]
        place = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[index] - ends[:-1], taken)
        return np.frombuffer(b"".join(pieces), np.uint32)[place], np.diff(ends[words.offsets.to_numpy() - words.offsets[0].as_py()])


class TextEncoder:
    """Encodes whole texts, for tokenizers that keep white space."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(f) for f in found], np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, by_word: bool) -> WordEncoder | TextEncoder:
    """Stays in the worker process, so later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return (WordEncoder if by_word else TextEncoder)(tokenizer_json)


def _spans(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a run of items into spans that hold about `limit` in all; a larger item ends its span."""
    cuts = group_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return zip(cuts, [*cuts[1:], len(sizes)], strict=True)


def _binaries(ids: np.ndarray, ends: np.ndarray, kind: np.dtype = np.dtype("<u4")) -> pa.Array:
    """Runs of ids, cut at `ends`, as a column of bytes, by default four bytes an id."""
    offsets = pa.py_buffer((np.r_[0, ends] * kind.itemsize).astype("<i4").tobytes())
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.astype(kind).tobytes())])


def _id_type(tokenizer_json: str, end_id: int) -> tuple[int, np.dtype]:
    """Size of the vocabulary, and whole numbers that hold its ids."""
    vocabulary = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    return vocabulary, np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def encode_texts(docs: DataFrame, tokenizer_json: str, end_id: int, by_word: bool) -> DataFrame:
    """`ids` (little-endian, two bytes an id if these hold the vocabulary, else four) of each row of `docs` (doc_id, text), `end_id` last.

    A null or empty text has the end id only.  Texts are encoded whole.
    """
    _, kind = _id_type(tokenizer_json, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, by_word)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for a, b in _spans(pc.binary_length(texts).to_numpy().astype(np.int64), BYTES_AT_ONCE):
                ids, sizes = encoder.encode(texts[a:b])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], _binaries(np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1), kind)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _write(folder: str, vocabulary: int, kind: np.dtype) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        with files.open_output_stream(f"{root}/{name}", compression=None) as file:
            out = Writer(file, vocabulary)
            for batch in batches:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                    out.add(doc_id, np.frombuffer(ids.as_buffer(), kind))
            total = out.finish()
        if out.ends:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([name]), pa.array([len(out.ends)]), pa.array([total])], ["part", "path", "docs", "ids"])

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, by_word: bool = False, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode `docs` (doc_id, text) into files of about `file_ids` ids under `folder`; returns the manifest.

    `tokenizer_json` is the content of a file of the tokenizers library; pass
    `by_word` if that tokenizer drops white space.  `folder` has to be one that
    every executor reaches.  Documents stand in ascending order of doc_id, those
    without one first, and rows that repeat a doc_id in the order of their ids.
    Other columns are left aside.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    encoded = f"{new_run_dir(spark, 'token-ids')}/encoded"
    encode_texts(docs, tokenizer_json, end_id, by_word).write.parquet(encoded, compression="zstd")
    vocabulary, kind = _id_type(tokenizer_json, end_id)
    rows = spark.read.schema("doc_id long, ids binary").parquet(encoded)
    total = rows.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    ordered = rows.repartitionByRange(1 + total // (kind.itemsize * file_ids), "doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", "ids")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(_write(folder, vocabulary, kind), MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Every document of the files in `manifest`: doc_id, start, n_tokens, ids (four bytes an id, little-endian).

    `start` is the number of ids of all documents before it.  The window runs
    over one row for each file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with files.open_input_file(f"{root}/{path}") as file:
                    held = Reader(file)
                    starts = np.r_[0, held.ends[:-1]]
                    for a, b in _spans(held.ends - starts, IDS_AT_ONCE):
                        ids = held.ids(int(starts[a]), int(held.ends[b - 1]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(held.doc_ids[a:b], pa.int64()), pa.array(before + starts[a:b]), pa.array(held.ends[a:b] - starts[a:b]),
                             _binaries(ids, held.ends[a:b] - starts[a])], ["doc_id", "start", "n_tokens", "ids"])

    placed = manifest.select("part", "path", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return placed.repartition(max(1, manifest.count()), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
