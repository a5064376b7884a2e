"""Groundwork of exact set-similarity joins over a whole corpus.

Records are sets of 64-bit tokens (word shingles of a document or a line).
Two records whose Jaccard similarity reaches a threshold t share at least
t * n of the n tokens of either one, so a record that has fewer tokens in
common with all others together has no partner.  Most records of a corpus
end there.  What follows finds the rest without ever listing pairs:

1. `scatter` cuts the texts into slices and deals each slice's distinct
   tokens by hash range, as packed arrays (about seven bytes a token).  A slice
   sends a token once, with its number of records there, and one record of
   those with equal token multisets, however often they occur.
2. `_count` sees what all slices have of a token together, counts its records
   and returns only tokens with two records or more.  Records with equal token
   multisets meet here too: later copies only note the first one.
3. `_gather` puts each record's shared tokens in order of rarity and keeps
   them if they reach t * n.
4. `search_blocks` links records that share one of their rarest tokens (the prefix
   filter: any two similar records do), and connected records form a block.
   A block above `BLOCK_TOKENS` tokens is cut into chunks, so no task ever
   holds an unbounded group.

The caller compares the records inside each piece by its own method.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.llm.text_arrays import group_starts, mix, runs
from firescope.operators.components import connected_components
from firescope.session import new_run_dir, reused

BLOCK_TOKENS = 2_000_000
LEADERS = 8
SLICE_BITS, RECORD_BITS = 18, 25  # slices of one input partition, records of one slice
KEY = np.dtype([("doc", "<i8"), ("line", "<i4")])
PACKETS = pa.schema([("part", pa.int32()), ("slice", pa.int64()), ("tokens", pa.binary()),
                     ("records", pa.binary()), ("extra", pa.binary())])
PACKETS_DDL = "part int, slice long, tokens binary, records binary, extra binary"
RECORDS = pa.schema([("record", pa.int64()), ("doc_id", pa.int64()), ("line", pa.int32()), ("n", pa.int32()),
                     ("first_doc", pa.int64()), ("first_line", pa.int32()),
                     ("prefix", pa.list_(pa.int64())), ("tokens", pa.binary())])
RECORDS_DDL = ("record long, doc_id long, line int, n int, first_doc long, first_line int, "
               "prefix array<long>, tokens binary")

#: Yields, for each slice of a batch: record keys, then record index and token of every occurrence, by record.
Reader = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def least_overlap(n: int, percent: int) -> int:
    """Fewest tokens that a set of n shares with any set at least `percent` similar to it."""
    return -(-percent * n // 100)


def _pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(blob: bytes) -> np.ndarray:
    wide = np.zeros((len(blob) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(blob, np.uint8).reshape(-1, 5)
    return wide.reshape(-1).view("<u8")


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _scatter(read: Reader, bits: int) -> Callable:
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = TaskContext.get().partitionId() << SLICE_BITS, 1 << bits
        for batch in batches:
            for keys, record, tokens in read(batch):
                number += 1
                begins = group_starts(record)
                prints, having = np.add.reduceat(mix(tokens), begins) if len(begins) else tokens, record[begins]
                leader = _leaders(prints, having, keys)
                tokens = tokens >> np.uint64(24 - bits)
                order = np.argsort(tokens, kind="stable")
                tokens, record = tokens[order], record[order]
                new = np.r_[True, (tokens[1:] != tokens[:-1]) | (record[1:] != record[:-1])][:len(tokens)]
                tokens, record = tokens[new], record[new]
                sizes = np.bincount(record, minlength=len(keys)).astype("<i4")
                small = "<u2" if len(keys) < 1 << 16 else "<u4"
                leads, sent = leader[record] == record, leader[having] == having
                tokens, record = tokens[leads], record[leads].astype(small)
                begins = group_starts(tokens)
                times = np.diff(np.r_[begins, len(tokens)]).astype("<u4")
                again = np.ones(len(tokens), bool)
                again[begins] = False
                home = (sizes, leader.astype("<u4"), tokens[begins[times > 1]], times[times > 1] - 1, record[again].astype("<u4"))
                rows = [(2 * parts + number % parts, number, pickle.dumps([h.tobytes() for h in home]), b"", keys.tobytes())]
                tokens, record = tokens[begins], record[begins]
                part = (tokens >> np.uint64(40)).astype(np.int64)
                for a, b in runs(part):
                    often = np.flatnonzero(times[a:b] > 1)
                    extra = np.r_[often, times[a:b][often]].astype("<u4").tobytes()
                    rows.append((int(part[a]), number, _pack(tokens[a:b]), record[a:b].tobytes(), extra))
                prints, who = _by_value(prints[sent], having[sent].astype(small))
                part = (prints >> np.uint64(64 - bits)).astype(np.int64)
                for a, b in runs(part):
                    rows.append((parts + int(part[a]), number, prints[a:b].tobytes(), who[a:b].tobytes(), keys[who[a:b]].tobytes()))
                yield _rows(rows, PACKETS)

    return scatter


def _leaders(prints: np.ndarray, having: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each record of a slice the one with the smallest key among its equals; itself if it has that key too."""
    leader = np.arange(len(keys))
    order = np.lexsort((keys["line"][having], keys["doc"][having], prints))
    begins = group_starts(prints[order])
    first = np.repeat(having[order][begins], np.diff(np.r_[begins, len(order)]))
    own = having[order]
    leader[own] = np.where(keys[own] == keys[first], own, first)
    return leader


def _by_value(values: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values, kind="stable")
    return values[order], who[order]


def _count(bits: int) -> Callable[[pa.Table], pa.Table]:
    """Per hash range: what tokens of two records or more, or equal records, tell each slice."""
    def count(table: pa.Table) -> pa.Table:
        parts, part = 1 << bits, table["part"][0].as_py()
        if part >= 2 * parts:
            return table
        blobs, whose = table["tokens"].to_pylist(), table["records"].to_pylist()
        values = [_unpack(b) if part < parts else np.frombuffer(b, "<u8") for b in blobs]
        who = [np.frombuffer(w, f"<u{len(w) // len(v)}").astype(np.uint32) for w, v in zip(whose, values, strict=True)]
        slot = np.repeat(np.arange(len(values), dtype=np.int32), [len(v) for v in values])
        values, who = np.concatenate(values), np.concatenate(who)
        if part < parts:
            times = [np.ones(len(b) // 5, np.int64) for b in blobs]
            for one, extra in zip(times, table["extra"].to_pylist(), strict=True):
                often, n = np.frombuffer(extra, "<u4").reshape(2, -1)
                one[often] = n
            order = np.argsort(values, kind="stable")
            times = np.concatenate(times)[order]
        else:
            keys = np.frombuffer(b"".join(table["extra"].to_pylist()), KEY)
            order = np.lexsort((keys["line"], keys["doc"], values))
            keys = keys[order]
        values, who, slot = values[order], who[order], slot[order]
        begins = group_starts(values)
        sizes = np.diff(np.r_[begins, len(values)])
        if part < parts:
            records = np.repeat(np.add.reduceat(times, begins), sizes)
            keep = records > 1
            extra = np.minimum(records, (1 << 32) - 1).astype("<u4")[keep]
        else:  # a record equal to an earlier one; rows that repeat a key are not copies of each other
            extra = keys[np.repeat(begins, sizes)]
            keep = extra != keys
            extra = extra[keep]
        values, who, slot = values[keep], who[keep], slot[keep]
        order = np.argsort(slot, kind="stable")
        values, who, slot, extra = values[order], who[order], slot[order], extra[order]
        numbers = table["slice"].to_numpy()
        return pa.Table.from_batches([_rows([
            (part, int(numbers[slot[a]]), _pack(values[a:b]) if part < parts else b"", who[a:b].astype("<u4").tobytes(), extra[a:b].tobytes())
            for a, b in runs(slot)], PACKETS)])

    return count


def _gather(bits: int, percent: int, every: bool) -> Callable[[pa.Table], pa.Table]:
    """Per slice: its records, with their shared tokens if these could make a partner."""
    def gather(table: pa.Table) -> pa.Table:
        parts, records, tokens, counts = 1 << bits, [], [], []
        packets = sorted(zip(*(table[c].to_pylist() for c in PACKETS.names), strict=True), key=lambda p: -p[0])
        _, number, blob, _, extra = packets[0]
        home = [np.frombuffer(h, kind) for h, kind in zip(pickle.loads(blob), ("<i4", "<u4", "<u8", "<u4", "<u4"), strict=True)]
        sizes, leader, repeated, times, others = home
        keys, base = np.frombuffer(extra, KEY), number << RECORD_BITS
        first, copy = np.zeros(len(keys), KEY), np.zeros(len(keys), bool)
        for part, _, blob, whose, extra in packets[1:]:
            who = np.frombuffer(whose, "<u4")
            if part < parts:
                records.append(who)
                tokens.append(_unpack(blob) | np.uint64(part << 40))
                counts.append(np.frombuffer(extra, "<u4"))
            else:
                copy[who], first[who] = True, np.frombuffer(extra, KEY)
        follows = np.flatnonzero(leader != np.arange(len(keys)))
        ahead = leader[follows]
        first[follows], copy[follows] = np.where(copy[ahead], first[ahead], keys[ahead]), True
        shared = [b""] * len(keys)
        prefix: list = [None] * len(keys)
        if records:
            who, held, count = np.concatenate(records), np.concatenate(tokens), np.concatenate(counts)
            order = np.argsort(held)
            total = count[order[np.searchsorted(held, repeated, sorter=order)]] if len(repeated) else count[:0]
            who, held, count = np.r_[who, others], np.r_[held, np.repeat(repeated, times)], np.r_[count, np.repeat(total, times)]
            totals = np.bincount(who, minlength=len(keys))
            able = (totals * 100 >= percent * sizes.astype(np.int64)) & ~copy
            use = able[who]
            who, held, count = who[use], held[use], count[use]
            order = np.lexsort((held, count, who))
            who, held = who[order], held[order]
            for a, b in runs(who):
                r = who[a]
                shared[r] = held[a:b].tobytes()
                prefix[r] = held[a:a + (b - a) - least_overlap(int(sizes[r]), percent) + 1].astype(np.int64)
        keep = range(len(keys)) if every else [r for r in range(len(keys)) if copy[r] or prefix[r] is not None]
        return pa.Table.from_batches([_rows([
            (base + r, int(keys["doc"][r]), int(keys["line"][r]), int(sizes[r]), int(first["doc"][r]) if copy[r] else None,
             int(first["line"][r]) if copy[r] else None, prefix[r], shared[r] or None) for r in keep], RECORDS)])

    return gather


def shared_records(docs: DataFrame, read: Reader, percent: int, every: bool = False) -> DataFrame:
    """Records that may have a partner, and later copies of a record.

    `read` turns a batch of `docs` into records.  Rows: `n` tokens in all;
    for a copy the key of the first equal record; for others that could reach
    `percent` similarity their shared tokens, rarest first, and of these the
    prefix that any partner must touch.  With `every`, the remaining records
    come too.  The rows are written once to the shared run folder.
    """
    spark = docs.sparkSession
    bits = min(24, max(6, math.ceil(math.log2(int(spark.conf.get("spark.sql.shuffle.partitions")))) + 1))
    found = (docs.mapInArrow(_scatter(read, bits), PACKETS_DDL)
             .groupBy("part").applyInArrow(_count(bits), PACKETS_DDL)
             .groupBy("slice").applyInArrow(_gather(bits, percent, every), RECORDS_DDL))
    path = new_run_dir(spark, "records") + "/records"
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _in_pieces(rows: DataFrame, first: Column, second: Column) -> DataFrame:
    """Rows of one piece follow each other inside one partition, in the order of the corpus."""
    piece = F.struct("label", F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).alias("piece")
    return (rows.select(piece, "record", "doc_id", "line", "n", "tokens", "settled")
            .repartition("piece").sortWithinPartitions("piece", "doc_id", "line", "record"))


def search_blocks(records: DataFrame, search: Callable, shape: str, settle: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """What `search` finds among all records that may be similar; one finding may come several times.

    `search` maps batches (see `each_piece`) to rows of `shape`.  A block that
    fits a task is searched whole.  A larger one is cut into chunks, and each
    is searched together with a few leaders of the block, which settles most
    copies of a text, however many there are.  `settle` takes these findings
    and the (label, record) of such blocks, and returns the `record`s that need
    not be compared with each other any more; only what is left meets every
    chunk.
    """
    able = records.filter("prefix is not null")
    posted = able.select("record", F.explode("prefix").alias("token"))
    firsts = posted.groupBy("token").agg(F.min("record").alias("src"), F.max("record").alias("last")).filter("src < last")
    edges = posted.join(firsts, "token").filter("record > src").select("src", F.col("record").alias("dst"))
    linked = able.join(connected_components(able.select("record"), edges, "record"), "record")
    n_chunks = F.ceil(F.sum(F.length("tokens")) / (8 * BLOCK_TOKENS))
    blocks = reused(linked.groupBy("label").agg(n_chunks.alias("chunks"), F.count("*").alias("size")).filter("size > 1").drop("size"))
    home = linked.join(blocks, "label").withColumn("mine", F.pmod(F.xxhash64("record"), F.col("chunks"))).withColumn("settled", F.lit(False))
    if blocks.filter("chunks > 1").isEmpty():
        return _in_pieces(home, F.col("mine"), F.col("mine")).mapInArrow(search, shape)

    large = home.filter("chunks > 1")
    leaders = (large.groupBy("label", F.pmod(F.xxhash64("record", F.lit(1)), F.lit(LEADERS))).agg(F.min(F.struct("doc_id", "line", "record")).alias("first"))
               .select(F.col("first.record").alias("record")))
    everywhere = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda c: c != F.col("mine")))
    visits = large.join(leaders, "record").withColumn("mine", everywhere).select(*home.columns)
    found = reused(_in_pieces(home.union(visits), F.col("mine"), F.col("mine")).mapInArrow(search, shape))

    known = settle(found, large.select("label", "record")).select("record", F.lit(True).alias("known"))
    large = reused(large.drop("settled", "chunks", "mine").join(known, "record", "left").withColumn("settled", F.coalesce("known", F.lit(False))))
    weight = F.length("tokens") / (8 * BLOCK_TOKENS)
    sides = (large.groupBy("label").agg(F.ceil(F.sum(F.when(~F.col("settled"), weight))).alias("open"),
                                        F.coalesce(F.ceil(F.sum(F.when(F.col("settled"), weight))), F.lit(0)).alias("closed")).filter("open > 0"))
    spread = F.xxhash64("record", F.lit(2))
    mine = F.when(F.col("settled"), F.col("open") + F.pmod(spread, F.greatest("closed", F.lit(1)))).otherwise(F.pmod(spread, F.col("open")))
    last = F.col("open") - 1 + F.when(F.col("settled"), 0).otherwise(F.col("closed"))
    rest = large.join(sides, "label").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return found.union(_in_pieces(rest, F.col("mine"), F.col("other")).mapInArrow(search, shape))


def each_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The columns of one piece after the other, from batches that may cut pieces anywhere."""
    held, current = None, None
    for batch in batches:
        piece = batch.column("piece")
        marks = np.rec.fromarrays([f.to_numpy(zero_copy_only=False) for f in piece.flatten()])
        columns = {c: batch.column(c).to_pylist() for c in ("record", "doc_id", "line", "n", "tokens", "settled")}
        for a, b in runs(marks):
            rows = {k: v[a:b] for k, v in columns.items()}
            if held is not None and marks[a] == current:
                for k, v in rows.items():
                    held[k] += v
            else:
                if held is not None:
                    yield held
                held, current = rows, marks[a]
    if held is not None:
        yield held
