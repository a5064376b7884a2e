"""N-gram Jaccard join: documents whose sets of word shingles overlap enough.

T-occurrence search in the DivideSkip manner.  Inside a piece of connected
candidates the documents are indexed by token.  To be similar to a query, a
document has to stand in at least T of the query's inverted lists.  The L longest lists are set aside;
the short ones are heap-merged, and a document found in T - L of them or more
is looked up in the long ones by binary search until it reaches its overlap or
cannot any more.

Groups of near copies would give all their pairs.  So a document that an
earlier query has found does not search the whole index again: it already
belongs to that leader's group, and only followers of different groups are
still compared.  Only links that connect something new are returned, at most
one for each document.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.llm.similar_sets import KEY, each_piece, least_overlap, search_blocks, shared_records
from firescope.llm.text_arrays import shingles, slices, word_bounds, word_hashes
from firescope.operators.components import connected_components

#: Weighs a probe of a long list against the merge of one entry when L is chosen.
PROBE_WEIGHT = 0.0085


def _search(tokens: list[int], size: int, sizes: list[int], lists: dict[int, list[int]], percent: int, known: Callable[[int], bool]) -> Iterator[int]:
    """Places of indexed sets that are similar to a query, but for those that `known` tells.

    `sizes` and `lists` go by place; places in a list ascend.
    """
    found = sorted((lists[t] for t in tokens if t in lists), key=len)
    least = least_overlap(size, percent)
    if len(found) < least:
        return
    n_long = min(least - 1, int(least / (PROBE_WEIGHT * math.log2(len(found[-1]) + 1) + 1)))
    cut = len(found) - n_long
    for other, times in groupby(heapq.merge(*found[:cut])):
        overlap = sum(1 for _ in times)
        if overlap < least - n_long or known(other):
            continue
        need = -(-percent * (size + sizes[other]) // (100 + percent))
        for k in range(cut, len(found)):
            if overlap >= need or overlap + len(found) - k < need:
                break
            at = bisect_left(found[k], other)
            overlap += at < len(found[k]) and found[k][at] == other
        if overlap >= need:
            yield other


def similar_links(sizes: list[int], sets: list[np.ndarray], percent: int, together: Sequence[int] = ()) -> list[tuple[int, int]]:
    """Links that connect all sets with Jaccard similarity of `percent` or more, one a set at most.

    `sizes` are the full set sizes; `sets` may leave out tokens that no other
    set has.  The sets at the places `together` are connected already.
    """
    tokens, root, links = [s.tolist() for s in sets], list(range(len(sets))), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    def link(a: int, b: int) -> None:
        links.append((a, b))
        root[find(a)] = find(b)

    lists: dict[int, list[int]] = defaultdict(list)
    for i, own in enumerate(tokens):
        for t in own:
            lists[t].append(i)
    followers = set(together)
    for i in together:
        root[i] = together[0]
    for leader, own in enumerate(tokens):
        if leader not in followers:
            for other in _search(own, sizes[leader], sizes, lists, percent, lambda x, leader=leader: find(x) == find(leader)):
                link(other, leader)
                followers.add(other)

    groups: dict[int, list[int]] = defaultdict(list)
    for i in sorted(followers):
        groups[find(i)].append(i)
    placed: list[int] = []
    lists = defaultdict(list)
    for group in sorted(groups.values(), key=len) if len(groups) > 1 else ():
        placed_sizes = [sizes[i] for i in placed]
        for query in group:
            for other in _search(tokens[query], sizes[query], placed_sizes, lists, percent, lambda x, query=query: find(placed[x]) == find(query)):
                link(placed[other], query)
        for i in group:
            for t in tokens[i]:
                lists[t].append(len(placed))
            placed.append(i)
    return links


def _read(width: int):
    def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for first, data, offsets in slices(batch.column("text")):
            keys = np.zeros(len(offsets) - 1, KEY)
            keys["doc"] = batch.column("doc_id").slice(first, len(keys)).to_numpy(zero_copy_only=False)
            starts, ends, text = word_bounds(data, offsets)
            yield keys, *shingles(word_hashes(data, starts, ends, fold_case=True), text, width)

    return read


def _link_pieces(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in each_piece(batches):
            together = [i for i, settled in enumerate(piece["settled"]) if settled]
            links = similar_links(piece["n"], [np.frombuffer(t, "<u8") for t in piece["tokens"]], percent, together)
            if links:
                yield pa.RecordBatch.from_pydict({"src": [piece["record"][a] for a, _ in links], "dst": [piece["record"][b] for _, b in links]})

    return link


def _largest_groups(links: DataFrame, members: DataFrame) -> DataFrame:
    """The records of each block's largest group so far."""
    groups = members.join(connected_components(members.select("record"), links, "record").withColumnRenamed("label", "group"), "record")
    largest = groups.groupBy("label", "group").count().groupBy("label").agg(F.max(F.struct("count", "group")).alias("top"))
    return groups.join(largest, "label").filter(F.col("group") == F.col("top.group")).select("record")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by similar word shingles: (doc_id, n_shingles, component_id).

    `docs` needs doc_id (a whole number, not null) and text; other columns are
    ignored.  Words are runs of anything but white space, with A-Z in lower
    case; a document's set holds its distinct shingles of `width` words, or
    its whole sequence if it has fewer.  Two documents link when the Jaccard
    similarity of their sets is at least `percent` per cent, and component_id
    is the smallest doc_id that links lead to.  A null text or one without
    words has an empty set and links with nothing.  Rows that repeat a doc_id
    each come back, with the component their own text gives.
    """
    read = docs.select(F.col("doc_id").cast("long"), "text")
    records = shared_records(read, _read(width), percent, every=True)
    links = search_blocks(records, _link_pieces(percent), "src long, dst long", _largest_groups)
    nodes = records.filter("prefix is not null")
    groups = connected_components(nodes.select("record"), links, "record").join(nodes.select("record", "doc_id"), "record")
    smallest = groups.groupBy("label").agg(F.min("doc_id").alias("component"), F.count("*").alias("size")).filter("size > 1")
    joined = groups.join(smallest, "label").groupBy(F.col("doc_id").alias("first")).agg(F.min("component").alias("component"))
    own = F.coalesce("first_doc", "doc_id")
    return (records.withColumn("first", own).join(joined, "first", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")))
