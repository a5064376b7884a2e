"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Tasks that hash every word of a corpus spend their time in Python calls when
they go word by word.  These helpers treat a run of texts as one byte array:
word bounds come from a mask of white space, and the hash of each word is a
difference of running sums, so the cost is a few array passes per byte.

A word is a run of bytes other than space and the controls tab to carriage
return; bytes of longer UTF-8 characters are never white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
WORD_FACTORS = mix(np.arange(300, 364, dtype=np.uint64)) | np.uint64(1)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `limit` bytes.

    Yields the first row of the run, its bytes and the offsets of its texts
    (one more than there are texts).  A null text counts as empty; a text
    longer than the limit is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, int)
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word and the index of its text; no word crosses two texts."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=solid[1:-1])
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | opens[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | opens[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with `fold_case`, A-Z count as a-z."""
    powers, inverse = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((FOLDED_CODES if fold_case else BYTE_CODES)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def group_starts(group: np.ndarray) -> np.ndarray:
    """First position of each run of equal values."""
    return np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, int)


def runs(group: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    begins = group_starts(group).tolist()
    return list(zip(begins, [*begins[1:], len(group)], strict=False))


def shingles(hashes: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Group and hash of every run of `width` words inside a group, in order.

    `group` is ascending.  A group with fewer words gives one hash for its
    whole sequence.
    """
    n = len(hashes)
    if not n:
        return group, hashes
    begins = group_starts(group)
    sizes = np.diff(np.r_[begins, n])
    left = np.repeat(begins + sizes, sizes) - np.arange(n)
    total = np.zeros(n, np.uint64)
    padded = np.r_[hashes, np.zeros(width - 1, np.uint64)]
    for j in range(width):
        total += np.where(left > j, padded[j:j + n] * WORD_FACTORS[j], np.uint64(0))
    keep = left >= width
    keep[begins[sizes < width]] = True
    return group[keep], mix(total[keep])
