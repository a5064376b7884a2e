"""Files of token ids, bit-packed at a fixed width.

An id takes as many bits as the largest id of the vocabulary needs.  A file
holds blocks of `BLOCK` ids, each starting on a whole byte, then an index: the
doc_id and the end position of every document, and the offset of every block.
Any run of ids is found by its block offset and unpacked with a few numpy
operations, so one document is read without the rest of its file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

BLOCK = 1 << 16  # a multiple of 8, so that blocks fill whole bytes
MAGIC = b"bitids01"
TAIL = struct.Struct("<QQQQI8s")  # documents, those without doc_id, blocks, ids, bits, magic


def least_bits(vocabulary: int) -> int:
    """Bits that hold every id below `vocabulary`."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of `bits` bits (32 at most) one after the other, lowest bit first."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(eights), bits + 8), np.uint8)  # eight ids fill `bits` bytes
    for j in range(8):
        byte, shift = divmod(j * bits, 8)
        value = eights[:, j] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out[:, :bits].tobytes()[:-(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of what `pack` returned."""
    padded = packed + bytes(8)
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    at = np.arange(count, dtype=np.int64) * bits
    return ((windows[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


class Writer:
    """Appends documents to a file that is open for writing; holds one block and the index."""

    def __init__(self, file: BinaryIO, vocabulary: int) -> None:
        self.file, self.bits = file, least_bits(vocabulary)
        self.held = np.zeros(0, np.uint32)
        self.doc_ids: list[int | None] = []
        self.ends: list[int] = []
        self.offsets = [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Add the next document; those without doc_id come first."""
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"document {doc_id} has an id outside the vocabulary")
        self.doc_ids.append(doc_id)
        self.ends.append((self.ends[-1] if self.ends else 0) + len(ids))
        self.held = np.concatenate([self.held, ids.astype(np.uint32)])
        while len(self.held) >= BLOCK:
            self._block(self.held[:BLOCK])
            self.held = self.held[BLOCK:]

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.offsets[-1] + self.file.write(pack(ids, self.bits)))

    def finish(self) -> int:
        """Write the last block and the index; returns the number of ids."""
        if len(self.held):
            self._block(self.held)
        nameless = sum(d is None for d in self.doc_ids)
        if any(d is None for d in self.doc_ids[nameless:]):
            raise ValueError("documents without doc_id have to come first")
        total = self.ends[-1] if self.ends else 0
        self.file.write(np.array([d or 0 for d in self.doc_ids], "<i8").tobytes())
        self.file.write(np.array(self.ends, "<u8").tobytes())
        self.file.write(np.array(self.offsets[:-1], "<u8").tobytes())
        self.file.write(TAIL.pack(len(self.ends), nameless, len(self.offsets) - 1, total, self.bits, MAGIC))
        return total


class Reader:
    """Random access to a finished file: `doc_ids`, `ends` (positions where documents end) and `ids`."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        size = file.seek(0, 2)
        file.seek(max(0, size - TAIL.size))
        docs, nameless, blocks, self.total, self.bits, magic = TAIL.unpack(file.read(TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a complete file of packed ids")
        self.index_at = size - TAIL.size - 16 * docs - 8 * blocks
        file.seek(self.index_at)
        index = file.read(16 * docs + 8 * blocks)
        self.doc_ids: list[int | None] = np.frombuffer(index, "<i8", docs).tolist()
        self.doc_ids[:nameless] = [None] * nameless
        self.ends = np.frombuffer(index, "<u8", docs, 8 * docs).astype(np.int64)
        self.offsets = np.r_[np.frombuffer(index, "<u8", blocks, 16 * docs).astype(np.int64), self.index_at]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position `start` up to `stop`, reading only their blocks."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        self.file.seek(int(self.offsets[first]))
        packed = self.file.read(int(self.offsets[last + 1] - self.offsets[first]))
        held = unpack(packed, self.bits, min(self.total, (last + 1) * BLOCK) - first * BLOCK)
        return held[start - first * BLOCK:stop - first * BLOCK]

    def document(self, number: int) -> np.ndarray:
        """The ids of the file's document `number`, from 0."""
        return self.ids(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))
