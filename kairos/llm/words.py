"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Texts reach a task as Arrow batches; the
functions here find and hash all words of a batch without a Python loop over words.
NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_EIGHT = np.uint64(8)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
#: Texts are worked on in slices of about this many bytes, which keeps the arrays in cache.
SLICE_BYTES = 1 << 21


@dataclass
class Words:
    """Words of ``n`` texts: ``data[start:end]`` is a word; text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of every text in them (one more than texts)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` text bytes; a longer text is a slice of its own."""
    offsets = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """All words of a string column; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = _IS_WORD[data]
    edges = np.empty(len(data) + 1, dtype=bool)
    edges[0], edges[-1] = (inside[0], inside[-1]) if len(data) else (False, False)
    np.not_equal(inside[1:], inside[:-1], out=edges[1:-1])
    joints = offsets[1:-1]
    joints = np.unique(joints[(joints > 0) & (joints < len(data))])
    joints = joints[inside[joints] & inside[joints - 1]]  # two texts touch: one word ends and another starts
    bounds = np.flatnonzero(edges)
    if len(joints):
        bounds = np.sort(np.concatenate([bounds, joints, joints]), kind="stable")
    start, end = bounds[::2], bounds[1::2]
    return Words(data, start, end, np.searchsorted(start, offsets, side="left"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same in every run and on every machine."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(words.data) + 1, 8), (1, 1))
    length = words.end - words.start
    out = length.astype(np.uint64)
    live, at, left = np.arange(len(length)), words.start, length
    while len(live):
        piece = np.ascontiguousarray(eights[at]).view(np.uint64).reshape(-1) & _MASKS[np.minimum(left, 8)]
        out[live] = mix((out[live] if len(live) < len(out) else out) * _M2 + piece + _M1)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, as many as there are full runs."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        out *= _M1
        out += hashes[k : k + n]
        out ^= out >> np.uint64(29)
    return mix(out)
