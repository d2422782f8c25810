"""Vectorised access to the UTF-8 bytes and words of Arrow text batches.

The functions work on whole column buffers with numpy, so a batch of documents
costs a few array passes instead of a Python object per word.  Texts are
handled in pieces of a few megabytes that end between documents; a longer
document forms a piece of its own, so nothing is ever cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
PIECE_DOCUMENTS = 4096
HASH_BITS = 52  # of a shingle: 12 bits are left for the document of a piece

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

# Words are what lies between these bytes: space and the controls 0x09-0x0D.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# A-Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n+1 offsets; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def release_memory() -> None:
    """Give freed memory back to the system.  Python workers outlive tasks, and
    would keep what one step has used on top of what the next one needs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: int, most_bytes: int = 4 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``most_bytes`` of text each, so that memory doesn't
    depend on how long the documents are that happen to come together."""
    release_memory()
    for whole in batches:
        _, offsets = text_buffers(whole.column(column))
        low = 0
        while low < whole.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + most_bytes, side="right")) - 1
            high = min(max(high, low + 1), low + (1 << 16), whole.num_rows)
            yield whole.slice(low, high - low)
            low = high
    release_memory()


def pieces(offsets: np.ndarray, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of documents (first, end) of about ``piece_bytes`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        end = min(max(end, first + 1), first + PIECE_DOCUMENTS, n)
        yield first, end
        first = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    return _powers(1 << max(int(n + 1).bit_length(), PIECE_BYTES.bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of a 64-bit hash over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHash:
    """Hashes of arbitrary spans of one byte array from a single running sum."""

    def __init__(self, data: np.ndarray):
        self._up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self._up[:len(data)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from every position on."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends and, per document, the index of its first word.

    A word never crosses documents; the last array has one entry more than
    there are documents.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    starts_at = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[starts_at] = inside[1:-1][starts_at]
    start = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[1:-1][last]
    end = np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z lower-cased, and each document's first word."""
    start, end, first = words(data, offsets)
    return SpanHash(LOWER[data]).spans(start, end), first


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + values[k:k + n]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every document of a piece, as sorted hashes of
    ``HASH_BITS`` bits, and their offsets.

    A document of fewer than ``width`` words has its whole word sequence as
    its one shingle, a document without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), np.maximum(count - width + 1, 0))
    all_runs = run_hashes(hashes, width)
    within = np.ones(len(all_runs), bool)
    for k in range(1, width):  # runs that begin in a document's last words cross into the next
        at = first[1:] - k
        within[at[(at >= 0) & (at < len(all_runs)) & (at >= first[:-1])]] = False
    values = all_runs[within]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        own = np.array([run_hashes(hashes[first[d]:first[d + 1]], int(count[d]))[0]
                        for d in short], np.uint64)
        doc = np.concatenate([doc, short])
        values = np.concatenate([values, own ^ np.uint64(0x5BD1E995)])
    # One sort of (document, hash) packed in 64 bits; pieces hold at most 4096 documents.
    packed = np.sort((doc.astype(np.uint64) << np.uint64(HASH_BITS))
                     | (values >> np.uint64(64 - HASH_BITS)))
    keep = np.ones(len(packed), bool)
    keep[1:] = packed[1:] != packed[:-1]
    packed = packed[keep]
    doc = packed >> np.uint64(HASH_BITS)
    return (packed & np.uint64((1 << HASH_BITS) - 1),
            np.searchsorted(doc, np.arange(len(count) + 1, dtype=np.uint64)))
