"""Arrays packed into binary columns, so a shuffle moves blocks and not single values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendbook.llm.text_arrays import release_memory, text_buffers


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values that are slices of one array, cut at ``bounds``."""
    offsets = (bounds * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows in one array, and the bounds of each row's slice."""
    raw, offsets = text_buffers(column)
    dtype = np.dtype(dtype)
    return np.frombuffer(raw.tobytes(), dtype), offsets // dtype.itemsize


def grouped(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same value of ``column``, each group as one table."""
    release_memory()
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column)).to_numpy()
        cuts = np.flatnonzero(np.diff(values)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(values)]):
            if high == low:
                continue
            if held and values[low] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = values[low]
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)
    release_memory()


def block_bits(texts: DataFrame, block_bytes: int, least: int, most: int) -> int:
    """Bits that number the blocks of a table, so that each stands for about
    ``block_bytes`` of its column ``text`` however large the table is."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(least, (size // block_bytes).bit_length()), most)
