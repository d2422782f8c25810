"""Vectors compressed to one small codebook index per part.

Vectors become integers and are cut into equal parts; each part is replaced by
the nearest of up to 64 codebook entries.  Nearest entries are found exactly
and without comparing all of them: along every coordinate the entries are
sorted and each place in that order carries a bit mask of the entries before
it.  The distance to any one entry gives a first radius; two binary searches a
coordinate give the entries within it as the difference of two masks, and the
masks of all coordinates, joined by AND, leave the few that can be nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendbook.llm.packed import pack, unpack
from lendbook.llm.stored import stored

SCALE = 4096  # integer steps per unit
PARTS, ENTRIES, ROUNDS = 8, 16, 6
_BATCH = 8192


class Codebook:
    """The entries of one part: an array (entry, coordinate) of integers."""

    def __init__(self, entries: np.ndarray):
        order = np.argsort(entries, axis=0, kind="stable")
        self.entries = entries
        self._sorted = np.take_along_axis(entries, order, axis=0)
        self._order = order
        self._before = np.zeros((len(order) + 1, order.shape[1]), np.uint64)
        np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0, out=self._before[1:])

    def _distance(self, rows: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((rows - self.entries[entry])**2).sum(axis=1)

    def _start(self, rows: np.ndarray) -> np.ndarray:
        """An entry for each row, next to it in the coordinate where entries differ most."""
        if not rows.shape[1]:
            return np.zeros(len(rows), np.int64)
        wide = int(np.argmax(self._sorted[-1] - self._sorted[0]))
        place = np.searchsorted(self._sorted[:, wide], rows[:, wide])
        return self._order[np.minimum(place, len(self.entries) - 1), wide]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each row and the squared distance; ties go to the lower index."""
        best = self._start(rows)
        distance = self._distance(rows, best)
        radius = np.ceil(np.sqrt(distance.astype(np.float64)) * (1 + 1e-12)).astype(np.int64)
        near = np.full(len(rows), ~np.uint64(0))
        for k in range(rows.shape[1]):
            low = np.searchsorted(self._sorted[:, k], rows[:, k] - radius, side="left")
            high = np.searchsorted(self._sorted[:, k], rows[:, k] + radius, side="right")
            near &= self._before[high, k] ^ self._before[low, k]
        for entry in range(len(self.entries)):
            at = np.flatnonzero(near >> np.uint64(entry) & np.uint64(1))
            here = self._distance(rows[at], entry)
            better = (here < distance[at]) | ((here == distance[at]) & (entry < best[at]))
            distance[at[better]], best[at[better]] = here[better], entry
        return best, distance


Codebooks = dict[int, list[Codebook]]  # the parts' codebooks by length of the vectors


def _cuts(size: int, parts: int) -> np.ndarray:
    """Where the parts of a vector begin and end: equally long if its length allows."""
    return np.arange(parts + 1) * size // parts


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(1)
        sizes = np.array(column.value_lengths(), np.int64)
        values = np.floor(column.flatten().to_numpy() * SCALE)
        largest = np.abs(values).max(initial=0)
        if largest**2 * 4 * sizes.max(initial=0) >= 2.0**62:
            raise ValueError(f"squared distances of vectors with components like {largest / SCALE} exceed 64 bits")
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pack(values.astype("<i4"), np.append(0, np.cumsum(sizes)))],
            ["row", "size", "numbers"])


def integer_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Stored table of all finite vectors as integers: ``row`` (the other columns),
    ``size`` and ``numbers`` (4-byte integers).  Vectors that are null or hold null
    or non-finite components are left out."""
    kept = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector_col]).alias("row")
    given = (vectors.select(kept, F.col(vector_col).cast("array<double>").alias("vector"))
             .where(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))))
    schema = StructType([given.schema["row"]]).add("size", "long").add("numbers", "binary")
    return stored(given.mapInArrow(_integers, schema), "integer-vectors")


def _matrices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch by length of their vectors: their places and one matrix each."""
    for low in range(0, batch.num_rows, _BATCH):
        values, bounds = unpack(batch.column(column).slice(low, _BATCH), "<i4")
        sizes = np.diff(bounds)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            yield low + at, values[bounds[at][:, None] + np.arange(size)].astype(np.int64)


def _assigned(rows: np.ndarray, books: list[Codebook]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    cuts = _cuts(rows.shape[1], len(books))
    for book, low, high in zip(books, cuts[:-1], cuts[1:]):
        yield low, high, *book.nearest(rows[:, low:high])


def _sums(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros((len(b[0].entries), size), np.int64) for size, b in books.items()}
        counts = {size: np.zeros((len(b[0].entries), size), np.int64) for size, b in books.items()}
        for batch in batches:
            for _, rows in _matrices(batch, 0):
                size = rows.shape[1]
                for low, high, best, _ in _assigned(rows, books[size]):
                    np.add.at(totals[size][:, low:high], best, rows[:, low:high])
                    counts[size][:, low:high] += np.bincount(best, minlength=len(totals[size]))[:, None]
        for size in books:
            entry, place = np.nonzero(counts[size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), size)), pa.array(entry), pa.array(place),
                 pa.array(totals[size][entry, place]), pa.array(counts[size][entry, place])],
                ["size", "entry", "place", "total", "n"])

    return run


def learn_codebooks(numbers: DataFrame, id_col: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of the vectors of :func:`integer_vectors`, one set per vector length.

    They start from the vectors with the smallest ids (null ids last, equal ids
    by vector) and move ``rounds`` times to the mean of the parts nearest to
    them, rounded down; an entry that no part is nearest to stays.  Only sums
    per entry and coordinate reach the driver.  They are as small as the
    codebooks and come at once: an iterator would run a job per partition.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    first = Window.partitionBy("size").orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "numbers")
    starts: dict[int, list[np.ndarray]] = {}
    for r in (numbers.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= entries)
              .orderBy("size", "rank").select("size", "numbers").collect()):
        starts.setdefault(r.size, []).append(np.frombuffer(r.numbers, "<i4").astype(np.int64))
    whole = {size: np.stack(rows) for size, rows in starts.items()}

    def books() -> Codebooks:
        return {size: [Codebook(x[:, a:b]) for a, b in zip(_cuts(size, parts)[:-1], _cuts(size, parts)[1:])]
                for size, x in whole.items()}

    for _ in range(rounds if whole else 0):
        sums = numbers.select("numbers").mapInArrow(_sums(books()), "size long, entry long, place long, total long, n long")
        for r in (sums.groupBy("size", "entry", "place").agg(
                F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()):
            whole[r["size"]][r.entry, r.place] = int(r.total) // r.n
    return books()


def _encode(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = len(next(iter(books.values())))
            codes, errors = np.zeros((batch.num_rows, width), np.uint8), np.zeros(batch.num_rows, np.int64)
            for at, rows in _matrices(batch, 1):
                for part, (_, _, best, distance) in enumerate(_assigned(rows, books[rows.shape[1]])):
                    codes[at, part] = best
                    errors[at] += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pack(codes.ravel(), np.arange(batch.num_rows + 1) * width), pa.array(errors)],
                ["row", "code", "error"])

    return run


def compress(numbers: DataFrame, books: Codebooks) -> DataFrame:
    """The other columns of every vector with its ``code`` (one byte per part) and
    ``error`` (squared distance to what the code stands for, in integer steps)."""
    schema = StructType([numbers.schema["row"]]).add("code", "binary").add("error", "long")
    coded = numbers.select("row", "numbers").mapInArrow(_encode(books), schema)
    return coded.select(*[F.col(f"row.`{c}`") for c in numbers.schema["row"].dataType.names if c not in ("code", "error")],
                        "code", "error")


def expand(code: bytes, books: list[Codebook]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([b.entries[k] for b, k in zip(books, code)]) / SCALE


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all entries' numbers in order of length, part, entry and place."""
    numbers = [str(v) for size in sorted(books) for b in books[size] for v in b.entries.ravel()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()
