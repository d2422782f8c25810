"""Nearest neighbours with randomly rotated one-bit codes.

Vectors are centred, normalised and turned by a random rotation; the signs of
the result are the code.  A code estimates the inner product with a query
within a known error, so most vectors are ruled out by their code and two
correction numbers, and only the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendbook.llm.stored import stored

QUERIES = 1024  # searched for in one pass; this many vectors go to every task
_BATCH = 4096
_BOUND = 2.4  # standard errors of an estimate that are allowed for


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id, vector`` whose vector has finite components and isn't zero or null."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of a batch whose vectors have one length, with that length."""
    lengths = pc.list_value_length(batch.column(1)).to_numpy()
    for size in np.unique(lengths):
        part = batch if (lengths == size).all() else batch.filter(pa.array(lengths == size))
        for at in range(0, part.num_rows, _BATCH):
            yield int(size), part.slice(at, _BATCH)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                seed: int = 7) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Codes of every usable vector, as a stored table, and the centres they are measured from.

    There is one centre for each length of vectors, as only vectors of one length have a distance.
    """
    rows = usable_vectors(vectors, id_col, vector_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for size, part in _by_length(batch):
                total, n = totals.get(size, (0, 0))
                totals[size] = total + _matrix(part.column(1)).sum(axis=0), n + part.num_rows
        for size, (total, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(total), pa.array(np.full(size, n))],
                ["size", "place", "total", "n"])

    means = (rows.mapInArrow(add, "size long, place long, total double, n long").groupBy("size", "place")
             .agg((F.sum("total") / F.sum("n")).alias("mean")).collect())
    centres = {size: np.zeros(size) for size in {r.size for r in means}}
    for r in means:
        centres[r.size][r.place] = r.mean

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for size, batch in _by_length(whole):
                away = _matrix(batch.column(1)) - centres[size]
                norm = np.linalg.norm(away, axis=1)
                turned = away @ rotation(size, seed) / np.maximum(norm, 1e-300)[:, None]
                bits = np.packbits(turned > 0, axis=1)
                # Inner product of the unit vector with its code as a unit vector.
                fit = np.abs(turned).sum(axis=1) / np.sqrt(size)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(norm), pa.array(fit)],
                    ["id", "vector", "code", "norm", "fit"])

    return stored(rows.mapInArrow(encode, "id long, vector array<double>, code binary, norm double, fit double"),
                  "vector-codes"), centres


class _Nearest:
    """The ``k`` nearest of the vectors seen so far, for queries of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, k: int, seed: int):
        self.ids, self.queries, self.k = ids, queries, k
        away = queries - centre
        self.reach = np.linalg.norm(away, axis=1)
        self.turned = (away @ rotation(len(centre), seed)).astype(np.float32)
        self.best = np.full((len(ids), k), np.inf)  # squared distances, ascending
        self.names = np.full((len(ids), k), -1, np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        ids, queries, k, reach = self.ids, self.queries, self.k, self.reach
        size = queries.shape[1]
        found, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
        code = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(found), -1)
        norm, fit = batch.column(3).to_numpy(), np.maximum(batch.column(4).to_numpy(), 1e-9)
        signs = np.unpackbits(code, axis=1, count=size).astype(np.float32) * 2 - 1
        product = self.turned @ signs.T / np.sqrt(size) / fit
        error = np.sqrt(np.maximum(1 - fit**2, 0)) / fit * _BOUND / np.sqrt(max(size - 1, 1))
        middle = norm**2 + (reach**2)[:, None]
        own = ids[:, None] == found
        low = np.where(own, np.inf, middle - 2 * norm * (product + error * reach[:, None]))
        high = np.where(own, np.inf, middle - 2 * norm * (product - error * reach[:, None]))
        limit = self.best[:, -1]
        if len(found) > k:
            limit = np.minimum(limit, np.partition(high, k - 1, axis=1)[:, k - 1])
        q, v = np.nonzero((low <= limit[:, None]) & ~own)
        exact = np.empty(len(q))
        for s in range(0, len(q), 1 << 16):
            part = slice(s, s + (1 << 16))
            exact[part] = ((queries[q[part]] - vectors[v[part]])**2).sum(axis=1)
        rows = np.concatenate([np.repeat(np.arange(len(ids)), k), q])
        near, name = np.concatenate([self.best.ravel(), exact]), np.concatenate([self.names.ravel(), found[v]])
        order = np.lexsort((name, near, rows))
        first = np.searchsorted(rows[order], np.arange(len(ids)))
        take = order[first[:, None] + np.arange(k)]
        self.best, self.names = near[take], name[take]


def _search(queries: dict[int, tuple[np.ndarray, np.ndarray]], centres: dict[int, np.ndarray], k: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {size: _Nearest(*some, centres[size], k, seed) for size, some in queries.items()}
        for batch in batches:
            for size, part in _by_length(batch):
                if size in searches:
                    searches[size].add(part)
        for search in searches.values():
            row, column = np.nonzero(np.isfinite(search.best))
            yield pa.RecordBatch.from_arrays(
                [pa.array(search.ids[row]), pa.array(search.names[row, column]), pa.array(np.sqrt(search.best[row, column]))],
                ["query_id", "vec_id", "score"])

    return run


def nearest(index: DataFrame, centres: dict[int, np.ndarray], queries: DataFrame, k: int = 10, seed: int = 7,
            per_pass: int = QUERIES) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query by Euclidean distance.

    ``queries`` are rows of ``index``; rows with a query's own id are no
    neighbours of it, nor are vectors of another length.  Of several queries with
    one id, the vector that sorts first is searched for.  Queries are dealt into blocks of about ``per_pass``, and
    each block passes over all codes.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score`` (exact distance); equal distances go by smaller id.
    """
    spark = index.sparkSession
    blocks = max(1, -(-queries.count() // per_pass))
    found = None
    for block in range(blocks):
        rows = (queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
                .groupBy("id").agg(F.min("vector").alias("vector")).collect())
        if not rows:
            continue
        some = {}
        for size in {len(r.vector) for r in rows}:
            alike = [r for r in rows if len(r.vector) == size]
            some[size] = np.array([r.id for r in alike], np.int64), np.array([r.vector for r in alike])
        part = index.mapInArrow(_search(some, centres, k, seed), "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
