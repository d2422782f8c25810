"""Exact Jaccard join of documents on their word n-grams.

Blocks of columns of the document by n-gram incidence matrix tell how many
documents hold each n-gram.  Documents that share a rare one are candidates, and
their whole sets are intersected.  Three size-derived bounds keep the candidates
few without losing a pair of similarity ``t`` or more:

* Of documents so similar, at most ``(1 - t) * size`` n-grams of either are
  missing in the other.  A document with more n-grams than that which occur
  nowhere else has no partner, and most documents end there.
* The others only meet in their rarest columns, one more than that number, as
  any partner shares one of them.
* Of the columns that two documents share, the rarest comes first in both.  No
  more n-grams than each has from there on can be common; that must be enough
  for both sizes.

One ``pivot`` stands for each column: every row is compared with it first.
Where a group of near copies shares the column, that already links the group,
so its size squared never arises.  Jaccard distance is a metric, so two
documents whose distances to the pivot differ by more than ``1 - t`` are no
pair; the rows not linked to the pivot are compared within that bound.
Documents with equal n-gram sets are one row throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendbook.llm.components import connected_components
from lendbook.llm.packed import block_bits, grouped, pack, unpack
from lendbook.llm.stored import stored
from lendbook.llm.text_arrays import HASH_BITS, mix, pieces, shingle_sets, slices, text_buffers

BLOCK_BYTES = 32 << 20  # text whose n-grams fill one block of columns
BATCH_BYTES = 16 << 20  # text whose n-grams are cut into blocks together
_KEY_BITS = 32  # of an n-gram within its block of columns
_CELLS = ["batch", "block", "base", "keys", "rows", "counts"]
_CELL_TYPES = "batch long, block long, base long, keys binary, rows binary, counts binary"


def _incidence(width: int, bits: int):
    """Cut the incidence rows of each batch of documents into 2**bits column blocks.

    A block gets each different n-gram of the batch once, with the number of
    documents that hold it.  Which documents these are stays in the batch's own
    row; its block number is negative and its own, so these rows spread as well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        serial = 0
        for batch in slices(batches, 1, BATCH_BYTES):
            data, offsets = text_buffers(batch.column(1))
            sizes = np.zeros(batch.num_rows, np.int64)
            digests = np.zeros(batch.num_rows, np.uint64)
            values, rows = [], []
            for first, end in pieces(offsets):
                v, o = shingle_sets(data[offsets[first]:offsets[end]],
                                    offsets[first:end + 1] - offsets[first], width)
                sizes[first:end] = np.diff(o)
                sums = np.zeros(len(v) + 1, np.uint64)
                np.cumsum(mix(v + np.uint64(1)), out=sums[1:])
                digests[first:end] = sums[o[1:]] - sums[o[:-1]]
                values.append(v)
                rows.append(np.repeat(np.arange(first, end, dtype=np.uint16), np.diff(o)))
            values = np.concatenate(values) if values else np.zeros(0, np.uint64)
            rows = np.concatenate(rows) if rows else np.zeros(0, np.uint16)
            values >>= np.uint64(HASH_BITS - bits - _KEY_BITS)
            order = np.argsort(values)
            values = values[order]
            heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
            copies = np.diff(np.append(heads, len(values))).astype(np.uint32)
            keys = values[heads].astype(np.uint32)
            block = (values[heads] >> np.uint64(_KEY_BITS)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])[:len(block)])
            cuts = np.append(first, len(keys))
            ids = batch.column(0).cast(pa.int64())
            header = np.stack([ids.fill_null(0).to_numpy(zero_copy_only=False), sizes,
                               digests.view(np.int64), np.asarray(ids.is_null()).astype(np.int64)])
            number = (task << 32) | serial
            serial += 1
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([-1 - number], pa.int64()), pa.array([0], pa.int64()),
                pa.array([header.tobytes()], pa.binary()), pa.array([rows[order].tobytes()], pa.binary()),
                pa.array([copies.tobytes()], pa.binary())], _CELLS)
            for k in range(0, len(first), 256):
                part = first[k:k + 256]
                low, high = cuts[k], cuts[k + len(part)]
                bounds = cuts[k:k + len(part) + 1] - low
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(part), number), pa.int64()), pa.array(block[part]), pa.array(part),
                    pack(keys[low:high], bounds), pa.array([b""] * len(part), pa.binary()),
                    pack(copies[low:high], bounds)], _CELLS)

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each column block, keep the n-grams that several documents hold: their
    places in the batch and the number of documents."""
    for group in grouped(batches, "block"):
        if group["block"][0].as_py() < 0:
            yield from group.to_batches()
            continue
        keys, bounds = unpack(group["keys"], np.uint32)
        copies, _ = unpack(group["counts"], np.uint32)
        order = np.argsort(keys)
        ranked = keys[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        total = np.minimum(np.add.reduceat(copies[order].astype(np.int64), first), 2**32 - 1)
        counts = np.empty(len(keys), np.uint32)
        counts[order] = np.repeat(total, np.diff(np.append(first, len(ranked))))
        places = np.arange(len(keys)) + np.repeat(group["base"].to_numpy() - bounds[:-1], np.diff(bounds))
        keep = counts > 1
        kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
        yield pa.RecordBatch.from_arrays([
            *(group[name].combine_chunks() for name in ("batch", "block", "base")),
            pack(keys[keep], kept), pack(places[keep].astype(np.uint32), kept), pack(counts[keep], kept)], _CELLS)


def _candidates(percent: int):
    """Per document: its size and set digest and, where partners are possible,
    its repeated n-grams and the rarest columns that a partner must share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "batch"):
            blocks = group["block"].to_numpy()
            head = int(np.flatnonzero(blocks < 0)[0])
            ids, sizes, digests, absent = np.frombuffer(
                group["keys"][head].as_py(), np.int64).reshape(4, -1)
            holders = np.frombuffer(group["rows"][head].as_py(), np.uint16)
            copies = np.frombuffer(group["counts"][head].as_py(), np.uint32).astype(np.int64)
            group = group.filter(pa.array(blocks >= 0))
            keys, bounds = unpack(group["keys"], np.uint32)
            grams = keys.astype(np.int64) | (np.repeat(group["block"].to_numpy(), np.diff(bounds)) << _KEY_BITS)
            places, _ = unpack(group["rows"], np.uint32)
            counts, _ = unpack(group["counts"], np.uint32)
            # From different n-grams of the batch to the documents that hold them.
            held = copies[places]
            begin = (np.cumsum(copies) - copies)[places]
            rows = holders[np.repeat(begin - np.cumsum(held) + held, held) + np.arange(held.sum())]
            grams, counts = np.repeat(grams, held), np.repeat(counts, held)
            order = np.lexsort((grams, counts, rows))
            grams, rows = grams[order], rows[order]
            bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
            alone = sizes - np.diff(bounds)
            reach = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0) - alone
            possible = reach > 0
            ends = bounds[:-1] + np.clip(reach, 0, np.diff(bounds))
            take = possible[rows]
            place = np.arange(len(rows))
            early = place < ends[rows]
            out_bounds = np.concatenate([[0], np.cumsum(np.where(possible, np.diff(bounds), 0))])
            pre_bounds = np.concatenate([[0], np.cumsum(np.where(possible, ends - bounds[:-1], 0))])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, mask=absent.astype(bool)), pa.array(sizes), pa.array(digests),
                pa.array(alone), pa.array(possible),
                pa.ListArray.from_arrays(pa.array(out_bounds, pa.int32()), pa.array(grams[take])),
                pa.ListArray.from_arrays(pa.array(pre_bounds, pa.int32()), pa.array(grams[early]))],
                ["id", "size", "digest", "alone", "possible", "grams", "rare"])

    return run


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the similarity of the documents ``a`` and ``b`` of each pair."""
    left = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", both.alias("both"), (F.col("size_a") + F.col("size_b") - both).alias("any")))


def _linked(percent: int):
    return F.col("both") * 100 >= F.col("any") * percent


def ngram_jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word n-grams are similar.

    Two documents are linked when 100 * intersection >= percent * union.
    Returns ``id_col``, ``n_shingles`` (size of the set) and ``component_id``
    (smallest id reachable by links, the document's own included) for every
    row of ``docs``.  Words are what lies between white space; A-Z count as
    lower case.  A text of fewer words is one n-gram; a null text or one
    without words has none, and links with nothing.  Rows repeated in full
    link like other copies.  A null id stays null and is never a component.

    ``docs`` should come from a stored table, whose rows are read again in the
    same order when an executor is lost.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bits = block_bits(source, BLOCK_BYTES, least=10, most=HASH_BITS - _KEY_BITS)
    blocks = source.mapInArrow(_incidence(width, bits), _CELL_TYPES)
    repeated = (blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_repeated, _CELL_TYPES))
    rows = stored(
        repeated.repartition("batch").sortWithinPartitions("batch").mapInArrow(
            _candidates(percent), "id long, size long, digest long, alone long, possible boolean, "
                                  "grams array<long>, rare array<long>"), "ngram-rows")

    # One row for all documents with the same set.
    sets = stored(rows.where("possible and id is not null").groupBy("digest", "size").agg(
        F.min("id").alias("id"), F.first("alone").alias("alone"),
        F.first("grams").alias("grams"), F.first("rare").alias("rare")), "ngram-sets")

    cells = (sets.select("id", "size", "alone", F.posexplode("rare").alias("place", "gram"))
             .select("id", "size", "gram", (F.col("alone") / F.col("size")).alias("own"),
                     (F.col("size") - F.col("alone") - F.col("place")).alias("left")))
    # The pivot of a column is the document with the smallest share of n-grams of its own:
    # of near copies, the text that the others were made from.
    pivots = (cells.groupBy("gram").agg(F.min(F.struct("own", "id")).alias("best"),
                                        F.count("*").alias("n"))
              .where("n > 1").select("gram", F.col("best.id").alias("b")))
    near = cells.join(pivots, "gram").select("gram", F.col("id").alias("a"), "b", "size", "left")
    first = stored(_overlaps(near.where("a != b").select("a", "b").distinct(), sets), "ngram-pairs")

    # Rows that the pivot didn't link meet those whose distance to it is close enough.
    slack = 1 - percent / 100 + 1e-9
    away = 1 - F.col("both") / F.col("any")
    placed = (near.join(first, ["a", "b"], "left")
              .select("gram", "a", "size", "left", F.coalesce(_linked(percent), F.lit(True)).alias("linked"),
                      F.coalesce(away, F.lit(0.0)).alias("away"))
              .withColumn("band", F.floor(F.col("away") / slack)))
    open_rows = placed.where("not linked").select(
        "gram", F.col("a").alias("x"), F.col("size").alias("size_x"),
        F.col("left").alias("left_x"), F.col("away").alias("away_x"),
        F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    rest = (open_rows.join(placed, ["gram", "band"])
            .where((F.col("x") != F.col("a")) & (F.abs(F.col("away") - F.col("away_x")) <= slack)
                   & (F.least("left", "left_x") * (100 + percent)
                      >= (F.col("size") + F.col("size_x")) * percent))
            .select(F.greatest("x", "a").alias("a"), F.least("x", "a").alias("b")).distinct())
    second = _overlaps(rest, sets)

    links = first.where(_linked(percent)).unionByName(second.where(_linked(percent))).select("a", "b")
    groups = connected_components(links)
    named = (sets.select("digest", "size", "id").join(groups, sets["id"] == groups["node"], "left")
             .select("digest", "size", F.coalesce("component", "id").alias("component")))
    lone = rows.where("not possible").select("id", "size", F.col("id").alias("component"))
    some = (rows.where("possible").select("id", "size", "digest")
            .join(named, ["digest", "size"], "left")
            .select("id", "size", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")))
    return lone.unionByName(some).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"))
