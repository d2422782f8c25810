"""Random order for a whole corpus, written as shards of equal length.

Two passes, as for a shuffle that exceeds memory: a seeded hash deals all rows
over buckets that fit into a task's memory, then each bucket is put into random
order by itself (Fisher-Yates) and written.  Every order of the corpus is about
equally likely, and no task ever holds more than a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendbook.llm.stored import stored

BUCKET_BYTES = 32 << 20
MOST_TASKS = 40_000  # beyond, a task takes several buckets, one after another


def _told_apart(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give rows that share a key, as copies do, keys of their own by their place in the
    table.  They are stored with them, as places may differ when a plan runs again."""
    copies = keys.where("n > 1").select("key")
    if copies.isEmpty():
        return rows, keys
    again = stored(rows.join(copies, "key", "left_semi").withColumn(
        "key", F.xxhash64("key", F.monotonically_increasing_id())), "repeated-rows")
    return (rows.join(copies, "key", "left_anti").unionByName(again),
            keys.where("n = 1").select("key").unionByName(again.select("key")))


def _places(starts: np.ndarray, shards: int, seed: int):
    total = int(starts[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, order, seen = None, np.zeros(0, np.int64), 0
        for batch in batches:
            buckets = batch.column(1).to_numpy()
            place = np.empty(len(buckets), np.int64)
            cuts = np.flatnonzero(np.diff(buckets)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(buckets)]):
                if high > low and buckets[low] != current:
                    current, seen = int(buckets[low]), 0
                    order = np.random.default_rng([seed, current]).permutation(starts[current + 1] - starts[current])
                place[low:high] = order[seen:seen + high - low]
                seen += high - low
            place += starts[buckets]
            shard = place * shards // max(total, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shard, pa.int32()), pa.array(place - -(-shard * total // shards))],
                ["row", "shard", "slot"])

    return run


def write_shuffled(docs: DataFrame, folder: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows in random order as ``shards`` folders ``shard=N`` of the new ``folder``.

    Shards differ by one row at most; those of a table with fewer rows than
    shards hold one row or none.  Returns the rows as read from there, with
    ``shard`` and ``slot``, the place in the shard from 0 on, in which order files
    hold their rows; columns of the input with these names are left out.  The
    order depends on seed, ids and texts, not on how the table is stored, except
    for rows that repeat both id and text.  A null is as good as any value.
    The driver holds one number per bucket, 8 bytes for each 32 MB of text.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row")
    rows = docs.select(kept, F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"))
    size = F.coalesce(F.octet_length(f"row.{text_col}"), F.lit(0)).cast("long")
    keys = stored(rows.groupBy("key").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")), "row-keys")
    buckets = int((keys.agg(F.sum("bytes")).first()[0] or 0) // bucket_bytes) + 1
    rows, keys = _told_apart(rows, keys)
    bucket = F.pmod("key", F.lit(buckets)).cast("int").alias("bucket")
    counts = np.zeros(buckets, np.int64)
    for r in keys.groupBy(bucket).count().toLocalIterator():
        counts[r.bucket] = r["count"]
    starts = np.append(0, np.cumsum(counts))
    tasks = min(buckets, MOST_TASKS)
    task = F.expr(f"int(bucket * {tasks}L div {buckets})")
    dealt = (rows.select("row", bucket, "key").repartitionById(tasks, task)
             .sortWithinPartitions("bucket", "key").select("row", "bucket"))
    schema = StructType([rows.schema["row"]]).add("shard", "integer").add("slot", "long")
    placed = dealt.mapInArrow(_places(starts, shards, seed), schema).select("row.*", "slot", "shard")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)
