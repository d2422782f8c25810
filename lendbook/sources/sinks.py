"""Writers: append-if-absent, CSV, text listings, batch-keyed upsert tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendbook.session import checkpoint_dir


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; empty when not written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text:
            return spark.createDataFrame([], schema)
        raise


def insert_if_absent(spark: SparkSession, rows: DataFrame, target: str,
                     keys: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not yet in ``target``; returns them.

    The new rows are de-duplicated on the key and anti-joined with the
    stored keys, so a rerun on unchanged input appends nothing.
    """
    checkpoint_dir(spark)
    existing = read_or_empty(spark, target, rows.schema).select(*keys)
    # Materialized before the append, so the rows returned are those added
    # now, not a re-evaluation against the grown table.
    new = rows.dropDuplicates(list(keys)).join(existing, list(keys), "left_anti").checkpoint()
    new.write.mode("append").parquet(target)
    return new


def write_batch_partition(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Store one micro-batch as partition ``batch_id`` of ``path``, or of each
    partition ``by`` other columns.

    Overwriting exactly that partition makes a replayed batch idempotent:
    it rewrites the same partition with the same rows.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(path))


_MERGES = "through bigint, rows string"


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows of a batch-keyed table that can be the latest of their key: the
    last merged part and the batches after it.  ``schema`` without ``batch_id``
    lets a table be read that has no batch yet."""
    merges = read_or_empty(spark, f"{path}/_merged/log", StructType.fromDDL(_MERGES))
    last = merges.orderBy(F.desc("through"), "rows").first()
    if schema is None:
        batches = spark.read.parquet(path)
    else:
        batches = read_or_empty(spark, path, StructType([*schema.fields]).add("batch_id", "long"))
    if last is None:
        return batches
    merged = spark.read.schema(batches.schema).parquet(f"{path}/_merged/{last['rows']}")
    return merged.unionByName(batches.where(F.col("batch_id") > last.through))


def merge_batches(spark: SparkSession, path: str, keys: Sequence[str], through: int,
                  combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge the batches up to ``through`` into one part with one row per key: the
    latest, or what ``combine`` makes of the rows.

    Readers change over with a single small file, written when the part is
    complete, and none sees a half-merged table.  Files of merged batches stay
    for readers that have begun; storage rules may remove them later.
    """
    rows = read_batches(spark, path).where(F.col("batch_id") <= through)
    name = f"rows-{through}-{uuid.uuid4().hex}"
    merged = combine(rows).withColumn("batch_id", F.lit(through).cast("long")) if combine else latest_by_key(
        rows, keys, keep_order=True)
    merged.write.parquet(f"{path}/_merged/{name}")
    spark.createDataFrame([(through, name)], _MERGES).coalesce(1).write.mode("append").parquet(f"{path}/_merged/log")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = "batch_id", keep_order: bool = False) -> DataFrame:
    """Current rows of a batch-keyed upsert table: per key, the row of the
    latest batch."""
    values = [c for c in df.columns if c not in keys and c != order]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in values])).alias("_last")
    kept = [*values, order] if keep_order else values
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_last." + c).alias(c) for c in kept])


def write_csv(df: DataFrame, path: str) -> None:
    """';'-separated UTF-8 with a header: NULL and '' are both written empty,
    quotes are doubled; line breaks inside values are kept as they are."""
    (df.write.mode("overwrite")
     .option("sep", ";").option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_text_by(df: DataFrame, text_col: str, partition_col: str, path: str) -> None:
    """One text listing per value of ``partition_col``."""
    df.select(partition_col, F.col(text_col).alias("value")).write.mode("overwrite") \
        .partitionBy(partition_col).text(path)
