"""Joins that split hot keys.

A key holding a large share of the fact rows (the main cash desk in the
postings) would put all of them into one join task.  The hot keys are found
first (one aggregate over the key columns; at most ``1 / min_share`` keys can
qualify, so the list reaching the driver is bounded), then only those keys
are salted: each one's fact rows are spread by a hash of the row over as many
tasks as its share of the rows asks for, more on a larger cluster, and its few
dimension rows are repeated as often.  Every other key joins as usual.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARE = 0.01
TASKS_PER_SHARE = 2  # a key with a tenth of the rows is spread over a fifth of the shuffle partitions


class HotKey(NamedTuple):
    value: Column
    share: float  # of all rows


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float = MIN_SHARE) -> dict[str, list[HotKey]]:
    """Values of each key column that hold at least ``min_share`` of the rows, with their shares.

    One aggregate counts every (column, value) pair and, under a marker
    pair, all rows; the marker always ranks first, so the top of the counts
    carries the total too, and at most ``1 / min_share`` values per column
    can qualify.
    """
    max_keys = int(1 / min_share)
    marker = "__all_rows__"
    pairs = df.select(F.explode(F.array(
        F.struct(F.lit(marker).alias("col"), F.lit("").alias("val")),
        *[F.struct(F.lit(k).alias("col"), F.col(k).cast("string").alias("val")) for k in keys]))
        .alias("p"))
    counts = (pairs.where(F.col("p.val").isNotNull())
              .groupBy(F.col("p.col").alias("col"), F.col("p.val").alias("val"))
              .agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc()).limit(max_keys * len(keys) + 1).collect()
    total = next((r.n for r in top if r.col == marker), 0)
    found = {k: [] for k in keys}
    for r in top:
        if r.col != marker and r.n >= min_share * total:
            found[r.col].append((r.val, r.n / total))
    types = {f.name: f.dataType for f in df.schema.fields}
    return {k: [HotKey(F.lit(v).cast(types[k]), share) for v, share in vals] for k, vals in found.items()}


def salt_count(spark: SparkSession, share: float) -> int:
    """Tasks over which the rows of a hot key are spread."""
    return max(2, math.ceil(TASKS_PER_SHARE * share * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: list[HotKey], salts: int | None = None,
                how: str = "inner") -> DataFrame:
    """``fact.join(dim, key, how)`` with every ``hot`` key value split over
    several tasks: ``salts``, or a number that follows from its share.  ``dim``
    must hold ``key`` under the same name."""
    if not hot:
        return fact.join(dim, key, how)
    count = F.lit(1)
    for value, share in hot:
        count = F.when(F.col(key) == value, salts or salt_count(fact.sparkSession, share)).otherwise(count)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    f = fact.withColumn("_salt", F.pmod(row_hash, count.cast("long")))
    d = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)))
    return f.join(d, [key, "_salt"], how).drop("_salt")
