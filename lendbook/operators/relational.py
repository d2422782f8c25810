"""Relational building blocks reused by the jobs.

They are written so that a hot key (one contract, client or account holding a
large share of all rows) never lands whole in one task: "best row per key" is
an aggregate with map-side partial aggregation rather than a window, and joins
leave the strategy to the optimizer, whose size check decides on broadcasts
and whose adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendbook.session import work_dir


def valid_on(d: Column, begin: Column, end: Column) -> Column:
    """``d BETWEEN begin AND end``; a NULL bound never matches."""
    return (begin <= d) & (d <= end)


def top1_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], descending: bool = True) -> DataFrame:
    """Keep, per key, the values of the row that is largest (or smallest) in
    ``order``.

    Computed as ``max(struct(order..., values...))``: the order columns come
    first, so the struct comparison is the row order; partial aggregation
    runs before the shuffle, so a hot key costs one row per map task.
    """
    fields = list(order) + [v for v in values if v not in order]
    packed = F.struct(*[F.col(c) for c in fields]).alias("_best")
    agg = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_best"))
    return out.select(*keys, *[F.col("_best." + v).alias(v) for v in values])


def merged(df: DataFrame) -> DataFrame:
    """``df`` as the other side of a join, for tables that grow with the loan book.

    Files and shuffles are compressed, so a table that looks small enough for a
    broadcast can take many times that memory in the driver and in every task.
    A merge join sorts it in parts instead.
    """
    return df.hint("merge")


def semi(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (``EXISTS``)."""
    return df.join(other, on, "left_semi")


def anti(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` without a match in ``other`` (``NOT EXISTS``)."""
    return df.join(other, on, "left_anti")


def flag_exists(df: DataFrame, keys: DataFrame, key: str, name: str,
                yes="да", no="нет") -> DataFrame:
    """Add a yes/no column telling whether ``df[key]`` occurs in ``keys``."""
    marks = keys.select(F.col(key)).distinct().withColumn("_hit", F.lit(True))
    return (df.join(marks, key, "left")
            .withColumn(name, F.when(F.col("_hit"), F.lit(yes)).otherwise(F.lit(no)))
            .drop("_hit"))


def self_or_children(heads: DataFrame, ops: DataFrame, head_id: str, op_id: str,
                     parent_id: str) -> DataFrame:
    """For each head row, the operation itself and its direct children.

    ``ON op.id = head OR op.parent = head`` as an equi-join: every operation
    is exploded into the keys it answers to (its own id and its parent's id)
    and joined once, which plans as a hash join instead of a nested loop.
    """
    keyed = ops.withColumn(
        "_match", F.explode(F.array_distinct(F.array(F.col(op_id), F.col(parent_id)))))
    keyed = keyed.where(F.col("_match").isNotNull())
    return heads.join(keyed, heads[head_id] == keyed["_match"], "inner").drop("_match")


def first_label(col: Column, markers: Sequence[tuple[str, str]], default: str = "?",
                ignore_case: bool = True) -> Column:
    """Label of the first marker (in list order) that ``col`` contains."""
    expr = None
    for marker, label in markers:
        test = (F.lower(col).contains(marker.lower()) if ignore_case
                else col.contains(marker))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def running_sum(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to each row in ``order``, whose values differ.

    Like :func:`row_counter`, sums within range partitions and adds what the
    partitions before hold, so no task sees the whole table.
    """
    spark = df.sparkSession
    path = work_dir(spark, "summed")
    df.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    up_to = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_total")).select(
        "_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return (ranged.withColumn(name, F.sum(value).over(up_to)).join(totals, "_pid")
            .withColumn(name, F.col(name) + F.col("_before")).drop("_pid", "_before"))


def row_counter(df: DataFrame, order: Sequence[str], name: str = "counter") -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order).

    A window without partitioning would move every row into one task, so
    the rows are range-partitioned on the order instead, numbered within
    each partition, and shifted by the row counts of the partitions before
    it (one small row per partition, joined back by partition id).  The
    partitioned rows are stored first: range bounds are sampled anew each time
    a plan runs, so counts and numbers must come from the same partitioning.
    """
    spark = df.sparkSession
    path = work_dir(spark, "numbered")
    (df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
     .write.parquet(path))
    ranged = spark.read.parquet(path)
    local = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_off"))
    return (local.join(offsets, "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("int"))
            .drop("_pid", "_rn", "_off"))
