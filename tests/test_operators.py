import datetime as dt
import random

from pyspark.sql import functions as F

from lendbook.functions.core import date_spine
from lendbook.operators import row_counter, self_or_children, top1_per_key


def test_row_counter_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(9)
    rows = row_counter(df, ["k"]).collect()
    assert sorted(r.counter for r in rows) == list(range(1, 5001))
    assert all(r.counter == r.k + 1 for r in rows)


def test_row_counter_keeps_all_rows_of_uneven_partitions(spark):
    wide = F.when(F.col("k") < 150_000, F.repeat(F.lit("wide "), 40)).otherwise("")
    df = spark.range(600_000).select((F.col("id") * 7919 % 600_000).alias("k")).withColumn("text", wide)
    rows = row_counter(df, ["k"])
    assert rows.count() == 600_000
    assert rows.where("counter <> k + 1").count() == 0


def test_top1_per_key_picks_largest_order(spark):
    df = spark.createDataFrame([(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (2, None, 1, "d"),
                                (2, 1, 0, "e")], "k int, d int, i int, v string")
    got = {r.k: r.v for r in top1_per_key(df, ["k"], ["d", "i"], ["v"]).collect()}
    assert got == {1: "b", 2: "e"}


def test_self_or_children_has_no_duplicates_for_self_parent(spark):
    heads = spark.createDataFrame([(1,)], "head bigint")
    ops = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "id bigint, parent bigint")
    got = sorted(r.id for r in self_or_children(heads, ops, "head", "id", "parent").collect())
    assert got == [1, 2]


def test_date_spine(spark):
    days = [r.day for r in date_spine(spark, "2026-02-27", "2026-03-02").collect()]
    assert days == [dt.date(2026, 2, 27), dt.date(2026, 2, 28), dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    assert date_spine(spark, "2026-03-02", "2026-02-27").count() == 0


def test_hot_keys_and_salted_join_equal_plain_join(spark):
    from lendbook.operators.skew import hot_keys, salted_join
    # A third of the rows share key 7; the rest spread over 500 keys, some NULL.
    fact = spark.range(0, 6000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.col("id") % 500).cast("bigint").alias("k"))
    dim = spark.range(0, 450).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    hot = hot_keys(fact, ["k"], min_share=0.05)["k"]
    assert len(hot) == 1
    for how in ("inner", "left"):
        plain = sorted((tuple(r) for r in fact.join(dim, "k", how).collect()), key=repr)
        salted = sorted((tuple(r) for r in salted_join(fact, dim, "k", hot, salts=8, how=how).collect()), key=repr)
        assert salted == plain
