"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendbook.llm.stored import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """For every ``a`` the smallest node among it and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """Hang larger neighbours, then smaller ones, on the smallest of each star.

    Minima are partial aggregates and the neighbours meet them in a join, so a
    node with very many neighbours is never gathered in one place.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (both.join(_smallest(both), "a").where("b > a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    low = _smallest(large)
    return (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two integer columns ``a, b`` in any direction; rows with a
    null or with equal ends say nothing.  Returns ``node, component``; nodes
    without links are absent.  Each round halves the chains at least, and ends
    in a stored table, so lineage stays short.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(F.col("a") != F.col("b")).distinct(), "links")
    while True:
        contracted = stored(_contract(edges), "links")
        # Finished when every node hangs on exactly one node that hangs on none.
        tops = contracted.select(F.col("b").alias("a")).distinct()
        branching = contracted.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
        if contracted.join(tops, "a", "left_semi").isEmpty() and branching.isEmpty():
            return contracted.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionByName(tops.select(F.col("a").alias("node"), F.col("a").alias("component")))
        edges = contracted
