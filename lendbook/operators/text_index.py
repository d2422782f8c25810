"""Substring search through an inverted index of short letter groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column) -> Column:
    """All different substrings of one to three characters, in lower case."""
    # The look-ahead matches at every character and takes what follows.
    groups = [F.regexp_extract_all(F.lower(text), F.lit(f"(?s)(?=(.{{{size}}}))"), 1) for size in range(1, GRAM + 1)]
    return F.array_distinct(F.concat(*groups))


def write_index(objects: DataFrame, id_col: str, text_cols: list[str], path: str) -> None:
    """Write which object holds which letters: ``gram, field, id`` in order of ``gram``,
    so that a search reads only the parts of the files that its letters lie in."""
    fields = [objects.select(_grams(F.col(c)).alias("grams"), F.lit(c).alias("field"), F.col(id_col).alias("id"))
              for c in text_cols]
    every = fields[0]
    for field in fields[1:]:
        every = every.unionByName(field)
    grams = every.select(F.explode("grams").alias("gram"), "field", "id")
    grams.repartitionByRange("gram", "id").sortWithinPartitions("gram", "id").write.parquet(path)


def find(objects: DataFrame, id_col: str, path: str, text: str) -> DataFrame:
    """Objects of which a field contains ``text``, case ignored, with the list ``fields`` of those that do.

    Texts of up to three letters are looked up as they are.  Longer ones leave
    the objects that hold all of their letter groups, whose texts are compared.
    An empty text is contained in every text that is not null.
    """
    low = text.lower()
    index = objects.sparkSession.read.parquet(path)
    fields = [r.field for r in index.select("field").distinct().collect()]  # a handful of column names
    if low:
        wanted = sorted({low[k:k + GRAM] for k in range(max(1, len(low) - GRAM + 1))})
        hits = (index.where(F.col("gram").isin(wanted)).groupBy("id", "field").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") == len(wanted)).select(F.col("id").alias(id_col)).distinct())
        objects = objects.join(hits, id_col, "left_semi")
    holding = F.filter(F.array(*[F.when(F.lower(f).contains(low), F.lit(f)) for f in sorted(fields)]),
                       lambda f: f.isNotNull())
    return objects.withColumn("fields", holding).where(F.size("fields") > 0)
