"""As-of join: for every row the version in force on the row's own day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendbook.operators.relational import valid_on


def valid_asof(facts: DataFrame, versions: DataFrame, key: str, day: str, begin: str, end: str,
               order: Sequence[str], values: dict[str, str]) -> DataFrame:
    """``facts`` with the columns of the version of their ``key`` that is valid on their ``day``.

    A version holds from ``begin`` to ``end``, both included (a NULL bound never
    matches); of several valid ones the largest in ``order`` counts, so an
    earlier version is in force again when a later, shorter one has ended.
    ``values`` names the columns to add and what they are called in the result;
    they are NULL where nothing is valid.  No row is lost or repeated.

    Versions are looked up once per key and day, however many rows share them,
    by an equi-join on key and year: versions appear in each year they touch,
    within the years of ``facts``.  A year holds at most 366 days of a key, so
    the pairs compared grow with the versions even where one key has a very long
    history, and its years are spread over tasks.
    """
    days = facts.select(F.col(key).alias("_key"), F.col(day).alias("_day")).dropna().distinct()
    first, last = days.agg(F.min(F.year("_day")), F.max(F.year("_day"))).first()
    years = F.sequence(F.greatest(F.year("_begin"), F.lit(first)), F.least(F.year("_end"), F.lit(last)))
    best = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v{k}") for k, c in enumerate(values)])
    spans = (versions.select(F.col(key).alias("_key"), F.to_date(begin).alias("_begin"), F.to_date(end).alias("_end"),
                             best.alias("_best"))
             .where((F.col("_begin") <= F.col("_end")) & (F.year("_end") >= F.lit(first))
                    & (F.year("_begin") <= F.lit(last)))
             .withColumn("_year", F.explode(years)))
    found = (days.withColumn("_year", F.year("_day")).join(spans, ["_key", "_year"])
             .where(valid_on(F.col("_day"), F.col("_begin"), F.col("_end")))
             .groupBy("_key", "_day").agg(F.max("_best").alias("_best")))
    named = [F.col(f"_best._v{k}").alias(name) for k, name in enumerate(values.values())]
    return (facts.join(found, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")
            .select(*[facts[c] for c in facts.columns], *named))
