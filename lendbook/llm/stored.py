"""Intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendbook.session import work_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    What was computed is then kept outside the executors: losing one repeats
    no earlier stage, and several readers share one computation.  The shuffle
    files behind it are no longer needed and go as soon as it is written, so
    those of consecutive steps don't add up on the executors' disks.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
