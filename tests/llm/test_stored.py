"""Intermediate tables leave no shuffle files behind."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from lendbook.llm.stored import stored


def _shuffled(spark) -> set[Path]:
    """Data files of all shuffles in the local folders of this session."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()
    return {p for folder in blocks.diskBlockManager().localDirsString() for p in Path(folder).rglob("shuffle_*.data")}


def test_shuffle_files_go_once_a_table_is_stored(spark):
    before = _shuffled(spark)
    table = stored(spark.range(10_000).repartition(7, "id").groupBy((F.col("id") % 1000).alias("k")).count(), "counts")
    for _ in range(100):  # files are removed in the background
        if not (left := _shuffled(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert table.count() == 1000 and table.agg(F.sum("count")).first()[0] == 10_000
