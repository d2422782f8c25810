"""Shuffled shards: nothing lost, even lengths, random order; rows are made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendbook.llm import jobs
from lendbook.llm.shuffled_shards import write_shuffled
from lendbook.session import work_dir

SCHEMA = "doc_id long, text string, slot string"


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    jobs.read(spark, data_dir, "documents")  # lets Python tasks import the package
    made = [(k, f"text {k} " * (k % 50), "old") for k in range(3000)]
    return made + [(5000, None, "old"), (5001, "", "old"), (5002, "long " * 200_000, "old"), (None, None, None)] + [made[7]] * 900


def shuffled(spark, frame, shards=7, **options):
    return write_shuffled(frame, work_dir(spark, "test-shards"), shards, bucket_bytes=20_000, **options)


def test_every_row_once_in_even_shards(spark, rows):
    found = shuffled(spark, spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["doc_id", "text", "slot", "shard"]
    got = found.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((k, t) for k, t, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # Copies of a row don't stay together.
    copies = Counter(r.shard for r in got if r.doc_id == 7)
    assert min(copies[k] for k in range(7)) > 80


def test_files_hold_rows_in_slot_order(spark, rows):
    found = shuffled(spark, spark.createDataFrame(rows, SCHEMA))
    for path in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]:
        slots = [r.slot for r in spark.read.parquet(path).select("slot").toLocalIterator()]
        assert slots == sorted(slots)


def test_order_depends_on_seed_and_not_on_storage(spark, rows):
    frame = spark.createDataFrame(rows[:3000], SCHEMA)
    order = lambda df: [r.doc_id for r in df.orderBy("shard", "slot").collect()]
    first = order(shuffled(spark, frame))
    assert first == order(shuffled(spark, frame.repartition(9)))
    other = order(shuffled(spark, frame, seed=8))
    assert first != other
    for ids in (first, other):  # neither sorted nor in runs
        assert abs(np.corrcoef(ids, range(3000))[0, 1]) < 0.1
        assert sum(abs(a - b) == 1 for a, b in zip(ids, ids[1:])) < 20


def test_few_rows_and_none(spark, rows):
    found = shuffled(spark, spark.createDataFrame(rows[:3], SCHEMA)).collect()
    assert len({r.shard for r in found}) == 3 and {r.slot for r in found} == {0}
    assert shuffled(spark, spark.createDataFrame([], SCHEMA)).count() == 0
