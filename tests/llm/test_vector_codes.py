"""Vector codes against plain integer arithmetic, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendbook.llm import jobs
from lendbook.llm import vector_codes as vc


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks of (id, vector) rows by comparing every part with every entry."""
    kept = sorted((k, [math.floor(4096 * x) for x in v]) for k, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    step = len(kept[0][1]) // parts
    cut = [[v[p * step:(p + 1) * step] for p in range(parts)] for _, v in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b)**2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], p)[1], []).append(v[p])
            for k, members in groups.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest(v[p], p) for p in range(parts)] for v in cut]
    codes = [(key, bytes(k for _, k in f), sum(d for d, _ in f)) for (key, _), f in zip(kept, found)]
    return codes, ",".join(str(x) for book in books for e in book for x in e)


@pytest.fixture(scope="module")
def vectors(spark, data_dir):
    jobs.read(spark, data_dir, "embeddings")  # lets Python tasks import the package
    rng = np.random.default_rng(2)
    made = [(k, [float(x) for x in np.round(rng.normal(0, 0.3, 16), 2)]) for k in range(300)]
    made += [(500 + k, made[k % 3][1]) for k in range(40)]  # repeated and tied vectors
    return made + [(900, None), (901, [0.0] * 15 + [None]), (902, [math.nan] * 16), (903, [math.inf] * 16), (904, [0.0] * 16)]


def test_equal_to_plain_codes(spark, vectors):
    frame = spark.createDataFrame([(k, v, "x") for k, v in vectors], "vec_id long, embedding array<double>, code string")
    numbers = vc.integer_vectors(frame.repartition(5))
    books = vc.learn_codebooks(numbers)
    found = sorted((r.vec_id, bytes(r.code), r.error) for r in vc.compress(numbers, books).collect())
    codes, text = plain_codes(vectors)
    assert found == codes
    assert vc.codebooks_digest(books) == hashlib.sha256(text.encode()).hexdigest()
    key, code, error = found[5]
    away = np.floor(np.array(dict(vectors)[key]) * vc.SCALE) - vc.expand(code, books[16]) * vc.SCALE
    assert (away**2).sum() == error


def test_masks_leave_the_nearest_entry():
    rng = np.random.default_rng(4)
    for _ in range(200):
        entries = rng.integers(-6, 6, (rng.integers(1, 65), rng.integers(0, 5)))
        rows = rng.integers(-9, 9, (50, entries.shape[1]))
        best, distance = vc.Codebook(entries).nearest(rows)
        every = ((rows[:, None] - entries[None])**2).sum(axis=2)
        assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_mixed_and_missing_vectors(spark, vectors):
    schema = "vec_id long, embedding array<float>"
    none = vc.integer_vectors(spark.createDataFrame([], schema))
    assert vc.compress(none, vc.learn_codebooks(none)).count() == 0
    mixed = vc.integer_vectors(spark.createDataFrame(
        [(1, [0.5] * 16), (None, [0.25] * 16), (2, [1.0, 2.0, 3.0]), (3, [])], schema))
    books = vc.learn_codebooks(mixed)
    assert {size: len(b[0].entries) for size, b in books.items()} == {16: 2, 3: 1, 0: 1}
    assert all(r.error == 0 for r in vc.compress(mixed, books).collect())
    with pytest.raises(Exception, match="exceed 64 bits"):
        vc.integer_vectors(spark.createDataFrame([(1, [1e30])], schema))


def test_number_of_jobs_does_not_follow_the_partitions(spark, vectors):
    numbers = vc.integer_vectors(spark.createDataFrame([(k, v) for k, v in vectors], "vec_id long, embedding array<double>"))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    context = spark.sparkContext
    context.setJobGroup("learn-codebooks", "codebooks of 40 partitions")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        vc.learn_codebooks(numbers)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert vc.ROUNDS <= len(context.statusTracker().getJobIdsForGroup("learn-codebooks")) < 40


def test_job_equals_plain_codes_of_given_vectors(spark, odd_dir):
    given = jobs.read(spark, odd_dir, "embeddings")
    rows = given.collect()
    codes, text = plain_codes([(r.vec_id, r.embedding) for r in rows])
    label = {r.vec_id: r.label for r in rows}
    totals = {}
    for key, _, error in codes:
        totals[label[key]] = totals.get(label[key], 0) + error
    digest = hashlib.sha256(text.encode()).hexdigest()
    found = jobs.compressed_vectors(spark, odd_dir).orderBy("vec_id").collect()
    assert list(map(tuple, found)) == [(k, c.hex(), e, totals[label[k]], digest) for k, c, e in codes]
