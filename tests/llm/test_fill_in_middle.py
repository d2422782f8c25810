"""Fill-in-the-middle texts against a plain version, on rows made up for the tests."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendbook.llm import fill_in_middle as fim
from lendbook.llm import jobs


def expected(key, text, percent=100, spm_percent=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or any(m in text for m in fim.MARKS) or c % 100 >= percent:
        return key, len(lines), "plain", None, None, text
    if d % 100 < spm_percent:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(lines), form, len(prefix), len(middle), output


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    jobs.read(spark, data_dir, "documents")  # lets Python tasks import the package
    texts = [None, "", "\n", "\n\n\n", "one", "one\n", "ä\nöü\n€\n\n𝄞x", "a <P> b\nc", "<S>", "a<", "P>b", "S>\nb\n<", "P>",
             "x\r\ny\r\n", "long " * 300_000 + "\n" + "é\n" * 50_000]
    made = [(k, texts[k % len(texts)], "kept") for k in range(90)]
    return made + [made[6], made[6], (None, "a\nb\nc", "kept")]


SCHEMA = "doc_id long, text string, form string"


@pytest.mark.parametrize("percent", [100, 40])
def test_equals_plain_version_and_comes_back(spark, rows, percent, monkeypatch):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(1)).repartition(2)
    moved = fim.fill_in_middle(frame, percent=percent)
    assert moved.columns == ["doc_id", "row", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    order = lambda r: (r[0] is None, r[0] or 0)
    found = moved.drop("row").collect()
    assert sorted(map(tuple, found), key=order) == sorted((expected(k, t, percent) for k, t, _ in rows), key=order)
    back = fim.restore_order(moved).select("doc_id", "text").collect()
    assert sorted(map(tuple, back), key=order) == sorted(((k, t or "") for k, t, _ in rows), key=order)


def test_own_marks_and_empty_table(spark, rows):
    marks = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    frame = spark.createDataFrame(rows, SCHEMA)
    back = fim.restore_order(fim.fill_in_middle(frame, marks=marks), marks=marks)
    assert back.where("form = 'plain'").count() == sum(not t for _, t, _ in rows)
    assert back.join(frame.where("doc_id != 6").select("doc_id", F.col("text").alias("was")), "doc_id").where(
        "text != coalesce(was, '')").isEmpty()
    assert fim.restore_order(fim.fill_in_middle(frame.limit(0))).count() == 0


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aba", "x", "y"), ("a", "xay", "z"), ("", "a", "b")])
def test_ambiguous_marks_are_refused(spark, rows, marks):
    with pytest.raises(ValueError):
        fim.fill_in_middle(spark.createDataFrame(rows, SCHEMA), marks=marks)


def test_parts_are_copied_as_a_whole():
    """Putting texts back costs little more than reading them once for a checksum."""
    text = "".join(f"line {i} of a text made up for this test\n" for i in range(100))
    rows = pa.RecordBatch.from_pydict({"row": range(8000), "output": [f"<P>{text}<S>{text}<M>{text}"] * 8000, "form": ["psm"] * 8000})

    def seconds(work) -> float:
        begin = time.process_time()
        work()
        return time.process_time() - begin

    put_back = fim._put_back([m.encode() for m in fim.MARKS])
    checksum = min(seconds(lambda: [hashlib.md5(t.as_py().encode()) for t in rows["output"]]) for _ in range(5))
    assert min(seconds(lambda: list(put_back([rows]))) for _ in range(5)) < 3 * checksum
