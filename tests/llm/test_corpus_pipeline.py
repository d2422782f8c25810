"""Every stage of the corpus pipeline on odd rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp
from lendbook.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score int"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Given English texts with copies, near copies, a shared passage, nulls, empty and very long
    texts, repeated rows, an item of the benchmark and extra columns named like those of the stages."""
    texts = [r.text for r in jobs.read(spark, data_dir, "documents").where("lang = 'en' and n_chars between 400 and 900")
             .orderBy("doc_id").limit(12).collect()]
    item = jobs.read(spark, data_dir, "benchmark").where("length(text) > 60").orderBy("item_id").first().text
    passage = " ".join(texts[0].split()[:60])
    made = [None, "", "42 !", texts[1], texts[1], texts[1] + " end", texts[2] + " " + passage, texts[3] + " " + passage,
            texts[4] + " " + item, " ".join(texts[5:9]) + " word" * 50_000, texts[9]]
    rows = [(k, t, "en", "web", None if t is None else len(t), "mine", k) for k, t in enumerate(made)]
    return spark.createDataFrame([*rows, rows[10], (None, texts[10], None, None, None, None, None)], SCHEMA)


def test_stages_decide_and_keep_all_columns(spark, data_dir, docs):
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda k: (k is None, k))
    stages = dict(cp.STAGES)
    left = {name: stages[name](spark, docs, data_dir) for name in list(stages)[:4]}
    assert all(df.columns == docs.columns for df in left.values())
    assert {r.score for r in left["language"].collect()} == {3, 4, 5, 6, 7, 8, 9, 10, None}
    assert ids(left["language"]) == [3, 4, 5, 6, 7, 8, 9, 10, 10, None]
    assert ids(left["near duplicates"]) == [0, 1, 2, 3, 6, 7, 8, 9, 10, None]
    assert ids(left["benchmark leaks"]) == [0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 10, None]
    cut = {r.doc_id: r for r in left["repeated passages"].collect()}
    assert {0, 1, 2, 6, 7, 8, None} <= set(cut) and not {3, 4, 10} & set(cut)
    assert all(cut[k].n_chars == len(cut[k].text) and cut[k].kept == "mine" for k in (6, 7, 8))
    pieces = stages["pieces"](spark, docs, data_dir)
    assert pieces.columns == ["doc_id", "piece_ids"] and pieces.count() == docs.count()


@pytest.mark.parametrize("name", dict(cp.STAGES))
def test_empty_table(spark, data_dir, docs, name):
    assert dict(cp.STAGES)[name](spark, docs.where(F.lit(False)), data_dir).count() == 0
