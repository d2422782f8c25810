"""Document operators against brute force, on rows made up for the tests."""

import itertools
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lendbook.llm import jobs, repeated_text
from lendbook.llm.benchmark_leaks import find_leaks
from lendbook.llm.components import connected_components
from lendbook.llm.language_mix import identify_languages, learn_languages
from lendbook.llm.ngram_join import ngram_jaccard_groups
from lendbook.llm.packed import grouped
from lendbook.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from lendbook.llm.repeated_text import remove_repeated_text
from lendbook.llm.run_index import occurs_again
from lendbook.llm.text_arrays import slices
from lendbook.llm.token_files import read_documents, write_tokens
from lendbook.llm.word_cache import WordCache
from lendbook.session import work_dir

SCHEMA = "doc_id long, text string, size int"


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    """Invented texts: copies, near copies, shared passages, odd white space, nulls, repeated rows."""
    jobs.read(spark, data_dir, "documents")  # lets Python tasks import the package
    rng = np.random.default_rng(3)
    words = ["thé", "of", "and", *(f"w{k}" for k in range(900))]
    draw = lambda n: list(rng.choice(words, n))
    passage, base = draw(70), draw(300)
    texts = [None, "", " \n\t", "one", "One  two\x0bthree", "42 17 !", "a" * 700, "ab " * 400, "▁ x\r\n\n y "]
    for k in range(40):
        near = list(base)
        for place in rng.integers(0, 300, k % 12):
            near[place] = "changed"
        texts += [" ".join(near), " ".join(draw(60) + passage + draw(40)), " ".join(draw(30))]
    texts += [" ".join(base).upper(), " ".join(base)]
    made = [(k, t, k) for k, t in enumerate(texts)]
    return made + [made[10], made[10], made[11]]


def test_components(spark):
    links = [(1, 2), (3, 2), (3, 9), (7, 8), (8, 7), (5, 5), (None, 4), *((k, k + 1) for k in range(20, 40))]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 7: 7, 8: 7, **{k: 20 for k in range(20, 41)}}


def test_ngram_groups(spark, rows):
    sets = []
    for key, text, _ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append((key, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    top = {key: key for key, _ in sets}
    for _ in range(4):
        for (a, x), (b, y) in itertools.combinations(sets, 2):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                top[a] = top[b] = min(top[a], top[b])
    found = ngram_jaccard_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted((key, len(s), top[key]) for key, s in sets)


def test_repeated_text(spark, rows):
    coded = [(key, (text or "").encode()) for key, text, _ in rows]
    seen = Counter(b[k:k + 200] for _, b in coded for k in range(len(b) - 199))
    expected = []
    for key, b in coded:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()
        expected.append((key, key, len(b), int(gone.sum()), spans, kept))
    found = remove_repeated_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((*r[:5], bytes(r[5])) for r in found) == sorted(expected)


def test_crowded_anchors_are_split(spark, rows, monkeypatch):
    frame = spark.createDataFrame(rows, SCHEMA)
    digest = lambda: sorted(map(tuple, remove_repeated_text(frame).drop("kept").collect()))
    whole = digest()
    monkeypatch.setattr("lendbook.llm.repeated_text.CROWD", 1)
    assert digest() == whole


def test_no_task_gathers_a_passage_that_many_quote(spark, rows, monkeypatch):
    rng = np.random.default_rng(8)
    draw = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    passage = draw(500)
    docs = spark.createDataFrame([(k, draw(300) + passage + draw(300), k) for k in range(60)], SCHEMA)
    index = repeated_text._matches

    def bounded(length):
        def run(batches):
            held = list(batches)
            meets = Counter(x for b in held for x in b.column(0).to_pylist())
            assert max(meets.values(), default=0) <= 8
            yield from index(length)(iter(held))
        return run

    monkeypatch.setattr(repeated_text, "CROWD", 8)
    monkeypatch.setattr(repeated_text, "_matches", bounded)
    for row in remove_repeated_text(docs).collect():
        assert row.n_spans == 1 and 500 <= row.n_removed < 510


def test_hashes_of_repeats_fall_into_all_blocks_evenly():
    data = np.random.default_rng(3).integers(97, 123, 500_000).astype(np.uint8)
    anchors = repeated_text._stretches(data, np.array([0, len(data)]), 200)[4]
    blocks = np.bincount((anchors >> np.uint64(58)).astype(np.int64), minlength=64)
    assert blocks.max() < 2 * blocks.mean()


def test_cutting_takes_little_memory_beside_the_text():
    text = "ab" * 2_000
    spans = np.array([100, 900], "<i4").tobytes()
    batch = pa.RecordBatch.from_arrays([
        pa.array(range(4_000)), pa.array([text] * 4_000), pa.array([spans] * 4_000),
        pa.array([None] * 4_000, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))],
        ["rest", "text", "whole", "more"])
    tracemalloc.start()
    removed = sum(sum(b.column(2).to_pylist()) for b in repeated_text._cut(200)(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert removed == 4_000 * 999 and most < 2 * batch.nbytes


def test_an_index_of_the_largest_crowd_takes_little_memory():
    rng = np.random.default_rng(6)
    texts = rng.integers(98, 124, (repeated_text.CROWD, 337)).astype(np.uint64)
    texts[:, 70:270] = texts[0, 70:270]
    texts[:, -1] = 0
    tracemalloc.start()
    again = occurs_again(texts.ravel(), 336, 200).reshape(texts.shape)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert again[:, 70].all() and most < 200 << 20


def test_run_index_finds_every_repeat():
    rng = np.random.default_rng(1)
    for _ in range(100):
        parts = [rng.integers(1, 3, rng.integers(1, 40)) for _ in range(rng.integers(1, 9))]
        symbols = np.concatenate([np.append(p, 0) for p in parts]).astype(np.uint64)
        length, found, at = int(rng.integers(2, 12)), [], 0
        for p in parts:
            found += [(at + k, p[k:k + length].tobytes()) for k in range(len(p) - length + 1)]
            at += len(p) + 1
        count = Counter(s for _, s in found)
        again = occurs_again(symbols, max(map(len, parts)), length)
        assert all(again[k] == (count[s] > 1) for k, s in found)


def test_leaks(spark, rows):
    rng = np.random.default_rng(5)
    words = [f"v{k}" for k in range(2000)]
    items = [list(rng.choice(words, n)) for n in (5, 14, 20, 33, 59)]
    docs = []
    for k, item in enumerate(items):
        for edits in range(len(item) // 5 + 1):
            text = list(item)
            for place in rng.choice(len(item), edits, replace=False):
                text[place] = "other"
            docs.append((k, " ".join([*rng.choice(words, 40), *text, *rng.choice(words, 40)]).upper()))
    bench = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (8, None), (9, "w1 w2"), (None, "x")],
                                  "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((k, k) for k, _ in docs)
    assert find_leaks(spark.createDataFrame(rows, SCHEMA), bench).count() == 0
    assert find_leaks(spark.createDataFrame(rows, SCHEMA), bench.limit(0)).count() == 0


def test_leaks_equal_brute_force(spark):
    def distance(item, text):
        row = [0] * (len(text) + 1)
        for k, word in enumerate(item):
            new = [k + 1]
            for j, other in enumerate(text):
                new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
            row = new
        return min(row)

    rng = np.random.default_rng(11)
    words = [f"v{k}" for k in range(300)]
    phrase = ["which", "of", "these", "is", "true"]
    items = [[*(phrase if n > 8 else []), *rng.choice(words, n)] for n in (1, 2, 3, 4, 5, 9, 12, 15, 20, 26, 33, 41)]
    docs = []
    for k in range(150):
        text = list(items[k % len(items)])
        for _ in range(rng.integers(0, len(text) // 5 + 2)):  # one more than allowed at times
            at, change = rng.integers(len(text)), rng.integers(3)
            text[at:at + (change != 0)] = [] if change == 1 and len(text) > 1 else [str(rng.choice(words))]
        docs.append([*rng.choice(words, rng.integers(0, 25)), *phrase, *text, *rng.choice(words, rng.integers(0, 25))])
    right = {}
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            if (edits := distance(item, text)) <= len(item) // 5:
                right[d, i] = edits
    frames = [spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(rows)], f"{name} long, text string")
              for name, rows in (("doc_id", docs), ("item_id", items))]
    found = {(r.doc_id, r.item_id): r.n_edits for r in find_leaks(*frames).collect()}
    assert all(right.get(pair) == edits for pair, edits in found.items())
    assert all(pair in found for pair in right if len(items[pair[1]]) < 5)
    assert len(found) >= 0.9 * len(right) > 100
    assert {i for _, i in right} == set(range(len(items)))
    assert {r.item_id for r in find_leaks(*frames, min_words=5).collect()} == set(range(4, len(items)))


def test_pieces_equal_the_library_and_come_back(spark, rows):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    library = PieceModel(model).library
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("piece_ids", F.lit("in the way"))
    coded = encode_pieces(frame, model)
    for r in coded.join(frame.select("size", "text").distinct(), "size").collect():
        if "▁" not in (r.text or ""):  # the library can't tell this from a space
            assert np.frombuffer(r.piece_ids, "<u2").tolist() == library.encode(r.text or "")
    back = decode_pieces(coded, model).select("doc_id", "text").collect()
    assert sorted(map(tuple, back)) == sorted((k, t or "") for k, t, _ in rows)


def test_very_long_words(spark, rows):
    """Texts without spaces, longer than what is indexed or kept at a time."""
    model = PieceModel(jobs.tokenizer_file("piece_bpe_32k.model"))
    rng = np.random.default_rng(6)
    text = "".join(rng.choice(list("abcdeé語"), 700_000))
    words = WordCache(model.encode, lead=" ")
    for given in (text, "some " + text[:300] + " words " + text[:300] + " " + text[:5], text[:600_000] + " end"):
        assert words.texts([given])[0] == np.array(model.library.encode(given), model.kind).tobytes()
    assert max(map(len, words._known)) < 300


def test_tasks_leave_no_freed_memory_behind():
    def resident():
        return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10

    for read in (lambda: slices([], 0), lambda: grouped([], "key")):
        blocks = [np.ones(5_000) for _ in range(5_000)]
        last = np.ones(5_000)  # keeps what lies before it from being given back at once
        full = resident()
        del blocks
        assert list(read()) == []
        assert resident() < full - 150
        del last


def test_known_words_are_encoded_once_and_take_little_memory():
    asked = []

    def encode(words):
        asked.append(sum(map(bool, words)))
        return [word.encode() for word in words]

    texts = [" ".join(f"w{k}" for k in range(low, low + 99_000)) for low in range(0, 594_000, 99_000)]
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    cache = WordCache(encode)
    for text in texts:
        assert cache.texts([text]) == [text.encode()]
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 64 << 20
    asked.clear()
    for text in texts:
        assert cache.texts([text]) == [text.encode()]
    assert asked == [1] * len(texts)  # only the first word of a text, which has no space in front


def test_token_files(spark, rows):
    from tokenizers import Tokenizer

    content = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    folder = work_dir(spark, "test-tokens")
    # Made up: a control token's name as plain text, alone, inside a word and between white space.
    rows = [*rows, *((2000 + k, t, 0) for k, t in enumerate((
        "a <|endoftext|> b", "<|endoftext|>", "a<|endoftext|>b  <|endoftext|>\n c", "x <|endoftext|>", " <|endoftext|> <|end")))]
    rows += [(10, "same id, other text", 0)]
    manifest = write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, content, end_id=2)
    tokenizer, start, expected = Tokenizer.from_str(content), 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_documents(folder, manifest).collect())) == expected


def test_languages_on_held_out_documents(spark, data_dir):
    found = jobs.document_languages(spark, data_dir).where("held_out").join(
        jobs.read(spark, data_dir, "documents").select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_mixed_and_wordless_texts(spark, data_dir):
    docs = jobs.read(spark, data_dir, "documents")
    model = learn_languages(docs)
    two = [docs.where(F.col("lang") == x).orderBy("doc_id").first().text.split()[:60] for x in ("en", "de")]
    texts = [(1, " ".join(two[0] + two[1])), (2, None), (3, "12 34!"), (4, "")]
    found = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert set(found[1].shares) == {"en", "de"} and 0.3 < found[1].score < 0.7
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (2, 3, 4))


def test_few_words_of_another_language_count(spark, data_dir):
    docs = jobs.read(spark, data_dir, "documents")
    words = {x: " ".join(r.text for r in docs.where(F.col("lang") == x).orderBy("doc_id").limit(40).collect()).split()
             for x in ("en", "de")}
    text = " ".join(words["en"][:6000] + words["de"][:60])
    found = identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                               learn_languages(docs)).first()
    assert found.lang_pred == "en" and 0.005 < found.shares["de"] < 0.02


def test_labelled_texts_are_read_in_all_their_parts(spark, rows):
    def texts(batches):
        for batch in batches:
            late = TaskContext.get().partitionId() >= 8
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(["late" if late else "early"] * len(batch)),
                                              pa.array(["some words"] * len(batch))], ["doc_id", "lang", "text"])

    model = learn_languages(spark.range(0, 400, 1, 20).mapInArrow(texts, "doc_id long, lang string, text string"))
    assert model.languages == ("early", "late")
    assert np.ptp(model.log_likelihood, axis=0).min() > 0


def test_empty_tables(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_jaccard_groups(none).count() == 0
    assert remove_repeated_text(none).count() == 0
    assert identify_languages(none, learn_languages(none.withColumn("lang", F.lit("x")))).count() == 0
    folder = work_dir(spark, "test-none")
    manifest = write_tokens(none, folder, jobs.tokenizer_file("byte_bpe_50k.json").decode())
    assert read_documents(folder, manifest).count() == 0
