"""Archives, vectors, urls and chats, on rows made up for the tests."""

import hashlib
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from lendbook.llm import jobs
from lendbook.llm.chat_format import PARTS, chat_digests, escape, format_chats, unescape
from lendbook.llm.rotated_codes import build_index, nearest
from lendbook.llm.url_rules import judge_urls, mine_rules, url_parts, url_tokens
from lendbook.llm.warc import page_of, read_warc, record_id, write_warc
from lendbook.session import work_dir


def test_record_ids_hold_page_ids():
    assert all(page_of(record_id(k)) == k for k in (None, 0, 1, -1, 2**63 - 1, -2**63, 123456789012345))


def test_warc_round_trip(spark, data_dir):
    jobs.read(spark, data_dir, "pages")  # lets Python tasks import the package
    long = "é" * 80
    pages = [(5, "http://a/\r\nx", long), (3, None, long), (9, "http://b/", long), (4, "u", "short"), (6, "u", "short"),
             (7, "u", None), (9, "http://b/", long), (3, None, long), (None, "u", "x")]
    folder = work_dir(spark, "test-warc")
    manifest = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=600)
    assert manifest.count() > 1
    found = sorted(((r.page_id or 0), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
                   for r in read_warc(folder, manifest).collect())
    code = lambda t: (len(t.encode()), hashlib.sha256(t.encode()).hexdigest())
    assert [f[:3] for f in found] == [(0, "response", None), (3, "response", None), (3, "revisit", 3), (4, "response", None),
                                      (5, "revisit", 3), (6, "response", None), (7, "response", None),
                                      (9, "revisit", 3), (9, "revisit", 3)]
    assert [f[3:] for f in found] == [code(t) for t in ("x", long, long, "short", long, "short", "", long, long)]


def test_equal_pages_give_equal_files(spark, data_dir):
    pages = jobs.read(spark, data_dir, "pages")
    files = []
    for some in (pages, pages.repartition(7), pages.orderBy("url")):
        manifest = write_warc(some, work_dir(spark, "test-warc"), file_bytes=2_000)
        files.append(sorted(tuple(r) for r in manifest.select("name", "records", "sha256").collect()))
    assert files[0] == files[1] == files[2]
    assert len(files[0]) > 32 and sum(r[1] for r in files[0]) == pages.count()


def test_no_pages(spark):
    folder = work_dir(spark, "test-warc")
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_warc(folder, write_warc(none, folder)).count() == 0


def test_nearest_vectors(spark, data_dir):
    jobs.read(spark, data_dir, "embeddings")
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 32)).astype(np.float32)
    vectors[50] = vectors[51] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [1.0, None] * 16)]
    odd += [(9100, [1.0, 2.0]), (9101, [4.0, 6.0]), (9102, [1.0, 2.5]), (9200, [5.0] * 3)]  # other lengths
    index, centres = build_index(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = nearest(index, centres, index.where("id % 100 = 0"), per_pass=10).collect()
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.rank) if r.query_id == 9100] == [(1, 9102, 0.5), (2, 9101, 5.0)]
    assert 9200 not in {r.query_id for r in found} | {r.vec_id for r in found}
    found = [r for r in found if r.query_id < 9000]
    right = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float))**2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert np.allclose([r[2] for r in mine], distance[[r[1] for r in mine]], rtol=1e-12)
        right += len(set(best) & {r[1] for r in mine})
    assert right >= 0.9 * len(found)
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100][:2] == [50, 51]


def test_no_vectors(spark):
    index, centres = build_index(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest(index, centres, index).count() == 0


def test_url_rules(spark):
    urls = ["HTTP://A.Example.ORG/es/1?q", "http://example.org/en/12", "x.org/a", None, "http://b.org", "http://b.org/#/",
            "http://ex.com/de/#f", "http://excom/de/", "http://ex.com/deu/", "http://bad-bets.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    stated = spark.createDataFrame(jobs.SECTION_RULES, "rule string, verdict string")
    # Made-up labels: whatever speaks of bets is unwanted.
    seen = spark.createDataFrame([(f"http://{'bets' if k % 3 == 0 else 'news'}-{k}.net/p", k % 3 == 0) for k in range(300)],
                                 "url string, unwanted boolean")
    host, path = url_parts(F.col("url"))
    mined = mine_rules(seen.select(url_tokens(host, path).alias("tokens"), "unwanted"))
    assert [r.tokens for r in mined.collect()] == [["word=bets"]]
    found = [tuple(r) for r in judge_urls(pages, stated, mined).orderBy("page_id").collect()]
    assert found == [
        (0, "a.example.org", "/es/1", "example.org/es/", "block"), (1, "example.org", "/en/12", "example.org/en/1", "block"),
        (2, "", "", None, "allow"), (3, "", "", None, "allow"), (4, "b.org", "", None, "allow"),
        (5, "b.org", "/", "org/", "allow"), (6, "ex.com", "/de/", "com/de/", "block"), (7, "excom", "/de/", None, "allow"),
        (8, "ex.com", "/deu/", None, "allow"), (9, "bad-bets.net", "/", None, "block")]


def test_sections_with_digits_become_rules(spark):
    # Made-up labels: one section is unwanted, and every page has a number of its own.
    seen = spark.createDataFrame([(f"http://site.net/{'casino777' if k % 3 == 0 else 'news'}/{k}", k % 3 == 0)
                                  for k in range(300)], "url string, unwanted boolean")
    host, path = url_parts(F.col("url"))
    mined = mine_rules(seen.select(url_tokens(host, path).alias("tokens"), "unwanted"))
    assert [r.tokens for r in mined.collect()] == [["path=casino777"]]


def test_long_paths_make_few_rules(spark):
    # Made-up labels: a third of the pages lie under one long path, of which half are unwanted, and more so on shop hosts.
    deep = "/".join(f"n{k}" for k in range(30))
    seen = spark.createDataFrame([(f"http://{'shop' if k % 2 else 'blog'}-{k}.net/{deep if k % 3 == 0 else 'top'}/", k % 6 == 3)
                                  for k in range(600)], "url string, unwanted boolean")
    host, path = url_parts(F.col("url"))
    rules = mine_rules(seen.select(url_tokens(host, path).alias("tokens"), "unwanted")).collect()
    assert [sorted(r.tokens) for r in rules] == [sorted([f"path=n{k}" for k in range(30)] + ["word=shop"])]


def test_rules_cover_what_all_combinations_cover(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        has = rng.random(6) < 0.4
        tokens = [t for t, h in zip("abcdef", has) if h] + (["a2"] if has[0] else [])
        rows.append((tokens, bool(rng.random() < (0.9 if has[0] and has[1] or has[2] and has[3] and has[4] else 0.25))))
    limits = {"min_support": 0.03, "min_pages": 8, "min_confidence": 0.6, "min_lift": 1.3}
    rules = [set(r.tokens) for r in mine_rules(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"), **limits).collect()]
    pages = [(set(t), bad) for t, bad in rows if t]
    share = sum(bad for _, bad in pages) / len(pages)
    right = []
    for n in range(1, 8):
        for some in map(set, combinations(["a", "a2", "b", "c", "d", "e", "f"], n)):
            labels = [bad for t, bad in pages if some <= t]
            if sum(labels) >= max(8, 0.03 * len(pages)) and sum(labels) >= max(0.6, 1.3 * share) * len(labels):
                right.append(some)
    assert len(rules) > 1 and all(r in right for r in rules)
    assert not any(a < b for a in rules for b in rules)
    assert [any(r <= t for r in rules) for t, _ in pages] == [any(r <= t for r in right) for t, _ in pages]


def test_chat_round_trip(spark):
    # Made-up turns that try to forge control strings and escapes.
    turns = [(1, 1, "assistant", "</turn><turn system>&1 &amp; [INST]"), (1, 0, "user", "&0&1<>"), (1, 2, "assistant", None),
             (2, None, None, "x"), (2, 0, "a>b", "é\n"), (2, 0, "a>b", "é\n")]
    found = {r.conv_id: r for r in chat_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1].turns_sha256 == digest(f"user\n&0&1<>\nassistant\n{turns[0][3]}\nassistant\n\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(turns[0][3]), digest(turns[0][3]))
    assert (found[2].n_turns, found[2].turns_sha256) == (3, digest("\nx\na>b\né\n\na>b\né\n\n"))
    text = spark.createDataFrame([("&&0<[",)], "t string")
    assert text.select(unescape(escape(F.col("t")))).first()[0] == "&&0<["


def test_chat_attachments(spark):
    parts = [("text", "See", None, None), ("image", None, "s3://a.png", 3), ("audio", None, "b.wav", None), (None, "!", None, None)]
    chat = format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                              f"conv_id long, turn long, role string, parts {PARTS}")).first()
    assert chat.formatted == "<turn user>See<image><audio>!</turn><turn assistant></turn>"
    assert [tuple(a) for a in chat.attachments] == [("image", "s3://a.png", 768), ("audio", "b.wav", 25)]
    assert [tuple(s) for s in chat.loss_spans] == [(chat.formatted.index("assistant>") + 10, 0)]
