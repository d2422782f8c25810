import pytest

from lendbook.operators import text_index
from lendbook.plans import reference_sql
from lendbook.plans import schema_analytics as sa
from lendbook.session import work_dir
from lendbook.sources.tables import schema_of
from tests.oracle import assert_same_rows

JOBS = {
    "routine_call_graph": sa.run_routine_call_graph,
    "routine_call_closure": sa.run_routine_call_closure,
    "table_change_impact": sa.run_table_change_impact,
    "routines_near_hubs": sa.run_routines_near_hubs,
    "routine_categories": sa.run_routine_categories,
    "catalog_diff": sa.run_catalog_diff,
    "source_search": sa.run_source_search,
    "catalog_search": sa.run_catalog_search,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, which):
    base = data_dir if which == "sf" else odd_dir
    assert_same_rows(JOBS[name](spark, base), reference_sql(name), base)


def _routines(spark, rows):
    full = [("prod", n, k, None, src, 0, 0) for n, k, src in rows]
    return spark.createDataFrame(full, schema_of("routine_sources"))


def test_call_graph_rules(spark):
    # Made-up routine sources for the test.
    r = _routines(spark, [
        ("A ", "PROCEDURE", "begin execute   procedure b; select * from C (1); end"),
        ("B", "PROCEDURE", "EXECUTE PROCEDURE a_x; SELECT x FROM b(:p)"),
        ("C", "PROCEDURE", "select 1 from kontract"),
        ("T", "TRIGGER", "XEXECUTE PROCEDURE C; EXECUTE PROCEDURE Cx"),
        ("V", "VIEW", None),
    ])
    edges = sorted(tuple(x) for x in sa.routine_call_graph(r).collect())
    assert edges == [("A", "B"), ("A", "C"), ("B", "B")]
    closure = sorted(tuple(x) for x in sa.routine_call_closure(sa.routine_call_graph(r)).collect())
    assert closure == [("A", "B", 1), ("A", "C", 1), ("B", "B", 1)]


def test_code_blocks_of_both_nestings(spark):
    # Made-up documentation pages for the test.
    pages = spark.createDataFrame([
        (1, '<h1>x</h1><pre class="a"><code>SELECT a &lt; b &amp;&amp; c\n<span>FROM</span> t;</code></pre>'
            "<p>text</p><code><pre>EXECUTE PROCEDURE p;</pre></code>"),
        (2, "<p>no code here</p>"),
    ], "page_id int, html string")
    got = sorted(tuple(r) for r in sa.extract_ddl_text(pages).collect())
    assert got == [(1, 1, "SELECT a < b && c\nFROM t;"), (1, 2, "EXECUTE PROCEDURE p;")]


@pytest.mark.parametrize("text", ["k", "KO", "kon", "kontr", "ontstateх", "aaaa", "Ёж", "_", "", "abab", "missing"])
def test_index_finds_what_a_scan_finds(spark, text):
    # Made-up names and texts for the test, with look-alike letters, repeats, an empty and a missing text.
    rows = [(1, "KONTRACT", "select 1"), (2, "kont", "kontraсt"), (3, "x_ontstateх", None), (4, "aaa", ""), (5, "ёж", "aaaaaa"),
            (6, "ababab", "ab ab"), (7, None, "KO"), (8, "abacab", "bab")]
    objects = spark.createDataFrame(rows, "id int, name string, source string")
    path = work_dir(spark, "index")
    text_index.write_index(objects, "id", ["name", "source"], path)
    found = {r.id: r.fields for r in text_index.find(objects, "id", path, text).collect()}
    low = text.lower()
    expected = {i: [f for f, t in (("name", n), ("source", s)) if t is not None and low in t.lower()] for i, n, s in rows}
    assert found == {i: fields for i, fields in expected.items() if fields}
