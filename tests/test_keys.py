import pytest
from pyspark.sql import functions as F

from lendbook.plans import keys


@pytest.fixture(scope="module")
def inferred(spark):
    # Made-up tables for the test: a parent, a child with a named link, a
    # self-linked tree and a polymorphic table.
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "p_id bigint, name string")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "ch_id bigint, ch_from_p_id bigint")
    tree = spark.createDataFrame([(1, None), (2, 1), (3, 2)], "t_id bigint, t_parent_id bigint")
    poly = spark.createDataFrame([(100, 1, 10), (101, 1, 11), (102, 2, 3)],
                                 "x_id bigint, x_object_kind int, x_object_id bigint")
    dup = spark.createDataFrame([(1,), (1,)], "d_id bigint")
    tables = {"parent": parent, "child": child, "tree": tree, "poly": poly, "dup": dup}
    pks = keys.primary_keys(spark, tables)
    fks = keys.foreign_keys(spark, tables, pks)
    return spark, tables, pks, fks


def test_primary_keys(inferred):
    _, _, pks, _ = inferred
    assert sorted(r.relation_name for r in pks.collect()) == ["CHILD", "PARENT", "POLY", "TREE"]


def test_foreign_keys_and_degrees(inferred):
    spark, tables, pks, fks = inferred
    got = sorted((r.relation_name, r.column_name, r.ref_relation) for r in fks.collect())
    assert got == [("CHILD", "ch_from_p_id", "PARENT"), ("TREE", "t_parent_id", "TREE")]
    rel = spark.createDataFrame([(t.upper(),) for t in tables], "relation_name string")
    deg = {r.relation_name: (r.out_links, r.in_links, r.unlinked) for r in keys.fk_degree(rel, fks).collect()}
    assert deg["PARENT"] == (0, 1, False) and deg["TREE"] == (1, 1, False) and deg["DUP"][2]


def test_patterns(inferred):
    spark, tables, pks, fks = inferred
    got = sorted(tuple(r) for r in keys.schema_patterns(spark, tables, pks, fks).collect())
    assert ("TREE", "self_reference", "TREE.t_id") in got
    assert ("POLY", "polymorphic:x_object_kind=1", "CHILD") in got
    assert ("POLY", "polymorphic:x_object_kind=2", "PARENT") in got or \
        ("POLY", "polymorphic:x_object_kind=2", "TREE") in got


def test_grouped_indexes(inferred):
    _, _, pks, fks = inferred
    grouped = {r.relation_name: r.columns for r in keys.catalog_indexes(pks, fks, grouped=True).collect()}
    assert grouped["PARENT"] == ["p_id"] and "DUP" not in grouped


@pytest.fixture(scope="module")
def composite(spark):
    # Made-up tables for the test: order lines with a key of three columns, parts that refer to them,
    # and lookalikes: rows repeated in full, a set that is unique but for one pair, and one with a NULL.
    lines = [(o, m, n, o % 3) for o in range(20) for m in (0, 1) for n in range(5)]
    parts = [(k, o, m, n) for k, (o, m, n, _) in enumerate(lines[::3])]
    tables = {
        "order_lines": spark.createDataFrame(lines, "o_id bigint, mode int, line_no int, colour int"),
        "parts": spark.createDataFrame(parts, "pt_id bigint, pt_o_id bigint, pt_mode int, pt_line_no int"),
        "repeated": spark.createDataFrame(lines + lines[:1], "r_id bigint, mode int, line_no int, colour int"),
        "nearly": spark.createDataFrame([(k, k % 7) for k in range(300)] + [(5, 5)], "n_id bigint, kind int"),
        "with_null": spark.createDataFrame([(k // 2, k % 2 or None) for k in range(40)], "w_id bigint, half int"),
        "empty": spark.createDataFrame([], "e_id bigint"),
    }
    return tables, keys.primary_keys(spark, tables)


def test_composite_keys(composite):
    _, pks = composite
    found = sorted((r.relation_name, r.pos, r.column_name) for r in pks.collect())
    assert found == [("ORDER_LINES", 1, "o_id"), ("ORDER_LINES", 2, "mode"), ("ORDER_LINES", 3, "line_no"),
                     ("PARTS", 1, "pt_id")]


def test_search_stops_at_the_given_number_of_columns(spark, composite):
    tables, _ = composite
    assert "order_lines" not in keys.find_keys(tables, max_columns=2)


def test_composite_links_list_columns_by_position(spark, composite):
    tables, pks = composite
    fks = keys.foreign_keys(spark, tables, pks)
    found = sorted((r.relation_name, r.column_name, r.ref_relation, r.ref_column, r.pos) for r in fks.collect()
                   if r.relation_name == "PARTS")
    assert found == [("PARTS", "pt_line_no", "ORDER_LINES", "line_no", 3), ("PARTS", "pt_mode", "ORDER_LINES", "mode", 2),
                     ("PARTS", "pt_o_id", "ORDER_LINES", "o_id", 1)]
    relations = spark.createDataFrame([(t.upper(),) for t in tables], "relation_name string")
    degree = {r.relation_name: r.out_links for r in keys.fk_degree(relations, fks).collect()}
    assert degree["PARTS"] == 1
    grouped = {r.relation_name: r.columns for r in keys.catalog_indexes(pks, fks, grouped=True).collect()}
    assert grouped["ORDER_LINES"] == ["o_id", "mode", "line_no"]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_keys_of_the_exported_tables(spark, folder, request):
    found = {}
    for r in keys.run_catalog_primary_keys(spark, request.getfixturevalue(folder)).orderBy("pos").collect():
        found.setdefault(r.relation_name, []).append(r.column_name)
    assert found["DEBT_LINES"] == ["k_id", "mode", "line_no"]
    assert found["ROUTINE_SOURCES"] == ["catalog_id", "routine_name"]
    assert found["KN_OPERBOOK"] == ["kob_id"] and "CONTDATA_LOG" not in found


def test_nested_sets_are_told_by_their_values(spark):
    # Made-up tables for the test: a tree with gaps in its numbers under any names, and lookalikes of it.
    tree = [(1, 100), (2, 40), (3, 10), (12, 30), (50, 60), (70, 90), (75, 80)]
    forms = {"tree": tree, "crossing": [*tree, (55, 72)], "apart": [(k, k + 5) for k in range(0, 60, 10)],
             "shared_end": [*tree, (200, 210), (205, 210)], "turned": [*tree, (300, 250)], "single": [(1, 2)]}
    tables = {name: spark.createDataFrame([(9999 - k * 7, a, b, "x") for k, (a, b) in enumerate(rows)],
                                          "n int, von bigint, bis int, note string").drop("n") for name, rows in forms.items()}
    assert keys.nested_sets(tables) == [("tree", "von", "bis")]
    deep = spark.range(1, 3001).select(F.col("id").alias("x"), (10_000 - F.col("id")).alias("y"))
    assert keys.nested_sets({"deep": deep, "text": tables["tree"].select("note")}) == [("deep", "x", "y")]
