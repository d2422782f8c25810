import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from lendbook.plans import catalog as cat
from lendbook.plans import reference_sql
from lendbook.plans import sampling as smp
from lendbook.session import work_dir
from lendbook.sources.tables import TABLES, read_table
from tests.oracle import assert_same_rows

JOBS = {
    "catalog_relations": cat.run_catalog_relations,
    "catalog_columns": cat.run_catalog_columns,
    "catalog_sources": cat.run_catalog_sources,
    "source_version_label": cat.run_source_version_label,
    "sink_source_listing": cat.run_sink_source_listing,
    "sensitive_columns": smp.run_sensitive_columns,
    "freshness_column": smp.run_freshness_column,
    "serialize_rows": smp.run_serialize_rows,
    "sample_dump": smp.run_sample_dump,
    "export_samples": smp.run_export_samples,
    "table_row_counts": smp.run_table_row_counts,
    "catalog_export": smp.run_catalog_export,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, which):
    base = data_dir if which == "sf" else odd_dir
    assert_same_rows(JOBS[name](spark, base), reference_sql(name), base)


def test_dictionary_follows_columns(spark, data_dir):
    d = {r.relation_name: r for r in cat.run_catalog_dictionary(spark, data_dir).collect()}
    cols = cat.run_catalog_columns(spark, data_dir).orderBy("relation_name", "pos").collect()
    assert set(d) == {t.upper() for t in TABLES}
    for name, rec in d.items():
        mine = [c for c in cols if c.relation_name == name]
        assert rec.column_names == [c.column_name for c in mine]
        assert rec.column_types == [c.type for c in mine]
        assert rec.n_columns == len(mine) and rec.markdown.startswith(f"## {name}")


def test_type_names(spark):
    rows = [(16, 1, None, -2, 8, None), (7, 2, 0, 0, 2, None), (37, None, None, None, 80, 20),
            (261, 1, None, None, 8, None), (99, None, None, None, None, None), (14, None, None, None, 10, 0)]
    df = spark.createDataFrame(rows, "t int, s int, p int, sc int, l int, cl int")
    args = [F.col(c) for c in ("t", "s", "p", "sc", "l", "cl")]
    got = df.select(cat.type_name(*args).alias("a"), cat.type_name(*args, style="python").alias("b")).collect()
    assert [tuple(r) for r in got] == [
        ("NUMERIC(18,2)", "NUMERIC(18,2)"), ("DECIMAL(0,0)", "DECIMAL(4,0)"),
        ("VARCHAR(20)", "VARCHAR(20)"), ("BLOB SUB_TYPE 1", "BLOB SUB_TYPE 1 (TEXT)"),
        ("TYPE_99", "UNKNOWN(99)"), ("CHAR(0)", "CHAR(10)")]
    names = cat.run_catalog_type_names(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    texts = {(r.column_name, r.type_text) for r in names.collect()}
    assert ("k_amount", "DECIMAL(18,2)") in texts and ("k_id", "BIGINT") in texts


def test_freshness_rule_goldens(spark):
    cols = spark.createDataFrame(
        [("t", 1, "ID", "integer"), ("t", 2, "DOC_DATE", "date"), ("t", 3, "CREATED_AT", "timestamp"),
         ("t", 4, "UPDATED_AT", "timestamp"), ("u", 1, "ID", "integer"), ("u", 2, "DOC_DATE", "date"),
         ("u", 3, "CREATED_AT", "timestamp")], "table_name string, pos int, column_name string, kind string")
    got = {r.table_name: (r.column_name, r.rule) for r in smp.freshness_column(cols).collect()}
    assert got == {"t": ("UPDATED_AT", "score3"), "u": ("DOC_DATE", "score2")}


def test_sensitive_lists_differ_on_state(spark):
    cols = spark.createDataFrame([("t", "KS_STATE")], "table_name string, column_name string")
    r = smp.sensitive_columns(cols).first()
    assert (r.flagged_sql, r.flagged_python) == (False, True)


def test_typed_mask(spark):
    df = spark.createDataFrame([("abcdefghijk", 12.5, "2026-01-01"), ("", None, None), (None, 1.0, None)],
                               "name string, amount double, birth_date string")
    df = df.withColumn("birth_date", F.to_date("birth_date"))
    got = [tuple(r) for r in smp.mask_typed(df).collect()]
    assert got[0][0] == "********" and got[0][1] == 0.0 and str(got[0][2]) == "2026-01-01"
    assert got[1][0] == "" and got[1][1] is None and got[2][0] is None


def test_csv_round_trip(spark, data_dir):
    out = work_dir(spark, "csv-test")
    msgs = read_table(spark, data_dir, "extsysmain")
    smp.export_samples(spark, {"extsysmain": msgs}, out, n=50, mask=False)
    files = glob.glob(out.replace("file:", "") + "/extsysmain/*.csv")
    rows = []
    for f in files:
        with open(f, newline="", encoding="utf-8") as fh:
            rows += list(csv.DictReader(fh, delimiter=";"))
    assert len(rows) == 50
    ids = {int(r["esm_id"]) for r in rows}
    back = {r.esm_id: r.esm_full_source for r in msgs.where(F.col("esm_id").isin(*ids)).collect()}
    for r in rows:
        assert r["esm_full_source"] == (back[int(r["esm_id"])] or "")


def test_failed_table_is_recorded(spark, data_dir):
    def broken():
        return spark.read.parquet(data_dir + "/no_such_table.parquet")
    srcs = {"kontract": read_table(spark, data_dir, "kontract"), "missing": broken}
    m = {r.table_name: (r.rows_written, r.status) for r in
         smp.export_samples(spark, srcs, work_dir(spark, "fail-test")).collect()}
    assert m["missing"] == (0, "failed") and m["kontract"][1] == "ok"
    counts = {r.table_name: r.n for r in smp.table_row_counts(spark, srcs).collect()}
    assert counts["missing"] is None and counts["kontract"] > 0


def test_profile_within_five_percent(spark, data_dir):
    prof = smp.run_column_profile_approx(spark, data_dir).collect()
    for table in ("kn_operbook", "extsysmain", "contdata_log"):
        df = read_table(spark, data_dir, table)
        exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns],
                       *[F.count(F.when(F.col(c).isNull(), 1)).alias("n_" + c) for c in df.columns]).first()
        for r in [p for p in prof if p.table_name == table]:
            e = exact[r.column_name]
            assert abs(r.approx_distinct - e) <= 0.05 * max(e, 1), (r, e)
            assert r.nulls == exact["n_" + r.column_name]


def test_cluster_conf_scales_with_the_largest_shuffle():
    from lendbook.session import cluster_conf
    small = cluster_conf(10 * 2**20, 8)
    middle = cluster_conf(2**40, 400)
    big = cluster_conf(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(middle["spark.sql.shuffle.partitions"]) == 4096
    assert int(big["spark.sql.shuffle.partitions"]) == 40_000


def test_dump_ties_and_nulls_at_the_boundary(spark):
    import datetime as dt
    # Made-up rows for the test: ties on the sort value, NULL sort values and NULL first values.
    rows = [(i % 4 if i % 5 else None, dt.date(2026, 1, 1 + (i % 3)) if i % 7 else None, f"t{i % 2}")
            for i in range(60)]
    df = spark.createDataFrame(rows, "id bigint, doc_date date, note string")
    for n in (1, 5, 17, 59, 60, 100):
        out = work_dir(spark, "dump-test") + "/rows"
        got = [r.row_text for r in smp.sample_dump(spark, {"t": df}, out, n=n).where(
            "row_type = 'DATA'").orderBy("seq").collect()]
        texts = df.select(F.col("doc_date").alias("_sort"), F.col("id").alias("_first"),
                          F.concat_ws("|", *[smp.render_cell(df, f, smp.is_sensitive(f.name, smp.SENSITIVE_SQL))
                                             for f in df.schema.fields]).alias("row_text"))
        want = [r.row_text for r in texts.orderBy(F.col("_sort").desc_nulls_last(), F.col("_first").asc_nulls_last(),
                                                  "row_text").limit(n).collect()]
        assert got == want, n


def test_source_listing_files_per_kind(spark, data_dir):
    out = work_dir(spark, "listing-test") + "/listing"
    listing = cat.sink_source_listing(cat.run_catalog_sources(spark, data_dir))
    cat.write_source_listing(listing, out)
    back = spark.read.text(out)
    kinds = {r.kind for r in back.select("kind").distinct().collect()}
    assert kinds == {r.kind for r in listing.select("kind").distinct().collect()}
    text = "\n".join(r.value for r in back.where("kind = 'TRIGGER'").collect())
    for r in listing.where("kind = 'TRIGGER'").limit(5).collect():
        assert r.heading in text


def test_tables_are_chosen_by_prefix_and_list():
    tables = {name: name for name in ("KONTRACT", "kontstate", "RDB$ROLES", "ux$log", "operlist")}
    chosen = lambda **options: sorted(smp.select_tables(tables, **options))
    assert chosen() == ["KONTRACT", "kontstate", "operlist"]
    assert chosen(prefix="Kon") == ["KONTRACT", "kontstate"]
    assert chosen(names=["kontract ", "OPERLIST", "missing"]) == ["KONTRACT", "operlist"]
    assert chosen(prefix="k", names=["operlist"]) == [] and chosen(names=[]) == []
    assert chosen(exclude_prefixes=["kont"]) == ["RDB$ROLES", "operlist", "ux$log"]


def test_text_blobs_are_exported_as_text(spark):
    # Made-up values for the test, one with bytes that are no UTF-8.
    rows = [(1, "Привет; мир".encode(), b"\x00\x01"), (2, b"ok \xff\xfe.", b""), (3, None, None)]
    folder = work_dir(spark, "blobs")
    smp.export_samples(spark, {"t": spark.createDataFrame(rows, "id int, note binary, scan binary")}, folder,
                            mask=False, text_blobs=["note"])
    found = spark.read.option("sep", ";").option("header", True).csv(f"{folder}/t").orderBy("id").collect()
    assert [tuple(r) for r in found] == [("1", "Привет; мир", "<BLOB BINARY, 2 bytes>"),
                                         ("2", "ok \ufffd\ufffd.", "<BLOB BINARY, 0 bytes>"), ("3", None, None)]
