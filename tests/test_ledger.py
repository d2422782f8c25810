import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendbook.plans import ledger as lg
from lendbook.sources.tables import read_table, schema_of

JOBS = {
    "postings_enriched": lg.run_postings_enriched,
    "postings_exportable": lg.run_postings_exportable,
    "posting_summary": lg.run_posting_summary,
    "account_turnover": lg.run_account_turnover,
    "late_posting_days": lg.run_late_posting_days,
    "export_packets": lg.run_export_packets,
    "tax_kind_labels": lg.run_tax_kind_labels,
    "tax_kind_overrides": lg.run_tax_kind_overrides,
    "tax_kind_fix": lg.run_tax_kind_fix,
}


def test_packet_plan_actions(spark):
    packets = spark.createDataFrame(
        [(dt.date(2026, 1, 2), 0), (dt.date(2026, 1, 3), 1), (dt.date(2026, 1, 4), None),
         (dt.date(2026, 1, 5), 0), (dt.date(2026, 1, 5), 1)], "pck_date date, pck_invalid int")
    plan = {r.pck_date.day: r.action for r in
            lg.packet_rebuild_plan(spark, packets, "2026-01-01", "2026-01-06").collect()}
    assert plan == {1: "create", 2: "keep", 3: "rebuild", 4: "rebuild", 5: "rebuild", 6: "create"}
    assert lg.packet_rebuild_plan(spark, packets, "2026-01-06", "2026-01-01").count() == 0
    full = lg.packet_rebuild_plan(spark, packets, "2026-01-01", "2026-01-06", full_recreate=True)
    assert {r.action for r in full.collect()} == {"create", "rebuild"}


def _ledger(spark, data_dir):
    return [read_table(spark, data_dir, n) for n in ("kn_operbook", "ref_account", "sys_accbalance")]


def test_export_packets_incremental(spark, data_dir):
    target = tempfile.mkdtemp(prefix="packets-") + "/t"
    post, acc, sab = _ledger(spark, data_dir)
    first = lg.export_packets(spark, post, acc, sab, target, "2026-01-01", "2026-01-10")
    rows1 = sorted(map(tuple, first.collect()), key=repr)
    assert first.where("row_kind = 'H'").count() == 10
    # A rerun on unchanged input changes nothing.
    again = lg.export_packets(spark, post, acc, sab, target, "2026-01-01", "2026-01-10")
    assert sorted(map(tuple, again.collect()), key=repr) == rows1
    # Mark one day invalid and drop its postings: the day is rebuilt with its header only.
    stored = lg.read_packets(spark, target).where("pck_date = DATE'2026-01-03'")
    bad = stored.withColumn("pck_invalid", F.when(F.col("row_kind") == "H", 1).otherwise(None))
    bad_rows = bad.collect()
    spark.createDataFrame(bad_rows, bad.schema).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("pck_date", "pck_kind").parquet(target)
    emptied = post.where("kob_ol_date <> DATE'2026-01-03'")
    rebuilt = lg.export_packets(spark, emptied, acc, sab, target, "2026-01-01", "2026-01-10")
    day3 = rebuilt.where("pck_date = DATE'2026-01-03'").collect()
    assert [r.row_kind for r in day3] == ["H"] and day3[0].pck_invalid == 0
    others = sorted((tuple(r) for r in rebuilt.where("pck_date <> DATE'2026-01-03'").collect()), key=repr)
    assert others == [r for r in rows1 if r[0] != dt.date(2026, 1, 3)]
    # Another packet kind of the same days leaves this one as it is.
    lg.export_packets(spark, post, acc, sab, target, "2026-01-01", "2026-01-10", kind=2)
    kept = lg.export_packets(spark, emptied, acc, sab, target, "2026-01-01", "2026-01-10")
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, rebuilt.collect()))
    # Lines and headers of a day share one packet id.
    ids = rebuilt.groupBy("pck_date").agg(F.countDistinct("pck_id").alias("n")).collect()
    assert all(r.n == 1 for r in ids)
    assert lg.export_packets(spark, post, acc, sab, target, "2026-01-10", "2026-01-01").count() == 0


def test_packet_totals_equal_exportable_totals(spark, data_dir):
    target = tempfile.mkdtemp(prefix="packets-") + "/t"
    post, acc, sab = _ledger(spark, data_dir)
    packets = lg.export_packets(spark, post, acc, sab, target, "2026-01-01", "2026-03-31")
    exp = lg.postings_exportable(lg.postings_enriched(post, acc, sab)).where(
        "kob_ol_date BETWEEN DATE'2026-01-01' AND DATE'2026-03-31'")
    a = packets.agg(F.sum("pcb_summa")).first()[0]
    b = exp.agg(F.sum("kob_summa")).first()[0]
    assert a == b


def test_export_rules_goldens(spark):
    # Made-up postings for the test: each row exercises one rule.
    cols = ["kob_id", "dt_sab_code", "kt_sab_code", "dt_export", "kt_export",
            "dt_acc_code", "kt_acc_code", "kt_reg_id"]
    rows = [
        (1, "Банк.Корсчет", "ПС.Погашено", 1, 1, "20701810000000000001", "30232000000000000001", 1),
        (2, "Касса.Основная", "ПС.Расчеты", 1, None, "20701810000000000001", "30232000000000000001", 1),
        (3, "Касса.Основная", "ПС.Расчеты", 0, 0, "45505810000000000001", "20501810000000000001", 1010200),
        (4, "Касса.Основная", "ПС.Расчеты", 0, 0, "45505810000000000001", "20501810000000000001", 1010100),
        (5, "Касса.Основная", "ПС.Расчеты", 0, 0, "47422000000000000000", "70601000000000000000", 1),
        (6, "Касса.Основная", "ПС.Расчеты", 0, 0, "70601000000000000000", "47422000000000000000", 1),
        (7, "Касса.Основная", "ПС.Расчеты", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, cols)
    kept = {r.kob_id for r in lg.postings_exportable(df).collect()}
    assert kept == {2, 3, 5}


def test_tax_fix_is_idempotent(spark, data_dir):
    sab = read_table(spark, data_dir, "sys_accbalance")
    once = lg.tax_kind_fix(sab)
    twice = lg.tax_kind_fix(once.drop("changed"))
    assert twice.where("changed = 1").count() == 0
    assert once.drop("changed").exceptAll(twice.drop("changed")).count() == 0


def test_account_key_hook(spark, data_dir):
    exp = lg.run_postings_exportable(spark, data_dir)
    plain = lg.posting_summary(exp).agg(F.sum("n")).first()[0]
    hooked = lg.posting_summary(exp, account_key=lambda c: F.lit(0).cast("bigint"))
    assert hooked.agg(F.sum("n")).first()[0] == plain
    assert hooked.select("kob_acc_dt").distinct().count() == 1
