"""Operators whose inputs the exported tables do not carry, on small built inputs."""

import datetime as dt
from decimal import Decimal

from lendbook.plans import ledger as lg
from lendbook.plans import payments as pm
from lendbook.sources.tables import schema_of

D = dt.date(2026, 6, 30)


def _report_inputs(spark):
    # Made-up loan book for the test: client 100 has two closed contracts in
    # one folder; client 200 one closed contract.
    t0 = dt.datetime(2025, 1, 1, 9, 0)
    k = [(1, "N1", 100, 10, 1, "ru.", 81001, t0, Decimal("1"), None, None, None),
         (2, "N2", 100, 10, 1, "ru.", 81001, t0, Decimal("1"), None, None, None),
         (3, "N3", 200, 11, 1, "ru.", 81001, t0, Decimal("1"), None, None, None)]
    ks = [(i, i, 2, dt.datetime(2026, 1, 1, 10), dt.date(2100, 1, 1), 0) for i in (1, 2, 3)]
    kc = [(i, i, c, Decimal("0")) for i, c in ((1, 100), (2, 100), (3, 200))]
    kal = [(1, 10, 1010200, "F10", 900, dt.date(2020, 1, 1), dt.date(2100, 1, 1), 0),
           (2, 11, 1010200, "F11", 901, dt.date(2020, 1, 1), dt.date(2100, 1, 1), 0)]
    return (spark.createDataFrame(k, schema_of("kontract")), spark.createDataFrame(ks, schema_of("kontstate")),
            spark.createDataFrame(kal, schema_of("knaktlist")), spark.createDataFrame(kc, schema_of("knclient")))


def test_second_chart_and_receipts(spark):
    trace = spark.createDataFrame([(50, 1, 1), (50, 1, 2)], "esm_id bigint, head_ol_id bigint, ol_id bigint")
    accounts = spark.createDataFrame([(101, "20202810001000000001")], "acc_id bigint, acc_code string")
    acc_list = spark.createDataFrame([(1, "53-01/1", 101), (2, "51-01/31", None), (3, "51-01/32", 999)],
                                     "al_id bigint, al_code string, al_from_acc_id bigint")
    links = {r.al_id: r.acc_code for r in lg.account_link_check(acc_list, accounts).collect()}
    assert links == {1: "20202810001000000001", 2: None, 3: None}
    operloan = spark.createDataFrame([(1, 2, 1)], "oln_from_ol_id bigint, oln_acc_kind int, oln_from_al_id bigint")
    recv = pm.trace_receiving_account(trace, operloan, acc_list, accounts).collect()
    assert [(r.ol_id, r.oln_acc_kind, r.al_code, r.main_acc_code) for r in recv] == \
        [(1, 2, "53-01/1", "20202810001000000001")]
    operbook = spark.createDataFrame([(2, 77, 1, 2, Decimal("100"))],
                                     "ob_from_ol_id bigint, ob_id bigint, ob_acc_dt bigint, ob_acc_kt bigint, ob_summa decimal(18,2)")
    legacy = pm.trace_legacy_postings(trace, operbook, acc_list).collect()
    assert [(r.ob_id, r.dt_code, r.kt_code) for r in legacy] == [(77, "53-01/1", "51-01/31")]
    receipts = spark.createDataFrame([(1, 9, 0, Decimal("100"))],
                                     "kkt_from_ol_id bigint, kkt_id bigint, kkt_type int, kkt_summa decimal(18,2)")
    items = spark.createDataFrame([(9, "loan", Decimal("100"))], "kkti_from_kkt_id bigint, kkti_name string, kkti_summa decimal(18,2)")
    rc = pm.trace_receipts(trace, receipts, items).collect()
    assert [(r.ol_id, r.kkt_id, r.kkti_name) for r in rc] == [(1, 9, "loan")]


def test_effective_tax_flag(spark):
    accounts = spark.createDataFrame([(1, "20701000", 1), (2, "20501000", 2), (3, "20202000", 3)],
                                     "acc_id bigint, acc_code string, acc_from_sab_id bigint")
    sys_acc = spark.createDataFrame([(1, "A", 0), (2, "B", None), (3, "C", None)],
                                    "sab_id bigint, sab_full_code string, sab_tax_kind int")
    bal = spark.createDataFrame([("20701", 1), ("20501", 1), ("20202", None)], "ab_code string, ab_tax_kind int")
    got = {r.acc_id: (r.effective_tax_kind, r.misses_wanted) for r in
           lg.tax_kind_effective(accounts, sys_acc, bal, wanted=1).collect()}
    assert got == {1: (0, True), 2: (1, False), 3: (0, True)}
