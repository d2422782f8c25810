import datetime as dt
from decimal import Decimal

import pytest

from lendbook.plans import payments as pm
from lendbook.sources.tables import schema_of

JOBS = {
    "payload_fields": pm.run_payload_fields,
    "payment_fee": pm.run_payment_fee,
    "payment_account_route": pm.run_payment_account_route,
    "payment_routing": pm.run_payment_routing,
    "duplicate_payment_messages": pm.run_duplicate_payment_messages,
    "recent_payments": pm.run_recent_payments,
    "payment_posting_reconciliation": pm.run_payment_posting_reconciliation,
    "trace_operations": pm.run_trace_operations,
    "operation_descendants": pm.run_operation_descendants,
    "trace_ledger_postings": pm.run_trace_ledger_postings,
}


def _message(esm_id, project, source, k_id=1):
    return (esm_id, f"T{esm_id}", "pay", 1, project, k_id, Decimal("100.00"),
            dt.datetime(2026, 1, 1), source)


def test_routing_goldens(spark):
    # Made-up gateway messages for the test.
    msgs = [
        _message(1, "wirepay", "MNT_PAYMENT_METHOD= CR \r\nMNT_FEE=1.50"),
        _message(2, "wirepay", "<r><MNT_PAYMENT_METHOD>card</MNT_PAYMENT_METHOD><MNT_FEE>1.50</MNT_FEE></r>"),
        _message(3, "kioskpay", "MNT_PAYMENT_METHOD=card\nMNT_FEE=2.00"),
        _message(4, None, "MNT_PAYMENT_METHOD=card\nMNT_FEE="),
        _message(5, "tbank", "MNT_FEE=\nMNT_PAYMENT_METHOD=sbp\nMNT_PAYMENT_METHOD=card"),
        _message(6, "payhub", None),
        _message(7, "payhub", "XMNT_FEE=9\nMNT_FEE=3.25", k_id=2),
    ]
    contracts = [
        (1, "N1", 1, 1, 1, "ru.oivo_pack.base.", 81001, dt.datetime(2024, 1, 1), Decimal("1"), None, None, None),
        (2, "N2", 1, 1, 1, "kz.std.", 39801, dt.datetime(2024, 1, 1), Decimal("1"), None, None, None),
    ]
    m = spark.createDataFrame(msgs, schema_of("extsysmain"))
    k = spark.createDataFrame(contracts, schema_of("kontract"))
    r = {row.esm_id: row for row in pm.payment_routing(m, k).collect()}
    assert (r[1].method, r[1].fee, r[1].acc_kind, r[1].debit_account) == ("cr", Decimal("0.00"), 2, "53-01/1")
    assert (r[2].method, r[2].fee, r[2].acc_kind, r[2].debit_account) == ("card", Decimal("-1.50"), 2, "51-01/26")
    assert (r[3].fee, r[3].acc_kind, r[3].debit_account) == (None, 3, "51-01/24")
    assert r[4].skipped and r[4].debit_account is None and r[4].method == "card"
    assert (r[5].method_raw, r[5].fee_raw, r[5].fee, r[5].debit_account) == ("sbp", "", Decimal("0.00"), "51-01/24")
    assert (r[6].method_raw, r[6].fee_raw) == ("", "")
    assert (r[7].method, r[7].fee_raw, r[7].fee, r[7].debit_account) == ("", "3.25", Decimal("-3.25"), "51-01/31")


def test_trace_head_child_grandchild(spark):
    ops = [
        (1, None, 50, 1, dt.date(2026, 1, 1), 1, 0, 0, None),
        (2, 1, None, 1, dt.date(2026, 1, 1), 2, 0, 0, None),
        (3, 2, None, 1, dt.date(2026, 1, 1), 2, 0, 1, None),
        (4, 3, None, 1, dt.date(2026, 1, 1), 2, 0, 0, None),
        (5, 4, None, 1, dt.date(2026, 1, 1), 2, 0, 0, None),
    ]
    df = spark.createDataFrame(ops, schema_of("operlist"))
    assert sorted(r.ol_id for r in pm.trace_operations(df).collect()) == [1, 2]
    desc = {r.ol_id: r.depth for r in pm.operation_descendants(df).collect()}
    assert desc == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}


def test_descendants_survive_a_cycle(spark):
    ops = [
        (1, 3, 50, 1, dt.date(2026, 1, 1), 1, 0, 0, None),
        (2, 1, None, 1, dt.date(2026, 1, 1), 2, 0, 0, None),
        (3, 2, None, 1, dt.date(2026, 1, 1), 2, 0, 0, None),
    ]
    df = spark.createDataFrame(ops, schema_of("operlist"))
    desc = sorted((r.ol_id, r.depth) for r in pm.operation_descendants(df).collect())
    assert desc == [(1, 0), (2, 1), (3, 2)]


def test_each_audit_check_passes_and_fails(spark):
    at, day = dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)
    k = spark.createDataFrame([(1, "N1", 1, 1, 1, "ru.std.", 81001, at, Decimal("1"), None, None, None)],
                              schema_of("kontract"))
    good = "MNT_PAYMENT_METHOD=card\nMNT_FEE=2.00"
    fee_project, plain = pm.FEE_PROJECTS[0], "wirepay"
    # Made-up gateway messages for the test: 1 and 6 are in order, the others each have faults.
    msgs = [(1, "T1", "pay", 1, plain, 1, Decimal("5"), at, good), (2, "T2", "pay", 1, "nobody", 1, Decimal("5"), at, "x"),
            (3, "T3", "pay", 1, fee_project, 1, Decimal("5"), at, good.replace("2.00", "two")),
            (4, "T4", "pay", 1, plain, 1, Decimal("5"), at, good), (5, "T4", "pay", 1, plain, 1, Decimal("5"), at, good),
            (6, "T6", "pay", 2, plain, 1, Decimal("5"), at, good), (7, "T7", "pay", 0, plain, 1, Decimal("5"), at, good)]
    ops = [(10 * m, None, m, 1, day, 1, 0, 0, None) for m in (1, 3, 4, 7)]
    posts = [(1, 10, day, 1, 101, 102, None, Decimal("5"), None, None, None, at),
             (3, 30, day, 1, 101, 999, None, Decimal("4"), None, None, None, at),
             (7, 70, day, 1, 101, 102, None, Decimal("5"), None, None, None, at)]
    accounts = [(a, f"{a}", "", 1, 1, 0, None) for a in (101, 102)]
    rows = pm.payment_audit(
        *(spark.createDataFrame(r, schema_of(t)) for r, t in ((msgs, "extsysmain"),)), k,
        *(spark.createDataFrame(r, schema_of(t)) for r, t in (
            (ops, "operlist"), (posts, "kn_operbook"), (accounts, "ref_account"),
            ([(1, "A", "A", 1, 0)], "sys_accbalance")))).collect()
    assert len(rows) == 7 * 8
    failed = {m: {r.check for r in rows if r.esm_id == m and not r.passed} for m in range(1, 8)}
    unposted = {"reached_ledger", "amount_posted"}
    assert failed == {
        1: set(), 2: {"method_parsed", "account_routed", "operation_created", *unposted},
        3: {"fee_parsed", "accounts_known", "amount_posted"}, 4: {"single_processing", *unposted},
        5: {"single_processing", "operation_created", *unposted}, 6: set(), 7: {"operation_created", *unposted}}


def test_audit_of_receipts_and_receiving_accounts(spark):
    # Made-up payments for the test: 1 is in order, 2 has two receipts and a lost link, 3 was not processed but
    # has a receipt whose items don't add up, 4 has neither receipt nor receiving account.
    at, day = dt.datetime(2026, 1, 1), dt.date(2026, 1, 1)
    empty = {t: spark.createDataFrame([], schema_of(t)) for t in ("kontract", "kn_operbook", "sys_accbalance")}
    msgs = spark.createDataFrame([(m, f"T{m}", "pay", int(m != 3), "wirepay", 1, Decimal("5"), at, "") for m in range(1, 5)],
                                 schema_of("extsysmain"))
    ops = spark.createDataFrame([(10 * m, None, m, 1, day, 1, 0, 0, None) for m in range(1, 5)], schema_of("operlist"))
    accounts = spark.createDataFrame([(101, "20202", "", 1, 1, 0, None)], schema_of("ref_account"))
    receipts = spark.createDataFrame([(1, 10, 1, 8), (2, 20, 1, 5), (3, 20, 1, 5), (4, 30, 1, 9)],
                                     "kkt_id int, kkt_from_ol_id long, kkt_type int, kkt_summa int")
    items = spark.createDataFrame([(1, "interest", 3), (1, "fee", 5), (4, "interest", 1)],
                                  "kkti_from_kkt_id int, kkti_name string, kkti_summa int")
    received = spark.createDataFrame([(10, 2, 1), (20, 2, 1), (20, 2, 2)],
                                     "oln_from_ol_id long, oln_acc_kind int, oln_from_al_id int")
    chart = spark.createDataFrame([(1, "L1", 101), (2, "L2", None)], "al_id int, al_code string, al_from_acc_id long")
    rows = pm.payment_audit(msgs, empty["kontract"], ops, empty["kn_operbook"], accounts, empty["sys_accbalance"],
                            receipts, items, received, chart).collect()
    added = ("single_receipt", "receipt_adds_up", "receiving_account_linked")
    assert len(rows) == 4 * 11
    assert {m: [c for c in added for r in rows if (r.esm_id, r.check, r.passed) == (m, c, False)] for m in range(1, 5)} == {
        1: [], 2: ["single_receipt", "receiving_account_linked"], 3: ["single_receipt", "receipt_adds_up"], 4: []}


def test_routing_rerun_writes_the_same_table(spark, data_dir):
    import tempfile
    from lendbook.sources.tables import read_table
    path = tempfile.mkdtemp(prefix="routing-") + "/t"
    routed = pm.payment_routing(read_table(spark, data_dir, "extsysmain"), read_table(spark, data_dir, "kontract"))
    pm.write_routing(routed, path)
    first = spark.read.parquet(path).collect()
    pm.write_routing(routed, path + "2")
    pm.write_routing(spark.read.parquet(path + "2"), path)
    again = spark.read.parquet(path).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    assert len({r.esm_id for r in again}) == len(again)


def test_waiver_end_date(spark):
    contracts = [(1, "N1", 1, 1, 1, "ru.std.", 81001, dt.datetime(2024, 1, 1), Decimal("1"), None, None, None)]
    k = spark.createDataFrame(contracts, schema_of("kontract"))
    # Made-up gateway messages for the test: digital-ruble payments before and after the end date.
    msgs = [(1, "T1", "pay", 1, "wirepay", 1, Decimal("1.00"), dt.datetime(2026, 12, 31, 23, 0), "MNT_PAYMENT_METHOD=cr\nMNT_FEE=2.00"),
            (2, "T2", "pay", 1, "wirepay", 1, Decimal("1.00"), dt.datetime(2027, 1, 1, 0, 1), "MNT_PAYMENT_METHOD=cr\nMNT_FEE=2.00")]
    m = spark.createDataFrame(msgs, schema_of("extsysmain"))
    always = {r.esm_id: r.fee for r in pm.payment_fee(m, k).collect()}
    until = {r.esm_id: (r.fee, r.acc_kind) for r in pm.payment_fee(m, k, waiver_until="2027-01-01").collect()}
    assert always == {1: Decimal("0.00"), 2: Decimal("0.00")}
    assert until == {1: (Decimal("0.00"), 2), 2: (Decimal("-2.00"), 2)}
