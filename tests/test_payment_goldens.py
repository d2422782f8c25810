"""Hand-worked cases of the recommended-payment rules, one contract each."""

import datetime as dt
from decimal import Decimal

import pytest

from lendbook.plans import loans_payment as lp
from lendbook.sources.tables import schema_of

D = dt.date(2026, 6, 30)
RU, KZ, KG, OTHER = 81001, 39801, 41701, 86001


def line(kind, n=None):
    """(days after d or None, zad_os, zad_perc, sh_calc_perc, sh_calc_fine, zad_kommis)."""
    return {
        "A": (-5, 1000, 100, 110, 7, 3),
        "U": (None, 1000, 100, 110, 7, 3),
        "P": (-5, 0, 0, 0, 7, 0),
        "B": (n, 500, 25, 10, 0, 2),
    }[kind]


CASES = [
    # (db_id, lines, terminated, restructured, premium, expected)
    (RU, [(-5, 3872, 0, 0, 2, 0), line("B", 25)], False, None, None, 3874),
    (RU, [(-5, 14817, 0, 0, 9, 0), (-3, 0, 0, 0, 8, 0), line("B", 25)], False, None, None, 14834),
    (RU, [line("A"), line("B", 10)], False, None, None, 1647),
    (RU, [line("A"), line("B", 11)], False, None, None, 1120),
    (RU, [line("P"), line("B", 25)], False, None, None, 534),
    (RU, [line("B", 25)], False, None, None, 525),
    (RU, [line("B", 0)], False, None, None, 525),
    (RU, [line("U"), line("B", 25)], False, None, None, 1120),
    (RU, [line("A"), line("B", 25)], True, None, None, 1632),
    (RU, [], False, None, None, 0),
    (OTHER, [line("A"), line("B", 9)], False, None, None, 1647),
    (OTHER, [line("A"), line("B", 10)], False, None, None, 1120),
    (KZ, [line("A"), line("B", 20)], False, None, None, 1647),
    (KZ, [line("A"), line("B", 21)], False, None, None, 1120),
    (KZ, [line("A"), line("B", 25)], True, None, None, 1120),
    (KZ, [line("B", 19)], False, None, None, 525),
    (KZ, [line("B", 20)], False, None, None, 0),
    (KZ, [line("B", 20)], False, 1, None, 525),
    (KZ, [line("U"), line("B", 25)], False, None, None, 0),
    (KG, [line("A"), line("B", 20)], False, None, None, 1650),
    (KG, [line("B", 19)], False, None, None, 526),
    (KG, [line("B", 20)], False, 1, None, 0),
    (KG, [line("B", 19)], False, None, 40, 566),
]


@pytest.fixture(scope="module")
def results(spark):
    kontract, debt, states, ops = [], [], [], []
    for i, (db, lines, term, restr, premium, _) in enumerate(CASES, start=1):
        stop = 9000 + i if term else None
        code = ".ipf." if premium else "xx.std."
        kontract.append((i, f"N-{i}", 100 + i, 200 + i, 1, code, db,
                         dt.datetime(2024, 1, 1), Decimal("1000.00"), stop, restr,
                         Decimal(premium) if premium else None))
        if term:
            ops.append((stop, None, None, i, dt.date(2026, 6, 1), 9, 0, 0, None))
        states.append((i, i, 1, dt.datetime(2024, 1, 1, 10, 0), dt.date(2100, 1, 1), 0))
        for no, (days, *amounts) in enumerate(lines, start=1):
            due = None if days is None else D + dt.timedelta(days=days)
            for mode in (0, 1):
                if mode == 0 and due is None:
                    continue
                debt.append((i, mode, no, due, *[Decimal(a) for a in amounts]))
    k = spark.createDataFrame(kontract, schema_of("kontract"))
    dl = spark.createDataFrame(debt, schema_of("debt_lines"))
    ks = spark.createDataFrame(states, schema_of("kontstate"))
    ol = spark.createDataFrame(ops, schema_of("operlist"))
    rows = lp.recommended_payment(k, dl, ks, ol, D, dt.date(2026, 7, 15)).collect()
    return {r.k_id: r for r in rows}


@pytest.mark.parametrize("case", range(1, len(CASES) + 1))
def test_recommended_payment_case(results, case):
    expected = CASES[case - 1][-1]
    assert results[case].recom_pay_sum == Decimal(expected), results[case]


def test_policy_windows_are_arguments(spark):
    # One RU contract: an overdue line and a line due in 12 days.
    k = spark.createDataFrame([(1, "N-1", 1, 1, 1, "ru.", RU, dt.datetime(2024, 1, 1), Decimal("1"), None, None, None)],
                              schema_of("kontract"))
    dl = spark.createDataFrame([(1, 1, 1, D - dt.timedelta(days=5), *[Decimal(x) for x in (1000, 100, 110, 7, 3)]),
                                (1, 1, 2, D + dt.timedelta(days=12), *[Decimal(x) for x in (500, 25, 10, 0, 2)])],
                               schema_of("debt_lines"))
    ks = spark.createDataFrame([], schema_of("kontstate"))
    ol = spark.createDataFrame([], schema_of("operlist"))
    default = lp.recommended_payment(k, dl, ks, ol, D, dt.date(2026, 7, 15)).first().recom_pay_sum
    wider = lp.recommended_payment(k, dl, ks, ol, D, dt.date(2026, 7, 15),
                                   policy=lp.PaymentPolicy(arrears_next_window=12)).first().recom_pay_sum
    assert (default, wider) == (Decimal("1120.00"), Decimal("1647.00"))
