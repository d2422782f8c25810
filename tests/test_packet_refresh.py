import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendbook.plans import ledger, packet_refresh as pr, reference_sql
from lendbook.session import work_dir
from lendbook.sources.tables import read_table
from tests.oracle import assert_same_rows

BEGIN, END = "2026-03-01", "2026-03-31"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [read_table(spark, data_dir, t) for t in ("kn_operbook", "ref_account", "sys_accbalance")]


def _packets(spark, target):
    return sorted(map(tuple, ledger.read_packets(spark, target).collect()), key=repr)


def _files(spark, target):
    """Files of every day."""
    found = {}
    for path in ledger.read_packets(spark, target).inputFiles():
        found.setdefault(path.split("pck_date=")[1][:10], set()).add(path)
    return found


def _refresh(spark, tables, target, **options):
    return {str(r.pck_date): (r.action, r.late_postings) for r in pr.refresh_packets(
        spark, *tables, target, BEGIN, END, **options).collect()}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_equals_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(pr.run_packet_refresh(spark, base), reference_sql("packet_refresh"), base) == 90


def test_only_days_with_late_postings_are_rebuilt(spark, tables):
    target, whole = work_dir(spark, "refresh"), work_dir(spark, "whole")
    first = _refresh(spark, tables, target, seen_before=dt.datetime(2026, 3, 20))
    assert set(first.values()) == {("create", 0)}
    before = _files(spark, target)
    second = _refresh(spark, tables, target)
    after = _files(spark, target)
    rebuilt = {day for day, (action, _) in second.items() if action == "rebuild"}
    assert 0 < len(rebuilt) < 31 and {d for d in after if after[d] != before[d]} == rebuilt
    assert all((late > 0) == (day in rebuilt) for day, (_, late) in second.items())
    # The result is that of one export over everything, and a further run has nothing to do.
    ledger.export_packets(spark, *tables, whole, BEGIN, END)
    assert _packets(spark, target) == _packets(spark, whole)
    assert set(_refresh(spark, tables, target).values()) == {("keep", 0)}
    assert _files(spark, target) == after


def test_stopped_run_is_taken_up(spark, tables, monkeypatch):
    target = work_dir(spark, "stopped")
    _refresh(spark, tables, target, seen_before=dt.datetime(2026, 3, 20))
    write = pr.write_packets

    def stops_half_way(spark, postings, accounts, sys_accounts, target, days, *rest):
        write(spark, postings, accounts, sys_accounts, target, days[:2], *rest)
        raise RuntimeError("stopped")

    monkeypatch.setattr(pr, "write_packets", stops_half_way)
    with pytest.raises(RuntimeError):
        _refresh(spark, tables, target)
    outdated = {str(r.pck_date) for r in pr.outdated_days(spark, target).collect()}
    monkeypatch.undo()
    again = _refresh(spark, tables, target)
    assert {day for day, (action, _) in again.items() if action == "rebuild"} == outdated != set()
    assert pr.outdated_days(spark, target).isEmpty()
    whole = work_dir(spark, "whole")
    ledger.export_packets(spark, *tables, whole, BEGIN, END)
    assert _packets(spark, target) == _packets(spark, whole)


def test_late_postings_that_are_not_exported_change_nothing(spark, tables):
    postings, accounts, sys_accounts = tables
    target, cut = work_dir(spark, "inactive"), F.lit(dt.datetime(2026, 3, 20))
    inactive = postings.withColumn("kob_ol_is_active", F.when(F.col("kob_insert_ts") < cut, F.col("kob_ol_is_active")))
    _refresh(spark, [inactive, accounts, sys_accounts], target, seen_before=dt.datetime(2026, 3, 20))
    assert {a for a, _ in _refresh(spark, [inactive, accounts, sys_accounts], target).values()} == {"keep"}
