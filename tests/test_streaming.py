"""Streaming jobs equal their batch jobs, across a stop and restart."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from lendbook.plans import events, ledger, payments, reference_sql
from lendbook.session import work_dir
from lendbook.sources.sinks import latest_by_key, merge_batches, read_batches, write_batch_partition
from lendbook.sources.tables import read_table, schema_of
from lendbook.streaming import continuous as st
from tests.oracle import assert_same_rows


def _halves(df, order):
    k = df.withColumn("_k", order.cast("double"))
    mid = k.select(F.percentile_approx("_k", 0.5, 10000)).first()[0]
    return k.where(F.col("_k") <= mid).drop("_k"), k.where(F.col("_k") > mid).drop("_k")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run_in_two_parts(start, df, order, *args):
    root = tempfile.mkdtemp(prefix="stream-")
    source, sink, ckpt = f"{root}/source", f"{root}/sink", f"{root}/ckpt"
    first, second = _halves(df, order)
    first.coalesce(2).write.parquet(source)
    start(df.sparkSession, source, *args, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    second.coalesce(2).write.mode("append").parquet(source)
    # A restart from the checkpoint picks up only the new files; a replay
    # of the last batch would rewrite its own partition.
    start(df.sparkSession, source, *args, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    return sink


def test_posting_summary_stream_restart(spark, data_dir):
    post = read_table(spark, data_dir, "kn_operbook")
    acc, sab = (read_table(spark, data_dir, n) for n in ("ref_account", "sys_accbalance"))
    sink = _run_in_two_parts(st.start_posting_summary_stream, post,
                             F.unix_micros(F.col("kob_insert_ts").cast("timestamp")), acc, sab)
    _same(st.read_posting_summary(spark, sink), ledger.run_posting_summary(spark, data_dir))


def test_payment_routing_stream_restart(spark, data_dir):
    msgs = read_table(spark, data_dir, "extsysmain")
    k = read_table(spark, data_dir, "kontract")
    sink = _run_in_two_parts(st.start_payment_routing_stream, msgs,
                             F.unix_micros(F.col("esm_date").cast("timestamp")), k)
    _same(st.read_payment_routing(spark, sink), payments.run_payment_routing(spark, data_dir))


def test_bureau_events_stream_restart(spark, data_dir):
    feed = read_table(spark, data_dir, "contdata_log")
    credits = read_table(spark, data_dir, "kontract").select(
        F.col("k_id").alias("bkc_id"), F.col("k_from_c_id").alias("c_id"))
    sink = _run_in_two_parts(st.start_bureau_events_stream, feed, F.col("lsn"), credits, 19)
    expected = events.bureau_events(feed, credits, 19)
    got = st.read_bureau_events(spark, sink)
    _same(got, expected)
    assert got.count() == got.dropDuplicates(events.EVENT_KEYS).count()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_contact_history_restart(spark, folder, request):
    base = request.getfixturevalue(folder)
    sink = _run_in_two_parts(st.start_contact_history_stream, read_table(spark, base, "contdata_log"), F.rand(3))
    assert assert_same_rows(st.read_contact_history(spark, sink), reference_sql("contact_history"), base) > 0


def test_late_change_corrects_its_neighbours(spark):
    # Made-up changes for the test: the second of three arrives last, and one twice.
    at = lambda day: dt.datetime(2026, 1, day)
    image = lambda clt: (1, 7, clt, 0, 1, 0, f"+{clt}")
    rows = [(1, "I", at(1), None, image(10)), (3, "U", at(9), None, image(10)), (3, "U", at(9), None, image(10)),
            (2, "U", at(5), None, image(20)), (4, "D", at(20), image(10), None), (5, "I", at(25), None, image(10)),
            (6, "X", at(26), None, image(30)), (7, "U", at(27), None, None)]
    root = work_dir(spark, "contacts")
    for row in rows[:3], rows[3:]:
        spark.createDataFrame(row, schema_of("contdata_log")).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        st.start_contact_history_stream(spark, f"{root}/feed", f"{root}/table", f"{root}/ckpt",
                                        merge_every=1).awaitTermination()
        found = {r.lsn: (r.valid_from.day, r.valid_to and r.valid_to.day, r.prev_clt_id, r.changed)
                 for r in st.read_contact_history(spark, f"{root}/table").collect()}
        if len(row) == 3:
            assert found == {1: (1, 9, None, True), 3: (9, None, 10, False)}
    assert found == {1: (1, 5, None, True), 2: (5, 9, 10, True), 3: (9, 20, 20, True), 5: (25, None, None, True)}


def test_merging_batches_changes_no_reading(spark):
    path = work_dir(spark, "merged")
    for batch in range(6):
        write_batch_partition(spark.range(batch, batch + 10).withColumn("v", F.lit(batch)), path, batch)
        if batch in (2, 4):
            before = latest_by_key(read_batches(spark, path), ["id"])
            rows = sorted(map(tuple, before.collect()))
            merge_batches(spark, path, ["id"], batch - 1)
            assert sorted(map(tuple, latest_by_key(read_batches(spark, path), ["id"]).collect())) == rows
            assert sorted(map(tuple, before.collect())) == rows  # a reader that had begun
    table = read_batches(spark, path)
    assert sorted(map(tuple, latest_by_key(table, ["id"]).collect())) == [(k, min(k, 5)) for k in range(15)]
    assert table.count() == 13 + 20  # ids 0 to 12 merged, and batches 4 and 5


def test_event_batch_reads_only_its_days(spark, data_dir, capsys):
    feed = read_table(spark, data_dir, "contdata_log")
    credits = read_table(spark, data_dir, "kontract").select(
        F.col("k_id").alias("bkc_id"), F.col("k_from_c_id").alias("c_id"))
    sink = _run_in_two_parts(st.start_bureau_events_stream, feed, F.col("lsn"), credits, 19)
    days = [r[0] for r in st.read_bureau_events(spark, sink).select("bev_event_date").distinct().limit(2).collect()]
    st._events_of_days(spark, sink, days).explain()
    assert re.search(r"PartitionFilters: \[[^\]]*bev_event_date", capsys.readouterr().out)


def test_account_that_becomes_hot_is_spread_from_its_next_batch_on(spark, data_dir, monkeypatch):
    """The second batch's postings all debit one account, which the first hardly uses; sums are merged in between."""
    postings, accounts, sys_accounts = (
        read_table(spark, data_dir, n) for n in ("kn_operbook", "ref_account", "sys_accbalance"))
    busy = accounts.where("acc_object_kind = 1").orderBy("acc_id").first().acc_id
    root, found = work_dir(spark, "hot"), []
    join = ledger.salted_join

    def noted(fact, dim, key, hot, *rest, **named):
        found.append((key, {h.share for h in hot if h.share > 0.9}))
        return join(fact, dim, key, hot, *rest, **named)

    monkeypatch.setattr(ledger, "salted_join", noted)
    whole = None
    for part in (postings.where("kob_id % 2 = 0"),
                 postings.where("kob_id % 2 = 1").withColumn("kob_acc_dt", F.lit(busy))):
        whole = part if whole is None else whole.unionByName(part)
        part.coalesce(1).write.mode("append").parquet(f"{root}/feed")
        found.clear()
        st.start_posting_summary_stream(spark, f"{root}/feed", accounts, sys_accounts, f"{root}/sink", f"{root}/ckpt",
                                        merge_every=1).awaitTermination()
        shares = dict(found)
    assert shares["kob_acc_dt"] == {1.0}
    expected = ledger.posting_summary(ledger.postings_exportable(
        ledger.postings_enriched(whole, accounts, sys_accounts)))
    _same(st.read_posting_summary(spark, f"{root}/sink"), expected)
