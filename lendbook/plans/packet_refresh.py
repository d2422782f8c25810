"""The daily accounting export when postings keep arriving.

Next to the packets lies a small table of what each run has seen: for every day
of its range the time up to which postings had reached the ledger.  The next
run looks only at postings that arrived since, marks the packets of their days
as outdated and builds these anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendbook.functions.core import SUM_MONEY, as_date, date_spine, lit_date
from lendbook.plans.ledger import (DEFAULT_RULES, EXPORT_BEGIN, EXPORT_END, PACKET_KIND, ExportRules,
                                   packet_rebuild_plan, postings_enriched, postings_exportable, read_packets,
                                   write_packets)
from lendbook.session import work_dir
from lendbook.sources.sinks import read_or_empty
from lendbook.sources.tables import read_table

# One row per day and event: 'late' when a packet became outdated, 'seen' when a
# run was complete.  seen_before is the end of the arrival times that the run took.
_LOG = "pck_date date, pck_kind int, event string, seen_before timestamp_ntz, late_postings bigint"
CUT = dt.datetime(2026, 4, 1)


def _log(spark: SparkSession, target: str, kind: int) -> DataFrame:
    log = read_or_empty(spark, f"{target}/_arrivals", StructType.fromDDL(_LOG))
    return log.where(F.col("pck_kind") == kind)


def _note(spark: SparkSession, target: str, rows: list[tuple]) -> None:
    if rows:
        spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{target}/_arrivals")


def outdated_days(spark: SparkSession, target: str, kind: int = PACKET_KIND) -> DataFrame:
    """Days whose packets are marked as outdated and not rebuilt yet: ``pck_date``."""
    last = _log(spark, target, kind).groupBy("pck_date").agg(
        F.max(F.when(F.col("event") == "late", F.col("seen_before"))).alias("late"),
        F.max(F.when(F.col("event") == "seen", F.col("seen_before"))).alias("seen"))
    return last.where("late > seen").select("pck_date")


def late_postings(spark: SparkSession, postings: DataFrame, accounts: DataFrame, sys_accounts: DataFrame,
                  target: str, begin, end, kind: int = PACKET_KIND, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Exportable postings per day of [begin, end] that arrived after the last complete
    run over that day: ``pck_date, late_postings``.  Days no run has covered are left out."""
    seen = (_log(spark, target, kind).where((F.col("event") == "seen") & F.col("pck_date").between(
        lit_date(as_date(begin)), lit_date(as_date(end)))).groupBy("pck_date").agg(F.max("seen_before").alias("seen")))
    earliest = seen.agg(F.min("seen")).first()[0]
    new = postings.where((F.col("kob_insert_ts") >= F.lit(earliest)) & F.col("kob_ol_date").between(
        lit_date(as_date(begin)), lit_date(as_date(end))))
    new = new.join(seen, F.col("kob_ol_date") == F.col("pck_date")).where("kob_insert_ts >= seen")
    exportable = postings_exportable(postings_enriched(new.select(*postings.columns), accounts, sys_accounts), rules)
    return exportable.groupBy(F.col("kob_ol_date").alias("pck_date")).agg(F.count(F.lit(1)).alias("late_postings"))


def refresh_packets(spark: SparkSession, postings: DataFrame, accounts: DataFrame, sys_accounts: DataFrame,
                    target: str, begin, end, seen_before: dt.datetime | None = None, un_id: int = 0,
                    kind: int = PACKET_KIND, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Bring the packets of [begin, end] up to date; returns ``pck_date, action, late_postings``.

    The run takes postings that reached the ledger before ``seen_before``, by
    default all.  Days with exportable postings that no earlier run has seen,
    and days whose packet is missing or flagged invalid, are built whole; the
    files of all others stay as they are.  A run that stops leaves marks and
    whole days, and the next one takes up what is missing, as a day only counts
    as seen when its run is complete.
    """
    if seen_before is None:
        last = postings.agg(F.max("kob_insert_ts")).first()[0]
        seen_before = (last or dt.datetime.min) + dt.timedelta(microseconds=1)
    visible = postings.where(F.col("kob_insert_ts") < F.lit(seen_before))
    # At most one row per day of the range reaches the driver here and below.
    late = {r.pck_date: r.late_postings for r in late_postings(
        spark, visible, accounts, sys_accounts, target, begin, end, kind, rules).collect()}
    _note(spark, target, [(day, kind, "late", seen_before, n) for day, n in late.items()])
    headers = read_packets(spark, target).where((F.col("row_kind") == "H") & (F.col("pck_kind") == kind))
    plan = packet_rebuild_plan(spark, headers.select("pck_date", "pck_invalid"), begin, end).collect()
    actions = {r.pck_date: "rebuild" if r.action == "keep" and r.pck_date in late else r.action for r in plan}
    write_packets(spark, visible, accounts, sys_accounts, target,
                  [day for day, action in actions.items() if action != "keep"], un_id, kind, rules)
    _note(spark, target, [(day, kind, "seen", seen_before, late.get(day, 0)) for day in actions])
    return spark.createDataFrame([(day, action, late.get(day, 0)) for day, action in actions.items()],
                                 "pck_date date, action string, late_postings bigint")


def packet_totals(spark: SparkSession, target: str, begin, end, kind: int = PACKET_KIND) -> DataFrame:
    """Number of lines and their sum for every day of [begin, end], 0 where there are none."""
    lines = (read_packets(spark, target).where((F.col("row_kind") == "L") & (F.col("pck_kind") == kind))
             .groupBy("pck_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("pcb_summa").alias("summa")))
    return date_spine(spark, begin, end, "pck_date").join(lines, "pck_date", "left").select(
        "pck_date", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("summa", F.lit(0)).cast(SUM_MONEY).alias("summa"))


def run_packet_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the first quarter of 2026 as of its end, then refresh it with all
    postings that arrived since: what happened to each day, and its totals."""
    ledger = [read_table(spark, base_dir, t) for t in ("kn_operbook", "ref_account", "sys_accbalance")]
    target = work_dir(spark, "packets")
    refresh_packets(spark, *ledger, target, EXPORT_BEGIN, EXPORT_END, seen_before=CUT)
    days = refresh_packets(spark, *ledger, target, EXPORT_BEGIN, EXPORT_END)
    return days.join(packet_totals(spark, target, EXPORT_BEGIN, EXPORT_END), "pck_date")
