"""Main-ledger jobs: enriched and exportable postings, the daily accounting
export (incremental, partitioned by day), turnovers, late arrivals and the
tax-flag audit of system accounts.

Postings are by far the largest table and one house account (the main cash
desk) is the debit of a large share of them.  Joins to the account
dimension therefore leave the strategy to the optimizer: a broadcast when its
size check allows, otherwise a sort-merge join whose skewed partitions
adaptive execution splits.  Sums are map-side combined before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.functions.core import SUM_MONEY, as_date, date_spine, lit_date
from lendbook.operators.skew import hot_keys, salted_join
from lendbook.session import work_dir
from lendbook.sources.tables import read_table

AMOUNTS = ["kob_summa", "kob_summa_val", "kob_summa_tax_dt", "kob_summa_tax_kt"]
POSTING_COLUMNS = ["kob_id", "kob_ol_date", "kob_acc_dt", "kob_acc_kt", "kob_detail_id"] + AMOUNTS


@dataclass(frozen=True)
class ExportRules:
    """Which postings the accounting export takes.

    A posting is exported when it is not excluded and matches any inclusion.
    The defaults are the lender's rules.
    """
    # Exclusion: debit system account in the first list, credit in the second.
    excluded_dt_sab: tuple = ("Банк.Корсчет", "Банк.РасчетныйСчет")
    excluded_kt_sab: tuple = ("ПС.Погашено",)
    # Either account code starts with one of these.
    any_side_prefixes: tuple = ("20701",)
    # Debit prefixes paired with a credit prefix whose region is not excluded.
    dt_prefixes: tuple = ("45505", "45507", "47427")
    kt_prefix: str = "20501"
    kt_region_not: int = 1010100
    # Directed pairs of five-character balance accounts (debit, credit).
    balance_pairs: tuple = field(default=(
        ("47422", "70601"), ("60322", "20202"), ("70606", "60312"),
        ("61214", "47423"), ("20501", "30232")))


DEFAULT_RULES = ExportRules()
PACKET_KIND = 1


def accounts_enriched(accounts: DataFrame, sys_accounts: DataFrame) -> DataFrame:
    """Accounts with their system account's code and export flag."""
    return accounts.join(
        sys_accounts.select(F.col("sab_id").alias("acc_from_sab_id"), "sab_full_code",
                            "sab_export_1c", "sab_tax_kind"),
        "acc_from_sab_id", "inner").select(
        "acc_id", "acc_code", "acc_from_reg_id", "sab_full_code", "sab_export_1c")


def hot_accounts_of(postings: DataFrame, hot_accounts="detect") -> dict:
    """Hot debit and credit accounts of the postings: found with one
    aggregate ('detect', batch only), given as a dict of lists, or none."""
    if hot_accounts == "detect":
        return {} if postings.isStreaming else hot_keys(postings, ["kob_acc_dt", "kob_acc_kt"])
    return dict(hot_accounts or {})


def postings_enriched(postings: DataFrame, accounts: DataFrame,
                      sys_accounts: DataFrame, hot_accounts="detect",
                      salts: int | None = None) -> DataFrame:
    """Active postings with code, region and system-account fields of both
    sides; postings whose accounts or system accounts are unknown drop out.

    Accounts that take part in a large share of the postings (the main cash
    desk) are salted over ``salts`` join tasks on either side.
    """
    acc = accounts_enriched(accounts, sys_accounts)

    def side(prefix: str, key: str) -> DataFrame:
        return acc.select(F.col("acc_id").alias(key),
                          F.col("acc_code").alias(f"{prefix}_acc_code"),
                          F.col("acc_from_reg_id").alias(f"{prefix}_reg_id"),
                          F.col("sab_full_code").alias(f"{prefix}_sab_code"),
                          F.col("sab_export_1c").alias(f"{prefix}_export"))

    active = postings.where(F.col("kob_ol_is_active") == 1).select(*POSTING_COLUMNS)
    hot = hot_accounts_of(active, hot_accounts)
    joined = salted_join(active, side("dt", "kob_acc_dt"), "kob_acc_dt",
                         hot.get("kob_acc_dt", []), salts)
    joined = salted_join(joined, side("kt", "kob_acc_kt"), "kob_acc_kt",
                         hot.get("kob_acc_kt", []), salts)
    return joined.select(*POSTING_COLUMNS, "dt_acc_code", "dt_reg_id", "dt_sab_code", "dt_export",
                         "kt_acc_code", "kt_reg_id", "kt_sab_code", "kt_export")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def export_predicate(rules: ExportRules = DEFAULT_RULES) -> Column:
    """One predicate from rule data: the exclusion wins, then any inclusion.

    Each inclusion that meets NULL counts as not matching; a posting that
    matches several inclusions is still one row, since this is a filter.
    """
    dt_code, kt_code = F.col("dt_acc_code"), F.col("kt_acc_code")
    excluded = (F.col("dt_sab_code").isin(*rules.excluded_dt_sab)
                & F.col("kt_sab_code").isin(*rules.excluded_kt_sab))
    flag = _true((F.col("dt_export") == 1) | (F.col("kt_export") == 1))
    any_side = F.lit(False)
    for p in rules.any_side_prefixes:
        any_side = any_side | _true(dt_code.startswith(p)) | _true(kt_code.startswith(p))
    dt_pref = F.lit(False)
    for p in rules.dt_prefixes:
        dt_pref = dt_pref | _true(dt_code.startswith(p))
    paired = _true(dt_pref & kt_code.startswith(rules.kt_prefix)
                   & (F.col("kt_reg_id") != rules.kt_region_not))
    pairs = F.lit(False)
    for a, b in rules.balance_pairs:
        pairs = pairs | _true((F.substring(dt_code, 1, 5) == a) & (F.substring(kt_code, 1, 5) == b))
    return F.coalesce(~excluded, F.lit(False)) & (flag | any_side | paired | pairs)


def postings_exportable(enriched: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    return enriched.where(export_predicate(rules))


def posting_summary(exportable: DataFrame, canonical_map: DataFrame | None = None,
                    account_key=None) -> DataFrame:
    """Sums by day, debit, credit and detail (a NULL detail is its own group).

    Account ids are grouped as stored unless ``canonical_map(acc_id,
    common_id)`` maps them, or ``account_key`` (a function from a Column to
    a Column, e.g. a rounding of ids to their common account) rewrites them;
    either runs inside the same projection as the sums.
    """
    df = exportable
    if account_key is not None:
        df = df.withColumns({side: account_key(F.col(side)) for side in ("kob_acc_dt", "kob_acc_kt")})
    if canonical_map is not None:
        for side in ("kob_acc_dt", "kob_acc_kt"):
            m = canonical_map.select(F.col("acc_id").alias(side), F.col("common_id").alias("_c"))
            df = df.join(m, side, "left").withColumn(side, F.coalesce("_c", side)).drop("_c")
    return df.groupBy("kob_ol_date", "kob_acc_dt", "kob_acc_kt", "kob_detail_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).cast(SUM_MONEY).alias(c.replace("kob_", "")) for c in AMOUNTS])


def account_turnover(postings: DataFrame, accounts: DataFrame, day, prefix: str) -> DataFrame:
    """Sum and count of a day's active postings by debit and credit code,
    for postings with either code under ``prefix`` (no export exclusion)."""
    codes = accounts.select("acc_id", "acc_code")
    day_rows = postings.where((F.col("kob_ol_date") == lit_date(as_date(day)))
                              & (F.col("kob_ol_is_active") == 1)).select(
        "kob_id", "kob_acc_dt", "kob_acc_kt", "kob_summa")
    hot = hot_accounts_of(day_rows)
    joined = salted_join(day_rows, codes.select(F.col("acc_id").alias("kob_acc_dt"),
                                                F.col("acc_code").alias("acc_dt")),
                         "kob_acc_dt", hot.get("kob_acc_dt", []))
    joined = salted_join(joined, codes.select(F.col("acc_id").alias("kob_acc_kt"),
                                              F.col("acc_code").alias("acc_kt")),
                         "kob_acc_kt", hot.get("kob_acc_kt", []))
    hit = joined.where(_true(F.col("acc_dt").startswith(prefix))
                       | _true(F.col("acc_kt").startswith(prefix)))
    return hit.groupBy("acc_dt", "acc_kt").agg(
        F.sum("kob_summa").cast(SUM_MONEY).alias("summa"), F.count(F.lit(1)).alias("cnt"))


def late_posting_days(postings: DataFrame) -> DataFrame:
    """Days whose postings reached the ledger after the day ended."""
    ins = F.to_date("kob_insert_ts")
    late = postings.where(ins > F.col("kob_ol_date"))
    return late.groupBy("kob_ol_date").agg(
        F.count(F.lit(1)).alias("late_count"),
        F.sum("kob_summa").cast(SUM_MONEY).alias("late_summa"),
        F.max(F.datediff(ins, F.col("kob_ol_date"))).cast("int").alias("max_delay_days"),
        F.max("kob_insert_ts").alias("last_insert_ts"))


# ------------------------------------------------------ incremental export

PACKET_SCHEMA = (
    "row_kind string, pcb_acc_dt bigint, pcb_acc_kt bigint, pcb_detail_id bigint, "
    "pcb_summa decimal(28,2), pcb_summa_val decimal(28,2), pcb_summa_tax_dt decimal(28,2), "
    "pcb_summa_tax_kt decimal(28,2), pck_invalid int, pck_excel_done int, pck_id bigint, "
    "pck_kind int, pck_un_id bigint, pck_date date")

RESULT_COLUMNS = ["pck_date", "row_kind", "pcb_acc_dt", "pcb_acc_kt", "pcb_detail_id",
                  "pcb_summa", "pcb_summa_val", "pcb_summa_tax_dt", "pcb_summa_tax_kt",
                  "pck_invalid", "pck_excel_done", "pck_id"]


def packet_rebuild_plan(spark: SparkSession, packets: DataFrame, begin, end,
                        full_recreate: bool = False) -> DataFrame:
    """For each day of [begin, end]: 'create' without a packet, 'keep' when
    all its packets are valid (and no full rebuild is asked), else 'rebuild'
    (an invalid or NULL flag)."""
    days = date_spine(spark, begin, end, "pck_date")
    state = packets.groupBy("pck_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_and(F.coalesce(F.col("pck_invalid") == 0, F.lit(False))).alias("_valid"))
    joined = days.join(state, "pck_date", "left")
    action = (F.when(F.col("_n").isNull(), "create")
              .when(F.col("_valid") & F.lit(not full_recreate), "keep")
              .otherwise("rebuild"))
    return joined.select("pck_date", action.alias("action"))


def packet_id(day: Column, kind: int) -> Column:
    """Deterministic packet id from (day, kind), shared by a header and its lines."""
    return (F.date_format(day, "yyyyMMdd").cast("long") * F.lit(1000) + F.lit(kind)).cast("long")


def build_packets(spark: SparkSession, exportable: DataFrame, days: DataFrame, kind: int,
                  un_id: int, canonical_map: DataFrame | None = None) -> DataFrame:
    """Header and line rows of the given days (``days(pck_date)``)."""
    lines = posting_summary(exportable.join(days.withColumnRenamed("pck_date", "kob_ol_date"),
                                            "kob_ol_date", "left_semi"), canonical_map)
    line_rows = lines.select(
        F.lit("L").alias("row_kind"), F.col("kob_acc_dt").alias("pcb_acc_dt"),
        F.col("kob_acc_kt").alias("pcb_acc_kt"), F.col("kob_detail_id").alias("pcb_detail_id"),
        F.col("summa").alias("pcb_summa"), F.col("summa_val").alias("pcb_summa_val"),
        F.col("summa_tax_dt").alias("pcb_summa_tax_dt"),
        F.col("summa_tax_kt").alias("pcb_summa_tax_kt"),
        F.lit(None).cast("int").alias("pck_invalid"), F.lit(None).cast("int").alias("pck_excel_done"),
        packet_id(F.col("kob_ol_date"), kind).alias("pck_id"), F.lit(kind).alias("pck_kind"),
        F.lit(un_id).cast("long").alias("pck_un_id"), F.col("kob_ol_date").alias("pck_date"))
    nulls = [F.lit(None).cast(t).alias(c) for c, t in (
        ("pcb_acc_dt", "bigint"), ("pcb_acc_kt", "bigint"), ("pcb_detail_id", "bigint"),
        ("pcb_summa", SUM_MONEY), ("pcb_summa_val", SUM_MONEY), ("pcb_summa_tax_dt", SUM_MONEY),
        ("pcb_summa_tax_kt", SUM_MONEY))]
    headers = days.select(
        F.lit("H").alias("row_kind"), *nulls, F.lit(0).alias("pck_invalid"),
        F.lit(0).alias("pck_excel_done"), packet_id(F.col("pck_date"), kind).alias("pck_id"),
        F.lit(kind).alias("pck_kind"), F.lit(un_id).cast("long").alias("pck_un_id"), "pck_date")
    return headers.unionByName(line_rows)


def read_packets(spark: SparkSession, path: str) -> DataFrame:
    """The packet table (headers and lines partitioned by ``pck_date`` and ``pck_kind``), or
    an empty frame when it has not been written yet."""
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(PACKET_SCHEMA)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_packets(spark: SparkSession, postings: DataFrame, accounts: DataFrame, sys_accounts: DataFrame,
                  target: str, days: list[dt.date], un_id: int = 0, kind: int = PACKET_KIND,
                  rules: ExportRules = DEFAULT_RULES, canonical_map: DataFrame | None = None) -> None:
    """Build the packets of some days and replace exactly these in ``target``."""
    if not days:
        return
    in_range = postings.where(F.col("kob_ol_date").isin(days))
    exportable = postings_exportable(postings_enriched(in_range, accounts, sys_accounts), rules)
    todo = spark.createDataFrame([(d,) for d in days], "pck_date date")
    rows = build_packets(spark, exportable, todo, kind, un_id, canonical_map)
    # Rebalancing on the day lets adaptive execution split a day with very
    # many lines over several tasks (and files) and merge small days.
    (rows.hint("rebalance", "pck_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pck_date", "pck_kind").parquet(target))


def export_packets(spark: SparkSession, postings: DataFrame, accounts: DataFrame,
                   sys_accounts: DataFrame, target: str, begin, end, un_id: int = 0,
                   full_recreate: bool = False, kind: int = PACKET_KIND,
                   rules: ExportRules = DEFAULT_RULES,
                   canonical_map: DataFrame | None = None) -> DataFrame:
    """Build the daily accounting export of [begin, end] into ``target``.

    Days whose packet is valid are kept; invalid, NULL-flagged or missing
    days are rebuilt whole: header and lines of a day and packet kind live in
    one partition, and a dynamic partition overwrite replaces exactly the
    rebuilt days of this kind.  The overwrite stages its files and swaps whole
    partitions on commit, so a stopped run leaves no half-written day and a
    rerun rebuilds only what is still missing or invalid.  Returns the
    packet rows of the range as stored after the run.
    """
    b, e = as_date(begin), as_date(end)
    existing = read_packets(spark, target).where(
        (F.col("row_kind") == "H") & (F.col("pck_kind") == kind))
    plan = packet_rebuild_plan(spark, existing.select("pck_date", "pck_invalid"), b, e,
                               full_recreate)
    # One row per day of the range: a parameter-sized list, so the days to
    # build are taken to the driver and become a pushed-down IN filter.
    todo_days = [r.pck_date for r in plan.where(F.col("action") != "keep").collect()]
    write_packets(spark, postings, accounts, sys_accounts, target, todo_days, un_id, kind, rules, canonical_map)
    return (read_packets(spark, target)
            .where((F.col("pck_date") >= lit_date(b)) & (F.col("pck_date") <= lit_date(e))
                   & (F.col("pck_kind") == kind))
            .select(*RESULT_COLUMNS))


# ---------------------------------------------------------- tax flags

# Labels of the tax-accounting flag: 0 tax equals book, 1 tax is always zero,
# 2 tax may differ.
TAX_KIND_LABELS = {0: "Всегда БУ = НУ", 1: "Всегда НУ = 0", 2: "НУ может отличаться"}


def tax_kind_labels(sys_accounts: DataFrame) -> DataFrame:
    label = None
    for code, text in TAX_KIND_LABELS.items():
        test = F.col("sab_tax_kind") == code
        label = F.when(test, text) if label is None else label.when(test, text)
    return sys_accounts.select("sab_id", "sab_full_code", "sab_tax_kind",
                               label.alias("tax_kind_name"))


def tax_kind_overrides(accounts: DataFrame, sys_accounts: DataFrame,
                       prefixes=("20701", "20501", "20202")) -> DataFrame:
    """Distinct (balance prefix, system account, tax flag) under the prefixes."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | _true(F.col("acc_code").startswith(p))
    picked = accounts.where(cond).select("acc_code", "acc_from_sab_id")
    return (picked.join(sys_accounts, picked["acc_from_sab_id"] == sys_accounts["sab_id"], "inner")
            .select(F.substring("acc_code", 1, 5).alias("bal"), "sab_full_code", "sab_tax_kind")
            .distinct())


def tax_kind_effective(accounts: DataFrame, sys_accounts: DataFrame,
                       balance_accounts: DataFrame | None = None, wanted: int = 1) -> DataFrame:
    """Effective tax flag of every account: its system account's flag, else
    its balance account's flag, else 0; ``misses_wanted`` marks accounts whose
    effective flag is not ``wanted``."""
    acc = accounts.select("acc_id", "acc_code", "acc_from_sab_id",
                          F.substring("acc_code", 1, 5).alias("bal"))
    sab = sys_accounts.select(F.col("sab_id").alias("acc_from_sab_id"), "sab_full_code",
                              F.col("sab_tax_kind").alias("sys_tax_kind"))
    out = acc.join(sab, "acc_from_sab_id", "left")
    if balance_accounts is not None:
        bal = balance_accounts.select(F.col("ab_code").alias("bal"),
                                      F.col("ab_tax_kind").alias("bal_tax_kind"))
        out = out.join(bal, "bal", "left")
    else:
        out = out.withColumn("bal_tax_kind", F.lit(None).cast("int"))
    eff = F.coalesce("sys_tax_kind", "bal_tax_kind", F.lit(0))
    return out.select("acc_id", "acc_code", "bal", "acc_from_sab_id", "sab_full_code",
                      "sys_tax_kind", "bal_tax_kind", eff.alias("effective_tax_kind"),
                      (eff != wanted).alias("misses_wanted"))


# Exact system-account codes whose tax flag the fix sets.
TAX_FIX_TARGETS = ("Касса.Основная", "Банк.РасчетныйСчет", "Банк.ЦифровойСчет")


def tax_kind_fix(sys_accounts: DataFrame, targets=TAX_FIX_TARGETS, wanted: int = 1) -> DataFrame:
    """New snapshot of the system accounts with the wanted tax flag set on the
    target rows that lack it; ``changed`` marks those rows."""
    hit = F.col("sab_full_code").isin(*targets) & ~F.col("sab_tax_kind").eqNullSafe(F.lit(wanted))
    return sys_accounts.select(
        "sab_id", "sab_full_code", "sab_name", "sab_export_1c",
        F.when(hit, F.lit(wanted)).otherwise(F.col("sab_tax_kind")).cast("int").alias("sab_tax_kind"),
        F.when(hit, 1).otherwise(0).alias("changed"))


def account_link_check(acc_list: DataFrame, accounts: DataFrame, codes=None) -> DataFrame:
    """The main account each second-chart account links to; NULL when it
    links to none or to an unknown account.  ``codes`` limits the check to
    some second-chart codes."""
    al = acc_list if codes is None else acc_list.where(F.col("al_code").isin(*codes))
    main = accounts.select(F.col("acc_id").alias("al_from_acc_id"), "acc_code")
    return al.select("al_id", "al_code", "al_from_acc_id").join(main, "al_from_acc_id", "left") \
        .select("al_id", "al_code", F.when(F.col("acc_code").isNotNull(), F.col("al_from_acc_id"))
                .alias("acc_id"), "acc_code")


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a table as a new snapshot folder; the source is not touched."""
    df.write.mode("errorifexists").parquet(path)


# ------------------------------------------------------- jobs over a folder

EXPORT_BEGIN = dt.date(2026, 1, 1)
EXPORT_END = dt.date(2026, 3, 31)
TURNOVER_DAY = dt.date(2026, 3, 16)
TURNOVER_PREFIX = "20701"


def _t(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def run_postings_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return postings_enriched(*_t(spark, base_dir, "kn_operbook", "ref_account", "sys_accbalance"))


def run_postings_exportable(spark: SparkSession, base_dir: str) -> DataFrame:
    return postings_exportable(run_postings_enriched(spark, base_dir))


def run_posting_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return posting_summary(run_postings_exportable(spark, base_dir))


def run_account_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_turnover(*_t(spark, base_dir, "kn_operbook", "ref_account"),
                            TURNOVER_DAY, TURNOVER_PREFIX)


def run_late_posting_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_posting_days(read_table(spark, base_dir, "kn_operbook"))


def run_export_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """First run of the export of the first quarter of 2026 into a fresh table."""
    target = work_dir(spark, "packets")
    return export_packets(spark, *_t(spark, base_dir, "kn_operbook", "ref_account",
                                     "sys_accbalance"), target, EXPORT_BEGIN, EXPORT_END)


def run_tax_kind_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return tax_kind_labels(read_table(spark, base_dir, "sys_accbalance"))


def run_tax_kind_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return tax_kind_overrides(*_t(spark, base_dir, "ref_account", "sys_accbalance"))


def run_tax_kind_effective(spark: SparkSession, base_dir: str) -> DataFrame:
    return tax_kind_effective(*_t(spark, base_dir, "ref_account", "sys_accbalance"))


def run_tax_kind_fix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the corrected system accounts as a new snapshot and reads it back."""
    path = work_dir(spark, "sys_accbalance_fixed") + "/snapshot"
    write_snapshot(tax_kind_fix(read_table(spark, base_dir, "sys_accbalance")), path)
    return spark.read.parquet(path)
