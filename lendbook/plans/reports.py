"""Portfolio and operations reports built on the same tables.

* ``overdue_aging``: contracts and overdue debt by country database and
  days-past-due bucket on a report date.
* ``house_account_turnover``: daily debit and credit turnover of the house
  accounts (cash desks, banks).  These accounts take part in a large share of
  all postings, so postings are summed per (day, account) before they meet
  the account table: the shuffle carries partial sums, never the hot rows.
* ``gateway_daily_summary``: per gateway and day, messages, processed
  payments, their amount, gateway fees and resent copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.functions.core import SUM_MONEY, as_date, lit_date
from lendbook.plans.loans_payment import REPORT_DATE
from lendbook.plans.payments import payment_routing
from lendbook.sources.tables import read_table

# Days-past-due buckets: (label, lowest day, highest day or None).
DPD_BUCKETS = [("current", 0, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90),
               ("91-180", 91, 180), ("181+", 181, None)]
HOUSE_KIND = 0


def overdue_aging(kontract: DataFrame, debt_lines: DataFrame, d=REPORT_DATE) -> DataFrame:
    """Contracts and overdue debt by country and days-past-due bucket.

    A contract's days past due count from its oldest arrears-view line due
    before d; its overdue debt sums principal, accrued interest, penalty and
    commission of those lines (a line with a NULL component adds nothing).
    Contracts without overdue lines are 'current'.
    """
    dd = lit_date(as_date(d))
    due = F.col("sh_date")
    over = (F.col("mode") == 1) & (due < dd)
    per = debt_lines.where(over).groupBy("k_id").agg(
        F.datediff(dd, F.min(due)).alias("dpd"),
        F.sum(F.col("zad_os") + F.col("sh_calc_perc") + F.col("sh_calc_fine")
              + F.col("zad_kommis")).alias("overdue"))
    frame = kontract.select("k_id", "db_id").join(per, "k_id", "left")
    dpd = F.coalesce(F.col("dpd"), F.lit(0))
    bucket = None
    for label, lo, hi in DPD_BUCKETS:
        test = (dpd >= lo) if hi is None else dpd.between(lo, hi)
        bucket = F.when(test, label) if bucket is None else bucket.when(test, label)
    return frame.groupBy("db_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.coalesce(F.sum("overdue"), F.lit(0)).cast(SUM_MONEY).alias("overdue_total"))


def house_account_turnover(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily debit and credit turnover of house accounts, active postings only."""
    active = postings.where(F.col("kob_ol_is_active") == 1)
    debit = active.groupBy("kob_ol_date", F.col("kob_acc_dt").alias("acc_id")).agg(
        F.sum("kob_summa").alias("debit_sum"), F.count(F.lit(1)).alias("debit_count"))
    credit = active.groupBy("kob_ol_date", F.col("kob_acc_kt").alias("acc_id")).agg(
        F.sum("kob_summa").alias("credit_sum"), F.count(F.lit(1)).alias("credit_count"))
    house = accounts.where(F.col("acc_object_kind") == HOUSE_KIND).select("acc_id", "acc_code")
    both = debit.join(credit, ["kob_ol_date", "acc_id"], "full")
    return both.join(house, "acc_id", "inner").select(
        F.col("kob_ol_date").alias("day"), "acc_id", "acc_code",
        F.coalesce("debit_sum", F.lit(0)).cast(SUM_MONEY).alias("debit_sum"),
        F.coalesce("debit_count", F.lit(0)).alias("debit_count"),
        F.coalesce("credit_sum", F.lit(0)).cast(SUM_MONEY).alias("credit_sum"),
        F.coalesce("credit_count", F.lit(0)).alias("credit_count"))


def gateway_daily_summary(messages: DataFrame, kontract: DataFrame) -> DataFrame:
    """Per gateway (lower-cased, trimmed; NULL or blank as 'unknown') and day:
    messages, processed payments and their amount, the fees of processed
    payments, and messages that repeat an earlier transaction id."""
    project = F.coalesce(F.nullif(F.lower(F.trim("esm_project")), F.lit("")), F.lit("unknown"))
    processed = (F.col("esm_action") == "pay") & (F.col("esm_status") == 1)
    fees = payment_routing(messages, kontract).select("esm_id", "fee")
    first_seen = (messages.where(F.col("esm_trans_id").isNotNull())
                  .groupBy("esm_trans_id").agg(F.min("esm_id").alias("_first")))
    m = (messages.join(fees, "esm_id", "left").join(first_seen, "esm_trans_id", "left")
         .withColumn("_resent", F.col("_first").isNotNull() & (F.col("esm_id") != F.col("_first"))))
    return m.groupBy(project.alias("project"), F.to_date("esm_date").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(processed, 1)).alias("processed"),
        F.coalesce(F.sum(F.when(processed, F.col("esm_amount"))), F.lit(0)).cast(SUM_MONEY)
        .alias("processed_amount"),
        F.coalesce(F.sum(F.when(processed, F.col("fee"))), F.lit(0)).cast(SUM_MONEY).alias("fees"),
        F.count(F.when(F.col("_resent"), 1)).alias("resent"))


def run_overdue_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    return overdue_aging(read_table(spark, base_dir, "kontract"), read_table(spark, base_dir, "debt_lines"))


def run_house_account_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_account_turnover(read_table(spark, base_dir, "kn_operbook"),
                                  read_table(spark, base_dir, "ref_account"))


def run_gateway_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gateway_daily_summary(read_table(spark, base_dir, "extsysmain"),
                                 read_table(spark, base_dir, "kontract"))
