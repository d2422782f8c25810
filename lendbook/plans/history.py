"""The loan book through time: the state of contracts and folders on each
posting's own day, and the book at every month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendbook.functions.core import SUM_MONEY, lit_date
from lendbook.operators.asof import valid_asof
from lendbook.operators.relational import top1_per_key
from lendbook.plans.loans_book import ACTIVE
from lendbook.session import checkpoint_dir
from lendbook.sources.tables import read_table

FIRST_MONTH, LAST_MONTH = dt.date(2019, 1, 31), dt.date(2026, 12, 31)


def posting_context(postings: DataFrame, kontract: DataFrame, kontstate: DataFrame, knaktlist: DataFrame) -> DataFrame:
    """Every active posting of a known contract with the contract's state and its
    folder's region and officer on the posting's day; NULL where none was in force.

    States and assignments are looked up per contract and day, which are stored
    once.  The postings, the largest table by far, are read for these and for
    one join with the result.
    """
    checkpoint_dir(postings.sparkSession)
    active = postings.where(F.col("kob_ol_is_active") == 1).select(
        "kob_id", "kob_ol_date", F.col("kob_detail_id").alias("k_id"), "kob_summa")
    days = active.select("k_id", "kob_ol_date").distinct().join(
        kontract.select("k_id", F.col("k_from_kf_id").alias("kf_id")), "k_id").checkpoint()
    days = valid_asof(days, kontstate.where("ks_ol_is_delete = 0").withColumnRenamed("ks_from_k_id", "k_id"),
                      "k_id", "kob_ol_date", "ks_date_begin", "ks_date_end", ["ks_date_begin", "ks_id"],
                      {"ks_id": "ks_id", "ks_state": "ks_state"})
    days = valid_asof(days, knaktlist.where("is_delete = 0").withColumnRenamed("kal_from_kf_id", "kf_id"),
                      "kf_id", "kob_ol_date", "kal_date", "kal_date_end", ["kal_date", "kal_id"],
                      {"kal_new_reg_id": "reg_id", "kal_new_kf_officer": "officer"})
    return active.join(days, ["k_id", "kob_ol_date"]).select(
        "kob_id", "kob_ol_date", "k_id", "kob_summa", "ks_id", "ks_state", "reg_id", "officer")


def portfolio_history(kontract: DataFrame, kontstate: DataFrame, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Active contracts and their amounts at every month end by country database,
    and how many became active or stopped since the month end before.

    The version in force decides: latest begin, then larger id.  Months are
    numbers inside the job; a version is taken to the month ends it covers, and
    a contract's months are compared with their neighbours, so its rows meet
    only each other.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    start = month(lit_date(first)) - 1  # the month before is needed to compare with
    begin, end = F.to_date("ks_date_begin"), F.col("ks_date_end")
    ends_month = F.when(end == F.last_day(end), month(end)).otherwise(month(end) - 1)
    covered = (kontstate.where((F.col("ks_ol_is_delete") == 0) & (begin <= end))
               .withColumns({"low": F.greatest(month(begin), start),
                             "high": F.least(ends_month, month(lit_date(last)))})
               .where("low <= high").withColumn("m", F.explode(F.sequence("low", "high"))))
    state = top1_per_key(covered, ["ks_from_k_id", "m"], ["ks_date_begin", "ks_id"], ["ks_state"])
    active = state.where(F.col("ks_state") == ACTIVE).select(F.col("ks_from_k_id").alias("k_id"), "m")
    by_month = Window.partitionBy("k_id").orderBy("m")
    flagged = active.withColumns({
        "came": (F.coalesce(F.lag("m").over(by_month), F.lit(0)) != F.col("m") - 1).cast("int"),
        "goes": (F.coalesce(F.lead("m").over(by_month), F.lit(0)) != F.col("m") + 1).cast("int")})
    none = F.lit(0)
    moves = flagged.select("k_id", F.inline(F.array(
        F.struct("m", F.lit(1).alias("here"), "came", none.alias("gone")),
        F.struct((F.col("m") + 1).alias("m"), none.alias("here"), none.alias("came"), F.col("goes").alias("gone")))))
    books = kontract.select("k_id", "db_id", "k_amount")
    sums = (moves.where("here + gone > 0").join(books, "k_id").groupBy("m", "db_id").agg(
        F.sum("here").alias("active_contracts"),
        F.sum(F.when(F.col("here") == 1, F.col("k_amount"))).alias("active_amount"),
        F.sum("came").alias("became_active"), F.sum("gone").alias("stopped")))
    months = F.explode(F.sequence(lit_date(first), lit_date(last), F.expr("interval 1 month")))
    grid = (kontract.select("db_id").distinct().withColumn("day", months)
            .select("db_id", F.last_day("day").alias("month_end"), month("day").alias("m")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return grid.join(sums, ["m", "db_id"], "left").select(
        "month_end", "db_id", zero("active_contracts").alias("active_contracts"),
        zero("active_amount").cast(SUM_MONEY).alias("active_amount"),
        zero("became_active").alias("became_active"), zero("stopped").alias("stopped"))


# ------------------------------------------------------- jobs over a folder


def run_posting_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return posting_context(*[read_table(spark, base_dir, t)
                             for t in ("kn_operbook", "kontract", "kontstate", "knaktlist")])


def run_portfolio_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return portfolio_history(*[read_table(spark, base_dir, t) for t in ("kontract", "kontstate")])
