"""Recommended payment of every contract on a report date.

The amount a borrower is asked to pay depends on the country database of the
contract (KZ, KG, RU, other), on whether it is overdue, terminated or
restructured, and on its debt lines.  The whole portfolio is computed in one
pass: the debt lines are aggregated once per contract with conditional sums
(partial aggregation before the shuffle, so a contract with very many lines
costs one row per map task), and the per-contract result is joined to the
contracts.  Every branch amount is a column of that one aggregate.

Debt lines carry a ``mode``: 1 is the arrears view (every line), 0 the plain
schedule (dated lines only).  A line whose expression meets a NULL component
adds nothing to a sum; a sum over no line is 0.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.functions.core import MONEY, SUM_MONEY, as_date, lit_date, round_unit
from lendbook.sources.tables import read_table

# Country databases.
KZ, KG, RU = 39801, 41701, 81001

# Report date the exported debt lines were computed for, and the "today" of
# the insurance rule.
REPORT_DATE = dt.date(2026, 6, 30)
TODAY = dt.date(2026, 7, 15)

# Branch policy: look-ahead windows (days) and the Kyrgyz surcharge rate.
HORIZON_SHORT = 9
HORIZON_LONG = 20
ARREARS_NEXT_WINDOW = 10
NEXT_FAR_DAYS = 20
SURCHARGE_RATE = Decimal("0.02")


@dataclass(frozen=True)
class PaymentPolicy:
    """Windows and rates of the recommended-payment branches.

    ``horizon_short``: days ahead summed by the 'other' overdue branch;
    ``horizon_long``: days ahead of the KZ/KG overdue branch;
    ``arrears_next_window``: how near the next line must be for the RU
    arrears branch to add it; ``next_far_days``: from how far off the KZ/KG
    next instalment is not asked for; ``surcharge_rate``: KG surcharge.
    """
    horizon_short: int = HORIZON_SHORT
    horizon_long: int = HORIZON_LONG
    arrears_next_window: int = ARREARS_NEXT_WINDOW
    next_far_days: int = NEXT_FAR_DAYS
    surcharge_rate: Decimal = SURCHARGE_RATE


DEFAULT_POLICY = PaymentPolicy()

# Product-code tags of the insurance rule.
INSURANCE_TAG = ".ipf."
INSURANCE_OPT_OUT_TAG = ".ignore_insurance."


def _surcharge(zad_perc: Column, policy: PaymentPolicy = DEFAULT_POLICY) -> Column:
    """Kyrgyz surcharge (2% by default) of one line, rounded to a whole unit."""
    return round_unit(zad_perc * F.lit(policy.surcharge_rate))


def debt_summary(debt_lines: DataFrame, d, policy: PaymentPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per contract with every conditional aggregate the branches use."""
    d = lit_date(as_date(d))
    sh = F.col("sh_date")
    m1 = F.col("mode") == 1
    m0 = F.col("mode") == 0
    undated = sh.isNull()

    def within(days: int) -> Column:
        return undated | (sh <= F.date_add(d, days))

    due = (F.col("zad_os")
           + F.when(undated | (sh <= d), F.col("sh_calc_perc")).otherwise(F.col("zad_perc"))
           + F.col("sh_calc_fine") + F.col("zad_kommis"))
    past = undated | (sh < d)
    # "Earliest line by (sh_date, line_no)" as one long, so the pick is a
    # min_by over fixed-width values and the aggregate stays hash-based.
    line_key = (F.datediff(sh, F.lit("1970-01-01").cast("date")).cast("long") * F.lit(1 << 32)
                + (F.col("line_no").cast("long") + F.lit(1 << 31)))
    return debt_lines.groupBy("k_id").agg(
        F.count(F.when(m1, 1)).alias("m1_lines"),
        F.count(F.when(m1 & undated, 1)).alias("m1_undated"),
        F.min(F.when(m1, sh)).alias("m1_first_date"),
        F.sum(F.when(m1 & within(policy.horizon_short), due)).alias("h_short"),
        F.sum(F.when(m1 & within(policy.horizon_long), due)).alias("h_long"),
        F.sum(F.when(m1 & within(policy.horizon_long), due + _surcharge(F.col("zad_perc"), policy)))
        .alias("h_long_kg"),
        F.sum(F.when(m1, F.col("zad_os") + F.col("sh_calc_perc") + F.col("sh_calc_fine")
                     + F.col("zad_kommis"))).alias("whole_debt"),
        F.sum(F.when(m1 & past, F.col("zad_os") + F.col("sh_calc_perc")
                     + F.col("zad_kommis"))).alias("body"),
        F.sum(F.when(m1 & past, F.col("sh_calc_fine"))).alias("fine"),
        F.min_by(F.col("zad_os") + F.col("zad_perc") + F.col("sh_calc_fine")
                 + F.col("zad_kommis"), F.when(m1 & (sh >= d), line_key)).alias("arrears_next_v"),
        F.min(F.when(m1 & (sh >= d), sh)).alias("arrears_next_date"),
        F.min_by(F.col("zad_os"), F.when(m0 & (sh >= d), line_key)).alias("schedule_next_os"),
        F.min_by(F.col("zad_perc"), F.when(m0 & (sh >= d), line_key)).alias("schedule_next_perc"),
        F.min(F.when(m0 & (sh >= d), sh)).alias("schedule_next_date"),
    )


def terminated_contracts(kontract: DataFrame, operlist: DataFrame, d) -> DataFrame:
    """``k_id`` of contracts stopped by an undeleted operation dated on or before d."""
    stops = operlist.where((F.col("is_delete") == 0) & (F.col("ol_date") <= lit_date(as_date(d))))
    stopped = kontract.where(F.col("k_stopped_perc_ol_id").isNotNull()).select(
        "k_id", "k_stopped_perc_ol_id")
    return stopped.join(stops.select(F.col("ol_id").alias("k_stopped_perc_ol_id")),
                        "k_stopped_perc_ol_id", "left_semi").select("k_id")


def active_contracts_at_midnight(kontstate: DataFrame, day) -> DataFrame:
    """``k_id`` of contracts with an undeleted active state begun by ``day`` 00:00."""
    day = as_date(day)
    midnight = lit_date(day).cast("timestamp_ntz")
    return (kontstate.where((F.col("ks_ol_is_delete") == 0) & (F.col("ks_state") == 1)
                           & (F.col("ks_date_begin") <= midnight)
                           & (lit_date(day) <= F.col("ks_date_end")))
            .select(F.col("ks_from_k_id").alias("k_id")).distinct())


def _contract_frame(kontract: DataFrame, debt_lines: DataFrame, d,
                    policy: PaymentPolicy = DEFAULT_POLICY) -> DataFrame:
    return kontract.join(debt_summary(debt_lines, d, policy), "k_id", "left")


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY))


def _horizon(d) -> tuple[Column, Column]:
    amount_short = _zero(F.col("h_short")).cast(MONEY)
    amount_long = _zero(F.when(F.col("db_id") == KG, F.col("h_long_kg"))
                        .otherwise(F.col("h_long"))).cast(MONEY)
    return amount_short, amount_long


def _next_instalment(d, policy: PaymentPolicy = DEFAULT_POLICY) -> tuple[Column, Column, Column]:
    d = lit_date(as_date(d))
    next_date = F.col("schedule_next_date")
    perc = F.col("schedule_next_perc")
    kg_extra = F.when(F.col("db_id") == KG, _surcharge(perc, policy)).otherwise(F.lit(0))
    next_amount = (F.col("schedule_next_os") + perc + kg_extra).cast(MONEY)
    restructured_kz = (F.col("db_id") == KZ) & F.coalesce(F.col("k_is_restruct") == 1, F.lit(False))
    far = F.col("db_id").isin(KZ, KG) & (next_date >= F.date_add(d, policy.next_far_days)) & ~restructured_kz
    amount = _zero(F.when(far, F.lit(0).cast(MONEY)).otherwise(next_amount)).cast(MONEY)
    return next_date, next_amount, amount


def _arrears(d, policy: PaymentPolicy = DEFAULT_POLICY) -> tuple[Column, ...]:
    d = lit_date(as_date(d))
    body = _zero(F.col("body")).cast(MONEY)
    fine = _zero(F.col("fine")).cast(MONEY)
    next_date = F.col("arrears_next_date")
    next_sum = _zero(F.col("arrears_next_v")).cast(MONEY)
    near = next_date.isNotNull() & (F.datediff(next_date, d) <= policy.arrears_next_window)
    amount = F.when(body > 0, body + fine + F.when(near, next_sum).otherwise(F.lit(0)))\
        .otherwise(fine + next_sum).cast(MONEY)
    return body, fine, next_date, next_sum, amount


def _insurance(active_flag: Column, enabled: bool) -> Column:
    code = F.lower(F.col("k_pr_code"))
    eligible = ((F.col("db_id") == KG) & code.contains(INSURANCE_TAG)
                & ~code.contains(INSURANCE_OPT_OUT_TAG) & active_flag
                & (F.col("k_insurance_due") > 0))
    if not enabled:
        eligible = F.lit(False)
    return F.when(F.coalesce(eligible, F.lit(False)), F.col("k_insurance_due"))\
        .otherwise(F.lit(0)).cast(MONEY)


# ----------------------------------------------------------------- jobs


def pay_horizon(kontract: DataFrame, debt_lines: DataFrame, d=REPORT_DATE,
                policy: PaymentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Everything owed within 9 and 20 days of d (KG adds its surcharge to the
    20-day figure)."""
    short, long_ = _horizon(d)
    return _contract_frame(kontract, debt_lines, d, policy).select(
        "k_id", short.alias("amount_9"), long_.alias("amount_20"))


def pay_next_instalment(kontract: DataFrame, debt_lines: DataFrame, d=REPORT_DATE,
                        policy: PaymentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Next scheduled instalment and what the next-instalment branch asks for."""
    next_date, next_amount, amount = _next_instalment(d, policy)
    return _contract_frame(kontract, debt_lines, d, policy).select(
        "k_id", next_date.alias("next_date"), next_amount.alias("next_amount"),
        amount.alias("amount"))


def pay_terminated(kontract: DataFrame, debt_lines: DataFrame, operlist: DataFrame,
                   d=REPORT_DATE) -> DataFrame:
    """Whole outstanding debt of contracts terminated on or before d."""
    stopped = kontract.join(terminated_contracts(kontract, operlist, d), "k_id", "left_semi")
    return _contract_frame(stopped, debt_lines, d).select(
        "k_id", _zero(F.col("whole_debt")).cast(MONEY).alias("amount"))


def pay_arrears(kontract: DataFrame, debt_lines: DataFrame, d=REPORT_DATE,
                policy: PaymentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Russian arrears rule: overdue body and penalty, plus a near instalment."""
    body, fine, next_date, next_sum, amount = _arrears(d, policy)
    return _contract_frame(kontract, debt_lines, d, policy).select(
        "k_id", body.alias("body"), fine.alias("fine"), next_date.alias("next_date"),
        next_sum.alias("next_sum"), amount.alias("amount"))


def pay_insurance_addon(kontract: DataFrame, kontstate: DataFrame, today=TODAY,
                        enabled: bool = True) -> DataFrame:
    """Kyrgyz insurance premium added when the product carries insurance and
    the contract is active today."""
    active = active_contracts_at_midnight(kontstate, today).withColumn("_active", F.lit(True))
    frame = kontract.join(active, "k_id", "left")
    return frame.select("k_id", _insurance(F.coalesce(F.col("_active"), F.lit(False)),
                                           enabled).alias("insurance_amount"))


def recommended_payment(kontract: DataFrame, debt_lines: DataFrame, kontstate: DataFrame,
                        operlist: DataFrame, d=REPORT_DATE, today=TODAY,
                        insurance: bool = True,
                        policy: PaymentPolicy = DEFAULT_POLICY) -> DataFrame:
    """Recommended payment for every contract: branch and amount.

    The first matching branch wins: KZ/KG overdue ``horizon20``; KZ/KG
    otherwise ``next_kzkg``; terminated ``terminated``; RU overdue
    ``arrears``; other overdue ``horizon9``; otherwise ``next``.  The Kyrgyz
    insurance premium is added last.
    """
    dd = lit_date(as_date(d))
    term = terminated_contracts(kontract, operlist, d).withColumn("_terminated", F.lit(True))
    active = active_contracts_at_midnight(kontstate, today).withColumn("_active", F.lit(True))
    frame = (_contract_frame(kontract, debt_lines, d, policy)
             .join(active, "k_id", "left")
             .join(term, "k_id", "left"))
    short, long_ = _horizon(d)
    _, _, next_amount = _next_instalment(d, policy)
    *_, arrears_amount = _arrears(d, policy)
    whole = _zero(F.col("whole_debt"))

    kzkg = F.col("db_id").isin(KZ, KG)
    first = F.col("m1_first_date")
    overdue_kzkg = first.isNull() | (first < dd)
    overdue = ((F.coalesce(F.col("m1_lines"), F.lit(0)) == 0)
               | (F.coalesce(F.col("m1_undated"), F.lit(0)) > 0)
               | F.coalesce(first < dd, F.lit(False)))
    terminated = F.coalesce(F.col("_terminated"), F.lit(False))
    branch = (F.when(kzkg & overdue_kzkg, "horizon20")
              .when(kzkg, "next_kzkg")
              .when(terminated, "terminated")
              .when((F.col("db_id") == RU) & overdue, "arrears")
              .when(overdue, "horizon9")
              .otherwise("next"))
    base = (F.when(kzkg & overdue_kzkg, long_)
            .when(kzkg, next_amount)
            .when(terminated, whole)
            .when((F.col("db_id") == RU) & overdue, arrears_amount)
            .when(overdue, short)
            .otherwise(next_amount))
    addon = _insurance(F.coalesce(F.col("_active"), F.lit(False)), insurance)
    return frame.select(
        "k_id", "db_id", branch.alias("branch"),
        (_zero(base) + addon).cast(MONEY).alias("recom_pay_sum"))


def recommended_payment_by_branch(payments: DataFrame) -> DataFrame:
    """Portfolio totals of the recommended payment by country and branch."""
    return payments.groupBy("db_id", "branch").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("recom_pay_sum").cast(SUM_MONEY).alias("total"),
        F.count(F.when(F.col("recom_pay_sum") == 0, 1)).alias("zero_count"))


def debt_breakdown(debt_lines: DataFrame, today=TODAY, ordered: bool = False) -> DataFrame:
    """Arrears-view debt lines with the days left until each due date.

    ``ordered=True`` lists them by contract with undated lines first, then
    by due date and line (a range-partitioned sort, for printing a listing).
    """
    out = debt_lines.where(F.col("mode") == 1).select(
        "k_id", "line_no", "sh_date",
        F.datediff(F.col("sh_date"), lit_date(as_date(today))).alias("days_left"),
        "zad_os", "zad_perc", "sh_calc_perc", "sh_calc_fine", "zad_kommis")
    if ordered:
        out = out.orderBy("k_id", F.col("sh_date").asc_nulls_first(), "line_no")
    return out


# ------------------------------------------------------- SQL table function

# Spark SQL body of the table function; d and today are its arguments.  The
# aggregate reads d through a projected column, since aggregates may not refer
# to function arguments directly.
RECOMMENDED_PAYMENT_FUNCTION_BODY = """
WITH l AS (SELECT debt_lines.*, d AS rd,
    CAST(datediff(sh_date, DATE'1970-01-01') AS BIGINT) * 4294967296 + (CAST(line_no AS BIGINT) + 2147483648)
      AS line_key FROM debt_lines),
s AS (
  SELECT k_id,
    count(CASE WHEN mode = 1 THEN 1 END) AS m1_lines,
    count(CASE WHEN mode = 1 AND sh_date IS NULL THEN 1 END) AS m1_undated,
    min(CASE WHEN mode = 1 THEN sh_date END) AS m1_first_date,
    sum(CASE WHEN mode = 1 AND (sh_date IS NULL OR sh_date <= date_add(rd, 9)) THEN
        zad_os + CASE WHEN sh_date IS NULL OR sh_date <= rd THEN sh_calc_perc ELSE zad_perc END
        + sh_calc_fine + zad_kommis END) AS h_short,
    sum(CASE WHEN mode = 1 AND (sh_date IS NULL OR sh_date <= date_add(rd, 20)) THEN
        zad_os + CASE WHEN sh_date IS NULL OR sh_date <= rd THEN sh_calc_perc ELSE zad_perc END
        + sh_calc_fine + zad_kommis END) AS h_long,
    sum(CASE WHEN mode = 1 AND (sh_date IS NULL OR sh_date <= date_add(rd, 20)) THEN
        zad_os + CASE WHEN sh_date IS NULL OR sh_date <= rd THEN sh_calc_perc ELSE zad_perc END
        + sh_calc_fine + zad_kommis + round(zad_perc * 0.02, 0) END) AS h_long_kg,
    sum(CASE WHEN mode = 1 THEN zad_os + sh_calc_perc + sh_calc_fine + zad_kommis END) AS whole_debt,
    sum(CASE WHEN mode = 1 AND (sh_date IS NULL OR sh_date < rd)
        THEN zad_os + sh_calc_perc + zad_kommis END) AS body,
    sum(CASE WHEN mode = 1 AND (sh_date IS NULL OR sh_date < rd) THEN sh_calc_fine END) AS fine,
    min(CASE WHEN mode = 1 AND sh_date >= rd THEN sh_date END) AS an_date,
    min_by(zad_os + zad_perc + sh_calc_fine + zad_kommis,
           CASE WHEN mode = 1 AND sh_date >= rd THEN line_key END) AS an_v,
    min(CASE WHEN mode = 0 AND sh_date >= rd THEN sh_date END) AS sn_date,
    min_by(zad_os, CASE WHEN mode = 0 AND sh_date >= rd THEN line_key END) AS sn_os,
    min_by(zad_perc, CASE WHEN mode = 0 AND sh_date >= rd THEN line_key END) AS sn_perc
  FROM l GROUP BY k_id),
t AS (
  SELECT k.k_id FROM kontract k
  LEFT SEMI JOIN (SELECT ol_id FROM operlist WHERE is_delete = 0 AND ol_date <= d) o
    ON o.ol_id = k.k_stopped_perc_ol_id),
a AS (
  SELECT DISTINCT ks_from_k_id AS k_id FROM kontstate
  WHERE ks_ol_is_delete = 0 AND ks_state = 1
    AND ks_date_begin <= CAST(today AS TIMESTAMP_NTZ) AND today <= ks_date_end),
f AS (
  SELECT k.k_id, k.db_id, k.k_is_restruct, k.k_pr_code, k.k_insurance_due,
    s.m1_lines, s.m1_undated, s.m1_first_date, s.h_short, s.h_long, s.h_long_kg,
    s.whole_debt, s.body, s.fine, s.an_date, s.an_v, s.sn_date, s.sn_os, s.sn_perc,
    t.k_id IS NOT NULL AS terminated, a.k_id IS NOT NULL AS active_today,
    k.db_id IN (39801, 41701) AS kzkg,
    (s.m1_first_date IS NULL OR s.m1_first_date < d) AS overdue_kzkg,
    (coalesce(s.m1_lines, 0) = 0 OR coalesce(s.m1_undated, 0) > 0
      OR coalesce(s.m1_first_date < d, false)) AS overdue
  FROM kontract k
  LEFT JOIN s ON s.k_id = k.k_id
  LEFT JOIN t ON t.k_id = k.k_id
  LEFT JOIN a ON a.k_id = k.k_id),
g AS (
  SELECT f.*,
    CAST(coalesce(CASE WHEN db_id = 41701 THEN h_long_kg ELSE h_long END, 0) AS DECIMAL(18,2)) AS amount_20,
    CAST(coalesce(h_short, 0) AS DECIMAL(18,2)) AS amount_9,
    CAST(coalesce(CASE WHEN db_id IN (39801, 41701) AND sn_date >= date_add(d, 20)
        AND NOT (db_id = 39801 AND coalesce(k_is_restruct = 1, false)) THEN 0
      ELSE sn_os + sn_perc
        + CASE WHEN db_id = 41701 THEN round(sn_perc * 0.02, 0) ELSE 0 END END, 0)
      AS DECIMAL(18,2)) AS next_amount,
    CAST(coalesce(body, 0) AS DECIMAL(18,2)) AS body0,
    CAST(coalesce(fine, 0) AS DECIMAL(18,2)) AS fine0,
    CAST(coalesce(an_v, 0) AS DECIMAL(18,2)) AS next_sum
  FROM f)
SELECT d AS rep_date, k_id, db_id,
  CASE WHEN kzkg AND overdue_kzkg THEN 'horizon20' WHEN kzkg THEN 'next_kzkg'
       WHEN terminated THEN 'terminated' WHEN db_id = 81001 AND overdue THEN 'arrears'
       WHEN overdue THEN 'horizon9' ELSE 'next' END AS branch,
  CAST(CASE WHEN kzkg AND overdue_kzkg THEN amount_20 WHEN kzkg THEN next_amount
       WHEN terminated THEN CAST(coalesce(whole_debt, 0) AS DECIMAL(18,2))
       WHEN db_id = 81001 AND overdue THEN
         CASE WHEN body0 > 0 THEN body0 + fine0
           + CASE WHEN an_date IS NOT NULL AND datediff(an_date, d) <= 10 THEN next_sum ELSE 0 END
         ELSE fine0 + next_sum END
       WHEN overdue THEN amount_9 ELSE next_amount END
    + CASE WHEN db_id = 41701 AND lower(k_pr_code) LIKE '%.ipf.%'
        AND lower(k_pr_code) NOT LIKE '%.ignore_insurance.%' AND active_today
        AND k_insurance_due > 0 THEN k_insurance_due ELSE 0 END AS DECIMAL(18,2)) AS recom_pay_sum
FROM g
"""

FUNCTION_NAME = "recommended_payment"


def register_recommended_payment_function(spark: SparkSession, kontract: DataFrame,
                                          debt_lines: DataFrame, kontstate: DataFrame,
                                          operlist: DataFrame,
                                          name: str = FUNCTION_NAME) -> str:
    """Make ``name(d, today)`` callable from SQL as a table function.

    The four inputs are exposed as temporary views and the function is a
    temporary SQL table function over them, so a call plans like any query:
    filters and projections around it are optimized together with its body.
    """
    for view, df in (("kontract", kontract), ("debt_lines", debt_lines),
                     ("kontstate", kontstate), ("operlist", operlist)):
        df.createOrReplaceTempView(view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(d DATE, today DATE) "
        "RETURNS TABLE (rep_date DATE, k_id BIGINT, db_id INT, branch STRING, "
        f"recom_pay_sum DECIMAL(18,2)) RETURN {RECOMMENDED_PAYMENT_FUNCTION_BODY}")
    return name


# ------------------------------------------------------- jobs over a folder


def _tables(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def run_pay_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_horizon(*_tables(spark, base_dir, "kontract", "debt_lines"))


def run_pay_next_instalment(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_next_instalment(*_tables(spark, base_dir, "kontract", "debt_lines"))


def run_pay_terminated(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_terminated(*_tables(spark, base_dir, "kontract", "debt_lines", "operlist"))


def run_pay_arrears(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_arrears(*_tables(spark, base_dir, "kontract", "debt_lines"))


def run_pay_insurance_addon(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_insurance_addon(*_tables(spark, base_dir, "kontract", "kontstate"))


def run_recommended_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommended_payment(*_tables(spark, base_dir, "kontract", "debt_lines",
                                        "kontstate", "operlist"))


def run_recommended_payment_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommended_payment_by_branch(run_recommended_payment(spark, base_dir))


def run_debt_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return debt_breakdown(read_table(spark, base_dir, "debt_lines"))


def run_recommended_payment_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two calls of the SQL table function: the export's report date and the
    quarter end before it."""
    name = register_recommended_payment_function(
        spark, *_tables(spark, base_dir, "kontract", "debt_lines", "kontstate", "operlist"))
    return spark.sql(
        f"SELECT * FROM {name}(DATE'2026-06-30', DATE'2026-07-15') "
        f"UNION ALL SELECT * FROM {name}(DATE'2026-03-31', DATE'2026-04-15')")
