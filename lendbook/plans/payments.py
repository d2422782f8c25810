"""Payment gateway messages: payload fields, fee and account routing, resent
copies, reconciliation with operations and postings, and the trace from a
payment to its operations and ledger postings.

Payload fields are pulled with regular expressions on the JVM; the project
account map and fee projects are a handful of constants, so they are
expressions, not joins.  Operation trees are walked with equi-joins (the
"row or its children" join is exploded into keys, never an OR join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.functions.core import MONEY, SUM_MONEY, payload_field
from lendbook.operators.graph import reachable
from lendbook.operators.relational import self_or_children
from lendbook.operators.skew import salted_join
from lendbook.plans.ledger import hot_accounts_of
from lendbook.plans.loans_payment import RU
from lendbook.sources.tables import read_table

METHOD_FIELD = "MNT_PAYMENT_METHOD"
FEE_FIELD = "MNT_FEE"

# Gateways whose fee is charged to the lender (compared exactly).
FEE_PROJECTS = ("payhub", "tbank", "wirepay", "carousel")

# Debit account of each gateway project.
PROJECT_ACCOUNTS = {
    "payhub": "51-01/31",
    "tbank": "51-01/32",
    "wirepay": "51-01/33",
    "carousel": "51-01/34",
    "kioskpay": "51-01/35",
}

# The digital ruble method, its account, and the package-product accounts.
DIGITAL_RUBLE = "cr"
DIGITAL_RUBLE_ACCOUNT = "53-01/1"
PACKAGE_TAG = ".oivo_pack."
PACKAGE_PROJECT = "wirepay"
PACKAGE_PROJECT_ACCOUNT = "51-01/26"
PACKAGE_OTHER_ACCOUNT = "51-01/24"

ACC_KIND_WITH_FEE, ACC_KIND_NO_FEE = 2, 3


def payload_fields(messages: DataFrame) -> DataFrame:
    """Raw method and fee of every message, '' when absent."""
    src = F.col("esm_full_source")
    return messages.select("esm_id", payload_field(src, METHOD_FIELD).alias("method_raw"),
                           payload_field(src, FEE_FIELD).alias("fee_raw"))


def _with_contract(messages: DataFrame, kontract: DataFrame) -> DataFrame:
    k = kontract.select(F.col("k_id").alias("esm_from_k_id"), "db_id", "k_pr_code")
    return messages.join(k, "esm_from_k_id", "left")


def _method(method_raw: Column) -> Column:
    return F.when(F.col("db_id") == RU, F.lower(F.trim(method_raw))).otherwise(F.lit(""))


def _fee(method: Column, fee_raw: Column, waiver_until=None) -> Column:
    """Gateway fee: waived for the digital ruble (until ``waiver_until``
    when given, by message time), else minus the payload fee for fee
    projects, NULL for other projects."""
    blank = F.trim(fee_raw) == ""
    amount = F.when(blank, F.lit(0).cast(MONEY)).otherwise(F.trim(fee_raw).try_cast(MONEY))
    fee_project = F.col("esm_project").isin(*FEE_PROJECTS)
    waived = method == DIGITAL_RUBLE
    if waiver_until is not None:
        from lendbook.functions.core import as_date, lit_date
        waived = waived & (F.to_date("esm_date") < lit_date(as_date(waiver_until)))
    return (F.when(waived, F.lit(0).cast(MONEY))
            .when(fee_project, (-amount).cast(MONEY))
            .otherwise(F.lit(None).cast(MONEY)))


def _acc_kind() -> Column:
    return F.when(F.coalesce(F.col("esm_project").isin(*FEE_PROJECTS), F.lit(False)),
                  ACC_KIND_WITH_FEE).otherwise(ACC_KIND_NO_FEE)


def _project_account() -> Column:
    expr = None
    for project, account in PROJECT_ACCOUNTS.items():
        test = F.col("esm_project") == project
        expr = F.when(test, account) if expr is None else expr.when(test, account)
    return expr


def _route(method: Column) -> tuple[Column, Column]:
    mapped = _project_account()
    skipped = mapped.isNull()
    package = F.coalesce((F.col("db_id") == RU)
                         & F.lower(F.col("k_pr_code")).contains(PACKAGE_TAG), F.lit(False))
    account = (F.when(skipped, F.lit(None).cast("string"))
               .when(method == DIGITAL_RUBLE, DIGITAL_RUBLE_ACCOUNT)
               .when(package, F.when(F.col("esm_project") == PACKAGE_PROJECT,
                                     PACKAGE_PROJECT_ACCOUNT).otherwise(PACKAGE_OTHER_ACCOUNT))
               .otherwise(mapped))
    return skipped, account


def _parsed(messages: DataFrame, kontract: DataFrame) -> DataFrame:
    src = F.col("esm_full_source")
    return (_with_contract(messages, kontract)
            .withColumn("method_raw", payload_field(src, METHOD_FIELD))
            .withColumn("fee_raw", payload_field(src, FEE_FIELD))
            .withColumn("method", _method(F.col("method_raw"))))


def payment_fee(messages: DataFrame, kontract: DataFrame, waiver_until=None) -> DataFrame:
    """Fee, digital-ruble waiver and account kind of every message.

    The waiver zeroes the fee of digital-ruble payments but leaves the
    account kind of a fee project unchanged; ``waiver_until`` ends it for
    messages from that date on.
    """
    df = _parsed(messages, kontract)
    fee = _fee(F.col("method"), F.col("fee_raw"), waiver_until)
    return df.select("esm_id", "method", fee.alias("fee"),
                     F.coalesce(fee != 0, F.lit(False)).alias("creates_fee_posting"),
                     _acc_kind().alias("acc_kind"))


def payment_account_route(messages: DataFrame, kontract: DataFrame) -> DataFrame:
    """Debit account of every message: digital ruble, then package product,
    then the project's account; unknown projects are skipped."""
    df = _parsed(messages, kontract)
    skipped, account = _route(F.col("method"))
    return df.select("esm_id", skipped.alias("skipped"), account.alias("debit_account"))


ROUTING_COLUMNS = ["esm_id", "esm_trans_id", "method_raw", "fee_raw", "method", "fee",
                   "acc_kind", "skipped", "debit_account"]


def payment_routing(messages: DataFrame, kontract: DataFrame, waiver_until=None) -> DataFrame:
    """Routing of every 'pay' message: parsed fields, fee, account kind and
    debit account.  Resent copies are routed separately."""
    df = _parsed(messages.where(F.col("esm_action") == "pay"), kontract)
    skipped, account = _route(F.col("method"))
    return df.select("esm_id", "esm_trans_id", "method_raw", "fee_raw", "method",
                     _fee(F.col("method"), F.col("fee_raw"), waiver_until).alias("fee"),
                     _acc_kind().alias("acc_kind"), skipped.alias("skipped"),
                     account.alias("debit_account"))


def write_routing(routing: DataFrame, path: str) -> None:
    """Store the routing table keyed by ``esm_id``.  The batch job computes
    the whole table, so a rerun on unchanged input writes the same rows."""
    routing.repartition("esm_id").sortWithinPartitions("esm_id") \
        .write.mode("overwrite").parquet(path)


def duplicate_payment_messages(messages: DataFrame) -> DataFrame:
    """Transactions delivered more than once and how many copies were
    processed as payments."""
    processed = (F.col("esm_action") == "pay") & (F.col("esm_status") == 1)
    g = messages.where(F.col("esm_trans_id").isNotNull()).groupBy("esm_trans_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("esm_id").alias("first_esm_id"), F.max("esm_id").alias("last_esm_id"),
        F.min("esm_date").alias("first_date"), F.max("esm_date").alias("last_date"),
        F.count(F.when(processed, 1)).alias("processed_pays"))
    return g.where(F.col("copies") > 1)


def recent_payments(messages: DataFrame, operlist: DataFrame, postings: DataFrame,
                    projects=("payhub", "wirepay"), exclude_trans_id: str | None = None,
                    n: int = 5) -> DataFrame:
    """The n latest posting rows of processed payments in the projects
    (head operations only); the limit counts posting rows."""
    e = messages.where(F.col("esm_project").isin(*projects) & (F.col("esm_action") == "pay")
                       & (F.col("esm_status") == 1))
    if exclude_trans_id is not None:
        e = e.where(F.col("esm_trans_id") != exclude_trans_id)
    heads = operlist.where(F.col("ol_parent_id").isNull() & F.col("ol_from_esm_id").isNotNull()) \
        .select(F.col("ol_from_esm_id").alias("esm_id"), "ol_id")
    p = postings.select(F.col("kob_from_ol_id").alias("ol_id"), "kob_id", "kob_acc_dt", "kob_summa")
    joined = e.select("esm_id", "esm_trans_id", "esm_amount").join(heads, "esm_id").join(p, "ol_id")
    return (joined.orderBy(F.col("esm_id").desc(), F.col("kob_id").desc()).limit(n)
            .select("esm_id", "esm_trans_id", "esm_amount", "kob_id", "kob_acc_dt", "kob_summa"))


def message_operations(operlist: DataFrame, undeleted_only: bool) -> DataFrame:
    """(esm_id, ol_id): operations linked to a message and their direct
    children, each operation once per message."""
    ops = operlist.where(F.col("is_delete") == 0) if undeleted_only else operlist
    heads = ops.where(F.col("ol_from_esm_id").isNotNull()).select(
        F.col("ol_from_esm_id").alias("esm_id"), F.col("ol_id").alias("head_ol_id"))
    tree = self_or_children(heads, ops.select("ol_id", "ol_parent_id"), "head_ol_id",
                            "ol_id", "ol_parent_id")
    return tree.select("esm_id", "ol_id").distinct()


def payment_posting_reconciliation(messages: DataFrame, operlist: DataFrame,
                                   postings: DataFrame) -> DataFrame:
    """Per processed payment: its undeleted operations, their active postings
    and the posted total (0 when none), to find payments that never reached
    the ledger."""
    pays = messages.where((F.col("esm_action") == "pay") & (F.col("esm_status") == 1)) \
        .select("esm_id", "esm_amount")
    ops = message_operations(operlist, undeleted_only=True)
    per_op = postings.where(F.col("kob_ol_is_active") == 1).groupBy(
        F.col("kob_from_ol_id").alias("ol_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("kob_summa").alias("_s"))
    per_msg = ops.join(per_op, "ol_id", "left").groupBy("esm_id").agg(
        F.count(F.lit(1)).alias("ops"), F.sum(F.coalesce("_n", F.lit(0))).alias("postings"),
        F.sum("_s").alias("posted_sum"))
    return pays.join(per_msg, "esm_id", "left").select(
        "esm_id", "esm_amount", F.coalesce("ops", F.lit(0)).cast("long").alias("ops"),
        F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
        F.coalesce("posted_sum", F.lit(0)).cast(SUM_MONEY).alias("posted_sum"))


TRACE_COLUMNS = ["esm_id", "head_ol_id", "ol_id", "ol_parent_id", "ol_date", "ol_oper_type",
                 "ol_oper_subtype", "is_delete"]


def trace_operations(operlist: DataFrame) -> DataFrame:
    """Every message-linked operation and its direct children (deleted ones
    kept).  A child whose message links it and its parent appears under both
    heads."""
    heads = operlist.where(F.col("ol_from_esm_id").isNotNull()).select(
        F.col("ol_from_esm_id").alias("esm_id"), F.col("ol_id").alias("head_ol_id"))
    ops = operlist.select("ol_id", "ol_parent_id", "ol_date", "ol_oper_type", "ol_oper_subtype",
                          "is_delete")
    return self_or_children(heads, ops, "head_ol_id", "ol_id", "ol_parent_id").select(*TRACE_COLUMNS)


def operation_descendants(operlist: DataFrame) -> DataFrame:
    """All operations below each message-linked operation, with the fewest
    parent steps; each (root, operation) once, cycles included."""
    roots = operlist.where(F.col("ol_from_esm_id").isNotNull()).select(
        F.col("ol_id").alias("root"), F.col("ol_id").alias("node"), F.lit(0).alias("depth"),
        F.col("ol_from_esm_id").alias("esm_id"))
    edges = operlist.select(F.col("ol_parent_id").alias("src"), F.col("ol_id").alias("dst"))
    reached = reachable(roots.select("root", "node", "depth"), edges)
    root_msg = roots.select("root", "esm_id").dropDuplicates(["root"])
    return reached.join(root_msg, "root").select(
        "esm_id", F.col("root").alias("root_ol_id"), F.col("node").alias("ol_id"),
        F.col("depth").cast("int").alias("depth"))


def trace_ledger_postings(trace: DataFrame, postings: DataFrame, accounts: DataFrame,
                          sys_accounts: DataFrame) -> DataFrame:
    """Main-ledger postings of every traced operation, inactive ones included,
    with both account codes and system accounts."""
    sab = sys_accounts.select("sab_id", "sab_full_code")
    acc = accounts.select("acc_id", "acc_code", "acc_from_sab_id").join(
        sab, F.col("acc_from_sab_id") == F.col("sab_id"), "inner").select(
        "acc_id", "acc_code", "sab_full_code")
    p = postings.select(F.col("kob_from_ol_id").alias("ol_id"), "kob_id", "kob_ol_is_active",
                        "kob_ol_date", "kob_acc_dt", "kob_acc_kt", "kob_summa",
                        "kob_summa_tax_dt", "kob_summa_tax_kt")
    dt_side = acc.select(F.col("acc_id").alias("kob_acc_dt"), F.col("acc_code").alias("dt_acc_code"),
                         F.col("sab_full_code").alias("dt_sab_code"))
    kt_side = acc.select(F.col("acc_id").alias("kob_acc_kt"), F.col("acc_code").alias("kt_acc_code"),
                         F.col("sab_full_code").alias("kt_sab_code"))
    traced = trace.select("esm_id", "head_ol_id", "ol_id").join(p, "ol_id")
    # Hot accounts are found on the postings' two key columns (a narrow
    # scan), not on the traced rows, so the trace join runs only once.
    hot = hot_accounts_of(postings.select("kob_acc_dt", "kob_acc_kt"))
    joined = salted_join(traced, dt_side, "kob_acc_dt", hot.get("kob_acc_dt", []))
    joined = salted_join(joined, kt_side, "kob_acc_kt", hot.get("kob_acc_kt", []))
    return (joined
            .select("esm_id", "head_ol_id", "ol_id", "kob_id", "kob_ol_is_active", "kob_ol_date",
                    "dt_acc_code", "kt_acc_code", "dt_sab_code", "kt_sab_code", "kob_summa",
                    "kob_summa_tax_dt", "kob_summa_tax_kt"))


def trace_receiving_account(trace: DataFrame, operloan: DataFrame, acc_list: DataFrame,
                            accounts: DataFrame) -> DataFrame:
    """Account kind and receiving account of every traced operation in both
    charts of accounts (the second chart links to the main one)."""
    ol = operloan.select(F.col("oln_from_ol_id").alias("ol_id"), "oln_acc_kind", "oln_from_al_id")
    al = acc_list.select(F.col("al_id").alias("oln_from_al_id"), "al_code", "al_from_acc_id")
    main = accounts.select(F.col("acc_id").alias("al_from_acc_id"), F.col("acc_code").alias("main_acc_code"))
    return (trace.select("esm_id", "head_ol_id", "ol_id").join(ol, "ol_id")
            .join(al, "oln_from_al_id", "left").join(main, "al_from_acc_id", "left"))


def trace_legacy_postings(trace: DataFrame, operbook: DataFrame, acc_list: DataFrame) -> DataFrame:
    """Second-chart postings of every traced operation with both codes."""
    p = operbook.select(F.col("ob_from_ol_id").alias("ol_id"), "ob_id", "ob_acc_dt", "ob_acc_kt",
                        "ob_summa")
    dt_side = acc_list.select(F.col("al_id").alias("ob_acc_dt"), F.col("al_code").alias("dt_code"))
    kt_side = acc_list.select(F.col("al_id").alias("ob_acc_kt"), F.col("al_code").alias("kt_code"))
    return (trace.select("esm_id", "head_ol_id", "ol_id").join(p, "ol_id")
            .join(dt_side, "ob_acc_dt", "left").join(kt_side, "ob_acc_kt", "left"))


def trace_receipts(trace: DataFrame, receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Fiscal receipts of every traced operation and their items, if any."""
    r = receipts.select(F.col("kkt_from_ol_id").alias("ol_id"), "kkt_id", "kkt_type", "kkt_summa")
    i = items.select(F.col("kkti_from_kkt_id").alias("kkt_id"), "kkti_name", "kkti_summa")
    return trace.select("esm_id", "head_ol_id", "ol_id").join(r, "ol_id").join(i, "kkt_id", "left")


def payment_audit(messages: DataFrame, kontract: DataFrame, operlist: DataFrame,
                  postings: DataFrame, accounts: DataFrame, sys_accounts: DataFrame,
                  receipts: DataFrame | None = None, items: DataFrame | None = None,
                  received: DataFrame | None = None, second_chart: DataFrame | None = None) -> DataFrame:
    """One pass/fail row per 'pay' message and check.

    Parsing: the payload names a method, and a fee project's fee is a number.
    Accounts: a debit account is routed, and all accounts posted to are known
    with their system account.  A processed message (status 1) must have an
    undeleted operation, an active posting and a posting of its own amount;
    any other must have none of them.  No other copy of the transaction was
    also processed.

    With fiscal ``receipts`` and their ``items``: a processed message has at most
    one receipt, any other none, and a receipt's items add up to it.  With the
    accounts that operations were ``received`` on and the ``second_chart`` they
    belong to: each of these links to a known main account.
    """
    pays = messages.where(F.col("esm_action") == "pay")
    routed = payment_routing(pays, kontract).select("esm_id", "method_raw", "fee", "acc_kind", "skipped")
    ops = operlist.where(F.col("ol_from_esm_id").isNotNull() & (F.coalesce("is_delete", F.lit(0)) == 0)).select(
        F.col("ol_from_esm_id").alias("esm_id"), "ol_id")
    posted = postings.where("kob_ol_is_active = 1").select(
        F.col("kob_from_ol_id").alias("ol_id"), "kob_id", "kob_acc_dt", "kob_acc_kt", "kob_summa")
    known = accounts.join(sys_accounts, accounts["acc_from_sab_id"] == sys_accounts["sab_id"], "left_semi")
    hot = hot_accounts_of(posted.select("kob_acc_dt", "kob_acc_kt"))
    found = pays.select("esm_id", "esm_amount").join(ops, "esm_id").join(posted, "ol_id", "left")
    for side in ("kob_acc_dt", "kob_acc_kt"):
        found = salted_join(found, known.select(F.col("acc_id").alias(side), F.lit(True).alias(f"{side}_known")),
                            side, hot.get(side, []), how="left")
    both_known = F.col("kob_acc_dt_known") & F.col("kob_acc_kt_known")
    found = found.groupBy("esm_id").agg(
        F.count("kob_id").alias("postings"), F.max(F.col("kob_summa") == F.col("esm_amount")).alias("own_amount"),
        F.count(F.when(F.col("kob_id").isNotNull() & both_known.isNull(), 1)).alias("unknown"),
        F.lit(True).alias("operation"))
    dup = duplicate_payment_messages(messages).select("esm_trans_id", "processed_pays")
    base = (pays.select("esm_id", "esm_trans_id", F.coalesce(F.col("esm_status") == 1, F.lit(False)).alias("processed"))
            .join(routed, "esm_id", "left").join(found, "esm_id", "left").join(dup, "esm_trans_id", "left"))

    def as_processed(sign: Column) -> Column:
        return F.coalesce(sign, F.lit(False)) == F.col("processed")

    checks = {
        "method_parsed": F.col("method_raw") != "",
        "fee_parsed": (F.col("acc_kind") == ACC_KIND_NO_FEE) | F.col("fee").isNotNull(),
        "account_routed": ~F.col("skipped"),
        "accounts_known": F.coalesce("unknown", F.lit(0)) == 0,
        "operation_created": as_processed(F.col("operation")),
        "reached_ledger": as_processed(F.col("postings") > 0),
        "amount_posted": as_processed(F.col("own_amount")),
        "single_processing": F.coalesce("processed_pays", F.lit(1)) <= 1,
    }
    trace = trace_operations(operlist).select("esm_id", "head_ol_id", "ol_id")
    if receipts is not None and items is not None:
        each = trace_receipts(trace, receipts, items).groupBy("esm_id", "kkt_id").agg(
            F.first("kkt_summa").alias("total"), F.sum("kkti_summa").alias("items"))
        base = base.join(each.groupBy("esm_id").agg(
            F.count(F.lit(1)).alias("receipts"),
            F.bool_and(F.coalesce("items", "total") == F.col("total")).alias("add_up")), "esm_id", "left")
        checks["single_receipt"] = F.coalesce("receipts", F.lit(0)) <= F.col("processed").cast("int")
        checks["receipt_adds_up"] = F.coalesce("add_up", F.lit(True))
    if received is not None and second_chart is not None:
        linked = trace_receiving_account(trace, received, second_chart, accounts).groupBy("esm_id").agg(
            F.bool_and(F.col("main_acc_code").isNotNull()).alias("linked"))
        base = base.join(linked, "esm_id", "left")
        checks["receiving_account_linked"] = F.coalesce("linked", F.lit(True))
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    flagged = base.select("esm_id", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()])
    return flagged.selectExpr("esm_id", f"stack({len(checks)}, {stack}) AS (`check`, passed)")


# ------------------------------------------------------- jobs over a folder


def _t(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def run_payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_fields(read_table(spark, base_dir, "extsysmain"))


def run_payment_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_fee(*_t(spark, base_dir, "extsysmain", "kontract"))


def run_payment_account_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_account_route(*_t(spark, base_dir, "extsysmain", "kontract"))


def run_payment_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes every message (read with its declared schema), stores the
    routing table keyed by esm_id and returns the stored table."""
    from lendbook.session import work_dir
    path = work_dir(spark, "routing") + "/table"
    write_routing(payment_routing(*_t(spark, base_dir, "extsysmain", "kontract")), path)
    return spark.read.parquet(path)


def run_duplicate_payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_payment_messages(read_table(spark, base_dir, "extsysmain"))


def run_recent_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_payments(*_t(spark, base_dir, "extsysmain", "operlist", "kn_operbook"),
                           exclude_trans_id="Tc65d6ea44e4d9b1")


def run_payment_posting_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_posting_reconciliation(*_t(spark, base_dir, "extsysmain", "operlist",
                                              "kn_operbook"))


def run_trace_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    return trace_operations(read_table(spark, base_dir, "operlist"))


def run_operation_descendants(spark: SparkSession, base_dir: str) -> DataFrame:
    return operation_descendants(read_table(spark, base_dir, "operlist"))


def run_trace_ledger_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    trace = trace_operations(read_table(spark, base_dir, "operlist"))
    return trace_ledger_postings(trace, *_t(spark, base_dir, "kn_operbook", "ref_account",
                                            "sys_accbalance"))


def run_payment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_audit(*_t(spark, base_dir, "extsysmain", "kontract", "operlist", "kn_operbook",
                             "ref_account", "sys_accbalance"))
