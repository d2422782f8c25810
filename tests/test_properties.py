"""Properties: results do not depend on partitioning, and payload fields
equal a brute-force parse of generated payloads."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from lendbook.plans import ledger as lg
from lendbook.plans import loans_payment as lp
from lendbook.plans import payments as pm
from lendbook.sources.tables import read_table, schema_of


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = [read_table(spark, data_dir, n) for n in ("kontract", "debt_lines", "kontstate", "operlist")]
    base = _rows(lp.recommended_payment(*tables))
    shuffled = [t.repartition(13, F.rand(3)) for t in tables]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(lp.recommended_payment(*shuffled)) == base
        post, acc, sab = (read_table(spark, data_dir, n) for n in ("kn_operbook", "ref_account", "sys_accbalance"))
        a = _rows(lg.posting_summary(lg.postings_exportable(lg.postings_enriched(post, acc, sab))))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = _rows(lg.posting_summary(lg.postings_exportable(lg.postings_enriched(
            post.repartition(7, F.rand(5)), acc, sab))))
        assert a == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _first_value(text, key):
    """Brute-force field lookup: scan positions in order, first match wins."""
    if text is None:
        return ""
    best = None
    i = 0
    while i < len(text):
        line_start = i == 0 or text[i - 1] == "\n"
        if line_start and text.startswith(key + "=", i):
            j = i + len(key) + 1
            k = j
            while k < len(text) and text[k] not in "\r\n":
                k += 1
            best = text[j:k]
            break
        if text.startswith("<" + key + ">", i):
            j = i + len(key) + 2
            end = text.find("</" + key + ">", j)
            if end >= 0:
                best = text[j:end]
                break
        i += 1
    return best if best is not None else ""


def test_payload_fields_equal_brute_force(spark):
    rnd = random.Random(11)
    keys = ["MNT_ID", "MNT_FEE", "MNT_PAYMENT_METHOD", "XMNT_FEE", "MNT_FEE_TOTAL"]
    values = ["card", " CR ", "sbp ", "", "1.50", "=x=", "a b", "ПС"]
    payloads = [None, "", "junk without fields"]
    for _ in range(300):
        parts = []
        for _ in range(rnd.randrange(0, 7)):
            k, v = rnd.choice(keys), rnd.choice(values)
            if rnd.random() < 0.5:
                parts.append(f"{k}={v}" + rnd.choice(["\n", "\r\n", ""]))
            else:
                parts.append(f"<{k}>{v}</{k}>")
        payloads.append("".join(parts))
    rows = [(i, f"T{i}", "pay", 1, "payhub", None, Decimal("1.00"), dt.datetime(2026, 1, 1), p)
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, schema_of("extsysmain"))
    got = {r.esm_id: (r.method_raw, r.fee_raw) for r in pm.payload_fields(df).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == (_first_value(p, "MNT_PAYMENT_METHOD"), _first_value(p, "MNT_FEE")), repr(p)
