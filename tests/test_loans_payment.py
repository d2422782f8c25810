import datetime as dt

import pytest

from lendbook.plans import loans_payment as lp
from lendbook.plans import reference_sql
from tests.oracle import assert_same_rows

JOBS = {
    "pay_horizon": lp.run_pay_horizon,
    "pay_next_instalment": lp.run_pay_next_instalment,
    "pay_terminated": lp.run_pay_terminated,
    "pay_arrears": lp.run_pay_arrears,
    "pay_insurance_addon": lp.run_pay_insurance_addon,
    "recommended_payment": lp.run_recommended_payment,
    "recommended_payment_by_branch": lp.run_recommended_payment_by_branch,
    "debt_breakdown": lp.run_debt_breakdown,
}


def test_table_function_matches_dataframe_job(spark, data_dir):
    from pyspark.sql import functions as F
    calls = lp.run_recommended_payment_table_function(spark, data_dir)
    first = calls.where(F.col("rep_date") == "2026-06-30").drop("rep_date")
    assert_same_rows(first, reference_sql("recommended_payment"), data_dir)
    tables = [lp.read_table(spark, data_dir, n) for n in ("kontract", "debt_lines", "kontstate", "operlist")]
    other = lp.recommended_payment(*tables, d="2026-03-31", today="2026-04-15")
    second = calls.where(F.col("rep_date") == "2026-03-31").drop("rep_date")
    assert second.exceptAll(other).count() == 0 and other.exceptAll(second).count() == 0
    assert second.count() == tables[0].count()


def test_debt_breakdown_lists_undated_lines_first(spark, data_dir):
    lines = lp.debt_breakdown(lp.read_table(spark, data_dir, "debt_lines"), ordered=True).collect()
    last = {}
    for r in lines:
        key = (r.sh_date is not None, r.sh_date or dt.date.min, r.line_no)
        if r.k_id in last:
            assert last[r.k_id] <= key
        last[r.k_id] = key
    ks = [r.k_id for r in lines]
    assert ks == sorted(ks)
