import pytest

from lendbook.plans import reference_sql
from lendbook.plans import reports as rp
from tests.oracle import assert_same_rows

JOBS = {
    "overdue_aging": rp.run_overdue_aging,
    "house_account_turnover": rp.run_house_account_turnover,
    "gateway_daily_summary": rp.run_gateway_daily_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, which):
    base = data_dir if which == "sf" else odd_dir
    assert_same_rows(JOBS[name](spark, base), reference_sql(name), base)
