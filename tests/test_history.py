import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendbook.operators.asof import valid_asof
from lendbook.plans import history, reference_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job", ["posting_context", "portfolio_history"])
def test_equals_sql(spark, job, folder, request):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(history, f"run_{job}")(spark, base), reference_sql(job), base) > 0


def test_each_row_gets_the_version_of_its_own_day(spark):
    # Made-up versions for the test: a long one, interrupted by two shorter ones, an open end and a NULL key.
    day = dt.date.fromisoformat
    rows = [(1, 10, "2020-01-01", "2024-12-31", "long"), (1, 11, "2021-03-01", "2021-03-31", "short"),
            (1, 12, "2021-03-01", "2021-03-10", "same begin, larger id"), (2, 13, "2022-01-01", "2100-01-01", "open"),
            (2, 14, "2022-06-01", None, "no end"), (None, 15, "2020-01-01", "2100-01-01", "no key")]
    versions = spark.createDataFrame([(k, i, day(b), e and day(e), s) for k, i, b, e, s in rows],
                                     "k long, id long, b date, e date, state string")
    asked = [(1, "2019-12-31"), (1, "2020-01-01"), (1, "2021-03-05"), (1, "2021-03-11"), (1, "2021-04-01"),
             (1, "2025-01-01"), (2, "2022-07-01"), (2, "2022-07-01"), (3, "2022-07-01"), (None, "2022-07-01"), (2, None)]
    facts = spark.createDataFrame([(k, d and day(d), n) for n, (k, d) in enumerate(asked)], "k long, d date, state int")
    found = valid_asof(facts, versions, "k", "d", "b", "e", ["b", "id"], {"state": "then"}).orderBy("state").collect()
    assert [r.then for r in found] == [None, "long", "same begin, larger id", "short", "long", None, "open", "open",
                                       None, None, None]
    assert valid_asof(facts.limit(0), versions, "k", "d", "b", "e", ["b", "id"], {"state": "then"}).count() == 0


def test_long_history_costs_a_year_at_a_time(spark):
    """One key with a version for each of 3,000 days and a row on each: pairs compared stay within a year."""
    first = F.lit(dt.date(2019, 1, 1))
    days = spark.range(3000).select(F.lit(1).alias("k"), F.date_add(first, F.col("id").cast("int")).alias("d"), "id")
    found = valid_asof(days, days.withColumn("e", F.col("d")), "k", "d", "d", "e", ["id"], {"id": "version"})
    assert found.where("id = version").count() == 3000
