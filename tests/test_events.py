import datetime as dt
import tempfile

import pytest

from lendbook.plans import events as ev
from lendbook.plans import reference_sql
from lendbook.sources.tables import schema_of
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_contact_changes_match_reference_sql(spark, data_dir, odd_dir, which):
    base = data_dir if which == "sf" else odd_dir
    assert_same_rows(ev.run_contact_changes(spark, base), reference_sql("contact_changes"), base)


def img(clt, main=1, kind=0, deleted=0, client=7):
    # Made-up contact images for the test.
    return (1, client, clt, kind, main, deleted, "+7 900 000-00-00")


def test_change_rules_and_replay(spark):
    t = dt.datetime(2026, 5, 1, 10, 0)
    feed = [
        (1, "U", t, img(100), img(101)),                      # number changes
        (2, "U", t.replace(hour=12), img(101), img(102)),     # again the same day
        (3, "U", t, img(102, main=0), img(102, main=1)),      # only the main flag
        (4, "U", t.replace(day=2), img(102), img(None)),      # number becomes NULL
        (5, "D", t.replace(day=3), img(None), None),          # deletes never fire
        (6, "I", t.replace(day=4), None, img(200, kind=1)),   # not a mobile
        (2, "U", t.replace(hour=12), img(101), img(102)),     # the feed repeats a row
    ]
    changes = spark.createDataFrame(feed, schema_of("contdata_log"))
    real = sorted(r.lsn for r in ev.contact_changes(changes).collect())
    assert real == [1, 2, 4]
    credits = spark.createDataFrame([(11, 7), (12, 7), (13, 8)], "bkc_id bigint, c_id bigint")
    events = ev.bureau_events(changes, credits, 19)
    got = sorted((r.bkc_id, r.bev_event_date.day) for r in events.collect())
    assert got == [(11, 1), (11, 2), (12, 1), (12, 2)]
    table = tempfile.mkdtemp(prefix="events-") + "/t"
    assert ev.append_bureau_events(spark, events, table).count() == 4
    assert ev.append_bureau_events(spark, events, table).count() == 0
    assert ev.bureau_events(changes, credits, None).count() == 0


def test_event_code_lookup(spark):
    codes = spark.createDataFrame([(18, "1.8"), (19, "1.9.1"), (20, "2.0")], "id int, code string")
    assert ev.lookup_event_id(codes) == 19
    assert ev.lookup_event_id(codes, "3.") is None


def test_active_credits_only(spark):
    t = dt.datetime(2026, 5, 1, 10, 0)
    changes = spark.createDataFrame([(1, "U", t, img(100), img(101))], schema_of("contdata_log"))
    credits = spark.createDataFrame([(11, 7, 1), (12, 7, 0)], "bkc_id bigint, c_id bigint, is_active int")
    assert sorted(r.bkc_id for r in ev.bureau_events(changes, credits, 19).collect()) == [11, 12]
    assert [r.bkc_id for r in ev.bureau_events(changes, credits, 19, active_only=True).collect()] == [11]
