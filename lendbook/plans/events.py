"""Credit-bureau events from the contact change feed.

A change feed row carries the before and after images of a contact.  Real
changes to a client's main mobile number make every reported credit of that
client owe the bureau an event for the change's day.  Events are keyed by
(credit, event, day) and appended only when absent, so a replayed feed or a
rerun adds nothing.  The event date comes from the change time, never the
clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendbook.sources.sinks import insert_if_absent
from lendbook.sources.tables import read_table

MOBILE = 0
EVENT_CODE_PREFIX = "1.9"
HISTORY_COLUMNS = ["lsn", "cda_id", "valid_from", "valid_to", "c_id", "clt_id", "prev_clt_id", "changed",
                   "cont_kind", "is_main", "is_delete", "value"]
EVENT_KEYS = ["bkc_id", "bev_event_id", "bev_event_date"]
EVENT_SCHEMA = "bkc_id bigint, bev_event_id int, bev_event_date date, bev_status int"


def contact_changes(changes: DataFrame) -> DataFrame:
    """Inserts with a contact value, and updates that change it (NULL-safe),
    whose new image is an undeleted main mobile contact.  Feed rows repeated
    under one ``lsn`` count once."""
    b, a = F.col("before"), F.col("after")
    new_main_mobile = ((a["cda_cont_kind"] == MOBILE) & (a["cda_is_main"] == 1)
                       & (a["cda_is_delete"] == 0))
    inserted = (F.col("op") == "I") & a["cda_from_clt_id"].isNotNull()
    updated = (F.col("op") == "U") & ~b["cda_from_clt_id"].eqNullSafe(a["cda_from_clt_id"])
    real = changes.dropDuplicates(["lsn"]).where(
        F.coalesce((inserted | updated) & new_main_mobile, F.lit(False)))
    return real.select("lsn", "ts", F.to_date("ts").alias("event_date"),
                       a["cda_from_c_id"].alias("c_id"),
                       b["cda_from_clt_id"].alias("old_clt_id"),
                       a["cda_from_clt_id"].alias("new_clt_id"))


def contact_days(changes: DataFrame) -> DataFrame:
    """The changes of every contact by day, in order: ``cda_id, day, changes``.

    Works on a feed without before-images: of ``before`` only a deleted
    contact's id is used.  On a stream the lists are the state, so a change
    that comes late or again gives its own day anew and no other.  A list holds
    one contact's changes of one day.
    """
    a, deleted = F.col("after"), F.col("op") == "D"
    after = lambda name: F.when(~deleted, a[f"cda_{name}"])
    fields = {"c_id": "from_c_id", "clt_id": "from_clt_id", "cont_kind": "cont_kind", "is_main": "is_main",
              "is_delete": "is_delete", "value": "value"}
    change = F.struct("ts", "lsn", deleted.alias("deleted"), *[after(c).alias(name) for name, c in fields.items()])
    keyed = (changes.where(F.col("op").isin("I", "U", "D"))
             .select(F.when(deleted, F.col("before.cda_id")).otherwise(a["cda_id"]).alias("cda_id"),
                     F.to_date("ts").alias("day"), change.alias("change")).where("cda_id is not null"))
    return keyed.groupBy("cda_id", "day").agg(F.sort_array(F.collect_set("change")).alias("changes"))


def contact_versions(days: DataFrame) -> DataFrame:
    """One version per change that isn't a delete, from the lists of :func:`contact_days`.

    A version ends with the contact's next change.  Neighbours within a day
    stand in its list; across days only the last and first change of the days
    beside it are looked up.
    """
    by_day = Window.partitionBy("cda_id").orderBy("day")
    linked = days.select("cda_id", "changes", F.lag(F.element_at("changes", -1)).over(by_day).alias("before"),
                         F.lead(F.element_at("changes", 1)).over(by_day).alias("behind"))
    each = linked.select("cda_id", F.inline(F.transform("changes", lambda change, k: F.struct(
        change.alias("it"), F.coalesce(F.get("changes", k - 1), "before").alias("previous"),
        F.coalesce(F.get("changes", k + 1), "behind").alias("next")))))
    versions = each.where("not it.deleted").select(
        "it.lsn", "cda_id", F.col("it.ts").alias("valid_from"), F.col("next.ts").alias("valid_to"),
        "it.c_id", "it.clt_id", F.col("previous.clt_id").alias("prev_clt_id"),
        "it.cont_kind", "it.is_main", "it.is_delete", "it.value")
    return versions.select(*HISTORY_COLUMNS[:7], (~F.col("clt_id").eqNullSafe(F.col("prev_clt_id"))).alias("changed"),
                           *HISTORY_COLUMNS[8:])


def lookup_event_id(event_codes: DataFrame, prefix: str = EVENT_CODE_PREFIX) -> int | None:
    """Id of the single event code starting with ``prefix``; None when there
    is none, an error when there are several."""
    hits = event_codes.where(F.col("code").startswith(prefix)).select("id").limit(2).collect()
    if len(hits) > 1:
        raise ValueError(f"more than one event code starts with {prefix!r}")
    return hits[0]["id"] if hits else None


def bureau_events(changes: DataFrame, credits: DataFrame, event_id: int | None,
                  active_only: bool = False) -> DataFrame:
    """One event (credit, event, day, status 0) per reported credit of every
    client with a real contact change that day.

    ``credits`` has ``bkc_id`` and ``c_id``, and ``is_active`` when
    ``active_only`` limits events to active credits.  Without an event id
    nothing is emitted.
    """
    if event_id is None:
        return changes.sparkSession.createDataFrame([], EVENT_SCHEMA)
    real = contact_changes(changes).select("c_id", "event_date").distinct()
    cr = credits.where(F.col("is_active") == 1) if active_only else credits
    return (real.join(cr.select("c_id", "bkc_id"), "c_id")
            .select("bkc_id", F.col("event_date").alias("bev_event_date")).distinct()
            .select("bkc_id", F.lit(event_id).cast("int").alias("bev_event_id"),
                    "bev_event_date", F.lit(0).alias("bev_status")))


def append_bureau_events(spark: SparkSession, events: DataFrame, table: str) -> DataFrame:
    """Append the events absent from the event table; returns those added."""
    return insert_if_absent(spark, events, table, EVENT_KEYS)


def run_contact_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_changes(read_table(spark, base_dir, "contdata_log"))
