"""Continuous versions of the ledger summary, payment routing and bureau
event jobs (Structured Streaming).

Sources are read with declared schemas.  Results go to batch-keyed tables:
every micro-batch is written as its own ``batch_id`` partition with a
dynamic partition overwrite, so a batch replayed after a failure rewrites
the same partition with the same rows, and the checkpoint records which
batches are done.  Readers take, per key, the row of the latest batch, or the
sum of all.  Every ``MERGE_EVERY`` batches the older ones are merged, so that readers open few
files however long a stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendbook.functions.core import SUM_MONEY
from lendbook.plans import events as ev
from lendbook.plans import ledger as lg
from lendbook.plans import payments as pm
from lendbook.session import checkpoint_dir
from lendbook.sources.sinks import (latest_by_key, merge_batches, read_batches, read_or_empty,
                                    write_batch_partition)
from lendbook.sources.tables import schema_of

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CONTACT_DAY = ["cda_id", "day"]
SUMMARY_KEYS = ["kob_ol_date", "kob_acc_dt", "kob_acc_kt", "kob_detail_id"]


MERGE_EVERY = 100


def _store(spark: SparkSession, sink: str, keys: list[str], merge_every: int, prepare=None, combine=None):
    """Batch writer of a batch-keyed table.  The newest batch may be replayed, so it is never merged."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(prepare(batch) if prepare else batch, sink, batch_id)
        if batch_id and batch_id % merge_every == 0:
            merge_batches(spark, sink, keys, batch_id - 1, combine)

    return write


def _source(spark: SparkSession, table: str, source_dir: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(df_writer, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _add_up(summaries: DataFrame) -> DataFrame:
    """One summary of several: counts and sums per group."""
    sums = [F.sum(c).cast(SUM_MONEY).alias(c) for c in ("summa", "summa_val", "summa_tax_dt", "summa_tax_kt")]
    return summaries.groupBy(*SUMMARY_KEYS).agg(F.sum("n").alias("n"), *sums)


def start_posting_summary_stream(spark: SparkSession, source_dir: str, accounts: DataFrame,
                                 sys_accounts: DataFrame, sink: str, checkpoint: str,
                                 rules: lg.ExportRules = lg.DEFAULT_RULES,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True,
                                 merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the exportable posting summary current as postings arrive.

    Each batch adds the sums of its own postings, under the day they belong to,
    so a posting that arrives days late counts like any other and no state grows
    with the ledger.  Readers and merges add the batches up.  Every batch finds
    its own hot accounts, so one that becomes busy while the stream runs is
    spread over many join tasks from its next batch on.
    """
    def summary(batch: DataFrame) -> DataFrame:
        return lg.posting_summary(lg.postings_exportable(lg.postings_enriched(batch, accounts, sys_accounts), rules))

    stream = _source(spark, "kn_operbook", source_dir, max_files_per_trigger)
    writer = stream.writeStream.outputMode("append").foreachBatch(
        _store(spark, sink, SUMMARY_KEYS, merge_every, summary, _add_up))
    return _start(writer, checkpoint, available_now, "posting_summary_stream")


def read_posting_summary(spark: SparkSession, sink: str) -> DataFrame:
    return _add_up(read_batches(spark, sink))


def start_payment_routing_stream(spark: SparkSession, source_dir: str, kontract: DataFrame,
                                 sink: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True,
                                 merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Route payment messages as they arrive (a stream-static join with the
    contracts); the routing table is upserted by ``esm_id``."""
    stream = _source(spark, "extsysmain", source_dir, max_files_per_trigger)
    routed = pm.payment_routing(stream, kontract)
    writer = routed.writeStream.outputMode("append").foreachBatch(_store(spark, sink, ["esm_id"], merge_every))
    return _start(writer, checkpoint, available_now, "payment_routing_stream")


def read_payment_routing(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(read_batches(spark, sink), ["esm_id"]).select(*pm.ROUTING_COLUMNS)


def start_bureau_events_stream(spark: SparkSession, source_dir: str, credits: DataFrame,
                               event_id: int | None, sink: str, checkpoint: str,
                               active_only: bool = False,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Emit bureau events from the contact change feed as it arrives.

    The event table is the state: each batch's events are anti-joined with
    those of all other batches, so replayed feed rows and restarts add
    nothing, and late rows are dated by their own change time.  The table is
    partitioned by event day, and a batch reads only the days of its own events.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        checkpoint_dir(spark)
        found = ev.bureau_events(batch, credits, event_id, active_only).checkpoint()
        days = [r.bev_event_date for r in found.select("bev_event_date").distinct().collect()]
        if days:
            new = found.join(_events_of_days(spark, sink, days).where(F.col("batch_id") != batch_id),
                             ev.EVENT_KEYS, "left_anti").checkpoint()
            write_batch_partition(new, sink, batch_id, ["bev_event_date"])

    stream = _source(spark, "contdata_log", source_dir, max_files_per_trigger)
    writer = stream.writeStream.outputMode("append").foreachBatch(handle)
    return _start(writer, checkpoint, available_now, "bureau_events_stream")


def _events_of_days(spark: SparkSession, sink: str, days: list | None = None) -> DataFrame:
    events = read_or_empty(spark, sink, StructType.fromDDL(ev.EVENT_SCHEMA + ", batch_id bigint"))
    return events if days is None else events.where(F.col("bev_event_date").isin(days))


def read_bureau_events(spark: SparkSession, sink: str) -> DataFrame:
    return _events_of_days(spark, sink).select(*ev.EVENT_KEYS, "bev_status")


def start_contact_history_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None, available_now: bool = True,
                                 use_rocksdb: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep every contact's version history from a change feed without before-images.

    The changes of each contact and day are the state, kept in the checkpoint
    across batches and restarts.  A late change rewrites its own day, a repeated
    one changes nothing.  :func:`read_contact_history` joins the days to versions.
    """
    if use_rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    days = ev.contact_days(_source(spark, "contdata_log", source_dir, max_files_per_trigger))
    writer = days.writeStream.outputMode("update").foreachBatch(_store(spark, sink, CONTACT_DAY, merge_every))
    return _start(writer, checkpoint, available_now, "contact_history_stream")


def read_contact_history(spark: SparkSession, sink: str) -> DataFrame:
    return ev.contact_versions(latest_by_key(read_batches(spark, sink), CONTACT_DAY))
