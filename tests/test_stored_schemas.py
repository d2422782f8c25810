"""Catalog and samples follow the files, in any time zone of the driver."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from lendbook.plans import catalog, sampling
from lendbook.session import work_dir
from lendbook.sources.tables import TABLES, read_table


def test_changed_columns_show(spark, data_dir):
    folder = work_dir(spark, "changed")
    for name in TABLES:
        if name != "routine_sources":
            read_table(spark, data_dir, name).limit(5).write.parquet(f"{folder}/{name}.parquet")
    (read_table(spark, data_dir, "kontract").limit(5).drop("k_pr_code").withColumn("k_note", F.lit("new"))
     .write.parquet(f"{folder}/changed.parquet"))
    tables = catalog.lender_tables(spark, folder, ["changed"])
    names = [r.column_name for r in catalog.table_columns(spark, tables).orderBy("pos").collect()]
    assert names[-1] == "k_note" and "k_pr_code" not in names
    # The routine catalog is missing here; the other tables are exported all the same.
    found = {r.relation_name: r.status for r in sampling.run_catalog_export(spark, folder).collect()}
    assert found.pop("ROUTINE_SOURCES") == "failed" and set(found.values()) == {"ok"}


def test_samples_do_not_depend_on_the_time_zone(spark, monkeypatch):
    rows = [(k, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=k)) for k in range(500)]
    df = spark.createDataFrame(rows, "id long, changed timestamp_ntz")
    before = os.environ.get("TZ")
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        assert sampling._dump_one(df, "t", "changed", 100, False).count() == 100
    finally:
        monkeypatch.undo()
        time.tzset()
    assert os.environ.get("TZ") == before
