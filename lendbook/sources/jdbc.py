"""Snapshots of the live database over JDBC, split by key ranges.

Each table is read by many tasks at once: the key column's bounds are
fetched with a pushed-down aggregate query, and Spark issues one range
query per partition (``partitionColumn`` / ``lowerBound`` / ``upperBound``
/ ``numPartitions``).  The snapshot is written as Parquet, one dataset per
table, and the catalog and sample jobs then read the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, charset: str | None = None,
                 fetch_size: int = 10000) -> dict:
    opts = {"url": url, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    if charset is not None:
        opts["charSet"] = charset
    return opts


def key_bounds(spark: SparkSession, options: dict, table: str, key: str) -> tuple:
    """(min, max, count) of the key, computed by the database."""
    q = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table}"
    row = spark.read.format("jdbc").options(**options).option("query", q).load().first()
    return row[0], row[1], row[2]


def read_partitioned(spark: SparkSession, options: dict, table: str, key: str | None,
                     rows_per_partition: int = 1_000_000, max_partitions: int = 4096) -> DataFrame:
    """Read a table with one range query per partition of its integer key;
    without a key the table is read by one task."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if key is None:
        return reader.load()
    lo, hi, n = key_bounds(spark, options, table, key)
    if lo is None:
        return reader.load()
    parts = max(1, min(max_partitions, -(-int(n) // rows_per_partition)))
    return (reader.option("partitionColumn", key).option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1)).option("numPartitions", str(parts)).load())


def snapshot_tables(spark: SparkSession, options: dict, tables: dict[str, str | None],
                    out_dir: str) -> DataFrame:
    """Copy every table (name -> key column or None) to ``out_dir/<name>.parquet``;
    returns one outcome row per table, a failed table not stopping the rest."""
    outcome = []
    for name, key in tables.items():
        try:
            df = read_partitioned(spark, options, name, key)
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name.lower()}.parquet")
            outcome.append((name, "ok", None))
        except Exception as exc:
            outcome.append((name, "failed", str(exc).splitlines()[0][:500]))
    return spark.createDataFrame(outcome, "table_name string, status string, error string")
