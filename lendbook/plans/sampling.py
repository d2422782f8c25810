"""Masked samples, text dumps, row counts and column profiles of every table.

Per table the work is one Spark job over that table (a top-N, a limit, a
count or one aggregate over all its columns); only table and column names
and per-table numbers reach the driver.  Tables are handled in batches so a
catalog with very many tables still plans quickly, and a table that cannot
be read is recorded and the others continue.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendbook.functions.core import render_blob
from lendbook.plans.catalog import lender_columns, lender_tables, table_columns
from lendbook.session import work_dir
from lendbook.sources.sinks import write_csv
from lendbook.sources.tables import TABLES

log = logging.getLogger(__name__)

# Column-name fragments that mark personal or financial data in the text
# dump (matched as case-insensitive substrings).
SENSITIVE_SQL = (
    "passport", "паспорт", "snils", "снилс", "inn", "инн", "card", "карт", "phone", "телефон",
    "email", "почта", "address", "адрес", "account", "счет", "счёт", "iban", "fio", "фио",
    "surname", "фамил", "name", "имя", "отчеств", "birth", "рожд", "salary", "зарплат",
    "доход", "balance", "баланс", "sum", "сумм", "amount")

# The list used by the CSV export.
SENSITIVE_PYTHON = (
    "passport", "pasport", "паспорт", "snils", "снилс", "inn", "инн", "card", "карт",
    "phone", "телефон", "tel", "email", "e_mail", "почта", "address", "адрес",
    "account", "счет", "счёт", "iban", "rs", "ks", "fio", "фио", "surname", "фамил", "фамилия",
    "name", "имя", "отчество", "patronymic", "birth", "рожден", "dob",
    "salary", "зарплат", "доход", "income", "balance", "баланс", "sum", "сумма", "amount")

# Tables of the database itself and of its tools.
SYSTEM_PREFIXES = ("RDB$", "MON$", "UX$")

MASKED = "*** MASKED ***"
TEXT_LIMIT = 300
DUMP_ROWS = 100
EXPORT_ROWS = 1000
BATCH_TABLES = 50


def name_flag(name: Column, fragments: Iterable[str]) -> Column:
    lowered = F.lower(name)
    expr = F.lit(False)
    for frag in fragments:
        expr = expr | lowered.contains(frag.lower())
    return expr


def is_sensitive(name: str, fragments: Iterable[str]) -> bool:
    low = name.lower()
    return any(f.lower() in low for f in fragments)


def sensitive_columns(columns: DataFrame) -> DataFrame:
    """Every column flagged under the dump's and the export's name lists."""
    return columns.select(
        "table_name", "column_name",
        name_flag(F.col("column_name"), SENSITIVE_SQL).alias("flagged_sql"),
        name_flag(F.col("column_name"), SENSITIVE_PYTHON).alias("flagged_python"))


def _score(name: Column) -> Column:
    up = F.upper(name)

    def any_of(words):
        e = F.lit(False)
        for w in words:
            e = e | up.contains(w)
        return e
    return (F.when(any_of(["ИЗМЕН", "ОБНОВ", "MODIF", "UPDATE"]), 3)
            .when(any_of(["СОЗДАН", "CREATE", "ДАТА", "DATE"]), 2).otherwise(1))


def freshness_column(columns: DataFrame) -> DataFrame:
    """The column that best tells how recent a row is, and why.

    Only date and timestamp columns compete; the highest name score wins,
    ties go to the earliest column; without candidates the first column is
    used (the files declare no keys).
    """
    cand = columns.where(F.col("kind").isin("date", "timestamp")).withColumn(
        "score", _score(F.col("column_name")))
    best = cand.groupBy("table_name").agg(
        F.max(F.struct(F.col("score"), (-F.col("pos")).alias("npos"), F.col("column_name")))
        .alias("b")).select("table_name", F.col("b.column_name").alias("column_name"),
                            F.concat(F.lit("score"), F.col("b.score").cast("string")).alias("rule"))
    first = columns.where(F.col("pos") == 1).select(
        "table_name", F.col("column_name").alias("first_col"))
    return first.join(best, "table_name", "left").select(
        "table_name", F.coalesce("column_name", "first_col").alias("column_name"),
        F.coalesce("rule", F.lit("first_column")).alias("rule"))


def render_cell(df: DataFrame, field: T.StructField, masked: bool) -> Column:
    """Text of one cell in the dump format."""
    c = F.col(f"`{field.name}`")
    dt_ = field.dataType
    if masked:
        return F.lit(MASKED)
    if isinstance(dt_, T.StringType):
        text = F.substring(c, 1, TEXT_LIMIT)
    elif isinstance(dt_, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dt_, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dt_, T.BinaryType):
        return F.lit("<BLOB>")
    elif isinstance(dt_, (T.StructType, T.ArrayType, T.MapType)):
        return F.when(c.isNull(), F.lit("<NULL>")).otherwise(F.lit("<STRUCT>"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("<NULL>"))


def serialize_rows(df: DataFrame, mask: bool = True, fragments=SENSITIVE_SQL) -> DataFrame:
    """Every row as one pipe-separated line (``first`` is the first column)."""
    cells = [render_cell(df, f, mask and is_sensitive(f.name, fragments)) for f in df.schema.fields]
    first = df.schema.fields[0].name
    return df.select(F.col(f"`{first}`").alias("first"), F.concat_ws("|", *cells).alias("row_text"))


def _open(sources: dict) -> tuple[dict, list]:
    opened, failed = {}, []
    for name, src in sources.items():
        try:
            opened[name] = src() if callable(src) else src
        except Exception as error:
            log.warning("table %s cannot be opened: %s", name, error)
            failed.append(name)
    return opened, failed


def _in_parallel(fn, items, workers: int):
    """Run one Spark job per item from a few driver threads, so many small
    tables keep the cluster busy; results come back in item order."""
    from concurrent.futures import ThreadPoolExecutor
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def _bound(text, field: T.StructField) -> Column | None:
    """A sort key as a literal of its column's own type.  It travels as text, as
    a Python timestamp would be shifted by the driver's time zone."""
    return None if text is None else F.lit(text).cast(field.dataType)


def _not_after(key: Column, bound: Column | None, desc: bool) -> Column:
    """``key`` sorts no later than ``bound`` (NULLs last, either direction)."""
    if bound is None:
        return F.lit(True)
    better = (key > bound) if desc else (key < bound)
    return key.isNotNull() & (better | (key == bound))


def _dump_one(df: DataFrame, table: str, sort_col: str, n: int, mask: bool) -> DataFrame:
    """DATA rows of one table: the n newest, ties by first column, then text.

    The n-th (sort, first) key is found on those two columns alone; only
    rows not after it (the top n plus ties on the boundary) are rendered to
    text, so the cost of rendering does not grow with the table.
    """
    names = [f.name for f in df.schema.fields]
    first = names[0]
    keyed = df.select(F.col(f"`{sort_col}`").alias("_sort"), F.col(f"`{first}`").alias("_first"),
                      *[F.col(f"`{c}`") for c in names])
    order = [F.col("_sort").desc_nulls_last(), F.col("_first").asc_nulls_last()]
    # At most n keys reach the driver.
    top_keys = (keyed.select("_sort", "_first").orderBy(*order).limit(n)
                .select(F.col("_sort").cast("string"), F.col("_first").cast("string")).collect())
    if top_keys:
        last_sort = _bound(top_keys[-1][0], df.schema[sort_col])
        last_first = _bound(top_keys[-1][1], df.schema[first])
        s_col, f_col = F.col("_sort"), F.col("_first")
        if last_sort is None:
            cand = s_col.isNotNull() | _not_after(f_col, last_first, desc=False)
        else:
            cand = (_not_after(s_col, last_sort, desc=True)
                    & ~((s_col == last_sort) & ~_not_after(f_col, last_first, desc=False)))
        keyed = keyed.where(cand)
    cells = [render_cell(df, f, mask and is_sensitive(f.name, SENSITIVE_SQL)) for f in df.schema.fields]
    rows = keyed.select("_sort", "_first", F.concat_ws("|", *cells).alias("row_text"))
    top = rows.orderBy(*order, F.col("row_text").asc()).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    return top.select(
        F.lit(table).alias("table_name"), F.lit("DATA").alias("row_type"),
        (F.row_number().over(Window.orderBy(*order, F.col("row_text").asc())) + 2)
        .cast("int").alias("seq"),
        "row_text")


def _dump_heads(spark: SparkSession, tables: dict[str, DataFrame], names, sort_cols) -> DataFrame:
    rows = []
    for t in names:
        rows.append((t, "HEADER", 1, "|".join(f.name for f in tables[t].schema.fields)))
        rows.append((t, "SORTBY", 2, sort_cols[t]))
    return spark.createDataFrame(rows, "table_name string, row_type string, seq int, row_text string")


def sample_dump(spark: SparkSession, tables: dict[str, DataFrame], out: str, n: int = DUMP_ROWS,
                mask: bool = True, batch_size: int = BATCH_TABLES, workers: int = 8) -> DataFrame:
    """HEADER, SORTBY and the newest n DATA rows of every table as text rows.

    DATA rows are the n rows with the largest sort-column value (NULLs
    last), ties by the first column, then the row text; ranking reads real
    values even of masked columns.  Each batch of tables is one union
    written to ``out``, so plans stay small however many tables there are.
    """
    cols = table_columns(spark, tables)
    sort_cols = {r.table_name: r.column_name for r in freshness_column(cols).collect()}
    names = list(tables)
    for i in range(0, len(names), batch_size):
        chunk = names[i:i + batch_size]
        batch = _dump_heads(spark, tables, chunk, sort_cols)
        parts = _in_parallel(lambda t: _dump_one(tables[t], t, sort_cols[t], n, mask), chunk, workers)
        for part in parts:
            batch = batch.unionByName(part)
        # A batch holds at most batch_size * (n + 2) rows: one file is enough.
        batch.coalesce(1).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def mask_typed(df: DataFrame, fragments=SENSITIVE_PYTHON, mask_dates: bool = False) -> DataFrame:
    """Mask flagged columns keeping their types: strings become up to eight
    asterisks ('' and NULL unchanged), numbers and booleans zero, binary
    '***'; dates and timestamps pass unchanged unless ``mask_dates``."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType
        if not is_sensitive(f.name, fragments):
            out.append(c)
            continue
        if isinstance(t, T.StringType):
            e = F.when(c.isNull() | (c == ""), c).otherwise(F.repeat(F.lit("*"), F.least(F.length(c), F.lit(8))))
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                            T.FloatType, T.DoubleType)):
            e = F.when(c.isNull(), c).otherwise(F.lit(0).cast(t))
        elif isinstance(t, T.BooleanType):
            e = F.when(c.isNull(), c).otherwise(F.lit(False))
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            e = F.lit(None).cast(t) if mask_dates else c
        elif isinstance(t, T.BinaryType):
            e = F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.lit("***"))
        else:
            e = F.when(c.isNull(), c).otherwise(F.lit("***"))
        out.append(e.alias(f.name))
    return df.select(*out)


def select_tables(sources: dict, prefix: str = "", names: Collection[str] | None = None,
                  exclude_prefixes: Sequence[str] = SYSTEM_PREFIXES) -> dict:
    """The tables to export: those that begin with ``prefix`` and, if ``names`` are
    given, are among them, in any case; never those with an excluded prefix."""
    wanted = None if names is None else {n.strip().upper() for n in names}
    excluded = tuple(p.upper() for p in exclude_prefixes)
    return {name: source for name, source in sources.items()
            if name.upper().startswith(prefix.upper()) and not name.upper().startswith(excluded)
            and (wanted is None or name.upper() in wanted)}


def _csv_ready(df: DataFrame, text_blobs: Collection[str] = ()) -> DataFrame:
    """Complex values as JSON text, binary as its size or, for ``text_blobs``, as
    text, so CSV can hold them."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            out.append(F.to_json(c).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            out.append(render_blob(c, f.name in text_blobs).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def export_samples(spark: SparkSession, sources: dict, out: str, n: int = EXPORT_ROWS,
                   mask: bool = True, workers: int = 8, text_blobs: Collection[str] = ()) -> DataFrame:
    """Write up to n rows of every table as ';'-separated CSV, one folder per
    table; returns the manifest (rows written and 'ok', or 0 and 'failed').

    ``sources`` maps a table name to a DataFrame or to a callable giving
    one, so a table that cannot even be opened is recorded too.  ``text_blobs``
    names the binary columns that hold text.  Tables are
    written by concurrent jobs; the written row counts (at most n per table)
    come from one job over all tables.
    """
    opened, failed = _open(sources)

    def write(name):
        try:
            sample = opened[name].limit(n)
            if mask:
                sample = mask_typed(sample)
            write_csv(_csv_ready(sample, text_blobs), f"{out}/{name}")
            return name, True
        except Exception as error:
            log.warning("sample of table %s failed: %s", name, error)
            return name, False

    status = dict(_in_parallel(write, list(opened), workers))
    written = {}
    ok = [t for t in opened if status.get(t)]
    if ok:
        parts = [opened[t].limit(n).select(F.lit(t).alias("t"), F.lit(1).alias("one")) for t in ok]
        union = parts[0]
        for p_ in parts[1:]:
            union = union.unionByName(p_)
        written = {r.t: r.n for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    manifest = [(t, written.get(t, 0), "ok") if status.get(t) else (t, 0, "failed") for t in opened]
    manifest += [(t, 0, "failed") for t in failed]
    return spark.createDataFrame(manifest, "table_name string, rows_written bigint, status string")


def table_row_counts(spark: SparkSession, sources: dict, out: str | None = None) -> DataFrame:
    """Exact row count of every table, NULL when it cannot be read.

    All counts run as one job (each table an aggregate of its own); only if
    that job fails are tables counted one by one to isolate the failure.
    When ``out`` is given a tab-separated 'name<TAB>count' file ordered by
    name is written there.
    """
    frames, failed = _open(sources)
    counts: dict[str, int | None] = {n: None for n in failed}
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n"))
             for name, df in frames.items()]
    try:
        if parts:
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            counts.update({r.table_name: r.n for r in union.collect()})
    except Exception:
        for name, df in frames.items():
            try:
                counts[name] = df.count()
            except Exception:
                counts[name] = None
    result = spark.createDataFrame(sorted(counts.items()), "table_name string, n bigint")
    if out is not None:
        (result.orderBy("table_name").coalesce(1)
         .select(F.concat_ws("\t", "table_name", F.coalesce(F.col("n").cast("string"), F.lit("")))
                 .alias("value"))
         .write.mode("overwrite").text(out))
    return result


def _sketch_input(field: T.StructField) -> Column:
    """Column as a type the HLL sketch takes (ints, longs, strings), keeping
    distinct stored values distinct.  The sketch skips empty strings, so text
    gets a one-character prefix: '' stays a value of its own."""
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.IntegerType, T.LongType)):
        return c
    if isinstance(t, (T.ByteType, T.ShortType)):
        return c.cast("int")
    if isinstance(t, T.BinaryType):
        text = F.hex(c)
    elif isinstance(t, (T.StructType, T.ArrayType, T.MapType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.concat(F.lit("v"), text)


def column_profile(df: DataFrame, table: str, lg_k: int = 14) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every column of one
    table in one aggregate.  Each column keeps one HLL sketch (2^lg_k
    buckets, about 0.8% relative error at 14) that merges across tasks."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_k)).alias(f"_d{i}")]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', _nn{i}, _d{i}" for i, f in enumerate(df.schema.fields))
    long = one.selectExpr("_rows", f"stack({len(df.schema.fields)}, {stack}) AS (column_name, nn, d)")
    return long.select(F.lit(table).alias("table_name"), "column_name",
                       F.col("_rows").alias("rows"), (F.col("_rows") - F.col("nn")).alias("nulls"),
                       F.col("d").cast("double").alias("approx_distinct"))


def column_profile_approx(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    parts = [column_profile(df, name, lg_k) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_export(spark: SparkSession, sources: dict, routines, out_root: str,
                   n: int = EXPORT_ROWS, mask: bool = False, count_rows: bool = True) -> DataFrame:
    """The full export run into a fresh folder under ``out_root``: Markdown
    metadata, routine source listings, CSV samples and row counts, with one
    outcome row per table.  ``routines`` is the routine catalog or a callable
    that gives it; without it the run goes on, only without source listings."""
    from lendbook.plans.catalog import (catalog_dictionary, catalog_sources, sink_source_listing,
                                        write_source_listing)
    run = f"{out_root.rstrip('/')}/run-{dt.datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    opened, failed = _open(sources)
    cols = table_columns(spark, opened)
    (catalog_dictionary(cols).orderBy("relation_name").coalesce(1)
     .select(F.col("markdown").alias("value")).write.text(f"{run}/metadata"))
    for found in _open({"routine_sources": routines})[0].values():
        write_source_listing(sink_source_listing(catalog_sources(found)), f"{run}/sources")
    manifest = export_samples(spark, opened, f"{run}/data", n, mask)
    counts = table_row_counts(spark, opened, f"{run}/row_counts") if count_rows else None
    rows = []
    man = {r.table_name: (r.rows_written, r.status) for r in manifest.collect()}
    cnt = {r.table_name: r.n for r in counts.collect()} if counts is not None else {}
    widths = {name: len(df.schema.fields) for name, df in opened.items()}
    for name in sources:
        if name in failed or man.get(name, (0, "failed"))[1] == "failed":
            rows.append((name.upper(), None, None, None, "failed"))
        else:
            rows.append((name.upper(), widths[name], cnt.get(name), man[name][0], "ok"))
    return spark.createDataFrame(
        rows, "relation_name string, n_columns int, row_count bigint, rows_written bigint, status string")


# ------------------------------------------------------- jobs over a folder


def _sources(spark: SparkSession, base_dir: str) -> dict:
    from lendbook.sources.tables import read_table
    return select_tables({n: (lambda n=n: read_table(spark, base_dir, n, declared=False)) for n in TABLES})


def run_sensitive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensitive_columns(lender_columns(spark, base_dir))


def run_freshness_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return freshness_column(lender_columns(spark, base_dir))


def run_serialize_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return serialize_rows(lender_tables(spark, base_dir, ["kn_operbook"])["kn_operbook"])


def run_sample_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_dump(spark, lender_tables(spark, base_dir), work_dir(spark, "dump") + "/rows")


def run_export_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_samples(spark, _sources(spark, base_dir), work_dir(spark, "samples"))


def run_table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_row_counts(spark, _sources(spark, base_dir), work_dir(spark, "counts") + "/tsv")


def run_column_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile_approx(lender_tables(spark, base_dir))


def run_catalog_export(spark: SparkSession, base_dir: str) -> DataFrame:
    from lendbook.sources.tables import read_table
    return catalog_export(spark, _sources(spark, base_dir),
                          lambda: read_table(spark, base_dir, "routine_sources"), work_dir(spark, "export"))
