"""Keys, links and schema patterns inferred from the data.

Parquet declares no keys, so they are inferred.  A table's primary key is the
smallest set of non-NULL columns that tells all rows apart, the one that comes
first in column order if several are equally small; it is searched level by level from single columns up.  A
foreign key is a set of columns named after another table's key
(``..._from_<x>_id``, ``..._<x>_id``, the key's own name, or its stem as a
word, like ``kob_acc_dt`` for ``acc_id``) whose values lie in that key.
Distinct-count sketches rule out most candidates; the others are tested
exactly, each by one aggregate or one semi-join over the whole tables, all
candidates of a kind in one job.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.operators.relational import running_sum
from lendbook.plans.catalog import lender_tables

FK_MIN_SHARE = 0.9
MAX_KEY_COLUMNS = 4

# Types that keys are made of; amounts, fractions and nested values aren't.
KEY_TYPES = ("tinyint", "smallint", "int", "bigint", "string", "date", "timestamp", "timestamp_ntz")
# Sketches of 2**12 counters err by 1.6 % (standard error): a set of columns whose estimate
# lies this far below the number of rows isn't unique.
_SKETCH_BITS, _UNIQUE_SHARE = 12, 0.9

Keys = dict[str, tuple[str, ...]]  # key columns by table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _column(name: str):
    return F.col(f"`{name}`")


def _distinct_counts(tables: dict[str, DataFrame], sets: dict[str, list[tuple[str, ...]]]) -> dict[tuple, tuple]:
    """Rows, rows without NULL and about how many different values, by table and set of columns.
    One pass over each table's columns, whatever the number of sets."""
    parts = []
    for name, wanted in sets.items():
        if not wanted:
            continue
        measures = []
        for k, columns in enumerate(wanted):
            whole = reduce(lambda a, b: a & b, [_column(c).isNotNull() for c in columns])
            sketch = F.hll_sketch_agg(F.when(whole, F.xxhash64(*[_column(c) for c in columns])), F.lit(_SKETCH_BITS))
            measures.append(F.struct(F.lit(k).alias("k"), F.count_if(whole).alias("filled"),
                                     F.hll_sketch_estimate(sketch).alias("different")))
        parts.append(tables[name].agg(F.count(F.lit(1)).alias("n"), F.array(*measures).alias("sets"))
                     .select(F.lit(name).alias("t"), "n", F.inline("sets")))
    if not parts:
        return {}
    return {(r.t, sets[r.t][r.k]): (r.n, r.filled, r.different) for r in _union(parts).collect()}


def _unique(tables: dict[str, DataFrame], candidates: list[tuple[str, tuple[str, ...]]]) -> set[tuple]:
    """Those candidates that hold no NULL and no combination of values twice, tested exactly."""
    if not candidates:
        return set()
    parts = []
    for k, (name, columns) in enumerate(candidates):
        gap = reduce(lambda a, b: a | b, [_column(c).isNull() for c in columns])
        parts.append(tables[name].groupBy(*[_column(c) for c in columns]).agg(F.count(F.lit(1)).alias("n"))
                     .agg(F.lit(k).alias("k"), F.max("n").alias("most"), F.count_if(gap).alias("gaps")))
    return {candidates[r.k] for r in _union(parts).where("most = 1 and gaps = 0").collect()}


def find_keys(tables: dict[str, DataFrame], max_columns: int = MAX_KEY_COLUMNS) -> Keys:
    """The key of every table that has one of at most ``max_columns`` columns.

    Most tables' first column is their key, so it is tested first.  For the
    others follows a levelwise search: level n tests sets of n columns, of the tables that have
    no smaller key.  Tables whose rows aren't even told apart by all their key
    columns together leave after level 1.  A set can only be unique if its
    columns' distinct counts multiply to the number of rows, and if its own
    distinct count, from a sketch, comes near it; only then is it tested exactly,
    for each table in column order until one set is found.
    """
    usable = {name: [f.name for f in df.schema.fields if f.dataType.simpleString() in KEY_TYPES]
              for name, df in tables.items()}
    found: Keys = dict(_unique(tables, [(name, (columns[0],)) for name, columns in usable.items() if columns]))
    usable = {name: columns for name, columns in usable.items() if name not in found}
    singles = _distinct_counts(tables, {name: [(c,) for c in columns] for name, columns in usable.items()})
    rows = {name: n for (name, _), (n, _, _) in singles.items()}
    different = {(name, columns[0]): d for (name, columns), (n, filled, d) in singles.items() if filled == n > 0}
    usable = {name: [c for c in columns if (name, c) in different] for name, columns in usable.items()}

    def near(name: str, count: float) -> bool:
        return count >= _UNIQUE_SHARE * rows[name]

    open_tables = [name for name, columns in usable.items() if columns]
    for level in range(1, max_columns + 1):
        sets = {}
        for name in open_tables:
            sets[name] = [c for c in combinations(usable[name], level)
                          if near(name, reduce(lambda a, b: a * b, [different[name, x] for x in c], 1.0))]
        if level > 1:
            counts = _distinct_counts(tables, sets)
            sets = {name: [c for c in wanted if near(name, counts[name, c][2])] for name, wanted in sets.items()}
        while sets := {name: wanted for name, wanted in sets.items() if wanted and name not in found}:
            found |= dict(_unique(tables, [(name, wanted.pop(0)) for name, wanted in sets.items()]))
        open_tables = [name for name in open_tables if name not in found]
        if level == 1:
            whole = [(name, tuple(usable[name])) for name in open_tables]
            open_tables = [name for name, _ in _unique(tables, whole)]
    return found


def primary_keys(spark: SparkSession, tables: dict[str, DataFrame], max_columns: int = MAX_KEY_COLUMNS) -> DataFrame:
    """``relation_name, pos, column_name, table_name``: the key columns of every table that has a key."""
    rows = [(name.upper(), pos, column, name) for name, columns in find_keys(tables, max_columns).items()
            for pos, column in enumerate(columns, 1)]
    return spark.createDataFrame(rows, "relation_name string, pos int, column_name string, table_name string")


def _keys_of(pks: DataFrame) -> Keys:
    """Key columns by table; as many rows as the schema has key columns."""
    found: dict[str, list[str]] = {}
    for r in pks.select("table_name", "pos", "column_name").orderBy("table_name", "pos").collect():
        found.setdefault(r.table_name, []).append(r.column_name)
    return {name: tuple(columns) for name, columns in found.items()}


def _refers(column: str, key: str, same_table: bool, composite: bool) -> bool:
    """Whether a column's name suggests that it holds values of a key column."""
    low, key = column.lower(), key.lower()
    stem = key[:-3] if key.endswith("_id") else ""
    by_word = not composite and len(stem) > 1 and stem in low.split("_")[1:]
    return low.endswith("_" + key) or (not same_table and (low == key or by_word))


def _candidates(tables: dict[str, DataFrame], keys: Keys) -> list[tuple[str, tuple, str, tuple]]:
    """(table, columns, referenced table, its key) suggested by names and types."""
    out = []
    for (name, df), (ref_table, key) in product(tables.items(), keys.items()):
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        ref_types = dict(tables[ref_table].dtypes)
        number = ("int", "bigint")
        choices = []
        for part in key:
            fitting = [c for c, t in types.items()
                       if (t in number and ref_types[part] in number or len(key) > 1 and t == ref_types[part])
                       and (c,) != keys.get(name) and (name, c) != (ref_table, part)
                       and (_refers(c, part, name == ref_table, len(key) > 1)
                            or name == ref_table and len(key) == 1 and "parent" in c.lower())]
            choices.append(fitting)
        out += [(name, columns, ref_table, key) for columns in product(*choices) if len(set(columns)) == len(key)]
    return out


def foreign_keys(spark: SparkSession, tables: dict[str, DataFrame], pks: DataFrame,
                 min_share: float = FK_MIN_SHARE) -> DataFrame:
    """Columns whose distinct non-NULL values mostly (``min_share``) lie in the key
    they are named after, one row per column pair, in the key's order:
    ``relation_name, fk_name, column_name, ref_relation, ref_column, pos, share``."""
    schema = ("relation_name string, fk_name string, column_name string, ref_relation string, "
              "ref_column string, pos int, share double")
    cands = _candidates(tables, _keys_of(pks))
    if not cands:
        return spark.createDataFrame([], schema)
    parts = []
    for k, (table, columns, ref_table, key) in enumerate(cands):
        places = [f"v{i}" for i in range(len(key))]
        values = tables[table].select(*[_column(c).alias(v) for c, v in zip(columns, places)]).dropna().distinct()
        ref = tables[ref_table].select(*[_column(c).alias(v) for c, v in zip(key, places)], F.lit(1).alias("hit"))
        parts.append(values.join(ref, places, "left").agg(
            F.lit(k).alias("k"), F.count(F.lit(1)).alias("n"), F.count("hit").alias("m")))
    rows = []
    for r in _union(parts).where("n > 0").collect():
        if r.m >= min_share * r.n:
            table, columns, ref_table, key = cands[r.k]
            name = "_".join(["FK", table, *columns]).upper()
            rows += [(table.upper(), name, c, ref_table.upper(), part, pos, r.m / r.n)
                     for pos, (c, part) in enumerate(zip(columns, key), 1)]
    return spark.createDataFrame(rows, schema)


def catalog_indexes(pks: DataFrame, fks: DataFrame, grouped: bool = False) -> DataFrame:
    """Indexes that do not back a foreign key: the unique key index of every
    keyed table (flat: one row per column; grouped: columns as a list).  An
    index backs a link when both have the same columns in the same order."""
    def columns(df: DataFrame, *by: str) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct("pos", "column_name")))
        return df.groupBy(*by).agg(F.transform(ordered, lambda s: s["column_name"]).alias("columns"))

    indexes = columns(pks, "relation_name").join(
        columns(fks, "relation_name", "fk_name"), ["relation_name", "columns"], "left_anti").select(
        "relation_name", F.concat(F.lit("PK_"), "relation_name").alias("index_name"),
        F.lit("UNIQUE").alias("uniqueness"), "columns")
    if grouped:
        return indexes
    return indexes.select("relation_name", "index_name", "uniqueness", F.posexplode("columns").alias(
        "pos", "column_name")).withColumn("pos", F.col("pos") + 1)


def fk_degree(relations: DataFrame, fks: DataFrame, k: int = 10) -> DataFrame:
    """Outgoing, incoming and total links per table, the k best-linked tables
    marked as hubs, and tables without any link marked as unlinked."""
    fks = fks.where("pos = 1")  # a link of several columns counts once
    out_ = fks.groupBy("relation_name").agg(F.count(F.lit(1)).alias("out_links"))
    in_ = fks.groupBy(F.col("ref_relation").alias("relation_name")).agg(
        F.count(F.lit(1)).alias("in_links"))
    deg = (relations.select("relation_name").distinct()
           .join(out_, "relation_name", "left").join(in_, "relation_name", "left")
           .select("relation_name", F.coalesce("out_links", F.lit(0)).alias("out_links"),
                   F.coalesce("in_links", F.lit(0)).alias("in_links")))
    deg = deg.withColumn("total_links", F.col("out_links") + F.col("in_links"))
    hubs = (deg.where(F.col("total_links") > 0)
            .orderBy(F.col("total_links").desc(), F.col("relation_name")).limit(k)
            .select("relation_name", F.lit(True).alias("is_hub")))
    return (deg.join(hubs, "relation_name", "left")
            .select("relation_name", "out_links", "in_links", "total_links",
                    F.coalesce("is_hub", F.lit(False)).alias("is_hub"),
                    (F.col("total_links") == 0).alias("unlinked")))


def nested_sets(tables: dict[str, DataFrame]) -> list[tuple[str, str, str]]:
    """Pairs of number columns that hold a tree as nested intervals: (table, left, right).

    Names play no part.  A pair qualifies if left is below right in every row, no
    end occurs twice, some interval lies within another and none overlap in
    part.  The last two follow from the depth at each end, the number of
    intervals open there: an interval is well nested when it closes at the depth
    at which it opened.
    """
    parts, pairs = [], []
    for name, df in tables.items():
        numbers = [c for c, t in df.dtypes if t in ("int", "bigint")]
        ordered = [(a, b) for a, b in product(numbers, numbers) if a != b]
        if ordered:
            parts.append(df.agg(F.count(F.lit(1)).alias("n"), F.array(
                *[F.count_if(_column(a) < _column(b)) for a, b in ordered]).alias("below"))
                .withColumn("first", F.lit(len(pairs))))
            pairs += [(name, a, b) for a, b in ordered]
    if not parts:
        return []
    likely = [pairs[r["first"] + k] for r in _union(parts).where("n > 1").collect()
              for k, below in enumerate(r.below) if below == r.n]
    columns = {name: sorted({(c,) for t, *pair in likely for c in pair if t == name}) for name in tables}
    counts = _distinct_counts(tables, columns)  # most lookalikes hold a value many times
    likely = [(name, *pair) for name, *pair in likely
              if all(counts[name, (c,)][2] >= _UNIQUE_SHARE * counts[name, (c,)][0] for c in pair)]
    ends = {pair: tables[pair[0]].select(_column(pair[1]).cast("long").alias("low"), F.inline(F.array(
        F.struct(_column(pair[1]).cast("long").alias("at"), F.lit(1).alias("step")),
        F.struct(_column(pair[2]).cast("long").alias("at"), F.lit(-1).alias("step"))))) for pair in likely}
    numbered = {str(k): ends[pair] for k, pair in enumerate(likely)}
    found = []
    for pair in [likely[int(k)] for k, _ in _unique(numbered, [(k, ("at",)) for k in numbered])]:
        level = running_sum(ends[pair], "at", "step", "depth").withColumn(
            "depth", F.when(F.col("step") > 0, F.col("depth") - 1).otherwise(F.col("depth")))
        nesting = level.groupBy("low").agg(F.min("depth").alias("a"), F.max("depth").alias("b")).agg(
            F.bool_and(F.col("a") == F.col("b")).alias("whole"), F.max("b").alias("deepest")).first()
        if nesting.whole and nesting.deepest > 0:
            found.append(pair)
    return sorted(found)


def schema_patterns(spark: SparkSession, tables: dict[str, DataFrame], pks: DataFrame,
                    fks: DataFrame) -> DataFrame:
    """Polymorphic object-kind tables and the tables each kind points to,
    self-referencing tables, and nested-set tables (:func:`nested_sets`).

    A ``<p>_object_kind`` column paired with ``<p>_object_id`` is polymorphic;
    for each kind value the target is the keyed table holding the most of
    its ids.
    """
    rows_schema = "relation_name string, pattern string, target string"
    parts = [fks.where((F.col("relation_name") == F.col("ref_relation")) & (F.col("pos") == 1)).select(
        "relation_name", F.lit("self_reference").alias("pattern"),
        F.concat_ws(".", "ref_relation", "ref_column").alias("target"))]
    keys = [(name, columns[0]) for name, columns in _keys_of(pks).items() if len(columns) == 1]
    for name, df in tables.items():
        cols = {c.lower(): c for c in df.columns}
        for low, col in cols.items():
            if low.endswith("_object_kind"):
                id_col = cols.get(low[: -len("_object_kind")] + "_object_id")
                if id_col is None:
                    continue
                pairs = df.select(F.col(f"`{col}`").alias("kind"), F.col(f"`{id_col}`").alias("v")) \
                    .where(F.col("v").isNotNull()).distinct()
                hits = None
                for t, kc in keys:
                    h = (pairs.join(tables[t].select(F.col(f"`{kc}`").alias("v")).distinct(), "v")
                         .groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("target", F.lit(t.upper())))
                    hits = h if hits is None else hits.unionByName(h)
                if hits is None:
                    continue
                best = hits.groupBy("kind").agg(F.max(F.struct("n", "target")).alias("b"))
                parts.append(best.select(
                    F.lit(name.upper()).alias("relation_name"),
                    F.concat(F.lit("polymorphic:"), F.lit(col), F.lit("="),
                             F.col("kind").cast("string")).alias("pattern"),
                    F.col("b.target").alias("target")))
    trees = [(name.upper(), "nested_set", f"{left},{right}") for name, left, right in nested_sets(tables)]
    parts.append(spark.createDataFrame(trees, rows_schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- jobs over a folder


def _keys(spark, base_dir):
    tables = lender_tables(spark, base_dir)
    return tables, primary_keys(spark, tables)


def run_catalog_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    _, pks = _keys(spark, base_dir)
    return pks.select("relation_name", "pos", "column_name")


def run_catalog_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, pks = _keys(spark, base_dir)
    return foreign_keys(spark, tables, pks)


def run_catalog_indexes(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, pks = _keys(spark, base_dir)
    return catalog_indexes(pks, foreign_keys(spark, tables, pks))


def run_fk_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, pks = _keys(spark, base_dir)
    rel = spark.createDataFrame([(t.upper(),) for t in tables], "relation_name string")
    return fk_degree(rel, foreign_keys(spark, tables, pks))


def run_schema_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, pks = _keys(spark, base_dir)
    return schema_patterns(spark, tables, pks, foreign_keys(spark, tables, pks))
