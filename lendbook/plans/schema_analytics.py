"""Analytics over the routine and table catalog: call graph and its closure,
routines touching hub tables, procedure categories, export differences,
name search, inferred keys and links, schema patterns and code blocks of
documentation pages.

Source texts are tokenised with JVM regular expressions
(``regexp_extract_all``); matching names against the catalog is a join, and
short fixed lists (hubs, prefixes) are array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.operators import text_index
from lendbook.operators.graph import closure
from lendbook.plans.catalog import lender_columns
from lendbook.session import work_dir
from lendbook.sources.tables import read_table

IDENT = r"[\p{L}\p{Nd}_$]+"
# Procedure calls: EXECUTE PROCEDURE x, and selects from a procedure: FROM x(.
CALL_PATTERNS = [
    r"(?i)(?<![\p{L}\p{Nd}_$])EXECUTE +PROCEDURE +(" + IDENT + ")",
    r"(?i)(?<![\p{L}\p{Nd}_$])FROM +(" + IDENT + r") *\(",
]

# Hub tables of the loan book and the ledger.
HUB_TABLES = ("KONTRACT", "KONTSTATE", "KNCLIENT", "KNAKTLIST", "OPERKRED", "KN_OPERBOOK",
              "REF_ACCOUNT", "OPERLIST", "EXTSYSMAIN", "CONTDATA")

# Name prefixes of procedure categories, in priority order.
CATEGORY_PREFIXES = ("RPT_", "LN_", "PAY_", "LED_")


def _catalog(routines: DataFrame, catalog_id: str) -> DataFrame:
    return routines.where(F.col("catalog_id") == catalog_id).withColumn(
        "name", F.trim("routine_name"))


def routine_call_graph(routines: DataFrame, catalog_id: str = "prod") -> DataFrame:
    """Distinct (caller, callee) edges from calls in the callers' sources to
    procedures of the same catalog (names compared ignoring case)."""
    r = _catalog(routines, catalog_id)
    called = r.where(F.col("routine_source").isNotNull()).select(
        F.col("name").alias("caller"),
        F.explode(F.array_union(*[F.regexp_extract_all("routine_source", F.lit(p), 1)
                                  for p in CALL_PATTERNS])).alias("x"))
    procs = r.where(F.col("routine_kind") == "PROCEDURE").select(
        F.upper("name").alias("key"), F.col("name").alias("callee")).distinct()
    return (called.select("caller", F.upper("x").alias("key")).distinct()
            .join(procs, "key").select("caller", "callee").distinct())


def routine_call_closure(edges: DataFrame) -> DataFrame:
    """Every routine reachable from each caller through one or more calls,
    with the fewest hops; a routine on a cycle reaches itself."""
    reached = closure(edges.select(F.col("caller").alias("src"), F.col("callee").alias("dst")))
    return reached.select(F.col("src").alias("caller"), F.col("dst").alias("callee"), F.col("steps").alias("hops"))


def table_change_impact(routines: DataFrame, calls: DataFrame, catalog_id: str = "prod") -> DataFrame:
    """Routines that a change to a table can affect: those that name it in their
    source as a whole word or stand on it (0 hops), and all that call these,
    directly or through others, with the fewest calls between.  ``calls`` is
    the result of :func:`routine_call_closure`."""
    r = _catalog(routines, catalog_id).withColumn("relation", F.upper(F.trim("relation_name")))
    tables = r.where("relation != ''").select(F.col("relation").alias("table_name")).distinct()
    words = F.transform(F.regexp_extract_all("routine_source", F.lit(IDENT), 0), lambda w: F.upper(w))
    named = F.array_distinct(F.concat(F.coalesce(words, F.array().cast("array<string>")), F.array("relation")))
    uses = (r.select(F.col("name").alias("routine_name"), F.explode(named).alias("table_name"))
            .join(tables, "table_name").distinct())
    callers = calls.join(uses.withColumnRenamed("routine_name", "callee"), "callee").select(
        "table_name", F.col("caller").alias("routine_name"), "hops")
    return (uses.withColumn("hops", F.lit(0)).unionByName(callers)
            .groupBy("table_name", "routine_name").agg(F.min("hops").alias("hops")))


def routines_near_hubs(routines: DataFrame, hubs=HUB_TABLES, min_hubs: int = 2, k: int = 14,
                       catalog_id: str = "prod") -> DataFrame:
    """Routines whose source names at least ``min_hubs`` hub tables as whole
    words (case ignored); the k touching most, ties by name."""
    r = _catalog(routines, catalog_id).where(F.col("routine_source").isNotNull())
    words = F.array_distinct(F.transform(F.regexp_extract_all("routine_source", F.lit(IDENT), 0),
                                         lambda w: F.upper(w)))
    hub_arr = F.array(*[F.lit(h.upper()) for h in hubs])
    counted = r.select("name", F.col("routine_kind").alias("kind"),
                       F.size(F.array_intersect(words, hub_arr)).cast("int").alias("hubs"))
    return (counted.where(F.col("hubs") >= min_hubs)
            .orderBy(F.col("hubs").desc(), F.col("name").asc()).limit(k))


def routine_categories(routines: DataFrame, prefixes=CATEGORY_PREFIXES, min_size: int = 5,
                       catalog_id: str = "prod") -> DataFrame:
    """Procedures grouped by listed name prefix, else by their own prefix
    when it is common enough, else 'other'; with parameter counts."""
    p = (_catalog(routines, catalog_id).where(F.col("routine_kind") == "PROCEDURE")
         .select(F.upper("name").alias("uname"), "param_count"))
    pos = F.instr("uname", "_")
    p = p.withColumn("own", F.when(pos > 0, F.substring("uname", F.lit(1), pos)))
    sizes = p.where(F.col("own").isNotNull()).groupBy("own").agg(F.count(F.lit(1)).alias("_n"))
    listed = None
    for pre in prefixes:
        test = F.col("uname").startswith(pre)
        listed = F.when(test, F.lit(pre)) if listed is None else listed.when(test, F.lit(pre))
    cat = F.coalesce(listed, F.when(F.col("_n") >= min_size, F.col("own")), F.lit("other"))
    return (p.join(sizes, "own", "left").withColumn("category", cat)
            .groupBy("category").agg(F.count(F.lit(1)).alias("routines"),
                                     F.avg("param_count").alias("avg_params"),
                                     F.max("param_count").cast("int").alias("max_params")))


def catalog_diff(routines: DataFrame, left: str = "prod", right: str = "copy") -> DataFrame:
    """Routines in only one of two exports or in both, and whether the
    source changed (two NULL sources are equal)."""
    def side(cid, tag):
        return (routines.where(F.col("catalog_id") == cid)
                .select(F.col("routine_kind").alias("kind"), F.trim("routine_name").alias("name"),
                        F.col("routine_source").alias(f"src_{tag}")).distinct()
                .withColumn(f"in_{tag}", F.lit(True)))
    a, b = side(left, "a"), side(right, "b")
    j = a.join(b, ["kind", "name"], "full")
    both = F.coalesce("in_a", F.lit(False)) & F.coalesce("in_b", F.lit(False))
    return j.select("kind", "name",
                    F.when(both, "both").when(F.col("in_a"), f"only_{left}")
                    .otherwise(f"only_{right}").alias("side"),
                    F.when(both, F.col("src_a").eqNullSafe(F.col("src_b"))).alias("same_source"))


def catalog_search(routines: DataFrame, columns: DataFrame, text: str,
                   catalog_id: str = "prod") -> DataFrame:
    """Routine names and 'table.column' names containing ``text``, case ignored."""
    needle = text.lower()
    names = _catalog(routines, catalog_id).select(F.col("routine_kind").alias("object_kind"),
                                                  F.col("name"))
    cols = columns.select(F.lit("COLUMN").alias("object_kind"),
                          F.concat_ws(".", "table_name", "column_name").alias("name"))
    objects = names.unionByName(cols)
    return objects.where(F.lower("name").contains(needle)).distinct()


def source_search(routines: DataFrame, index: str, text: str) -> DataFrame:
    """Routines whose name or source contains ``text``, case ignored, and how many
    of their kind do.  ``index`` is where :func:`write_source_index` put the index."""
    found = text_index.find(_searchable(routines), "id", index, text)
    kinds = found.groupBy("routine_kind").agg(F.count(F.lit(1)).alias("of_kind"))
    return found.join(kinds, "routine_kind").select(
        "catalog_id", F.col("routine_kind").alias("object_kind"), "name",
        F.array_contains("fields", "name").alias("in_name"), F.array_contains("fields", "routine_source").alias("in_source"),
        "of_kind")


def write_source_index(routines: DataFrame, path: str) -> None:
    text_index.write_index(_searchable(routines), "id", ["name", "routine_source"], path)


def _searchable(routines: DataFrame) -> DataFrame:
    name = F.trim("routine_name")
    return routines.select("catalog_id", "routine_kind", name.alias("name"), "routine_source",
                           F.to_json(F.struct("catalog_id", "routine_kind", name.alias("name"))).alias("id")).distinct()


# ------------------------------------------------------- jobs over a folder


def run_routine_call_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return routine_call_graph(read_table(spark, base_dir, "routine_sources"))


def run_routine_call_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return routine_call_closure(run_routine_call_graph(spark, base_dir))


def run_table_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_change_impact(read_table(spark, base_dir, "routine_sources"),
                               run_routine_call_closure(spark, base_dir))


def run_routines_near_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    return routines_near_hubs(read_table(spark, base_dir, "routine_sources"))


def run_routine_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return routine_categories(read_table(spark, base_dir, "routine_sources"))


def run_catalog_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_diff(read_table(spark, base_dir, "routine_sources"))


def run_catalog_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_search(read_table(spark, base_dir, "routine_sources"),
                          lender_columns(spark, base_dir), "ka")


def run_source_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index the sources of both catalogs and find those that deal with contract states."""
    routines, index = read_table(spark, base_dir, "routine_sources"), work_dir(spark, "source-index")
    write_source_index(routines, index)
    return source_search(routines, index, "kontst")


# ------------------------------------------------ documentation code blocks

# Code blocks of exported documentation pages, in either nesting.
_BLOCK_PATTERNS = [
    r"(?is)<pre\b[^>]*>\s*<code\b[^>]*>(.*?)</code>\s*</pre>",
    r"(?is)<code\b[^>]*>\s*<pre\b[^>]*>(.*?)</pre>\s*</code>",
]
# Character references undone after the markup is stripped; '&amp;' last.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
                 ("&amp;", "&")]


def strip_markup(text: Column) -> Column:
    out = F.regexp_replace(text, r"<[^>]+>", "")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def extract_ddl_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per code block of every page (``<pre><code>`` or
    ``<code><pre>``), markup stripped and character references undone.
    Blocks are numbered from 1 in page order within each nesting style."""
    blocks = F.concat(*[F.regexp_extract_all(F.col(html_col), F.lit(p), 1) for p in _BLOCK_PATTERNS])
    return (pages.select(F.col(id_col).alias("page_id"), F.posexplode(blocks).alias("pos", "raw"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("block_no"),
                    strip_markup(F.col("raw")).alias("text")))
