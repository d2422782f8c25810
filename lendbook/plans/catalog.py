"""Catalog of a set of tables: relations, columns, type texts, dictionary
records and routine sources.

The catalog is built from the tables' Spark schemas (metadata only: a few
rows per column, never table data) plus the stored routine catalog.  Every
operator works on catalog DataFrames, so many databases or exports are
handled in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendbook.operators.relational import first_label
from lendbook.sources.tables import TABLES, read_table, table_path

CATALOG_COLUMNS_SCHEMA = ("relation_name string, table_name string, pos int, column_name string, "
                          "type string, nullability string, kind string")


def _kind(dt: T.DataType) -> str:
    """Coarse kind of a type, used by masking and rendering."""
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dt, T.DecimalType):
        return "decimal"
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "float"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dt, T.BinaryType):
        return "binary"
    return "complex"


def required_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that a stored table declares required.

    Spark reports every file column as nullable, so the footer of one file is
    read, through Hadoop's file systems, as the table may lie in any of them.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(conf).listStatus(place)
    names = sorted(f.getPath().toString() for f in files if f.getPath().getName().endswith(".parquet"))
    if not names:
        return set()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(names[0]), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().toString() == "REQUIRED"}
    finally:
        reader.close()


def table_columns(spark: SparkSession, tables: dict[str, DataFrame],
                  required: dict[str, set[str]] | None = None) -> DataFrame:
    """One row per top-level column of every table: upper-case relation name,
    1-based position, stored name, SQL type name, 'NOT NULL' or ''."""
    required = required or {}
    rows = []
    for name, df in tables.items():
        req = required.get(name, set())
        for pos, field in enumerate(df.schema.fields, start=1):
            not_null = (not field.nullable) or field.name in req
            rows.append((name.upper(), name, pos, field.name, field.dataType.simpleString(),
                         "NOT NULL" if not_null else "", _kind(field.dataType)))
    return spark.createDataFrame(rows, CATALOG_COLUMNS_SCHEMA)


def catalog_columns(columns: DataFrame) -> DataFrame:
    return columns.select("relation_name", "pos", "column_name", "type", "nullability")


def catalog_relations(spark: SparkSession, table_names, routines: DataFrame,
                      catalog_id: str = "prod") -> DataFrame:
    """Tables (upper-case names) and the views of the routine catalog."""
    tables = spark.createDataFrame([(n.upper(), "TABLE") for n in table_names],
                                   "relation_name string, kind string")
    views = (routines.where((F.col("catalog_id") == catalog_id) & (F.col("routine_kind") == "VIEW"))
             .select(F.trim("routine_name").alias("relation_name"), F.lit("VIEW").alias("kind"))
             .distinct())
    return tables.unionByName(views)


def catalog_dictionary(columns: DataFrame) -> DataFrame:
    """One record per table: ordered column names and types, and a Markdown
    section naming the relation and listing its columns."""
    g = columns.groupBy("relation_name").agg(
        F.sort_array(F.collect_list(F.struct("pos", "column_name", "type", "nullability")))
        .alias("cols"))
    lines = F.transform("cols", lambda c: F.concat(
        F.lit("| "), c["pos"].cast("string"), F.lit(" | "), c["column_name"], F.lit(" | "),
        c["type"], F.lit(" | "), c["nullability"], F.lit(" |")))
    md = F.concat(F.lit("## "), F.col("relation_name"), F.lit(" (TABLE)\n\n"),
                  F.lit("| # | column | type | null |\n|---|---|---|---|\n"),
                  F.array_join(lines, "\n"), F.lit("\n"))
    return g.select("relation_name", F.lit("TABLE").alias("kind"),
                    F.size("cols").cast("int").alias("n_columns"),
                    F.transform("cols", lambda c: c["column_name"]).alias("column_names"),
                    F.transform("cols", lambda c: c["type"]).alias("column_types"),
                    md.alias("markdown"))


def catalog_sources(routines: DataFrame, catalog_id: str = "prod") -> DataFrame:
    """View, procedure and non-system trigger sources; NULL sources kept."""
    return (routines.where((F.col("catalog_id") == catalog_id)
                           & (F.coalesce(F.col("system_flag"), F.lit(0)) == 0))
            .select(F.col("routine_kind").alias("kind"), F.rtrim("routine_name").alias("name"),
                    "relation_name", F.col("routine_source").alias("source")))


# Version markers of deployed routine sources, checked in this order.
VERSION_MARKERS = [("-- ver 3.", "v3"), ("-- ver 2.", "v2"), ("-- ver 1.", "v1")]


def source_version_label(routines: DataFrame, markers=VERSION_MARKERS,
                         catalog_id: str = "prod") -> DataFrame:
    """Label of the first marker the source contains, case ignored; '?' else."""
    return (routines.where(F.col("catalog_id") == catalog_id)
            .select(F.rtrim("routine_name").alias("name"), F.col("routine_kind").alias("kind"),
                    first_label(F.col("routine_source"), markers, "?").alias("label")))


PLACEHOLDER_BODY = "-- source text is not available"


def sink_source_listing(sources: DataFrame) -> DataFrame:
    """Heading and body of every listed routine; views without source are
    left out, procedures and triggers without one get a placeholder."""
    heading = (F.when(F.col("kind") == "TRIGGER",
                      F.concat(F.lit("-- TRIGGER "), F.col("name"), F.lit(" ON "),
                               F.coalesce(F.col("relation_name"), F.lit(""))))
               .otherwise(F.concat(F.lit("-- "), F.col("kind"), F.lit(" "), F.col("name"))))
    listed = sources.where(~((F.col("kind") == "VIEW") & F.col("source").isNull()))
    return listed.select("kind", "name", heading.alias("heading"),
                         F.coalesce(F.col("source"), F.lit(PLACEHOLDER_BODY)).alias("body"))


def write_source_listing(listing: DataFrame, path: str) -> None:
    """One text listing per kind: each routine's heading line, then its body."""
    (listing.select("kind", F.concat_ws("\n", "heading", "body", F.lit("")).alias("value"))
     .repartition("kind").sortWithinPartitions("name")
     .write.mode("overwrite").partitionBy("kind").text(path))


# Type codes of the database catalog and their SQL names.
FIELD_TYPE_NAMES = {7: "SMALLINT", 8: "INTEGER", 9: "QUAD", 10: "FLOAT", 11: "D_FLOAT",
                    12: "DATE", 13: "TIME", 14: "CHAR", 16: "BIGINT", 23: "BOOLEAN",
                    27: "DOUBLE PRECISION", 35: "TIMESTAMP", 37: "VARCHAR", 261: "BLOB"}
# Default precision of NUMERIC/DECIMAL stored as SMALLINT, INTEGER, BIGINT.
DEFAULT_PRECISION = {7: 4, 8: 9, 16: 18}
BLOB_SUBTYPE_NAMES = {0: "BINARY", 1: "TEXT"}


def type_name(field_type: Column, sub_type: Column, precision: Column, scale: Column,
              length: Column, char_length: Column, style: str = "sql") -> Column:
    """SQL type text of a stored type code.

    ``style='sql'`` keeps a zero precision or length (only NULL falls back)
    and names unknown codes ``TYPE_n``; ``style='python'`` lets zero fall back
    too, names unknown codes ``UNKNOWN(n)`` and spells out blob subtypes.
    """
    def fallback(c: Column, default: Column) -> Column:
        if style == "sql":
            return F.coalesce(c, default)
        return F.when(F.coalesce(c, F.lit(0)) != 0, c).otherwise(default)

    numeric = sub_type.isin(1, 2)
    kind = F.when(sub_type == 1, "NUMERIC").otherwise("DECIMAL")
    prec_default = None
    for code, prec in DEFAULT_PRECISION.items():
        test = field_type == code
        prec_default = F.when(test, prec) if prec_default is None else prec_default.when(test, prec)
    scale_text = fallback(-scale, F.lit(0)).cast("string")
    num_text = F.concat(kind, F.lit("("), fallback(precision, prec_default).cast("string"),
                        F.lit(","), scale_text, F.lit(")"))
    ln = fallback(char_length, length).cast("string")
    blob_sub = sub_type.cast("string")
    if style == "sql":
        blob = F.concat(F.lit("BLOB SUB_TYPE "), blob_sub)
        unknown = F.concat(F.lit("TYPE_"), field_type.cast("string"))
    else:
        names = None
        for code, label in BLOB_SUBTYPE_NAMES.items():
            test = sub_type == code
            names = F.when(test, label) if names is None else names.when(test, label)
        names = names.otherwise(blob_sub)
        blob = F.concat(F.lit("BLOB SUB_TYPE "), blob_sub, F.lit(" ("), names, F.lit(")"))
        unknown = F.concat(F.lit("UNKNOWN("), field_type.cast("string"), F.lit(")"))
    expr = F.when(field_type.isin(7, 8, 16) & numeric, num_text)
    for code, name in FIELD_TYPE_NAMES.items():
        if code in (14, 37):
            expr = expr.when(field_type == code, F.concat(F.lit(name + "("), ln, F.lit(")")))
        elif code == 261:
            expr = expr.when(field_type == code, blob)
        else:
            expr = expr.when(field_type == code, F.lit(name))
    return expr.otherwise(unknown)


def spark_type_codes(columns: DataFrame) -> DataFrame:
    """The stored type code, subtype, precision, scale and length of each
    catalog column, as the database catalog would record its Spark type."""
    t = F.col("type")
    dec_p = F.regexp_extract(t, r"^decimal\((\d+),(\d+)\)$", 1).try_cast("int")
    dec_s = F.regexp_extract(t, r"^decimal\((\d+),(\d+)\)$", 2).try_cast("int")
    code = (F.when(t == "smallint", 7).when(t == "int", 8).when(t == "bigint", 16)
            .when(t.startswith("decimal"), F.when(dec_p <= 4, 7).when(dec_p <= 9, 8).otherwise(16))
            .when(t == "float", 10).when(t == "double", 27).when(t == "date", 12)
            .when(t.isin("timestamp", "timestamp_ntz"), 35).when(t == "string", 37)
            .when(t == "boolean", 23).when(t == "binary", 261).otherwise(0))
    sub = (F.when(t.startswith("decimal"), 2).when(t == "binary", 0)
           .otherwise(F.lit(None).cast("int")))
    return columns.select(
        "relation_name", "pos", "column_name", "type", code.alias("field_type"),
        sub.alias("field_sub_type"), dec_p.alias("field_precision"),
        (-dec_s).alias("field_scale"),
        F.when(t == "string", F.lit(None).cast("int")).alias("field_length"),
        F.lit(None).cast("int").alias("character_length"))


def catalog_type_names(columns: DataFrame) -> DataFrame:
    """Stored type codes of every column with their SQL type text in both styles."""
    codes = spark_type_codes(columns)
    args = [F.col(c) for c in ("field_type", "field_sub_type", "field_precision", "field_scale",
                                "field_length", "character_length")]
    return codes.select("*", type_name(*args, style="sql").alias("type_text"),
                        type_name(*args, style="python").alias("type_text_python"))


# ------------------------------------------------------- jobs over a folder


def lender_tables(spark: SparkSession, base_dir: str, names=TABLES) -> dict[str, DataFrame]:
    """The tables with the columns that their files hold."""
    return {n: read_table(spark, base_dir, n, declared=False) for n in names}


def lender_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = lender_tables(spark, base_dir)
    required = {n: required_columns(spark, table_path(base_dir, n)) for n in tables}
    return table_columns(spark, tables, required)


def run_catalog_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_relations(spark, TABLES, read_table(spark, base_dir, "routine_sources"))


def run_catalog_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_columns(lender_columns(spark, base_dir))


def run_catalog_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_dictionary(lender_columns(spark, base_dir))


def run_catalog_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_sources(read_table(spark, base_dir, "routine_sources"))


def run_source_version_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_version_label(read_table(spark, base_dir, "routine_sources"))


def run_sink_source_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the listing and writes it as one text listing per kind."""
    from lendbook.session import work_dir
    listing = sink_source_listing(run_catalog_sources(spark, base_dir))
    write_source_listing(listing, work_dir(spark, "source-listing") + "/listing")
    return listing


def run_catalog_type_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_type_names(lender_columns(spark, base_dir))
