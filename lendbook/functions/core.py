"""Scalar column helpers shared by the jobs.

All of them compose ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"


def lit_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def money(col: Column) -> Column:
    return col.cast(MONEY)


def round_unit(col: Column) -> Column:
    """Round to a whole unit, halves away from zero (``ROUND(x, 0)``)."""
    return F.round(col, 0)


def date_part(col: Column) -> Column:
    """The date of a timestamp."""
    return F.to_date(col)


def contains_ci(col: Column, fragment: str) -> Column:
    """Case-insensitive substring test (``CONTAINING``); NULL stays NULL."""
    return F.lower(col).contains(fragment.lower())


def not_contains_ci(col: Column, fragment: str) -> Column:
    return ~contains_ci(col, fragment)


def starts_with(col: Column, prefix: str) -> Column:
    """Case-sensitive prefix test on the stored value (``STARTING WITH``)."""
    return col.startswith(prefix)


def date_spine(spark: SparkSession, begin, end, name: str = "day") -> DataFrame:
    """One row per day of the inclusive range; no rows when begin > end."""
    b, e = as_date(begin), as_date(end)
    if b > e:
        return spark.createDataFrame([], f"{name} date")
    return spark.range(1).select(
        F.explode(F.sequence(lit_date(b), lit_date(e), F.expr("interval 1 day"))).alias(name))


def payload_field(col: Column, key: str) -> Column:
    """Value of a named field in a gateway payload, or '' when absent.

    Payloads are either ``KEY=value`` lines (LF or CRLF) or ``<KEY>value</KEY>``
    elements.  The first occurrence in the text wins, whichever form it uses.
    A NULL payload gives ''.
    """
    k = key.replace("\\", "\\\\")
    pattern = r"(?s)(?:(?:^|\n)" + k + r"=([^\r\n]*)|<" + k + r">(.*?)</" + k + r">)"
    # Only one of the two groups takes part in a match; the other gives ''.
    value = F.concat(F.regexp_extract(col, pattern, 1), F.regexp_extract(col, pattern, 2))
    return F.coalesce(value, F.lit(""))


def render_blob(col: Column, text: bool) -> Column:
    """A binary value for a text export: text as UTF-8, with U+FFFD in place of
    bytes that form no character, anything else as its size."""
    if text:
        return F.make_valid_utf8(col.cast("string"))
    return F.when(col.isNotNull(), F.format_string("<BLOB BINARY, %d bytes>", F.octet_length(col)))


def decimal_lit(text: str) -> Column:
    return F.lit(Decimal(text))
