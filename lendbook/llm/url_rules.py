"""Judge urls by stated rules and by rules mined from labelled pages.

A stated rule (host and path prefix) always wins.  For all other urls, Spark's
FP-growth finds combinations of url tokens that go with unwanted pages; what is
frequent and reliable enough becomes a rule.  Tokens that are reliable alone, or
never occur apart, needn't be combined, which keeps long paths from making a
rule of each subset of their names.  Rules are found through an
inverted index from the rarest token of each, so a url meets only rules that
it is likely to fit.
"""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendbook.llm.stored import stored

BROADCAST_BYTES = 32 << 20
_UNWANTED = "label=unwanted"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _suffixes(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def url_tokens(host: Column, path: Column) -> Column:
    """Domains of the host below the top level, words of its names, and path names."""
    domains = F.transform(F.filter(_suffixes(host), lambda x: F.contains(x, F.lit("."))),
                          lambda x: F.concat(F.lit("host="), x))
    named = F.transform(F.split(host, r"[.\-]"), lambda x: F.concat(F.lit("word="), x))
    names = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""),
                        lambda x: F.concat(F.lit("path="), F.lower(x)))
    return F.array_distinct(F.concat(domains, named, names))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_pages: int = 25,
               min_confidence: float = 0.6, min_lift: float = 1.5) -> DataFrame:
    """Token combinations that go with unwanted pages.

    ``labelled`` has ``tokens`` and the boolean ``unwanted``.  A combination
    must stand in unwanted pages that make up a share of ``min_support`` of all
    these pages and are ``min_pages`` at least, so that chance makes no rules.
    Returns ``tokens, confidence, key`` (a token of the rarest), as a stored
    table.  Tokens that always occur together count as one, and a combination
    is left out if a part of it is a rule already, as that covers its pages.
    Without labelled rows there are no rules.
    """
    pages = labelled.select(F.array_distinct("tokens").alias("tokens"), F.coalesce("unwanted", F.lit(False)).alias("unwanted")) \
        .where("size(tokens) > 0")
    total, unwanted = pages.agg(F.count("*"), F.count_if("unwanted")).first()
    least = max(math.ceil(min_support * total), min_pages, 1)
    # Tokens of the same pages have the same sum of page hashes.
    units = stored(
        pages.select(F.explode("tokens").alias("token"), "unwanted",
                     F.xxhash64(F.array_sort("tokens")).cast("decimal(20,0)").alias("page"))
        .groupBy("token").agg(F.count("*").alias("pages"), F.count_if("unwanted").alias("bad"), F.sum("page").alias("where"))
        .where(F.col("bad") >= least)
        .groupBy("pages", "bad", "where").agg(F.min("token").alias("unit"), F.array_sort(F.collect_list("token")).alias("tokens"))
        .withColumn("confidence", F.col("bad") / F.col("pages"))
        .withColumn("alone", (F.col("confidence") >= min_confidence)
                    & (F.col("confidence") * total >= min_lift * unwanted)), "url-tokens")
    rules = units.where("alone").select("tokens", "confidence", F.col("unit").alias("key"))
    # Each of these stands in a share of min_support of the pages, which bounds their number.
    open_units = [r.unit for r in units.where(~F.col("alone") & (F.col("pages") < total)).select("unit").collect()]
    if len(open_units) < 2:
        return stored(rules, "url-rules")
    known = F.filter("tokens", lambda t: t.isin(open_units))
    baskets = pages.select(F.when(F.col("unwanted"), F.array_append(known, F.lit(_UNWANTED))).otherwise(known).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=min_confidence).fit(baskets)
    found = (model.associationRules.where(F.element_at("consequent", 1) == _UNWANTED)
             .where((F.size("antecedent") > 1) & (F.col("confidence") * total >= min_lift * unwanted))
             .select(F.array_sort("antecedent").alias("units"), "confidence"))
    found = stored(found.select("units", "confidence", F.explode("units").alias("unit"))
                   .join(units.select("unit", "tokens", "pages"), "unit").groupBy("units", "confidence")
                   .agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"),
                        F.min_by("unit", F.struct("pages", "unit")).alias("key")), "url-combinations")
    # A combination meets shorter ones by their rarest token only.
    shorter = found.select("key", F.col("units").alias("part"))
    needless = (found.select("units", F.explode("units").alias("key")).join(shorter, "key")
                .where((F.size("part") < F.size("units")) & (F.size(F.array_except("part", "units")) == 0))
                .select("units").distinct())
    return stored(rules.unionByName(found.join(needless, "units", "left_anti").select("tokens", "confidence", "key")),
                  "url-rules")


def _sent_to_all(rules: DataFrame) -> DataFrame:
    """Rules of up to ``BROADCAST_BYTES`` go to every task, so that urls needn't be moved to them."""
    size = rules.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(rules) if size <= BROADCAST_BYTES else rules


def judge_urls(pages: DataFrame, stated: DataFrame, mined: DataFrame) -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages`` (columns ``page_id, url``).

    ``stated`` has ``rule`` (host, then a path that starts with ``/``) and
    ``verdict``.  A rule fits its host and all subdomains if the path starts
    with the rule's; of several the longest wins, then the first in order of
    text.  Where none fits, ``rule`` is null and a url is blocked if a mined
    rule's tokens are all in it, else allowed.  Each different url is judged
    once, so repeated pages cost nothing; a null url is judged like an empty one.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(F.col("address"))
    urls = (pages.select(url.alias("address")).distinct()
            .withColumns({"host": host, "path": path}))
    rules = _sent_to_all(stated.select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("domain"),
        F.substr("rule", F.instr("rule", "/")).alias("prefix")))
    fits = (urls.select("address", "path", F.explode(_suffixes(F.col("host"))).alias("domain"))
            .join(rules, "domain").where(F.startswith("path", "prefix"))
            .groupBy("address").agg(F.min_by(F.struct("rule", "verdict"),
                                             F.struct(-F.char_length("rule"), "rule")).alias("stated")))
    tokens = urls.select("address", url_tokens(F.col("host"), F.col("path")).alias("found"))
    blocked = (tokens.select("address", "found", F.explode("found").alias("key"))
               .join(_sent_to_all(mined), "key").where(F.size(F.array_except("tokens", "found")) == 0)
               .select("address").distinct().withColumn("blocked", F.lit(True)))
    # Stored, so that the join can split the pages of a very common url.
    judged = stored(urls.join(fits, "address", "left").join(blocked, "address", "left").select(
        "address", "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce(F.col("stated.verdict"), F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")),
        "url-verdicts")
    return (pages.select("page_id", url.alias("address")).join(judged, "address")
            .select("page_id", "host", "path", "rule", "verdict"))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Url tokens of the pages that ``labels`` (``doc_id, quality, toxic``) covers.
    A page is unwanted if any label calls it toxic or of no quality."""
    marks = labels.groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)).alias("unwanted"))
    host, path = url_parts(F.col("url"))
    return pages.join(marks, "page_id").select(url_tokens(host, path).alias("tokens"), "unwanted")
