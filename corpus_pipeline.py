"""From raw documents to training input: language, near duplicates, repeated
passages, benchmark leaks and SentencePiece ids.

Every stage takes (spark, documents so far, folder of the tables) and returns
the documents that stay, with the columns of ``documents``; the last returns
their piece ids.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.llm.benchmark_leaks import find_leaks
from lendbook.llm.jobs import read, tokenizer_file
from lendbook.llm.language_mix import identify_languages, learn_languages
from lendbook.llm.ngram_join import ngram_jaccard_groups
from lendbook.llm.piece_encoding import encode_pieces
from lendbook.llm.repeated_text import remove_repeated_text
from lendbook.llm.stored import stored

MIN_SHARE = 0.5  # of a document's words in its main language


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text, and the whole row besides its text as ``document``, whose columns then can't clash with others."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", row.alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those where no language has half of the words."""
    found = identify_languages(_packed(docs), learn_languages(docs), keep_text=True)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_SHARE)).select(
        "document.*", "text").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays;
    of rows repeated in full, one.  Documents without an id all stay."""
    groups = stored(ngram_jaccard_groups(docs).where("doc_id = component_id")
                    .groupBy("doc_id").agg(F.count("*").alias("rows")), "kept-documents")
    once = docs.join(groups.where("rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(groups.where("rows > 1").select("doc_id"), "doc_id", "left_semi").distinct()
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that occur again; a document of which nothing is left goes.
    Parts of a character that a cut leaves behind go too, and with them any
    replacement characters of that document."""
    left = remove_repeated_text(_packed(docs))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") == 0, text).otherwise(F.replace(text, F.lit("�"), F.lit("")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("document.n_chars"))
               .otherwise(F.char_length("text").cast("long"))}
    return (left.withColumn("text", text).where("n_removed = 0 or trim(text) != ''")
            .select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns]))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item of at least five words; shorter ones also occur by chance."""
    leaks = find_leaks(docs, read(spark, folder, "benchmark"), min_words=5).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document, packed as 2-byte integers."""
    return encode_pieces(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeats),
    ("benchmark leaks", drop_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing each one's result."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
