"""The operators applied to the tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendbook.llm.benchmark_leaks import find_leaks
from lendbook.llm.fill_in_middle import fill_in_middle, restore_order
from lendbook.llm.language_mix import identify_languages, learn_languages
from lendbook.llm.ngram_join import ngram_jaccard_groups
from lendbook.llm.piece_encoding import decode_pieces, encode_pieces
from lendbook.llm.repeated_text import remove_repeated_text
from lendbook.llm.rotated_codes import build_index, nearest
from lendbook.llm.shuffled_shards import write_shuffled
from lendbook.llm.stored import stored
from lendbook.llm.token_files import read_documents, write_tokens
from lendbook.llm.url_rules import judge_urls, labelled_pages, mine_rules
from lendbook.llm.vector_codes import codebooks_digest, compress, integer_vectors, learn_codebooks
from lendbook.llm.warc import read_warc, write_warc
from lendbook.session import work_dir

# Sections of the web that are always taken or never: host and path, and the verdict.
SECTION_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                 ("com/fr/", "allow"), ("com/de/", "block"))
END_OF_DOCUMENT = 2
SHARDS = 40


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder.  Python tasks find this package where the caller has it."""
    known = spark.sparkContext.environment
    home = str(Path(__file__).resolve().parents[2])
    paths = known.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        known["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to SentencePiece ids and decode them: number and
    checksum of the ids, and whether the text came back unchanged."""
    model = tokenizer_file("piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    coded = encode_pieces(read(spark, folder, "documents").select(
        "doc_id", F.xxhash64(text).alias("before"), "text"), model)
    back = decode_pieces(coded.withColumns({
        "n_pieces": F.octet_length("piece_ids") / 2, "ids_crc32": F.crc32("piece_ids")}), model)
    return back.select("doc_id", F.col("n_pieces").cast("long").alias("n_pieces"), "ids_crc32",
                       (F.xxhash64("text") == F.col("before")).alias("same_text"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list the records read back from them."""
    target = work_dir(spark, "warc")
    manifest = write_warc(read(spark, folder, "pages"), target)
    return read_warc(target, manifest, payload=False).drop("url", "payload")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and describe them as read back from the files."""
    target = work_dir(spark, "tokens")
    manifest = write_tokens(read(spark, folder, "documents"), target,
                            tokenizer_file("byte_bpe_50k.json").decode(), END_OF_DOCUMENT)
    return read_documents(target, manifest)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, out of all."""
    index, centres = build_index(read(spark, folder, "embeddings"))
    return nearest(index, centres, index.where("id % 100 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document.  A fifth of them, by a hash of the id, is held
    out from learning, so that accuracy can be measured there."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the number of changed words."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return ngram_jaccard_groups(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by section rules and rules mined from labels."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    mined = mine_rules(labelled_pages(pages, read(spark, folder, "labels")))
    return judge_urls(pages, spark.createDataFrame(SECTION_RULES, "rule string, verdict string"), mined)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and as restored from that."""
    moved = restore_order(fill_in_middle(read(spark, folder, "documents").select("doc_id", "text")))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the errors summed by label, and a digest of the codebooks."""
    numbers = integer_vectors(read(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    books = learn_codebooks(numbers)
    codes = stored(compress(numbers, books), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order, as read from shards with equally many rows.
    The size of a document is that of its text and 16 bytes for its entry in an index."""
    docs = write_shuffled(read(spark, folder, "documents"), work_dir(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
