"""Chat turns with typed content parts, formatted as one training text each.

Only DataFrame expressions are used.  A conversation becomes

    <turn user>How are you?</turn><turn assistant>Fine.</turn>

Characters that could form a control string are escaped in texts and roles,
so no text can open or close a turn, and unescaping gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type:string, text:string, ref:string, units:bigint>>"

# Tokens that a model spends on one unit of an attachment: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

# Characters of control strings and what stands for them.  "&" comes first when
# escaping and last when unescaping.
_ESCAPES = (("&", "&0"), ("<", "&1"), (">", "&2"), ("[", "&3"), ("]", "&4"))


def escape(text: Column) -> Column:
    for plain, coded in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(_ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """The parts of a plain text turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("units")))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _visit(part: Column) -> Column:
    """What a part contributes to the text: its escaped text, or a placeholder."""
    return F.when(_is_attachment(part), F.concat(F.lit("<"), part["type"], F.lit(">"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]),
                        part["type"])
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                    (rate * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(0))).cast("long").alias("tokens"))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Format conversations given as rows ``conv_id, turn, role, parts``.

    ``parts`` has the type ``PARTS``; a part whose type is not an attachment
    counts as text, and a null text, role or list as empty.  Turns are ordered
    by ``turn`` (null first); rows with the same turn all stay, ordered by role
    and content.  Returns per conversation ``formatted``, ``attachments`` in
    the order of their placeholders (type, ref, tokens), and ``loss_spans``:
    start (from 0) and length, in characters of ``formatted``, of each body
    whose role is ``learn_from``.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("body"),
        F.transform(F.filter(parts, _is_attachment), _attachment).alias("attachments"))
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    rows = rows.withColumn("piece", F.concat(head, "body", F.lit("</turn>")))
    order = (Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("attachments"))
             .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select(
        "conv_id", "piece", "attachments", (F.col("role") == learn_from).alias("learn"),
        F.coalesce(F.sum(F.char_length("piece")).over(order), F.lit(0)).alias("at"),
        F.char_length(head).alias("before"), F.char_length("body").alias("length"))
    pieces = F.array_sort(F.collect_list(
        F.struct("at", "piece", "attachments", "learn", "before", "length")))
    return rows.groupBy("conv_id").agg(pieces.alias("p")).select(
        "conv_id", F.array_join("p.piece", "").alias("formatted"), F.flatten("p.attachments").alias("attachments"),
        F.transform(F.filter("p", lambda x: x["learn"]),
                    lambda x: F.struct((x["at"] + x["before"]).alias("start"), x["length"].alias("length"))
                    ).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.filter(F.split(formatted, "</turn>"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len("<turn ") + 1)), ">", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, ">") + 1)).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescape(F.array_join(F.transform(
        loss_spans, lambda s: F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))), ""))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain text conversations (``conv_id, turn, role, text``) and read
    them back: turns, digests of all turns and of the text to learn from."""
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
