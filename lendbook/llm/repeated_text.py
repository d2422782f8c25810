"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes contains an anchor: of its 64-byte windows,
the one with the smallest hash.  Equal strings have equal anchors in the same
place, so only text around equal anchors needs comparing:

1. Each document is cut into stretches of string starts that share an anchor.
   A stretch whose text occurs again is repeated as a whole; one whose anchor
   occurs nowhere else is unique.  Hashes settle both, and each batch of
   documents reports a hash once, however many of its documents hold it.
2. What is left lies at the edges of copied text.  Those stretches meet by
   anchor, a run-length index over them (:mod:`lendbook.llm.run_index`)
   streams the longest match of every position, and starts of matches of
   ``length`` bytes or more are marked.
3. Around an anchor with very many different stretches, such as the first one
   in a passage that much of the corpus quotes, each string is hashed and the
   hashes are counted, so no task holds the text of all these places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendbook.llm.packed import block_bits, grouped, pack, unpack
from lendbook.llm.run_index import occurs_again
from lendbook.llm.stored import stored
from lendbook.llm.text_arrays import PIECE_BYTES, SpanHash, mix, pieces, slices, text_buffers

ANCHOR_BYTES = 64
INDEX_BYTES = 256 << 10  # text of one index, unless a single anchor has more
CROWD = 4_000  # different stretches around one anchor, 150 MB in an index; of more, the strings are counted
ADDED = ("n_bytes", "n_removed", "n_spans", "kept")
_FREQUENT = 10_000  # a string with this part of all counted places is known to every task
BLOCK_BYTES = 64 << 20  # text whose hashes are judged together
BATCH_BYTES = 16 << 20  # text that reports its hashes together
_ROWS = 1 << 12  # stretches whose text is copied out at a time
_REPEATED, _SOURCE, _OPEN, _CROWDED = 1, 2, 4, 8

_STRETCH = np.dtype([("doc", "<u2"), ("first", "<i4"), ("starts", "<i2"), ("anchor", "<i2"),
                     ("entry", "<u4")])


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of string starts with the same anchor, in all documents of a piece:
    document, first start, number of starts, anchor, and hashes of anchor and text."""
    width = length - ANCHOR_BYTES + 1  # windows of a string
    starts = len(data) - length + 1
    if starts <= 0:
        return None
    hashes = SpanHash(data)
    window = hashes.windows(ANCHOR_BYTES)
    n = len(window)
    low32 = np.uint64(0xFFFFFFFF)
    key = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    key[:n] = (window & ~low32) | np.arange(n, dtype=np.uint64)
    # Minimum over every `width` windows: of a block's tail and of the next block's head.
    blocks = key.reshape(-1, width)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(tail[:starts], head[width - 1:width - 1 + starts]) & low32).astype(np.int64)
    inside = np.ones(starts, bool)
    for end in offsets[1:-1]:  # strings that would cross into the next document
        inside[max(end - length + 1, 0):end] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return None
    anchor = anchor[at]
    cut = np.flatnonzero((anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)) + 1
    low, high = np.concatenate([[0], cut]), np.concatenate([cut, [len(at)]]) - 1
    first, last, anchor = at[low], at[high], anchor[low]
    text = hashes.spans(first, last + length) ^ mix((anchor - first).astype(np.uint64))
    doc = np.searchsorted(offsets, first, side="right") - 1
    # The smallest hashes all begin alike; mixed once more, they fall into all blocks evenly.
    return doc, first - offsets[doc], last - first + 1, anchor - first, mix(window[anchor]), text


def _report(length: int, bits: int):
    """Per batch: its stretches, and each different (anchor, text) hash once, in
    up to 2**bits blocks by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, serial = TaskContext.get().partitionId(), 0
        names = ["batch", "block", "base", "anchors", "texts", "often"]
        for batch in slices(batches, 1, BATCH_BYTES):
            data, offsets = text_buffers(batch.column(1))
            parts = []
            for a, b in pieces(offsets):
                found = _stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                if found:
                    parts.append((found[0] + a, *found[1:]))
            if not parts:
                continue
            doc, first, starts, place, anchor, text = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((text, anchor))
            a, t = anchor[order], text[order]
            fresh = np.ones(len(a), bool)
            fresh[1:] = (a[1:] != a[:-1]) | (t[1:] != t[:-1])
            heads = np.flatnonzero(fresh)
            own = np.zeros(len(a), _STRETCH)
            own["doc"], own["first"], own["starts"], own["anchor"] = doc, first, starts, place
            own["entry"][order] = np.cumsum(fresh) - 1
            number = (task << 32) | serial
            serial += 1
            keys = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([-1], pa.int32()), pa.array([0], pa.int64()),
                pa.array([keys.astype(np.int64).tobytes()]), pa.array([own.tobytes()]),
                pa.array([b""])], names)
            a, t = a[heads], t[heads]
            often = np.diff(np.append(heads, len(fresh))) > 1
            block = (a >> np.uint64(64 - bits)).astype(np.int32)
            first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            bounds = np.append(first, len(a))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(first), number)), pa.array(block[first]), pa.array(first),
                pack(a, bounds), pack(t, bounds), pack(often, bounds)], names)

    return run


def _judge(crowd: int):
    """Tell each batch what became of its hashes that others share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "block"):
            anchors, bounds = unpack(group["anchors"], np.uint64)
            texts, _ = unpack(group["texts"], np.uint64)
            often, _ = unpack(group["often"], bool)
            if not len(anchors):
                continue
            numbers = np.repeat(group["batch"].to_numpy(), np.diff(bounds))
            order = np.lexsort((numbers, texts, anchors))  # so the first of each text is the same each time
            a, t = anchors[order], texts[order]
            new_anchor = np.append(True, a[1:] != a[:-1])
            new_text = new_anchor | np.append(True, t[1:] != t[:-1])
            text_at, of_text = np.flatnonzero(new_text), np.cumsum(new_text) - 1
            copies = np.add.reduceat(1 + often[order].astype(np.int64), text_at)
            of_anchor = (np.cumsum(new_anchor) - 1)[text_at]
            texts_here = np.bincount(of_anchor)[of_anchor]
            singles = np.bincount(of_anchor, weights=copies == 1)[of_anchor]
            status = np.where(copies > 1, _REPEATED, 0)
            compare = (texts_here > 1) & (singles > 0)
            status += np.where(compare & (copies == 1), _OPEN, 0)
            crowded = np.where(compare & (texts_here > crowd), _CROWDED, 0)
            each = (status + crowded)[of_text]
            each[text_at] += np.where(compare, _SOURCE, 0)
            answer = np.zeros(len(anchors), np.uint8)
            answer[order] = each
            known = answer > 0
            base = np.repeat(group["base"].to_numpy() - bounds[:-1], np.diff(bounds)) + np.arange(len(answer))
            kept = np.concatenate([[0], np.cumsum(known)])[bounds]
            yield pa.RecordBatch.from_arrays([
                group["batch"].combine_chunks(), group["block"].combine_chunks(),
                pack(base[known].astype(np.uint32), kept), pack(answer[known], kept)],
                ["batch", "block", "anchors", "texts"])

    return run


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: stretches repeated as a whole, those to be compared, and
    those whose strings are to be counted."""
    for group in grouped(batches, "batch"):
        blocks = group["block"].to_numpy()
        head = int(np.flatnonzero(blocks == -1)[0])
        keys = np.frombuffer(group["anchors"][head].as_py(), np.int64)
        own = np.frombuffer(group["texts"][head].as_py(), _STRETCH)
        answers = group.filter(pa.array(blocks != -1))
        entries, _ = unpack(answers["anchors"], np.uint32)
        values, _ = unpack(answers["texts"], np.uint8)
        status = np.zeros(int(own["entry"].max()) + 1, np.uint8)
        status[entries] = values
        each = status[own["entry"]]
        # One stretch stands for all with its text in the batch.
        stand_in = np.zeros(len(own), bool)
        stand_in[np.unique(own["entry"], return_index=True)[1]] = True
        whole = own[(each & _REPEATED) > 0]
        asked = ((each & _SOURCE) > 0) & stand_in
        crowded = (each & _CROWDED) > 0
        docs = np.arange(len(keys) + 1)
        whole_at = np.searchsorted(whole["doc"], docs)
        spans = np.stack([whole["first"], whole["first"] + whole["starts"]], axis=1).astype("<i4").ravel()
        used, columns = np.diff(whole_at) > 0, [pa.array(keys), pack(spans, whole_at * 2)]
        for chosen in (asked & ~crowded, asked & crowded):
            some = own[chosen]
            at = np.searchsorted(some["doc"], docs)
            wide = np.stack([some["first"], some["starts"], some["anchor"], (each[chosen] & _OPEN) > 0], axis=1)
            used |= np.diff(at) > 0
            columns.append(pack(wide.astype("<i4").ravel(), at * 4))
        yield pa.RecordBatch.from_arrays(columns, ["key", "whole", "asked", "counted"]).take(
            pa.array(np.flatnonzero(used)))


def _places(batch: pa.RecordBatch):
    """Of the stretches that the third column lists: number of the document, first
    start, number of starts, place of the anchor, and whether they are still open."""
    listed, bounds = unpack(batch.column(2), "<i4")
    doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds) // 4)
    first, starts, anchor, is_open = listed.reshape(-1, 4).astype(np.int64).T
    return doc, first, starts, anchor, is_open > 0


def _texts(length: int):
    """The text of each stretch to be compared, under the hash of its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = text_buffers(batch.column(1))
            doc, first, starts, anchor, is_open = _places(batch)
            keys = batch.column(0).to_numpy()
            meet = np.zeros(len(doc), np.uint64)
            for low, high in pieces(offsets):
                here = np.flatnonzero((doc >= low) & (doc < high))
                centre = offsets[doc[here]] - offsets[low] + first[here] + anchor[here]
                meet[here] = SpanHash(data[offsets[low]:offsets[high]]).spans(centre, centre + ANCHOR_BYTES)
            for k in range(0, len(doc), _ROWS):
                d, b = doc[k:k + _ROWS], first[k:k + _ROWS]
                sizes = starts[k:k + _ROWS] + length - 1
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                take = np.repeat(offsets[d] + b - cuts[:-1], sizes) + np.arange(cuts[-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(meet[k:k + _ROWS].view(np.int64)), pa.array(keys[d]),
                    pa.array(b.astype(np.int32)), pa.array(is_open[k:k + _ROWS]), pack(data[take], cuts)],
                    ["meet", "key", "first", "open", "text"])

    return run


def _strings(length: int):
    """Hashes of the anchor and of the text of every string in the stretches to be counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = text_buffers(batch.column(1))
            doc, first, starts, anchor, is_open = _places(batch)
            keys = batch.column(0).to_numpy()
            for low, high in pieces(offsets):
                here = np.flatnonzero((doc >= low) & (doc < high))
                if not len(here):
                    continue
                hashes = SpanHash(data[offsets[low]:offsets[high]])
                base = offsets[doc[here]] - offsets[low]
                centre = base + first[here] + anchor[here]
                meet = hashes.spans(centre, centre + ANCHOR_BYTES)
                count = starts[here]
                row = np.repeat(np.arange(len(here)), count)
                start = first[here][row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                text = hashes.spans(base[row] + start, base[row] + start + length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(meet[row].view(np.int64)), pa.array(text.view(np.int64)),
                    pa.array(keys[doc[here]][row]), pa.array(start.astype(np.int32)),
                    pa.array(is_open[here][row])], ["anchor", "string", "key", "first", "open"])

    return run


def _counted(strings: DataFrame) -> DataFrame:
    """The open string starts whose string stands in several places.

    Counts are summed within each task first.  Strings in a large part of all
    places can only be few, so every task gets them; the others are joined.
    """
    by = ["anchor", "string"]
    again = stored(strings.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1"), "string-counts")
    places = again.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * _FREQUENT >= places
    known = F.broadcast(again.where(frequent).select(*by))
    still = strings.where("open")
    found = still.join(known, by, "left_semi").unionByName(
        still.join(known, by, "left_anti").join(again.where(~frequent), by, "left_semi"))
    return found.select("key", F.col("first").alias("low"), (F.col("first") + 1).alias("high"))


def _matches(length: int):
    """Index the stretches that meet, and report the string starts that occur again."""

    def indexed(parts: list[pa.Table]) -> pa.RecordBatch | None:
        table = pa.concat_tables(parts)
        data, offsets = text_buffers(table["text"])
        sizes = np.diff(offsets)
        symbols = np.zeros(len(data) + len(sizes), np.uint64)
        begin = offsets[:-1] + np.arange(len(sizes))
        symbols[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data.astype(np.uint64) + 1
        again = occurs_again(symbols, int(sizes.max()), length)
        judged = np.asarray(table["open"])
        starts = np.where(judged, sizes - length + 1, 0)
        row = np.repeat(np.arange(len(sizes)), starts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        hit = again[begin[row] + place]
        row, place = row[hit], place[hit]
        if not len(row):
            return None
        cut = np.flatnonzero((row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)) + 1
        low, high = np.append(0, cut), np.append(cut, len(row)) - 1
        first = table["first"].to_numpy()[row[low]]
        return pa.RecordBatch.from_arrays([
            pa.array(table["key"].to_numpy()[row[low]]),
            pa.array((first + place[low]).astype(np.int32)),
            pa.array((first + place[high] + 1).astype(np.int32))], ["key", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in grouped(batches, "meet"):
            if group.num_rows < 2 or not group["open"].to_numpy().any():
                continue
            held.append(group)
            size += group["text"].nbytes
            if size >= INDEX_BYTES:
                found = indexed(held)
                held, size = [], 0
                if found:
                    yield found
        if held and (found := indexed(held)):
            yield found

    return run


def _count_before(marked: np.ndarray) -> np.ndarray:
    """Number of marked bytes before each byte, and of all."""
    count = np.zeros(len(marked) + 1, np.int32)
    np.cumsum(marked, out=count[1:])
    return count


def _cut(length: int):
    """Take the marked strings out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, PIECE_BYTES):
            data, offsets = text_buffers(batch.column(1))
            change = np.zeros(len(data) + 1, np.int32)
            spans, bounds = unpack(batch.column(2), "<i4")
            base = np.repeat(offsets[:-1], np.diff(bounds) // 2)
            np.add.at(change, base + spans[::2], 1)
            np.add.at(change, base + spans[1::2] + length - 1, -1)
            more = batch.column(3)
            rows = np.repeat(np.arange(len(more)), more.value_lengths().fill_null(0).to_numpy())
            flat = more.flatten()
            np.add.at(change, offsets[rows] + flat.field(0).to_numpy(), 1)
            np.add.at(change, offsets[rows] + flat.field(1).to_numpy() + length - 1, -1)
            np.cumsum(change, out=change)
            gone = change[:-1] > 0
            removed = _count_before(gone)[offsets]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edge = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[edge] = gone[edge]
            runs = _count_before(begins)[offsets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(removed), pa.int64()),
                pa.array(np.diff(runs), pa.int64()), pack(data[~gone], offsets - removed)],
                ["rest", *ADDED])

    return run


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts
    elsewhere in ``docs``, in the same text or another.

    Texts count as UTF-8, a null text as empty; matches never cross documents,
    and all strings are judged on the input.  Returns every row's other columns
    with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes; a cut may fall inside a character); columns
    that already have these names are replaced.  Rows repeated in full are
    copies of each other.

    ``length`` is at least 96.  ``docs`` should come from a stored table, whose
    rows are read again in the same order when an executor is lost.
    """
    if length < ANCHOR_BYTES + 32:
        raise ValueError(f"length must be at least {ANCHOR_BYTES + 32}")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *ADDED)]
    source = docs.select(F.xxhash64(F.col(id_col).cast("string"), text_col).alias("key"),
                         F.col(text_col).alias("text"), F.struct(*kept).alias("rest"))
    bits = block_bits(source, BLOCK_BYTES, least=8, most=30)
    reports = stored(source.select("key", "text").mapInArrow(
        _report(length, bits), "batch long, block int, base long, anchors binary, texts binary, often binary"),
        "text-anchors")
    answers = (reports.where("block >= 0").repartition("block").sortWithinPartitions("block")
               .mapInArrow(_judge(CROWD), "batch long, block int, anchors binary, texts binary"))
    plan = stored(reports.where("block = -1").select("batch", "block", "anchors", "texts")
                  .unionByName(answers).repartition("batch").sortWithinPartitions("batch")
                  .mapInArrow(_plan, "key long, whole binary, asked binary, counted binary"), "text-plan")
    edges = (source.select("key", "text").join(plan.where("length(asked) > 0").select("key", "asked"), "key")
             .mapInArrow(_texts(length), "meet long, key long, first int, open boolean, text binary"))
    found = (edges.repartition("meet").sortWithinPartitions("meet")
             .mapInArrow(_matches(length), "key long, low int, high int"))
    crowded = plan.where("length(counted) > 0").select("key", "counted")
    if not crowded.isEmpty():
        found = found.unionByName(_counted(stored(
            source.select("key", "text").join(crowded, "key").mapInArrow(
                _strings(length), "anchor long, string long, key long, first int, open boolean"), "text-strings")))
    more = found.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("more"))
    marks = stored(plan.select("key", "whole").dropDuplicates(["key"]).join(more, "key", "left"), "text-marks")
    schema = source.select("rest").schema
    for name, kind in zip(ADDED, ("long", "long", "long", "binary")):
        schema = schema.add(name, kind)
    return (source.join(marks, "key", "left").select("rest", "text", "whole", "more")
            .mapInArrow(_cut(length), schema).select("rest.*", *ADDED))
