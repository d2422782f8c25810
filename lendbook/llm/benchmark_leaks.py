"""Find benchmark items inside documents, also when some words were changed.

A passage leaks an item when at most a fifth of the item's words have to be
inserted, deleted or replaced to get one from the other.  Such a passage has a
short run of the item's words left as it was, which tells where to look.  Every
item-sized window there, and the item, are embedded by random walks that turn
edit distance into Hamming distance: a walk copies words to its output and, by
a coin that depends on the word and the step, stays or goes on, so both texts
fall into step again after a change.  Windows that agree with the item in
sampled output places, in any of many repetitions, are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendbook.llm.text_arrays import pieces, run_hashes, slices, text_buffers, word_hashes

ITEMS = 20_000  # looked for in one pass over the documents
WALKS, SAMPLES, PLACES = 8, 8, 2  # a window is compared if PLACES places agree in one of WALKS * SAMPLES draws
_FILTER_BITS = 22


class ItemIndex:
    """Words of the items, and the runs of words by which they are found."""

    def __init__(self, ids: list[int], texts: list[str], percent: int, min_words: int = 1):
        data, offsets = text_buffers(pa.array(texts, pa.large_string()))
        hashes, first = word_hashes(data, offsets)
        size = np.diff(first)
        usable = np.flatnonzero(size >= max(min_words, 1))
        self.ids = np.array(ids, np.int64)[usable]
        self.size = size[usable]
        self.edits = self.size * (100 - percent) // 100
        width = int(self.size.max(initial=1))
        self.words = np.zeros((len(usable), width), np.uint64)
        for k, item in enumerate(usable):
            self.words[k, :self.size[k]] = hashes[first[item]:first[item + 1]]
        # Edits split the other words into one run more than there are edits; the longest has this length.
        run = -(-(self.size - self.edits) // (self.edits + 1))
        self.runs = {}
        for length in np.unique(run):
            keys, items, places = [], [], []
            for k in np.flatnonzero(run == length):
                h = run_hashes(self.words[k, :self.size[k]], int(length))
                keys.append(h)
                items.append(np.full(len(h), k))
                places.append(np.arange(len(h)))
            keys, items, places = map(np.concatenate, (keys, items, places))
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.runs[int(length)] = keys[order], items[order], places[order], seen


def _windows(index: ItemIndex, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, item and first word of each window that holds a run of the item's words in place."""
    found = []
    for length, (keys, items, places, seen) in index.runs.items():
        runs = run_hashes(hashes, length)
        at = np.flatnonzero(seen[runs >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(keys, runs[at])
        count = np.searchsorted(keys, runs[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        doc = np.searchsorted(first, at, side="right") - 1
        inside = at + length <= first[doc + 1]
        at, low, count, doc = at[inside], low[inside], count[inside], doc[inside]
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = np.maximum(np.repeat(at, count) - places[entry], first[np.repeat(doc, count)])
        windows = np.stack([np.repeat(doc, count), items[entry], start])
        exact = index.edits[items[entry]] == 0
        if exact.any():  # the run is the whole item, so its first place in a document says all
            once = windows[:, exact]
            kept = np.unique(once[0] * len(index.ids) + once[1], return_index=True)[1]
            windows = np.concatenate([windows[:, ~exact], once[:, kept]], axis=1)
        found.append(windows)
    if not found:
        return (np.zeros(0, np.int64),) * 3
    doc, item, start = np.unique(np.concatenate(found, axis=1), axis=1)
    return doc, item, start


def _walk(text: np.ndarray, size: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """Outputs of one random walk over every row of ``text``; beyond its end a row reads 0."""
    row, place = np.arange(len(text)), np.zeros(len(text), np.int64)
    out = np.zeros((steps, len(text)), np.uint64)
    coins = np.random.default_rng(seed).integers(1, 1 << 63, steps, dtype=np.uint64) | np.uint64(1)
    for step in range(steps):
        word = np.where(place < size, text[row, np.minimum(place, text.shape[1] - 1)], np.uint64(0))
        out[step] = word
        place += ((word * coins[step]) >> np.uint64(63)).astype(np.int64)
    return out


def alike(text: np.ndarray, items: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each window agrees with its item in one of the samples of their embeddings."""
    near = np.zeros(len(text), bool)
    for walk in range(WALKS):
        rest = np.flatnonzero(~near)
        if not len(rest):
            break
        longest = int(size[rest].max())
        same = (_walk(text[rest, :longest], size[rest], 2 * longest, walk)
                == _walk(items[rest, :longest], size[rest], 2 * longest, walk))
        draw = np.random.default_rng(1000 + walk).random((SAMPLES, PLACES))
        for sample in draw:
            places = (sample[:, None] * 2 * size[rest]).astype(np.int64)
            near[rest] |= same[places, np.arange(len(rest))].all(axis=0)
    return near


def edit_distances(text: np.ndarray, items: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Fewest word edits between each item and any passage of its row of ``text``."""
    step = np.arange(text.shape[1] + 1)
    row = np.zeros((len(text), len(step)), np.int32)
    best = np.zeros(len(text), np.int64)
    for k in range(items.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = k + 1
        np.minimum(row[:, :-1] + (text != items[:, k:k + 1]), row[:, 1:] + 1, out=new[:, 1:])
        row = np.minimum.accumulate(new - step, axis=1) + step
        done = size == k + 1
        best[done] = row[done].min(axis=1)
    return best


def _find(index: ItemIndex):
    def search(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        doc, item, start = _windows(index, hashes, first)
        by = np.argsort(index.size[item], kind="stable")
        doc, item, start = doc[by], item[by], start[by]
        padded = np.append(hashes, np.uint64(0))
        results = []
        for k in range(0, len(doc), 4096):
            d, i, s = doc[k:k + 4096], item[k:k + 4096], start[k:k + 4096]
            size, edits = index.size[i], index.edits[i]
            longest = int(size.max())

            def cut(begin, width, gap):
                at = begin[:, None] + np.arange(width)
                inside = (at >= first[d][:, None]) & (at < first[d + 1][:, None])
                return np.where(inside, padded[np.clip(at, 0, len(hashes))], np.uint64(gap))

            near = alike(cut(s, longest, 0), index.words[i, :longest], size)
            d, i, s, size, edits = d[near], i[near], s[near], size[near], edits[near]
            if len(d):
                slack = int(edits.max())
                distance = edit_distances(cut(s - slack, longest + 2 * slack, 1), index.words[i, :longest], size)
                good = distance <= edits
                results.append(np.stack([d, i, distance, s - first[d]])[:, good])
        if not results:
            return (np.zeros(0, np.int64),) * 4
        d, i, distance, s = np.concatenate(results, axis=1)
        order = np.lexsort((s, distance, i, d))  # the closest passage of each item, then the first
        d, i, distance, s = d[order], i[order], distance[order], s[order]
        new = np.append(True, (d[1:] != d[:-1]) | (i[1:] != i[:-1])) if len(d) else np.zeros(0, bool)
        return d[new], index.ids[i[new]], distance[new], s[new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = text_buffers(batch.column(1))
            for low, high in pieces(offsets):
                hashes, first = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                doc, item, distance, start = search(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + low)), pa.array(item), pa.array(distance), pa.array(start)],
                    ["id", "item_id", "n_edits", "word"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", percent: int = 80,
               per_pass: int = ITEMS, min_words: int = 1) -> DataFrame:
    """Benchmark items that documents contain, as ``id_col, item_id, n_edits, word``.

    ``n_edits`` is the word edit distance of the closest passage, at most
    ``100 - percent`` per cent of the item's words, and ``word`` about where it
    begins.  Words are what lies between white space, with A-Z lower-cased.
    Items of up to four words must stand there unchanged; as such phrases also
    occur by chance, ``min_words`` can leave short items out.  Items without
    words, or null, are not looked for.  Repeated rows
    are reported each.  Items are dealt into blocks of about ``per_pass``, and
    each block passes over all documents.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    usable = items.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull())
    blocks = max(1, -(-usable.count() // per_pass))
    found = docs.sparkSession.createDataFrame([], f"id {kind}, item_id long, n_edits long, word long")
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == block).select(item_id, item_text).collect()
        index = ItemIndex([r[0] for r in rows], [r[1] for r in rows], percent, min_words)
        if len(index.ids):
            found = found.unionByName(docs.select(id_col, text_col).mapInArrow(
                _find(index), f"id {kind}, item_id long, n_edits long, word long"))
    return found.withColumnRenamed("id", id_col)
