"""Language identification for texts that may mix languages.

A model holds, per language, the probability of every hashed character
trigram.  A text is a mixture: each of its words comes from one language, with
the likelihood of the word's trigrams.  Expectation-maximisation estimates the
language shares.  Languages are then added, largest share first, as long as the
likelihood gains more than the penalty for another language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from lendbook.llm.text_arrays import LOWER, pieces, slices, text_buffers, words

BINS = 1 << 15
TEXTS_PER_LANGUAGE = 3000  # about as many labelled texts are learned from, at most
_ROUNDS = 6


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_likelihood: np.ndarray  # of each trigram bin (rows) in each language, float32


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of the byte trigrams of each word with a blank on either side, the
    first trigram of every word, and the first word of every text."""
    start, end, first = words(data, offsets)
    size = end - start
    at = np.cumsum(size + 1) - size  # a blank before each word, one at the very end
    letters = np.zeros(int(size.sum()) + len(size) + 1, np.uint32)
    inside = np.repeat(at - start, size)
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
    letters[place + inside] = LOWER[data[place]]
    code = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    bins = (code * np.uint32(2654435761)) >> np.uint32(32 - 15)
    return bins, at - 1, first


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    id_col: str = "doc_id", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn trigram likelihoods from labelled texts.

    Of every language about ``per_language`` texts are used, chosen by a hash of
    the id; with fewer, all of them.  Rows without text or language are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((BINS, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages
                                        for x in (k, min(1.0, per_language / counts[k]))]), F.col(lang_col))
    chosen = rows.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) < share * 1_000_000)
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(number), BINS), np.int64)
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            label = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            for low, high in pieces(offsets):
                bins, first, doc = _trigrams(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                if len(bins):
                    edge = np.append(first, len(bins))[doc]
                    of = np.repeat(label[low:high], np.diff(edge))
                    total += np.bincount(of * BINS + bins[edge[0]:], minlength=total.size).reshape(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    # One small table of counts per task; few tasks, as the sample is bounded.  The
    # texts are read and chosen by as many tasks as the table has parts.
    parts = chosen.select(lang_col, text_col).repartition(8).mapInArrow(count, "total binary").collect()
    total = sum(np.frombuffer(p.total, np.int64).reshape(len(languages), BINS) for p in parts)
    chance = (total + 0.5) / (total.sum(axis=1, keepdims=True) + 0.5 * BINS)
    return LanguageModel(languages, np.ascontiguousarray(np.log(chance).T.astype(np.float32)))


def _shares(chance: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text by expectation-maximisation, and log-likelihoods.

    ``chance`` holds each word's likelihood per language, ``first`` each text's
    first word, ``allowed`` the languages of each text.
    """
    size = np.diff(np.append(first, len(chance)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_ROUNDS):
        joint = chance * np.repeat(share, size, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first, axis=0) / size[:, None]
    total = np.einsum("ij,ij->i", chance, np.repeat(share, size, axis=0))
    return share, np.add.reduceat(np.log(total), first)


def mixtures(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Language shares of every text; languages outside the chosen set have none,
    and a text without words has no shares."""
    shares = np.zeros((len(offsets) - 1, len(model.languages)))
    bins, first, doc = _trigrams(data, offsets)
    full = np.flatnonzero(np.diff(doc))
    if not len(full) or not model.languages:
        return shares
    level = np.add.reduceat(model.log_likelihood[bins], first, axis=0)
    best = level.max(axis=1, keepdims=True)
    chance = np.exp(np.maximum(level - best, -30)).astype(np.float64)
    begin = doc[full]
    every = np.ones((len(full), len(model.languages)))
    share, _ = _shares(chance, begin, every)
    rank = np.argsort(-share, axis=1, kind="stable")
    chosen = np.zeros_like(share)
    chosen[np.arange(len(full)), rank[:, 0]] = 1
    # The log-likelihood is concave in the shares.  Its slope where the main language has
    # all words thus bounds what another can gain, and most texts end here without loss.
    size = np.diff(doc)[full]
    main = chance[np.arange(len(chance)), np.repeat(rank[:, 0], size)]
    gain = np.add.reduceat(chance / main[:, None], begin, axis=0).max(axis=1) - size
    mixed = np.flatnonzero(gain > np.log(size + 1))
    if len(mixed):
        rows = np.concatenate([np.arange(begin[k], begin[k] + size[k]) for k in mixed])
        part, at = chance[rows], np.cumsum(size[mixed]) - size[mixed]
        allowed = chosen[mixed].copy()
        kept, likely = _shares(part, at, allowed)
        for k in range(1, len(model.languages)):
            allowed[np.arange(len(mixed)), rank[mixed, k]] = 1
            wider, gained = _shares(part, at, allowed)
            better = gained - likely > np.log(size[mixed] + 1)
            kept[better], likely[better] = wider[better], gained[better]
            allowed[~better, rank[mixed[~better], k]] = 0
        chosen[mixed] = kept
    shares[full] = chosen
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep_text: bool = False) -> DataFrame:
    """Add the main language and the language shares of every text.

    Returns the other columns of ``docs`` (and the text if ``keep_text``) with
    ``lang_pred``, ``score`` (that language's share of the words, 0 to 1) and
    ``shares`` (language to share, only languages of the chosen set); columns
    that already have these names are replaced.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if nothing was
    learned.  Each row is judged by its text alone.
    """
    added = ("lang_pred", "score", "shares")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added and (keep_text or c != text_col)]
    source = docs.select(F.col(text_col).alias("text"), F.col(text_col).rlike(r"\p{L}").alias("letters"),
                         F.struct(F.lit(0).alias("_"), *kept).alias("rest"))
    schema = source.select("rest").schema
    for name, kind in zip(added, (StringType(), DoubleType(), MapType(StringType(), DoubleType()))):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in slices(batches, 0):
            data, offsets = text_buffers(batch.column(0))
            shares = [mixtures(model, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                      for a, b in pieces(offsets)]
            shares = np.concatenate(shares) if shares else np.zeros((0, len(model.languages)))
            shares *= np.asarray(batch.column(1).fill_null(False))[:, None]
            score = shares.max(axis=1, initial=0)
            pick = np.where(score > 0, shares.argmax(axis=1) if shares.shape[1] else 0, len(model.languages))
            row, column = np.nonzero(shares)
            found = pa.MapArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(shares) + 1)), pa.int32()),
                pa.array(names[column], pa.string()), pa.array(shares[row, column]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(names[pick], pa.string()), pa.array(np.minimum(score, 1.0)), found],
                ["rest", *added])

    return source.mapInArrow(run, schema).select("rest.*", *added).drop("_")
