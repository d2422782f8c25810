"""Fill-in-the-middle training texts: a document's middle moves to its end.

A document is cut at two line ends into prefix, middle and suffix, each part
gets its mark, and the middle comes last, so that a model learns to write text
that fits between two others.  Cuts are found for whole batches at once, and each
part is copied as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendbook.llm.text_arrays import slices, text_buffers

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
PLAIN, PSM, SPM = "plain", "psm", "spm"
ADDED = "n_units long, form string, prefix_chars long, middle_chars long, output string"


def _check_marks(marks: Sequence[str]) -> None:
    """Marks must be told from text around them without escapes."""
    for a, b in product(marks, repeat=2):
        touching = any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b))))
        if not a or touching or (a in b and a is not b) or len(set(marks)) < 3:
            raise ValueError(f"marks {a!r} and {b!r} could be mistaken for each other")


def _joined(data: bytes | np.ndarray, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """The stretches ``begins[k]:ends[k]`` of ``data``, one after another."""
    view = memoryview(data)
    return b"".join([view[a:b] for a, b in zip(begins.ravel().tolist(), ends.ravel().tolist())])


def _strings(data: bytes, lengths: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _line_cuts(raw: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of lines of each text, and where its prefix and middle end."""
    low, high = offsets[:-1], offsets[1:]
    ends = np.flatnonzero(raw == 10) + 1
    first, last = np.searchsorted(ends, low, side="right"), np.searchsorted(ends, high, side="right")
    closed = (high == low) | (np.append(ends, -1)[last - 1] == high)
    lines = last - first + ~closed
    # The end of line 0 is the text's start, that of an unclosed last line its end.
    cuts = []
    for drawn in np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1).T:
        inside = np.append(ends, 0)[np.minimum(first + drawn - 1, len(ends))]
        cuts.append(np.where(drawn == 0, low, np.where(drawn > last - first, high, inside)))
    return lines, cuts[0], cuts[1]


def _find(raw: np.ndarray, offsets: np.ndarray, mark: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where ``mark`` stands inside a text, and in which."""
    at = np.flatnonzero(raw[:max(len(raw) - len(mark) + 1, 0)] == mark[0])
    for k in range(1, len(mark)):
        at = at[raw[at + k] == mark[k]]
    of = np.searchsorted(offsets, at, side="right") - 1
    whole = at + len(mark) <= offsets[of + 1]
    return at[whole], of[whole]


def _rearrange(marks: list[bytes], percent: int, spm_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.array([len(m) for m in marks])
        for batch in slices(batches, 1):
            raw, offsets = text_buffers(batch.column(1))
            low, high = offsets[:-1], offsets[1:]
            draws = batch.column(2).flatten().to_numpy().reshape(-1, 4)
            lines, left, right = _line_cuts(raw, offsets, draws)
            plain = (low == high) | (draws[:, 2] % 100 >= percent)
            for mark in marks:
                plain[_find(raw, offsets, mark)[1]] = True
            spm = ~plain & (draws[:, 3] % 100 < spm_percent)
            left, right = np.where(plain, high, left), np.where(plain, high, right)
            # Each part behind its mark, in the order of psm; the marks follow the texts in the data.
            mark_at = np.broadcast_to(len(raw) + np.cumsum(width) - width, (len(low), 3))
            mark_end = np.where(plain[:, None], mark_at, mark_at + width)
            begin = np.stack([mark_at, np.stack([low, right, left], axis=1)], axis=2)
            end = np.stack([mark_end, np.stack([left, high, right], axis=1)], axis=2)
            begin[spm], end[spm] = begin[spm][:, [1, 0, 2]], end[spm][:, [1, 0, 2]]
            output = _joined(b"".join([raw, *marks]), begin, end)
            sizes = high - low + np.where(plain, 0, width.sum())
            begins = (raw & 0xC0) != 0x80  # first bytes of characters
            chars = [pa.array(np.array([np.count_nonzero(begins[a:b]) for a, b in zip(x, y)], np.int64), mask=plain)
                     for x, y in ((low, left), (left, right))]
            form = np.where(plain, PLAIN, np.where(spm, SPM, PSM))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines, pa.int64()), pa.array(form, pa.string()), *chars,
                 _strings(output, sizes)],
                ["row", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", marks: Sequence[str] = MARKS,
                   percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Rearrange ``percent`` of the texts, cut at line ends drawn from seed and id.

    The text column gives way to ``output``: prefix, suffix, middle (form
    ``psm``) or suffix, prefix, middle (``spm``, a share of ``spm_percent``),
    each behind its mark, or the text as it is (``plain``).  Empty and null
    texts, and those that hold a mark, stay plain.  ``n_units`` counts lines;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts.  Other
    columns stay, unless they have one of these names.  A null id counts as an
    empty one; rows with equal id and text get equal results.
    """
    _check_marks(marks)
    added = StructType.fromDDL(ADDED)
    kept = [c for c in docs.columns if c != text_col and c not in added.names]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text_col).alias("text"),
                        draws.alias("draws"))
    moved = given.mapInArrow(_rearrange([m.encode() for m in marks], percent, spm_percent),
                             StructType([given.schema["row"], *added]))
    return moved.select("row.*", *added.names)


def _put_back(marks: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            raw, offsets = text_buffers(batch.column(1))
            low, high = offsets[:-1], offsets[1:]
            form = batch.column(2).to_numpy(zero_copy_only=False)
            moved = form != PLAIN
            behind = []  # where each part begins; rearranged texts hold every mark once
            for mark in marks:
                at, of = _find(raw, offsets, mark)
                place = low.copy()
                place[moved] = at[moved[of]] + len(mark)
                behind.append(place)
            prefix, suffix, middle = behind
            spm = form == SPM
            n_prefix = np.where(moved, np.where(spm, middle - len(marks[2]), suffix - len(marks[1])) - prefix, high - low)
            n_middle = np.where(moved, high - middle, 0)
            sizes = high - low - np.where(moved, sum(map(len, marks)), 0)
            begin = np.stack([prefix, middle, suffix], axis=1)
            text = _joined(raw, begin, begin + np.stack([n_prefix, n_middle, sizes - n_prefix - n_middle], axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), _strings(text, sizes)], ["row", "text"])

    return run


def restore_order(moved: DataFrame, text_col: str = "text", marks: Sequence[str] = MARKS) -> DataFrame:
    """The inverse of :func:`fill_in_middle`, from ``output`` and ``form`` alone:
    adds the text as it was under the name ``text_col``; a null text comes back
    as an empty one."""
    kept = [c for c in moved.columns if c != text_col]
    given = moved.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "output", "form")
    back = given.mapInArrow(_put_back([m.encode() for m in marks]),
                            StructType([given.schema["row"]]).add("text", "string"))
    return back.select("row.*", F.col("text").alias(text_col))
