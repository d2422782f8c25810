"""Encode text to the pieces of a SentencePiece BPE model, and decode it.

All different words of a batch form one text with a suffix array.  A binary
search finds the range of suffixes that begin with each piece, so every place
where a piece fits is known at once, as an edge over its characters.  Edges
are then relaxed piece by piece in the model's order of preference, each
piece's by position: one is taken if exactly two current tokens fill it.  That
is the order in which the model merges.

A few pieces can come about from a part that ranks behind them, and a few have
equal ranks.  Words where that happens are left to the sentencepiece library.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendbook.llm.run_index import suffix_order
from lendbook.llm.text_arrays import slices
from lendbook.llm.token_files import id_type
from lendbook.llm.word_cache import WordCache

_WORD = 7  # symbols of 9 bits in one comparison
_PART_TEXT = 4 << 20  # text encoded at a time
_INDEXED = 1 << 19  # characters of new words in one suffix array; a longer word has its own
_SPACE = "▁"  # how pieces write a space


class PieceModel:
    """Pieces of a serialized BPE model that writes unknown characters as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must be of type BPE with byte fallback")
        rule = proto.normalizer_spec
        if rule.precompiled_charsmap or rule.remove_extra_whitespaces or not rule.add_dummy_prefix:
            raise ValueError("the model must keep its text as it is, after one added space")
        self.library = SentencePieceProcessor(model_proto=model)
        self.kind = id_type(len(proto.pieces))
        self.bytes_of: list[bytes] = []
        self.byte_id = np.zeros(256, np.int64)
        pieces = []
        for number, piece in enumerate(proto.pieces):
            if piece.type == 6:  # one byte, as <0x0A>
                value = int(piece.piece[3:5], 16)
                self.byte_id[value] = number
                self.bytes_of.append(bytes([value]))
            elif piece.type in (1, 4):
                text = piece.piece.replace(_SPACE, " ")
                self.bytes_of.append(text.encode())
                pieces.append((-piece.score, number, text))
            else:
                self.bytes_of.append(b"")
        pieces.sort()
        scores = np.array([score for score, _, _ in pieces])
        self.tied = np.append(False, scores[1:] == scores[:-1]) | np.append(scores[1:] == scores[:-1], False)
        if any(" " in text.lstrip(" ") for _, _, text in pieces):
            raise ValueError("pieces must not join words")
        self.ids = np.array([number for _, number, _ in pieces])
        self.sizes = np.array([len(text.encode()) for _, _, text in pieces])
        self.single = np.array([len(text) == 1 for _, _, text in pieces])
        rank = {text: k for k, (_, _, text) in enumerate(pieces)}
        # Pieces that a later-ranked part can complete: by that part.
        self.late: dict[int, list[int]] = {}
        for k, (_, _, text) in enumerate(pieces):
            for cut in range(1, len(text)):
                a, b = rank.get(text[:cut]), rank.get(text[cut:])
                if a is not None and b is not None:
                    for part, size in ((a, cut), (b, len(text) - cut)):
                        if part > k and size > 1:
                            self.late.setdefault(part, []).append(k)
        words = -(-int(self.sizes.max()) // _WORD)
        self.low = np.zeros((len(pieces), words), np.uint64)
        self.high = np.full((len(pieces), words), np.uint64(2**63 - 1))
        for k, (_, _, text) in enumerate(pieces):
            data = text.encode()
            for w in range(words):
                value = 0
                part = data[w * _WORD:(w + 1) * _WORD]
                for byte in part:
                    value = value << 9 | byte + 1
                rest = 9 * (_WORD - len(part))
                self.low[k, w] = value << rest
                self.high[k, w] = (value + 1 << rest) - 1

    def _ranges(self, order: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that begin with each piece, by binary search."""
        found = []
        for bound, after in ((self.low, False), (self.high, True)):
            low, high = np.zeros(len(bound), np.int64), np.full(len(bound), len(order))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                suffix = order[np.minimum(middle, len(order) - 1)]
                before = np.full(len(bound), after)  # equal keys lie before the upper end
                for w in range(bound.shape[1] - 1, -1, -1):
                    key = keys[np.minimum(suffix + w * _WORD, len(keys) - 1)]
                    before = np.where(key == bound[:, w], before, key < bound[:, w])
                low = np.where(open_ & before, middle + 1, low)
                high = np.where(open_ & ~before, middle, high)
            found.append(low)
        return found[0], found[1]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Packed piece ids of strings that each begin with the space before a word."""
        found: list[bytes] = []
        low = size = 0
        for high, text in enumerate(texts):
            if size and size + len(text) > _INDEXED:
                found += self._encode(texts[low:high])
                low, size = high, 0
            size += len(text)
        return found + self._encode(texts[low:])

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        coded = [text.encode() for text in texts]
        sizes = np.array([len(x) for x in coded])
        data = np.frombuffer(b"".join(coded), np.uint8)
        if not len(data):
            return [b""] * len(coded)
        begin = np.concatenate([[0], np.cumsum(sizes + 1)])
        place = np.arange(len(data)) + np.repeat(np.arange(len(coded)), sizes)
        symbols = np.zeros(begin[-1], np.uint64)
        symbols[place] = data.astype(np.uint64) + 1
        padded = np.concatenate([symbols, np.zeros(_WORD, np.uint64)])
        keys = np.zeros(len(symbols) + 1, np.uint64)
        for k in range(_WORD):
            keys[:-1] = keys[:-1] << np.uint64(9) | padded[k:k + len(symbols)]
        order, _ = suffix_order(symbols, int(self.sizes.max()))
        low, high = self._ranges(order, keys)

        # Tokens at first are characters: where each one ends, 0 where none begins.
        starts = place[(data & 0xC0) != 0x80]
        ends = np.append(starts[1:], len(symbols))
        ends = np.minimum(ends, begin[np.searchsorted(begin, starts, side="right")] - 1)
        stop = np.zeros(len(symbols) + 1, np.int64)
        stop[starts] = ends
        token = np.full(len(symbols), -1, np.int64)
        present = high > low
        for k in np.flatnonzero(present & self.single):
            token[order[low[k]:high[k]]] = self.ids[k]
        doubtful = []
        for k in np.flatnonzero(present & ~self.single):
            at = order[low[k]:high[k]]
            taken = self._fill(stop, at, self.sizes[k])
            if taken is None:
                continue
            at, middle = taken
            stop[at] = at + self.sizes[k]
            stop[middle] = 0
            token[at] = self.ids[k]
            if self.tied[k]:  # among equals the library goes by position, whatever the piece
                doubtful.append(at)
            for other in self.late.get(int(k), ()):
                again = self._fill(stop, order[low[other]:high[other]], self.sizes[other])
                if again is not None:
                    doubtful.append(again[0])

        first = np.flatnonzero(stop[:-1])
        ids = token[first]
        unknown = ids < 0  # characters without a piece: one id per byte
        length = np.where(unknown, stop[first] - first, 1)
        out = np.repeat(ids, length)
        source = np.repeat(first, length) + np.arange(len(out)) - np.repeat(np.cumsum(length) - length, length)
        raw = out < 0
        out[raw] = self.byte_id[(symbols[source[raw]] - np.uint64(1)).astype(np.int64)]
        cuts = np.searchsorted(source, begin) * self.kind.itemsize
        packed = out.astype(self.kind).tobytes()
        result = [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        if doubtful:
            for k in np.unique(np.searchsorted(begin, np.concatenate(doubtful), side="right") - 1):
                result[k] = np.array(self.library.encode(texts[k][1:]), self.kind).tobytes()
        return result

    @staticmethod
    def _fill(stop: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Places where two tokens side by side fill the edge, the leftmost of overlapping ones."""
        middle = stop[at]
        fits = (middle > 0) & (middle < at + size)
        at, middle = at[fits], middle[fits]
        fits = stop[middle] == at + size
        if not fits.any():
            return None
        at, middle = at[fits], middle[fits]
        if len(at) > 1:
            by = np.argsort(at)
            at, middle = at[by], middle[by]
            chained = np.append(False, at[1:] == middle[:-1])
            if chained.any():
                place = np.arange(len(at))
                free = (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0
                at, middle = at[free], middle[free]
        return at, middle

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        pieces = self.bytes_of
        data = b"".join([pieces[k] for k in np.frombuffer(packed, self.kind).tolist()])
        return data.decode(errors="replace").removeprefix(" ")


_models: dict[int, tuple[PieceModel, WordCache]] = {}


def shared_model(model: bytes) -> tuple[PieceModel, WordCache]:
    """One model per Python worker, as workers outlive tasks."""
    key = zlib.crc32(model)
    if key not in _models:
        pieces = PieceModel(model)
        _models[key] = pieces, WordCache(pieces.encode, lead=" ")
    return _models[key]


def _with_column(df: DataFrame, text: str, name: str, kind: str, convert) -> DataFrame:
    """``df`` with the column ``text`` replaced by ``name``, made batch by batch."""
    kept = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(kept), _PART_TEXT):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], convert(batch.columns[-1])], [*kept, name])

    schema = df.select(*[f"`{c}`" for c in kept]).schema.add(name, kind)
    return df.select(*[f"`{c}`" for c in kept], f"`{text}`").mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Replace ``text_col`` by the packed ids of its pieces.

    ``model`` is the content of a SentencePiece model file.  Ids are
    little-endian unsigned integers of 2 bytes, or 4 for more than 65,536
    pieces.  A null or empty text has no ids.  A column that is already called
    ``ids_col`` is replaced; all others stay.
    """

    def convert(texts: pa.Array) -> pa.Array:
        return pa.array(shared_model(model)[1].texts([t or "" for t in texts.to_pylist()]), pa.binary())

    return _with_column(docs.drop(ids_col), text_col, ids_col, "binary", convert)


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Replace packed ids by their text; no ids, or null, give an empty text."""

    def convert(ids: pa.Array) -> pa.Array:
        pieces, _ = shared_model(model)
        return pa.array([pieces.decode(x or b"") for x in ids.to_pylist()], pa.string())

    return _with_column(docs.drop(text_col), ids_col, text_col, "string", convert)
