"""Encode texts word by word, each different word rarely more than once per Python worker."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendbook.llm.text_arrays import text_buffers

MAX_WORDS = 600_000  # kept, at about 40 bytes each; those unused for longest go first
MAX_LENGTH = 200  # of a word that is kept: bounds the memory, whatever the texts hold

_BLANK = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_ODD = f"^ | $| [{_BLANK}]|[{_BLANK}] "  # a space that doesn't stand between two other characters


class _Words:
    """Words and their packed ids, last used first.

    They lie in Arrow arrays, which take less memory than Python objects
    and are searched for many words at once.
    """

    def __init__(self):
        self.words = pa.array([], pa.large_string())
        self.packed = pa.array([], pa.large_binary())

    def __iter__(self) -> Iterator[str]:
        return iter(self.words.to_pylist())

    def find(self, words: pa.Array) -> np.ndarray:
        """Where each of these different words stands, or -1."""
        number = pc.index_in(self.words, words).fill_null(-1).to_numpy()  # a table of the fewer words
        place = np.full(len(words), -1)
        known = np.flatnonzero(number >= 0)
        place[number[known]] = known
        return place

    def use(self, words: pa.Array, packed: pa.Array, place: np.ndarray) -> None:
        """Put ``words``, known so far at ``place``, before all others, and forget the last ones."""
        unused = np.ones(len(self.words), bool)
        unused[place[place >= 0]] = False
        short = pc.less_equal(pc.utf8_length(words), MAX_LENGTH)
        words, packed = words.filter(short)[:MAX_WORDS], packed.filter(short)[:MAX_WORDS]
        rest = pa.array(np.flatnonzero(unused)[:MAX_WORDS - len(words)])
        self.words = pa.concat_arrays([words, self.words.take(rest)])
        self.packed = pa.concat_arrays([packed, self.packed.take(rest)])


class WordCache:
    """Packed ids of texts for a tokenizer that never joins across a single space.

    ``encode`` takes strings and returns the packed ids of each.  A text is cut
    before every space that stands between two other characters that are no
    white space; the pieces, each with its space in front, are encoded apart.
    White space of any other kind stays inside a piece, so the result is that
    of the whole text.
    """

    _CUT = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, encode: Callable[[Sequence[str]], Sequence[bytes]], lead: str = ""):
        self._encode = encode
        self._lead = lead  # stands before every text
        self._known = _Words()

    def _split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the first one of each text."""
        column = pa.array(texts, pa.large_string())
        split = pc.split_pattern(column, " ")
        odd = np.flatnonzero(pc.match_substring_regex(column, _ODD))
        if len(odd):
            order = np.arange(len(texts))
            order[odd] = len(texts) + np.arange(len(odd))
            cut = pa.array([self._CUT.split(texts[k]) for k in odd], split.type)
            split = pa.concat_arrays([split, cut]).take(pa.array(order))
        return split.flatten(), np.append(0, np.cumsum(pc.list_value_length(split)))

    def texts(self, texts: Sequence[str]) -> list[bytes]:
        """Packed ids of every text."""
        if not texts:
            return []
        words, first = self._split(texts)
        inner = np.ones(len(words), bool)
        inner[first[:-1]] = False
        begins = words.filter(pa.array(~inner)).to_pylist()
        words = words.filter(pa.array(inner)).dictionary_encode()
        place = self._known.find(words.dictionary)
        new = words.dictionary.filter(pa.array(place < 0)).to_pylist()
        coded = self._encode([*(self._lead + word if text else "" for word, text in zip(begins, texts)),
                              *(" " + word for word in new)])
        packed = pa.concat_arrays([self._known.packed, pa.array(coded[len(texts):], pa.large_binary())])
        source = place.copy()
        source[place < 0] = len(self._known.packed) + np.arange(len(new))
        packed = packed.take(pa.array(source))
        self._known.use(words.dictionary, packed, place)

        data, at = text_buffers(packed.take(words.indices))
        data, at = memoryview(data), at[first - np.arange(len(first))].tolist()
        return [b"".join((begin, data[a:b])) for begin, a, b in zip(coded, at[:-1], at[1:])]
