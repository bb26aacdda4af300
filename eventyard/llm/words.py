"""Words of whole texts inside Arrow tasks.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), which is what ``bytes.split()`` gives. Natural text repeats its words,
so what an operator derives from a word (a hash bucket, token ids, scores) is
computed once per worker and looked up afterwards. The table forgets everything
when it grows past its limit, so memory stays bounded on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: SQL pattern of one word, the same rule as ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class _Rows(dict):
    """Row number of each word; words seen for the first time queue in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row


class WordTable:
    """Remembers ``derive(words)``, an array with one row per distinct word."""

    def __init__(self, derive: Callable[[list[bytes]], np.ndarray], limit: int = 300_000):
        self._derive, self._limit = derive, limit
        self._rows, self._values = _Rows(), None

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The derived row of every word, in order."""
        if len(self._rows) > self._limit:
            self._rows = _Rows()
        rows = self._rows
        known = len(rows)
        at = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
        if rows.new or self._values is None:
            fresh = self._derive(rows.new)
            if self._values is None or len(self._values) < len(rows):
                room = np.empty((max(2 * len(rows), 1024), *fresh.shape[1:]), fresh.dtype)
                if known:
                    room[:known] = self._values[:known]
                self._values = room
            self._values[known:len(rows)] = fresh
            rows.new = []
        return self._values[at]


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null gives the empty text."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def words_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of an Arrow array of texts, which of them each word is, in order,
    and where each text's words begin and end in that order; null gives no words. An empty
    text may count as one empty word."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    distinct = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    return distinct.dictionary.cast(pa.large_binary()).to_pylist(), distinct.indices.to_numpy(), offsets - offsets[0]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; an empty run gives zero."""
    out = np.zeros((len(lengths), *values.shape[1:]), np.float64)
    full = np.flatnonzero(lengths)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
        out[full] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out


_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def bare_word(word: bytes) -> str:
    """The word in lower case without punctuation at its ends."""
    return _EDGES.sub("", word.decode("utf-8", "replace").lower())
