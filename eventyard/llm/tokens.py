"""Token ids of whole texts from a word-level BPE vocabulary file.

The vocabulary lower-cases, drops white space and splits text into runs of letters,
single digits and runs of other characters. A text's ids are therefore the ids of
its words one after another, and each distinct word needs encoding only once per
worker and looking up only once per batch. Words of plain Latin letters and printable
ASCII, nearly all of them, skip the general normaliser and go to the vocabulary's merge
rules piece by piece; every other word takes the tokenizer's own full path.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventyard.llm.words import _Rows, words_of

_PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")  # without the apostrophe and <, which start contractions and special tokens
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|\n|[^a-z0-9ß-öø-ÿ\n]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Pieces(dict):
    """Ids of each run of letters, digit or run of other characters, in lower case."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._model, self._letters = tokenizer.model, _byte_letters()

    def __missing__(self, piece: str) -> list[int]:
        letters = piece if piece.isascii() else "".join(self._letters[b] for b in piece.encode())
        ids = self[piece] = [token.id for token in self._model.tokenize(letters)]
        return ids


class WordEncoder:
    """``encoder(texts)``: the ids of each text of an Arrow array, without special tokens added.

    It remembers up to ``limit`` words. When there are more, those that came up once since
    the last time are dropped."""

    def __init__(self, vocabulary: str, limit: int = 300_000):
        self._tokenizer, self._limit = Tokenizer.from_file(vocabulary), limit
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._pieces = _Pieces(self._tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._rows = _Rows()
        self._ids, self._starts, self._used = np.empty(1 << 20, self.dtype), np.zeros(self._limit + 1, np.int64), 0
        self._again = np.zeros(self._limit + 1, bool)

    def _drop_rare(self) -> None:
        rows, starts, ids, kept = self._rows, self._starts, self._ids, np.flatnonzero(self._again[:len(self._rows)])
        self._forget()
        if len(self._pieces) > self._limit // 2:
            self._pieces.clear()
        if len(kept) > self._limit // 2:
            return
        words = list(rows)
        self._rows.update((words[row], new) for new, row in enumerate(kept.tolist()))
        length = starts[kept + 1] - starts[kept]
        self._starts[1:len(kept) + 1] = np.cumsum(length)
        self._used = int(length.sum())
        self._ids = np.resize(ids[_runs(starts[kept], length)], max(2 * self._used, 1 << 20))

    def _encode(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """The ids of all words, one after another, and where each word's end."""
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        others = {i: self._tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if not _PLAIN.fullmatch(t)}
        for i in others:
            texts[i] = ""
        ids, ends, pieces = [], [], self._pieces
        for piece in _PIECES.findall("\n".join(texts).lower() + "\n"):
            if piece == "\n":
                if len(ends) in others:
                    ids += others[len(ends)]
                ends.append(len(ids))
            else:
                ids += pieces[piece]
        return ids, ends

    def _places(self, words: list[bytes]) -> np.ndarray:
        """The row of each of the distinct ``words``; new ones are encoded first."""
        if len(self._rows) > self._limit:
            self._drop_rare()
        rows = self._rows
        known = len(rows)
        at = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
        self._again[at[at < known]] = True
        if rows.new:
            fresh, ends = self._encode(rows.new)
            rows.new = []
            if len(rows) + 1 > len(self._starts):
                self._starts = np.resize(self._starts, 2 * len(rows) + 1)
                self._again = np.append(self._again, np.zeros(len(self._starts) - len(self._again), bool))
            self._starts[known + 1:len(rows) + 1] = self._used + np.array(ends)
            if self._used + len(fresh) > len(self._ids):
                self._ids = np.resize(self._ids, 2 * (self._used + len(fresh)))
            self._ids[self._used:self._used + len(fresh)] = fresh
            self._used += len(fresh)
        return at

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        distinct, which, offsets = words_of(texts)
        place = self._places(distinct)[which]
        start = self._starts[place]
        length = self._starts[place + 1] - start
        ids = self._ids[_runs(start, length)]
        ends = np.append(0, np.cumsum(length))[offsets]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``start``, one run after another."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


@cache
def encoder_of(vocabulary: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(vocabulary)
