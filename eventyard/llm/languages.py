"""Languages of mixed texts: a Viterbi path over words.

The script of a word's letters narrows its candidate languages to those written in
that script. Each candidate scores the word by its letter groups. The best path
through all words of a text, with a penalty for every switch of language, labels
spans of one language; a text's language is the one with most letters in its spans.

Null texts and texts without letters are ``und``, undetermined, with score 0. A word
without letters goes with its neighbours. A word in a script that no known language
uses leaves all languages open. Between equally good languages the first by name wins.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.words import WordTable, bare_word, segment_sums, texts_of

GRAMS = 1 << 16  # buckets of letter groups: the upper 16 bits of a 64-bit product
#: First code point of each script's ranges, in order; letters elsewhere are "other".
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0780: "other", 0x0900: "devanagari", 0x0980: "other", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian",
    0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x2C60: "latin",
    0x2C80: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other",
}
_STARTS, _SCRIPTS = list(SCRIPT_STARTS), list(SCRIPT_STARTS.values())
SCRIPTS = sorted(set(_SCRIPTS))


def script_of(word: str) -> int:
    """Number of the script of the word's first letter, -1 if it has no letter."""
    for char in word:
        if char.isalpha():
            return SCRIPTS.index(_SCRIPTS[bisect_right(_STARTS, ord(char)) - 1])
    return -1


def gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all groups of two to four bytes of each word, its ends marked by a
    space, and how many groups each word has."""
    marked = [f" {word} ".encode() for word in words]
    size = np.fromiter(map(len, marked), np.int64, len(marked))
    code = np.frombuffer(b"".join(marked) + b"   ", np.uint8).astype(np.uint64)
    left = np.repeat(np.cumsum(size), size) - np.arange(size.sum())  # bytes to the word's end
    value, buckets = code[:len(left)], []
    for n in (2, 3, 4):
        value = (value << np.uint64(8)) | code[n - 1:len(left) + n - 1]
        hashed = ((value + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        buckets.append(np.where(left >= n, hashed.astype(np.int64), -1))
    table = np.stack(buckets, 1)
    return table[table >= 0], np.maximum(3 * size - 6, 0)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log-probability of each letter group (row) in each language.
    grams: np.ndarray
    #: Whether a language (column) is written in a script (row).
    written: np.ndarray
    switch_penalty: float

    def describe(self, words: list[bytes]) -> np.ndarray:
        """Per word: its number of letters, then its score in every language."""
        out = np.zeros((len(words), 1 + len(self.languages)), np.float32)
        bare = [bare_word(word) for word in words]
        script = np.fromiter(map(script_of, bare), np.int64, len(bare))
        rows = np.flatnonzero(script >= 0)
        if len(rows):
            buckets, groups = gram_buckets([bare[row] for row in rows])
            size = np.array([len(bare[row]) for row in rows])
            scores = segment_sums(self.grams[buckets], groups) * (np.minimum(size, 8) / groups)[:, None]
            open_ = self.written[script[rows]]
            scores -= 50 * (~open_ & open_.any(1, keepdims=True))
            out[rows, 0] = size
            out[rows, 1:] = scores - scores.max(1, keepdims=True)
        return out


def fit(sample: DataFrame, label: str = "lang", switch_penalty: float = 6.0) -> LanguageModel:
    """Learn from a bounded sample of texts with a known language.

    Letter groups are counted on the executors, by language; the result is one row of
    counts per language. Without any text of a known language the model knows none, and
    every prediction is ``und``.
    """
    schema = "lang string, grams binary, scripts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, language in zip(texts_of(batch), batch.column(label).to_pylist()):
                words.setdefault(language, Counter()).update(text.split())
        languages, gram_rows, script_rows = list(words), [], []
        for language in languages:
            bare = list(map(bare_word, words[language]))
            times = np.fromiter(words[language].values(), np.float64, len(bare))
            script = np.fromiter(map(script_of, bare), np.int64, len(bare))
            rows = np.flatnonzero(script >= 0)
            buckets, groups = gram_buckets([bare[row] for row in rows])
            seen = np.bincount(buckets, np.repeat(times[rows], groups), GRAMS)
            scripts = np.bincount(script[rows], times[rows], len(SCRIPTS))
            gram_rows.append(seen.tobytes())
            script_rows.append(scripts.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(gram_rows, pa.binary()), pa.array(script_rows, pa.binary())],
                                         ["lang", "grams", "scripts"])

    counts: dict[str, np.ndarray] = {}
    known = sample.select("text", label).where(F.col(label).isNotNull()).coalesce(8)
    for row in known.mapInArrow(count, schema).toLocalIterator():
        both = np.concatenate([np.frombuffer(row["grams"]), np.frombuffer(row["scripts"])])
        counts[row["lang"]] = counts.get(row["lang"], 0) + both
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool), switch_penalty)
    table = np.array([counts[language] for language in languages])
    seen, scripts = table[:, :GRAMS] + 0.5, table[:, GRAMS:]
    log_share = np.log(seen / seen.sum(1, keepdims=True))
    return LanguageModel(languages, log_share.T.astype(np.float32), (scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)).T & (scripts.T > 0), switch_penalty)


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word on the best path through its text.

    ``scores`` has a row per word, text after text, and ``lengths`` the words of each
    text. All texts take one step at a time side by side, the longest first, so a step
    works on an array of those that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    steps = int(lengths.max(initial=0))
    running = np.searchsorted(-lengths[order], -np.arange(steps), side="left")
    path = np.zeros(len(scores), np.int16)
    if not steps:
        return path
    came_from = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    total = scores[starts[:running[0]]]
    final = total.copy()
    for step in range(1, steps):
        n = running[step]
        if n < len(total):
            final[n:len(total)] = total[n:]
            total = total[:n]
        best = total.argmax(1)
        jump = (total.max(1) - penalty)[:, None]
        rows = starts[:n] + step
        switch = jump > total
        came_from[rows] = np.where(switch, best[:, None], stay)
        total = np.where(switch, jump, total) + scores[rows]
    final[:len(total)] = total
    state = final.argmax(1)
    for step in range(steps - 1, -1, -1):
        n = running[step]
        rows = starts[:n] + step
        path[rows] = state[:n]
        if step:
            state[:n] = came_from[rows, state[:n]]
    return path


def _labelled(batch: pa.RecordBatch, table: WordTable, model: LanguageModel):
    """Words per text, and of every word its letters and its language."""
    words = [text.split() for text in texts_of(batch)]
    lengths = np.array([len(w) for w in words], np.int64)
    values = table([w for own in words for w in own])
    return lengths, values[:, 0], best_paths(values[:, 1:], lengths, model.switch_penalty)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the share of letters in its spans.

    All other columns are passed on; columns already called so are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if not model.languages:
        return documents.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.describe)
        for batch in batches:
            lengths, letters, path = _labelled(batch, table, model)
            by_language = np.stack([segment_sums(np.where(path == k, letters, 0), lengths) for k in range(len(model.languages))], 1)
            whole, best = by_language.sum(1), by_language.argmax(1)
            names = [model.languages[k] if n else "und" for k, n in zip(best, whole)]
            score = by_language.max(1) / np.maximum(whole, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    return documents.mapInArrow(add, schema)


def spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, first_word, n_words, lang`` of every span of one language, in order."""
    schema = T.StructType([documents.schema["doc_id"], T.StructField("first_word", T.LongType()),
                           T.StructField("n_words", T.LongType()), T.StructField("lang", T.StringType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.describe)
        for batch in batches:
            lengths, _, path = _labelled(batch, table, model)
            text = np.repeat(np.arange(len(lengths)), lengths)
            first = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])])[:len(path)])
            begin = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[first])), pa.array(first - begin[text[first]], pa.int64()),
                 pa.array(np.diff(np.append(first, len(path))), pa.int64()), pa.array([model.languages[k] for k in path[first]], pa.string())],
                schema.names)

    return documents.select("doc_id", "text").mapInArrow(split, schema)
