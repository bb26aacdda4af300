"""Quality scores from a factorisation machine.

A document is described by its distinct words (hashed to buckets), statistics of
its structure and, where wanted, metadata columns. The model adds a weight per
feature and the inner product of two low-rank vectors per pair of features. The
sum over all pairs is computed in linear time from the identity

    sum over i<j of <v_i, v_j> x_i x_j  =  half of (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2)

Null and empty texts have no words and are scored by their structure alone. Rows
that repeat get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.words import WordTable, segment_sums, texts_of

BUCKETS = 1 << 16
RANK = 8

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_PUNCTUATION = np.frombuffer(b"!\"'(),-./:;?[]", np.uint8)


def structure(text: bytes, words: list[bytes], n_distinct: int) -> list[float]:
    """Statistics of a text that do not depend on which words it holds."""
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n_words = max(len(text), 1), max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line]
    return [
        np.log1p(len(words)),
        (len(text) - n[32] - n[10]) / n_words / 10,
        n_distinct / n_words,
        n[65:91].sum() / size,
        n[48:58].sum() / size,
        n[_SYMBOLS].sum() / size,
        n[_PUNCTUATION].sum() / size,
        n[124] / n_words,
        n[128:].sum() / size,
        len(lines) / n_words,
        1 - len(set(lines)) / max(len(lines), 1),
        float(not words),
    ]


N_STATS = len(structure(b"", [], 0))


def word_buckets(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) % BUCKETS for w in words), np.int64, len(words))


def metadata_buckets(batch: pa.RecordBatch, metadata: Sequence[str]) -> np.ndarray:
    """One bucket per row and metadata column. Numbers count by their power of two."""
    out = np.empty((batch.num_rows, len(metadata)), np.int64)
    for k, name in enumerate(metadata):
        for row, value in enumerate(batch.column(name).to_pylist()):
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                value = f"2^{np.frexp(float(value))[1]}"
            out[row, k] = xxhash.xxh64_intdigest(f"{name}={value}") % BUCKETS
    return out


@dataclass
class FactorisationMachine:
    """Fitted weights. ``words`` has a row per bucket: weight, then ``RANK`` factors."""

    bias: float
    words: np.ndarray
    stats: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...]

    def stat_values(self, raw: np.ndarray) -> np.ndarray:
        return np.clip((raw - self.mean) / self.scale, -4, 4)

    def combine(self, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Log-odds from per-document sums of weights and factors, and of squared factors."""
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)


def _described(documents: DataFrame, label: str, metadata: Sequence[str]) -> DataFrame:
    schema = T.StructType([
        T.StructField("buckets", T.BinaryType()), T.StructField("stats", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.DoubleType()),
    ])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_buckets)
        for batch in batches:
            extra = metadata_buckets(batch, metadata)
            rows = []
            for text, label_, more in zip(texts_of(batch), batch.column(label).to_pylist(), extra, strict=True):
                words = text.split()
                distinct = list(set(words))
                own = np.concatenate([table(distinct), more]).astype(np.int32)
                rows.append({"buckets": own.tobytes(), "stats": structure(text, words, len(distinct)), "label": float(label_)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("buckets", pa.binary()), ("stats", pa.list_(pa.float64())), ("label", pa.float64())]))

    return documents.select("text", *metadata, label).mapInArrow(describe, schema)


def fit(sample: DataFrame, label: str = "quality", metadata: Sequence[str] = (), epochs: int = 8, seed: int = 7) -> FactorisationMachine:
    """Fit on a bounded labelled sample (see ``stages.labelled_sample``).

    Features are computed on the executors; only bucket numbers and statistics of
    the sample reach the driver, where the weights are found by Adagrad. An empty
    sample gives a model that scores every text 0.5.
    """
    rows = _described(sample, label, metadata).collect()
    rng = np.random.default_rng(seed)
    words = np.zeros((BUCKETS, RANK + 1))
    words[:, 1:] = rng.normal(0, 0.02, (BUCKETS, RANK))
    stats = np.zeros((N_STATS, RANK + 1))
    stats[:, 1:] = rng.normal(0, 0.02, (N_STATS, RANK))
    raw = np.array([r["stats"] for r in rows]).reshape(-1, N_STATS)
    mean = raw.mean(0) if len(rows) else np.zeros(N_STATS)
    scale = raw.std(0) + 1e-3 if len(rows) else np.ones(N_STATS)
    model = FactorisationMachine(0.0, words, stats, mean, scale, tuple(metadata))
    if not rows:
        words[:] = stats[:] = 0
        return model
    own = [np.frombuffer(r["buckets"], np.int32) for r in rows]
    label_ = np.array([r["label"] for r in rows])
    dense = model.stat_values(raw)
    word_seen, stat_seen, bias_seen = np.full_like(words, 1e-2), np.full_like(stats, 1e-2), 1e-2
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch / 2)
        order = rng.permutation(len(rows))
        for start in range(0, len(order), 128):
            pick = order[start:start + 128]
            lengths = np.array([len(own[i]) for i in pick])
            column = np.concatenate([own[i] for i in pick])
            x = np.repeat(1 / np.sqrt(np.maximum(lengths, 1)), lengths)[:, None]
            row = np.repeat(np.arange(len(pick)), lengths)
            d = dense[pick]
            part = words[column] * x
            sums = segment_sums(part, lengths) + d @ stats
            squares = segment_sums((part[:, 1:] ** 2).sum(1), lengths) + (d ** 2) @ (stats[:, 1:] ** 2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(model.combine(sums, squares), -30, 30))) - label_[pick]) / len(pick)
            # The gradient of a feature's factors is x (sum v x) - v x^2.
            pull = np.concatenate([np.ones((len(pick), 1)), sums[:, 1:]], 1)
            by_entry = error[row, None] * x * pull[row]
            by_entry[:, 1:] -= error[row, None] * x * part[:, 1:]
            used, at = np.unique(column, return_inverse=True)
            slope = np.stack([np.bincount(at, by_entry[:, f], len(used)) for f in range(RANK + 1)], 1) + 1e-6 * words[used]
            word_seen[used] += slope ** 2
            words[used] -= rate * slope / np.sqrt(word_seen[used])
            slope = d.T @ (error[:, None] * pull)
            slope[:, 1:] -= ((error[:, None] * d ** 2).sum(0))[:, None] * stats[:, 1:]
            stat_seen += slope ** 2
            stats -= rate * slope / np.sqrt(stat_seen)
            bias_seen += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(bias_seen)
    return model


def score(documents: DataFrame, model: FactorisationMachine, column: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1 for every whole text.

    All columns are passed on; one that is already called ``column`` is replaced.
    """
    documents = documents.drop(column)
    schema = T.StructType([*documents.schema.fields, T.StructField(column, T.DoubleType())])
    v = model.words[:, 1:]
    per_bucket = np.concatenate([model.words, (v ** 2).sum(1)[:, None]], 1).astype(np.float32)
    stats, stat_squares = model.stats, (model.stats[:, 1:] ** 2).sum(1)
    slim = FactorisationMachine(model.bias, np.empty((0, 0)), np.empty((0, 0)), model.mean, model.scale, model.metadata)

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(lambda words: per_bucket[word_buckets(words)])
        for batch in batches:
            texts = texts_of(batch)
            raw = np.zeros((len(texts), N_STATS))
            distinct: list[bytes] = []
            lengths = np.zeros(len(texts), np.int64)
            for i, text in enumerate(texts):
                words = text.split()
                own = set(words)
                lengths[i] = len(own)
                distinct.extend(own)
                raw[i] = structure(text, words, len(own))
            sums = segment_sums(table(distinct), lengths)
            for more in metadata_buckets(batch, slim.metadata).T:
                sums += per_bucket[more]
            n = np.maximum(lengths + len(slim.metadata), 1)[:, None]
            d = slim.stat_values(raw)
            margin = slim.combine(sums[:, :-1] / np.sqrt(n) + d @ stats, sums[:, -1] / n[:, 0] + (d ** 2) @ stat_squares)
            result = pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, result], [*batch.schema.names, column])

    return documents.mapInArrow(add_scores, schema)


def judge(documents: DataFrame, model: FactorisationMachine, threshold: float) -> DataFrame:
    """``documents`` with ``score`` and ``predicted`` (1 from ``threshold`` on, else 0)."""
    return score(documents, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
