"""Graded toxicity from cumulative-link ordinal regression.

A text has sparse features: its distinct words and their beginnings, hashed. One
weight per feature is shared by all grades, and rising thresholds part them:

    P(grade > k) = 1 / (1 + exp(threshold_k - weights . features))

The expected severity is the sum of these over all k. Where labels only say toxic or
not, grades are made from them: a toxic text is graded by how many of its words are
typical of toxic texts. Null and empty texts have no features and get the severity of
that. Rows that repeat get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventyard.llm.words import WordTable, bare_word, words_of

BUCKETS = 1 << 20
#: A word counts in full and by its first four, five and six letters.
BEGINNINGS = (4, 5, 6)


def word_features(words: list[bytes]) -> np.ndarray:
    """Buckets of each word and its beginnings (a row per word); -1 where there is none."""
    out = np.full((len(words), 1 + len(BEGINNINGS)), -1, np.int64)
    for row, word in enumerate(words):
        bare = bare_word(word)
        if bare:
            out[row, 0] = xxhash.xxh64_intdigest(bare) % BUCKETS
            for k, n in enumerate(BEGINNINGS, 1):
                if len(bare) > n:
                    out[row, k] = xxhash.xxh64_intdigest(f"{bare[:n]}-") % BUCKETS
    return out


def _features(batches: Iterator[pa.RecordBatch], keep: np.ndarray | None = None):
    """Per batch: the batch, and the buckets of its texts as text, bucket and times, in order
    of the texts. With ``keep``, a column number per bucket, only kept features remain."""
    columns = None if keep is None else np.append(keep, -1)
    table = WordTable(word_features if keep is None else lambda words: columns[word_features(words)])
    for batch in batches:
        distinct, which, offsets = words_of(batch.column("text"))
        found = table(distinct)
        text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        use = (found >= 0).any(1)[which]
        found, text = found[which[use]], text[use]
        key, times = np.unique((text[:, None] * BUCKETS + found)[found >= 0], return_counts=True)
        yield batch, key // BUCKETS, key % BUCKETS, times


@dataclass
class OrdinalModel:
    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, margin: np.ndarray) -> np.ndarray:
        """P(grade > k) for every k (a column each)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - margin[:, None], -30, 30)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int,
                steps: int = 500, ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and rising thresholds for sparse features, by Adam on all rows."""
    n, top = len(grades), int(grades.max(initial=1))
    over = (grades[:, None] > np.arange(top)).astype(float)
    share = np.clip(over.mean(0), 0.5 / n, 1 - 0.5 / n)
    at = np.concatenate([np.log(1 / share - 1)[:1], np.maximum(np.diff(np.log(1 / share - 1)), 0.1)])
    # The thresholds are a first one and positive gaps, so they always rise.
    w = np.concatenate([np.zeros(n_columns), at[:1], np.log(at[1:])])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        gaps = np.exp(w[n_columns + 1:])
        thresholds = w[n_columns] + np.concatenate([[0], np.cumsum(gaps)])
        margin = np.bincount(rows, w[columns] * values, n)
        p = 1 / (1 + np.exp(np.clip(thresholds - margin[:, None], -30, 30)))
        # Likelihood of a grade: P(> grade - 1) - P(> grade).
        edges = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], 1)
        own = np.maximum(edges[np.arange(n), grades] - edges[np.arange(n), grades + 1], 1e-12)
        slope = edges * (1 - edges)
        by_edge = np.zeros_like(edges)
        by_edge[np.arange(n), grades] = slope[np.arange(n), grades] / own
        by_edge[np.arange(n), grades + 1] -= slope[np.arange(n), grades + 1] / own
        by_threshold = by_edge[:, 1:-1].sum(0) / n
        g = np.concatenate([-np.bincount(columns, by_edge.sum(1)[rows] * values, n_columns) / n + ridge * w[:n_columns],
                            [by_threshold.sum()], gaps * np.cumsum(by_threshold[::-1])[::-1][1:]])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:n_columns], w[n_columns] + np.concatenate([[0], np.cumsum(np.exp(w[n_columns + 1:]))])


def graded(toxic: np.ndarray, typical: np.ndarray, grades: int) -> np.ndarray:
    """0 for texts that are not toxic; the toxic ones in ``grades`` parts by ``typical``."""
    out = np.zeros(len(toxic), np.int64)
    if toxic.any():
        edges = np.quantile(typical[toxic], np.arange(1, grades) / grades)
        out[toxic] = 1 + (typical[toxic, None] > edges).sum(1)
    return out


def fit(sample: DataFrame, label: str = "toxic", grades: int = 3) -> OrdinalModel:
    """Fit on a bounded labelled sample.

    ``label`` is 0 for harmless texts. If it has values above 1 they are taken as the
    grades, otherwise ``grades`` degrees are made. Features are counted on the
    executors; kept are those found in at least 1 % of the toxic texts and over seven
    times as often there as elsewhere.
    """
    def buckets(batches):
        for batch, text, bucket, times in _features(batches):
            cut = np.searchsorted(text, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.tobytes() for b in np.split(c.astype(np.int32), cut)][:batch.num_rows], pa.binary()) for c in (bucket, times)]
                + [batch.column(label).cast(pa.int64())], ["buckets", "times", "label"])

    found = sample.select("text", label).mapInArrow(buckets, "buckets binary, times binary, label long").collect()
    marks = np.array([r["label"] for r in found], np.int64)
    if not len(marks) or not marks.any() or marks.all():
        return OrdinalModel(np.full(BUCKETS, -1), np.zeros(1), np.array([30.0 if not marks.any() else -30.0]))
    own = [np.frombuffer(r["buckets"], np.int32) for r in found]
    row = np.repeat(np.arange(len(own)), [len(b) for b in own])
    bucket = np.concatenate(own)
    times = np.concatenate([np.frombuffer(r["times"], np.int32) for r in found]).astype(float)
    toxic = marks > 0
    bad, good = np.bincount(bucket[toxic[row]], minlength=BUCKETS), np.bincount(bucket[~toxic[row]], minlength=BUCKETS)
    odds = np.log((bad + 0.1) / (toxic.sum() + 0.2)) - np.log((good + 0.1) / ((~toxic).sum() + 0.2))
    weight = odds * np.sqrt(bad) * (bad >= max(3, 0.01 * toxic.sum())) * (odds > 2)
    kept = np.flatnonzero(weight > 0)
    columns = np.full(BUCKETS, -1)
    columns[kept] = np.arange(len(kept))
    use = columns[bucket] >= 0
    row, column, value = row[use], columns[bucket[use]], 1 + np.log(times[use])
    degree = marks if marks.max() > 1 else graded(toxic, np.bincount(row, value, len(marks)), grades)
    return OrdinalModel(columns, *fit_ordinal(row, column, value, degree, max(len(kept), 1)))


def severity(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """``documents`` with ``severity`` (expected grade), ``grade`` (the likeliest side of
    each threshold, counted) and ``toxic`` (grade above 0).

    All other columns are passed on; columns already called so are replaced.
    """
    documents = documents.drop("severity", "grade", "toxic")
    schema = T.StructType([*documents.schema.fields, T.StructField("severity", T.DoubleType()),
                           T.StructField("grade", T.IntegerType()), T.StructField("toxic", T.BooleanType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, column, times in _features(batches, model.columns):
            above = model.above(np.bincount(text, model.weights[column] * (1 + np.log(times)), batch.num_rows))
            grade = (above > 0.5).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(1)), pa.array(grade, pa.int32()), pa.array(grade > 0)],
                [*batch.schema.names, "severity", "grade", "toxic"])

    return documents.mapInArrow(add, schema)
