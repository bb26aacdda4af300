"""Ranked lexical search over whole texts, with max-sketches that bound every score.

Each document becomes one index row: its distinct terms as hashes with their counts,
and a sketch. The sketch folds the terms' counts into ``WIDTH`` coordinates by hash and
keeps the largest of each. A term's impact rises with its count, so the impact of a
coordinate's largest count is no less than that of any term in it, and a query's
weights looked up in a sketch give an upper bound of the document's score.

All queries of a block are looked up in a batch of sketches by one matrix product. The
documents of a query are then scored exactly in descending order of their bounds, until
the next bound is below the k-th best score found so far. That threshold starts from a
small part of the documents, which only saves work: every document is either scored or
ruled out by its bound. Tasks share nothing but the block of queries, so common terms
and groups of copies move no rows.

A term is a run of ASCII letters, digits and all characters beyond ASCII; only A-Z are
lower-cased. Null and empty texts have no terms and are never found. Repeated document
rows are found as often as they occur. The rows of one item count as one query with the
terms of all its different texts. With no documents or no items the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.stages import stored
from eventyard.llm.words import WordTable, texts_of

WIDTH = 1024
#: Queries that are looked up together; more are searched in further passes.
ITEMS_AT_ONCE = 1000
#: One in so many documents is searched first, to start with a threshold.
FIRST_LOOK = 64
#: Documents that are scored before the threshold is looked at again, at first.
STEP = 32

_SPLIT = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a text in UTF-8, in order."""
    return text.translate(_SPLIT).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def build_index(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_terms`` (repeats included), ``sketch``, ``terms`` and ``counts`` of
    every document, written once. Other columns are left out."""
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("n_terms", T.LongType()),
                           *(T.StructField(name, T.BinaryType()) for name in ("sketch", "terms", "counts"))])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_hashes)
        for batch in batches:
            n_terms, sketches, terms, counts = [], [], [], []
            for text in texts_of(batch):
                words = terms_of(text)
                found, times = np.unique(table(words), return_counts=True)
                sketch = np.zeros(WIDTH, np.uint8)
                np.maximum.at(sketch, (found % WIDTH).astype(np.int64), np.minimum(times, 255).astype(np.uint8))
                n_terms.append(len(words))
                sketches.append(sketch.tobytes())
                terms.append(found.tobytes())
                counts.append(times.astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_terms, pa.int64()), *(pa.array(c, pa.binary()) for c in (sketches, terms, counts))],
                ["doc_id", "n_terms", "sketch", "terms", "counts"])

    return stored(documents.select("doc_id", "text").mapInArrow(fold, schema), "term-index")


def _together(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of a binary column in a row, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.array([len(r) for r in rows], np.int64) // np.dtype(kind).itemsize


def document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``terms`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            found, _ = _together(batch.column("terms"), np.uint64)
            at = np.searchsorted(terms, found)
            total += np.bincount(at[np.append(terms, 0)[at] == found], minlength=len(total))
        held = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    out = np.zeros(len(terms), np.int64)
    for row in index.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row["term"]] = row["df"]
    return out


@dataclass
class Queries:
    """A block of items: for each the places of its terms in ``terms`` and how often it
    has them, and what is known of the whole corpus."""

    items: list
    terms: np.ndarray
    places: list[np.ndarray]
    times: list[np.ndarray]
    weights: np.ndarray
    documents: int
    length: int

    def norm(self, n_terms: int) -> int:
        """Length part of a document's score: 100 for one of average length."""
        return 25 + 75 * n_terms * self.documents // self.length


def queries_of(index: DataFrame, texts: list[tuple[object, str]], documents: int, length: int) -> Queries:
    """The block of (item, text) with weights from the index, which has ``documents``
    documents with terms and ``length`` terms in all."""
    own = [np.unique(_hashes(terms_of(text.encode())), return_counts=True) for _, text in texts]
    terms = np.unique(np.concatenate([found for found, _ in own]))
    df = document_counts(index, terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    return Queries([item for item, _ in texts], terms, [np.searchsorted(terms, found) for found, _ in own],
                   [times for _, times in own], weights, documents, length)


def _best(found: list[tuple], k: int) -> list[tuple]:
    """The k best (score, id), equal scores by id, null ids last."""
    return sorted(found, key=lambda f: (-f[0], f[1] is None, f[1]))[:k]


def _find(index: DataFrame, queries: Queries, k: int, least: np.ndarray) -> DataFrame:
    """``item`` (its place in the block), ``doc_id`` and ``score``: each task's k best
    documents per item among those that score at least ``least``."""
    id_type = index.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("doc_id", id_type), T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.items)
        worth = [queries.weights[p] * t for p, t in zip(queries.places, queries.times)]
        lookup = np.zeros((n, WIDTH), np.float32)
        for row, places, weights in zip(lookup, queries.places, worth):
            np.add.at(row, (queries.terms[places] % WIDTH).astype(np.int64), weights)
        threshold, best, arrow_id = np.maximum(least, 1), [[] for _ in range(n)], None
        for batch in batches:
            arrow_id, ids = batch.schema.field("doc_id").type, batch.column("doc_id").to_pylist()
            norm = np.array([queries.norm(t) for t in batch.column("n_terms").to_pylist()])
            largest = _together(batch.column("sketch"), np.uint8)[0].reshape(-1, WIDTH).astype(np.float32)
            impact = np.where(largest < 255, 1e6 * largest / (largest + 0.008 * norm[:, None].astype(np.float32)), np.float32(1e6))
            # A little more than the product, for what single precision loses.
            bounds = lookup @ impact.T.astype(np.float32) * np.float32(1.0002) + 1
            # Keys (document, term) of the query terms that the documents hold, in order.
            found, lengths = _together(batch.column("terms"), np.uint64)
            at = np.searchsorted(queries.terms, found)
            known = np.append(queries.terms, 0)[at] == found
            width = len(queries.terms) + 1
            keys = np.append((np.repeat(np.arange(len(ids)), lengths) * width + at)[known], -1)
            counts = np.append(_together(batch.column("counts"), np.uint32)[0][known], 0).astype(np.int64)
            for item in np.flatnonzero((bounds >= threshold[:, None]).any(1)):
                order = np.flatnonzero(bounds[item] >= threshold[item])
                order = order[np.argsort(-bounds[item][order], kind="stable")]
                done, step = 0, STEP
                while done < len(order) and bounds[item][order[done]] >= threshold[item]:
                    some = order[done:done + step]
                    wanted = some[:, None] * width + queries.places[item]
                    place = np.searchsorted(keys[:-1], wanted)
                    tf = np.where(keys[place] == wanted, counts[place], 0)
                    scores = 1_000_000_000 * tf // (1000 * tf + 8 * norm[some, None]) @ worth[item]
                    good = np.flatnonzero(scores >= threshold[item])
                    if len(good):
                        best[item] = _best(best[item] + [(int(scores[g]), ids[some[g]]) for g in good], k)
                        if len(best[item]) == k:
                            threshold[item] = max(threshold[item], best[item][-1][0])
                    done, step = done + step, step * 2
        rows = [(item, doc_id, score) for item, found in enumerate(best) for score, doc_id in found]
        if rows:
            items, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids, arrow_id), pa.array(scores, pa.int64())],
                                             ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return index.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of an index for every item, as ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``. Items come to the driver in blocks of
    ``ITEMS_AT_ONCE``, and each block is one pass over the index.
    """
    spark = index.sparkSession
    id_type = items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("rank", T.IntegerType()),
                           index.schema["doc_id"], T.StructField("score", T.LongType())])
    size = index.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("length")).first()
    texts = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    rows = ((r["item_id"], r["text"]) for r in texts.toLocalIterator() if terms_of(r["text"].encode()))
    results = []
    while size["length"] and (block := list(islice(rows, ITEMS_AT_ONCE))):
        queries = queries_of(index, block, size["documents"], size["length"])
        least = np.zeros(len(block), np.int64)
        few = index.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0)
        for row in _find(few, queries, k, least).where(F.col("rank") == k).collect():
            least[row["item"]] = row["score"]
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                      T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
        results.append(_find(index, queries, k, least).join(F.broadcast(names), "item").select(schema.names))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], schema)
