"""Pack documents into training sequences along a space-filling curve.

Each document's tokens are hashed into a vector of counts, which a fixed random
projection takes to a few dimensions. The position along the Hilbert curve through
that space orders the documents, so neighbours in a sequence are alike. Documents
are sorted by range along the curve and each range is cut into sequences from one
stream of tokens, so nothing is padded: the rest at the end of a range is cut into
sequences whose lengths are powers of two, the longest first.

A null text is empty and holds only the end token. Repeated rows and ties on the
curve stay separate documents, ordered by id. A range holds at most one sequence in
memory at a time; a document may span many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.stages import stored
from eventyard.llm.tokens import WordEncoder, encoder_of

DIMENSIONS, BITS, HASHED = 4, 15, 512


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each point (row) with ``bits``-bit coordinates."""
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(11).normal(0, 1, (HASHED, DIMENSIONS))


def curve_points(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Grid point of a document: hashed token counts, damped, scaled and projected."""
    counts = np.sqrt(np.bincount((ids.astype(np.int64) * 40503 >> 4) % HASHED, minlength=HASHED))
    place = counts @ projection / max(np.linalg.norm(counts), 1)
    return np.clip((place + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def tokenised(documents: DataFrame, vocabulary: str, end_token: int) -> DataFrame:
    """``doc_id, curve, ids``: every document's ids, with ``end_token``, as little-endian bytes."""
    schema = T.StructType([
        T.StructField("doc_id", documents.schema["doc_id"].dataType),
        T.StructField("curve", T.LongType()), T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection = encoder_of(vocabulary), _projection()
        for batch in batches:
            ids = [np.append(i, encoder.dtype.type(end_token)) for i in encoder(batch.column("text"))]
            points = np.array([curve_points(i, projection) for i in ids]).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hilbert_keys(points, BITS)), pa.array([i.tobytes() for i in ids], pa.binary())],
                ["doc_id", "curve", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def _cut(sizes: list[int], room: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Lay pieces of ``sizes`` end to end into sequences of ``room`` tokens each, which
    they fill exactly: (piece, first token in it, length, sequence, offset in it)."""
    sequence = offset = 0
    for piece, size in enumerate(sizes):
        done = 0
        while done < size:
            length = min(size - done, room[sequence] - offset)
            yield piece, done, length, sequence, offset
            done, offset = done + length, offset + length
            if offset == room[sequence]:
                sequence, offset = sequence + 1, 0


def pack(documents: DataFrame, vocabulary: str, sequence_tokens: int = 4096, end_token: int = 2) -> DataFrame:
    """Pieces of documents in their place in sequences of ``sequence_tokens`` at most.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. ``sequence_tokens`` must be a power of two.
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    tokens = stored(tokenised(documents, vocabulary, end_token), "tokens")
    wide = F.xxhash64("ids")
    ordered = tokens.repartitionByRange("curve", "doc_id", wide).sortWithinPartitions("curve", "doc_id", wide)
    schema = T.StructType([
        tokens.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    arrow = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                       ("sequence_id", pa.int64()), ("offset", pa.int64())])
    with_ids = np.dtype("<u2" if WordEncoder(vocabulary, limit=1).dtype.itemsize == 2 else "<u4")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 40
        kept: list[tuple] = []  # pieces of the unfinished sequence: document id, start, ids, tokens of the document

        def lay(pieces: list[tuple], room: list[int]) -> pa.RecordBatch:
            rows, owners = [], []
            for piece, done, length, sequence, offset in _cut([len(p[2]) for p in pieces], room):
                doc_id, start, ids, doc_tokens = pieces[piece]
                owners.append(doc_id)
                rows.append((start + done, length, ids[done:done + length].astype("<u4").tobytes(), doc_tokens, next_sequence + sequence, offset))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)]
            return pa.RecordBatch.from_arrays([pa.array(owners, id_type), *columns], ["doc_id", *arrow.names])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            pieces = kept
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                ids = np.frombuffer(ids, with_ids)
                pieces.append((doc_id, 0, ids, len(ids)))
            full, rest = divmod(sum(len(p[2]) for p in pieces), sequence_tokens)
            kept = []
            while rest:  # take the unfinished sequence off the end again
                doc_id, start, ids, doc_tokens = pieces.pop()
                take = min(rest, len(ids))
                kept.insert(0, (doc_id, start + len(ids) - take, ids[len(ids) - take:], doc_tokens))
                if take < len(ids):
                    pieces.append((doc_id, start, ids[:len(ids) - take], doc_tokens))
                rest -= take
            if full:
                yield lay(pieces, [sequence_tokens] * full)
                next_sequence += full
        rest = sum(len(p[2]) for p in kept)
        if rest:
            yield lay(kept, [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1])

    return ordered.select("doc_id", "ids").mapInArrow(fill, schema)
