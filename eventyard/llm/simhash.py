"""Near-duplicate groups from SimHash fingerprints, found by ball hashing.

Two 64-bit fingerprints that differ in at most 2r bits have a common neighbour
within r bits of both. So every fingerprint stands for all its variants within r
flipped bits, fingerprints meet on equal variants, and a meeting proves the link.

Variants are dealt to cells by their leading bits, and a fingerprint travels once
to each cell that holds any of its variants (79 copies for r = 2 and 12 bits, not
2,081 variants). The cell's task forms the variants there and sorts them. Equal
fingerprints travel as one. Fingerprints that share a variant are all within 2r
bits of each other, so linking each to the smallest of them loses no group and
gives one link per fingerprint, however large the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.components import connected_components
from eventyard.llm.stages import stored
from eventyard.llm.words import texts_of

#: Upper case A-Z to lower case; other letters stay.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Variants that a task sorts at once; a fuller cell is divided further.
_AT_ONCE = 1 << 22


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int, column: str = "fingerprint") -> DataFrame:
    """``documents`` with the SimHash of each whole text as a long. A null text
    counts as empty and gives zero. An existing ``column`` is replaced."""
    documents = documents.drop(column)
    schema = T.StructType([*documents.schema.fields, T.StructField(column, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t, shingle_words) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, column])

    return documents.mapInArrow(add, schema)


def _flips(bits: int, most: int) -> list[np.ndarray]:
    """For n = 0 ... ``most``: the masks with up to n of the lowest ``bits`` bits set."""
    exact = [[sum(1 << b for b in c) for c in combinations(range(bits), n)] for n in range(most + 1)]
    return [np.array(sum(exact[:n + 1], []), np.uint64) for n in range(most + 1)]


def _meet(prints: np.ndarray, spare: np.ndarray, bits: int, masks: dict[int, list[np.ndarray]], max_bits: int) -> list[np.ndarray]:
    """Pairs (fingerprint, smallest of those connected to it) that meet on variants.

    The variants differ from each fingerprint in its lowest ``bits`` bits, in up to
    ``spare`` of them. Too many variants are divided by four more leading bits.
    """
    if len(prints) < 2:
        return []
    radius = int(spare.max())
    if bits not in masks:
        masks[bits] = _flips(bits, max_bits // 2)
    if bits > 4 and sum(len(masks[bits][n]) * int((spare == n).sum()) for n in range(radius + 1)) > _AT_ONCE:
        lead, found = (prints >> np.uint64(bits - 4)) & np.uint64(15), []
        for value in range(16):
            left = spare - np.bitwise_count(lead ^ np.uint64(value)).astype(np.int64)
            found += _meet(prints[left >= 0], left[left >= 0], bits - 4, masks, max_bits)
        return found
    keep = np.uint64((1 << bits) - 1)
    variants, owner = [], []
    for n in range(radius + 1):
        own = np.flatnonzero(spare == n)
        variants.append(((prints[own] & keep)[:, None] ^ masks[bits][n]).ravel())
        owner.append(np.repeat(own, len(masks[bits][n])))
    variant, owner = np.concatenate(variants), np.concatenate(owner)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    first = np.concatenate([[True], variant[1:] != variant[:-1]])
    head = owner[np.flatnonzero(first)[np.cumsum(first) - 1]]
    a, b = owner[~first], head[~first]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    pairs = np.unique(a[near] * len(prints) + b[near])
    if not len(pairs):
        return []
    a, b = pairs // len(prints), pairs % len(prints)
    root = np.arange(len(prints))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return [np.stack([prints[moved], prints[root[moved]]], 1)]


def links_within(prints: DataFrame, max_bits: int, cell_bits: int = 12) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` (even) apart.

    ``prints`` has one long column ``fingerprint`` without repeats. Of a group that
    meets in one cell, each fingerprint is linked to the smallest one it is connected
    to there, so two ends of a link may be further apart than ``max_bits``.
    """
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be an even number from 2 on")
    radius, low = max_bits // 2, 64 - cell_bits
    to_cells = _flips(cell_bits, radius)[radius].astype(np.int64).tolist()
    masks = {low: _flips(low, radius)}

    def link(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(frame["fingerprint"].to_numpy().astype(np.int64).view(np.uint64))
        spare = radius - np.bitwise_count((own >> np.uint64(low)) ^ np.uint64(key[0])).astype(np.int64)
        found = _meet(own, spare, low, masks, max_bits)
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.uint64)
        return pd.DataFrame(np.ascontiguousarray(pairs).view(np.int64).reshape(-1, 2), columns=["a", "b"])

    cells = prints.select("fingerprint", F.explode(F.lit(to_cells)).alias("flip")).select(
        "fingerprint", F.shiftrightunsigned("fingerprint", low).bitwiseXOR(F.col("flip")).alias("cell"))
    return cells.groupBy("cell").applyInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` (``doc_id``, ``fingerprint`` and any more) with the group of each row.

    Adds ``group``, the same long for all rows connected through fingerprints that
    differ in at most ``max_bits`` bits, and ``component_id``, the smallest ``doc_id``
    in the group (null if it has none). Every row keeps its place, repeated rows too.
    """
    prints = prints.drop("group", "component_id")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = connected_components(links_within(classes.select("fingerprint"), max_bits))
    grouped = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("group"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.drop("least").join(least, "group"), "fingerprint")
