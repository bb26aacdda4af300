"""Delete blocks of lines that a document shares with an earlier one.

1. Documents become sequences of line hashes. A window is the shortest run of lines
   from a given line on that holds ``min_words`` words. Two documents share a block
   of at least that many words exactly when they share a window.
2. Every window belongs to the earliest document that holds it, and each later
   document is paired with that owner. A passage in a million documents thus gives
   a million pairs, not their square, and no passage is too frequent to be followed.
3. Each pair is aligned with a patience diff: lines that occur once in both anchor
   the alignment, the longest increasing run of anchors is kept, and equal lines next
   to an anchor or between anchors join it. Aligned blocks of at least ``min_words``
   words are deleted from the later document, and so are shared windows that the
   alignment leaves out, because a passage repeats or stands in another order.

Earlier means a smaller ``doc_id`` (a null id comes last), then a smaller text hash.
Rows equal in both are one document here and are treated alike, so repeated rows
never delete each other. A line ends at a line break or after a sentence, since a
shared passage may begin and end inside a paragraph. Lines are compared without white
space at their ends.
Documents with null or empty text share nothing and stay as they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.stages import stored
from eventyard.llm.words import texts_of


def split_lines(text: bytes) -> list[bytes]:
    """Lines and sentences of a text. One byte, a line break or a space, parts neighbours."""
    return text.replace(b". ", b".\n").replace(b"! ", b"!\n").replace(b"? ", b"?\n").split(b"\n")


def without_lines(text: bytes, spans: list[list[int]]) -> tuple[bytes, int, int]:
    """The text without the lines of ``spans``, how many lines went and their words.

    Lines that become neighbours are parted by a line break if there was one between them.
    """
    lines = split_lines(text)
    gone = np.zeros(len(lines), bool)
    for first, last in spans:
        gone[first:last] = True
    kept: list[bytes] = []
    end, between, words = -1, b"", 0
    for line, out in zip(lines, gone.tolist()):
        if end >= 0 and between != b"\n":
            between = text[end:end + 1]
        end += len(line) + 1
        if out:
            words += len(line.split())
        else:
            kept += [between, line] if kept else [line]
            between = b""
    return b"".join(kept), int(gone.sum()), words


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Lines found once in both, thinned to the longest run that rises in both."""
    once_a, once_b = Counter(a), Counter(b)
    place = {line: j for j, line in enumerate(b) if once_b[line] == 1}
    pairs = [(i, place[line]) for i, line in enumerate(a) if once_a[line] == 1 and line in place]
    tails: list[int] = []
    piles: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tails, j)
        back[k] = piles[pile - 1] if pile else -1
        tails[pile:pile + 1], piles[pile:pile + 1] = [j], [k]
    run, k = [], piles[-1] if piles else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned equal lines ``(i, j)``, rising in both, by patience diff.

    Between neighbouring anchors the same is done again, since a line that repeats
    in the whole may be unique there; without anchors, equal lines at both ends of
    the stretch are aligned.
    """
    out: list[tuple[int, int]] = []
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, i_end, j, j_end = stack.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        anchors = _anchors(a[i:i_end], b[j:j_end])
        if anchors:
            ends = [*((i + x, j + y) for x, y in anchors), (i_end, j_end)]
            stack += [(i, ends[0][0], j, ends[0][1])]
            # Each stretch begins with its anchor, which the next pass aligns first.
            stack += [(p[0], q[0], p[1], q[1]) for p, q in zip(ends, ends[1:])]
    return sorted(out)


def common_blocks(a: list[int], b: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Stretches ``(first, after last)`` of lines of ``a`` that are aligned with
    neighbouring lines of ``b`` and hold ``min_words`` words or more."""
    blocks, matches = [], patience_matches(a, b)
    start = 0
    for k in range(1, len(matches) + 1):
        if k == len(matches) or matches[k][0] != matches[k - 1][0] + 1 or matches[k][1] != matches[k - 1][1] + 1:
            first, last = matches[start][0], matches[k - 1][0] + 1
            if sum(words[first:last]) >= min_words:
                blocks.append((first, last))
            start = k
    return blocks


def _runs(lines: np.ndarray, words: np.ndarray, min_words: int) -> dict[tuple[int, int], int]:
    """Hash of the shortest run of lines with ``min_words`` words from each line on, by first line and line after the last.
    Runs start at lines with words, so empty lines give no windows of their own."""
    upto = np.concatenate([[0], np.cumsum(words)])
    starts = np.flatnonzero(words)
    ends = np.searchsorted(upto, upto[starts] + min_words)
    whole = ends < len(upto)
    return {(i, j): xxhash.xxh64_intdigest(lines[i:j].tobytes()) for i, j in zip(starts[whole].tolist(), ends[whole].tolist())}


def _windows(lines: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    return np.array(list(_runs(lines, words, min_words).values()), np.uint64).view(np.int64)


def shared_stretches(a: list[int], b: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """The aligned blocks of ``a``, and every window of ``a`` outside them that stands anywhere in ``b``."""
    blocks = common_blocks(a, b, words, min_words)
    gone = np.zeros(len(a), bool)
    for first, last in blocks:
        gone[first:last] = True
    count = dict(zip(a, words))
    # A line that is not in ``a`` ends no shared window, whatever its words.
    mine, other = (np.array(a, np.int64), np.array(words)), (np.array(b, np.int64), np.array([count.get(line, 1) for line in b]))
    # Windows are the shortest from their first line on; read backwards, they also reach a passage's last lines.
    for step in (1, -1):
        held = set(_runs(other[0][::step], other[1][::step], min_words).values())
        for (i, j), window in _runs(mine[0][::step], mine[1][::step], min_words).items():
            first, last = (i, j) if step == 1 else (len(a) - j, len(a) - i)
            if window in held and not gone[first:last].all():
                blocks.append((first, last))
                gone[first:last] = True
    return blocks


def line_hashes(documents: DataFrame, min_words: int) -> DataFrame:
    """``nameless, doc_id, text_hash, lines, words, windows`` of every document with a window."""
    schema = T.StructType([
        documents.schema["doc_id"], T.StructField("text_hash", T.LongType()), T.StructField("lines", T.ArrayType(T.LongType())),
        T.StructField("words", T.ArrayType(T.IntegerType())), T.StructField("windows", T.ArrayType(T.LongType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, words, windows = [], [], []
            for text in texts_of(batch):
                own = split_lines(text)
                lines.append(np.array([xxhash.xxh64_intdigest(line.strip()) for line in own], np.uint64).view(np.int64))
                words.append(np.array([len(line.split()) for line in own], np.int32))
                windows.append(_windows(lines[-1], words[-1], min_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(lines, pa.list_(pa.int64())),
                 pa.array(words, pa.list_(pa.int32())), pa.array(windows, pa.list_(pa.int64()))], schema.names)

    named = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return named.mapInArrow(describe, schema).where(F.size("windows") > 0).select(F.col("doc_id").isNull().alias("nameless"), "*")


KEY = ("nameless", "doc_id", "text_hash")


def shared_blocks(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per later document and earlier partner: the blocks to delete.

    Columns: ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``partner`` (the
    earlier ``doc_id``) and ``blocks``, pairs of first line and line after the last.
    """
    lines = stored(line_hashes(documents, min_words).distinct(), "lines")
    windows = lines.select(F.struct(*KEY).alias("doc"), F.explode(F.array_distinct("windows")).alias("window"))
    # Stored apart, so that the join deals both sides anew and Spark can split a frequent window.
    owners = stored(windows.groupBy("window").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where(
        "owner != last").drop("last"), "line-owners")
    pairs = windows.join(owners, "window").where("doc != owner").select("doc", "owner").distinct()
    doc = lines.select(F.struct(*KEY).alias("doc"), F.col("lines").alias("a"), F.col("words"))
    owner = lines.select(F.struct(*KEY).alias("owner"), F.col("lines").alias("b"))
    both = pairs.join(owner, "owner").join(doc, "doc").select("doc.doc_id", "doc.text_hash", F.col("owner.doc_id").alias("partner"), "a", "b", "words")
    kind = documents.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("text_hash", T.LongType()), T.StructField("partner", kind),
        T.StructField("blocks", T.ArrayType(T.ArrayType(T.IntegerType())))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [shared_stretches(a, b, w, min_words) for a, b, w in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "words")))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text_hash", "partner")), pa.array(blocks, pa.list_(pa.list_(pa.int32())))], schema.names)

    return both.mapInArrow(align, schema).where(F.size("blocks") > 0)


def delete_shared_blocks(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` without the blocks of lines that earlier documents hold.

    Every row stays, with all its columns; a document that consists of shared blocks
    keeps an empty text. Adds ``deleted_lines`` and ``deleted_words`` (longs) and
    ``partners``, the ids of the earlier documents, sorted. Columns already called
    so are replaced.
    """
    added = ("deleted_lines", "deleted_words", "partners")
    documents = documents.drop(*added)
    blocks = shared_blocks(documents, min_words).groupBy("doc_id", "text_hash").agg(
        F.flatten(F.collect_list("blocks")).alias("__blocks"), F.array_sort(F.collect_set("partner")).alias("partners"))
    blocks = blocks.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    found = documents.join(
        blocks, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left",
    ).select(*(documents[c] for c in documents.columns), "__blocks", F.coalesce("partners", F.array().cast(blocks.schema["partners"].dataType)).alias("partners"))
    schema = T.StructType([*documents.schema.fields, blocks.schema["partners"],
                           T.StructField("deleted_lines", T.LongType()), T.StructField("deleted_words", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_words = batch.column("text").to_pylist(), [0] * batch.num_rows, [0] * batch.num_rows
            for row, spans in enumerate(batch.column("__blocks").to_pylist()):
                if spans:
                    text, n_lines[row], n_words[row] = without_lines(texts[row].encode(), spans)
                    texts[row] = text.decode()
            columns = [pa.array(texts, batch.schema.field("text").type) if name == "text" else batch.column(name) for name in documents_names]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch.column("partners"), pa.array(n_lines, pa.int64()), pa.array(n_words, pa.int64())], schema.names)

    documents_names = documents.columns
    return found.mapInArrow(cut, schema)
