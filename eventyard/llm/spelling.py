"""Spelling variants: words one edit apart, grouped under their commonest form.

Pairs come from finite-state composition. The vocabulary's minimised acceptor is composed
with a transducer that makes exactly one edit (a letter inserted, deleted or replaced) and
with the acceptor again; what the composed machine accepts are the pairs of words one edit
apart. Before the edit both acceptors are in one state, after it they must read the same
rest.

The machine is divided by the state it starts from. An edit leaves the first half of the
longer word or its second half untouched. So every word goes to the states that its first
half leads to and, read backwards, its second half. Each such state has an acceptor of its
own, of the other half only, and its pairs are summed up per word where they are found.
Words are counted in each task before they are shuffled, so common words cost no more than
rare ones.

A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null
and empty texts have no words. Of near words that are equally common the first in
code-point order is the form. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.stages import stored

#: Latin-1 bytes of letters, A-Z in lower case; all else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Distinct words that a task counts before it passes the counts on.
WORDS_AT_ONCE = 500_000


def count_words(documents: DataFrame, min_letters: int, min_times: int) -> DataFrame:
    """``word, n`` for words of ``min_letters`` or more that occur ``min_times`` or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = (text or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update([w for w in words if len(w) >= min_letters])
            if len(counts) > WORDS_AT_ONCE:
                yield counted()
                counts.clear()
        yield counted()

    found = documents.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_times)


def acceptor(words: list[str]) -> list[tuple[bool, dict[str, int]]]:
    """The minimal acceptor of sorted, distinct ``words``: per state whether it accepts and
    where each letter leads. States come after all that they lead to; the last is the start."""
    states, known = [], {}
    path, last = [[False, {}]], ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, edges = path.pop()
            signature = (accepts, *edges.items())
            if signature not in known:
                known[signature] = len(states)
                states.append((accepts, edges))
            path[-1][1][last[len(path) - 1]] = known[signature]

    for word in words:
        shared = len(commonprefix([last, word]))
        close(shared)
        path += [[False, {}] for _ in word[shared:]]
        path[-1][0], last = True, word
    close(0)
    return [*states, tuple(path[0])]


def one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    """All unordered pairs of sorted, distinct ``words`` that differ by exactly one edit."""
    rests: list[set[str]] = []  # per state: what it accepts
    pairs: list[set[tuple[str, str]]] = []  # per state: pairs accepted from (state, state, no edit yet)
    for accepts, edges in acceptor(words):
        rest = {letter + r for letter, to in edges.items() for r in rests[to]} | ({""} if accepts else set())
        found = {(letter + a, letter + b) for letter, to in edges.items() for a, b in pairs[to]}
        for (a, to_a), (b, to_b) in combinations(edges.items(), 2):  # a letter replaced
            found |= {(a + r, b + r) for r in rests[to_a] & rests[to_b]}
        for letter, to in edges.items():  # a letter inserted
            found |= {(r, letter + r) for r in rests[to] & rest}
        rests.append(rest)
        # "ab" and "aab" part at either a; one order of the two words is enough.
        pairs.append({(min(p), max(p)) for p in found})
    return list(pairs[-1])


def _start(longer: Column, backwards: bool) -> Column:
    """Start state of a word among words of ``longer`` letters and one less: the half that is read first."""
    half = F.floor(longer / 2).cast("int")
    text = F.reverse("word") if backwards else F.col("word")
    read = longer - half if backwards else half
    return F.struct(longer.alias("longer"), F.lit(backwards).alias("backwards"), F.substring(text, F.lit(1), read).alias("half"),
                    F.substring(text, read + 1, F.length("word")).alias("rest"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For the words of ``vocabulary`` (``word, n``, words distinct) that have near words:
    ``word, n_near`` and the commonest near word as ``form, form_n``."""
    letters = F.length("word")
    starts = F.array(*(_start(longer, backwards) for longer in (letters, letters + 1) for backwards in (False, True)))
    dealt = vocabulary.select("n", F.explode(starts).alias("s")).select("s.*", "n")
    state = ["half", "longer", "backwards"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (*state, "rest", "n"))))
        out: list[tuple] = []
        for (half, longer, backwards), group in groupby(rows, key=lambda row: row[:3]):
            times = {row[3]: row[4] for row in group}
            if len(times) < 2:
                continue
            near: dict[str, list] = {}
            for a, b in one_edit_pairs(sorted(times)):
                if max(len(a), len(b)) + len(half) < longer:
                    continue  # both one letter short: found among the shorter words
                words = [(half + rest)[::-1] if backwards else half + rest for rest in (a, b)]
                if backwards and words[0][:longer // 2] == words[1][:longer // 2]:
                    continue  # found by the first half
                for one, other, n in ((words[0], words[1], times[b]), (words[1], words[0], times[a])):
                    entry = near.setdefault(one, [0, 0, ""])
                    entry[0] += 1
                    if (-n, other) < (-entry[1], entry[2]):
                        entry[1:] = n, other
            out += [(word, *entry) for word, entry in near.items()]
            if len(out) > 10_000:
                yield summed(out)
                out = []
        yield summed(out)

    def summed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["word", "n_near", "n", "near"])

    found = dealt.repartition(*state).sortWithinPartitions(*state).mapInArrow(compose, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """``word, root`` for ``links`` of ``word, form`` without circles: the end of each word's
    chain of forms. Every round doubles the steps taken, so a chain of 16 takes five."""
    far = stored(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not far.where("moved").isEmpty():
        onward = far.select(F.col("word").alias("root"), F.col("root").alias("next"))
        far = stored(far.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return far.select("word", "root")


def group_variants(vocabulary: DataFrame, times_commoner: int) -> DataFrame:
    """Every word of ``vocabulary`` (``word, n``) with its form and root.

    ``form`` is the commonest near word if it is at least ``times_commoner`` (2 or more) times as
    common as the word, else null; ``root`` is where following the forms ends. Returns
    ``word, form, root, n, n_near, form_n``.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    near = near_words(vocabulary)
    judged = vocabulary.join(near, "word", "left").withColumn("is_form", F.coalesce(F.col("form_n") >= times_commoner * F.col("n"), F.lit(False)))
    judged = stored(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  *(F.when(F.col("is_form"), F.col(c)).alias(c) for c in ("form", "form_n"))), "variants")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
