"""General relational building blocks the jobs reuse.

Where a step is a single DataFrame call (``join``, ``groupBy().count()``,
``orderBy().limit()``, ``distinct``) the jobs call Spark directly; this module
holds the ones with a semantic twist: bag-preserving subtraction, cogroup,
repeat, Java-style tokenizing, repeatable sampling and one-pass metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventyard.functions.strings import split_java


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, as a generator rather than a filter.

    When ``cond`` tests a column computed from an expensive expression (a JSON
    parse, a regex rewrite), a filter is pushed below the projection and the
    expression runs twice, once in the filter and once in the projection. A
    one-element list exploded only for wanted rows keeps one evaluation."""
    keep = F.when(cond, F.array(F.lit(True)))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def key_condition(a: DataFrame, b: DataFrame, left: Sequence[str], right: Sequence[str],
                  null_safe: bool = False) -> Column:
    """Equality of key columns; ``null_safe`` makes null match null, as keys of
    an in-memory pair collection do."""
    cond = None
    for lk, rk in zip(left, right):
        c = a[lk].eqNullSafe(b[rk]) if null_safe else a[lk] == b[rk]
        cond = c if cond is None else cond & c
    return cond


def outer_join(preserved: DataFrame, other: DataFrame, pkey: str, okey: str) -> DataFrame:
    """``preserved`` LEFT OUTER JOIN ``other`` on ``pkey = okey`` (null keys
    match nothing), written so that a hot key on either side can be split.

    Adaptive execution splits a skewed partition only on the preserved side of
    an outer join, so a key holding a large share of ``other`` would sit in
    one task. As an inner join (either side splittable) plus the preserved
    rows without a match (an anti-join against the distinct keys of
    ``other``), both parts stay splittable and the result is the same bag."""
    matched = preserved.join(other, preserved[pkey] == other[okey], "inner")
    keys = other.select(F.col(okey).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = preserved.join(keys, preserved[pkey] == keys["_k"], "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema.fields]
    return matched.unionByName(unmatched.select(*preserved.columns, *padding))


def subtract_keep_duplicates(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` (null equals null), keeping
    ``a``'s repeats. ``b`` is reduced to distinct keys before the anti-join."""
    on = list(on or a.columns)
    keys = b.select(*on).distinct()
    return a.join(keys, key_condition(a, keys, on, on, null_safe=True), "left_anti")


def cogroup(a: DataFrame, b: DataFrame, key_a: str, key_b: str, value_a: str, value_b: str,
            key: str = "key", left: str = "left", right: str = "right") -> DataFrame:
    """Per key on either side: the sorted values of each side (empty when none).
    Each side is aggregated before the join, so the join sees one row per key."""
    ga = a.where(F.col(key_a).isNotNull()).groupBy(F.col(key_a).alias(key)).agg(
        F.array_sort(F.collect_list(value_a)).alias(left))
    gb = b.where(F.col(key_b).isNotNull()).groupBy(F.col(key_b).alias(key)).agg(
        F.array_sort(F.collect_list(value_b)).alias(right))
    both = ga.join(gb, key, "full")
    empty_a = F.array().cast(ga.schema[left].dataType)
    empty_b = F.array().cast(gb.schema[right].dataType)
    return both.select(key, F.coalesce(left, empty_a).alias(left), F.coalesce(right, empty_b).alias(right))


def repeat_values(df: DataFrame, value: str) -> DataFrame:
    """Each row repeated ``value`` times (none when it is null or not positive)."""
    n = F.col(value)
    return df.where(n > 0).select(*df.columns, F.explode(F.array_repeat(F.lit(1), n.cast("int"))).alias("_r")).drop("_r")


def text_lines(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per line of a text column split on '\\n' (null text: no lines)."""
    return docs.select(*keep, F.explode(F.split(F.col(text), "\n")).alias("line"))


def tokenize(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("doc_id",),
             sep: str = " ") -> DataFrame:
    """Words of each line split like ``String.split`` on single spaces:
    inner empty words kept, trailing ones dropped, '' for an empty line."""
    return lines.select(*keep, F.explode(split_java(F.col(line), sep)).alias("word"))


def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """Case-sensitive word frequencies (a partial-then-final aggregate)."""
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("cnt"))


def tokenize_with_blank_metric(lines: DataFrame, line: str = "line",
                               keep: Sequence[str] = ("doc_id",)) -> tuple[DataFrame, Observation]:
    """Tokens of the lines plus an observation that counts blank lines in the
    same pass (available once an action over the tokens has run)."""
    obs = Observation("blank_lines")
    observed = lines.observe(obs, F.count_if(F.col(line) == "").alias("blank_lines"))
    return tokenize(observed, line, keep), obs


def row_hash_fraction(cols: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the row's values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def bernoulli_sample(df: DataFrame, p: float, seed: int) -> DataFrame:
    """Keep each row with probability ``p``, decided by the seed and the row's
    values, so the same seed always gives the same sample whatever the layout."""
    return df.where(row_hash_fraction(df.columns, seed) < p)


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable by seed:
    the ``n`` smallest row hashes, found by a distributed top-n."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_h", h).orderBy("_h").limit(n).drop("_h")


def numeric_stats(df: DataFrame, value: str) -> DataFrame:
    """count, mean, population standard deviation and max in one pass."""
    v = F.col(value)
    return df.agg(F.count(v).alias("cnt"), F.avg(v).alias("mean"),
                  F.stddev_pop(v).alias("stdev"), F.max(v).alias("max"))


def latest_value(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Per key, ``value`` of the row with the greatest ``order`` (nulls lowest),
    as a partial-then-final ``max`` of a struct rather than a window."""
    picked = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return df.groupBy(*key).agg(picked["_v"].alias(value))
