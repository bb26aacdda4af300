"""Mix sources to target weights, with a cap on how often a source repeats.

Capped water-filling: every source is due its share of the total by weight. A
source may give at most ``max_epochs`` times its own size; what it cannot give is
shared among the others by weight until nobody is above their cap. The final
shares all stand at one level (target / weight) except those at their cap, so the
level is found directly from sources ordered by cap / weight.

A target of 2.3 times a source's size takes every document twice and a seeded
choice of documents, worth 0.3 of the size, once more. The last document chosen is
taken in part, its leading words only, so a source meets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.stages import stored
from eventyard.llm.words import WORD_PATTERN

#: Documents of a source are drawn in the order of a seeded hash. Sizes are first
#: added up over so many ranges of the hash; single documents are ordered only in
#: the range where the target is reached.
RANGES = 1 << 16


def n_words(text: str | Column = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in code-point order with null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.lit(list(weights)), rank % len(weights)).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight`` (one row per source).

    The targets share the sum of all sizes by weight; none is above ``max_epochs``
    times its source's size. A weight of 0 gives the target 0.
    """
    cap = F.col("source_size") * max_epochs
    order = Window.orderBy(F.when(F.col("weight") > 0, cap / F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sources.select(
        "*",
        (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0))).alias("__left"),
        (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("__weight_left"),
    )
    # The first source whose share at the level reached so far is below its cap sets the level.
    level = F.when((F.col("weight") > 0) & (F.col("__left") / F.col("__weight_left") * F.col("weight") <= cap), F.col("__left") / F.col("__weight_left"))
    level = F.first(level, ignorenulls=True).over(whole)
    return ranked.withColumn("target", F.when(F.col("weight") > 0, F.least(cap, F.coalesce(level * F.col("weight"), cap))).otherwise(0.0)).drop(
        "__left", "__weight_left")


def mix(sized: DataFrame, sources: DataFrame, seed: int = 42) -> DataFrame:
    """Decide how many words the mix takes from every document.

    ``sized`` has ``source``, ``size`` (words, not null) and ``draw`` (a long that
    identifies the document, such as a hash of its id and text); ``sources`` is the
    result of :func:`water_fill`. Returns ``sized`` with ``source_size``, ``target``
    and ``taken`` (words taken, repeats counted). Reruns agree. A source of any size
    is spread over tasks: it is summed by range of the hash, and only documents of
    the one range that holds its last document are put in order.
    """
    hashed = F.xxhash64(F.lit(seed), "draw", "size")
    drawn = sized.withColumns({"__hash": hashed, "__range": F.pmod(hashed, F.lit(RANGES)).cast("int")})
    goal = sources.select(
        F.col("source").alias("__source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long").alias("__whole"),
    ).withColumn("__extra", F.round(F.col("target")).cast("long") - F.col("__whole") * F.col("source_size"))
    by_range = drawn.groupBy("source", "__range").agg(F.sum("size").alias("__in_range"))
    # Words drawn before each range; the last range is where they reach the extra ones wanted.
    upto = F.sum("__in_range").over(Window.partitionBy("source").orderBy("__range"))
    last = (
        by_range.select("source", "__range", (upto - F.col("__in_range")).alias("__before"), upto.alias("__upto"))
        .join(goal, F.col("source").eqNullSafe(F.col("__source")))
        .where((F.col("__before") < F.col("__extra")) & (F.col("__upto") >= F.col("__extra")))
        .select("__source", F.col("__range").alias("__last"), "__before")
    )
    # Stored, so Spark knows its size and can choose a broadcast where it is small.
    goal = stored(goal.join(last.withColumnRenamed("__source", "__s"), F.col("__source").eqNullSafe(F.col("__s")), "left").drop("__s"), "mix-goals")
    ready = drawn.join(goal, F.col("source").eqNullSafe(F.col("__source")))
    extra = F.when(F.col("__range") < F.coalesce("__last", F.lit(-1)), F.col("size")).otherwise(0)
    at_end = F.col("__range") == F.coalesce("__last", F.lit(-1))
    order = Window.partitionBy("source").orderBy("__hash", "draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.col("__before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    boundary = ready.where(at_end).withColumn(
        "__more", F.least("size", F.greatest(F.lit(0), F.col("__extra") - so_far)))
    taken = (F.col("__whole") * F.col("size") + F.col("__more")).cast("long").alias("taken")
    columns = [*(F.col(c) for c in sized.columns), "source_size", "target", taken]
    return ready.where(~at_end).withColumn("__more", extra).select(columns).union(boundary.select(columns))


def mix_documents(sized: DataFrame, max_epochs: float, weights: tuple[int, ...] = (1, 2, 3), seed: int = 42) -> DataFrame:
    """:func:`mix` with the sources' sizes found in ``sized`` and weights given in turn."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix(sized, water_fill(cyclic_weights(sizes, weights), max_epochs), seed)


def leading_words(text: str, count: Column) -> Column:
    """The first ``count`` words of a text with the white space between them."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, 1, count.cast("int")), "")


def repeat_taken(taken: DataFrame, text: str = "text") -> DataFrame:
    """One row per repetition that the mix takes of a document.

    Whole repetitions carry the whole text; a repetition in part carries the leading
    words. Documents of which nothing is taken go, unless they have no words at all:
    those weigh nothing and stay once.
    """
    whole = F.when(F.col("size") > 0, F.expr("taken div size")).otherwise(1)
    rest = F.when(F.col("size") > 0, F.col("taken") - whole * F.col("size")).otherwise(0)
    repeats = F.when(rest > 0, F.array_append(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), rest)).otherwise(
        F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")))
    rows = taken.select("*", F.explode(repeats).alias("__words"))
    return rows.withColumn(text, F.when(F.col("__words") < 0, F.col(text)).otherwise(leading_words(text, F.col("__words")))).drop("__words")
