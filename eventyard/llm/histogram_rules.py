"""Quality rules from how far a text's histograms are from its language's.

Two histograms describe a text: its characters by class, and its common words, one
bin per word and one for all others. Their mean over all texts of a language that pass
the base rules is the language's reference. A text is kept if the
Jensen-Shannon distance to both references is small. Few words make a histogram
uneven by chance, so the word distance is allowed more room the shorter the text is,
and texts with fewer than ``MIN_WORDS`` words fail the base rules outright.

Everything here is column expressions. The text is read once; its counts are written
to the shared folder, and references and distances come from those.

A null text has no words. A text whose language is null, or has under ``MIN_TEXTS``
texts to make a reference from, is compared with the references of all languages, and
the nearest counts. It is taken out of its own small language's reference for that,
unless it is the only text there. Without any language, all texts give one reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.stages import stored

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated 3-word windows
MIN_TEXTS = 30
MAX_CLASS_DISTANCE = 0.2
#: Word distance allowed at any length, and what is added for chance, divided by the root of the number of words.
MAX_WORD_DISTANCE, CHANCE = 0.08, 2.3

N_CLASSES = 5

#: The most common words of the languages compared.
COMMON_WORDS = (
    "the of and to in is that for",
    "der die und den das von zu ist",
    "de la le et les des en que",
    "el los las y del se por con",
)
VOCABULARY = sorted({word for words in COMMON_WORDS for word in words.split()})

_SPACE = r"\x20\x09-\x0D"
_SPACES = " \t\n\x0b\f\r"


def _chain(df: DataFrame, *steps: dict[str, Column]) -> DataFrame:
    """Add columns in steps: one used several times later is computed once."""
    for step in steps:
        df = df.withColumns(step)
    return df


def measure(texts: DataFrame) -> DataFrame:
    """Counts of every text. ``texts`` has ``doc_id``, ``text`` and ``lang``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``classes`` and ``common`` (arrays of counts) and drops the text.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    window = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    same = lambda one, i: F.get("order", i)["h"] == one["h"]
    known = F.filter("words", lambda word: word.isin(VOCABULARY))
    counted = _chain(
        texts.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")),
        {"words": words, "lines": lines},
        {"windows": F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0))),
         # Common words stand between two spaces each, so every one can be counted by removing it.
         "known": F.concat(F.lit(" "), F.array_join(known, "  "), F.lit(" "))},
        {"order": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))},
        {"places": F.sort_array(F.transform(F.filter("order", lambda one, k: same(one, k - 1) | same(one, k + 1)), lambda one: one["i"]))},
        {"n_words": F.size("words").cast("long"),
         "word_chars": F.length(F.array_join("words", "")).cast("long"),
         "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
         "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
         # Each repeated window covers three words; those it shares with the one before count once.
         "n_repeat_words": F.coalesce(F.aggregate(
             "places", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
             lambda done, at: F.struct((done["n"] + F.least(F.lit(3), at - done["last"])).alias("n"), at.alias("last")),
             lambda done: done["n"]), F.lit(0)).cast("long"),
         "n_upper": F.regexp_count("text", F.lit(r"\p{Lu}")), "n_digits": F.regexp_count("text", F.lit("[0-9]")),
         "n_marks": F.regexp_count("text", F.lit(r"[!\"'(),\-./:;?\[\]]"))},
    )
    n = {word: (F.length("known") - F.length(F.replace("known", F.lit(f" {word} "), F.lit("")))) / (len(word) + 2) for word in VOCABULARY}
    common = F.array(*(n[word].cast("double") for word in VOCABULARY))
    others = F.col("word_chars") - F.col("n_upper") - F.col("n_digits") - F.col("n_marks") - F.col("n_symbols")
    classes = F.array(*(c.cast("double") for c in (others, *map(F.col, ("n_upper", "n_digits", "n_marks", "n_symbols")))))
    return counted.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          classes.alias("classes"), common.alias("common"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _sums(column: str, size: int) -> list[Column]:
    return [F.sum(F.col("weight") * F.get(column, F.lit(k))) for k in range(size)]


def shares(counts: Column, whole: Column) -> Column:
    """Counts as shares of ``whole``, with a last bin for what they leave."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.array_append(counts, F.greatest(whole - total, F.lit(0.0))), lambda x: x / F.greatest(whole, F.lit(1.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def with_shares(counts: DataFrame) -> DataFrame:
    return counts.withColumns({"class_shares": shares(F.col("classes"), F.col("word_chars").cast("double")),
                               "word_shares": shares(F.col("common"), F.col("n_words").cast("double"))})


def references(counts: DataFrame) -> DataFrame:
    """Sums of shares by ``weight``, one row per language and one for all texts with null as language."""
    sums = [F.count("*").alias("texts"), F.sum("weight").alias("weights"), F.array(*_sums("class_shares", N_CLASSES + 1)).alias("all_classes"),
            F.array(*_sums("word_shares", len(VOCABULARY) + 1)).alias("all_words")]
    counts = with_shares(counts)
    by_language = counts.where("lang is not null").groupBy("lang").agg(*sums)
    total = counts.agg(*sums).select(F.lit(None).cast("string").alias("lang"), "*")
    return by_language.union(total).withColumnRenamed("lang", "reference")


def compared(counts: DataFrame, found: DataFrame) -> DataFrame:
    """``counts`` with the two distances to the text's reference and whether both are ``close``.

    ``counted`` tells whether the text is part of the sums in ``found``.
    """
    table = found.agg(F.collect_list(F.struct(*found.columns)).alias("found"))
    own = F.filter("found", lambda r: (r["reference"] == F.col("lang")) & (r["texts"] >= MIN_TEXTS))
    named = F.filter("found", lambda r: r["reference"].isNotNull())
    room = MAX_WORD_DISTANCE + CHANCE / F.sqrt(F.greatest("n_words", F.lit(1)))

    def distances(r: Column) -> Column:
        itself = F.col("counted") & (r["reference"] == F.col("lang")) & r["texts"].between(2, MIN_TEXTS - 1)
        less = F.when(itself, F.col("weight")).otherwise(0.0)
        mean = lambda sums, part: F.zip_with(sums, part, lambda x, y: F.greatest(x - less * y, F.lit(0.0)) / (r["weights"] - less))
        by_class = js_distance(F.col("class_shares"), mean(r["all_classes"], F.col("class_shares")))
        by_word = js_distance(F.col("word_shares"), mean(r["all_words"], F.col("word_shares")))
        return F.struct(((by_class > MAX_CLASS_DISTANCE) | (by_word > room)).alias("far"), by_word.alias("word"), by_class.alias("class"))

    return _chain(
        with_shares(counts).crossJoin(F.broadcast(table)),
        {"own": own, "named": named},
        {"near": F.when(F.size("own") > 0, F.col("own")).when(F.size("named") > 0, F.col("named")).otherwise(F.col("found"))},
        {"nearest": F.array_min(F.transform("near", distances))},
    ).select(*counts.columns, F.col("nearest.class").alias("class_distance"), F.col("nearest.word").alias("word_distance"), (~F.col("nearest.far")).alias("close"))


def judge(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every text (``doc_id``, ``text``, ``lang``).

    The references are made twice: from all texts that pass the base rules, then from
    those among them that are close to the first references, so that junk in the
    corpus doesn't shift what its texts are compared with. In the first all texts weigh
    the same, so that one long junk text can't outweigh the others; then words do.
    """
    counts = stored(measure(documents).withColumn("base_failed", base_failed()).withColumns(
        {"counted": ~F.col("base_failed"), "weight": F.lit(1.0)}), "text-counts")
    first = stored(references(counts.where("counted")), "histograms")
    close = F.coalesce(F.col("counted") & F.col("close"), F.lit(False))
    counts = stored(compared(counts, first).withColumns(
        {"counted": close, "weight": F.col("n_words").cast("double")}).select(counts.columns), "text-counts")
    found = stored(references(counts.where("counted")), "histograms")
    return compared(counts, found).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("close")).alias("kept"), "class_distance", "word_distance")
