"""Tag-service answers: per-tag rows, label lookup and demographic categories.

A tag-service answer is one JSON text ``{"error_code", "userId", "tags":
[{"code", "weight"?}]}``. ``error_code`` may be a number or a string of digits;
``weight`` may be absent, null, a number or a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions.json import enclosed, sole_value
from eventyard.operators.relational import keep_where

# Demographic tag codes of each profile category, in category order.
DEMOGRAPHIC_CATEGORIES = {
    "age": ["010qqq00", "010qqw00", "010qqe00", "010qqt00", "010qqy00"],
    "sex": ["010qwq00", "010qww00"],
    "parent": ["010qeq00", "010qew00", "010qee00", "010qer00", "010qet00", "010qey00"],
    "marriage": ["010qtq00", "010qte00"],
    "emotion": ["010qtu00", "010qty00", "010qtt00"],
}
ABSENT_WEIGHT = "-1"
MISSING_LABEL = "null"


def parse_answers(raw: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Parse answers -> (accepted, rejected).

    Accepted rows keep the input columns plus ``error_code int``, ``user_id``
    and ``tags`` (array of variants). Bodies that do not parse, lack
    ``error_code`` or ``tags``, or whose code is not an integer are rejected.
    """
    doc = raw.withColumn("_doc_in", enclosed(body)).withColumn("_doc", sole_value("_doc_in"))
    code_text = F.try_variant_get("_doc", "$.error_code", "string")
    staged = doc.select(
        *raw.columns,
        F.when(code_text.rlike(r"^-?\d+$"), code_text.try_cast("int")).alias("error_code"),
        F.try_variant_get("_doc", "$.userId", "string").alias("user_id"),
        F.try_variant_get("_doc", "$.tags", "array<variant>").alias("tags"),
    )
    ok = F.col("error_code").isNotNull() & F.col("tags").isNotNull()
    return keep_where(staged, ok), keep_where(staged, ~ok).select(*raw.columns)


def _number_text(text: Column) -> Column:
    # Shortest decimal text of a number: 0.50 -> 0.5, 2.00 -> 2.
    no_zeros = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


def weight_text(tag: Column) -> Column:
    """A tag's weight as text: '-1' when absent, null when null, numbers in
    their shortest decimal form, strings unchanged."""
    w = F.try_variant_get(tag, "$.weight", "variant")
    kind = F.schema_of_variant(w)
    text = F.try_variant_get(w, "$", "string")
    return (
        F.when(w.isNull(), F.lit(ABSENT_WEIGHT))
        .when(F.is_variant_null(w), F.lit(None))
        .when(kind.startswith("DECIMAL") | (kind == "BIGINT") | (kind == "INT")
              | (kind == "SMALLINT") | (kind == "TINYINT"), _number_text(text))
        .when(kind.isin("DOUBLE", "FLOAT"), F.coalesce(_number_text(text.try_cast("decimal(38,18)").cast("string")), text))
        .otherwise(text)
    )


def explode_tags(answers: DataFrame, error_code: int | None = 0) -> DataFrame:
    """One row per tag of the accepted answers with ``error_code`` (all codes
    when None): user_id, code, weight text, and ``pos`` within the answer."""
    rows = answers if error_code is None else answers.where(F.col("error_code") == error_code)
    exploded = rows.select("user_id", F.posexplode("tags").alias("pos", "_tag"))
    return exploded.select(
        "user_id",
        F.try_variant_get("_tag", "$.code", "string").alias("code"),
        weight_text(F.col("_tag")).alias("weight"),
        "pos",
    )


def tag_affinity(tags: DataFrame) -> DataFrame:
    """Pairs of codes that users have together: ``code_a, code_b, users_a, users_b, users_both, lift``.

    A lift above 1 means more often than chance would give. Users are first reduced to
    their set of codes and counted by it, so pairs are made once per different set, not per user."""
    known = tags.where(F.col("user_id").isNotNull() & F.col("code").isNotNull())
    users = known.groupBy("user_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    sets = users.groupBy("codes").agg(F.count("*").alias("n"))
    # A code paired with itself gives the number of its users.
    later = F.transform("codes", lambda a, i: F.transform(
        F.slice("codes", i + 1, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))))
    counts = sets.select(F.explode(F.flatten(later)).alias("pair"), "n").groupBy("pair.code_a", "pair.code_b").agg(F.sum("n").alias("n"))
    single = counts.where("code_a = code_b")
    total = sets.agg(F.sum("n").alias("users"))
    pairs = (counts.where("code_a < code_b").withColumnRenamed("n", "users_both")
             .join(single.select("code_a", F.col("n").alias("users_a")), "code_a")
             .join(single.select("code_b", F.col("n").alias("users_b")), "code_b")
             .crossJoin(F.broadcast(total)))  # one row
    lift = F.col("users_both").cast("double") * F.col("users") / (F.col("users_a").cast("double") * F.col("users_b"))
    return pairs.select("code_a", "code_b", "users_a", "users_b", "users_both", lift.alias("lift"))


def lookup_labels(tags: DataFrame, labels: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Left-join tags with the label dictionary on ``code``.

    The dictionary is broadcast only after its row count is checked against
    ``max_broadcast_rows``; a larger one is joined by shuffle.
    """
    dictionary = labels.select("code", "label")
    if dictionary.count() <= max_broadcast_rows:
        dictionary = F.broadcast(dictionary)
    return tags.join(dictionary, "code", "left")


def category_label_map(labels: DataFrame, categories: dict[str, list[str]]) -> Column:
    """A literal map code -> label for the category codes only.

    Only the listed codes are fetched, so the map holds at most that many
    entries whatever the dictionary's size; it becomes a constant of the plan.
    """
    wanted = sorted({c for codes in categories.values() for c in codes})
    rows = (
        labels.where(F.col("code").isin(wanted))
        .groupBy("code").agg(F.first("label").alias("label"))
        .collect()
    )
    pairs = [F.lit(x) for r in rows for x in (r["code"], r["label"])]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def _member_of(members: list[str]):
    return lambda c: c.isin(members)


def demographic_tags(answers: DataFrame, labels: DataFrame,
                     categories: dict[str, list[str]] | None = None,
                     raw_format: bool = False) -> DataFrame:
    """Sort each answer's tags into category columns of labels.

    For each category, the tags whose code is in it, in tag order with
    repeats, mapped to labels (a missing label is the text 'null'), joined
    with ',' or '-' when none. ``raw_format`` gives the legacy text instead:
    every label followed by ',' and '' when none. No error-code filter. Runs as
    one projection per row: no shuffle.
    """
    categories = categories or DEMOGRAPHIC_CATEGORIES
    label_of = category_label_map(labels, categories)
    codes = F.transform("tags", lambda t: F.try_variant_get(t, "$.code", "string"))
    cols = []
    for name, members in categories.items():
        hits = F.filter(codes, _member_of(members))
        names = F.transform(hits, lambda c: F.coalesce(F.element_at(label_of, c), F.lit(MISSING_LABEL)))
        if raw_format:
            col = F.array_join(F.transform(names, lambda n: F.concat(n, F.lit(","))), "")
        else:
            col = F.when(F.size(names) > 0, F.array_join(names, ",")).otherwise(F.lit("-"))
        cols.append(col.alias(name))
    return answers.select("error_code", "user_id", *cols)


def user_labels(tags: DataFrame, labels: DataFrame, accounts: DataFrame,
                categories: dict[str, list[str]] | None = None) -> DataFrame:
    """``accounts`` with one text of demographic labels per category.

    A tag belongs to an account when its ``user_id`` is the account's ``dvid`` or ``uid``;
    an empty or ``null`` text is no id. Labels are distinct, in code-point order and
    joined by ','; '-' stands for none. A user holds at most the listed codes, so the
    sets that are joined stay small.
    """
    categories = categories or DEMOGRAPHIC_CATEGORIES
    label_of = category_label_map(labels, categories)
    wanted = [code for members in categories.values() for code in members]
    codes = tags.where(F.col("code").isin(wanted) & ~F.col("user_id").isin("", "null")).groupBy("user_id").agg(
        F.collect_set("code").alias("codes"))
    found = accounts
    for key in ("dvid", "uid"):
        found = found.join(codes.select(F.col("user_id").alias(key), F.col("codes").alias(f"_{key}_codes")), key, "left")
    both = F.concat(*[F.coalesce(f"_{key}_codes", F.array().cast("array<string>")) for key in ("dvid", "uid")])
    texts = []
    for name, members in categories.items():
        names = F.transform(F.filter("_codes", _member_of(members)),
                            lambda c: F.coalesce(F.element_at(label_of, c), F.lit(MISSING_LABEL)))
        texts.append(F.when(F.size(names) > 0, F.array_join(F.array_sort(F.array_distinct(names)), ","))
                     .otherwise(F.lit("-")).alias(name))
    return found.withColumn("_codes", both).select(*accounts.columns, *texts)
