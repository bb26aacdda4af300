from pyspark.sql import functions as F

from eventyard.operators import relational as rel
from eventyard.session import prepare


def ints(spark, values, name="v"):
    prepare(spark)
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_set_operations(spark):
    a, b = ints(spark, [1, 1, 2, 2]), ints(spark, [2])
    assert a.unionByName(b).count() == 5
    assert [r[0] for r in a.intersect(b).collect()] == [2]
    assert sorted(r[0] for r in rel.subtract_keep_duplicates(a, b).collect()) == [1, 1]


def test_subtract_null_equals_null(spark):
    a, b = ints(spark, [None, None, 3]), ints(spark, [None])
    assert [r[0] for r in rel.subtract_keep_duplicates(a, b).collect()] == [3]


def test_repeat_values(spark):
    prepare(spark)
    df = spark.createDataFrame([("k", 3), ("z", 0), ("n", None), ("m", -2)], "key string, v int")
    assert [tuple(r) for r in rel.repeat_values(df, "v").collect()] == [("k", 3)] * 3


def test_tokens_and_blank_metric(spark):
    prepare(spark)
    docs = spark.createDataFrame([(1, "a  b \n"), (2, None)], "doc_id bigint, text string")
    lines = rel.text_lines(docs)
    tokens, obs = rel.tokenize_with_blank_metric(lines)
    words = [r["word"] for r in tokens.collect()]
    assert words == ["a", "", "b", ""]
    assert obs.get["blank_lines"] == 1


def test_numbers(spark):
    df = ints(spark, [1, 2, 3, 4])
    top = [r[0] for r in df.orderBy(F.desc("v")).limit(2).collect()]
    assert top == [4, 3]
    s = rel.numeric_stats(df, "v").first()
    assert s["cnt"] == 4 and s["mean"] == 2.5 and abs(s["stdev"] - 1.118034) < 1e-6 and s["max"] == 4
    assert df.agg(F.sum("v")).first()[0] == 10


def test_cogroup(spark):
    prepare(spark)
    a = spark.createDataFrame([(1, "x"), (1, "a"), (2, None), (None, "q")], "k bigint, name string")
    b = spark.createDataFrame([(1, 20), (1, 10), (3, 5)], "k bigint, o bigint")
    got = {r["key"]: (r["left"], r["right"]) for r in rel.cogroup(a, b, "k", "k", "name", "o").collect()}
    assert got == {1: (["a", "x"], [10, 20]), 2: ([], []), 3: ([], [5])}


def test_samples_are_repeatable(spark):
    df = ints(spark, list(range(2000)))
    s1 = sorted(r[0] for r in rel.bernoulli_sample(df, 0.5, 7).collect())
    s2 = sorted(r[0] for r in rel.bernoulli_sample(df.repartition(5), 0.5, 7).collect())
    assert s1 == s2 and abs(len(s1) - 1000) <= 3 * 2000 ** 0.5 / 2 + 1
    n1 = sorted(r[0] for r in rel.sample_n(df, 100, 3).collect())
    n2 = sorted(r[0] for r in rel.sample_n(df.repartition(3), 100, 3).collect())
    assert n1 == n2 and len(set(n1)) == 100


def test_latest_value_nulls_lowest(spark):
    prepare(spark)
    df = spark.createDataFrame([(1, None, 9, 1.0), (1, "2020-01-01", 1, 2.0), (2, None, 1, 3.0)],
                               "k int, d string, o int, price double")
    got = {r["k"]: r["price"] for r in rel.latest_value(df, ["k"], ["d", "o"], "price").collect()}
    assert got == {1: 2.0, 2: 3.0}


def test_outer_join_matches_spark_left_join(spark):
    prepare(spark)
    a = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k int, x string")
    b = spark.createDataFrame([(1, 10), (1, 11), (3, 30), (None, 99)], "kk int, y int")
    got = sorted(map(tuple, rel.outer_join(a, b, "k", "kk").select("k", "x", "kk", "y").collect()), key=repr)
    want = sorted(map(tuple, a.join(b, a.k == b.kk, "left").select("k", "x", "kk", "y").collect()), key=repr)
    assert got == want


def test_large_join_is_dealt_over_more_tasks_than_cores(spark):
    prepare(spark)
    rows = spark.range(400_000).select("id", F.unhex(F.sha2(F.col("id").cast("string"), 512)).alias("v"))
    least = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    spark.conf.set(least, "1")  # as if one core had to take all 25 MB
    try:
        joined = rel.outer_join(rows, rows.select(F.col("id").alias("k"), F.col("v").alias("w")).hint("merge"), "id", "k")
        assert joined.where("k IS NOT NULL").rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset(least)


def test_sql_functions_run_without_python(spark):
    from eventyard.operators import udf

    udf.register_string_length(spark, "points")
    udf.register_utf16_length(spark, "units")
    found = spark.sql("SELECT points(s) AS p, units(s) AS u FROM VALUES ('aé😀'), (''), (NULL) AS t(s)")
    assert [tuple(r) for r in found.collect()] == [(3, 4), (0, 0), (None, None)]
    assert "Python" not in found._jdf.queryExecution().toString()
