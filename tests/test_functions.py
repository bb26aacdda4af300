from pyspark.sql import functions as F

from eventyard.functions import (
    format_day, format_millis, local_time, reverse_version, split_java, strip_whitespace,
    utf16_length,
)
from eventyard.session import prepare


def one(spark, expr, value, schema="v string"):
    prepare(spark)
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_strip_whitespace_removes_all_ascii_whitespace(spark):
    assert one(spark, strip_whitespace("v"), ' {"mdl": "Phone X",\n\t"a":1} ') == '{"mdl":"PhoneX","a":1}'
    assert one(spark, strip_whitespace("v"), None) == ""


def test_split_java_drops_trailing_empties(spark):
    assert one(spark, split_java(F.col("v"), " "), "a  b ") == ["a", "", "b"]
    assert one(spark, split_java(F.col("v"), " "), "") == [""]
    assert one(spark, split_java(F.col("v"), " "), "   ") == []
    assert one(spark, split_java(F.col("v"), "\t"), "k\tx\t\ty\t\t") == ["k", "x", "", "y"]
    assert one(spark, split_java(F.col("v"), " "), "a  \r") == ["a", "", "\r"]


def test_dates(spark):
    assert one(spark, format_day("v"), "20180101") == "2018-01-01"
    assert one(spark, format_day("v"), "20180230") is None
    assert one(spark, local_time("v"), "2018-07-01T16:30:00.123Z") == "2018-07-02 00:30:00"
    assert one(spark, local_time("v"), "2018-07-01T16:30:00Z") is None
    assert one(spark, format_millis("v"), 1000, "v bigint") == "1970-01-01 08:00:01"
    earlier = one(spark, reverse_version("v"), "20260301")
    later = one(spark, reverse_version("v"), "20260302")
    assert earlier - later == 86_400_000


def test_utf16_length_counts_astral_twice(spark):
    assert one(spark, utf16_length("v"), "ab\U0001F600中") == 5
    assert one(spark, F.length("v"), "ab\U0001F600中") == 4


def test_time_buckets_and_placeholder(spark):
    from datetime import datetime

    from eventyard.functions import or_placeholder, time_buckets

    prepare(spark)
    df = spark.createDataFrame([(datetime(2026, 3, 5, 7, 30),)], "ts timestamp")
    b = df.select(*[c.alias(k) for k, c in time_buckets("ts").items()]).first()
    assert (b["day"], b["hour"]) == ("20260305", "07")
    assert b["hi_ms"] - b["lo_ms"] == 86_400_000
    assert one(spark, or_placeholder(F.col("v")), [], "v array<string>") == "-"
    assert one(spark, or_placeholder(F.col("v")), ["a", "b"], "v array<string>") == "a,b"
