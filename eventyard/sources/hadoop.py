"""Hadoop key/value formats: sequence files and generic input formats.

These are the only places that use the RDD API, because PySpark exposes the
Hadoop formats there. Rows cross into Python only as (key, value) pairs.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "org.apache.hadoop.io.Text"
INT = "org.apache.hadoop.io.IntWritable"
LONG = "org.apache.hadoop.io.LongWritable"
NEW_SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
NEW_SEQUENCE_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
OLD_SEQUENCE_INPUT = "org.apache.hadoop.mapred.SequenceFileInputFormat"
NEW_TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
OLD_TEXT_INPUT = "org.apache.hadoop.mapred.TextInputFormat"


def write_sequence_file(df: DataFrame, path: str, key: str, value: str, api: str = "old") -> None:
    """Save two columns as a (Text, IntWritable) sequence file through the old
    (``mapred``) or new (``mapreduce``) output API."""
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], int(r[1]) if r[1] is not None else None))
    if api == "old":
        pairs.saveAsSequenceFile(path)
    else:
        pairs.saveAsNewAPIHadoopFile(path, NEW_SEQUENCE_OUTPUT, keyClass=TEXT, valueClass=INT)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value",
                       api: str = "old") -> DataFrame:
    """Read a (Text, IntWritable) sequence file as two columns."""
    sc = spark.sparkContext
    if api == "old":
        rdd = sc.hadoopFile(path, OLD_SEQUENCE_INPUT, TEXT, INT)
    else:
        rdd = sc.newAPIHadoopFile(path, NEW_SEQUENCE_INPUT, TEXT, INT)
    return spark.createDataFrame(rdd, f"{key} string, {value} bigint")


def read_hadoop(spark: SparkSession, path: str, input_format: str = NEW_TEXT_INPUT,
                key_class: str = LONG, value_class: str = TEXT, new_api: bool = True,
                key_type: str = "bigint", value_type: str = "string",
                conf: dict[str, str] | None = None) -> DataFrame:
    """Scan files through any Hadoop input format into (key, value) rows. With
    the default line format the key is the line's byte offset. ``conf`` holds further
    Hadoop settings of the format."""
    sc = spark.sparkContext
    if new_api:
        rdd = sc.newAPIHadoopFile(path, input_format, key_class, value_class, conf=conf)
    else:
        rdd = sc.hadoopFile(path, input_format, key_class, value_class, conf=conf)
    return spark.createDataFrame(rdd, f"key {key_type}, value {value_type}")


def _exact_pattern(url: str) -> str:
    """The path pattern that matches only the file at ``url``. Patterns are joined with
    commas, which do not separate inside braces."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)).replace(",", "{\\,}")


def read_lines_with_offsets(spark: SparkSession, path: str | list[str], conf: dict[str, str] | None = None) -> DataFrame:
    """(path, offset, line) for every line of the text files below ``path``, or of a
    list of file URLs; offset is the byte position of the line start in its file.

    One Hadoop line input format job reads all files, long ones in several splits. The
    path is that of the split a row comes from."""
    paths = path if isinstance(path, str) else ",".join(map(_exact_pattern, path))
    lines = read_hadoop(spark, paths, conf=conf)
    return lines.select(F.input_file_name().alias("path"), F.col("key").alias("offset"), F.col("value").alias("line"))
