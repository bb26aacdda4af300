"""Landing-to-warehouse jobs: compact landed event files and publish them into
day/hour partitions of their local event time.

Landed lines are raw bytes (GBK text with some UTF-8). They are written as
text without any re-encoding: a BINARY value cast to STRING keeps its bytes,
and the text source writes and reads those bytes unchanged, so no line changes
and no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.functions.dates import LOCAL_TEXT
from eventyard.sources.files import LZOP_CODEC, codec_class

HOUR_MS = 3_600_000
MAX_FILES_PER_HOUR = 20
TARGET_FILE_BYTES = 128 * 1024 * 1024


def hour_start(batch_ms: str | Column = "batch_ms") -> Column:
    """Epoch ms of the UTC hour a landing batch belongs to."""
    b = F.col(batch_ms) if isinstance(batch_ms, str) else batch_ms
    return b - F.pmod(b, F.lit(HOUR_MS))


def input_bytes(df: DataFrame) -> int:
    """Total size of the files behind ``df`` (from the listing, not the data)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def files_per_hour(lines: DataFrame, cap: int = MAX_FILES_PER_HOUR,
                   target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files each hour needs: input bytes per landing hour over the
    target file size, at least 1 and at most ``cap``. Only the listing and the
    8-byte ``batch_ms`` column are read."""
    size = input_bytes(lines)
    hours = lines.select(hour_start("batch_ms").alias("h")).distinct().count()
    if hours == 0:
        return 1
    return max(1, min(cap, -(-size // (hours * target_bytes))))


def _spread_per_partition(df: DataFrame, keys: Sequence[str], files: int, line: str) -> DataFrame:
    # Rows of one partition value go to at most ``files`` tasks, chosen by a hash
    # of the line, so each partition folder gets at most ``files`` files, and a
    # partition holding a large share of the rows still spreads over ``files``.
    # Without an explicit count, adaptive execution packs small partitions.
    salt = F.pmod(F.xxhash64(F.col(line)), F.lit(files))
    return df.repartition(*[F.col(k) for k in keys], salt)


def write_raw_lines(df: DataFrame, path: str, line: str = "line", partition_by: Sequence[str] = (),
                    codec: str | None = "lzop", mode: str = "overwrite") -> None:
    """Write binary lines as text, byte for byte, optionally compressed."""
    out = df.select(F.col(line).cast("string").alias("value"), *partition_by)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
    if codec:
        writer = writer.option("compression", codec_class(codec))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_raw_lines(spark: SparkSession, path: str, codecs: Sequence[str] = (LZOP_CODEC,)) -> DataFrame:
    """Read text files back as binary lines (``line``) plus partition columns."""
    df = spark.read.option("io.compression.codecs", ",".join(codecs)).option("lineSep", "\n").text(path)
    return df.select(F.col("value").cast("binary").alias("line"),
                     *[c for c in df.columns if c != "value"])


def compact_files(lines: DataFrame, dst: str, files: int | None = None,
                  codec: str | None = "lzop") -> None:
    """Merge landed lines (``batch_ms``, ``line``) into at most ``files``
    compressed text files per UTC hour below ``dst/hour_start=<ms>``.

    Inputs are only read, never removed. Rerunning replaces the hours present
    in ``lines`` and leaves the others. ``files`` defaults to what the input
    size needs (:func:`files_per_hour`).
    """
    files = files or files_per_hour(lines)
    staged = lines.select(hour_start("batch_ms").alias("hour_start"), "line")
    write_raw_lines(_spread_per_partition(staged, ["hour_start"], files, "line"), dst,
                    partition_by=["hour_start"], codec=codec)


def event_hour(line: Column) -> dict[str, Column]:
    """Local day (yyyyMMdd) and hour (HH) from a landed line's first field.

    The first field is the ASCII create_date, so it is read from the raw bytes
    without decoding the rest of the line."""
    first = F.substring_index(line.cast("string"), "\t", 1)
    ts = F.try_to_timestamp(first, F.lit(LOCAL_TEXT))
    ok = ts.isNotNull() & (F.length(first) == len("yyyy-MM-dd HH:mm:ss"))
    return {"day": F.when(ok, F.date_format(ts, "yyyyMMdd")),
            "hour": F.when(ok, F.date_format(ts, "HH"))}


PUBLISHED_SCHEMA = "batch_ms bigint, line binary, day string, hour string"


def publish_hours(lines: DataFrame, table_path: str, rejects_path: str | None = None,
                  files: int | None = None) -> None:
    """Publish landed lines (``batch_ms``, ``line``) into ``table_path/day=.../hour=...``
    by local event hour, at most ``files`` Parquet files per hour.

    ``lines`` holds whole landing hours. Lines that landed in other hours stay: every
    event hour that the new lines touch is rewritten from what it held before, without
    the lines of the landing hours published now, and the new lines. So a rerun
    replaces its own lines only, and publishing hour by hour, in any order, equals
    publishing all at once. Lines without a readable time go to ``rejects_path``, kept
    by landing hour.
    """
    files = files or files_per_hour(lines)
    keys = event_hour(F.col("line"))
    landed = hour_start("batch_ms").alias("landed")
    staged = lines.select("batch_ms", "line", keys["day"].alias("day"), keys["hour"].alias("hour"))
    good = staged.where(F.col("day").isNotNull())
    spark = lines.sparkSession
    if path_exists(spark, table_path):
        before = spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path)
        kept = (before.join(good.select("day", "hour").distinct(), ["day", "hour"], "left_semi")
                .withColumn("landed", landed).join(lines.select(landed).distinct(), "landed", "left_anti"))
        good = good.unionByName(kept.select(good.columns))
    # Dynamic overwrite writes aside and swaps folders at the end, so the hours can be read meanwhile.
    (_spread_per_partition(good, ["day", "hour"], files, "line").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("day", "hour").parquet(table_path))
    if rejects_path:
        (staged.where(F.col("day").isNull()).select("line", landed).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("landed").parquet(rejects_path))


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_published(spark: SparkSession, table_path: str, day: str | None = None) -> DataFrame:
    """The published table; a ``day`` filter prunes to that day's folders."""
    df = spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path)
    return df if day is None else df.where(F.col("day") == day)
