"""Stream sources, replay-safe sinks and the run loop.

A sink written from ``foreachBatch`` puts each micro-batch in its own folder
``batch=<id>``, overwriting it, so a batch replayed after a failure rewrites
only its own output. Keyed state emitted in ``update`` mode forms an update
log: the final state is the newest row of every key across the folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventyard.session import table_path

STOP_POLL_SECONDS = 10
#: Arrival time of the mark that ends a stream; pandas ends in 2262.
END_OF_STREAM = "TIMESTAMP '2200-01-01'"


def file_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder as a stream, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw ``<table>.parquet``, a folder of part files or a single file, as a
    file stream."""
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    if _file_system(spark, path).getFileStatus(_hadoop_path(spark, path)).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, data_dir, schema, glob=f"{table}.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def with_end_marks(spark: SparkSession, stream: DataFrame, schema: StructType | str, root: str) -> DataFrame:
    """The columns of ``schema`` of a stream that can be declared ended by a row in a folder below ``root``."""
    marks = spark.createDataFrame([], schema)
    marks.write.mode("append").parquet(f"{root}/marks")
    return stream.select(marks.columns).unionByName(file_stream(spark, f"{root}/marks", marks.schema))


def mark_end(mark: DataFrame, root: str) -> None:
    """Declare a stream of :func:`with_end_marks` ended by a row that arrives after all others."""
    mark.write.mode("append").parquet(f"{root}/marks")


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    """The file system a path belongs to, local or shared."""
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stop_requested(spark: SparkSession, stop_marker: str | None) -> bool:
    """True once the marker file exists, in whichever file system its URL names."""
    return bool(stop_marker) and _file_system(spark, stop_marker).exists(_hadoop_path(spark, stop_marker))


def kafka_stream(spark: SparkSession, servers: str, topics: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Queue records as (kafka_partition, msg_offset, msg_key, arrived_at,
    value). Needs Spark's Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("kafka_partition"),
        F.col("key").cast("string").alias("msg_key"), F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
    )


def stream_to_text(stream: DataFrame, path: str, column: str = "value",
                   partition_by: Sequence[str] = ()):
    """A writer for text files of one column (exactly-once file sink)."""
    out = stream.select(F.col(column).alias("value"), *partition_by)
    writer = out.writeStream.format("text").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def stream_preview(stream: DataFrame, n: int = 10):
    """A writer that prints the first ``n`` rows of each micro-batch."""
    return stream.writeStream.format("console").option("numRows", n).option("truncate", False)


def batch_folder_sink(root: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                      fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``root/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{root}/batch={batch_id}")
    return write


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run(writer, checkpoint: str, stop_marker: str | None = None,
        available_now: bool = True, poll_seconds: int = STOP_POLL_SECONDS,
        skip_idle_batch: bool = False) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with a checkpoint and wait.

    With ``available_now`` it drains what is there and stops. Otherwise it runs
    until ``stop_marker`` (a file in any file system Spark reaches) appears, polled
    every ``poll_seconds``, then stops cleanly; a restart resumes from the checkpoint.

    ``skip_idle_batch`` drops the extra batch that only advances the watermark
    after a drain. Use it for update and complete output, where that batch only
    evicts state; append output needs it to emit closed windows.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get(NO_DATA_BATCHES, None) if spark else None
    if skip_idle_batch and available_now and spark:
        spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        query = w.start()
    finally:
        if skip_idle_batch and available_now and spark:
            if previous is None:
                spark.conf.unset(NO_DATA_BATCHES)
            else:
                spark.conf.set(NO_DATA_BATCHES, previous)
    while not query.awaitTermination(poll_seconds):
        if spark and stop_requested(spark, stop_marker):
            query.stop()
            break
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """All batch folders of a sink, with ``batch`` as a column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    return df.withColumn("batch", F.col("batch").cast("bigint"))


def final_state(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in an update log (highest ``batch``)."""
    cols = [c for c in updates.columns if c not in keys and c != "batch"]
    if not keys:
        return last_batch(updates).select(*cols)
    newest = updates.groupBy(*keys).agg(
        F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("_s"))
    return newest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in cols])


def last_batch(updates: DataFrame) -> DataFrame:
    """Rows of the newest batch folder (for complete-mode outputs)."""
    newest = updates.select(F.max("batch")).scalar()
    return updates.where(F.col("batch") == newest).drop("batch")


def has_committed_attempt(spark: SparkSession, folder: str) -> bool:
    """True when some ``attempt=*`` folder below ``folder`` holds ``_SUCCESS``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0
