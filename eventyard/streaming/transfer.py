"""A stream of files holding one integer per line, keyed by byte offset.

The file stream finds new files; each micro-batch then scans its files with
one job of the Hadoop line input format, whose key is the line's byte offset, and
stores (path, offset, value) in the batch's own folder. The names of a micro-batch's
new files pass through the driver, ``max_files_per_trigger`` of them at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.sources import hadoop
from eventyard.streaming import core


def transfer_stats_stream(spark: SparkSession, source_dir: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the folder's files and return every (path, offset, value) read;
    lines that are not integers have a null value."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(source_dir).select(F.col("_metadata.file_path").alias("path"))

    def save(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.select("path").distinct().collect()]
        if not paths:
            return
        out = hadoop.read_lines_with_offsets(spark, paths).select("path", "offset", F.trim("line").try_cast("int").alias("value"))
        out.write.mode("overwrite").parquet(f"{root}/out/batch={batch_id}")

    core.run(files.writeStream.foreachBatch(save), f"{root}/checkpoint")
    return core.read_batches(spark, f"{root}/out").drop("batch")
