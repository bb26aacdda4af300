"""Erase the rows of some devices from stored tables.

Only partitions that hold such a row are rewritten. What stays of them is first written to a
folder of the run's own and then put in their place by Spark's overwrite, so a run that was
broken off can be repeated under the same name: it finds what it had written aside and
completes the swap. The folder also keeps a record of how many rows each partition lost.

One erasure of a table runs at a time, and nothing else may write to the table meanwhile.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.plans.warehouse import path_exists

ROWS_PER_FILE = 5_000_000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in columns))


def erase_rows(spark: SparkSession, root: str, schema: str, partitions: Sequence[str], device: Column,
               erased: DataFrame, run_dir: str) -> DataFrame:
    """Remove the rows whose ``device`` is in ``erased`` (one column, exact text) from the Parquet
    table of ``schema`` at ``root``; rows with a null device stay.

    ``run_dir`` belongs to this run for this table. A repeated run with the same folder completes
    it, or changes nothing if it was complete. Returns the record: ``partitions`` and, for each
    of them that had such rows, how many it ``lost`` and how many are ``left``."""
    lost_dir, kept_dir, done_dir = f"{run_dir}/lost", f"{run_dir}/kept", f"{run_dir}/done"
    ids = erased.toDF("__id").distinct()
    if not path_exists(spark, f"{kept_dir}/_SUCCESS"):
        rows = spark.read.schema(schema).parquet(root).withColumn("__device", device)
        found = rows.select(*partitions, "__device").join(ids, F.col("__device") == F.col("__id"), "left")
        (found.groupBy(*partitions).agg(F.count("__id").alias("lost"), F.count_if(F.col("__id").isNull()).alias("left")).where("lost > 0")
            .write.mode("overwrite").parquet(lost_dir))
        # One row per partition, so it is small and lets Spark skip the other folders.
        touched = F.broadcast(spark.read.parquet(lost_dir))
        kept = rows.join(touched, _same(rows, touched, partitions), "left_semi").join(ids, F.col("__device") == F.col("__id"), "left_anti")
        kept.drop("__device").write.mode("overwrite").parquet(kept_dir)
    lost = spark.read.parquet(lost_dir)
    if not path_exists(spark, f"{done_dir}/_SUCCESS"):
        kept = spark.read.schema(schema).parquet(kept_dir)
        sizes = F.broadcast(lost.select(*partitions, (F.col("left") / ROWS_PER_FILE + 1).cast("bigint").alias("__files")))
        dealt = kept.join(sizes, _same(kept, sizes, partitions)).select(*(kept[c] for c in kept.columns), "__files")
        (dealt.repartition(*(kept[c] for c in partitions), F.pmod(F.xxhash64(*(kept[c] for c in kept.columns)), "__files")).drop("__files")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(root))
        empty = spark.createDataFrame([], kept.drop(*partitions).schema)
        # An overwrite passes over partitions without rows; these get an empty file each.
        for row in lost.where("left = 0").select(*partitions).toLocalIterator():
            folder = "/".join(f"{c}={NULL_PARTITION if row[c] is None else row[c]}" for c in partitions)
            empty.write.mode("overwrite").parquet(f"{root}/{folder}")
        lost.write.mode("overwrite").parquet(done_dir)
    return lost
