"""A keyed table of Parquet files that takes merges.

Rows are partitioned by a hash of their key, so a merge reads and rewrites only the
buckets that its updates touch. The new rows of these buckets are first written to a folder
of their own, because a job must not overwrite what it reads, and then take the buckets'
place through Spark's dynamic partition overwrite. The number of buckets is a partition
column too: the first merge sets it, and each later one finds it in the table.

One merge runs at a time. If the job dies while Spark puts the new buckets in place, their
full rows are in the folder named ``<root>-merges/<merge>``; :meth:`KeyedTable.replace` with
these rows completes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ["buckets", "bucket"]
#: Tasks that write the rows of one bucket, at most.
WRITERS = 8


class KeyedTable:
    """Rows of ``schema`` below ``root``, found by ``key``. ``buckets`` counts for a new table."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, buckets: int = 16):
        self._spark, self._root, self._key, self._schema = spark, root.rstrip("/"), key, schema
        # Adds no rows, but makes the folder of a new table.
        spark.createDataFrame([], f"{schema}, buckets int, bucket int").write.mode("append").partitionBy(*PARTITIONS).parquet(self._root)
        first = self._rows().select("buckets").first()
        self.is_new = first is None
        self.buckets = buckets if self.is_new else first["buckets"]

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(f"{self._schema}, buckets int, bucket int").parquet(self._root)

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of the listed buckets only."""
        rows = self._rows()
        return (rows if buckets is None else rows.where(F.col("bucket").isin(list(buckets)))).drop(*PARTITIONS)

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all buckets that they belong to."""
        writer = F.pmod(F.xxhash64(F.lit("writer"), F.col(self._key)), F.lit(WRITERS))
        placed = rows.withColumns({"buckets": F.lit(self.buckets), "bucket": self._bucket()})
        (placed.repartition("bucket", writer).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS).parquet(self._root))

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge ``updates``. ``combine(stored rows, updates)`` gives the new rows of the buckets
        touched; it must keep every key."""
        updates = updates.persist()
        try:
            touched = [r["bucket"] for r in updates.select(self._bucket().alias("bucket")).distinct().collect()]
            if touched:
                aside = f"{self._root}-merges/{uuid.uuid4().hex[:12]}"
                combine(self.read(touched), updates).write.parquet(aside)
                self.replace(self._spark.read.schema(self._schema).parquet(aside))
        finally:
            updates.unpersist()

    def _bucket(self):
        return F.pmod(F.xxhash64(self._key), F.lit(self.buckets)).cast("int")
