"""Continuous ingest of queued client envelopes into the flat event table.

The queue may deliver a record again, also days later, and a partition may lag far
behind the others. So no record is ever too late: each micro-batch drops the records
that an earlier one has kept. What is kept is known as intervals of offsets, so the table
of them grows with the gaps in a queue partition, not with its records.

Valid records are flattened into a Parquet table partitioned by local day and hour;
rejected ones are quarantined with their reason and raw text. Both come from one parse.
All outputs name the micro-batch in their path, so a batch replayed after a failure
rewrites its own files only, and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventyard.plans import events as ev
from eventyard.streaming.core import run

RECORD_KEY = ["kafka_partition", "msg_offset"]
#: Offsets of a queue partition are joined into intervals within blocks of so many.
BLOCK_OFFSETS = 1 << 20
INTERVALS_SCHEMA = "kafka_partition int, block bigint, first bigint, last bigint"


def _with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.floor(F.col("msg_offset") / BLOCK_OFFSETS))


def unseen(records: DataFrame, intervals: DataFrame) -> DataFrame:
    """The records, each once, whose offset lies in none of ``intervals``."""
    kept = intervals.withColumnsRenamed({"kafka_partition": "_partition", "block": "_block"})
    inside = (F.col("kafka_partition") == F.col("_partition")) & (F.col("block") == F.col("_block")) & F.col("msg_offset").between(
        F.col("first"), F.col("last"))
    return _with_block(records.dropDuplicates(RECORD_KEY)).join(kept, inside, "left_anti").drop("block")


def add_offsets(intervals: DataFrame, records: DataFrame) -> DataFrame:
    """``intervals`` with the offsets of ``records``; those that touch become one."""
    points = _with_block(records).select("kafka_partition", "block", F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last"))
    in_order = Window.partitionBy("kafka_partition", "block").orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = intervals.unionByName(points).withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
    return numbered.groupBy("kafka_partition", "block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def ingest_events(records: DataFrame, events_path: str, rejects_path: str, checkpoint_root: str,
                  stop_marker: str | None = None, available_now: bool = True,
                  on_batch: Callable[[int, dict[str, int]], None] | None = None) -> StreamingQuery:
    """Run the ingest until the input is drained (``available_now``) or the
    stop marker appears. Returns the finished query.

    ``on_batch`` is called after each micro-batch with its number and how many records were
    ``accepted`` and ``rejected`` and how many ``events`` they held, observed while writing."""
    offsets_path = f"{checkpoint_root}/offsets"

    def keep(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Micro-batches are numbered in a row, so the one before has left all offsets kept so far.
        earlier = (spark.read.schema(INTERVALS_SCHEMA).parquet(f"{offsets_path}/batch={batch_id - 1}")
                   if batch_id else spark.createDataFrame([], INTERVALS_SCHEMA))
        parsed = ev.flatten_events(unseen(batch, earlier), keep=[*RECORD_KEY, "arrived_at"], with_rejects=True).persist()
        try:
            is_event, is_record = F.col("pos").isNotNull(), F.coalesce("pos", F.lit(0)) == 0
            seen = Observation()
            counted = parsed.observe(seen, F.count_if(is_record & F.col("reject_reason").isNull()).alias("accepted"),
                                     F.count("reject_reason").alias("rejected"), F.count("pos").alias("events"))
            # Rebalancing keeps one hour's rows together but splits a large hour over tasks.
            events = counted.where(is_event).drop("arrived_at", "reject_reason", "rejected")
            (events.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day", "hour")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "hour", "batch").parquet(events_path))
            rejects = parsed.where("reject_reason IS NOT NULL").select(*RECORD_KEY, "arrived_at", "reject_reason", F.col("rejected").alias("value"))
            rejects.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
            add_offsets(earlier, parsed.where(is_record)).write.mode("overwrite").parquet(f"{offsets_path}/batch={batch_id}")
            if on_batch:
                on_batch(batch_id, seen.get)
        finally:
            parsed.unpersist()

    return run(records.writeStream.foreachBatch(keep), f"{checkpoint_root}/stream", stop_marker, available_now)
