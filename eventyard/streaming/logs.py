"""Streaming access-log statistics: the batch definitions of
``plans.weblogs`` applied to a stream of log lines and kept as state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.plans import weblogs as wl
from eventyard.streaming import core


def parsed_stream(lines: DataFrame) -> DataFrame:
    """Parse a stream of raw log lines (rejected lines dropped)."""
    rows, _rejected = wl.parse_access_logs(lines)
    return rows


def running_size_stats(logs: DataFrame) -> DataFrame:
    """All-time count, total, min and max size (one state row)."""
    return logs.agg(*wl.size_aggregates())


def running_request_counts(logs: DataFrame) -> DataFrame:
    """All-time counts per (dimension, value) for status code, client and
    endpoint, from one stateful aggregate."""
    dims = F.explode(F.array(
        F.struct(F.lit("response_code").alias("dimension"), F.col("response_code").cast("string").alias("value")),
        F.struct(F.lit("ip").alias("dimension"), F.col("ip").alias("value")),
        F.struct(F.lit("endpoint").alias("dimension"), F.col("endpoint").alias("value")),
    ))
    pairs = logs.select(dims.alias("d")).select("d.dimension", "d.value")
    return pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("cnt"))


def running_frequent_ips(logs: DataFrame, threshold: int = wl.FREQUENT_THRESHOLD,
                         limit: int = wl.FREQUENT_LIMIT) -> DataFrame:
    """Clients above ``threshold`` requests, busiest first, at most ``limit``
    (complete mode: all-time counts stay in state, only the list is output)."""
    counts = wl.ip_counts(logs).where(F.col("cnt") > threshold)
    return counts.orderBy(F.desc("cnt"), F.asc("ip")).limit(limit)


def running_top_endpoints(logs: DataFrame, k: int = wl.TOP_ENDPOINTS) -> DataFrame:
    """The ``k`` busiest endpoints of all time (complete mode)."""
    return wl.endpoint_counts(logs).orderBy(F.desc("cnt"), F.asc("endpoint")).limit(k)


def keep_partials(logs: DataFrame, root: str, partial: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stream of logs until it is drained and return the partial statistics of all its
    micro-batches, each written to a folder of its own.

    The partial rows add up when they are read, so nothing is kept as state: files may come
    in any order, however late, and memory does not grow with the time covered."""
    core.run(logs.writeStream.foreachBatch(core.batch_folder_sink(f"{root}/out", partial)), f"{root}/checkpoint")
    return core.read_batches(logs.sparkSession, f"{root}/out")


def event_time_request_counts(logs: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Requests per sliding window of the request time ``ts``. Rows older than
    the watermark (latest ``ts`` minus ``delay``) are dropped as too late."""
    window = wl.sliding_window("ts").alias("window")
    return logs.withWatermark("ts", delay).groupBy(window).agg(F.count(F.lit(1)).alias("cnt"))


def error_lines(lines: DataFrame, term: str = "error") -> DataFrame:
    """Raw lines that mention ``term`` (case-sensitive)."""
    return lines.where(F.col("line").contains(term))
