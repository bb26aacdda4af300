"""Web access-log analytics: parsing and the all-time and window statistics.

Every statistic takes an optional ``by`` list of extra grouping columns, so one
definition serves all-time totals, arrival batches and time windows, in batch
and in streaming queries alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.operators.relational import keep_where

# Common Log Format, as the log analyzer reads it; text after the size is ignored.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'
)
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LOG_FIELDS = [
    "ip", "client_identd", "user_id", "date_time", "method", "endpoint",
    "protocol", "response_code", "content_size",
]

# The analyzer's defaults: a 30-second window sliding every 5 seconds, a client
# is frequent above 10 requests, lists hold at most 100 clients and 10 endpoints.
WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "5 seconds"
FREQUENT_THRESHOLD = 10
FREQUENT_LIMIT = 100
TOP_ENDPOINTS = 10


def _parts(line: Column) -> Column:
    # One regex pass rewrites a matching line into its nine groups separated by
    # single spaces. Groups 1-3 and 5-9 hold no whitespace; the date (group 4)
    # holds one whitespace character, so it goes last and the split is capped.
    rewritten = F.regexp_replace(
        line, "(?s)" + ACCESS_LOG_PATTERN + ".*$", "$1 $2 $3 $5 $6 $7 $8 $9 $4"
    )
    return F.split(rewritten, " ", 9)


def parse_access_logs(lines: DataFrame, column: str = "line",
                      keep: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Access-log lines -> (typed rows, rejected lines).

    Rows have the nine log fields, ``response_code int``, ``content_size long``
    and ``ts``, the request time with its offset honoured, plus the ``keep``
    columns (default: every other input column). A line is rejected with its
    text when it does not match the grammar, including a size of ``-``, or when
    its time cannot be read.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != column]
    line = F.col(column)
    staged = lines.select(
        *keep, line.alias("_line"), line.rlike(ACCESS_LOG_PATTERN).alias("_ok"),
    )
    p = F.col("_p")
    typed = staged.where("_ok").select(*keep, "_line", _parts(F.col("_line")).alias("_p")).select(
        F.get(p, 0).alias("ip"),
        F.get(p, 1).alias("client_identd"),
        F.get(p, 2).alias("user_id"),
        F.get(p, 8).alias("date_time"),
        F.get(p, 3).alias("method"),
        F.get(p, 4).alias("endpoint"),
        F.get(p, 5).alias("protocol"),
        F.get(p, 6).try_cast("int").alias("response_code"),
        F.get(p, 7).try_cast("bigint").alias("content_size"),
        F.try_to_timestamp(F.get(p, 8), F.lit(ACCESS_TIME_FORMAT)).alias("ts"),
        *keep,
        "_line",
    )
    good = keep_where(typed, F.col("ts").isNotNull()).drop("_line")
    bad_time = keep_where(typed, F.col("ts").isNull()).select(*keep, F.col("_line").alias(column))
    no_match = staged.where(~F.col("_ok")).select(*keep, F.col("_line").alias(column))
    return good, no_match.unionByName(bad_time)


def size_aggregates(cond: Column | None = None, prefix: str = "") -> list[Column]:
    """count, total, min and max of ``content_size`` (only rows where ``cond``)."""
    size = F.col("content_size")
    s = size if cond is None else F.when(cond, size)
    cnt = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return [
        cnt.alias(prefix + "cnt"),
        F.sum(s).cast("bigint").alias(prefix + "total"),
        F.min(s).alias(prefix + "min_size"),
        F.max(s).alias(prefix + "max_size"),
    ]


def merge_stats(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Put partial :func:`size_aggregates` of the same ``by`` columns together."""
    return partials.groupBy(*by).agg(
        F.sum("cnt").alias("cnt"), F.sum("total").alias("total"),
        F.min("min_size").alias("min_size"), F.max("max_size").alias("max_size"))


def with_average(stats: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``avg_size``: total integer-divided by cnt, null when cnt is 0."""
    p = prefix
    return stats.withColumn(p + "avg_size", F.expr(f"{p}total div nullif({p}cnt, 0)"))


def content_size_stats(logs: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """cnt, total, min_size, max_size and avg_size = total div cnt (truncated).
    With no rows: cnt 0 and the rest null."""
    aggs = size_aggregates()
    out = logs.groupBy(*by).agg(*aggs) if by else logs.agg(*aggs)
    return with_average(out)


def response_code_counts(logs: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    return logs.groupBy(*by, "response_code").agg(F.count(F.lit(1)).alias("cnt"))


def ip_counts(logs: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    return logs.groupBy(*by, "ip").agg(F.count(F.lit(1)).alias("cnt"))


def endpoint_counts(logs: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    return logs.groupBy(*by, "endpoint").agg(F.count(F.lit(1)).alias("cnt"))


def ip_traffic(logs: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Bytes and requests per client in one aggregate (no self-join)."""
    return logs.groupBy(*by, "ip").agg(
        F.sum("content_size").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("cnt")
    )


def top_per_group(counts: DataFrame, group: Sequence[str], order: Sequence[Column],
                  k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order``. With no group this is a
    distributed top-k; with groups Spark plans a per-task ``WindowGroupLimit``
    before the shuffle, so one big group never holds more than k rows per task."""
    if not group:
        top = counts.orderBy(*order).limit(k)
        if rank_col:
            top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return top
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def frequent_ips(logs: DataFrame, threshold: int = FREQUENT_THRESHOLD,
                 limit: int = FREQUENT_LIMIT, by: Sequence[str] = ()) -> DataFrame:
    """Clients with strictly more than ``threshold`` requests, busiest first,
    at most ``limit`` of them (per ``by`` group)."""
    counts = ip_counts(logs, by).where(F.col("cnt") > threshold)
    return top_per_group(counts, list(by), [F.desc("cnt"), F.asc("ip")], limit)


def top_endpoints(logs: DataFrame, k: int = TOP_ENDPOINTS, by: Sequence[str] = (),
                  rank_col: str | None = None) -> DataFrame:
    """The ``k`` most requested endpoints; ties go to the smaller endpoint."""
    return top_per_group(endpoint_counts(logs, by), list(by),
                         [F.desc("cnt"), F.asc("endpoint")], k, rank_col)


def least_used_endpoints(logs: DataFrame, k: int = TOP_ENDPOINTS) -> DataFrame:
    """The ``k`` least requested endpoints: the ranking the legacy all-time
    report produced, kept for comparison with old dashboards."""
    return endpoint_counts(logs).orderBy(F.asc("cnt"), F.asc("endpoint")).limit(k)


def sliding_window(ts: str | Column = "arrived_at", length: str = WINDOW_LENGTH,
                   slide: str = WINDOW_SLIDE) -> Column:
    """Sliding windows ``[start, start + length)`` starting every ``slide``."""
    return F.window(ts, length, slide)


def pane_stats(logs: DataFrame, by: Sequence[str] = (), ts: str = "arrived_at") -> DataFrame:
    """Partial size statistics per ``step`` of the sliding windows and ``by`` columns."""
    return logs.withColumn("step", F.window(ts, WINDOW_SLIDE)["start"]).groupBy("step", *by).agg(*size_aggregates())


def over_windows(panes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Statistics per sliding window, put together from its steps: ``window_start,
    window_end``, ``by`` and the size statistics. A log line is counted once, in its step,
    and only the steps' few rows go into the six windows that hold them."""
    stats = merge_stats(panes.withColumn("window", sliding_window("step")), ["window", *by])
    return stats.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        *by, "cnt", "total", "min_size", "max_size")


def top_in_windows(counts: DataFrame, k: int = TOP_ENDPOINTS) -> DataFrame:
    """The ``k`` most requested endpoints of each window."""
    top = top_per_group(counts, ["window_start"], [F.desc("cnt"), F.asc("endpoint")], k, "rank")
    return top.select("window_start", F.col("rank").cast("int"), "endpoint", "cnt")


def frequent_in_windows(counts: DataFrame, threshold: int = FREQUENT_THRESHOLD, limit: int = FREQUENT_LIMIT) -> DataFrame:
    """Clients with more than ``threshold`` requests in a window, at most ``limit`` each."""
    often = counts.where(F.col("cnt") > threshold)
    return top_per_group(often, ["window_start"], [F.desc("cnt"), F.asc("ip")], limit).select("window_start", "ip", "cnt")


def last_window_flag(logs: DataFrame, ts: str = "arrived_at",
                     length_seconds: int = 30) -> Column:
    """True for rows with ``ts`` in (m - length, m], m the greatest ``ts``.
    The bound is a scalar subquery, evaluated once, not a join."""
    latest = logs.select(F.max(ts)).scalar()
    return (F.col(ts) > latest - F.expr(f"INTERVAL {int(length_seconds)} SECONDS")) & (
        F.col(ts) <= latest
    )


def compare_sizes(logs: DataFrame, in_window: Column) -> DataFrame:
    """count, avg, min and max size: all-time beside the last window, from one
    aggregation pass with conditional aggregates."""
    both = logs.agg(*size_aggregates(prefix="a_"), *size_aggregates(in_window, "w_"))
    both = with_average(with_average(both, "a_"), "w_")
    rows = [
        ("count", "cnt"), ("avg", "avg_size"), ("min", "min_size"), ("max", "max_size"),
    ]
    stacked = ", ".join(
        f"'{m}', cast(a_{c} as bigint), cast(w_{c} as bigint)" for m, c in rows
    )
    return both.selectExpr(f"stack({len(rows)}, {stacked}) as (metric, all_time, last_window)")


def compare_response_codes(logs: DataFrame, in_window: Column) -> DataFrame:
    """Every status code's all-time count and its last-window count (null when
    absent), from one aggregate."""
    return logs.groupBy("response_code").agg(
        F.count(F.lit(1)).alias("all_time"),
        F.nullif(F.count_if(in_window), F.lit(0)).alias("last_window"),
    )


def compare_rankings(logs: DataFrame, in_window: Column, k: int = TOP_ENDPOINTS) -> DataFrame:
    """Top-k endpoints all-time and in the last window, lined up by rank; the
    window side is ``-`` where its list is shorter."""
    counts = logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(in_window).alias("wcnt")
    )
    all_time = top_per_group(counts.select("endpoint", "cnt"), [],
                             [F.desc("cnt"), F.asc("endpoint")], k, "rank")
    window = top_per_group(
        counts.where(F.col("wcnt") > 0).select("endpoint", F.col("wcnt").alias("cnt")), [],
        [F.desc("cnt"), F.asc("endpoint")], k, "rank",
    )
    return (
        all_time.select("rank", F.col("endpoint").alias("all_time"))
        .join(window.select("rank", F.col("endpoint").alias("last_window")), "rank", "left")
        .select(F.col("rank").cast("int"), "all_time",
                F.coalesce("last_window", F.lit("-")).alias("last_window"))
    )
