"""Streaming jobs over the raw tables: ``fn(spark, data_dir)``.

Each reads its table's folder as a file stream, runs until the input is
drained, and returns the final state read back from its sink. The batch
queries in ``jobs.weblogs`` compute the same answers without state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.plans import weblogs as wl
from eventyard.session import fresh_dir, prepare
from eventyard.sources import hadoop
from eventyard.streaming import core
from eventyard.streaming import ingest
from eventyard.streaming import logs as sl
from eventyard.streaming import recoveries
from eventyard.streaming import report
from eventyard.streaming import visits

PREVIEW_ROWS = 10


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return sl.parsed_stream(core.table_stream(spark, data_dir, "access_lines"))


def _update_log(spark: SparkSession, stream: DataFrame, keys: list[str], name: str) -> DataFrame:
    root = fresh_dir(spark, name)
    writer = stream.writeStream.outputMode("update").foreachBatch(core.batch_folder_sink(f"{root}/out"))
    core.run(writer, f"{root}/checkpoint", skip_idle_batch=True)
    return core.final_state(core.read_batches(spark, f"{root}/out"), keys)


def _complete(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    root = fresh_dir(spark, name)
    writer = stream.writeStream.outputMode("complete").foreachBatch(core.batch_folder_sink(f"{root}/out"))
    core.run(writer, f"{root}/checkpoint", skip_idle_batch=True)
    return core.last_batch(core.read_batches(spark, f"{root}/out"))


def _window_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     *[c for c in df.columns if c != "window"])


def running_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    state = _update_log(spark, sl.running_size_stats(_log_stream(spark, data_dir)), [], "size-stats")
    return wl.with_average(state).select("cnt", "total", "min_size", "max_size", "avg_size")


def running_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = sl.running_request_counts(_log_stream(spark, data_dir))
    return _update_log(spark, stream, ["dimension", "value"], "request-counts")


def running_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(spark, sl.running_frequent_ips(_log_stream(spark, data_dir)), "frequent-ips")


def running_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(spark, sl.running_top_endpoints(_log_stream(spark, data_dir)), "top-endpoints")


def _windows(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    panes = sl.keep_partials(_log_stream(spark, data_dir), fresh_dir(spark, "windows"), lambda batch: wl.pane_stats(batch, by))
    return wl.over_windows(panes, by)


def windowed_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windows(spark, data_dir).select("window_start", "window_end", "cnt")


def windowed_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windows(spark, data_dir, "ip").select("window_start", "window_end", "ip", "cnt")


def windowed_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.with_average(_windows(spark, data_dir))


def windowed_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.top_in_windows(_windows(spark, data_dir, "endpoint"))


def windowed_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.frequent_in_windows(_windows(spark, data_dir, "ip"))


def batch_ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and requests per client within each arrival batch."""
    by = ["arrived_at", "ip"]
    partials = sl.keep_partials(_log_stream(spark, data_dir), fresh_dir(spark, "batch-traffic"), lambda batch: wl.content_size_stats(batch, by))
    return wl.merge_stats(partials, by).select(F.col("arrived_at").alias("batch_time"), "ip", F.col("total").alias("bytes"), "cnt")


def stream_batch_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch and client, request counts saved as (Text, Int)
    sequence files, one folder per micro-batch (a replay rewrites its own
    folder). A micro-batch can hold several arrival batches, so the key is
    ``<arrival epoch ms> <ip>``."""
    root = fresh_dir(spark, "batch-ip-seq")

    def save(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch whose folder is complete is skipped; otherwise it
        # is written to a new attempt folder, so nothing is ever deleted.
        folder = f"{root}/out/batch={batch_id}"
        if core.has_committed_attempt(spark, folder):
            return
        counts = batch.groupBy("arrived_at", "ip").agg(F.count(F.lit(1)).alias("cnt"))
        keyed = counts.select(
            F.concat_ws(" ", F.unix_millis("arrived_at").cast("string"), "ip").alias("key"), "cnt")
        hadoop.write_sequence_file(keyed, f"{folder}/attempt={uuid.uuid4().hex[:12]}", "key", "cnt")

    core.run(_log_stream(spark, data_dir).writeStream.foreachBatch(save), f"{root}/checkpoint")
    back = hadoop.read_sequence_file(spark, f"{root}/out/batch=*/attempt=*", "key", "cnt")
    key = F.split("key", " ", 2)
    saved = back.select(F.timestamp_millis(F.get(key, 0).cast("bigint")).alias("batch_time"), F.get(key, 1).alias("ip"), "cnt")
    # An arrival batch cut in two is in two folders.
    return saved.groupBy("batch_time", "ip").agg(F.sum("cnt").alias("cnt"))


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of web clients, from a stream of access logs: those that ended in half an hour of
    silence, and those still open when the log ends."""
    return visits.visits_of_log(spark, _log_stream(spark, data_dir), fresh_dir(spark, "visits"))


def failed_request_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every server error in the log, when the same client next got through to the same
    endpoint within an hour, if it did."""
    return recoveries.all_recoveries(spark, _log_stream(spark, data_dir))


def error_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    root = fresh_dir(spark, "error-lines")
    lines = sl.error_lines(core.table_stream(spark, data_dir, "access_lines"))
    core.run(lines.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select("arrived_at", "file_name", "line")


def stream_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of every micro-batch, kept per batch for inspection
    (the console sink shows the same on a terminal)."""
    prepare(spark)
    root = fresh_dir(spark, "preview")
    lines = core.table_stream(spark, data_dir, "access_lines")
    sink = core.batch_folder_sink(f"{root}/out", lambda b: b.limit(n))
    core.run(lines.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return core.read_batches(spark, f"{root}/out").select("batch", "arrived_at", "file_name", "line")


def event_time_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per sliding window of request time; windows are emitted once
    the watermark passes them and rows behind the watermark are dropped."""
    root = fresh_dir(spark, "event-time")
    counts = sl.event_time_request_counts(_log_stream(spark, data_dir))
    core.run(counts.writeStream.outputMode("append").format("parquet").option("path", f"{root}/out"),
             f"{root}/checkpoint")
    return _window_columns(spark.read.parquet(f"{root}/out")).select("window_start", "window_end", "cnt")


def ingest_app_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued envelopes ingested as a stream into the day/hour event table."""
    prepare(spark)
    root = fresh_dir(spark, "ingest")
    records = core.table_stream(spark, data_dir, "app_messages")
    ingest.ingest_events(records, f"{root}/events", f"{root}/rejects", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/events").select(*INGEST_COLUMNS)


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the same ingestion quarantines: rejected records, their reason and raw text."""
    prepare(spark)
    root = fresh_dir(spark, "ingest")
    records = core.table_stream(spark, data_dir, "app_messages")
    ingest.ingest_events(records, f"{root}/events", f"{root}/rejects", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/rejects").select("kafka_partition", "msg_offset", "reject_reason", "value")


INGEST_COLUMNS = [
    "kafka_partition", "msg_offset", "pos", "create_date", "level", "type", "lau", "av", "srh", "nt",
    "dvid", "yna", "osv", "imei", "srw", "os", "cha", "idfa", "uid", "mdl", "no", "fac", "lou", "sc",
    "na", "cyid", "ifda", "s_ip", "s_ver", "s_ua", "s_action", "s_method", "s_control", "s_host",
    "event_json", "day", "hour",
]


def access_log_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log analyzer's reports after every arrival batch, as one table."""
    return report.access_log_reports(spark, _log_stream(spark, data_dir), fresh_dir(spark, "log-report"))


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log analyzer over a stream of access-log files: the report of all-time and
    last-window statistics after the last arrival batch."""
    return report.access_log_report(spark, _log_stream(spark, data_dir), fresh_dir(spark, "log-report"))
