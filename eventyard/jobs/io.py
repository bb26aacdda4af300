"""Storage jobs: round trips through each file format, warehouse publishing,
compaction, catalog tables, layout and custom sinks: ``fn(spark, data_dir)``.

Every job writes below a fresh folder of the shared work folder
(``session.fresh_dir``) and reads its result back from storage.
"""

from __future__ import annotations

import json
import time

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.jobs import events as event_jobs
from eventyard.jobs import weblogs as log_jobs
from eventyard.operators import layout, udf
from eventyard.plans import events as ev
from eventyard.plans import profiles as pf
from eventyard.plans import warehouse as wh
from eventyard.plans import weblogs as wl
from eventyard.session import fresh_dir, load_table, prepare
from eventyard.sources import files, hadoop

CLICK_DAY = "20260305"
COUNTS_TABLE = "tab_click_counts_daily"
CELLS_TABLE = "profile_cells_by_device"
CELL_BUCKETS = 16
HOST_PARTITIONS = 20

# 2026-03-05 08:00 in UTC+8.
NAMED_HOUR = 1_772_668_800_000


def text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    path = fresh_dir(spark, "text")
    files.write_lines(load_table(spark, data_dir, "access_lines"), path, column="line")
    return files.read_lines(spark, path).select(F.col("value").alias("line"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    path = fresh_dir(spark, "csv")
    files.write_csv(load_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return files.read_csv(spark, path, "doc_id bigint, text string")


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_jobs.parse_access_logs(spark, data_dir)
    path = fresh_dir(spark, "json")
    files.write_json(rows, path)
    return files.read_json(spark, path, rows.schema)


def record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_jobs.parse_access_logs(spark, data_dir)
    path = fresh_dir(spark, "records")
    files.save_records(rows, path)
    return files.load_records(spark, path)


def json_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land tag-service answers as JSON lines, infer their schema, register a
    view and summarise it in SQL: answers and tags per error code."""
    prepare(spark)
    path = fresh_dir(spark, "tag-answers")
    files.write_lines(load_table(spark, data_dir, "tag_responses"), path, column="body")
    view = files.json_view(spark, path, "tag_answers")
    if "tags" not in view.columns or "error_code" not in view.columns:
        return spark.createDataFrame([], "error_code string, answers bigint, tags bigint")
    return spark.sql(TAG_ANSWERS_BY_CODE_SQL)


TAG_ANSWERS_BY_CODE_SQL = """
SELECT CAST(error_code AS STRING) AS error_code, count(*) AS answers,
       sum(coalesce(size(tags), 0)) AS tags
FROM tag_answers WHERE error_code IS NOT NULL
GROUP BY CAST(error_code AS STRING)
"""


def save_query_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-click counts stored as a catalog table, replacing an earlier one."""
    counts = event_jobs.click_counts(spark, data_dir)
    counts.write.mode("overwrite").option("path", fresh_dir(spark, "table")).saveAsTable(COUNTS_TABLE)
    return spark.table(COUNTS_TABLE)


def sequence_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = log_jobs.ip_counts(spark, data_dir)
    out = []
    for api in ("old", "new"):
        path = fresh_dir(spark, f"seq-{api}")
        hadoop.write_sequence_file(counts, path, "ip", "cnt", api=api)
        back = hadoop.read_sequence_file(spark, path, "ip", "cnt", api=api)
        out.append(back.select(F.lit(api).alias("api"), "ip", "cnt"))
    return out[0].unionByName(out[1])


def rerun_day_partition(spark: SparkSession, data_dir: str, day: str = CLICK_DAY) -> DataFrame:
    """Click counts written by day, then one day written again: only that
    day's folder is replaced."""
    counts = event_jobs.click_counts(spark, data_dir)
    path = fresh_dir(spark, "clicks-by-day")
    files.overwrite_partitions(counts, path, ["day"])
    files.overwrite_partitions(counts.where(F.col("day") == day), path, ["day"])
    return spark.read.schema("dvid string, type string, cnt bigint, day string").parquet(path)


def compact_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines merged into at most 20 lzop files per hour, read back."""
    prepare(spark)
    path = fresh_dir(spark, "compacted")
    wh.compact_files(load_table(spark, data_dir, "event_lines"), path)
    back = wh.read_raw_lines(spark, path)
    return back.select(F.col("hour_start").cast("bigint"), "line")


def _publish(spark: SparkSession, data_dir: str) -> str:
    prepare(spark)
    root = fresh_dir(spark, "warehouse")
    wh.publish_hours(load_table(spark, data_dir, "event_lines"), f"{root}/events",
                     rejects_path=f"{root}/rejects")
    return root


def publish_event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines published into their local day/hour partitions."""
    root = _publish(spark, data_dir)
    return wh.read_published(spark, f"{root}/events").select("day", "hour", "line")


def publish_named_hour(spark: SparkSession, data_dir: str, landing_hour: int | None = NAMED_HOUR) -> DataFrame:
    """Publish the lines that landed in one hour (epoch ms of its start; by default the
    previous hour when None) into a table that holds those of all other hours, twice,
    as a rerun would."""
    prepare(spark)
    root = fresh_dir(spark, "warehouse")
    if landing_hour is None:
        landing_hour = int(time.time() * 1000) // wh.HOUR_MS * wh.HOUR_MS - wh.HOUR_MS
    lines = load_table(spark, data_dir, "event_lines")
    own = wh.hour_start("batch_ms") == landing_hour
    wh.publish_hours(lines.where(~own), f"{root}/events", f"{root}/rejects")
    for _ in range(2):
        wh.publish_hours(lines.where(own), f"{root}/events", f"{root}/rejects")
    return wh.read_published(spark, f"{root}/events").select("day", "hour", "line")


def daily_click_job(spark: SparkSession, data_dir: str, day: str = CLICK_DAY) -> DataFrame:
    """Publish, then count one day's tab clicks from the published hours and
    export them as a \\x01-separated file for that day (read back here)."""
    root = _publish(spark, data_dir)
    published = wh.read_published(spark, f"{root}/events", day)
    lines = ev.landed_fields(ev.decode_lines(published))
    counts = ev.tab_click_counts(lines).where(F.col("day") == day)
    export = f"{root}/clicks"
    files.overwrite_partitions(ev.click_count_text(counts), export, ["day"], fmt="text")
    return event_jobs.read_click_export(spark, export, day)


def bucket_table_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cells stored as a table bucketed by device."""
    prepare(spark)
    cells = load_table(spark, data_dir, "profile_cells")
    return layout.save_bucketed(cells, CELLS_TABLE, "row_key", CELL_BUCKETS, fresh_dir(spark, "bucketed"))


def bucketed_device_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days of each device beside its latest stored province, from two tables that
    are bucketed by device alike: the join and both aggregates need no shuffle."""
    prepare(spark)
    cells = load_table(spark, data_dir, "profile_cells").where("family = 'user' AND qualifier = 'province'")
    active, _rejected = pf.activity_fields(load_table(spark, data_dir, "activity_lines"))
    cells = layout.save_bucketed(cells, "province_cells", "row_key", CELL_BUCKETS, fresh_dir(spark, "cells"))
    active = layout.save_bucketed(active.select("dvid", "day"), "active_days", "dvid", CELL_BUCKETS, fresh_dir(spark, "days"))
    days = active.groupBy("dvid").agg(F.count_distinct("day").alias("days"))
    # Broadcasting a side would be right too, but both are large on a real store.
    provinces = pf.newest_cells(cells).select("row_key", F.col("value").alias("province")).hint("merge")
    return days.join(provinces, days["dvid"] == provinces["row_key"]).select("dvid", "province", "days")


BUCKETED_DEVICE_JOIN_SQL = r"""
WITH p AS (SELECT row_key, arg_max(struct_pack(v := value), (version, seq)).v AS province FROM profile_cells
           WHERE family = 'user' AND qualifier = 'province' GROUP BY 1),
a AS (SELECT DISTINCT day, split_part(line, chr(1), 1) AS dvid, line FROM activity_lines)
SELECT dvid, province, count(DISTINCT day)::BIGINT AS days FROM a JOIN p ON dvid = row_key
WHERE len(string_split(line, chr(1))) >= 6 GROUP BY 1, 2
"""


def cluster_urls_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return layout.cluster_by_host(pages, "url", HOST_PARTITIONS).select("page_id", "host", "part")


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return layout.partition_profile(load_table(spark, data_dir, "event_lines"))


def string_length_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document lengths from SQL functions registered by name."""
    prepare(spark)
    udf.register_string_length(spark, "stringLength")
    udf.register_utf16_length(spark, "stringLengthUtf16")
    load_table(spark, data_dir, "documents").createOrReplaceTempView("documents_text")
    return spark.sql(DOCUMENT_LENGTHS_SQL)


DOCUMENT_LENGTHS_SQL = """
SELECT doc_id, stringLength(text) AS n_chars_cp, stringLengthUtf16(text) AS n_chars_utf16
FROM documents_text
"""


def _status_batches(pattern: str):
    def setup():
        return pattern

    def transform(state, batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = batch.column(batch.schema.get_field_index("line"))
        parts = pc.extract_regex(lines, state)
        code = pc.cast(pc.struct_field(parts, "code"), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("file_name")),
             pc.struct_field(parts, "ip"), code,
             pc.divide(code, pa.scalar(100, pa.int32()))],
            names=["file_name", "ip", "response_code", "status_class"])
    return setup, transform


# The log grammar with named groups, for Arrow's vectorised regex extraction.
NAMED_LOG_PATTERN = r'^(?P<ip>\S+) \S+ \S+ \[[\w:/]+\s[+\-]\d{4}\] "\S+ \S+ \S+" (?P<code>\d{3}) \d+'


def partition_batched_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status class of every well-formed log line, computed on Arrow batches
    a partition at a time; the pattern is prepared once per partition."""
    prepare(spark)
    lines = load_table(spark, data_dir, "access_lines").where(F.col("line").rlike(wl.ACCESS_LOG_PATTERN))
    setup, transform = _status_batches(NAMED_LOG_PATTERN)
    return udf.map_partitions(lines.select("file_name", "line"), setup, transform,
                              "file_name string, ip string, response_code int, status_class int")


def foreach_partition_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard rows sent to a file-backed sink, one connection (file) per
    partition, then read back from the sink."""
    rows = event_jobs.dashboard_metrics(spark, data_dir)
    folder = fresh_dir(spark, "sink")

    def open_sink(part: int):
        return files.open_for_writing(f"{folder}/part-{part:05d}.json")

    def write(conn, batch):
        conn.write("".join(json.dumps(r.asDict(), ensure_ascii=False) + "\n" for r in batch).encode())

    udf.foreach_partition(rows, open_sink, write, lambda conn: conn.close())
    return spark.read.schema("dt int, c_key string, c_value string").json(folder)


# DuckDB check SQL.
TEXT_ROUND_TRIP_SQL = "SELECT line FROM access_lines"
CSV_ROUND_TRIP_SQL = "SELECT doc_id, text FROM documents"
COMPACT_EVENT_FILES_SQL = "SELECT batch_ms - batch_ms % 3600000 AS hour_start, line FROM event_lines"
PUBLISH_EVENT_HOUR_SQL = """
SELECT strftime(ts, '%Y%m%d') AS day, strftime(ts, '%H') AS hour, line FROM (
  SELECT line, try_strptime(string_split(CAST(line AS VARCHAR), '\\x09')[1], '%Y-%m-%d %H:%M:%S') AS ts
  FROM event_lines) WHERE ts IS NOT NULL
"""
DAILY_CLICK_JOB_SQL = """
WITH f AS (SELECT string_split(CAST(line AS VARCHAR), '\\x09') AS f FROM event_lines),
c AS (
  SELECT f[8] AS dvid, f[3] AS type, count(*)::BIGINT AS cnt,
         strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS day
  FROM f WHERE len(f) >= 8 AND ends_with(f[3], 'tab_click') GROUP BY 1, 2, 4)
SELECT * FROM c WHERE day = '20260305'
"""
BUCKET_TABLE_BY_KEY_SQL = "SELECT row_key, family, qualifier, version, seq, value FROM profile_cells"
STRING_LENGTH_UDF_SQL = """
SELECT doc_id, length(text)::INTEGER AS n_chars_cp,
       (length(text) + length(regexp_replace(text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::INTEGER AS n_chars_utf16
FROM documents
"""
PARTITION_BATCHED_TRANSFORM_SQL = r"""
SELECT file_name, regexp_extract(line, '^(\S+) ', 1) AS ip,
       CAST(regexp_extract(line, '" (\d{3}) \d+', 1) AS INTEGER) AS response_code,
       CAST(regexp_extract(line, '" (\d{3}) \d+', 1) AS INTEGER) // 100 AS status_class
FROM access_lines
WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
"""
