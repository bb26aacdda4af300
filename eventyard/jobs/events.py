"""App-event jobs over the raw tables: ``fn(spark, data_dir) -> DataFrame``.

Queued records repeat when the queue redelivers them; a record is identified by
``(kafka_partition, msg_offset)`` and its copies are identical rows. So
deduplication is a hash ``distinct`` of the narrow derived rows (offsets plus
the few fields a count needs), never of the raw envelopes: the shuffle carries
a few dozen bytes per event and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.plans import events as ev
from eventyard.session import fresh_dir, load_table, prepare, quarantine, spread
from eventyard.sources import files

RECORD_KEY = ["kafka_partition", "msg_offset"]
EVENT_KEY = RECORD_KEY + ["pos"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spread(load_table(spark, data_dir, "app_messages"))


def _event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    lines = load_table(spark, data_dir, "event_lines")
    return ev.landed_fields(ev.decode_lines(lines))


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queued record with its reject reason (null when valid)."""
    checked = ev.validate_envelopes(_messages(spark, data_dir))
    return checked.select(*RECORD_KEY, "reject_reason")


def reject_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour (UTC), distinct records and how many were rejected,
    for watching client releases that break the envelope."""
    checked = ev.validate_envelopes(_messages(spark, data_dir)).select(
        *RECORD_KEY, F.date_trunc("hour", "arrived_at").alias("arrival_hour"), "reject_reason").distinct()
    return checked.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reject_reason").alias("rejected"),
    )


LATE_AFTER_SECONDS = 3600


def late_envelope_counts(spark: SparkSession, data_dir: str,
                         late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per local day of CreateDate: valid records that report at least one
    event, and how many reached the queue more than an hour after creation."""
    events = ev.flatten_events(_messages(spark, data_dir), keep=RECORD_KEY + ["arrived_at"])
    first = events.where(F.col("pos") == 0).select(*RECORD_KEY, "arrived_at", "create_date", "day").distinct()
    created_utc = F.to_timestamp("create_date") - F.expr("INTERVAL 8 HOURS")
    late = F.col("arrived_at") > created_utc + F.expr(f"INTERVAL {int(late_after_seconds)} SECONDS")
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late"))


def envelope_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct queued records per validation outcome ('valid' when accepted)."""
    checked = validate_envelopes(spark, data_dir).distinct()
    return checked.groupBy(
        F.coalesce("reject_reason", F.lit("valid")).alias("reject_reason")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per event of every valid envelope; redelivered copies kept."""
    return ev.flatten_events(_messages(spark, data_dir), keep=RECORD_KEY)


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat event table as ingestion keeps it: each event once."""
    return flatten_events(spark, data_dir).dropDuplicates(EVENT_KEY)


def daily_tab_clicks_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-click events per device, type and local day, from raw envelopes."""
    events = flatten_events(spark, data_dir).where(F.col("type").endswith("tab_click"))
    once = events.select(*EVENT_KEY, "dvid", "type", "day").distinct()
    return once.groupBy("dvid", "type", "day").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per local day, hour and type, for volume monitoring."""
    once = flatten_events(spark, data_dir).select(*EVENT_KEY, "day", "hour", "type").distinct()
    return once.groupBy("day", "hour", "type").agg(F.count(F.lit(1)).alias("cnt"))


def device_model_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct devices per manufacturer and model."""
    once = flatten_events(spark, data_dir).select(*EVENT_KEY, "fac", "mdl", "dvid").distinct()
    return once.groupBy("fac", "mdl").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("dvid").alias("devices")
    )


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab clicks per device, type and day from landed GBK event lines."""
    return ev.tab_click_counts(_event_lines(spark, data_dir))


def tab_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab clicks exported as ``\\x01``-separated text, one folder per day
    (a rerun of a day replaces that day's folder), and read back."""
    export = fresh_dir(spark, "tab-clicks")
    files.overwrite_partitions(ev.click_count_text(click_counts(spark, data_dir)), export, ["day"], fmt="text")
    return read_click_export(spark, export)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every device, with their length, events and tab clicks."""
    return ev.device_sessions(_event_lines(spark, data_dir))


def read_click_export(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Click counts back from their ``\\x01``-separated day folders."""
    back = spark.read.schema("value string, day string").text(path)
    if day is not None:
        back = back.where(F.col("day") == day)
    f = F.split(F.col("value"), "\x01")
    return back.select(F.get(f, 0).alias("dvid"), F.get(f, 1).alias("type"),
                       F.get(f, 2).cast("bigint").alias("cnt"), "day")


def tab_click_counts_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`tab_click_counts`, for the five app tab types only."""
    return ev.tab_click_counts(_event_lines(spark, data_dir), types=ev.TAB_CLICK_TYPES)


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard export lines as (dt, c_key, c_value JSON) rows."""
    prepare(spark)
    rows, rejects = ev.dashboard_metrics(load_table(spark, data_dir, "board_lines"))
    quarantine(rejects, "dashboard")
    return rows


# DuckDB check: tab clicks counted straight from the landed bytes. The fields
# used (time, type, device) are ASCII, which GBK leaves as single bytes.
TAB_CLICK_COUNTS_SQL = """
WITH f AS (
  SELECT string_split(CAST(line AS VARCHAR), '\\x09') AS f FROM event_lines
)
SELECT f[8] AS dvid, f[3] AS type, count(*)::BIGINT AS cnt,
       strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS day
FROM f
WHERE len(f) >= 8 AND ends_with(f[3], 'tab_click')
GROUP BY 1, 2, 4
"""

DEVICE_SESSIONS_SQL = """
WITH f AS (SELECT string_split(CAST(line AS VARCHAR), '\\x09') AS f FROM event_lines),
e AS (SELECT f[8] AS dvid, f[3] AS type, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts FROM f WHERE len(f) >= 8),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY dvid ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM e WHERE ts IS NOT NULL),
s AS (SELECT *, sum(opens) OVER (PARTITION BY dvid ORDER BY ts) AS session FROM g)
SELECT dvid, strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS session_start, strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS session_end,
       count(*)::BIGINT AS events, count(*) FILTER (ends_with(type, 'tab_click'))::BIGINT AS tab_clicks
FROM s GROUP BY dvid, session
"""

TAB_CLICK_COUNTS_LISTED_SQL = """
WITH f AS (
  SELECT string_split(CAST(line AS VARCHAR), '\\x09') AS f FROM event_lines
)
SELECT f[8] AS dvid, f[3] AS type, count(*)::BIGINT AS cnt,
       strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS day
FROM f
WHERE len(f) >= 8 AND f[3] IN ('headline_tab_click', 'community_tab_click',
      'car_tab_click', 'service_tab_click', 'my_tab_click')
GROUP BY 1, 2, 4
"""

DASHBOARD_METRICS_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM board_lines)
SELECT TRY_CAST(f[1] AS INTEGER) AS dt, f[2] AS c_key,
       json_object('show', f[3], 'click', f[4])::VARCHAR AS c_value
FROM f
WHERE len(f) >= 4 AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
"""

# DuckDB check SQL for envelope validation and the counts over flat events.
_ENVELOPES = r"""
WITH t AS (
  SELECT kafka_partition, msg_offset, regexp_replace(coalesce(value, ''), '[ \t\n\v\f\r]+', '', 'g') AS t
  FROM app_messages),
j AS (SELECT *, CASE WHEN t <> '' AND json_valid(t) THEN t END AS doc FROM t),
m AS (SELECT *, CASE json_type(doc, '$.Message') WHEN 'OBJECT' THEN json_extract(doc, '$.Message')::VARCHAR
                     WHEN 'VARCHAR' THEN json_extract_string(doc, '$.Message') END AS mt FROM j),
m2 AS (SELECT *, CASE WHEN starts_with(mt, '{') AND json_valid(mt) THEN mt END AS msg FROM m),
d AS (SELECT *, CASE json_type(msg, '$.data') WHEN 'OBJECT' THEN json_extract(msg, '$.data')::VARCHAR
                     WHEN 'VARCHAR' THEN json_extract_string(msg, '$.data') END AS dt FROM m2),
d2 AS (SELECT *, CASE WHEN starts_with(dt, '{') AND json_valid(dt) THEN dt END AS data,
              json_extract_string(doc, '$.CreateDate') AS cd FROM d),
r AS (
  SELECT *, CASE
    WHEN contains(t, 'NSJSONSerialization') THEN 'client_serialization_error'
    WHEN doc IS NULL THEN 'bad_json'
    WHEN msg IS NULL THEN 'bad_message'
    WHEN data IS NULL THEN 'bad_data'
    WHEN coalesce(json_type(data, '$.list'), '') <> 'ARRAY' THEN 'missing_list'
    WHEN NOT coalesce(regexp_matches(cd, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')
                      AND try_strptime(cd, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL, false) THEN 'bad_date'
  END AS reject_reason FROM d2)
"""
VALIDATE_ENVELOPES_SQL = _ENVELOPES + "SELECT kafka_partition, msg_offset, reject_reason FROM r"
ENVELOPE_REJECT_COUNTS_SQL = _ENVELOPES + """
SELECT coalesce(reject_reason, 'valid') AS reject_reason, count(*)::BIGINT AS cnt
FROM (SELECT DISTINCT kafka_partition, msg_offset, reject_reason FROM r) GROUP BY 1
"""
_EVENTS = _ENVELOPES + """,
v AS (SELECT kafka_partition, msg_offset, data, try_strptime(cd, '%Y-%m-%dT%H:%M:%S.%gZ') + INTERVAL 8 HOUR AS local,
             json_extract(data, '$.list[*]') AS items
      FROM r WHERE reject_reason IS NULL),
e AS (SELECT kafka_partition, msg_offset, i - 1 AS pos, data, local, json_extract_string(items[i], '$.type') AS type
      FROM v, range(1, len(items) + 1) AS g(i))
"""
DAILY_TAB_CLICKS_FROM_MESSAGES_SQL = _EVENTS + """
SELECT dvid, type, day, count(*)::BIGINT AS cnt FROM (
  SELECT DISTINCT kafka_partition, msg_offset, pos, json_extract_string(data, '$.dvid') AS dvid, type,
         strftime(local, '%Y%m%d') AS day
  FROM e WHERE ends_with(type, 'tab_click')) GROUP BY 1, 2, 3
"""
HOURLY_EVENT_COUNTS_SQL = _EVENTS + """
SELECT day, hour, type, count(*)::BIGINT AS cnt FROM (
  SELECT DISTINCT kafka_partition, msg_offset, pos, strftime(local, '%Y%m%d') AS day, strftime(local, '%H') AS hour, type
  FROM e) GROUP BY 1, 2, 3
"""
DEVICE_MODEL_EVENTS_SQL = _EVENTS + """
SELECT fac, mdl, count(*)::BIGINT AS events, count(DISTINCT dvid)::BIGINT AS devices FROM (
  SELECT DISTINCT kafka_partition, msg_offset, pos, json_extract_string(data, '$.fac') AS fac,
         json_extract_string(data, '$.mdl') AS mdl, json_extract_string(data, '$.dvid') AS dvid
  FROM e) GROUP BY 1, 2
"""

REJECT_RATE_BY_HOUR_SQL = _ENVELOPES.replace(
    "SELECT kafka_partition, msg_offset, regexp_replace(", "SELECT kafka_partition, msg_offset, arrived_at, regexp_replace("
) + """
SELECT timezone('UTC', date_trunc('hour', arrived_at)) AS arrival_hour, count(*)::BIGINT AS records,
       count(reject_reason)::BIGINT AS rejected
FROM (SELECT DISTINCT kafka_partition, msg_offset, arrived_at, reject_reason FROM r) GROUP BY 1
"""

# Events as JSON with their keys in sorted order (how a VARIANT object is kept).
_FLAT = _ENVELOPES + """,
v AS (SELECT kafka_partition, msg_offset, doc, msg, data,
             try_strptime(cd, '%Y-%m-%dT%H:%M:%S.%gZ') + INTERVAL 8 HOUR AS local,
             json_extract(data, '$.list[*]') AS items
      FROM r WHERE reject_reason IS NULL),
e AS (SELECT v.*, i - 1 AS pos, items[i] AS item FROM v, range(1, len(items) + 1) AS g(i)),
f AS (
  SELECT kafka_partition, msg_offset, pos::INTEGER AS pos,
         strftime(local, '%Y-%m-%d %H:%M:%S') AS create_date, json_extract_string(doc, '$.Level') AS level,
         json_extract_string(item, '$.type') AS type, json_extract_string(data, '$.lau') AS lau, json_extract_string(data, '$.av') AS av, json_extract_string(data, '$.srh') AS srh, json_extract_string(data, '$.nt') AS nt, json_extract_string(data, '$.dvid') AS dvid, json_extract_string(data, '$.yna') AS yna, json_extract_string(data, '$.osv') AS osv, json_extract_string(data, '$.imei') AS imei, json_extract_string(data, '$.srw') AS srw, json_extract_string(data, '$.os') AS os, json_extract_string(data, '$.cha') AS cha, json_extract_string(data, '$.idfa') AS idfa, json_extract_string(data, '$.uid') AS uid, json_extract_string(data, '$.mdl') AS mdl, json_extract_string(data, '$.no') AS no, json_extract_string(data, '$.fac') AS fac, json_extract_string(data, '$.lou') AS lou, json_extract_string(data, '$.sc') AS sc, json_extract_string(data, '$.na') AS na, json_extract_string(data, '$.cyid') AS cyid, json_extract_string(data, '$.ifda') AS ifda, json_extract_string(msg, '$.s_ip') AS s_ip, json_extract_string(msg, '$.s_ver') AS s_ver, json_extract_string(msg, '$.s_ua') AS s_ua, json_extract_string(msg, '$.s_action') AS s_action, json_extract_string(msg, '$.s_method') AS s_method, json_extract_string(msg, '$.s_control') AS s_control, json_extract_string(msg, '$.s_host') AS s_host,
         CASE WHEN json_type(item) = 'OBJECT' THEN
           '{' || coalesce((SELECT string_agg(to_json(k) || ':' || json_extract(item, '$."' || k || '"')::VARCHAR, ','
                                                ORDER BY k) FROM unnest(json_keys(item)) AS u(k)), '') || '}'
           ELSE item::VARCHAR END AS event_json,
         strftime(local, '%Y%m%d') AS day, strftime(local, '%H') AS hour
  FROM e)
"""
FLATTEN_EVENTS_SQL = _FLAT + "SELECT * FROM f"
INGEST_APP_MESSAGES_SQL = _FLAT + "SELECT DISTINCT * FROM f"

LATE_ENVELOPE_COUNTS_SQL = _EVENTS.replace(
    "SELECT kafka_partition, msg_offset, regexp_replace(", "SELECT kafka_partition, msg_offset, arrived_at, regexp_replace("
).replace("v AS (SELECT kafka_partition, msg_offset, data,", "v AS (SELECT kafka_partition, msg_offset, arrived_at, data,"
).replace("e AS (SELECT kafka_partition, msg_offset, i - 1 AS pos,", "e AS (SELECT kafka_partition, msg_offset, arrived_at, i - 1 AS pos,") + """
SELECT day, count(*)::BIGINT AS records, count(*) FILTER (WHERE late)::BIGINT AS late FROM (
  SELECT DISTINCT kafka_partition, msg_offset, arrived_at, strftime(local, '%Y%m%d') AS day,
         timezone('UTC', arrived_at) > date_trunc('second', local) - INTERVAL 8 HOUR + INTERVAL 3600 SECOND AS late
  FROM e WHERE pos = 0) GROUP BY 1
"""
