"""Access-log jobs over the raw ``access_lines`` table: ``fn(spark, data_dir)``.

Batch versions of the window statistics group by ``window(arrived_at)``; the
streaming versions in ``eventyard.jobs.streams`` keep the same aggregates as
state and give the same final answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.plans import weblogs as wl
from eventyard.session import load_table, prepare, quarantine, spread


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access-log rows (rejected lines left out)."""
    prepare(spark)
    lines = spread(load_table(spark, data_dir, "access_lines"))
    rows, _rejected = wl.parse_access_logs(lines)
    return rows


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log rows; lines that do not parse are kept apart with their text."""
    prepare(spark)
    lines = spread(load_table(spark, data_dir, "access_lines"))
    rows, rejected = wl.parse_access_logs(lines)
    quarantine(rejected, "access-lines")
    return rows.select(*wl.LOG_FIELDS, "ts", "arrived_at", "file_name")


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.content_size_stats(parsed_logs(spark, data_dir))


def response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.response_code_counts(parsed_logs(spark, data_dir))


def ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.ip_counts(parsed_logs(spark, data_dir))


def frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.frequent_ips(parsed_logs(spark, data_dir))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.top_endpoints(parsed_logs(spark, data_dir))


def least_used_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.least_used_endpoints(parsed_logs(spark, data_dir))


def ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.ip_traffic(parsed_logs(spark, data_dir))


def _with_last_window(spark: SparkSession, data_dir: str):
    logs = parsed_logs(spark, data_dir)
    return logs, wl.last_window_flag(logs)


def compare_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    logs, in_window = _with_last_window(spark, data_dir)
    return wl.compare_sizes(logs, in_window)


def compare_response_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    logs, in_window = _with_last_window(spark, data_dir)
    return wl.compare_response_codes(logs, in_window)


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    logs, in_window = _with_last_window(spark, data_dir)
    return wl.compare_rankings(logs, in_window)


def endpoint_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per endpoint and status class (2xx, 3xx, 4xx, 5xx)."""
    logs = parsed_logs(spark, data_dir)
    klass = F.concat(F.floor(F.col("response_code") / 100).cast("string"), F.lit("xx"))
    return logs.groupBy("endpoint", klass.alias("status_class")).agg(F.count(F.lit(1)).alias("cnt"))


def sql_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed logs registered as the view ``logs`` and queried in SQL."""
    parsed_logs(spark, data_dir).createOrReplaceTempView("logs")
    return spark.sql(STATUS_TOP5_SQL)


STATUS_TOP5_SQL = """
SELECT response_code, count(*) AS cnt FROM logs
GROUP BY response_code ORDER BY cnt DESC, response_code LIMIT 5
"""


def _windows(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return wl.over_windows(wl.pane_stats(parsed_logs(spark, data_dir), by), by)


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
    traffic = wl.ip_traffic(parsed_logs(spark, data_dir), by=[F.col("arrived_at").alias("batch_time")])
    return traffic.select("batch_time", "ip", "bytes", "cnt")


# DuckDB check SQL: the same grammar and counts, computed straight from lines.
PARSED_LOGS_SQL = r"""
WITH m AS (
  SELECT arrived_at, file_name,
         regexp_extract(line, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
           ['ip','client_identd','user_id','date_time','method','endpoint','protocol','code','size']) AS g
  FROM access_lines
  WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)')
)
SELECT g.ip AS ip, g.client_identd AS client_identd, g.user_id AS user_id, g.date_time AS date_time,
       g.method AS method, g.endpoint AS endpoint, g.protocol AS protocol,
       CAST(g.code AS INTEGER) AS response_code, CAST(g.size AS BIGINT) AS content_size,
       try_strptime(g.date_time, '%d/%b/%Y:%H:%M:%S %z') AS ts, arrived_at, file_name
FROM m
"""


def _over_parsed(body: str) -> str:
    return f"WITH logs AS ({PARSED_LOGS_SQL} ), parsed AS (SELECT * FROM logs WHERE ts IS NOT NULL)\n{body}"


CONTENT_SIZE_STATS_SQL = _over_parsed(
    "SELECT count(*)::BIGINT AS cnt, sum(content_size)::BIGINT AS total, min(content_size) AS min_size,"
    " max(content_size) AS max_size, (sum(content_size) // nullif(count(*), 0))::BIGINT AS avg_size FROM parsed"
)
RESPONSE_CODE_COUNTS_SQL = _over_parsed(
    "SELECT response_code, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1"
)
IP_COUNTS_SQL = _over_parsed("SELECT ip, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1")
IP_TRAFFIC_SQL = _over_parsed(
    "SELECT ip, sum(content_size)::BIGINT AS bytes, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1"
)
FREQUENT_IPS_SQL = _over_parsed(
    "SELECT ip, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1 HAVING count(*) > 10"
    " ORDER BY cnt DESC, ip LIMIT 100"
)
TOP_ENDPOINTS_SQL = _over_parsed(
    "SELECT endpoint, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1 ORDER BY cnt DESC, endpoint LIMIT 10"
)
LEAST_USED_ENDPOINTS_SQL = _over_parsed(
    "SELECT endpoint, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1 ORDER BY cnt ASC, endpoint LIMIT 10"
)
SQL_VIEW_QUERY_SQL = _over_parsed(
    "SELECT response_code, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1 ORDER BY cnt DESC, response_code LIMIT 5"
)
BATCH_IP_TRAFFIC_SQL = _over_parsed(
    "SELECT timezone('UTC', arrived_at) AS batch_time, ip, sum(content_size)::BIGINT AS bytes, count(*)::BIGINT AS cnt"
    " FROM parsed GROUP BY 1, 2"
)
_WINDOWS = (
    "w AS (SELECT p.*, timezone('UTC', to_timestamp(((epoch_us(arrived_at) // 5000000) - i) * 5)) AS window_start"
    " FROM parsed p, range(6) r(i))"
)
WINDOWED_REQUEST_COUNT_SQL = _over_parsed(
    f", {_WINDOWS} SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,"
    " count(*)::BIGINT AS cnt FROM w GROUP BY 1"
)
WINDOWED_IP_COUNTS_SQL = _over_parsed(
    f", {_WINDOWS} SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, ip,"
    " count(*)::BIGINT AS cnt FROM w GROUP BY 1, 3"
)
WINDOWED_LOG_STATS_SQL = _over_parsed(
    f", {_WINDOWS} SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,"
    " count(*)::BIGINT AS cnt, sum(content_size)::BIGINT AS total, min(content_size) AS min_size,"
    " max(content_size) AS max_size, (sum(content_size) // count(*))::BIGINT AS avg_size FROM w GROUP BY 1"
)

PARSE_ACCESS_LOGS_SQL = _over_parsed(
    "SELECT ip, client_identd, user_id, date_time, method, endpoint, protocol, response_code, content_size,"
    " timezone('UTC', ts) AS ts, timezone('UTC', arrived_at) AS arrived_at, file_name FROM parsed"
)

FAILED_REQUEST_RECOVERIES_SQL = _over_parsed(""",
n AS (SELECT *, row_number() OVER () AS id FROM parsed),
f AS (SELECT * FROM n WHERE response_code BETWEEN 500 AND 599),
r AS (SELECT f.id, min(s.ts) AS recovered_at FROM f JOIN n s ON s.ip = f.ip AND s.endpoint = f.endpoint
      WHERE s.response_code BETWEEN 200 AND 299 AND s.ts > f.ts AND s.ts <= f.ts + INTERVAL 1 HOUR
        AND s.arrived_at BETWEEN f.arrived_at - INTERVAL 2 HOUR AND f.arrived_at + INTERVAL 2 HOUR GROUP BY 1)
SELECT ip, endpoint, response_code, timezone('UTC', ts) AS failed_at, timezone('UTC', recovered_at) AS recovered_at
FROM f LEFT JOIN r USING (id)""")

_LAST_WINDOW = ", lw AS (SELECT * FROM parsed WHERE arrived_at > (SELECT max(arrived_at) FROM parsed) - INTERVAL 30 SECOND)"
COMPARE_SIZES_SQL = _over_parsed(_LAST_WINDOW + """,
a AS (SELECT count(*)::BIGINT AS cnt, (sum(content_size) // nullif(count(*), 0))::BIGINT AS avg_size,
             min(content_size)::BIGINT AS min_size, max(content_size)::BIGINT AS max_size FROM parsed),
w AS (SELECT count(*)::BIGINT AS cnt, (sum(content_size) // nullif(count(*), 0))::BIGINT AS avg_size,
             min(content_size)::BIGINT AS min_size, max(content_size)::BIGINT AS max_size FROM lw)
SELECT 'count' AS metric, a.cnt AS all_time, w.cnt AS last_window FROM a, w
UNION ALL SELECT 'avg', a.avg_size, w.avg_size FROM a, w
UNION ALL SELECT 'min', a.min_size, w.min_size FROM a, w
UNION ALL SELECT 'max', a.max_size, w.max_size FROM a, w
""")
COMPARE_RESPONSE_CODES_SQL = _over_parsed(_LAST_WINDOW + """,
a AS (SELECT response_code, count(*)::BIGINT AS all_time FROM parsed GROUP BY 1),
w AS (SELECT response_code, count(*)::BIGINT AS last_window FROM lw GROUP BY 1)
SELECT a.response_code, a.all_time, w.last_window FROM a LEFT JOIN w ON a.response_code = w.response_code
""")
COMPARE_RANKINGS_SQL = _over_parsed(_LAST_WINDOW + """,
a AS (SELECT endpoint, row_number() OVER (ORDER BY count(*) DESC, endpoint) AS rank FROM parsed GROUP BY 1),
w AS (SELECT endpoint, row_number() OVER (ORDER BY count(*) DESC, endpoint) AS rank FROM lw GROUP BY 1)
SELECT a.rank::INTEGER AS rank, a.endpoint AS all_time, coalesce(w.endpoint, '-') AS last_window
FROM a LEFT JOIN w ON a.rank = w.rank WHERE a.rank <= 10
""")
WINDOWED_TOP_ENDPOINTS_SQL = _over_parsed(
    f", {_WINDOWS}, c AS (SELECT window_start, endpoint, count(*)::BIGINT AS cnt FROM w GROUP BY 1, 2),"
    " r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, endpoint) AS rank FROM c)"
    " SELECT window_start, rank::INTEGER AS rank, endpoint, cnt FROM r WHERE rank <= 10"
)
WINDOWED_FREQUENT_IPS_SQL = _over_parsed(
    f", {_WINDOWS}, c AS (SELECT window_start, ip, count(*)::BIGINT AS cnt FROM w GROUP BY 1, 2 HAVING count(*) > 10),"
    " r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, ip) AS rn FROM c)"
    " SELECT window_start, ip, cnt FROM r WHERE rn <= 100"
)
RUNNING_REQUEST_COUNTS_SQL = _over_parsed(
    "SELECT 'response_code' AS dimension, CAST(response_code AS VARCHAR) AS value, count(*)::BIGINT AS cnt"
    " FROM parsed GROUP BY 2"
    " UNION ALL SELECT 'ip', ip, count(*)::BIGINT FROM parsed GROUP BY 2"
    " UNION ALL SELECT 'endpoint', endpoint, count(*)::BIGINT FROM parsed GROUP BY 2"
)
SEQUENCE_FILE_ROUND_TRIP_SQL = _over_parsed(
    "SELECT 'old' AS api, ip, count(*)::BIGINT AS cnt FROM parsed GROUP BY 2"
    " UNION ALL SELECT 'new', ip, count(*)::BIGINT FROM parsed GROUP BY 2"
)
STREAM_BATCH_IP_COUNTS_SQL = _over_parsed(
    "SELECT timezone('UTC', arrived_at) AS batch_time, ip, count(*)::BIGINT AS cnt FROM parsed GROUP BY 1, 2"
)
# Visits end in 30 minutes of silence; those of the last 30 minutes are still open.
CLIENT_VISITS_SQL = _over_parsed("""
, o AS (SELECT ip, arrived_at, content_size,
               coalesce(arrived_at - lag(arrived_at) OVER (PARTITION BY ip ORDER BY arrived_at) > INTERVAL 30 MINUTE, true) AS opens FROM parsed),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY arrived_at RANGE UNBOUNDED PRECEDING) AS visit FROM o)
SELECT ip, timezone('UTC', min(arrived_at)) AS visit_start, timezone('UTC', max(arrived_at)) AS visit_end,
       count(*)::BIGINT AS requests, sum(content_size)::BIGINT AS bytes,
       max(arrived_at) + INTERVAL 30 MINUTE < (SELECT max(arrived_at) FROM parsed) AS closed
FROM n GROUP BY ip, visit
""")
# One report per arrival time, each made anew from all rows up to it.
ACCESS_LOG_REPORT_TABLES_SQL = _over_parsed("""
, t AS (SELECT DISTINCT arrived_at AS bt FROM parsed),
r AS (SELECT bt, p.*, arrived_at > bt - INTERVAL 30 SECOND AS recent FROM t JOIN parsed p ON arrived_at <= bt),
s AS (SELECT bt, count(*) AS a1, sum(content_size) // count(*) AS a2, min(content_size) AS a3, max(content_size) AS a4,
             count(*) FILTER (recent) AS w1, sum(content_size) FILTER (recent) // count(*) FILTER (recent) AS w2,
             min(content_size) FILTER (recent) AS w3, max(content_size) FILTER (recent) AS w4 FROM r GROUP BY 1),
v AS (SELECT bt, 'endpoints' AS section, endpoint AS v, count(*) AS a, count(*) FILTER (recent) AS w, 0 AS least, 10 AS most FROM r GROUP BY 1, 3
      UNION ALL SELECT bt, 'ips', ip, count(*), count(*) FILTER (recent), 10, 100 FROM r GROUP BY 1, 3),
a AS (SELECT bt, section, v, most, row_number() OVER (PARTITION BY bt, section ORDER BY a DESC, v) AS rank FROM v WHERE a > least),
w AS (SELECT bt, section, v, row_number() OVER (PARTITION BY bt, section ORDER BY w DESC, v) AS rank FROM v WHERE w > least)
SELECT timezone('UTC', bt) AS batch_time, 'sizes' AS section, item, CAST(all_time AS VARCHAR) AS all_time, CAST(last_window AS VARCHAR) AS last_window
FROM (SELECT bt, unnest(['count', 'avg', 'min', 'max']) AS item, unnest([a1, a2, a3, a4]::BIGINT[]) AS all_time, unnest([w1, w2, w3, w4]::BIGINT[]) AS last_window FROM s)
UNION ALL
SELECT timezone('UTC', bt), 'codes', CAST(response_code AS VARCHAR), CAST(count(*) AS VARCHAR), CAST(nullif(count(*) FILTER (recent), 0) AS VARCHAR) FROM r GROUP BY bt, response_code
UNION ALL
SELECT timezone('UTC', a.bt), a.section, CAST(a.rank AS VARCHAR), a.v, coalesce(w.v, '-')
FROM a LEFT JOIN w ON a.bt = w.bt AND a.section = w.section AND a.rank = w.rank WHERE a.rank <= most
""")
ERROR_LINE_STREAM_SQL = "SELECT timezone('UTC', arrived_at) AS arrived_at, file_name, line FROM access_lines WHERE contains(line, 'error')"

ENDPOINT_STATUS_MIX_SQL = _over_parsed(
    "SELECT endpoint, CAST(response_code // 100 AS VARCHAR) || 'xx' AS status_class, count(*)::BIGINT AS cnt"
    " FROM parsed GROUP BY 1, 2"
)
