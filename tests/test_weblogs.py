from datetime import datetime

from pyspark.sql import functions as F

from eventyard.plans import weblogs as wl
from eventyard.session import prepare

# Made-up access-log lines for the tests, some deliberately malformed.
LINES = [
    '192.0.2.1 - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.1" 200 100',
    '192.0.2.1 - - [01/Jan/2024:00:00:12 +0000] "GET /a HTTP/1.1" 404 51 "-" "curl"',
    '192.0.2.2 - - [01/Jan/2024:08:00:40 +0800] "POST /b HTTP/1.1" 200 0',
    '192.0.2.3 - - [01/Jan/2024:00:00:41 +0000] "GET /c HTTP/1.1" 304 -',
    '',
    'garbage',
    '192.0.2.4 - - [99/Foo/2024:00:00:41 +0000] "GET /d HTTP/1.1" 200 5',
]


def logs(spark, lines=LINES):
    prepare(spark)
    t0 = datetime(2024, 1, 1, 0, 0, 7)
    df = spark.createDataFrame([(t0, "f.log", x) for x in lines], "arrived_at timestamp, file_name string, line string")
    return wl.parse_access_logs(df)


def test_parse_and_reject(spark):
    rows, rejected = logs(spark)
    assert rows.count() == 3 and rejected.count() == 4
    first = rows.orderBy("content_size").first()
    assert first["ip"] == "192.0.2.2" and first["ts"] == datetime(2024, 1, 1, 0, 0, 40)
    assert first["response_code"] == 200 and first["endpoint"] == "/b"


def test_size_stats_and_counts(spark):
    rows, _ = logs(spark)
    s = wl.content_size_stats(rows).first()
    assert (s["cnt"], s["total"], s["min_size"], s["max_size"], s["avg_size"]) == (3, 151, 0, 100, 50)
    codes = {r["response_code"]: r["cnt"] for r in wl.response_code_counts(rows).collect()}
    assert codes == {200: 2, 404: 1}
    top = [tuple(r) for r in wl.top_endpoints(rows).collect()]
    assert top == [("/a", 2), ("/b", 1)]


def test_empty_stats(spark):
    rows, _ = logs(spark, ["garbage"])
    s = wl.content_size_stats(rows).first()
    assert s["cnt"] == 0 and s["total"] is None and s["avg_size"] is None


def test_frequent_threshold_is_strict(spark):
    lines = [f'10.0.0.1 - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.1" 200 1'] * 10
    lines += [f'10.0.0.2 - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.1" 200 1'] * 11
    rows, _ = logs(spark, lines)
    assert [tuple(r) for r in wl.frequent_ips(rows).collect()] == [("10.0.0.2", 11)]


def test_sliding_windows_on_event_time(spark):
    rows, _ = logs(spark)
    counts = rows.groupBy(wl.sliding_window("ts")).count()
    assert counts.groupBy().sum("count").first()[0] == 3 * 6
    first = counts.where(F.col("window.start") == datetime(2024, 1, 1, 0, 0, 0)).first()
    assert first["count"] == 2


def test_compare_with_last_window(spark):
    prepare(spark)
    base = datetime(2024, 1, 1, 0, 0, 0)
    rows = [(base.replace(second=s), "f", f'10.0.0.{s} - - [01/Jan/2024:00:00:07 +0000] "GET /e{s % 3} HTTP/1.1" {200 + s % 2} {s}')
            for s in (0, 10, 31, 40, 50)]
    df = spark.createDataFrame(rows, "arrived_at timestamp, file_name string, line string")
    parsed, _ = wl.parse_access_logs(df)
    flag = wl.last_window_flag(parsed)
    sizes = {r["metric"]: (r["all_time"], r["last_window"]) for r in wl.compare_sizes(parsed, flag).collect()}
    assert sizes == {"count": (5, 3), "avg": (26, 40), "min": (0, 31), "max": (50, 50)}
    codes = {r["response_code"]: (r["all_time"], r["last_window"]) for r in wl.compare_response_codes(parsed, flag).collect()}
    assert codes == {200: (4, 2), 201: (1, 1)}
    ranks = [tuple(r) for r in wl.compare_rankings(parsed, flag).orderBy("rank").collect()]
    assert ranks == [(1, "/e1", "/e1"), (2, "/e0", "/e2"), (3, "/e2", "-")]
