import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventyard.plans import weblogs as wl
from eventyard.session import prepare
from eventyard.streaming import core
from eventyard.streaming import logs as sl

from rows import bag

SCHEMA = "arrived_at timestamp, file_name string, line string"


def land(spark, folder, start, n, ip_mod=3):
    # Made-up access-log lines for the tests, plus one broken line.
    t0 = datetime(2024, 1, 1) + timedelta(seconds=start)
    rows = [(t0 + timedelta(seconds=i), f"f{start}", f'10.0.0.{i % ip_mod} - - [01/Jan/2024:00:00:07 +0000] '
             f'"GET /e{i % 4} HTTP/1.1" {200 + (i % 2) * 204} {i}') for i in range(n)]
    rows.append((t0, f"f{start}", "a broken line with error"))
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return rows


def run_counts(spark, src, root):
    lines = core.file_stream(spark, src, SCHEMA, max_files_per_trigger=1)
    counts = sl.running_request_counts(sl.parsed_stream(lines))
    w = counts.writeStream.outputMode("update").foreachBatch(core.batch_folder_sink(f"{root}/out"))
    core.run(w, f"{root}/checkpoint")
    return core.final_state(core.read_batches(spark, f"{root}/out"), ["dimension", "value"])


def test_stream_equals_batch_after_restart(spark, tmp_path):
    prepare(spark)
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    land(spark, src, 0, 40)
    land(spark, src, 100, 25)
    run_counts(spark, src, root)
    land(spark, src, 200, 30)
    state = run_counts(spark, src, root)
    batch_rows, _ = wl.parse_access_logs(spark.read.schema(SCHEMA).parquet(src))
    expect = {("ip", r["ip"]): r["cnt"] for r in wl.ip_counts(batch_rows).collect()}
    got = {(r["dimension"], r["value"]): r["cnt"] for r in state.collect() if r["dimension"] == "ip"}
    assert got == expect
    assert sum(v for (d, _), v in got.items()) == 95


def test_windowed_stream_matches_batch(spark, tmp_path):
    prepare(spark)
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    land(spark, src, 0, 50)
    land(spark, src, 30, 50)
    lines = core.file_stream(spark, src, SCHEMA, max_files_per_trigger=1)
    state = wl.over_windows(sl.keep_partials(sl.parsed_stream(lines), root, wl.pane_stats))
    batch_rows, _ = wl.parse_access_logs(spark.read.schema(SCHEMA).parquet(src))
    expect = batch_rows.groupBy(wl.sliding_window("arrived_at").alias("window")).count()
    assert sorted((r["window_start"], r["cnt"]) for r in state.collect()) == sorted(
        (r["window"]["start"], r["count"]) for r in expect.collect())


def test_error_lines_stream(spark, tmp_path):
    prepare(spark)
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    land(spark, src, 0, 5)
    lines = sl.error_lines(core.file_stream(spark, src, SCHEMA))
    core.run(lines.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    assert [r["line"] for r in spark.read.parquet(f"{root}/out").collect()] == ["a broken line with error"]
    assert spark.read.parquet(f"{root}/out").where(F.col("line").contains("ERROR")).count() == 0


def test_ingest_resumes_without_loss_or_duplicates(spark, tmp_path):
    import json
    import os
    import threading

    from eventyard.plans import events as ev
    from eventyard.streaming import ingest

    prepare(spark)
    schema = "msg_offset bigint, kafka_partition int, msg_key string, arrived_at timestamp, value string"
    base = datetime(2026, 3, 1)

    def env(i):
        # Made-up client envelope for the test.
        return json.dumps({"CreateDate": f"2026-03-01T0{i % 9}:00:00.000Z", "Level": "INFO",
                           "Message": {"s_ip": "192.0.2.9", "data": {"dvid": f"d{i % 3}",
                                                                     "list": [{"type": "car_tab_click"}, {"type": "x"}]}}})

    def land(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))

    first = [(i, 0, None, base + timedelta(seconds=i), env(i)) for i in range(6)]
    first.append((100, 1, None, base, "not json"))
    land(first)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rec = lambda: core.file_stream(spark, src, schema, max_files_per_trigger=1)
    seen = {}
    ingest.ingest_events(rec(), f"{out}/events", f"{out}/rejects", f"{out}/ck", on_batch=seen.__setitem__)
    assert seen == {0: {"accepted": 6, "rejected": 1, "events": 12}}
    # Consecutive offsets are kept as one interval.
    assert spark.read.parquet(f"{out}/ck/offsets/batch=0").orderBy("first").select("kafka_partition", "first", "last").collect() == [(0, 0, 5), (1, 100, 100)]
    # A redelivery of record 5 and new records arrive; the job restarts from its checkpoint.
    # One partition lags a week behind; nothing of it is lost.
    lagging = [(i, 7, None, base - timedelta(days=7, seconds=i), env(i)) for i in range(3)]
    second = lagging + [first[5]] + [(i, 0, None, base + timedelta(seconds=i), env(i)) for i in range(6, 9)]
    land(second)
    ingest.ingest_events(rec(), f"{out}/events", f"{out}/rejects", f"{out}/ck")
    events = spark.read.parquet(f"{out}/events")
    keys = [(r["kafka_partition"], r["msg_offset"], r["pos"]) for r in events.collect()]
    assert len(keys) == len(set(keys)) == 12 * 2
    assert spark.read.parquet(f"{out}/rejects").count() == 1
    # The stop marker ends a continuously running ingest cleanly.
    marker = str(tmp_path / "stop")
    timer = threading.Timer(3.0, lambda: open(marker, "w").close())
    timer.start()
    query = ingest.ingest_events(rec(), f"{out}/events", f"{out}/rejects", f"{out}/ck",
                                 stop_marker=marker, available_now=False)
    timer.cancel()
    assert os.path.exists(marker) and not query.isActive
    assert spark.read.parquet(f"{out}/events").count() == 24
    batch = ev.flatten_events(spark.read.schema(schema).parquet(src), keep=["kafka_partition", "msg_offset"])
    assert batch.select("kafka_partition", "msg_offset", "pos").distinct().count() == 24


def test_report_totals_accumulate_across_batches(spark, tmp_path):
    from eventyard.streaming import report

    prepare(spark)
    src = str(tmp_path / "src")
    land(spark, src, 0, 40)
    land(spark, src, 100, 30, ip_mod=5)
    logs = sl.parsed_stream(core.file_stream(spark, src, SCHEMA, max_files_per_trigger=1))
    out = report.access_log_report(spark, logs, str(tmp_path / "job"))
    batch_rows, _ = wl.parse_access_logs(spark.read.schema(SCHEMA).parquet(src))
    stats = wl.content_size_stats(batch_rows).first()
    sizes = {r["item"]: r["all_time"] for r in out.where(F.col("section") == "sizes").collect()}
    assert sizes == {"count": str(stats["cnt"]), "avg": str(stats["avg_size"]),
                     "min": str(stats["min_size"]), "max": str(stats["max_size"])}
    codes = {r["item"]: r["all_time"] for r in out.where(F.col("section") == "codes").collect()}
    expect = {str(r["response_code"]): str(r["cnt"]) for r in wl.response_code_counts(batch_rows).collect()}
    assert codes == expect
    assert spark.read.parquet(str(tmp_path / "job" / "totals")).select("batch").distinct().count() == 2


def test_reports_do_not_depend_on_how_the_stream_is_cut(spark, tmp_path, duck):
    """Files that cut an arrival batch in two, one that comes late, a restart and a replay
    give the reports of the whole table."""
    from eventyard.jobs import weblogs
    from eventyard.streaming import report

    prepare(spark)
    start = datetime(2026, 3, 1, 23, 59, 20)  # made-up lines on both sides of midnight
    rows = [(start + timedelta(seconds=5 * (i // 7)), "f", f'10.0.0.{i * i % 11 % 4} - - [01/Mar/2026:00:00:07 +0000] '
             f'"GET /e{i * i % 17} HTTP/1.1" {(200, 404, 500)[i % 97 // 48]} {i}') for i in range(160)]
    parts = [rows[:10], rows[10:95], rows[120:], rows[95:120]]
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    for part in (parts[:2], parts[2:]):
        for some in part:
            spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        logs = sl.parsed_stream(core.file_stream(spark, src, SCHEMA, max_files_per_trigger=1))
        made = report.access_log_reports(spark, logs, root)
    con = duck.cursor()
    con.execute(f"CREATE TEMP VIEW access_lines AS SELECT * FROM '{src}/*.parquet'")
    want = bag(con.execute(weblogs.ACCESS_LOG_REPORT_TABLES_SQL).fetchall())
    assert bag(made.collect()) == want
    # The last micro-batch is replayed when its commit is missing.
    for name in ("3", ".3.crc"):
        (tmp_path / "job" / "checkpoint" / "commits" / name).unlink()
    logs = sl.parsed_stream(core.file_stream(spark, src, SCHEMA, max_files_per_trigger=1))
    assert bag(report.access_log_reports(spark, logs, root).collect()) == want


def test_report_window_spans_batches(spark, tmp_path):
    from datetime import datetime, timedelta

    from eventyard.streaming import report

    prepare(spark)
    schema = "arrived_at timestamp, content_size long, response_code int, endpoint string, ip string"
    src, start = str(tmp_path / "src"), datetime(2026, 3, 1, 12)
    for step in range(9):
        rows = [(start + timedelta(seconds=5 * step), 10 * step, 200, f"/p{step}", "10.0.0.1")] * 4
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    logs = core.file_stream(spark, src, schema, max_files_per_trigger=1)
    out = report.access_log_report(spark, logs, str(tmp_path / "job")).where("section = 'sizes'")
    # Nine steps of 5 seconds in all; the last 30 seconds hold six of them.
    assert {r["item"]: (r["all_time"], r["last_window"]) for r in out.collect()} == {
        "count": ("36", "24"), "avg": ("40", "55"), "min": ("0", "30"), "max": ("80", "80")}


def test_quarantine_agrees_with_validation(spark, sf01):
    from eventyard.jobs import events, streams

    rejects = streams.envelope_rejects(spark, sf01)
    assert rejects.count() == rejects.select("kafka_partition", "msg_offset").distinct().count()
    by_reason = {r["reject_reason"]: r["count"] for r in rejects.groupBy("reject_reason").count().collect()}
    expect = {r[0]: r[1] for r in events.envelope_reject_counts(spark, sf01).collect()}
    expect.pop("valid", None)
    assert by_reason == expect


def test_visits_of_a_stream_equal_those_of_the_table(spark, tmp_path):
    """Files out of order within the hour that the watermark allows, and a restart."""
    from eventyard.streaming import visits

    prepare(spark)
    schema = "arrived_at timestamp, ip string, content_size long"
    start = datetime(2026, 3, 1)
    rows = [(start + timedelta(minutes=i * i % 1201), f"10.0.0.{i % 3}", i) for i in range(90)]
    rows.sort()
    rows += [(start + timedelta(days=2), "10.0.0.9", 1)]  # moves the watermark past all others
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    assert rows[31][0] - rows[30][0] < timedelta(hours=1)
    for part in (rows[:30] + rows[31:32], rows[30:31] + rows[32:60], rows[60:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        over = visits.closed_visits(core.file_stream(spark, src, schema, max_files_per_trigger=1))
        core.run(over.writeStream.outputMode("append").format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
    want = visits.all_visits(spark.read.schema(schema).parquet(src)).where("ip != '10.0.0.9'")
    assert want.count() > 3
    assert bag(spark.read.parquet(f"{root}/out").collect()) == bag(want.collect())


def test_recoveries_do_not_depend_on_how_the_log_is_cut(spark, tmp_path):
    """Requests made up for the test, whole and cut into files with a restart after each."""
    from eventyard.streaming import recoveries

    prepare(spark)

    def at(minutes):
        return datetime(2026, 3, 1) + timedelta(minutes=minutes)

    rows = [  # client, endpoint, status, request and arrival in minutes
        ("a", "/x", 500, 0, 0), ("a", "/x", 500, 0, 0), ("a", "/x", 200, 0, 1), ("a", "/y", 200, 1, 1), ("a", "/x", 404, 1, 1),
        ("a", "/x", 204, 60, 60), ("a", "/x", 503, 59, 61), ("b", "/x", 500, 10, 10), ("b", "/x", 200, 71, 71),
        ("c", "/x", 200, 30, 100), ("c", "/x", 500, 20, 221), ("d", "/x", 200, 205, 205), ("d", "/x", 500, 200, 230), ("e", "/x", 599, 300, 300)]
    logs = spark.createDataFrame([(*r[:3], at(r[3]), at(r[4])) for r in rows], recoveries.REQUEST_SCHEMA)
    want = [("a", "/x", 500, at(0), at(60)), ("a", "/x", 500, at(0), at(60)), ("a", "/x", 503, at(59), at(60)), ("b", "/x", 500, at(10), None),
            ("c", "/x", 500, at(20), None), ("d", "/x", 500, at(200), at(205)), ("e", "/x", 599, at(300), None)]
    whole, cut, root = str(tmp_path / "whole"), str(tmp_path / "cut"), str(tmp_path / "run")
    logs.coalesce(1).write.parquet(whole)
    got = recoveries.all_recoveries(spark, core.file_stream(spark, whole, logs.schema))
    assert bag(got.collect()) == bag(want)
    # The same folder and checkpoint carry on after each stop; the last run ends the log.
    for lo, hi in ((0, 100), (100, 225)):
        logs.where(F.col("arrived_at").between(at(lo), at(hi) - timedelta(seconds=1))).coalesce(1).write.mode("append").parquet(cut)
        stream = recoveries.with_end_marks(spark, core.file_stream(spark, cut, logs.schema), root)
        recoveries.follow(stream, root)
    logs.where(F.col("arrived_at") >= at(225)).coalesce(1).write.mode("append").parquet(cut)
    got = recoveries.all_recoveries(spark, core.file_stream(spark, cut, logs.schema), root)
    assert bag(got.collect()) == bag(want)


def test_a_failure_that_comes_very_late_is_not_lost(spark, tmp_path):
    """Requests made up for the test; the second file is a day behind the first."""
    from eventyard.streaming import recoveries

    prepare(spark)
    start = datetime(2026, 3, 1)
    src = str(tmp_path / "src")
    for day, code in ((1, 200), (0, 500)):
        at = start + timedelta(days=day)
        spark.createDataFrame([("a", "/x", code, at, at)], recoveries.REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        recoveries.follow(recoveries.with_end_marks(spark, core.file_stream(spark, src, recoveries.REQUEST_SCHEMA), str(tmp_path / "run")),
                          str(tmp_path / "run"))
    got = recoveries.all_recoveries(spark, core.file_stream(spark, src, recoveries.REQUEST_SCHEMA), str(tmp_path / "run"))
    assert bag(got.collect()) == bag([("a", "/x", 500, start, None)])


def test_visits_still_open_at_the_end_are_told_apart(spark, tmp_path):
    """Requests made up for the test; exactly half an hour of silence does not end a visit."""
    from eventyard.streaming import visits

    prepare(spark)
    start = datetime(2026, 3, 1)
    rows = [("a", 0, 1), ("a", 30, 2), ("a", 61, 4), ("b", 59, 8), ("c", 90, 16)]
    logs = spark.createDataFrame([(ip, start + timedelta(minutes=m), size) for ip, m, size in rows], visits.REQUEST_SCHEMA)
    src = str(tmp_path / "src")
    logs.coalesce(1).write.parquet(src)
    got = visits.visits_of_log(spark, core.file_stream(spark, src, logs.schema), str(tmp_path / "run"))
    assert bag((r.ip, r.requests, r.bytes, r.closed) for r in got.collect()) == bag(
        [("a", 2, 3, True), ("a", 1, 4, False), ("b", 1, 8, True), ("c", 1, 16, False)])


def test_running_lists_gather_no_more_than_an_hour(spark):
    """Counts made up for the test, on both sides of midnight."""
    from eventyard.streaming import report

    prepare(spark)
    start = datetime(2026, 3, 1, 22, 30)
    rows = [(0, "/a", 1), (10, "/b", 2), (60, "/a", 3), (200, "/c", 3)]
    running = spark.createDataFrame([(start + timedelta(minutes=m), "endpoints", v, n) for m, v, n in rows],
                                    "arrived_at timestamp, section string, value string, cnt bigint")
    lists = report.running_lists(running)
    got = {}
    for r in lists.orderBy("arrived_at", "rank").collect():
        got.setdefault((r.arrived_at - start).seconds // 60, []).append(r.value)
    assert got == {0: ["/a"], 10: ["/b", "/a"], 60: ["/a", "/b"], 200: ["/a", "/c", "/b"]}
    plan = lists._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"FlatMapCoGroupsInPandas \[section#\d+, hour#\d+", plan)
