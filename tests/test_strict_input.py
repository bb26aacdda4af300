"""Input that almost parses, and streams over tables in several files. Made-up records throughout."""
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventyard.plans import events as ev
from eventyard.plans import profiles as pf
from eventyard.plans import tags
from eventyard.plans import weblogs as wl
from eventyard.session import prepare
from eventyard.streaming import core
from eventyard.streaming import logs as sl

GOOD = '{"CreateDate":"2026-03-01T00:00:00.000Z","Message":{"data":{"list":[]}}}'
TAIL = ["xyz", GOOD, "]", " }"]


def test_envelopes_hold_one_json_value(spark):
    prepare(spark)
    inner = '{"CreateDate":"2026-03-01T00:00:00.000Z","Message":"{\\"data\\":{\\"list\\":[]}}%s"}'
    rows = [(GOOD, None), *((GOOD + t, "bad_json") for t in TAIL), (inner % "", None), (inner % "]", "bad_message"), ("[1]", "bad_message"), ("", "bad_json")]
    got = ev.validate_envelopes(spark.createDataFrame(rows, "value string, want string")).collect()
    assert [r.reject_reason for r in got] == [r.want for r in got]


def test_answers_hold_one_json_value(spark):
    prepare(spark)
    body = '{"error_code":0,"userId":"u","tags":[{"code":"c","weight":5e0},{"code":"d","weight":0.50}]}'
    table = spark.createDataFrame([(b,) for b in (body, body + "x", body + body, body + "]")], "body string")
    good, bad = tags.parse_answers(table)
    assert bad.count() == 3 and [r.weight for r in tags.explode_tags(good).orderBy("pos").collect()] == ["5", "0.5"]


def test_surveys_are_one_json_array(spark):
    prepare(spark)
    item = '{"title":"%s","content":"yes"}' % pf.SURVEY_RULES[0][1]
    column = pf.SURVEY_RULES[0][0]
    values = [f"[{item}]", f"[{item}]x", f"[{item}][{item}]", item, "[", None]
    answers = pf.survey_answers(F.col("value"))[column]
    got = spark.createDataFrame([(v,) for v in values], "value string").select(answers.alias("a")).collect()
    assert [r.a for r in got] == ["yes", None, None, None, None, None]


def test_table_streams_read_folders_in_any_order(spark, tmp_path):
    prepare(spark)
    start = datetime(2026, 3, 1)
    for hour in (9, 0, 4):  # far more out of order than any watermark would allow
        rows = [(start + timedelta(hours=hour, seconds=5 * i), "f", f'192.0.2.{i} - - [01/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 {i + 1}') for i in range(4)]
        spark.createDataFrame(rows, "arrived_at timestamp, file_name string, line string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/access_lines.parquet")
    logs = sl.parsed_stream(core.table_stream(spark, str(tmp_path), "access_lines", max_files_per_trigger=1))
    final = wl.over_windows(sl.keep_partials(logs, str(tmp_path / "job"), wl.pane_stats))
    assert final.agg(F.sum("cnt")).first()[0] == 3 * 4 * 6
