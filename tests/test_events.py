import json

from pyspark.sql import functions as F

from eventyard.plans import events as ev
from eventyard.session import prepare

# Made-up envelopes for the tests; the device and address values are invented.
BASE = {
    "CreateDate": "2018-07-01T16:30:00.123Z", "Level": "INFO",
    "Message": {"s_ip": "192.0.2.1", "data": {"dvid": "d1", "mdl": "Phone X", "list": [
        {"type": "car_tab_click"}, {"type": "car_tab_click"}, {"type": "view", "page": 3}]}},
}


def envelope(**changes):
    doc = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        doc[k] = v
    return json.dumps(doc, ensure_ascii=False)


def as_strings():
    doc = json.loads(json.dumps(BASE))
    doc["Message"]["data"] = json.dumps(doc["Message"]["data"])
    doc["Message"] = json.dumps(doc["Message"])
    return json.dumps(doc)


CASES = [
    (0, envelope(), None),
    (1, as_strings(), None),
    (2, envelope(Message={"data": {"dvid": "d2", "list": []}}), None),
    (3, '{"Message":"NSJSONSerialization failed"}', "client_serialization_error"),
    (4, "", "bad_json"),
    (5, '{"CreateDate":"2018-07-01T16:30:00.123Z","Message":{"data":{"li', "bad_json"),
    (6, envelope(Message="not json"), "bad_message"),
    (7, '{"CreateDate":"2018-07-01T16:30:00.123Z"}', "bad_message"),
    (8, envelope(Message={"s_ip": "x"}), "bad_data"),
    (9, envelope(Message={"data": "{broken"}), "bad_data"),
    (10, envelope(Message={"data": {"dvid": "d3"}}), "missing_list"),
    (11, envelope(CreateDate="2018-07-01T16:30:00Z"), "bad_date"),
    (12, envelope(CreateDate="2018-02-30T16:30:00.123Z"), "bad_date"),
    (13, None, "bad_json"),
]


def frame(spark):
    prepare(spark)
    return spark.createDataFrame([(i, v) for i, v, _ in CASES], "msg_offset bigint, value string")


def test_reject_reasons(spark):
    got = {r["msg_offset"]: r["reject_reason"] for r in ev.validate_envelopes(frame(spark)).collect()}
    assert got == {i: reason for i, _, reason in CASES}


def test_valid_plus_rejected_is_the_input(spark):
    checked = ev.validate_envelopes(frame(spark))
    valid = checked.where(F.col("reject_reason").isNull()).count()
    rejected = checked.where(F.col("reject_reason").isNotNull()).count()
    assert valid + rejected == len(CASES)


def test_flatten_events(spark):
    rows = ev.flatten_events(frame(spark), keep=["msg_offset"]).orderBy("msg_offset", "pos").collect()
    assert [(r["msg_offset"], r["pos"]) for r in rows] == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2)]
    first = rows[0]
    assert first["create_date"] == "2018-07-02 00:30:00"
    assert first["mdl"] == "PhoneX"
    assert first["dvid"] == "d1" and first["s_ip"] == "192.0.2.1"
    assert first["day"] == "20180702" and first["hour"] == "00"
    assert json.loads(rows[2]["event_json"]) == {"type": "view", "page": 3}
    assert rows[3]["type"] == "car_tab_click" and rows[3]["mdl"] == "PhoneX"
    assert len(ev.LINE_FIELDS) == 32


def landed(spark, lines):
    prepare(spark)
    df = spark.createDataFrame([(1, b) for b in lines], "batch_ms bigint, line binary")
    return ev.landed_fields(ev.decode_lines(df))


def line(day, typ, dvid, text="中文"):
    fields = [day, "INFO", typ] + ["x"] * 4 + [dvid] + ["y"] * 13 + [text] + ["z"] * 10
    return "\t".join(fields).encode("gbk")


def test_tab_click_counts_suffix_and_list(spark):
    lines = [
        line("2018-07-02 00:30:00", "car_tab_click", "d1"),
        line("2018-07-02 09:00:00", "car_tab_click", "d1"),
        line("2018-07-02 09:00:00", "other_tab_click", "d1"),
        line("2018-07-02 09:00:00", "CAR_TAB_CLICK", "d1"),
        line("2018-07-03 09:00:00", "car_tab_click", "null"),
        b"2018-07-02 09:00:00\tINFO\tcar_tab_click\tshort",
        "2018-07-02 09:00:00\tINFO\tmy_tab_click\ta\tb\tc\td\td9\t中".encode("utf-8"),
    ]
    got = {tuple(r) for r in ev.tab_click_counts(landed(spark, lines)).collect()}
    assert got == {("d1", "car_tab_click", 2, "20180702"), ("d1", "other_tab_click", 1, "20180702"),
                   ("null", "car_tab_click", 1, "20180703"), ("d9", "my_tab_click", 1, "20180702")}
    listed = {tuple(r) for r in ev.tab_click_counts(landed(spark, lines), types=ev.TAB_CLICK_TYPES).collect()}
    assert ("d1", "other_tab_click", 1, "20180702") not in listed
    assert ("d1", "car_tab_click", 2, "20180702") in listed


def test_dashboard_metrics(spark):
    prepare(spark)
    lines = spark.createDataFrame([("20180814\thome\t120\t7",), ("x\thome\t1\t2",), ("20180814\tk\t\tabc",),
                                   ("20180814\tk\t1",)], "line string")
    rows, rejects = ev.dashboard_metrics(lines)
    got = [(r["dt"], r["c_key"], json.loads(r["c_value"])) for r in rows.collect()]
    assert sorted(got, key=repr) == sorted([(20180814, "home", {"show": "120", "click": "7"}),
                                            (20180814, "k", {"show": "", "click": "abc"})], key=repr)
    assert rejects.count() == 2


def test_sessions_end_after_more_than_the_gap(spark):
    """Made-up landed lines: exactly 30 minutes go on, one second more does not."""
    prepare(spark)
    times = ["2026-03-01 23:50:00", "2026-03-02 00:20:00", "2026-03-02 00:20:00", "2026-03-02 00:50:01", "not a time"]
    rows = [([at, "info", "tab_click" if i == 1 else "view", "", "", "", "", "d1"],) for i, at in enumerate(times)]
    rows += [([times[0], "info", "tab_click", "", "", "", ""],)]
    lines = spark.createDataFrame(rows, "fields array<string>")
    got = sorted(map(tuple, ev.device_sessions(lines).collect()))
    assert got == [("d1", times[0], times[1], 3, 1), ("d1", times[3], times[3], 1, 0)]
