from eventyard.plans import tags as tg
from eventyard.session import prepare

# Made-up tag-service answers and labels for the tests.
ANSWERS = [
    '{"error_code":0,"userId":"u1","tags":[{"code":"010qqw00","weight":0.50},{"code":"010qqq00"},'
    '{"code":"010qwq00","weight":null},{"code":"zzz","weight":"2"}]}',
    '{"error_code":"0","userId":"u2","tags":[]}',
    '{"error_code":7,"userId":"u3","tags":[{"code":"010qtq00"}]}',
    '{"error_code":0,"userId":"u4"}',
    '{"error_code":0,"userId":"u5","tags":[{"code":"010q',
]
LABELS = [("010qqq00", "young"), ("010qqw00", "adult"), ("010qtq00", "married")]


def frames(spark):
    prepare(spark)
    answers = spark.createDataFrame([(a,) for a in ANSWERS], "body string")
    labels = spark.createDataFrame(LABELS, "code string, label string")
    return answers, labels


def test_parse_rejects_missing_fields(spark):
    answers, _ = frames(spark)
    ok, bad = tg.parse_answers(answers)
    assert ok.count() == 3 and bad.count() == 2


def test_explode_tags_weights(spark):
    answers, _ = frames(spark)
    ok, _ = tg.parse_answers(answers)
    got = [tuple(r) for r in tg.explode_tags(ok).select("user_id", "code", "weight").collect()]
    assert sorted(got, key=repr) == sorted(
        [("u1", "010qqw00", "0.5"), ("u1", "010qqq00", "-1"), ("u1", "010qwq00", None), ("u1", "zzz", "2")],
        key=repr)


def test_demographic_categories(spark):
    answers, labels = frames(spark)
    ok, _ = tg.parse_answers(answers)
    got = {r["user_id"]: tuple(r) for r in tg.demographic_tags(ok, labels).collect()}
    assert got["u1"] == (0, "u1", "adult,young", "null", "-", "-", "-")
    assert got["u2"] == (0, "u2", "-", "-", "-", "-", "-")
    assert got["u3"] == (7, "u3", "-", "-", "-", "married", "-")
    raw = {r["user_id"]: tuple(r) for r in tg.demographic_tags(ok, labels, raw_format=True).collect()}
    assert raw["u1"] == (0, "u1", "adult,young,", "null,", "", "", "")


def test_label_lookup_keeps_every_tag(spark):
    answers, labels = frames(spark)
    ok, _ = tg.parse_answers(answers)
    tags = tg.explode_tags(ok)
    labelled = tg.lookup_labels(tags, labels)
    assert labelled.count() == tags.count()
    assert {r["code"]: r["label"] for r in labelled.collect()}["zzz"] is None


def test_labels_of_accounts_by_device_or_user(spark):
    """Made-up tags: both ids count, repeats and the text null do not."""
    prepare(spark)
    tags = spark.createDataFrame(
        [("d1", "010qwq00"), ("u1", "010qww00"), ("u1", "010qww00"), ("null", "010qqq00"), ("", "010qqq00"),
         (None, "010qqq00"), ("u1", "010qtq00"), ("u1", "other")], "user_id string, code string")
    labels = spark.createDataFrame([("010qwq00", "男"), ("010qww00", "女"), ("010qqq00", "young")], "code string, label string")
    accounts = spark.createDataFrame([("d1", "u1"), ("d2", "u1"), ("d3", "null"), ("", None)], "dvid string, uid string")
    got = {r["dvid"]: (r["age"], r["sex"], r["marriage"]) for r in tg.user_labels(tags, labels, accounts).collect()}
    assert got == {"d1": ("-", "女,男", "null"), "d2": ("-", "女", "null"), "d3": ("-", "-", "-"), "": ("-", "-", "-")}
