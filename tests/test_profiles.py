import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventyard.jobs import profiles as jobs
from eventyard.plans import profiles as pf
from eventyard.session import prepare

# Made-up device addresses for the tests (real place names, invented streets).
ADDRESSES = [
    ("中国北京市朝阳区", "北京", "北京"),
    ("中国香港特别行政区九龙", "香港", "香港"),
    ("中国广东省深圳市南山区", "广东", "深圳"),
    ("中国黑龙江省大兴安岭地区", "黑龙江", "大兴安岭"),
    ("中国内蒙古自治区锡林郭勒盟", "内蒙古", "锡林郭勒"),
    ("中国吉林省延边朝鲜族自治州延吉市", "吉林", "延边朝鲜族"),
    ("中国新疆维吾尔自治区喀什地区", "新疆", "喀什"),
    ("中国浙江杭州市", "浙江", "杭州"),
    ("中国北京朝阳区", "北京", "朝阳区"),
    ("中国黑龙江哈尔滨市", "黑龙", "江哈尔滨"),
    ("中国黑龙江省", "黑龙江", ""),
    ("中国河北省市", "河北", ""),
]
DROPPED = ["中国北京市", "美国加利福尼亚州", ""]


def test_resolve_addresses(spark):
    prepare(spark)
    rows = [(20180801, i, f"d{i}\x01{a}") for i, (a, _, _) in enumerate(ADDRESSES)]
    rows += [(20180801, 100 + i, f"x{i}\x01{a}") for i, a in enumerate(DROPPED)]
    rows.append((20180801, 200, "no separator"))
    df = spark.createDataFrame(rows, "day int, line_no bigint, line string")
    got, rejected = pf.resolve_addresses(df)
    result = {r["dvid"]: (r["province"], r["cityname"]) for r in got.collect()}
    assert result == {f"d{i}": (p, c) for i, (_, p, c) in enumerate(ADDRESSES)}
    assert rejected.count() == 1


def activity(spark, rows):
    prepare(spark)
    df = spark.createDataFrame(rows, "day int, line_no bigint, line string")
    fields, rejected = pf.activity_fields(df)
    return fields, rejected


def test_first_last_seen_any_order(spark):
    a = (20180803, 1, "d1\x01u2\x01store\x01-\x01ios\x012.0")
    b = (20180801, 2, "d1\x01u1\x01web\x01-\x01ios\x011.0")
    short = (20180805, 3, "d1\x01u9\x01web")
    for rows in ([a, b, short], [short, b, a, a]):
        fields, rejected = activity(spark, rows)
        got = [tuple(r) for r in pf.first_last_seen(fields).collect()]
        assert got == [("d1", "2018-08-01", "2018-08-03", "u2", "store", "ios", "2.0")]
        assert rejected.count() == 1


def test_capped_value_sets(spark):
    prepare(spark)
    rows = [("d1\tios\twifi",), ("d1\tios\t4g",), ("d1\tios\t4g",), ("none",), ("d3\t\tz\t\t",)]
    rows += [(f"d2\tv{i:02d}",) for i in range(12, 0, -1)]
    df = spark.createDataFrame(rows, "line string")
    got = {(r["dvid"], r["position"]): r["value_list"] for r in pf.capped_value_sets(df).collect()}
    assert got == {("d1", 1): "ios", ("d1", 2): "4g,wifi",
                   ("d2", 1): ",".join(f"v{i:02d}" for i in range(1, 11)),
                   ("d3", 1): "", ("d3", 2): "z"}


# Made-up survey cells for the tests.
SURVEYS = [
    ("d1", "car", "info", 1000, 1, '[{"title":"购车计划","content":"soon"}]'),
    ("d1", "car", "info", 2000, 2,
     '[{"title":"车型和价位","content":"A"},{"title":"价位和购车方式是","content":"B"}]'),
    ("d1", "car", "info", 3000, 3, "[]"),
]


def cells(spark, rows=SURVEYS):
    prepare(spark)
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, "
                                       "version bigint, seq bigint, value string")


def test_scan_ranges(spark):
    df = cells(spark)
    first = pf.pivot_survey(pf.scan_cells(df, "car", "info", 0, 2000).withColumn("family", F.lit("car"))
                            .withColumn("qualifier", F.lit("info"))).first()
    assert first["buyCarPlan"] == "soon" and first["dt"] == "1970-01-01 08:00:01"
    second = pf.pivot_survey(pf.scan_cells(df, "car", "info", 0, 3000).withColumn("family", F.lit("car"))
                             .withColumn("qualifier", F.lit("info"))).first()
    assert (second["favoriteCarModel"], second["carPrice"]) == ("A", "B")
    assert second["buyCarMethod"] is None and second["buyCarPlan"] is None
    newest = pf.pivot_survey(df).first()
    assert newest["dt"] == "1970-01-01 08:00:03" and newest["carPrice"] is None


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_merge_keeps_older_answers(spark):
    df = cells(spark)
    addr = empty(spark, "day int, line_no bigint, dvid string, province string, cityname string")
    act = empty(spark, "day int, line_no bigint, dvid string, uid string, cha string, os string, av string")
    surveys = pf.pivot_survey(df.withColumn("version", F.col("version") + F.col("seq") * 86_400_000), per_day=True)
    merged = pf.merge_profiles(df, addr, act, surveys).first()
    assert (merged["buyCarPlan"], merged["favoriteCarModel"], merged["carPrice"]) == ("soon", "A", "B")
    assert merged["buyCarMethod"] is None


DAYS = [20260301 + i for i in range(5)]


def updates_for(spark, rows):
    lines = spark.createDataFrame(rows, "day int, line_no bigint, line string")
    fields, _ = pf.activity_fields(lines)
    return fields


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(DAYS), st.integers(0, 50), st.sampled_from(["d1", "d2", "d3"]),
                          st.sampled_from(["", "null", "u1", "u2"]), st.sampled_from(["web", "store"])),
                min_size=1, max_size=12, unique_by=lambda t: (t[0], t[1])))
def test_range_merge_equals_day_by_day(spark, raw):
    prepare(spark)
    rows = [(d, n, f"{dv}\x01{u}\x01{c}\x01-\x01ios\x011.{n}") for d, n, dv, u, c in raw]
    existing = cells(spark, [("d1", "user", "uid", 1, 0, "old"), ("d1", "user", "add_dt", 10**13, 0, "2020-01-01")])
    addr = empty(spark, "day int, line_no bigint, dvid string, province string, cityname string")
    no_survey = pf.pivot_survey(cells(spark, []), per_day=True)
    one_run = pf.merge_profiles(existing, addr, updates_for(spark, rows), no_survey)
    # Day by day, in a shuffled order, feeding each result back as cells.
    snapshot = existing
    order = DAYS[:]
    random.Random(len(rows)).shuffle(order)
    for day in order:
        todays = updates_for(spark, [r for r in rows if r[0] == day])
        puts = pf.activity_cells(todays)
        snapshot = pf.upsert_cells(snapshot, puts)
    stepwise = pf.wide_profile(snapshot).select("dvid", *pf.PROFILE_COLUMNS)
    assert sorted(map(tuple, one_run.collect())) == sorted(map(tuple, stepwise.collect()))


def test_upsert_drops_nulls_and_keeps_highest(spark):
    base = cells(spark, [("d1", "user", "uid", 5, 0, "a"), ("d1", "user", "cha", 5, 0, None)])
    puts = cells(spark, [("d1", "user", "uid", 4, 9, "older"), ("d1", "user", "uid", 6, 1, None),
                         ("d2", "user", "os", 1, 1, "ios")])
    got = {(r["row_key"], r["qualifier"]): (r["version"], r["value"]) for r in pf.upsert_cells(base, puts).collect()}
    assert got == {("d1", "uid"): (5, "a"), ("d2", "os"): (1, "ios")}


def test_daily_increment_in_a_standing_store(spark, tmp_path):
    """Made-up extracts: the second day updates one device of forty."""
    data, root = str(tmp_path / "raw"), str(tmp_path / "store")
    cells(spark, [("d0", "user", "uid", 5, 1, "old"), ("d0", "user", "add_dt", 10**13, 0, "2020-01-01")]).write.parquet(
        f"{data}/profile_cells.parquet")
    spark.createDataFrame([(20260301, 1, "d1\x01中国浙江省杭州市")], "day int, line_no bigint, line string").write.parquet(
        f"{data}/address_lines.parquet")
    seen = [(20260301, i, f"d{i}\x01u{i}\x01web\x01-\x01ios\x011.0") for i in range(1, 40)]
    seen += [(20260302, 1, "d7\x01u7\x01store\x01-\x01ios\x012.0"), (20260303, 1, "d8\x01late\x01web\x01-\x01ios\x013.0")]
    spark.createDataFrame(seen, "day int, line_no bigint, line string").write.parquet(f"{data}/activity_lines.parquet")

    first = {r["dvid"]: r for r in jobs.profile_snapshot_increment(spark, data, 20260302, root).collect()}
    assert len(first) == 40 and first["d0"]["uid"] == "old" and first["d0"]["add_dt"] == "2020-01-01"
    assert (first["d7"]["cha"], first["d7"]["add_dt"], first["d7"]["last_dt"]) == ("store", "2026-03-01", "2026-03-02")
    assert first["d8"]["uid"] == "u8" and first["d1"]["cityname"] == "杭州"

    before = {f.parent.name: f.name for f in (tmp_path / "store").rglob("*.parquet")}
    again = {r["dvid"]: r for r in jobs.profile_snapshot_increment(spark, data, 20260302, root).collect()}
    after = {f.parent.name: f.name for f in (tmp_path / "store").rglob("*.parquet")}
    assert again == first
    assert sum(before[b] != after[b] for b in before) == 1


def test_retention_counts_devices_once_a_day(spark):
    rows = [(20260228, 1, "a"), (20260301, 1, "a"), (20260301, 2, "a"), (20260301, 3, "b"), (20260228, 4, "c")]
    fields, _ = activity(spark, [(day, n, f"{d}\x01u\x01web\x01-\x01ios\x011.0") for day, n, d in rows])
    got = {tuple(r) for r in pf.device_retention(fields).collect()}
    assert got == {("2026-02-28", 0, 2, 2, 1.0), ("2026-02-28", 1, 1, 2, 0.5), ("2026-03-01", 0, 1, 1, 1.0)}
