"""Funnels, links, histories, input reports and erasure on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from eventyard.jobs import events as event_jobs
from eventyard.jobs import insights
from eventyard.jobs import weblogs as log_jobs
from eventyard.plans import events as ev
from eventyard.plans import health, links
from eventyard.plans import profiles as pf
from eventyard.plans import tags as tg
from eventyard.plans.erasure import erase_rows
from eventyard.session import prepare

DAY = 86_400


def test_funnel_steps_come_in_order_and_in_time(spark):
    prepare(spark)
    rows = [
        ("a", "app_start", 0), ("a", "car_tab_click", 0), ("a", "search", 7 * DAY), ("a", "search", 9 * DAY),
        ("b", "car_tab_click", 5), ("b", "app_start", 10), ("b", "search", 20),  # the tab came too early
        ("c", "app_start", 30), ("c", "car_tab_click", 30 + 7 * DAY + 1),  # a second too late
        ("d", "search", DAY)]
    table = spark.createDataFrame(rows * 2, "dvid string, type string, at bigint")
    got = {(r.day, r.step): (r.devices, r.rate) for r in ev.event_funnel(table).collect()}
    assert got == {("19700101", 1): (3, 1.0), ("19700101", 2): (1, pytest.approx(1 / 3)), ("19700101", 3): (1, pytest.approx(1 / 3))}


def test_long_chains_form_one_group(spark):
    prepare(spark)
    chain = [(f"d{i:03}", f"u{j:03}") for i in range(200) for j in (i, i + 1)]
    more = [("x", ""), ("y", "null"), ("z", "lone"), ("null", "u003"), ("null", "lone")]
    got = {r.dvid: (r.group_id, r.devices, r.users) for r in
           links.linked_devices(spark.createDataFrame(chain + more, "dvid string, uid string")).collect()}
    assert {got[d] for d, _ in chain} == {("d000", 200, 201)}
    assert [got[d] for d in ("x", "y", "z", "null")] == [("x", 1, 0), ("y", 1, 0), ("z", 1, 1), ("null", 1, 0)]
    assert links.linked_devices(spark.createDataFrame([], "dvid string, uid string")).count() == 0


def test_tag_pairs_count_users_once(spark):
    rows = [("u", "b"), ("u", "a"), ("u", "a"), ("v", "a"), ("w", "c"), (None, "c"), ("w", None)]
    got = tg.tag_affinity(spark.createDataFrame(rows, "user_id string, code string")).collect()
    assert [tuple(r) for r in got] == [("a", "b", 2, 1, 1, 1.5)]


def test_history_ends_in_the_merged_profile(spark, sf01):
    history = insights.profile_history(spark, sf01).persist()
    last = {(r.dvid, r.attribute): r.value for r in history.where("valid_to IS NULL").collect()}
    merged = pf.plain_profile(pf.newest_values(*insights.profile_jobs.versioned_inputs(spark, sf01))).collect()
    want = {(r.dvid, c): r[c] for r in merged for c in pf.PROFILE_COLUMNS if c != "add_dt" and r[c] is not None}
    assert last == want and len(want) > 1000
    assert history.where("valid_to <= valid_from").count() == 0


def test_plans_at_clicks_move_no_stored_row(spark, sf01):
    plan = insights.clicks_by_buying_plan(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("Window"):]


def test_input_report_shows_missing_days(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x"), ("1", None), ("2", "y")], "day string, v string")
    b = spark.createDataFrame([("3", "x")], "day string, v string")
    day = F.col("day")
    got = health.input_health({"a": (a, a.where("v IS NULL"), day), "b": (b, b.limit(0), day)}).orderBy("source", "day").collect()
    assert [tuple(r) for r in got] == [
        ("a", "1", 3, 1, 1), ("a", "2", 1, 0, 0), ("a", "3", 0, 0, 0), ("b", "1", 0, 0, 0), ("b", "2", 0, 0, 0), ("b", "3", 1, 0, 0)]


def test_input_report_adds_up(spark, sf01):
    got = {r.source: r for r in insights.input_health(spark, sf01).groupBy("source").agg(
        F.sum("received").alias("received"), F.sum("repeats").alias("repeats"), F.sum("rejected").alias("rejected")).collect()}
    for name, row in got.items():
        table = spark.read.parquet(f"{sf01}/{name}.parquet")
        assert (row.received, row.received - row.repeats) == (table.count(), table.distinct().count())
    assert got["app_messages"].rejected == event_jobs.validate_envelopes(spark, sf01).where("reject_reason IS NOT NULL").count() > 0
    assert got["access_lines"].rejected == got["access_lines"].received - log_jobs.parse_access_logs(spark, sf01).count() > 0


def test_erasure_rewrites_touched_partitions_only(spark, tmp_path):
    prepare(spark)
    root, schema = str(tmp_path / "store"), "dvid string, n int, day string"
    rows = [("a", 1, "1"), ("b", 1, "1"), ("b", 1, "1"), (None, 2, "1"), ("b", 3, "2"), ("a", 4, "3"), ("a", 5, None), ("b", 6, None)]
    spark.createDataFrame(rows, schema).write.partitionBy("day").parquet(root)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*.parquet")}
    gone = spark.createDataFrame([("a",), ("a",), (None,)], "id string")

    def erase(run):
        return {r.day: r.lost for r in erase_rows(spark, root, schema, ["day"], F.col("dvid"), gone, str(tmp_path / run)).collect()}

    def stored():
        return sorted((tuple(r) for r in spark.read.schema(schema).parquet(root).collect()), key=repr)

    left = sorted((r for r in rows if r[0] != "a"), key=repr)
    assert erase("first") == {"1": 1, "3": 1, None: 1}
    assert stored() == left
    now = set((tmp_path / "store").rglob("*.parquet"))
    assert {p.parent.name for p in files if p in now} == {"day=2"}
    assert erase("second") == {} and stored() == left
    # Broken off after the rows were written aside: the same run completes the swap.
    erased_again = spark.createDataFrame([("a", 1, "1"), ("b", 1, "1"), ("b", 1, "1"), (None, 2, "1")], schema)
    erased_again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(root)
    done = tmp_path / "first" / "done" / "_SUCCESS"
    done.rename(tmp_path / "first" / "done" / "_unfinished")
    erase("first")
    assert stored() == left
