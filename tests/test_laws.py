"""Laws for the jobs whose exact output is open: samples, layouts, reports."""

from collections import Counter

from pyspark.sql import functions as F

from eventyard.jobs import events as ev
from eventyard.jobs import io
from eventyard.jobs import relational as rel
from eventyard.jobs import streams as st
from eventyard.jobs import weblogs as wl
from eventyard.session import load_table


def test_bernoulli_sample_is_a_repeatable_sub_bag(spark, sf01):
    lines = load_table(spark, sf01, "event_lines")
    n = lines.count()
    a = rel.bernoulli_sample(spark, sf01).collect()
    b = rel.bernoulli_sample(spark, sf01).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    assert abs(len(a) - n / 2) <= 3 * n ** 0.5 / 2 + 1
    assert not Counter(map(tuple, a)) - Counter(map(tuple, lines.collect()))


def test_sample_n_rows(spark, sf01):
    lines = load_table(spark, sf01, "access_lines")
    a = rel.sample_n_rows(spark, sf01).collect()
    assert len(a) == min(1000, lines.count())
    assert Counter(map(tuple, a)) == Counter(map(tuple, rel.sample_n_rows(spark, sf01).collect()))
    assert not Counter(map(tuple, a)) - Counter(map(tuple, lines.collect()))


def test_partition_row_counts_cover_the_table(spark, sf01):
    rows = io.partition_row_counts(spark, sf01).collect()
    assert all(r["cnt"] > 0 for r in rows)
    assert sum(r["cnt"] for r in rows) == load_table(spark, sf01, "event_lines").count()


def test_hosts_share_a_partition(spark, sf01):
    rows = io.cluster_urls_by_host(spark, sf01).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r["host"], set()).add(r["part"])
        assert 0 <= r["part"] < 20
    assert all(len(p) == 1 for p in parts.values())
    assert len(rows) == load_table(spark, sf01, "pages").count()


def test_log_report_agrees_with_the_comparisons(spark, sf01):
    report = st.access_log_report(spark, sf01)
    endpoints = {int(r["item"]): (r["all_time"], r["last_window"])
                 for r in report.where(F.col("section") == "endpoints").collect()}
    ranks = {r["rank"]: (r["all_time"], r["last_window"]) for r in wl.compare_rankings(spark, sf01).collect()}
    assert endpoints == ranks
    sizes = {r["item"]: r["all_time"] for r in report.where(F.col("section") == "sizes").collect()}
    assert sizes["count"] == str(wl.content_size_stats(spark, sf01).first()["cnt"])


def test_event_time_windows(spark, sf01):
    counts = st.event_time_request_counts(spark, sf01).collect()
    parsed = wl.parse_access_logs(spark, sf01).count()
    assert all(r["cnt"] > 0 for r in counts)
    assert sum(r["cnt"] for r in counts) <= 6 * parsed
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 30 for r in counts)


def test_json_view_counts_every_answer_with_a_code(spark, sf01, duck):
    rows = io.json_view_query(spark, sf01).collect()
    total = sum(r["answers"] for r in rows)
    want = duck.execute("SELECT count(*) FROM tag_responses WHERE json_valid(body) "
                        "AND json_extract(body, '$.error_code') IS NOT NULL "
                        "AND json_type(body, '$.error_code') <> 'NULL'").fetchall()[0][0]
    assert total == want


def test_stream_preview_limits_each_batch(spark, sf01):
    rows = st.stream_preview(spark, sf01).collect()
    per_batch = Counter(r["batch"] for r in rows)
    assert rows and all(n <= 10 for n in per_batch.values())


def test_url_hosts_keep_every_page(spark, sf01):
    rows = rel.url_hosts(spark, sf01).collect()
    assert len(rows) == load_table(spark, sf01, "pages").count()
    assert all(r["host"] is None or "/" not in r["host"] for r in rows)


def test_dashboard_rejects_kept_apart(spark, sf01, duck):
    rows = ev.dashboard_metrics(spark, sf01).count()
    lines = duck.execute("SELECT count(*) FROM board_lines").fetchall()[0][0]
    assert 0 < rows <= lines
