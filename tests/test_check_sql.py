"""Each job with a DuckDB statement of its result is compared with it at sf0.01.

The Spark side parses the raw formats (log lines, landed bytes, delimited
extracts); the SQL works from the same raw tables on its own."""

import pytest

from eventyard.jobs import events as ev
from eventyard.jobs import insights
from eventyard.jobs import io
from eventyard.jobs import profiles as pf
from eventyard.jobs import relational as rel
from eventyard.jobs import streams as st
from eventyard.jobs import weblogs as wl

from rows import bag

CASES = [
    (insights.event_funnel, insights.EVENT_FUNNEL_SQL),
    (insights.tag_affinity, insights.TAG_AFFINITY_SQL),
    (insights.linked_devices, insights.LINKED_DEVICES_SQL),
    (insights.clicks_by_buying_plan, insights.CLICKS_BY_BUYING_PLAN_SQL),
    (insights.profile_history, insights.PROFILE_HISTORY_SQL),
    (ev.validate_envelopes, ev.VALIDATE_ENVELOPES_SQL),
    (ev.flatten_events, ev.FLATTEN_EVENTS_SQL),
    (st.ingest_app_messages, ev.INGEST_APP_MESSAGES_SQL),
    (io.publish_named_hour, io.PUBLISH_EVENT_HOUR_SQL),
    (ev.envelope_reject_counts, ev.ENVELOPE_REJECT_COUNTS_SQL),
    (ev.daily_tab_clicks_from_messages, ev.DAILY_TAB_CLICKS_FROM_MESSAGES_SQL),
    (ev.hourly_event_counts, ev.HOURLY_EVENT_COUNTS_SQL),
    (ev.device_model_events, ev.DEVICE_MODEL_EVENTS_SQL),
    (ev.tab_click_counts, ev.TAB_CLICK_COUNTS_SQL),
    (ev.tab_click_counts_listed, ev.TAB_CLICK_COUNTS_LISTED_SQL),
    (ev.dashboard_metrics, ev.DASHBOARD_METRICS_SQL),
    (wl.parse_access_logs, wl.PARSE_ACCESS_LOGS_SQL),
    (io.json_round_trip, wl.PARSE_ACCESS_LOGS_SQL),
    (io.record_round_trip, wl.PARSE_ACCESS_LOGS_SQL),
    (wl.compare_sizes, wl.COMPARE_SIZES_SQL),
    (wl.compare_response_codes, wl.COMPARE_RESPONSE_CODES_SQL),
    (wl.compare_rankings, wl.COMPARE_RANKINGS_SQL),
    (wl.windowed_top_endpoints, wl.WINDOWED_TOP_ENDPOINTS_SQL),
    (st.windowed_top_endpoints, wl.WINDOWED_TOP_ENDPOINTS_SQL),
    (st.running_request_counts, wl.RUNNING_REQUEST_COUNTS_SQL),
    (io.sequence_file_round_trip, wl.SEQUENCE_FILE_ROUND_TRIP_SQL),
    (st.stream_batch_ip_counts, wl.STREAM_BATCH_IP_COUNTS_SQL),
    (st.error_line_stream, wl.ERROR_LINE_STREAM_SQL),
    (rel.take_first, rel.TAKE_FIRST_SQL),
    (wl.content_size_stats, wl.CONTENT_SIZE_STATS_SQL),
    (wl.response_code_counts, wl.RESPONSE_CODE_COUNTS_SQL),
    (wl.ip_counts, wl.IP_COUNTS_SQL),
    (wl.ip_traffic, wl.IP_TRAFFIC_SQL),
    (wl.frequent_ips, wl.FREQUENT_IPS_SQL),
    (wl.top_endpoints, wl.TOP_ENDPOINTS_SQL),
    (wl.least_used_endpoints, wl.LEAST_USED_ENDPOINTS_SQL),
    (wl.sql_view_query, wl.SQL_VIEW_QUERY_SQL),
    (wl.windowed_request_count, wl.WINDOWED_REQUEST_COUNT_SQL),
    (wl.windowed_ip_counts, wl.WINDOWED_IP_COUNTS_SQL),
    (wl.windowed_log_stats, wl.WINDOWED_LOG_STATS_SQL),
    (wl.batch_ip_traffic, wl.BATCH_IP_TRAFFIC_SQL),
    (st.windowed_request_count, wl.WINDOWED_REQUEST_COUNT_SQL),
    (st.windowed_ip_counts, wl.WINDOWED_IP_COUNTS_SQL),
    (st.windowed_log_stats, wl.WINDOWED_LOG_STATS_SQL),
    (st.windowed_frequent_ips, wl.WINDOWED_FREQUENT_IPS_SQL),
    (wl.windowed_ip_counts, wl.WINDOWED_IP_COUNTS_SQL),
    (wl.windowed_log_stats, wl.WINDOWED_LOG_STATS_SQL),
    (wl.windowed_frequent_ips, wl.WINDOWED_FREQUENT_IPS_SQL),
    (st.running_frequent_ips, wl.FREQUENT_IPS_SQL),
    (st.batch_ip_traffic, wl.BATCH_IP_TRAFFIC_SQL),
    (st.client_visits, wl.CLIENT_VISITS_SQL),
    (st.failed_request_recoveries, wl.FAILED_REQUEST_RECOVERIES_SQL),
    (st.access_log_report_tables, wl.ACCESS_LOG_REPORT_TABLES_SQL),
    (st.running_size_stats, wl.CONTENT_SIZE_STATS_SQL),
    (st.running_top_endpoints, wl.TOP_ENDPOINTS_SQL),
    (rel.inner_join, rel.INNER_JOIN_SQL),
    (rel.left_join, rel.LEFT_JOIN_SQL),
    (rel.right_join, rel.RIGHT_JOIN_SQL),
    (rel.anti_join, rel.ANTI_JOIN_SQL),
    (rel.cross_join, rel.CROSS_JOIN_SQL),
    (rel.sum_by_key, rel.SUM_BY_KEY_SQL),
    (rel.count_by_key, rel.COUNT_BY_KEY_SQL),
    (rel.count_rows, rel.COUNT_ROWS_SQL),
    (rel.count_by_value, rel.COUNT_BY_VALUE_SQL),
    (rel.total_fold, rel.TOTAL_FOLD_SQL),
    (rel.mean_value, rel.MEAN_VALUE_SQL),
    (rel.numeric_stats, rel.NUMERIC_STATS_SQL),
    (rel.distinct_rows, rel.DISTINCT_ROWS_SQL),
    (rel.double_values, rel.DOUBLE_VALUES_SQL),
    (rel.values_above, rel.VALUES_ABOVE_SQL),
    (rel.combine_by_key, rel.COMBINE_BY_KEY_SQL),
    (rel.product_by_key, rel.PRODUCT_BY_KEY_SQL),
    (rel.one_value_per_key, rel.ONE_VALUE_PER_KEY_SQL),
    (rel.top_k, rel.TOP_K_SQL),
    (rel.take_ordered, rel.TAKE_ORDERED_SQL),
    (rel.sort_by_key, rel.SORT_BY_KEY_SQL),
    (rel.first_word_keys, rel.FIRST_WORD_KEYS_SQL),
    (rel.union_all, rel.UNION_ALL_SQL),
    (rel.intersect_rows, rel.INTERSECT_ROWS_SQL),
    (rel.subtract_rows, rel.SUBTRACT_ROWS_SQL),
    (io.text_round_trip, io.TEXT_ROUND_TRIP_SQL),
    (io.csv_round_trip, io.CSV_ROUND_TRIP_SQL),
    (io.compact_event_files, io.COMPACT_EVENT_FILES_SQL),
    (io.publish_event_hour, io.PUBLISH_EVENT_HOUR_SQL),
    (io.daily_click_job, io.DAILY_CLICK_JOB_SQL),
    (io.bucket_table_by_key, io.BUCKET_TABLE_BY_KEY_SQL),
    (io.bucketed_device_join, io.BUCKETED_DEVICE_JOIN_SQL),
    (io.string_length_udf, io.STRING_LENGTH_UDF_SQL),
    (io.foreach_partition_sink, ev.DASHBOARD_METRICS_SQL),
    (io.partition_batched_transform, io.PARTITION_BATCHED_TRANSFORM_SQL),
    (pf.explode_tags, pf.EXPLODE_TAGS_SQL),
    (pf.broadcast_lookup, pf.BROADCAST_LOOKUP_SQL),
    (pf.tag_user_profiles, pf.TAG_USER_PROFILES_SQL),
    (pf.demographic_tags, pf.DEMOGRAPHIC_TAGS_SQL),
    (pf.demographic_tags_raw, pf.DEMOGRAPHIC_TAGS_RAW_SQL),
    (pf.scan_cells, pf.SCAN_CELLS_SQL),
    (pf.earliest_per_key, pf.EARLIEST_PER_KEY_SQL),
    (pf.lookup_key, pf.LOOKUP_KEY_SQL),
    (pf.pivot_survey, pf.PIVOT_SURVEY_SQL),
    (pf.survey_answer_counts, pf.SURVEY_ANSWER_COUNTS_SQL),
    (pf.merge_profiles, pf.MERGE_PROFILES_SQL),
    (pf.backfill_profiles, pf.BACKFILL_PROFILES_SQL),
    (pf.daily_profile_refresh, pf.DAILY_PROFILE_REFRESH_SQL),
    (pf.upsert_cells, pf.UPSERT_CELLS_SQL),
    (pf.profile_snapshot_increment, pf.PROFILE_SNAPSHOT_INCREMENT_SQL),
    (pf.device_retention, pf.DEVICE_RETENTION_SQL),
    (pf.device_portraits, pf.DEVICE_PORTRAITS_SQL),
    (ev.device_sessions, ev.DEVICE_SESSIONS_SQL),
    (pf.tab_clicks_by_province, pf.TAB_CLICKS_BY_PROVINCE_SQL),
    (pf.daily_active_devices, pf.DAILY_ACTIVE_DEVICES_SQL),
    (pf.province_device_counts, pf.PROVINCE_DEVICE_COUNTS_SQL),
    (ev.late_envelope_counts, ev.LATE_ENVELOPE_COUNTS_SQL),
    (wl.endpoint_status_mix, wl.ENDPOINT_STATUS_MIX_SQL),
    (pf.profile_coverage, pf.PROFILE_COVERAGE_SQL),
    (ev.reject_rate_by_hour, ev.REJECT_RATE_BY_HOUR_SQL),
    (pf.resolve_addresses, pf.RESOLVE_ADDRESSES_SQL),
    (pf.first_last_seen, pf.FIRST_LAST_SEEN_SQL),
    (pf.new_devices_per_day, pf.NEW_DEVICES_PER_DAY_SQL),
    (pf.capped_value_sets, pf.CAPPED_VALUE_SETS_SQL),
    (rel.lines_containing, rel.LINES_CONTAINING_SQL),
    (rel.tokenize_lines, rel.TOKENIZE_LINES_SQL),
    (rel.word_count, rel.WORD_COUNT_SQL),
    (rel.blank_line_metrics, rel.BLANK_LINE_METRICS_SQL),
    (rel.repeat_values, rel.REPEAT_VALUES_SQL),
    (rel.group_values, rel.GROUP_VALUES_SQL),
    (rel.cogroup_keys, rel.COGROUP_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, sf01, duck, job, sql):
    got = job(spark, sf01).collect()
    want = duck.execute(sql).fetchall()
    assert len(got) == len(want)
    assert bag(got) == bag(want)


def test_ordered_results_keep_order(spark, sf01, duck):
    got = [tuple(r) for r in rel.sort_by_key(spark, sf01).collect()]
    want = duck.execute(rel.SORT_BY_KEY_SQL).fetchall()
    assert got == [tuple(r) for r in want]
