"""Jobs about how people use the app and how devices and profiles hang together:
``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.jobs import events as event_jobs
from eventyard.jobs import profiles as profile_jobs
from eventyard.operators import layout
from eventyard.plans import events as ev
from eventyard.plans import health, links
from eventyard.plans import profiles as pf
from eventyard.plans import tags as tg
from eventyard.plans import warehouse as wh
from eventyard.plans import weblogs as wl
from eventyard.session import fresh_dir, load_table, prepare

DEVICE_BUCKETS = 16
LOCAL_OFFSET_SECONDS = 8 * 3600


def _timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ev.timed_events(ev.landed_fields(ev.decode_lines(load_table(spark, data_dir, "event_lines"))))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's starting devices go on to the car tab and then to a search
    within a week."""
    path = fresh_dir(spark, "funnel-events")
    steps = _timed_events(spark, data_dir)
    steps.where(F.col("type").isin(ev.FUNNEL_STEPS)).distinct().write.partitionBy("type").parquet(path)
    return ev.event_funnel(spark.read.schema("dvid string, at bigint, type string").parquet(path))


def tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tags people have together more often than chance would give."""
    prepare(spark)
    answers, _rejected = tg.parse_answers(load_table(spark, data_dir, "tag_responses"))
    return tg.tag_affinity(tg.explode_tags(answers))


def linked_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices in groups that share user accounts, so one person's devices can be treated as one."""
    prepare(spark)
    activity, _rejected = pf.activity_fields(load_table(spark, data_dir, "activity_lines"))
    return links.linked_devices(activity)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every device profile with the time it held."""
    return pf.profile_history(*profile_jobs.versioned_inputs(spark, data_dir))


def clicks_by_buying_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab clicks by the car-buying plan each device had stated at that time.

    Clicks and surveys are stored clustered by device alike, so putting them side by side
    moves no row again."""
    events = _timed_events(spark, data_dir).where(F.col("type").endswith("tab_click"))
    at = ((F.col("at") - LOCAL_OFFSET_SECONDS) * 1000).alias("at")
    clicks = events.groupBy("dvid", "type", at).agg(F.count("*").alias("n"))
    cells = load_table(spark, data_dir, "profile_cells").where(
        (F.col("family") == pf.CAR_FAMILY) & (F.col("qualifier") == pf.SURVEY_QUALIFIER) & F.col("value").isNotNull())
    surveys = cells.select(F.col("row_key").alias("dvid"), F.col("version").alias("at"), "seq",
                           pf.survey_answers(F.col("value"))["buyCarPlan"].alias("plan"))
    # Dealt by device before the write, so that each bucket is one file of a kind.
    timeline = layout.cluster_by_key(pf.device_timeline(clicks, surveys), "dvid", DEVICE_BUCKETS)
    timeline = layout.save_bucketed(timeline, "device_timeline", "dvid", DEVICE_BUCKETS, fresh_dir(spark, "timeline"), partition_by="kind")
    # Counted per device first, where the rows already are.
    per_device = pf.plans_at_clicks(timeline).groupBy("dvid", "buy_car_plan", "type").agg(F.sum("n").alias("n"))
    return per_device.groupBy("buy_car_plan", "type").agg(F.sum("n").alias("clicks"), F.count("*").alias("devices"))


def input_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """What came of every dated input each day, and how much of it is repeated, rejected or missing."""
    prepare(spark)
    tables = {name: load_table(spark, data_dir, name) for name in
              ["app_messages", "event_lines", "tag_responses", "address_lines", "activity_lines", "access_lines"]}
    own_day = F.col("day").cast("string")
    landed = pf.format_millis("batch_ms", fmt="yyyyMMdd")
    events = tables["event_lines"]
    return health.input_health({
        "app_messages": (tables["app_messages"], ev.rejected_envelopes(tables["app_messages"]), health.local_day("arrived_at")),
        "event_lines": (events, events.where(wh.event_hour(F.col("line"))["day"].isNull()), landed),
        "tag_responses": (tables["tag_responses"], tg.parse_answers(tables["tag_responses"])[1], own_day),
        "address_lines": (tables["address_lines"], pf.resolve_addresses(tables["address_lines"])[1], own_day),
        "activity_lines": (tables["activity_lines"], pf.activity_fields(tables["activity_lines"])[1], own_day),
        "access_lines": (tables["access_lines"], wl.parse_access_logs(tables["access_lines"])[1], health.local_day("arrived_at")),
    })


# DuckDB check SQL.
_TIMED = """
WITH f AS (SELECT string_split(CAST(line AS VARCHAR), '\\x09') AS f FROM event_lines),
e AS (SELECT f[8] AS dvid, f[3] AS type, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS ts FROM f
      WHERE len(f) >= 8 AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

EVENT_FUNNEL_SQL = _TIMED + """,
a AS (SELECT dvid, min(ts) AS t1 FROM e WHERE type = 'app_start' GROUP BY 1),
b AS (SELECT a.dvid, min(ts) AS t2 FROM a JOIN e USING (dvid)
      WHERE type = 'car_tab_click' AND ts BETWEEN t1 AND t1 + INTERVAL 168 HOUR GROUP BY 1),
c AS (SELECT a.dvid, min(ts) AS t3 FROM a JOIN b USING (dvid) JOIN e USING (dvid)
      WHERE type = 'search' AND ts BETWEEN t2 AND t1 + INTERVAL 168 HOUR GROUP BY 1),
d AS (SELECT strftime(t1, '%Y%m%d') AS day, count(*) AS n1, count(t2) AS n2, count(t3) AS n3
      FROM a LEFT JOIN b USING (dvid) LEFT JOIN c USING (dvid) GROUP BY 1)
SELECT day, 1::INTEGER AS step, 'app_start' AS type, n1::BIGINT AS devices, 1.0::DOUBLE AS rate FROM d
UNION ALL SELECT day, 2, 'car_tab_click', n2, n2::DOUBLE / n1 FROM d
UNION ALL SELECT day, 3, 'search', n3, n3::DOUBLE / n1 FROM d
"""

TAG_AFFINITY_SQL = profile_jobs.EXPLODE_TAGS_SQL.replace("SELECT user_id, code, weight FROM t WHERE error_code = 0", """,
u AS (SELECT DISTINCT user_id, code FROM t WHERE error_code = 0 AND user_id IS NOT NULL AND code IS NOT NULL),
c AS (SELECT code, count(*) AS n FROM u GROUP BY 1),
p AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS n FROM u a JOIN u b ON a.user_id = b.user_id AND a.code < b.code GROUP BY 1, 2)
SELECT code_a, code_b, x.n AS users_a, y.n AS users_b, p.n AS users_both,
       p.n::DOUBLE * (SELECT count(DISTINCT user_id) FROM u) / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN c x ON x.code = code_a JOIN c y ON y.code = code_b
""")

LINKED_DEVICES_SQL = """
WITH RECURSIVE f AS (SELECT string_split(line, chr(1)) AS f FROM activity_lines),
a AS (SELECT DISTINCT f[1] AS dvid, f[2] AS uid FROM f WHERE len(f) >= 6),
l AS (SELECT * FROM a WHERE uid NOT IN ('', 'null') AND dvid NOT IN ('', 'null', '00000000-0000-0000-0000-000000000000')),
n AS (SELECT DISTINCT x.dvid AS a, y.dvid AS b FROM l x JOIN l y USING (uid)),
r AS (SELECT a, b FROM n UNION SELECT r.a, n.b FROM r JOIN n ON r.b = n.a),
g AS (SELECT a AS dvid, min(b) AS group_id FROM r GROUP BY 1),
d AS (SELECT DISTINCT a.dvid, coalesce(group_id, a.dvid) AS group_id FROM a LEFT JOIN g USING (dvid)),
u AS (SELECT group_id, count(DISTINCT uid) AS users FROM l JOIN g USING (dvid) GROUP BY 1)
SELECT dvid, group_id, count(*) OVER (PARTITION BY group_id) AS devices, coalesce(users, 0) AS users
FROM d LEFT JOIN u USING (group_id)
"""

CLICKS_BY_BUYING_PLAN_SQL = _TIMED + """,
k AS (SELECT row_number() OVER () AS id, dvid, type, epoch_ms(ts - INTERVAL 8 HOUR) AS ms FROM e WHERE ends_with(type, 'tab_click')),
s AS (SELECT row_key, version, seq, list_filter(try(from_json(value, '[{"title":"VARCHAR","content":"VARCHAR"}]')),
        lambda x: x.title IS NOT NULL AND x.content IS NOT NULL AND contains(x.title, '购车计划'))[-1].content AS plan
      FROM profile_cells WHERE family = 'car' AND qualifier = 'info' AND value IS NOT NULL),
m AS (SELECT id, any_value(dvid) AS dvid, any_value(type) AS type, arg_max(struct_pack(v := plan), (version, seq)).v AS plan
      FROM k LEFT JOIN s ON row_key = dvid AND version <= ms GROUP BY id)
SELECT plan AS buy_car_plan, type, count(*) AS clicks, count(DISTINCT dvid) AS devices FROM m GROUP BY 1, 2
"""

PROFILE_HISTORY_SQL = profile_jobs.PROFILE_VALUES_SQL + """,
v AS (SELECT row_key AS dvid, qualifier AS attribute, version, arg_max(value, (seq, value)) AS value
      FROM puts WHERE value IS NOT NULL AND qualifier <> 'add_dt' GROUP BY 1, 2, 3),
c AS (SELECT *, lag(value) OVER (PARTITION BY dvid, attribute ORDER BY version) AS before FROM v)
SELECT dvid, attribute, value, version AS valid_from, lead(version) OVER (PARTITION BY dvid, attribute ORDER BY version) AS valid_to
FROM c WHERE value IS DISTINCT FROM before
"""
