"""Tag and device-profile jobs over the raw tables: ``fn(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.jobs import events as event_jobs
from eventyard.plans import profiles as pf
from eventyard.plans import tags as tg
from eventyard.session import fresh_dir, load_table, prepare, quarantine
from eventyard.sources.store import KeyedTable

# The day before the data's last day stands for "yesterday" in the nightly job.
NIGHTLY_DAY = 20260314
BACKFILL_START = 20260305
BACKFILL_END = 20260310
# Survey cells from 2026-03-01 (inclusive) to 2026-03-08 (exclusive), UTC.
SCAN_LO_MS = 1772323200000
SCAN_HI_MS = 1772928000000
# A new profile store gets one bucket per so many existing cells.
CELLS_PER_BUCKET = 5_000_000
HOT_DEVICE = "00000000-0000-0000-0000-000000000000"


def _answers(spark: SparkSession, data_dir: str, keep_rejects: bool = False) -> DataFrame:
    prepare(spark)
    accepted, rejected = tg.parse_answers(load_table(spark, data_dir, "tag_responses"))
    if keep_rejects:
        quarantine(rejected, "tag-answers")
    return accepted


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of every successful tag-service answer, with its weight text;
    answers that do not parse are kept apart."""
    return tg.explode_tags(_answers(spark, data_dir, keep_rejects=True)).select("user_id", "code", "weight")


def broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded tags labelled through the (size-checked, broadcast) dictionary."""
    tags = tg.explode_tags(_answers(spark, data_dir))
    labelled = tg.lookup_labels(tags, load_table(spark, data_dir, "tag_labels"))
    return labelled.select("user_id", "code", "weight", "label")


def tag_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: successful tag rows and distinct codes that have a label."""
    rows = broadcast_lookup(spark, data_dir)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tags"),
        F.count_distinct(F.when(F.col("label").isNotNull(), F.col("code"))).alias("labelled"),
    )


def demographic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic category columns of labels for every accepted answer."""
    return tg.demographic_tags(_answers(spark, data_dir), load_table(spark, data_dir, "tag_labels"))


def demographic_tags_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same categories in the legacy text form (each label ends in ',')."""
    return tg.demographic_tags(_answers(spark, data_dir), load_table(spark, data_dir, "tag_labels"),
                               raw_format=True)


def capped_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and attribute position, up to ten smallest distinct values."""
    prepare(spark)
    return pf.capped_value_sets(load_table(spark, data_dir, "attr_lines"))


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    rows, _rejected = pf.resolve_addresses(load_table(spark, data_dir, "address_lines"))
    return rows


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    rows, _rejected = pf.activity_fields(load_table(spark, data_dir, "activity_lines"))
    return rows


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city of every kept address line."""
    return _addresses(spark, data_dir)


def first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active day and latest attributes per device."""
    return pf.first_last_seen(_activity(spark, data_dir))


def new_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per first-active day and latest channel."""
    seen = first_last_seen(spark, data_dir)
    return seen.groupBy("add_dt", "cha").agg(F.count(F.lit(1)).alias("cnt"))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return load_table(spark, data_dir, "profile_cells")


def pivot_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of each device's newest car survey in six columns."""
    return pf.pivot_survey(_cells(spark, data_dir))


def survey_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per (question, answer) in their newest survey."""
    surveys = pivot_survey(spark, data_dir)
    stacked = ", ".join(f"'{c}', {c}" for c in pf.SURVEY_COLUMNS)
    long = surveys.selectExpr(f"stack({len(pf.SURVEY_COLUMNS)}, {stacked}) as (question, answer)")
    return long.where(F.col("answer").isNotNull()).groupBy("question", "answer").agg(
        F.count(F.lit(1)).alias("devices")
    )


def scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest survey cell per device within the first week of March 2026."""
    return pf.scan_cells(_cells(spark, data_dir), pf.CAR_FAMILY, pf.SURVEY_QUALIFIER,
                         SCAN_LO_MS, SCAN_HI_MS)


def earliest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's oldest stored survey cell (its value may be null)."""
    cells = _cells(spark, data_dir).where(
        (F.col("family") == pf.CAR_FAMILY) & (F.col("qualifier") == pf.SURVEY_QUALIFIER)
    )
    return pf.newest_cells(cells, earliest=True)


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored cells of one device (the busiest one)."""
    return _cells(spark, data_dir).where(F.col("row_key") == HOT_DEVICE)


def tab_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab clicks per province and type, by each device's latest address."""
    clicks = event_jobs.click_counts(spark, data_dir)
    province = pf.latest_province(_addresses(spark, data_dir))
    joined = clicks.join(province, "dvid", "left")
    return joined.groupBy("province", "type").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count_distinct("dvid").alias("devices")
    )


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices per day and OS, from the activity extracts."""
    activity = _activity(spark, data_dir)
    return activity.groupBy("day", "os").agg(F.count_distinct("dvid").alias("devices"))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profile column, how many merged profiles have a value."""
    profile = merge_profiles(spark, data_dir)
    stacked = ", ".join(f"'{c}', {c}" for c in pf.PROFILE_COLUMNS)
    long = profile.selectExpr(f"stack({len(pf.PROFILE_COLUMNS)}, {stacked}) as (column_name, value)")
    return long.groupBy("column_name").agg(
        F.count("value").alias("filled"), F.count(F.lit(1)).alias("profiles"))


def province_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per province and city of their latest resolved address."""
    addresses = _addresses(spark, data_dir)
    latest = addresses.groupBy("dvid").agg(
        F.max(F.struct("day", "line_no", "province", "cityname")).alias("_a"))
    return latest.groupBy(F.col("_a.province").alias("province"), F.col("_a.cityname").alias("cityname")).agg(
        F.count(F.lit(1)).alias("devices"))


def activity_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells put by activity lines: uid, cha, os, av and last_dt."""
    return pf.activity_cells(_activity(spark, data_dir), with_first_day=False)


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply activity puts to a table of all stored cells, rewriting only the buckets of the
    devices put, and read it back."""
    table = KeyedTable(spark, fresh_dir(spark, "cells"), "row_key", pf.CELL_SCHEMA)
    cells = _cells(spark, data_dir)
    table.replace(pf.upsert_cells(cells.limit(0), cells))
    table.merge(activity_puts(spark, data_dir), pf.upsert_cells)
    return table.read()


def _updates(spark: SparkSession, data_dir: str, start: int | None, end: int | None) -> DataFrame:
    """Versioned address, activity and survey updates of days ``start..end``."""
    cells = _cells(spark, data_dir)
    addresses = _addresses(spark, data_dir)
    activity = _activity(spark, data_dir)
    if start is not None or end is not None:
        lo, hi = start or 0, end or 99991231
        addresses = addresses.where(F.col("day").between(lo, hi))
        activity = activity.where(F.col("day").between(lo, hi))
        cells = cells.where(pf.survey_day(F.col("version")).between(lo, hi))
    return pf.versioned_updates(addresses, activity, pf.pivot_survey(cells, per_day=True))


def _stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile store's user cells as partial versioned profiles."""
    return pf.versioned_cells(_cells(spark, data_dir).where(F.col("family") == pf.USER_FAMILY))


def versioned_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All that profiles are merged from: the store's user cells and the updates of all days."""
    return _stored_values(spark, data_dir), _updates(spark, data_dir, None, None)


def _merged(spark: SparkSession, data_dir: str, root: str | None, updates: DataFrame, *before: DataFrame) -> DataFrame:
    """Profiles after ``updates``, kept in the table at ``root`` or else in a new one.

    A standing table has the buckets of updated devices rewritten. A new one is written once,
    from one aggregate over the user cells, the updates ``before`` and ``updates``."""
    size = _cells(spark, data_dir).count() // CELLS_PER_BUCKET
    table = KeyedTable(spark, root or fresh_dir(spark, "profiles"), "dvid", pf.PROFILE_SCHEMA, buckets=max(16, size))
    if table.is_new:
        table.replace(pf.newest_values(_stored_values(spark, data_dir), *before, updates))
    else:
        table.merge(pf.newest_values(updates), pf.newest_values)
    return pf.plain_profile(table.read())


def merge_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All days of updates merged into one profile per device. ``root`` names a standing
    table that is kept between runs."""
    return backfill_profiles(spark, data_dir, None, None, root)


def backfill_profiles(spark: SparkSession, data_dir: str, start: int | None = BACKFILL_START,
                      end: int | None = BACKFILL_END, root: str | None = None) -> DataFrame:
    """Updates of an inclusive day range applied in one run."""
    return _merged(spark, data_dir, root, _updates(spark, data_dir, start, end))


def daily_profile_refresh(spark: SparkSession, data_dir: str, day: int = NIGHTLY_DAY,
                          root: str | None = None) -> DataFrame:
    """The nightly refresh: one day's updates merged into the profiles."""
    return backfill_profiles(spark, data_dir, day, day, root)


def profile_snapshot_increment(spark: SparkSession, data_dir: str, day: int = NIGHTLY_DAY,
                               root: str | None = None) -> DataFrame:
    """One day's updates merged into the snapshot of all days before it.

    The first run at ``root`` makes that snapshot; later runs find it there, read only the
    lines and cells of their own day, and a repeated run changes nothing."""
    updates, before = _updates(spark, data_dir, day, day), _updates(spark, data_dir, None, day - 1)
    return _merged(spark, data_dir, root, updates, before)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-active day, how many of its new devices were active so many days later."""
    return pf.device_retention(_activity(spark, data_dir))


def device_portraits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device for targeting: its merged profile, demographic labels and tab clicks."""
    profile = merge_profiles(spark, data_dir)
    tags = tg.explode_tags(_answers(spark, data_dir))
    clicks = event_jobs.click_counts(spark, data_dir).groupBy("dvid").agg(F.sum("cnt").alias("tab_clicks"))
    labelled = tg.user_labels(tags, load_table(spark, data_dir, "tag_labels"), profile)
    return labelled.join(clicks, "dvid", "left").fillna(0, ["tab_clicks"])


# DuckDB check SQL.
RESOLVE_ADDRESSES_SQL = """
WITH s AS (
  SELECT day, line_no, split_part(line, chr(1), 1) AS dvid, substr(line, strpos(line, chr(1)) + 1) AS addr
  FROM address_lines WHERE strpos(line, chr(1)) > 0),
k AS (SELECT day, line_no, dvid, substr(addr, 3) AS r FROM s WHERE starts_with(addr, '中国') AND length(addr) > 5),
p AS (
  SELECT day, line_no, dvid, r,
    (starts_with(r, '北京市') OR starts_with(r, '天津市') OR starts_with(r, '上海市') OR starts_with(r, '重庆市')
     OR starts_with(r, '香港特别行政区') OR starts_with(r, '澳门特别行政区')) AS city_level,
    CASE WHEN starts_with(r, '内蒙古自治区') THEN '内蒙古' WHEN starts_with(r, '广西壮族自治区') THEN '广西'
         WHEN starts_with(r, '西藏自治区') THEN '西藏' WHEN starts_with(r, '宁夏回族自治区') THEN '宁夏'
         WHEN starts_with(r, '新疆维吾尔自治区') THEN '新疆' WHEN starts_with(r, '黑龙江省') THEN '黑龙江' END AS named,
    CASE WHEN starts_with(r, '内蒙古自治区') THEN substr(r, 7) WHEN starts_with(r, '广西壮族自治区') THEN substr(r, 8)
         WHEN starts_with(r, '西藏自治区') THEN substr(r, 6) WHEN starts_with(r, '宁夏回族自治区') THEN substr(r, 8)
         WHEN starts_with(r, '新疆维吾尔自治区') THEN substr(r, 9) WHEN starts_with(r, '黑龙江省') THEN substr(r, 5)
         WHEN substr(r, 3, 1) = '省' THEN substr(r, 4) ELSE substr(r, 3) END AS city_text
  FROM k)
SELECT day, line_no, dvid,
  CASE WHEN city_level THEN substr(r, 1, 2) WHEN named IS NOT NULL THEN named ELSE substr(r, 1, 2) END AS province,
  CASE WHEN city_level THEN substr(r, 1, 2)
       ELSE regexp_replace(city_text, '(?s)(市|地区|盟|自治州).*$', '') END AS cityname
FROM p
"""

FIRST_LAST_SEEN_SQL = """
WITH f AS (SELECT day, line_no, string_split(line, chr(1)) AS f FROM activity_lines),
g AS (SELECT day, line_no, f[1] AS dvid, f[2] AS uid, f[3] AS cha, f[5] AS os, f[6] AS av FROM f WHERE len(f) >= 6)
SELECT dvid,
  strftime(strptime(min(day)::VARCHAR, '%Y%m%d'), '%Y-%m-%d') AS add_dt,
  strftime(strptime(max(day)::VARCHAR, '%Y%m%d'), '%Y-%m-%d') AS last_dt,
  arg_max(uid, (day, line_no)) AS uid, arg_max(cha, (day, line_no)) AS cha,
  arg_max(os, (day, line_no)) AS os, arg_max(av, (day, line_no)) AS av
FROM g GROUP BY dvid
"""

NEW_DEVICES_PER_DAY_SQL = f"""
WITH s AS ({FIRST_LAST_SEEN_SQL})
SELECT add_dt, cha, count(*)::BIGINT AS cnt FROM s GROUP BY add_dt, cha
"""

CAPPED_VALUE_SETS_SQL = r"""
WITH l AS (SELECT regexp_replace(line, '	+\z', '') AS t FROM attr_lines WHERE strpos(line, chr(9)) > 0),
f AS (SELECT string_split(t, chr(9)) AS f FROM l WHERE t <> ''),
v AS (SELECT DISTINCT f[1] AS dvid, (i - 1)::INTEGER AS position, f[i] AS value
      FROM f, range(2, len(f) + 1) AS r(i)),
k AS (SELECT *, row_number() OVER (PARTITION BY dvid, position ORDER BY value) AS rn FROM v)
SELECT dvid, position, string_agg(value, ',' ORDER BY value) AS value_list FROM k WHERE rn <= 10 GROUP BY 1, 2
"""

_ANSWERS = r"""
WITH a AS (
  SELECT row_number() OVER () AS rid, body, CASE WHEN json_valid(body) THEN body END AS doc FROM tag_responses),
b AS (
  SELECT rid, doc, json_extract_string(doc, '$.error_code') AS ec, json_extract_string(doc, '$.userId') AS user_id,
         json_type(doc, '$.tags') AS tt FROM a),
ok AS (
  SELECT rid, CAST(ec AS INTEGER) AS error_code, user_id, json_extract(doc, '$.tags[*]') AS tags
  FROM b WHERE regexp_matches(ec, '^-?\d+$') AND tt = 'ARRAY'),
t AS (
  SELECT rid, error_code, user_id, i AS pos, json_extract_string(tags[i], '$.code') AS code,
         CASE WHEN json_type(tags[i], '$.weight') IS NULL THEN '-1'
              WHEN json_type(tags[i], '$.weight') = 'NULL' THEN NULL
              WHEN json_type(tags[i], '$.weight') = 'VARCHAR' THEN json_extract_string(tags[i], '$.weight')
              ELSE json_extract(tags[i], '$.weight')::VARCHAR END AS weight
  FROM ok, range(1, len(tags) + 1) AS g(i))
"""
EXPLODE_TAGS_SQL = _ANSWERS + "SELECT user_id, code, weight FROM t WHERE error_code = 0"
BROADCAST_LOOKUP_SQL = _ANSWERS + """
SELECT user_id, t.code, weight, l.label FROM t LEFT JOIN tag_labels l ON t.code = l.code WHERE error_code = 0
"""
TAG_USER_PROFILES_SQL = _ANSWERS + """
SELECT user_id, count(*)::BIGINT AS tags, count(DISTINCT CASE WHEN l.label IS NOT NULL THEN t.code END)::BIGINT AS labelled
FROM t LEFT JOIN tag_labels l ON t.code = l.code WHERE error_code = 0 GROUP BY user_id
"""
_CATEGORY = """CASE
  WHEN t.code IN ('010qqq00', '010qqw00', '010qqe00', '010qqt00', '010qqy00') THEN 'age'
  WHEN t.code IN ('010qwq00', '010qww00') THEN 'sex'
  WHEN t.code IN ('010qeq00', '010qew00', '010qee00', '010qer00', '010qet00', '010qey00') THEN 'parent'
  WHEN t.code IN ('010qtq00', '010qte00') THEN 'marriage'
  WHEN t.code IN ('010qtu00', '010qty00', '010qtt00') THEN 'emotion' END"""


def _demographic_sql(raw: bool) -> str:
    def col(name: str) -> str:
        if raw:
            return (f"coalesce(max(CASE WHEN cat = '{name}' THEN raw END), '') AS {name}")
        return f"coalesce(max(CASE WHEN cat = '{name}' THEN joined END), '-') AS {name}"
    return _ANSWERS + f""",
c AS (SELECT rid, {_CATEGORY} AS cat, pos, coalesce(l.label, 'null') AS label
      FROM t LEFT JOIN tag_labels l ON t.code = l.code),
j AS (SELECT rid, cat, string_agg(label, ',' ORDER BY pos) AS joined,
             string_agg(label || ',', '' ORDER BY pos) AS raw FROM c WHERE cat IS NOT NULL GROUP BY rid, cat)
SELECT ok.error_code, ok.user_id, {', '.join(col(n) for n in ['age', 'sex', 'parent', 'marriage', 'emotion'])}
FROM ok LEFT JOIN j ON ok.rid = j.rid GROUP BY ok.rid, ok.error_code, ok.user_id
"""


DEMOGRAPHIC_TAGS_SQL = _demographic_sql(False)
DEMOGRAPHIC_TAGS_RAW_SQL = _demographic_sql(True)

SCAN_CELLS_SQL = """
SELECT row_key, arg_max(version, (version, seq)) AS version, arg_max(seq, (version, seq)) AS seq, arg_max(value, (version, seq)) AS value
FROM profile_cells
WHERE family = 'car' AND qualifier = 'info' AND value IS NOT NULL
  AND version >= 1772323200000 AND version < 1772928000000
GROUP BY row_key
"""
EARLIEST_PER_KEY_SQL = """
SELECT row_key, arg_min(version, (version, seq)) AS version, arg_min(seq, (version, seq)) AS seq,
       arg_min_null(value, (version, seq)) AS value
FROM profile_cells WHERE family = 'car' AND qualifier = 'info' GROUP BY row_key
"""
LOOKUP_KEY_SQL = """
SELECT row_key, family, qualifier, version, seq, value FROM profile_cells
WHERE row_key = '00000000-0000-0000-0000-000000000000'
"""
_SURVEYS = """
WITH n AS (
  SELECT row_key, arg_max(version, (version, seq)) AS version, arg_max(value, (version, seq)) AS value
  FROM profile_cells WHERE family = 'car' AND qualifier = 'info' AND value IS NOT NULL GROUP BY row_key),
p AS (
  SELECT row_key, version,
    list_filter(try(from_json(value, '[{"title":"VARCHAR","content":"VARCHAR"}]')),
                lambda x: x.title IS NOT NULL AND x.content IS NOT NULL) AS items FROM n),
s AS (
  SELECT row_key AS dvid,
    strftime(make_timestamp(version * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS dt,
    list_filter(items, lambda x: contains(x.title, '您目前的情况'))[-1].content AS haveCar,
    list_filter(items, lambda x: contains(x.title, '购车计划'))[-1].content AS buyCarPlan,
    list_filter(items, lambda x: contains(x.title, '价位'))[-1].content AS carPrice,
    list_filter(items, lambda x: contains(x.title, '购车方式是') AND NOT contains(x.title, '价位'))[-1].content AS buyCarMethod,
    list_filter(items, lambda x: contains(x.title, '车型'))[-1].content AS favoriteCarModel,
    list_filter(items, lambda x: contains(x.title, '置换'))[-1].content AS ifReplace
  FROM p)
"""
PIVOT_SURVEY_SQL = _SURVEYS + "SELECT * FROM s"
SURVEY_ANSWER_COUNTS_SQL = _SURVEYS + """
SELECT question, answer, count(*)::BIGINT AS devices FROM (
  UNPIVOT s ON haveCar, buyCarPlan, carPrice, buyCarMethod, favoriteCarModel, ifReplace
  INTO NAME question VALUE answer) WHERE answer IS NOT NULL GROUP BY 1, 2
"""

_PROFILE_COLUMNS = ["province", "cityname", "add_dt", "last_dt", "uid", "cha", "os", "av", "dt",
                    "haveCar", "buyCarPlan", "carPrice", "buyCarMethod", "favoriteCarModel", "ifReplace"]


def _profile_sql(start: int | None = None, end: int | None = None) -> str:
    in_range = "TRUE" if start is None else f"day BETWEEN {start} AND {end}"
    survey_day = "CAST(strftime(make_timestamp(version * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS INTEGER)"
    survey_range = "TRUE" if start is None else f"{survey_day} BETWEEN {start} AND {end}"
    addresses = RESOLVE_ADDRESSES_SQL.strip()
    answers = ", ".join(
        f"list_filter(items, lambda x: {cond})[-1].content AS {name}" for name, cond in [
            ("haveCar", "contains(x.title, '您目前的情况')"), ("buyCarPlan", "contains(x.title, '购车计划')"),
            ("carPrice", "contains(x.title, '价位')"),
            ("buyCarMethod", "contains(x.title, '购车方式是') AND NOT contains(x.title, '价位')"),
            ("favoriteCarModel", "contains(x.title, '车型')"), ("ifReplace", "contains(x.title, '置换')")])
    picks = ", ".join(f"max(CASE WHEN qualifier = '{q}' THEN value END) AS {q}" for q in _PROFILE_COLUMNS)
    return f"""
WITH addr AS ({addresses}),
act AS (
  SELECT day, line_no, f[1] AS dvid, f[2] AS uid, f[3] AS cha, f[5] AS os, f[6] AS av,
         epoch_ms(strptime(day::VARCHAR, '%Y%m%d')) AS ms,
         strftime(strptime(day::VARCHAR, '%Y%m%d'), '%Y-%m-%d') AS day_text
  FROM (SELECT day, line_no, string_split(line, chr(1)) AS f FROM activity_lines) WHERE len(f) >= 6),
sv AS (
  SELECT row_key, arg_max(version, (version, seq)) AS version, arg_max(seq, (version, seq)) AS seq,
         arg_max(value, (version, seq)) AS value
  FROM profile_cells
  WHERE family = 'car' AND qualifier = 'info' AND value IS NOT NULL AND {survey_range}
  GROUP BY row_key, {survey_day}),
sp AS (
  SELECT row_key, version, seq,
         strftime(make_timestamp(version * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS dt,
         list_filter(try(from_json(value, '[{{"title":"VARCHAR","content":"VARCHAR"}}]')),
                     lambda x: x.title IS NOT NULL AND x.content IS NOT NULL) AS items
  FROM sv),
sa AS (SELECT row_key, version, seq, dt, {answers} FROM sp),
puts AS (
  SELECT row_key, qualifier, version, seq, value FROM profile_cells WHERE family = 'user'
  UNION ALL SELECT dvid, 'province', epoch_ms(strptime(day::VARCHAR, '%Y%m%d')), line_no, province FROM addr WHERE {in_range}
  UNION ALL SELECT dvid, 'cityname', epoch_ms(strptime(day::VARCHAR, '%Y%m%d')), line_no, cityname FROM addr WHERE {in_range}
  UNION ALL SELECT dvid, 'uid', ms, line_no, uid FROM act WHERE {in_range}
  UNION ALL SELECT dvid, 'cha', ms, line_no, cha FROM act WHERE {in_range}
  UNION ALL SELECT dvid, 'os', ms, line_no, os FROM act WHERE {in_range}
  UNION ALL SELECT dvid, 'av', ms, line_no, av FROM act WHERE {in_range}
  UNION ALL SELECT dvid, 'last_dt', ms, line_no, day_text FROM act WHERE {in_range}
  UNION ALL SELECT dvid, 'add_dt', epoch_ms(TIMESTAMP '2070-01-01') - ms, line_no, day_text FROM act WHERE {in_range}
  UNION ALL SELECT row_key, 'dt', version, seq, dt FROM sa
  UNION ALL SELECT row_key, 'haveCar', version, seq, haveCar FROM sa
  UNION ALL SELECT row_key, 'buyCarPlan', version, seq, buyCarPlan FROM sa
  UNION ALL SELECT row_key, 'carPrice', version, seq, carPrice FROM sa
  UNION ALL SELECT row_key, 'buyCarMethod', version, seq, buyCarMethod FROM sa
  UNION ALL SELECT row_key, 'favoriteCarModel', version, seq, favoriteCarModel FROM sa
  UNION ALL SELECT row_key, 'ifReplace', version, seq, ifReplace FROM sa),
newest AS (
  SELECT row_key, qualifier, arg_max(value, (version, seq, value)) AS value FROM puts
  WHERE value IS NOT NULL AND qualifier IN ({", ".join(f"'{q}'" for q in _PROFILE_COLUMNS)})
  GROUP BY row_key, qualifier)
SELECT row_key AS dvid, {picks} FROM newest GROUP BY row_key
"""


MERGE_PROFILES_SQL = _profile_sql()
# The values a profile is merged from, as the common table ``puts``.
PROFILE_VALUES_SQL = MERGE_PROFILES_SQL.partition(",\nnewest AS (")[0]
BACKFILL_PROFILES_SQL = _profile_sql(BACKFILL_START, BACKFILL_END)
DAILY_PROFILE_REFRESH_SQL = _profile_sql(NIGHTLY_DAY, NIGHTLY_DAY)

PROFILE_SNAPSHOT_INCREMENT_SQL = _profile_sql(0, NIGHTLY_DAY)

DEVICE_RETENTION_SQL = """
WITH f AS (SELECT strptime(day::VARCHAR, '%Y%m%d')::DATE AS day, string_split(line, chr(1)) AS f FROM activity_lines),
a AS (SELECT DISTINCT f[1] AS dvid, day FROM f WHERE len(f) >= 6),
c AS (SELECT dvid, min(day) AS first FROM a GROUP BY dvid),
n AS (SELECT first, count(*)::BIGINT AS cohort_size FROM c GROUP BY first)
SELECT strftime(first, '%Y-%m-%d') AS add_dt, (a.day - first)::INTEGER AS days_after, count(*)::BIGINT AS devices,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS rate
FROM a JOIN c USING (dvid) JOIN n USING (first) GROUP BY 1, 2
"""

DEVICE_PORTRAITS_SQL = _ANSWERS + f""",
p AS ({MERGE_PROFILES_SQL}),
k AS (SELECT DISTINCT user_id, {_CATEGORY} AS cat, coalesce(l.label, 'null') AS label
      FROM t LEFT JOIN tag_labels l ON t.code = l.code WHERE error_code = 0 AND user_id NOT IN ('', 'null')),
m AS (SELECT DISTINCT dvid, cat, label FROM (
        SELECT p.dvid, cat, label FROM p JOIN k ON p.dvid = k.user_id
        UNION ALL SELECT p.dvid, cat, label FROM p JOIN k ON p.uid = k.user_id) WHERE cat IS NOT NULL),
j AS (SELECT dvid, cat, string_agg(label, ',' ORDER BY label) AS joined FROM m GROUP BY dvid, cat),
c AS (SELECT dvid, sum(cnt)::BIGINT AS cnt FROM ({event_jobs.TAB_CLICK_COUNTS_SQL}) GROUP BY dvid)
SELECT p.*, """ + ", ".join(
    f"coalesce((SELECT joined FROM j WHERE j.dvid = p.dvid AND cat = '{name}'), '-') AS {name}"
    for name in ["age", "sex", "parent", "marriage", "emotion"]) + """,
  coalesce(c.cnt, 0) AS tab_clicks
FROM p LEFT JOIN c ON p.dvid = c.dvid
"""

UPSERT_CELLS_SQL = """
WITH act AS (
  SELECT line_no, f[1] AS dvid, f[2] AS uid, f[3] AS cha, f[5] AS os, f[6] AS av,
         epoch_ms(strptime(day::VARCHAR, '%Y%m%d')) AS ms,
         strftime(strptime(day::VARCHAR, '%Y%m%d'), '%Y-%m-%d') AS day_text
  FROM (SELECT day, line_no, string_split(line, chr(1)) AS f FROM activity_lines) WHERE len(f) >= 6),
cells AS (
  SELECT row_key, family, qualifier, version, seq, value FROM profile_cells
  UNION ALL SELECT dvid, 'user', 'uid', ms, line_no, uid FROM act
  UNION ALL SELECT dvid, 'user', 'cha', ms, line_no, cha FROM act
  UNION ALL SELECT dvid, 'user', 'os', ms, line_no, os FROM act
  UNION ALL SELECT dvid, 'user', 'av', ms, line_no, av FROM act
  UNION ALL SELECT dvid, 'user', 'last_dt', ms, line_no, day_text FROM act)
SELECT row_key, family, qualifier, arg_max(version, (version, seq, value)) AS version,
       arg_max(seq, (version, seq, value)) AS seq, arg_max(value, (version, seq, value)) AS value
FROM cells WHERE value IS NOT NULL GROUP BY row_key, family, qualifier
"""

TAB_CLICKS_BY_PROVINCE_SQL = f"""
WITH clicks AS ({event_jobs.TAB_CLICK_COUNTS_SQL}),
addr AS ({RESOLVE_ADDRESSES_SQL}),
prov AS (SELECT dvid, arg_max(province, (day, line_no)) AS province FROM addr GROUP BY dvid)
SELECT p.province, c.type, sum(c.cnt)::BIGINT AS cnt, count(DISTINCT c.dvid)::BIGINT AS devices
FROM clicks c LEFT JOIN prov p ON c.dvid = p.dvid GROUP BY 1, 2
"""

DAILY_ACTIVE_DEVICES_SQL = """
WITH f AS (SELECT day, string_split(line, chr(1)) AS f FROM activity_lines)
SELECT day, f[5] AS os, count(DISTINCT f[1])::BIGINT AS devices FROM f WHERE len(f) >= 6 GROUP BY 1, 2
"""
_COVERAGE_ROWS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM p" for c in _PROFILE_COLUMNS)
PROFILE_COVERAGE_SQL = f"""
WITH p AS ({MERGE_PROFILES_SQL}),
u AS ({_COVERAGE_ROWS})
SELECT column_name, count(value)::BIGINT AS filled, count(*)::BIGINT AS profiles FROM u GROUP BY 1
"""

PROVINCE_DEVICE_COUNTS_SQL = f"""
WITH addr AS ({RESOLVE_ADDRESSES_SQL}),
l AS (SELECT dvid, arg_max(province, (day, line_no, province, cityname)) AS province,
             arg_max(cityname, (day, line_no, province, cityname)) AS cityname FROM addr GROUP BY dvid)
SELECT province, cityname, count(*)::BIGINT AS devices FROM l GROUP BY 1, 2
"""
