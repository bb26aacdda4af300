"""Device profiles: attribute sets, addresses, first/last activity, car surveys,
and the merge of all of them into one versioned profile per device.

The profile store is a table of cells ``(row_key, family, qualifier, version,
seq, value)``; the highest ``(version, seq)`` of a cell wins. Each daily input
becomes cells with versions taken from the data, so merging is a single
``max`` aggregate per cell: it is independent of load order and repeats, and a
range of days merges in one job exactly as the days would one after another.
Every per-device reduction is a partial-then-final aggregate (``max`` of a
struct), never a window over a device, so a device with a third of all rows
costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.dates import day_start_millis, format_day, format_millis, reverse_version
from eventyard.functions.strings import split_fields, split_head, split_java

ADDRESS_SEP = "\x01"
ACTIVITY_SEP = "\x01"
ACTIVITY_FIELDS = ["dvid", "uid", "cha", "unused", "os", "av"]

# Address rules: text after the country prefix that names a municipality or
# special administrative region; province and city are its first two characters.
COUNTRY_PREFIX = "中国"
MIN_ADDRESS_LENGTH = 5
CITY_LEVEL_PREFIXES = ["北京市", "天津市", "上海市", "重庆市", "香港特别行政区", "澳门特别行政区"]
# Autonomous regions and the one three-character province: (prefix, province).
NAMED_PROVINCE_PREFIXES = [
    ("内蒙古自治区", "内蒙古"),
    ("广西壮族自治区", "广西"),
    ("西藏自治区", "西藏"),
    ("宁夏回族自治区", "宁夏"),
    ("新疆维吾尔自治区", "新疆"),
    ("黑龙江省", "黑龙江"),
]
PROVINCE_SUFFIX = "省"
# The city name ends before the earliest of these suffixes.
CITY_SUFFIXES = ["市", "地区", "盟", "自治州"]

# Survey answer columns and the title text that routes an answer to each.
SURVEY_RULES = [
    ("haveCar", "您目前的情况", None),
    ("buyCarPlan", "购车计划", None),
    ("carPrice", "价位", None),
    ("buyCarMethod", "购车方式是", "价位"),
    ("favoriteCarModel", "车型", None),
    ("ifReplace", "置换", None),
]
SURVEY_COLUMNS = [c for c, _, _ in SURVEY_RULES]
SURVEY_SCHEMA = "array<struct<title:string,content:string>>"
SURVEY_OFFSET = "+08:00"

USER_FAMILY = "user"
CAR_FAMILY = "car"
SURVEY_QUALIFIER = "info"
PROFILE_COLUMNS = [
    "province", "cityname", "add_dt", "last_dt", "uid", "cha", "os", "av",
    "dt", *SURVEY_COLUMNS,
]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "seq", "value"]
CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, seq bigint, value string"


# ---------------------------------------------------------------- attributes

def capped_value_sets(lines: DataFrame, n: int = 10, column: str = "line",
                      sep: str = "\t") -> DataFrame:
    """Per (dvid, position): the at most ``n`` smallest distinct values, sorted
    by code point and joined by ','.

    A line is a key then values, split like ``String.split`` (trailing empty
    values dropped). Distinct values are found first (a partial aggregate), then
    a per-group limit keeps ``n`` per task before the final shuffle, so a device
    with many distinct values never gathers more than ``n`` per task.
    """
    fields = split_java(F.col(column), sep)
    values = lines.where(F.instr(column, sep) > 0).select(
        F.get(fields, 0).alias("dvid"),
        F.posexplode(F.slice(fields, 2, F.size(fields))).alias("pos", "value"),
    )
    distinct = values.select("dvid", (F.col("pos") + 1).cast("int").alias("position"), "value").distinct()
    w = Window.partitionBy("dvid", "position").orderBy("value")
    kept = distinct.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return kept.groupBy("dvid", "position").agg(
        F.array_join(F.array_sort(F.collect_list("value")), ",").alias("value_list")
    )


# ---------------------------------------------------------------- addresses

def _province_and_city(rest: Column) -> tuple[Column, Column]:
    first_two = F.substring(rest, 1, 2)
    province = F.when(F.lit(False), F.lit(None))
    city_text = F.when(F.lit(False), F.lit(None))
    for prefix in CITY_LEVEL_PREFIXES:
        hit = rest.startswith(prefix)
        province = province.when(hit, first_two)
        city_text = city_text.when(hit, first_two)
    for prefix, name in NAMED_PROVINCE_PREFIXES:
        hit = rest.startswith(prefix)
        province = province.when(hit, F.lit(name))
        city_text = city_text.when(hit, F.substring(rest, len(prefix) + 1, 1 << 30))
    third_is_suffix = F.substring(rest, 3, 1) == PROVINCE_SUFFIX
    province = province.otherwise(first_two)
    city_text = city_text.when(third_is_suffix, F.substring(rest, 4, 1 << 30)).otherwise(
        F.substring(rest, 3, 1 << 30)
    )
    is_city_level = F.lit(False)
    for prefix in CITY_LEVEL_PREFIXES:
        is_city_level = is_city_level | rest.startswith(prefix)
    suffixes = "|".join(CITY_SUFFIXES)
    city = F.when(is_city_level, city_text).otherwise(
        F.regexp_replace(city_text, f"(?s)({suffixes}).*$", "")
    )
    return province, city


def resolve_addresses(lines: DataFrame, column: str = "line",
                      keep: Sequence[str] = ("day", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Address lines ``dvid \\x01 address`` -> (day, line_no, dvid, province,
    cityname) and the lines without a separator.

    Only addresses starting with the country prefix and longer than five
    characters are kept; the province and city come from the rule lists above.
    """
    dvid, address = split_head(F.col(column), ADDRESS_SEP)
    staged = lines.select(*keep, F.col(column).alias("_line"), dvid.alias("dvid"), address.alias("_addr"))
    rejected = staged.where(F.col("_addr").isNull()).select(*keep, F.col("_line").alias(column))
    kept = staged.where(
        F.col("_addr").startswith(COUNTRY_PREFIX) & (F.length("_addr") > MIN_ADDRESS_LENGTH)
    )
    rest = F.substring(F.col("_addr"), len(COUNTRY_PREFIX) + 1, 1 << 30)
    province, city = _province_and_city(rest)
    return kept.select(*keep, "dvid", province.alias("province"), city.alias("cityname")), rejected


def latest_province(addresses: DataFrame) -> DataFrame:
    """Each device's province from its address row of greatest (day, line_no)."""
    return addresses.groupBy("dvid").agg(
        F.max(F.struct("day", "line_no", "province"))["province"].alias("province")
    )


# ---------------------------------------------------------------- activity

def activity_fields(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """Activity lines -> (day, line_no, dvid, uid, cha, os, av) and rejects.

    Fields are separated by ``\\x01`` with empty fields kept; lines with fewer
    than six fields are rejected."""
    f = split_fields(column, ACTIVITY_SEP)
    staged = lines.withColumn("_f", f)
    ok = F.size("_f") >= len(ACTIVITY_FIELDS)
    rows = staged.where(ok).select(
        "day", "line_no",
        *[F.get("_f", i).alias(name) for i, name in enumerate(ACTIVITY_FIELDS) if name != "unused"],
    )
    return rows, staged.where(~ok).drop("_f")


def first_last_seen(activity: DataFrame) -> DataFrame:
    """Per device: first and last active day (yyyy-MM-dd) and the uid, channel,
    OS and version of the line with the greatest (day, line_no)."""
    agg = activity.groupBy("dvid").agg(
        F.min("day").alias("_first"),
        F.max(F.struct("day", "line_no", "uid", "cha", "os", "av")).alias("_last"),
    )
    return agg.select(
        "dvid",
        format_day("_first").alias("add_dt"),
        format_day(F.col("_last.day")).alias("last_dt"),
        *[F.col(f"_last.{c}").alias(c) for c in ["uid", "cha", "os", "av"]],
    )


# ---------------------------------------------------------------- cells

def newest_cells(cells: DataFrame, by: Sequence[str] = ("row_key",),
                 earliest: bool = False) -> DataFrame:
    """Per ``by`` group, the cell with the greatest (or least) (version, seq).
    Copies of a cell share ``seq``, so the pick is deterministic."""
    pick = F.min if earliest else F.max
    agg = cells.groupBy(*by).agg(pick(F.struct("version", "seq", "value")).alias("_c"))
    return agg.select(*by, "_c.version", "_c.seq", "_c.value")


def scan_cells(cells: DataFrame, family: str, qualifier: str,
               lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Newest non-null version of one column per row key with version in
    ``[lo, hi)``. The filter runs before the aggregate and reaches the scan."""
    cond = (F.col("family") == family) & (F.col("qualifier") == qualifier) & F.col("value").isNotNull()
    if lo is not None:
        cond &= F.col("version") >= lo
    if hi is not None:
        cond &= F.col("version") < hi
    return newest_cells(cells.where(cond))


def upsert_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Column-level puts: per (row_key, family, qualifier) the non-null value
    of greatest (version, seq). Cells with only null values are absent."""
    both = cells.select(*CELL_COLUMNS).unionByName(updates.select(*CELL_COLUMNS))
    return newest_cells(both.where(F.col("value").isNotNull()), ("row_key", "family", "qualifier"))


# ---------------------------------------------------------------- surveys

def survey_answers(value: Column) -> dict[str, Column]:
    """Route survey items ``[{title, content}]`` to the answer columns; the last
    matching item wins and items lacking a title or content are skipped."""
    # The end mark is lost if anything but one JSON array stands before it.
    parsed = F.from_json(F.concat(F.lit('{"items":'), value, F.lit(',"end":1}')), f"items {SURVEY_SCHEMA}, end int")
    items = F.filter(
        F.when(parsed["end"] == 1, parsed["items"]),
        lambda x: x["title"].isNotNull() & x["content"].isNotNull(),
    )
    out = {}
    for column, needle, unless in SURVEY_RULES:
        out[column] = F.try_element_at(F.filter(items, _title_rule(needle, unless)), F.lit(-1))["content"]
    return out


def _title_rule(needle: str, unless: str | None):
    def rule(x):
        hit = x["title"].contains(needle)
        return hit & ~x["title"].contains(unless) if unless else hit
    return rule


def pivot_survey(cells: DataFrame, per_day: bool = False) -> DataFrame:
    """Each device's newest car survey as (dvid, dt, six answers), or with
    ``per_day`` the newest per device and UTC+8 day, with version and seq.

    ``dt`` is the cell version in UTC+8 and is present even without answers."""
    surveys = cells.where(
        (F.col("family") == CAR_FAMILY) & (F.col("qualifier") == SURVEY_QUALIFIER)
        & F.col("value").isNotNull()
    )
    by = ["row_key"]
    if per_day:
        surveys = surveys.withColumn("_day", survey_day(F.col("version")))
        by.append("_day")
    newest = newest_cells(surveys, by)
    answers = survey_answers(F.col("value"))
    extra = ["version", "seq"] if per_day else []
    return newest.select(
        F.col("row_key").alias("dvid"),
        format_millis("version", SURVEY_OFFSET).alias("dt"),
        *[answers[c].alias(c) for c in SURVEY_COLUMNS],
        *extra,
    )


def survey_day(version: Column) -> Column:
    """The UTC+8 day (yyyyMMdd int) of an epoch-millisecond version."""
    return format_millis(version, SURVEY_OFFSET, "yyyyMMdd").cast("int")


# ---------------------------------------------------------------- profile merge

def activity_cells(activity: DataFrame, with_first_day: bool = True) -> DataFrame:
    """uid, cha, os, av and last_dt puts at the line's day; add_dt at the
    reversed day so that the earliest day wins."""
    day_text = format_day("day")
    plain = [F.struct(F.lit(q).alias("q"), F.col(q).alias("v"), day_start_millis("day").alias("ver"))
             for q in ["uid", "cha", "os", "av"]]
    plain.append(F.struct(F.lit("last_dt").alias("q"), day_text.alias("v"),
                          day_start_millis("day").alias("ver")))
    if with_first_day:
        plain.append(F.struct(F.lit("add_dt").alias("q"), day_text.alias("v"),
                              reverse_version("day").alias("ver")))
    return activity.select(
        F.col("dvid").alias("row_key"), F.lit(USER_FAMILY).alias("family"),
        F.explode(F.array(*plain)).alias("_kv"), F.col("line_no").alias("seq"),
    ).select("row_key", "family", F.col("_kv.q").alias("qualifier"),
             F.col("_kv.ver").alias("version"), "seq", F.col("_kv.v").alias("value"))


# A versioned profile has one row per device. Each column holds the version, sequence
# and value of its newest value, so later updates merge without the inputs behind it.
VERSIONED = "struct<version:bigint,seq:bigint,value:string>"
PROFILE_SCHEMA = "dvid string, " + ", ".join(f"{c} {VERSIONED}" for c in PROFILE_COLUMNS)


def _versioned(source: DataFrame, key: str, values: dict[str, tuple[Column, Column, Column]]) -> DataFrame:
    """Rows of a source as partial versioned profiles; ``values`` gives the version,
    sequence and value of each column that the source sets."""
    out = []
    for name in PROFILE_COLUMNS:
        cell = F.lit(None)
        if name in values:
            version, seq, value = values[name]
            cell = F.when(value.isNotNull(), F.struct(version.alias("version"), seq.alias("seq"), value.alias("value")))
        out.append(cell.cast(VERSIONED).alias(name))
    return source.select(F.col(key).alias("dvid"), *out)


def versioned_cells(cells: DataFrame) -> DataFrame:
    """Stored cells as partial versioned profiles."""
    present = cells.where(F.col("value").isNotNull() & F.col("qualifier").isin(PROFILE_COLUMNS))
    return _versioned(present, "row_key", {
        name: (F.col("version"), F.col("seq"), F.when(F.col("qualifier") == name, F.col("value")))
        for name in PROFILE_COLUMNS})


def versioned_updates(addresses: DataFrame, activity: DataFrame, surveys_per_day: DataFrame) -> DataFrame:
    """Address lines, activity lines and per-day surveys as partial versioned profiles.

    Lines count from the start of their day; for ``add_dt`` the earliest day is the newest."""
    day, line = day_start_millis("day"), F.col("line_no")
    seen = {name: (day, line, F.col(name)) for name in ["uid", "cha", "os", "av"]}
    seen |= {"last_dt": (day, line, format_day("day")), "add_dt": (reverse_version("day"), line, format_day("day"))}
    return (
        _versioned(addresses, "dvid", {name: (day, line, F.col(name)) for name in ["province", "cityname"]})
        .unionByName(_versioned(activity, "dvid", seen))
        .unionByName(_versioned(surveys_per_day, "dvid", {
            name: (F.col("version"), F.col("seq"), F.col(name)) for name in ["dt", *SURVEY_COLUMNS]}))
    )


def newest_values(*partial: DataFrame) -> DataFrame:
    """One versioned profile per device from any partial ones. Each task first reduces
    its rows to one per device, so a busy device sends one row per task."""
    rows = partial[0]
    for more in partial[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("dvid").agg(*[F.max(name).alias(name) for name in PROFILE_COLUMNS])


def plain_profile(versioned: DataFrame) -> DataFrame:
    """A versioned profile's values alone."""
    return versioned.select("dvid", *[F.col(name)["value"].alias(name) for name in PROFILE_COLUMNS])


def wide_profile(cells: DataFrame) -> DataFrame:
    """One row per device: the newest non-null value of every profile column."""
    return plain_profile(newest_values(versioned_cells(cells)))


def merge_profiles(existing_cells: DataFrame, addresses: DataFrame, activity: DataFrame,
                   surveys_per_day: DataFrame) -> DataFrame:
    """Merge existing user cells with address, activity and survey updates into
    one wide profile per device."""
    existing = existing_cells.where(F.col("family") == USER_FAMILY)
    return plain_profile(newest_values(
        versioned_cells(existing), versioned_updates(addresses, activity, surveys_per_day)))


def profile_history(*partial: DataFrame) -> DataFrame:
    """When each profile value held: ``dvid, attribute, value, valid_from, valid_to``.

    Takes the same partial versioned profiles as :func:`newest_values`; the last period of an
    attribute, with null ``valid_to``, holds the value found there. Equal values in a row are
    one period. ``add_dt`` has no history, since its versions run backwards.
    Values are first reduced to one per device, attribute and version, so only as many rows
    are put in order as there are different versions."""
    names = [name for name in PROFILE_COLUMNS if name != "add_dt"]
    rows = partial[0]
    for more in partial[1:]:
        rows = rows.unionByName(more)
    cells = F.explode(F.filter(
        F.array(*(F.struct(F.lit(name).alias("attribute"), F.col(name).alias("cell")) for name in names)), lambda x: x["cell"].isNotNull()))
    values = rows.select("dvid", cells.alias("c")).groupBy("dvid", "c.attribute", F.col("c.cell.version").alias("valid_from")).agg(
        F.max(F.struct("c.cell.seq", "c.cell.value"))["value"].alias("value"))
    in_order = Window.partitionBy("dvid", "attribute").orderBy("valid_from")
    changes = values.withColumn("_before", F.lag("value").over(in_order)).where(~F.col("value").eqNullSafe(F.col("_before")))
    return changes.select("dvid", "attribute", "value", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def device_timeline(clicks: DataFrame, surveys: DataFrame) -> DataFrame:
    """Clicks ``dvid, type, at, n`` (epoch ms, count) and surveys ``dvid, at, seq, plan`` in one
    table, told apart by ``kind``. Stored partitioned by kind and clustered by device, it lets
    later jobs put a device's rows of both kinds side by side without moving them."""
    return clicks.withColumn("kind", F.lit("click")).unionByName(surveys.withColumn("kind", F.lit("survey")), allowMissingColumns=True)


def plans_at_clicks(timeline: DataFrame) -> DataFrame:
    """The clicks of a :func:`device_timeline` with ``buy_car_plan``, the answer of the device's
    newest survey that is not later than the click.

    Each click takes the last survey before it in the device's order, which costs a sort, never
    clicks times surveys."""
    survey = F.when(F.col("kind") == "survey", F.struct("plan"))
    until_now = Window.partitionBy("dvid").orderBy("at", F.col("kind") == "click", "seq").rowsBetween(Window.unboundedPreceding, 0)
    known = timeline.withColumn("known", F.last(survey, ignorenulls=True).over(until_now))
    return known.where("kind = 'click'").select("dvid", "type", "at", "n", F.col("known.plan").alias("buy_car_plan"))


# ---------------------------------------------------------------- retention

def device_retention(activity: DataFrame) -> DataFrame:
    """How many devices first seen on a day were active again so many days later.

    A device's active days are a set no longer than the calendar, gathered per task
    before the shuffle. A day without returning devices gives no row."""
    days = activity.groupBy("dvid").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
    active = days.select(format_day("first").alias("add_dt"), F.explode("days").alias("day"))
    counts = active.groupBy(
        "add_dt", F.date_diff(format_day("day").cast("date"), F.col("add_dt").cast("date")).alias("days_after"),
    ).agg(F.count(F.lit(1)).alias("devices"))
    on_first_day = F.when(F.col("days_after") == 0, F.col("devices"))
    sized = counts.withColumn("cohort_size", F.max(on_first_day).over(Window.partitionBy("add_dt")))
    return sized.withColumn("rate", F.col("devices") / F.col("cohort_size"))
