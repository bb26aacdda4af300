"""App-event jobs: envelope validation, flattening, landed lines and click counts.

Client log envelopes arrive from a message queue as JSON text::

    {CreateDate, Level, Message: {s_ip ... s_host, data: {21 device fields,
                                                          list: [event, ...]}}}

``Message`` and ``data`` may each be an object or a string holding JSON. Each
level is parsed once into a VARIANT and every field is read from it with
built-in expressions, so the whole chain runs in the JVM (no Python in the
plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.dates import ISO_MILLIS_UTC, LOCAL_TEXT
from eventyard.functions.json import enclosed, enclosed_object, sole_value
from eventyard.functions.strings import join_fields, split_fields, strip_whitespace
from eventyard.operators.relational import keep_where

# Device fields of ``Message.data``, in landed-file order.
DATA_FIELDS = [
    "lau", "av", "srh", "nt", "dvid", "yna", "osv", "imei", "srw", "os", "cha",
    "idfa", "uid", "mdl", "no", "fac", "lou", "sc", "na", "cyid", "ifda",
]
# Server fields of ``Message``, in landed-file order.
SERVER_FIELDS = ["s_ip", "s_ver", "s_ua", "s_action", "s_method", "s_control", "s_host"]
# The 32 tab-separated fields of a landed event line.
LINE_FIELDS = ["create_date", "level", "type"] + DATA_FIELDS + SERVER_FIELDS + ["event_json"]
# Type names of the five app tabs, for the listed form of the click count.
TAB_CLICK_TYPES = [
    "headline_tab_click",
    "community_tab_click",
    "car_tab_click",
    "service_tab_click",
    "my_tab_click",
]
# Reject reasons, in the order the checks run; the first failing check wins.
REJECT_REASONS = [
    "client_serialization_error",
    "bad_json",
    "bad_message",
    "bad_data",
    "missing_list",
    "bad_date",
]
CLIENT_ERROR_MARKER = "NSJSONSerialization"
CREATE_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def _staged_envelopes(raw: DataFrame, value: str, strip: bool) -> DataFrame:
    """Parse each envelope level once, in successive projections.

    Every level is its own column, so Spark keeps the projections apart instead
    of re-parsing the text in each branch of the reason check.
    """
    text = strip_whitespace(value) if strip else F.coalesce(F.col(value), F.lit(""))
    df = raw.withColumn("_text", text)
    df = df.withColumn("_doc_in", enclosed("_text"))
    df = df.withColumn("_doc", sole_value("_doc_in"))
    df = df.withColumn("_msg_text", F.try_variant_get("_doc", "$.Message", "string")).withColumn(
        "_create_date", F.try_variant_get("_doc", "$.CreateDate", "string")
    )
    df = df.withColumn("_msg_in", enclosed_object(F.col("_msg_text")))
    df = df.withColumn("_msg", sole_value("_msg_in"))
    df = df.withColumn("_data_text", F.try_variant_get("_msg", "$.data", "string"))
    df = df.withColumn("_data_in", enclosed_object(F.col("_data_text")))
    df = df.withColumn("_data", sole_value("_data_in"))
    df = df.withColumn("_items", F.try_variant_get("_data", "$.list", "array<variant>"))
    df = df.withColumn("_created", F.try_to_timestamp("_create_date", F.lit(ISO_MILLIS_UTC)))
    date_ok = F.col("_create_date").rlike(CREATE_DATE_SHAPE) & F.col("_created").isNotNull()
    reason = (
        F.when(F.col("_text").contains(CLIENT_ERROR_MARKER), F.lit("client_serialization_error"))
        .when(F.col("_doc").isNull(), F.lit("bad_json"))
        .when(F.col("_msg").isNull(), F.lit("bad_message"))
        .when(F.col("_data").isNull(), F.lit("bad_data"))
        .when(F.col("_items").isNull(), F.lit("missing_list"))
        .when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date"))
    )
    return df.withColumn("reject_reason", reason)


_STAGE_COLUMNS = ["_text", "_doc_in", "_msg_in", "_data_in", "_doc", "_msg_text", "_create_date", "_msg", "_data_text",
                  "_data", "_items", "_created"]


def validate_envelopes(raw: DataFrame, value: str = "value", strip: bool = True) -> DataFrame:
    """Add ``reject_reason`` (null when valid) to every queued record.

    Whitespace is removed from the whole text first, inside JSON strings too,
    as the ingest job always did (``strip=False`` turns that off). The checks,
    first failure wins: the client's serialization error text; empty or
    unparsable JSON; ``Message`` or ``data`` missing or not an object; ``list``
    missing or not an array; ``CreateDate`` not ``yyyy-MM-ddTHH:mm:ss.SSSZ``.
    """
    return _staged_envelopes(raw, value, strip).drop(*_STAGE_COLUMNS)


def rejected_envelopes(raw: DataFrame, value: str = "value", strip: bool = True) -> DataFrame:
    """The input rows that fail validation, with ``reject_reason``.

    Rows are kept with ``keep_where``: a filter on the reason would be pushed
    below the staged projections and re-run the parse chain in every branch."""
    staged = _staged_envelopes(raw, value, strip)
    return keep_where(staged, F.col("reject_reason").isNotNull()).drop(*_STAGE_COLUMNS)


def flatten_events(raw: DataFrame, value: str = "value", keep: Sequence[str] = (),
                   hours: int = 8, strip: bool = True, with_rejects: bool = False) -> DataFrame:
    """One flat row per element of ``data.list`` of every valid envelope.

    ``keep`` names input columns carried through (such as the queue offset).
    ``create_date`` is CreateDate shifted ``hours`` ahead of UTC, and ``day``
    and ``hour`` are its partition keys. ``event_json`` keeps the event as JSON.
    An empty list gives no rows; invalid envelopes give none either.

    ``with_rejects`` keeps one row without ``pos`` for each of these, so that events and
    rejects come from one parse, and adds ``reject_reason`` and the rejected text, ``rejected``.
    """
    # No filter on the reason: a filter would be pushed below the staged
    # projections and re-run the parse chain. Invalid envelopes explode an
    # empty list instead.
    staged = _staged_envelopes(raw, value, strip)
    explode = F.posexplode_outer if with_rejects else F.posexplode
    reason = ["reject_reason"] if with_rejects else []
    text = [F.when(F.col("reject_reason").isNotNull(), F.col(value)).alias("rejected")] if with_rejects else []
    local = F.col("_created") + F.expr(f"INTERVAL {int(hours)} HOURS")
    exploded = staged.select(
        *keep,
        F.date_format(local, LOCAL_TEXT).alias("create_date"),
        F.try_variant_get("_doc", "$.Level", "string").alias("level"),
        *[F.try_variant_get("_data", f"$.{f}", "string").alias(f) for f in DATA_FIELDS],
        *[F.try_variant_get("_msg", f"$.{f}", "string").alias(f) for f in SERVER_FIELDS],
        F.date_format(local, "yyyyMMdd").alias("day"),
        F.date_format(local, "HH").alias("hour"),
        *reason,
        *text,
        explode(F.when(F.col("reject_reason").isNull(), F.col("_items"))).alias("pos", "_event"),
    )
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        "create_date",
        "level",
        F.try_variant_get("_event", "$.type", "string").alias("type"),
        *DATA_FIELDS,
        *SERVER_FIELDS,
        F.to_json("_event").alias("event_json"),
        "day",
        "hour",
        *(c for c in ("reject_reason", "rejected") if with_rejects),
    )


def event_line_text(events: DataFrame, null_text: str = "null") -> Column:
    """The landed tab-separated text of a flat event row (nulls as ``null``)."""
    return join_fields([F.col(c) for c in LINE_FIELDS], "\t", null_text)


def decode_lines(lines: DataFrame, column: str = "line", charset: str = "GBK") -> DataFrame:
    """Decode a binary line column; bytes invalid in ``charset`` are replaced."""
    return lines.withColumn("text", F.decode(F.col(column), charset))


def landed_fields(lines: DataFrame, text: str = "text") -> DataFrame:
    """Split decoded landed lines into their tab-separated ``fields`` array."""
    return lines.withColumn("fields", split_fields(text, "\t"))


def tab_click_counts(lines: DataFrame, types: Sequence[str] | None = None,
                     suffix: str = "tab_click", min_fields: int = 8) -> DataFrame:
    """Tab clicks per (dvid, type, day) from decoded landed event lines.

    A type counts when it ends with ``suffix`` (case-sensitive), or, given
    ``types``, when it equals one of them. Lines with fewer than ``min_fields``
    fields are skipped. ``day`` is ``yyyyMMdd`` of the create_date field.
    Counting is a partial-then-final aggregate, so a device that holds a large
    share of the lines costs no more than one row per task before the shuffle.
    """
    f = F.col("fields")
    typ = F.get(f, 2)
    keep = typ.isin(list(types)) if types is not None else typ.endswith(suffix)
    clicks = lines.where((F.size(f) >= min_fields) & keep).select(
        F.get(f, 7).alias("dvid"),
        typ.alias("type"),
        F.date_format(F.try_to_timestamp(F.get(f, 0), F.lit(LOCAL_TEXT)), "yyyyMMdd").alias("day"),
    )
    return clicks.groupBy("dvid", "type", "day").agg(F.count(F.lit(1)).alias("cnt")).select(
        "dvid", "type", "cnt", "day"
    )


def device_sessions(lines: DataFrame, gap_seconds: int = 1800, suffix: str = "tab_click",
                    min_fields: int = 8) -> DataFrame:
    """Visits per device from decoded landed event lines: a session goes on until the
    next line comes more than ``gap_seconds`` later.

    Lines with fewer than ``min_fields`` fields or without a readable time are skipped.
    All lines of a device within one slot as long as the gap belong together, so they
    are first counted per slot. Only slots are then put in order, and a device has no
    more of them than the calendar, however many lines it sends.
    """
    f = F.col("fields")
    at = F.unix_timestamp(F.try_to_timestamp(F.get(f, 0), F.lit(LOCAL_TEXT)))
    timed = keep_where(
        lines.select(F.get(f, 7).alias("dvid"), F.when(F.size(f) >= min_fields, at).alias("at"),
                     F.get(f, 2).endswith(suffix).alias("clicked")),
        F.col("at").isNotNull())
    slots = timed.groupBy("dvid", (F.col("at") - F.pmod("at", F.lit(gap_seconds))).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.count(F.lit(1)).alias("events"), F.count_if("clicked").alias("tab_clicks"))
    in_order = Window.partitionBy("dvid").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_seconds, F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy("dvid", "session").agg(
        F.date_format(F.timestamp_seconds(F.min("first")), LOCAL_TEXT).alias("session_start"),
        F.date_format(F.timestamp_seconds(F.max("last")), LOCAL_TEXT).alias("session_end"),
        F.sum("events").alias("events"), F.sum("tab_clicks").alias("tab_clicks"),
    ).drop("session")


def line_device(line: str, charset: str = "GBK", min_fields: int = 8) -> Column:
    """The device of a landed line's bytes; null if the line has fewer than ``min_fields`` fields."""
    f = split_fields(F.decode(F.col(line), charset), "\t")
    return F.when(F.size(f) >= min_fields, F.get(f, 7))


FUNNEL_STEPS = ["app_start", "car_tab_click", "search"]


def timed_events(lines: DataFrame, min_fields: int = 8) -> DataFrame:
    """``dvid, type, at`` (local time in seconds) of decoded landed lines. Lines with fewer than
    ``min_fields`` fields or without a readable time are skipped."""
    f = F.col("fields")
    at = F.unix_timestamp(F.try_to_timestamp(F.get(f, 0), F.lit(LOCAL_TEXT)))
    return keep_where(
        lines.select(F.get(f, 7).alias("dvid"), F.get(f, 2).alias("type"), F.when(F.size(f) >= min_fields, at).alias("at")),
        F.col("at").isNotNull())


def event_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, limit_days: int = 7) -> DataFrame:
    """How many devices go through ``steps`` in order, by the day of their first step:
    ``day, step, type, devices, rate``.

    ``events`` holds ``dvid, type, at``; it is read once per step, so it should be a stored table.
    A device reaches the first step at its earliest event of that type, and each further one at
    the earliest event of its type that is not before the previous step and within
    ``limit_days`` of the first. Each step is a minimum per device, so a busy device sends
    one row per task."""
    reached = events.where(F.col("type") == steps[0]).groupBy("dvid").agg(F.min("at").alias("at1"))
    for n, step in enumerate(steps[1:], 2):
        in_time = F.col("at").between(F.col(f"at{n - 1}"), F.col("at1") + limit_days * 86_400)
        then = events.where(F.col("type") == step).join(reached, "dvid").where(in_time).groupBy("dvid").agg(F.min("at").alias(f"at{n}"))
        reached = reached.join(then, "dvid", "left")
    numbers = range(1, len(steps) + 1)
    days = reached.groupBy(F.date_format(F.timestamp_seconds("at1"), "yyyyMMdd").alias("day")).agg(
        *(F.count(f"at{n}").alias(f"n{n}") for n in numbers))
    rows = F.explode(F.array(*(
        F.struct(F.lit(n).alias("step"), F.lit(step).alias("type"), F.col(f"n{n}").alias("devices")) for n, step in zip(numbers, steps))))
    return days.select("day", "n1", rows.alias("s")).select("day", "s.*", (F.col("s.devices") / F.col("n1")).alias("rate"))


def click_count_text(counts: DataFrame, sep: str = "\x01") -> DataFrame:
    """The export form of click counts: ``dvid, type, cnt, day`` joined by ``sep``."""
    return counts.select(
        join_fields(["dvid", "type", F.col("cnt").cast("string"), "day"], sep, "null").alias("value"),
        "day",
    )


def dashboard_metrics(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """Exported dashboard lines ``dt, key, show, click`` -> (rows, rejects).

    Rows carry ``dt`` as an int, ``c_key``, and ``c_value``: a JSON object with
    ``show`` and ``click`` kept as the exported text. Lines with fewer than four
    fields or a non-integer ``dt`` are rejected with their text.
    """
    f = split_fields(column, "\t")
    staged = lines.select(F.col(column).alias("line"), f.alias("f"))
    dt = F.get("f", 0).try_cast("int")
    good = (F.size("f") >= 4) & dt.isNotNull()
    rows = staged.where(good).select(
        dt.alias("dt"),
        F.get("f", 1).alias("c_key"),
        F.to_json(F.struct(F.get("f", 2).alias("show"), F.get("f", 3).alias("click"))).alias("c_value"),
    )
    rejects = staged.where(~good).select("line")
    return rows, rejects
