"""Date and time expressions. They assume the UTC session set by ``session.prepare``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
LOCAL_TEXT = "yyyy-MM-dd HH:mm:ss"
# Far-future day used to reverse a version so that the earliest day wins.
REVERSE_EPOCH = "2070-01-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(iso, hours: int = 8, fmt: str = LOCAL_TEXT) -> Column:
    """UTC ISO text with milliseconds -> local wall-clock text ``hours`` ahead."""
    ts = F.try_to_timestamp(_col(iso), F.lit(ISO_MILLIS_UTC))
    return F.date_format(ts + F.expr(f"INTERVAL {int(hours)} HOURS"), fmt)


def format_day(day, out: str = "yyyy-MM-dd") -> Column:
    """``20180101`` (int or text) -> ``2018-01-01``; impossible days give null."""
    ts = F.try_to_timestamp(_col(day).cast("string"), F.lit("yyyyMMdd"))
    return F.date_format(ts, out)


def day_start_millis(day) -> Column:
    """Epoch milliseconds of 00:00 UTC of a ``yyyyMMdd`` day."""
    ts = F.try_to_timestamp(_col(day).cast("string"), F.lit("yyyyMMdd"))
    return F.unix_millis(ts)


def reverse_version(day) -> Column:
    """Milliseconds from the day until 2070-01-01: larger for earlier days."""
    end = F.unix_millis(F.to_timestamp(F.lit(REVERSE_EPOCH)))
    return end - day_start_millis(day)


def format_millis(ms, offset: str = "+08:00", fmt: str = LOCAL_TEXT) -> Column:
    """Epoch milliseconds shown as wall-clock text in a fixed-offset zone."""
    return F.date_format(F.from_utc_timestamp(F.timestamp_millis(_col(ms)), offset), fmt)


def time_buckets(ts) -> dict[str, Column]:
    """Partition keys and day bounds of a timestamp: day, hour, lo_ms, hi_ms."""
    ts = _col(ts)
    day0 = F.date_trunc("day", ts)
    return {
        "day": F.date_format(ts, "yyyyMMdd"),
        "hour": F.date_format(ts, "HH"),
        "lo_ms": F.unix_millis(day0),
        "hi_ms": F.unix_millis(day0 + F.expr("INTERVAL 1 DAY")),
    }
