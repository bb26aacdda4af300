"""Column expressions shared by the jobs. None of them needs a Python UDF."""

from eventyard.functions.dates import (
    day_start_millis,
    format_day,
    format_millis,
    local_time,
    reverse_version,
    time_buckets,
)
from eventyard.functions.strings import (
    first_word,
    join_fields,
    or_placeholder,
    split_fields,
    split_head,
    split_java,
    strip_whitespace,
    utf16_length,
)
from eventyard.functions.json import enclosed, enclosed_object, sole_value

__all__ = [
    "day_start_millis",
    "first_word",
    "format_day",
    "format_millis",
    "join_fields",
    "enclosed",
    "enclosed_object",
    "sole_value",
    "local_time",
    "or_placeholder",
    "reverse_version",
    "split_fields",
    "split_head",
    "split_java",
    "strip_whitespace",
    "time_buckets",
    "utf16_length",
]
