"""String expressions: whitespace removal, splitting, joining and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_pattern(sep: str) -> str:
    """A Java regex matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def strip_whitespace(s) -> Column:
    """Remove every ASCII whitespace character; null becomes ''."""
    return F.regexp_replace(F.coalesce(_col(s), F.lit("")), r"\s+", "")


def split_fields(s, sep: str) -> Column:
    """Split on a literal separator, keeping every field, trailing empties too."""
    return F.split(_col(s), _literal_pattern(sep))


def split_java(s, sep: str) -> Column:
    """Split like ``String.split``: inner empty fields are kept, trailing ones
    dropped, and an empty string gives one empty field. A non-empty string made
    only of separators gives no fields."""
    s = _col(s)
    pat = _literal_pattern(sep)
    # \z is the very end of the text; $ would also match before a final \r.
    trimmed = F.regexp_replace(s, "(?:" + pat + ")+\\z", "")
    return (
        F.when(s.isNull(), F.lit(None))
        .when((s != "") & (trimmed == ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pat))
    )


def split_head(s, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``: (head, rest). Both are null without a ``sep``."""
    s = _col(s)
    pos = F.instr(s, sep)
    head = F.when(pos > 0, F.substring_index(s, sep, 1))
    rest = F.when(pos > 0, s.substr(pos + len(sep), F.length(s)))
    return head, rest


def first_word(s) -> Column:
    """Text before the first single space; the whole text when there is none."""
    return F.substring_index(_col(s), " ", 1)


def join_fields(cols, sep: str, null_text: str | None = None) -> Column:
    """Join fields with ``sep``. A null field is written as ``null_text`` and keeps
    its position (``concat_ws`` would drop it and shift later fields)."""
    arr = F.array(*[_col(c).cast("string") for c in cols])
    if null_text is None:
        return F.array_join(arr, sep)
    return F.array_join(arr, sep, null_text)


def or_placeholder(arr, sep: str = ",", placeholder: str = "-") -> Column:
    """Join a list with ``sep``, or ``placeholder`` when it is empty."""
    arr = _col(arr)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep)).otherwise(F.lit(placeholder))


def utf16_length(s) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")
