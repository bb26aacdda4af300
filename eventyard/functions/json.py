"""JSON expressions built on Spark's VARIANT type.

Client envelopes nest objects that are sometimes sent as JSON text inside a
string; read as a string, both forms are JSON text to be parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "#end#"


def enclosed(text: str | Column) -> Column:
    """Parse text inside an array that ends with a mark.

    A parser stops after the first complete value, so text behind it would go
    unnoticed. With :func:`sole_value`, applied in a later projection, only text
    that holds exactly one JSON value is accepted, at the cost of one parse.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def sole_value(parsed: str | Column) -> Column:
    """The value of text parsed by :func:`enclosed`; null if it held anything else."""
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == _END, F.try_variant_get(parsed, "$[0]", "variant"))


def enclosed_object(text: Column) -> Column:
    """:func:`enclosed` for text that must hold a JSON object; null otherwise."""
    return F.when(text.startswith("{"), enclosed(text))
