"""Comparison of results whose rows come in any order."""

import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples (an order-free comparison)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
