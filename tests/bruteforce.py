"""Plain-Python statements of the jobs' rules, row by row, for comparison."""

from __future__ import annotations

import json
from decimal import Decimal

MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def strict_json(text):
    """The one JSON value in ``text`` or MISSING (NaN, a byte-order mark or
    trailing content make it unreadable; of repeated members the last counts)."""
    if text is None:
        return MISSING
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return MISSING


def readable(v) -> bool:
    return v is not MISSING


def as_object(text):
    v = strict_json(text)
    return v if isinstance(v, dict) else None


def stored_doc(text, key):
    obj = as_object(text)
    if obj is None:
        return None
    return {**obj, "_id": key}


def cached_doc(text):
    obj = as_object(text)
    if obj is None:
        return None
    return {k: v for k, v in obj.items() if k != "extra_payload"}


def spark_json(text):
    """A document Spark rendered with to_json, parsed for comparison."""
    if text is None:
        return None
    return json.loads(text, parse_float=Decimal)


def id_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dict) and list(v) == ["$oid"] and isinstance(v["$oid"], str):
        return v["$oid"]
    return None


def valid_key(k) -> bool:
    return k is not None and k != ""


def cache_entry_key(cache_key):
    if cache_key is not None and cache_key.startswith("event:") and len(cache_key) > len("event:"):
        return cache_key[len("event:"):]
    return None
