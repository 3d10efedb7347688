"""Plain-Python versions of the jobs, used as brute-force checks in tests.

They loop over rows one at a time, with no Spark involved, and follow the
stated rules literally; tests compare the Spark jobs against them on small
tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

FIELDS = ("name", "accountNumber", "amountToWithDraw", "atmLocation")


class _Obj:
    def __init__(self, pairs):
        self.pairs = pairs


def _reject_constant(name):
    raise ValueError(f"non-numeric literal {name}")


class _Number(float):
    """A number that keeps its digits as written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


_DECODER = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_reject_constant, parse_float=_Number, parse_int=_Number)
_QUOTED_NUMBER = re.compile(r"\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*")


def _number_text(v) -> float | None:
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return float(v.strip()) if _QUOTED_NUMBER.fullmatch(v) else None
    return None


def decode(value: bytes | None):
    """(outcome, name, accountNumber, amountToWithDraw, atmLocation) of one message."""
    if value is None or len(value) == 0:
        return ("empty", None, None, None, None)
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("malformed", None, None, None, None)
    body = text.lstrip(" \t\r\n")
    try:
        parsed, end = _DECODER.raw_decode(body)
    except ValueError:
        return ("malformed", None, None, None, None)
    if parsed is None:
        return ("not_object" if body[end:].strip() else "skipped_null", None, None, None, None)
    if not isinstance(parsed, _Obj):
        return ("not_object", None, None, None, None)
    if any(k not in FIELDS for k, _ in parsed.pairs):
        return ("unknown_key", None, None, None, None)
    fields = dict(parsed.pairs)
    for f in ("name", "atmLocation"):
        v = fields.get(f)
        if isinstance(v, (bool, _Obj, list)):
            return ("wrong_type", None, None, None, None)
    for f in ("accountNumber", "amountToWithDraw"):
        v = fields.get(f)
        if v is not None and _number_text(v) is None:
            return ("wrong_type", None, None, None, None)
    acct = fields.get("accountNumber")
    a = _number_text(acct)
    if acct is not None and math.isnan(a):
        return ("wrong_type", None, None, None, None)
    if acct is not None and not (-2147483649.0 < a < 2147483648.0):
        return ("overflow", None, None, None, None)

    def text_of(v):
        if v is None or isinstance(v, str):
            return v
        return v.text

    amount = fields.get("amountToWithDraw")
    return (
        "accepted",
        text_of(fields.get("name")),
        0 if acct is None else int(a),
        0.0 if amount is None else _number_text(amount),
        text_of(fields.get("atmLocation")),
    )


def distinct_records(rows):
    """Queue records (dicts) with one row per (topic, partition, offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def window_start_us(ts_us: int, seconds: int) -> int:
    size = seconds * 1_000_000
    return ts_us - ts_us % size


def summarize(rows, seconds, time_key, order_key):
    """{(window_start_us, account): (last name, ordered total, count, last order, sum of |amount|)}."""
    groups = defaultdict(list)
    for r in rows:
        if r[time_key] is None:
            continue
        groups[(window_start_us(r[time_key], seconds), r["accountNumber"])].append(r)
    out = {}
    for k, rs in groups.items():
        rs.sort(key=order_key)
        total = 0.0
        scale = 0.0
        for r in rs:
            total += r["amountToWithDraw"]
            scale += abs(r["amountToWithDraw"])
        out[k] = (rs[-1]["name"], total, len(rs), order_key(rs[-1]), scale)
    return out


def close(a: float, b: float, scale: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(scale, 1e-300) + 1e-12
