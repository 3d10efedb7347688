"""Epoch-aligned tumbling windows as integer arithmetic on microseconds.

A window of ``seconds`` covers ``[start, start + seconds)`` where ``start``
is a whole multiple of the size counted from 1970-01-01 00:00 UTC.  The
bounds are computed exactly on the microsecond count, so no timestamp near
a window edge is ever placed in the wrong window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def window_start(ts: Column | str, seconds: int | Column) -> Column:
    """Start of the tumbling window of ``seconds`` holding ``ts``."""
    size = (F.lit(int(seconds)) if isinstance(seconds, int) else seconds).cast("bigint") * F.lit(1_000_000)
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, size))


def window_end(start: Column | str, seconds: int | Column) -> Column:
    """End (exclusive) of the window that starts at ``start``."""
    size = (F.lit(int(seconds)) if isinstance(seconds, int) else seconds).cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros(_micros(start) + size)
