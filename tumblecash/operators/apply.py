"""Apply a user function to each account's window of rows, in arrival order.

This is the general per-window hook: the function receives the group key
and all rows of one (window, account), sorted by the arrival order, as a
pandas DataFrame, and returns zero or more rows.  Spark shuffles rows by
(window, account) and streams each group to a Python worker in Arrow
batches; a group is as large as one account's activity within one window,
which the window length bounds.  Prefer the built-in aggregates in
``tumblecash.operators.windows`` whenever they can say the same thing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tumblecash.operators.windows import KEY, windowed
from tumblecash.session import ship_package

WindowFunction = Callable[[tuple, pd.DataFrame], Iterable[tuple]]


def _field_names(schema: str) -> list[str]:
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(schema).fieldNames()


def apply_per_window(
    rows: DataFrame,
    seconds: int,
    time_col: str,
    order: str,
    fn: WindowFunction,
    schema: str,
) -> DataFrame:
    """Run ``fn(key, rows_in_order)`` for every (window_start, account) group.

    ``key`` is ``(window_start, accountNumber)``; ``fn`` yields zero or more
    output rows as tuples in the order of ``schema`` (a DDL string).
    """
    return apply_to_windows(windowed(rows, seconds, time_col), order, fn, schema)


def apply_to_windows(rows: DataFrame, order: str, fn: WindowFunction, schema: str) -> DataFrame:
    """Run ``fn`` over rows already tagged with ``window_start``, one call per (window, account).

    Rows are hash-partitioned by (window, account) and sorted by (window,
    account, order) within each partition, so every group arrives
    contiguous and in order; Arrow batches then stream through one Python
    worker per partition, and a group that spans two batches is carried over
    to the next one.  Output rows are gathered into one frame per batch, so
    the cost per group is one function call, not one serialization round.
    """
    ship_package(rows.sparkSession)
    keys = ["window_start", KEY]
    names = _field_names(schema)

    def bounds(batch: pd.DataFrame) -> np.ndarray:
        starts = batch["window_start"].to_numpy()
        accts = batch[KEY].to_numpy()
        change = np.flatnonzero((starts[1:] != starts[:-1]) | (accts[1:] != accts[:-1])) + 1
        return np.concatenate([[0], change, [len(batch)]])

    def apply(batch: pd.DataFrame, edges: np.ndarray) -> list[tuple]:
        starts = batch["window_start"]
        accts = batch[KEY]
        out: list[tuple] = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            out.extend(fn((starts.iat[a], int(accts.iat[a])), batch.iloc[a:b]))
        return out

    def run(batches):
        pending = None
        for batch in batches:
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            if batch.empty:
                continue
            edges = bounds(batch)
            pending = batch.iloc[edges[-2]:]
            out = apply(batch, edges[:-1])
            if out:
                yield pd.DataFrame.from_records(out, columns=names)
        if pending is not None and len(pending):
            out = apply(pending.reset_index(drop=True), bounds(pending.reset_index(drop=True)))
            if out:
                yield pd.DataFrame.from_records(out, columns=names)

    return rows.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(run, schema)


SUMMARY_SCHEMA = (
    "window_start timestamp, accountNumber int, name string, amountToWithDraw double, atmLocation string"
)


def last_name_and_total(key, rows: pd.DataFrame) -> Iterator[tuple]:
    """One summary per window: the last row's name and the amounts added in order.

    The total starts from zero and adds each amount in turn, so it matches a
    sequential loop bit for bit; the location of a summary is always null.
    """
    total = 0.0
    for amount in rows["amountToWithDraw"].tolist():
        total += amount
    yield (key[0], key[1], rows["name"].iat[-1], total, None)
