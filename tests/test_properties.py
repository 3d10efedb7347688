"""Generated inputs: decoding agrees with a plain loop, totals are conserved, plans stay JVM-side."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from tumblecash.functions.codec import decode_messages
from tumblecash.operators import windows as W

FIELDS = ["name", "accountNumber", "amountToWithDraw", "atmLocation", "amountToWithdraw", "currency"]

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=8),
    st.sampled_from(["NaN", "12", "7.9", "-3", "1e3", "", " 5 ", "abc", "2147483648"]),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.text(max_size=3), inner, max_size=2), max_leaves=3)
objects = st.dictionaries(st.sampled_from(FIELDS), values, max_size=5)


@st.composite
def messages(draw):
    """Made-up message bytes: objects in varied layouts, plus damaged and non-object text."""
    obj = draw(objects)
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 2])), ensure_ascii=draw(st.booleans()))
    kind = draw(st.sampled_from(["plain", "plain", "plain", "cut", "trail", "array", "quote", "null", "empty"]))
    if kind == "cut" and len(text) > 2:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif kind == "trail":
        text += " x"
    elif kind == "array":
        text = f"[{text}]"
    elif kind == "quote":
        text = text.replace('"', "'")
    elif kind == "null":
        text = "null"
    elif kind == "empty":
        return b""
    return text.encode("utf-8")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large],
)
@given(st.lists(messages(), min_size=50, max_size=120))
def test_decode_agrees_with_loop(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "i int, value binary")
    got = decode_messages(df).orderBy("i").collect()
    for value, r in zip(batch, got):
        have = (r.outcome, r.name, r.accountNumber, r.amountToWithDraw, r.atmLocation)
        want = brute.decode(value)
        assert all(_same(a, b) for a, b in zip(have, want)), (value, have, want)


rows = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=3),
        st.integers(min_value=0, max_value=120_000),
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
        st.one_of(st.none(), st.sampled_from(["Ana", "Bo", "straße", "ǅ"])),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=[HealthCheck.too_slow])
@given(rows, st.integers(min_value=1, max_value=5))
def test_totals_conserved_and_partitioning_free(spark, generated, parts):
    data = [
        (i, dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc), name, acct, amount, None)
        for i, (acct, ms, amount, name) in enumerate(generated)
    ]
    df = spark.createDataFrame(data, "seq bigint, arrival_ts timestamp, name string, accountNumber int, amountToWithDraw double, atmLocation string")
    scale = sum(abs(a) for _, _, a, _ in generated) or 1.0
    total = sum(a for _, _, a, _ in generated)
    one = W.summarize_windows(df, 10, "arrival_ts", "seq")
    many = W.summarize_windows(df.repartition(parts), 10, "arrival_ts", "seq")
    assert brute.close(one.agg(F.sum("amountToWithDraw")).first()[0], total, scale)
    a = {(r.window_start, r.accountNumber): (r.name, r.amountToWithDraw, r.row_count) for r in one.collect()}
    b = {(r.window_start, r.accountNumber): (r.name, r.amountToWithDraw, r.row_count) for r in many.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][2] == b[k][2]
        assert brute.close(a[k][1], b[k][1], scale)
    running = W.window_running_sum(df, 10, "arrival_ts", ("seq",), ("seq", "accountNumber"))
    last = running.groupBy("window_start", "accountNumber").agg(F.max_by("running_total", "seq").alias("t"))
    for r in last.collect():
        assert brute.close(r.t, a[(r.window_start, r.accountNumber)][1], scale)
    exact = {(r.window_start, r.accountNumber): r.amountToWithDraw for r in W.ordered_window_totals(df, 10, "arrival_ts", ("seq",)).collect()}
    assert exact.keys() == a.keys()


def test_scans_read_only_needed_columns(spark, sf001):
    """Column pruning and filter pushdown reach the Parquet scan."""
    from tumblecash.plans import backfill as B

    plan = B.upper_names(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,name:string>" in plan
    summaries = B.backfill_summaries(B._withdrawals(spark, sf001), 10).select("window_start", "accountNumber", "amountToWithDraw")
    plan = summaries._jdf.queryExecution().executedPlan().toString()
    assert "atmLocation" not in plan.split("ReadSchema:")[1].split(">")[0]
    assert "IsNotNull(arrival_ts)" in plan
