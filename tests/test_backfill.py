"""Jobs over the typed withdrawals, daily summaries and text lines."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pyarrow.parquet as pq
import pytest

import brute
from tumblecash.plans import backfill as B
from tumblecash.plans import summaries as S
from tumblecash.plans import text as X
from tumblecash.plans.sql import load
from tumblecash.sources import versioned

TABLES = ("atm_messages", "withdrawals", "text_lines", "window_summaries")


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _compare(spark_rows, duck_rows, cols, float_cols=(), scales=None):
    """Same rows, floats equal within the stated tolerance."""
    key_cols = [c for c in cols if c not in float_cols]
    a = {tuple(_norm(r[c]) for c in key_cols): [r[c] for c in float_cols] for r in spark_rows}
    b = {tuple(_norm(x) for c, x in zip(cols, r) if c not in float_cols): [x for c, x in zip(cols, r) if c in float_cols] for r in duck_rows}
    assert len(a) == len(spark_rows) and len(b) == len(duck_rows)
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            scale = scales(k) if scales else max(abs(y), 1.0)
            assert brute.close(x, y, scale), (k, x, y)


def _abs_scale(folder, seconds):
    rows = pq.read_table(f"{folder}/withdrawals.parquet").to_pylist()
    scale = {}
    for r in rows:
        if r["arrival_ts"] is None:
            continue
        us = int(r["arrival_ts"].timestamp() * 1_000_000)
        k = (brute.window_start_us(us, seconds), r["accountNumber"])
        scale[k] = scale.get(k, 0.0) + abs(r["amountToWithDraw"])
    return scale


QUERIES = [
    ("withdrawal_window_backfill", "window_summaries_by_account", ["amountToWithDraw"]),
    ("daily_withdrawal_backfill", "daily_summaries_by_account", ["amountToWithDraw"]),
    ("window_ordered_total", "ordered_window_totals", []),
    ("window_records_in_order", "window_records_in_order", []),
    ("multi_size_window_totals", "multi_size_totals", ["amountToWithDraw"]),
    ("daily_window_upsert", "merged_daily_summaries", ["amountToWithDraw"]),
]


def _us(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def _running_abs(folder):
    """Per seq: running sums of |amount| over its window (10 s) and over its account."""
    rows = sorted(pq.read_table(f"{folder}/withdrawals.parquet").to_pylist(), key=lambda r: r["seq"])
    win, acct, out = {}, {}, {}
    for r in rows:
        a = abs(r["amountToWithDraw"])
        acct[r["accountNumber"]] = acct.get(r["accountNumber"], 0.0) + a
        w = None
        if r["arrival_ts"] is not None:
            k = (brute.window_start_us(_us(r["arrival_ts"]), 10), r["accountNumber"])
            win[k] = win.get(k, 0.0) + a
            w = win[k]
        out[r["seq"]] = {"window_running_sum": w, "account_running_total": acct[r["accountNumber"]]}
    return out


@pytest.mark.parametrize("table_dir", ["odd", "sf001"])
def test_running_sums_match_sql(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    con = _duck(folder)
    scale = _running_abs(folder)
    for job, sql in (("window_running_sum", "running_window_totals"), ("account_running_total", "account_running_totals")):
        df = getattr(B, job)(spark, folder)
        want = {r[0]: r for r in con.execute(load(sql)).fetchall()}
        cols = [d[0] for d in con.description]
        assert df.columns == cols
        got = df.collect()
        assert len(got) == len(want)
        for r in got:
            w = dict(zip(cols, want[r.seq]))
            assert r.accountNumber == w["accountNumber"]
            assert brute.close(r.running_total, w["running_total"], scale[r.seq][job]), (r, w)


def test_upper_names_and_text(spark, odd):
    rows = {r["seq"]: r for r in pq.read_table(f"{odd}/withdrawals.parquet").to_pylist()}
    for r in B.upper_names(spark, odd).collect():
        name = rows[r.seq]["name"]
        assert r.name_upper == (None if name is None else name.upper())
    keyed = {r.seq: r for r in B.keyed_upper_names(spark, odd).collect()}
    assert all(keyed[s].atmLocation == rows[s]["atmLocation"] for s in rows)
    lines = {r["line_id"]: r["value"] for r in pq.read_table(f"{odd}/text_lines.parquet").to_pylist()}
    got = X.upper_strings(spark, odd).collect()
    assert len(got) == len(lines)
    for r in got:
        v = lines[r.line_id]
        assert r.value_upper == (None if v is None else v.upper())
        assert r.value_upper is None or r.value_upper.upper() == r.value_upper


def test_upper_name_window_summary_law(spark, odd, scratch):
    plain = {(r.window_start, r.accountNumber): r for r in B.withdrawal_window_backfill(spark, odd, run_dir=scratch).collect()}
    upper = B.upper_name_window_summary(spark, odd).collect()
    assert len(upper) == len(plain)
    for r in upper:
        p = plain[(r.window_start, r.accountNumber)]
        assert r.name == (None if p.name is None else p.name.upper())


def test_export_json_keeps_rows(spark, odd):
    src = pq.read_table(f"{odd}/window_summaries.parquet").to_pylist()
    out = S.export_json(spark, odd).collect()
    assert len(out) == len(src)


def test_summary_backfill_publish(spark, odd, scratch):
    out = B.summary_backfill_publish(spark, odd, run_dir=scratch)
    assert out.columns == ["window_start", "window_end", "accountNumber", "value"]
    published = spark.read.parquet(os.path.join(scratch, "output"))
    assert published.count() == out.count()
    assert set(published.columns) == {"key", "value", "topic"}


def test_daily_upsert(spark, odd, scratch):
    """Merged totals follow the seq filter, repeated target rows merge, a rerun changes nothing."""
    table = os.path.join(scratch, "daily")
    versioned.commit(spark.read.parquet(f"{odd}/window_summaries.parquet"), table)
    merged = S.daily_window_upsert(spark, odd, table=table)
    got = {(r.accountNumber, _us(r.window_start)): r for r in merged.collect()}
    assert len(got) == merged.count()

    target = {}
    for r in pq.read_table(f"{odd}/window_summaries.parquet").to_pylist():
        target[(r["accountNumber"], _us(r["window_start"]))] = r
    want = {k: dict(name=t["name"], total=t["amountToWithDraw"], last=t["last_seq"], count=t["row_count"], scale=abs(t["amountToWithDraw"])) for k, t in target.items()}
    rows = sorted(pq.read_table(f"{odd}/withdrawals.parquet").to_pylist(), key=lambda r: r["seq"])
    for r in rows:
        if r["arrival_ts"] is None:
            continue
        k = (r["accountNumber"], brute.window_start_us(_us(r["arrival_ts"]), 86400))
        mark = target[k]["last_seq"] if k in target else None
        if mark is not None and r["seq"] <= mark:
            continue
        w = want.setdefault(k, dict(name=None, total=0.0, last=None, count=0, scale=0.0))
        w["total"] += r["amountToWithDraw"]
        w["scale"] += abs(r["amountToWithDraw"])
        w["count"] += 1
        w["last"] = r["seq"]
        w["name"] = r["name"]
    assert got.keys() == want.keys()
    for k, w in want.items():
        r = got[k]
        assert (r.name, r.last_seq, r.row_count, r.atmLocation) == (w["name"], w["last"], w["count"], None), k
        assert brute.close(r.amountToWithDraw, w["total"], w["scale"])
        assert _us(r.window_end) - _us(r.window_start) == 86400 * 1_000_000

    withdrawals = spark.read.parquet(f"{odd}/withdrawals.parquet")
    again = S.upsert_daily_table(spark, table, withdrawals).collect()
    assert {(r.accountNumber, _us(r.window_start)): tuple(r) for r in again} == {k: tuple(r) for k, r in got.items()}
    assert versioned.current_version(spark, table) == 3


def test_failed_merge_leaves_target(spark, odd, scratch):
    """A merge that fails while writing leaves the current version as it was."""
    from pyspark.sql import functions as F

    table = os.path.join(scratch, "daily")
    versioned.commit(spark.read.parquet(f"{odd}/window_summaries.parquet"), table)
    before = versioned.read_current(spark, table).count()
    broken = spark.read.parquet(f"{odd}/withdrawals.parquet").withColumn(
        "amountToWithDraw", F.when(F.col("seq") > 0, F.raise_error(F.lit("made-up write failure"))).cast("double")
    )
    with pytest.raises(Exception, match="made-up write failure"):
        S.upsert_daily_table(spark, table, broken)
    assert versioned.current_version(spark, table) == 1
    assert versioned.read_current(spark, table).count() == before
    again = S.upsert_daily_table(spark, table, spark.read.parquet(f"{odd}/withdrawals.parquet"))
    assert versioned.current_version(spark, table) > 1 and again.count() >= before


def test_published_messages_decode_to_the_summaries(spark, odd, scratch):
    """Each published record decodes back to its window summary's name, account and total."""
    from tumblecash.functions.codec import decode_messages

    out = B.summary_backfill_publish(spark, odd, run_dir=scratch)
    summaries = {(r.window_start, r.accountNumber): r for r in B.withdrawal_window_backfill(
        spark, odd, run_dir=os.path.join(scratch, "plain")).collect()}
    decoded = decode_messages(out).collect()
    assert len(decoded) == len(summaries)
    for r in decoded:
        s = summaries[(r.window_start, r.accountNumber)]
        assert r.outcome == "accepted" and r.atmLocation is None
        assert r.name == s.name
        assert (math.isnan(r.amountToWithDraw) and math.isnan(s.amountToWithDraw)) or r.amountToWithDraw == s.amountToWithDraw
