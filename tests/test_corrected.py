"""Corrected daily totals, and the handover from a batch to a stream, against plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from tumblecash.operators.delivery import with_retries
from tumblecash.plans.corrected import corrected_daily_totals_job
from tumblecash.streaming.handover import backfill_stream_handover_job

DAY_US = 86400 * 1_000_000


def _retries(records):
    """{record id: the record it repeats} by a loop over each partition."""
    parts = defaultdict(list)
    for r in records:
        parts[r["topic"], r["partition"]].append(r)
    found = {}
    for rows in parts.values():
        before = original = None
        for r in sorted(rows, key=lambda r: r["offset"]):
            if before and (before["key"], before["value"]) == (r["key"], r["value"]) and 0 <= r["ts_us"] - before["ts_us"] <= 120_000_000:
                found[r["topic"], r["partition"], r["offset"]] = original
            else:
                original = r
            before = r
    return found


def _account(r, account):
    stated = json.JSONDecoder().raw_decode(r["value"].decode().lstrip())[0].get("accountNumber")
    key = (r["key"] or b"").decode("utf-8", "replace")
    if stated is None and key.isascii() and key.isdigit() and 1 <= int(key) <= 2147483647:
        return int(key), True
    return account, False


def _key(r):
    return int(r.window_start.timestamp()) * 1_000_000, r.accountNumber


def test_decoded_rows_are_kept_while_retries_are_found(spark, odd, scratch, monkeypatch):
    """Finding retries reads its rows several times, which must not decode the messages again."""
    kept = []

    def seen(rows):
        kept.append(rows.storageLevel.useDisk)
        return with_retries(rows)

    monkeypatch.setattr("tumblecash.plans.corrected.with_retries", seen)
    corrected_daily_totals_job(spark, odd, run_dir=scratch)
    assert kept == [True]


@pytest.mark.parametrize("bits", [0, 1, 2, 20])
def test_retries_across_blocks(spark, bits):
    """Made-up payloads: runs of retries longer than a block of offsets, one too late, one older than its original."""
    rows = [(0, 0, "a"), (1, 1, "a"), (2, 2, "a"), (3, 3, "a"), (9, 4, "a"), (10, 200, "a"), (11, 201, "b"), (12, 190, "b"), (13, 200, "b")]
    df = spark.createDataFrame(rows, "offset long, second long, payload string").selectExpr(
        "'t' topic", "0 partition", "offset", "timestamp_seconds(second) timestamp", "payload")
    got = {r.offset: r.original and r.original.offset for r in with_retries(df, block_bits=bits).collect()}
    assert got == {0: None, 1: 0, 2: 0, 3: 0, 9: 0, 10: None, 11: None, 12: None, 13: 12}
