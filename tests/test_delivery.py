"""Landed copies and repeated payloads, against a plain loop."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

from tumblecash.operators.delivery import delivery_repeats


def test_delivery_repeats(spark, odd):
    rows = pq.read_table(f"{odd}/atm_messages.parquet").to_pylist()
    count = defaultdict(int)
    distinct = {}
    for r in rows:
        count[(r["topic"], r["partition"])] += 1
        distinct.setdefault((r["topic"], r["partition"], r["offset"]), r)
    records = defaultdict(int)
    repeats = defaultdict(int)
    seen = set()
    for r in sorted(distinct.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        part = (r["topic"], r["partition"])
        records[part] += 1
        payload = (r["topic"], r["key"], r["value"])
        if payload in seen:
            repeats[part] += 1
        seen.add(payload)
    got = {(r.topic, r.partition): r for r in delivery_repeats(spark.read.parquet(f"{odd}/atm_messages.parquet")).collect()}
    assert got.keys() == count.keys()
    for part, r in got.items():
        assert (r.rows, r.records, r.landed_copies, r.repeated_payloads) == (
            count[part], records[part], count[part] - records[part], repeats[part]
        ), part
