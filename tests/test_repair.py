"""Recovery of quarantined messages against plain Python."""

from __future__ import annotations

import json
import os

import brute
from test_codec import _decode_rows, _same
from tumblecash.functions.codec import decode_messages


def _lenient(value):
    """The value with its keys spelled as the fields and no others, if it is one object of plain values."""
    pairs = json.JSONDecoder(object_pairs_hook=list).raw_decode(value.decode().lstrip())[0]
    known = {f.lower(): f for f in brute.FIELDS}
    kept = {known[k.lower()]: v for k, v in pairs if k.lower() in known}
    return json.dumps(kept, ensure_ascii=False).encode()


def test_keys_are_read_leniently(spark):
    cases = [
        (b'{"NAME":"A","accountnumber":7,"AmountToWithdraw":2.5,"x":{"name":1}}', ("accepted", "A", 7, 2.5, None)),
        (b'{"name":"a","Name":"b","currency":"EUR"}', ("accepted", "b", 0, 0.0, None)),
        (b'{"Name":"say \\"NAME\\": x","atmlocation":"\\"Name\\" : 1"}', ("accepted", 'say "NAME": x', 0, 0.0, '"Name" : 1')),
        (b'{"Name":true}', ("wrong_type",) + (None,) * 4),
        (b'{"ACCOUNTNUMBER":3000000000}', ("overflow",) + (None,) * 4),
        ("{\"namе\":\"a\"}".encode(), ("accepted", None, 0, 0.0, None)),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value binary")
    got = decode_messages(df, any_keys=True).orderBy("i").collect()
    assert [(r.outcome, r.name, r.accountNumber, r.amountToWithDraw, r.atmLocation) for r in got] == [want for _, want in cases]
    assert all(_same(row[0], "unknown_key") for row in _decode_rows(spark, [v for v, _ in cases]))
