"""Decoding and encoding of withdrawal messages."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from tumblecash.functions.codec import decode_messages, withdrawal_json

# Made-up message values covering each binding rule; expected
# (outcome, name, accountNumber, amountToWithDraw, atmLocation).
CASES = [
    (b'{"name":"Ana","accountNumber":1,"amountToWithDraw":10.5,"atmLocation":"North"}', ("accepted", "Ana", 1, 10.5, "North")),
    (b"{}", ("accepted", None, 0, 0.0, None)),
    (b'{"name":null,"accountNumber":null,"amountToWithDraw":null}', ("accepted", None, 0, 0.0, None)),
    (b'{"accountNumber":1,"extra":1}', ("unknown_key",) + (None,) * 4),
    (b'{"accountNumber":1,"amountToWithdraw":5}', ("unknown_key",) + (None,) * 4),
    (b'{"accountNumber":"7","amountToWithDraw":"2.5"}', ("accepted", None, 7, 2.5, None)),
    (b'{"accountNumber":7.9}', ("accepted", None, 7, 0.0, None)),
    (b'{"accountNumber":-7.9}', ("accepted", None, -7, 0.0, None)),
    (b'{"accountNumber":2147483648}', ("overflow",) + (None,) * 4),
    (b'{"accountNumber":-2147483649}', ("overflow",) + (None,) * 4),
    (b'{"accountNumber":2147483647.9}', ("accepted", None, 2147483647, 0.0, None)),
    (b'{"accountNumber":"abc"}', ("wrong_type",) + (None,) * 4),
    (b'{"name":12}', ("accepted", "12", 0, 0.0, None)),
    (b'{"name":{"a":1}}', ("wrong_type",) + (None,) * 4),
    (b'{"name":[1]}', ("wrong_type",) + (None,) * 4),
    (b'{"name":true}', ("wrong_type",) + (None,) * 4),
    (b'{"name":', ("malformed",) + (None,) * 4),
    (b"", ("empty",) + (None,) * 4),
    (None, ("empty",) + (None,) * 4),
    (b"null", ("skipped_null",) + (None,) * 4),
    (b"[{\"accountNumber\":1}]", ("not_object",) + (None,) * 4),
    (b'"text"', ("not_object",) + (None,) * 4),
    (b"42", ("not_object",) + (None,) * 4),
    (b'{"accountNumber":1,"accountNumber":2}', ("accepted", None, 2, 0.0, None)),
    (b"{'accountNumber':1}", ("malformed",) + (None,) * 4),
    (b'{"accountNumber":1} x', ("accepted", None, 1, 0.0, None)),
    (b'{"amountToWithDraw":"NaN"}', ("accepted", None, 0, float("nan"), None)),
    (b'{"amountToWithDraw":NaN}', ("malformed",) + (None,) * 4),
    (b'{"accountNumber":true}', ("wrong_type",) + (None,) * 4),
    (b'{"name":"\xe9x"}', ("malformed",) + (None,) * 4),
    (b'  {\n  "atmLocation" : "Quay 3",\n  "accountNumber" : 5 }', ("accepted", None, 5, 0.0, "Quay 3")),
    (b'{"name":"Stra\xc3\x9fe  ","amountToWithDraw":-20}', ("accepted", "Straße  ", 0, -20.0, None)),
    (b'{"amountToWithDraw":1e400}', ("accepted", None, 0, float("inf"), None)),
    (b'{"amountToWithDraw":"x1"}', ("wrong_type",) + (None,) * 4),
    (b'{"extra":{"a":1},"name":true}', ("unknown_key",) + (None,) * 4),
    (b'{"name":12.50}', ("accepted", "12.50", 0, 0.0, None)),
    (b'{"name":1e3,"atmLocation":12345678901234567890123456789012345678901}', ("accepted", "1e3", 0, 0.0, "12345678901234567890123456789012345678901")),
    (b'{"accountNumber":"5d"}', ("wrong_type",) + (None,) * 4),
    (b'{"amountToWithDraw":"0x1p3"}', ("wrong_type",) + (None,) * 4),
    (b'{"amountToWithDraw":"nan"}', ("wrong_type",) + (None,) * 4),
    (b'{"amountToWithDraw":"-Infinity"}', ("accepted", None, 0, float("-inf"), None)),
    (b"null x", ("not_object",) + (None,) * 4),
    (b'{"name":true,"accountNumber":99999999999}', ("wrong_type",) + (None,) * 4),
    (b'{"name": 12} {"name": 13}', ("accepted", "12", 0, 0.0, None)),
    (b'{"atmLocation": "}\\"name\\": 7", "name": 1.50} , "name": 2', ("accepted", "1.50", 0, 0.0, '}"name": 7')),
    (b'{"n\\u0061me": 5}', ("accepted", "5", 0, 0.0, None)),
    (b'{"name": 1, "n\\u0061me": 5}', ("accepted", "5", 0, 0.0, None)),
    (b'{"name":{"a":1,"a":2}}', ("wrong_type",) + (None,) * 4),
    (b'{"name":"x","accountNumber":[{"a":1,"a":2}]} x', ("wrong_type",) + (None,) * 4),
    (b'{"name":{"a":1,"a":2},"Name":1}', ("unknown_key",) + (None,) * 4),
    (b'[{"a":1,"a":2}]', ("not_object",) + (None,) * 4),
    (b'{"name":{"a":1,"a":2}', ("malformed",) + (None,) * 4),
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _decode_rows(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    out = decode_messages(df).orderBy("i").collect()
    return [(r.outcome, r.name, r.accountNumber, r.amountToWithDraw, r.atmLocation) for r in out]


def test_binding_rules(spark):
    got = _decode_rows(spark, [v for v, _ in CASES])
    for (value, want), have in zip(CASES, got):
        assert all(_same(a, b) for a, b in zip(have, want)), (value, have, want)


def test_brute_force_agrees_on_cases():
    for value, want in CASES:
        have = brute.decode(value)
        assert all(_same(a, b) for a, b in zip(have, want)), (value, have, want)


@pytest.mark.parametrize("table_dir", ["odd", "sf001"])
def test_matches_brute_force_on_tables(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    path = f"{folder}/atm_messages.parquet"
    rows = pq.read_table(path, columns=["topic", "partition", "offset", "value"]).to_pylist()
    want = {(r["topic"], r["partition"], r["offset"]): brute.decode(r["value"]) for r in rows}
    df = decode_messages(spark.read.parquet(path))
    have = {
        (r.topic, r.partition, r.offset): (r.outcome, r.name, r.accountNumber, r.amountToWithDraw, r.atmLocation)
        for r in df.collect()
    }
    assert have.keys() == want.keys()
    bad = [k for k in want if not all(_same(a, b) for a, b in zip(have[k], want[k]))]
    assert not bad, [(k, have[k], want[k]) for k in bad[:5]]


def test_export_format(spark):
    # Made-up summaries covering nulls, quotes, non-ASCII text and non-finite totals.
    rows = [
        ("Al", 1, 30.0),
        (None, 2, 1e7),
        ("Émile \"q\"", 3, 0.0001),
        ("x", 4, float("nan")),
        ("y", 5, float("inf")),
        ("z", 6, float("-inf")),
    ]
    df = spark.createDataFrame(rows, "name string, accountNumber int, amountToWithDraw double")
    values = [bytes(r.value) for r in df.select(withdrawal_json().alias("value")).collect()]
    assert values[0] == b'{"name":"Al","accountNumber":1,"amountToWithDraw":30.0,"atmLocation":null}'
    assert values[1].startswith(b'{"name":null,"accountNumber":2,')
    assert "Émile".encode() in values[2]
    assert b'"amountToWithDraw":"NaN"' in values[3]
    assert b'"amountToWithDraw":"Infinity"' in values[4]
    assert b'"amountToWithDraw":"-Infinity"' in values[5]
    for v in values:
        assert list(json.loads(v).keys()) == ["name", "accountNumber", "amountToWithDraw", "atmLocation"]
    back = _decode_rows(spark, values)
    for (name, acct, amount), have in zip(rows, back):
        assert have[0] == "accepted" and have[1] == name and have[2] == acct and _same(have[3], amount)


def test_export_round_trip(spark, sf001):
    """Encoding a summary and decoding it again gives back its fields exactly."""
    summaries = spark.read.parquet(f"{sf001}/window_summaries.parquet")
    encoded = summaries.select("name", "accountNumber", "amountToWithDraw", withdrawal_json().alias("value"))
    back = decode_messages(encoded.withColumnRenamed("name", "n0").withColumnRenamed(
        "accountNumber", "a0").withColumnRenamed("amountToWithDraw", "m0"))
    bad = back.where(
        (F.col("outcome") != "accepted")
        | ~F.col("name").eqNullSafe(F.col("n0"))
        | (F.col("accountNumber") != F.col("a0"))
        | ~F.col("amountToWithDraw").eqNullSafe(F.col("m0"))
        | F.col("atmLocation").isNotNull()
    )
    assert bad.count() == 0
