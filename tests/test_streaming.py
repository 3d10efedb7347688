"""Streaming jobs: many batches, stops and restarts give the batch results."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tumblecash.functions.codec import decode_messages
from tumblecash.sources.queue import input_endpoint
from tumblecash.streaming import wallclock

UTC = dt.timezone.utc


def _split(table: pa.Table, folder: str, name: str, parts: int, first: int | None = None, start: int = 0) -> None:
    """Write ``table`` as ``parts`` files of ``folder/name.parquet/``; only files start..first-1 if given."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    size = -(-table.num_rows // parts)
    stop = parts if first is None else first
    for i in range(start, stop):
        _write_in_order(table.slice(i * size, size), os.path.join(target, f"part-{i:04d}.parquet"), i)


def _write_in_order(table: pa.Table, path: str, position: int) -> None:
    """Write one file with a modification time that orders it for the file stream."""
    pq.write_table(table, path)
    stamp = 1_700_000_000 + position
    os.utime(path, (stamp, stamp))


def _shuffled(path: str, seed: int = 7) -> pa.Table:
    t = pq.read_table(path)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    return t.take(pa.array(idx))


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _by_key(row):
    return row[0], row[1]


def _approx_equal(a, b, float_idx):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if i in float_idx:
                assert u == pytest.approx(v, rel=1e-9, abs=1e-6) or (u != u and v != v)
            else:
                assert u == v


def _clean_messages(spark, folder, out):
    raw = spark.read.parquet(f"{folder}/atm_messages.parquet")
    decode_messages(raw).where("outcome in ('accepted', 'skipped_null')").select(*raw.columns).coalesce(1).write.parquet(out)
    table = pq.read_table(out)
    i = table.schema.get_field_index("timestamp")
    return table.set_column(i, "timestamp", table.column(i).cast(pa.timestamp("us", tz="UTC")))


MESSAGE = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _messages(path, values, first=0):
    """One file of made-up messages in queue partition 0, its first one landed twice."""
    now = dt.datetime.now(tz=UTC)
    rows = [{"value": v, "topic": "t", "partition": 0, "offset": first + i, "timestamp": now, "timestampType": 0} for i, v in enumerate(values)]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist([rows[0], *rows], MESSAGE), path)


def test_wall_clock_windows_close_when_quiet(spark, scratch):
    """Made-up messages for one account in one file, then silence: the window still closes and is published."""
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    _messages(f"{src}/atm_messages.parquet/part-0.parquet", [
        b'{"name":"Ana","accountNumber":5,"amountToWithDraw":1.0}', b"null", b'{"names":"Ana"}', b"",
        *[b'{"name":"n%d","accountNumber":5,"amountToWithDraw":1.0}' % i for i in range(40)],
        b'{"name":"Bo","accountNumber":5,"amountToWithDraw":2.0}'])
    out = wallclock.wall_clock_window_job(spark, src, window_seconds=2, work_dir=work, deadline_seconds=60, state_partitions=2)
    assert [(r.accountNumber, r.amountToWithDraw, r.name) for r in out.collect()] == [(5, 43.0, "Bo")]
    published = spark.read.parquet(f"{work}/output").collect()
    assert [(r.key, bytes(r.value)) for r in published] == [
        (None, b'{"name":"Bo","accountNumber":5,"amountToWithDraw":43.0,"atmLocation":null}')]
    rejected = spark.read.parquet(f"{work}/quarantine").collect()
    assert {(r.offset, r.reason, bytes(r.value)) for r in rejected} == {(2, "unknown_key", b'{"names":"Ana"}'), (3, "empty", b"")}
    assert len(rejected) == 2
    with pytest.raises(TimeoutError):
        wallclock.wall_clock_window_job(spark, src, window_seconds=3600, work_dir=os.path.join(scratch, "late"), deadline_seconds=3, state_partitions=2)
    with pytest.raises(Exception, match="invalid withdrawal message"):
        wallclock.wall_clock_window_job(spark, src, window_seconds=2, work_dir=os.path.join(scratch, "strict"), strict=True, state_partitions=2)


def test_live_job_reads_what_comes_and_survives_a_stop(spark, scratch):
    """Only messages landing after the first start count; a window left open by a stop is published later."""
    path, work = os.path.join(scratch, "atm_messages.parquet"), os.path.join(scratch, "work")
    _messages(f"{path}/old.parquet", [b'{"accountNumber":1,"amountToWithDraw":100.0}'])
    source = input_endpoint(path=path)

    def until(query, done):
        for _ in range(300):
            if query.exception() is not None:
                raise query.exception()
            if done():
                break
            time.sleep(0.2)
        query.stop()
        assert done()

    started = time.time()
    query = wallclock.start_wall_clock_windows(spark, source, work, window_seconds=10, state_partitions=2)
    time.sleep(1.5)
    _messages(f"{path}/new.parquet", [b'{"accountNumber":1,"amountToWithDraw":7.0}'], first=1)
    until(query, lambda: any(p["numInputRows"] for p in query.recentProgress if p["timestamp"] > dt.datetime.fromtimestamp(started + 1, UTC).isoformat()))
    query = wallclock.start_wall_clock_windows(spark, source, work, window_seconds=10, state_partitions=2)
    until(query, lambda: os.path.isdir(f"{work}/output") and any("_SUCCESS" in f for _, _, f in os.walk(f"{work}/output")))
    assert [r.amountToWithDraw for r in spark.read.parquet(f"{work}/summaries").collect()] == [7.0]


def _connector_present(spark) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def test_broker_source_explains_missing_connector(spark):
    """Without the queue connector jar, asking for a topic says what is missing."""
    from tumblecash.sources.queue import input_endpoint, read_queue, read_queue_stream

    if _connector_present(spark):
        pytest.skip("the queue connector is installed")
    endpoint = input_endpoint(topic="input-topic", servers="localhost:9092")
    with pytest.raises(RuntimeError, match="queue connector"):
        read_queue(spark, endpoint)
    with pytest.raises(RuntimeError, match="queue connector"):
        read_queue_stream(spark, endpoint)
