"""Processing-time windows: each record is windowed by the clock when it is read.

This is the windowing job as a live deployment runs it: a record belongs to
the window of the wall-clock time at which it was read, and a window's
summary is published once the clock has passed the window's end, even if no
further input comes.

Records are dealt over parts by their offsets whatever their account, so a
busy account is not one task's work and copies of a record meet.  Each part keeps its totals of the open windows in state
and a timer for each window's end.  Spark runs a micro-batch at every trigger
while such timers are in use, so they fire on quiet input too.  All parts of a
window fire in the same micro-batch, whose sink adds them up.

All rows of one micro-batch share one time, so window edges are as sharp as
the trigger interval; keep the trigger well under the window.
"""

from __future__ import annotations

import itertools
import os
import time
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tumblecash.functions.codec import decode_messages, withdrawal_json
from tumblecash.operators.ingest import require_valid
from tumblecash.plans.common import MESSAGES
from tumblecash.schema import ACCEPTED, QUARANTINE_COLUMNS, SKIPPED_NULL, WINDOW_SECONDS
from tumblecash.session import new_run_dir, ship_package
from tumblecash.sources.queue import QueueEndpoint, as_queue_records, input_endpoint, output_endpoint, write_queue
from tumblecash.sources.tables import table_path
from tumblecash.streaming.sinks import STATE_PARTITIONS, foreach_batch, message_stream, read_batches, state_settings, write_batch_once

if TYPE_CHECKING:
    import pyarrow as pa

SUMMARY = (
    "window_start timestamp, window_end timestamp, accountNumber int, name string, amountToWithDraw double, "
    "atmLocation string, value binary"
)
# What comes out of a window that fired, or, with a reason, of a rejected record.
_FIRED = {
    "start_ms": "long",
    "accountNumber": "int",
    "name": "string",
    "amountToWithDraw": "double",
    "read_ms": "long",
    "topic": "string",
    "partition": "int",
    "offset": "long",
    "sent_us": "long",
    "value": "binary",
    "reason": "string",
}
# Neighbouring offsets of a queue partition whose records are remembered together.
BLOCK = 4096
# Blocks held in memory while a micro-batch is read.
_HELD = 8192


class OpenWindows(StatefulProcessor):
    """Totals of the open windows of one part of the records, emitted when a window's timer fires.

    Records come as packed tables.  Each adds one entry with its accounts'
    totals, so nothing stored is read before the window ends.  The records
    taken are kept as one bit each, in blocks of neighbouring offsets, so a
    copy counts once whenever it lands.  Rejected records have no window and
    are handed on at once.
    """

    def __init__(self, window_ms: int) -> None:
        self.window_ms = window_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getListState("totals", "start long, accounts binary")
        self.taken = handle.getMapState("taken", "block string", "bits binary")

    def _keep(self, held: dict[str, np.ndarray]) -> None:
        for block, bits in held.items():
            self.taken.updateValue((block,), (np.packbits(bits).tobytes(),))
        held.clear()

    def _fresh(self, rows: pd.DataFrame, held: dict[str, np.ndarray]) -> pd.DataFrame:
        """The rows of records not taken before, each once."""
        if len(held) > _HELD:
            self._keep(held)
        codes, blocks = pd.factorize(rows["block"])
        places = rows["place"].to_numpy()
        for block in blocks:
            if block not in held:
                known = self.taken.getValue((block,))
                held[block] = np.zeros(BLOCK, dtype=bool) if known is None else np.unpackbits(np.frombuffer(known[0], dtype=np.uint8)).astype(bool)
        bits = np.stack([held[block] for block in blocks])
        first = np.unique(codes * BLOCK + places, return_index=True)[1]
        first = first[~bits[codes[first], places[first]]]
        bits[codes[first], places[first]] = True
        for block, now in zip(blocks, bits, strict=True):
            held[block][:] = now
        return rows.iloc[first]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        start = now - now % self.window_ms
        held: dict[str, np.ndarray] = {}
        for records in itertools.chain.from_iterable(table["records"] for table in rows):
            fresh = self._fresh(_unpacked(records), held)
            rejected = fresh["reason"].notna()
            if rejected.any():
                yield fresh[rejected].assign(start_ms=start, accountNumber=0, amountToWithDraw=0.0, read_ms=now)[list(_FIRED)]
            accepted = fresh[~rejected]
            if len(accepted):
                self.handle.registerTimer(start + self.window_ms)
                self.totals.appendValue((start, _packed(_account_totals(accepted).assign(start_ms=start, read_ms=now))))
        self._keep(held)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        start = expiredTimerInfo.getExpiryTimeInMs() - self.window_ms
        later = []
        for first, accounts in self.totals.get():
            if first == start:
                yield _unpacked(accounts).assign(topic=None, sent_us=0, value=None, reason=None)[list(_FIRED)]
            else:
                later.append((first, bytes(accounts)))
        if later:
            self.totals.put(later)
        else:
            self.totals.clear()

    def close(self) -> None:
        pass


def _account_totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Each account's total, and the name, partition and offset of its last record."""
    accounts, of = np.unique(rows["accountNumber"].to_numpy().astype(np.int32), return_inverse=True)
    order = np.lexsort((rows["offset"], rows["partition"]))
    last = np.zeros(len(accounts), dtype=np.int64)
    last[of[order]] = order
    totals = np.bincount(of, weights=rows["amountToWithDraw"].to_numpy())
    return rows.iloc[last][["name", "partition", "offset"]].assign(accountNumber=accounts, amountToWithDraw=totals)


def _packed(table: pd.DataFrame | pa.RecordBatch) -> bytes:
    import pyarrow as pa

    batch = pa.RecordBatch.from_pandas(table, preserve_index=False) if isinstance(table, pd.DataFrame) else table
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    import pyarrow as pa

    return pa.ipc.open_stream(bytes(data)).read_pandas()


def _packed_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part's records in a batch: a stateful step is handed its rows one at a time."""
    import pyarrow as pa

    for batch in batches:
        parts, of = np.unique(batch.column("part").to_numpy(), return_inverse=True)
        packed = [_packed(batch.take(pa.array(np.flatnonzero(of == i)))) for i in range(len(parts))]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(packed, pa.binary())], names=["part", "records"])


def start_wall_clock_windows(
    spark: SparkSession,
    source: QueueEndpoint,
    work_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    trigger_seconds: float = 1.0,
    starting: str = "latest",
    strict: bool = False,
    output: QueueEndpoint | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start the processing-time windowing job and return it running.

    Each summary is published as a JSON message to ``output`` (by default a
    folder in ``work_dir``) and kept under ``summaries/``.  Invalid messages go
    to ``quarantine/`` with their reason, or with ``strict`` stop the query.
    A record that landed twice counts once.  Within one window the last record
    is the last read: by read time, then partition and offset.  Starting again
    with the same ``work_dir`` goes on where the query stopped; windows that
    ended meanwhile are published then.  ``state_partitions`` is fixed by the
    first run; more of them spread a heavier load.
    """
    ship_package(spark)
    target = output or output_endpoint(path=os.path.join(work_dir, "output"))
    records = message_stream(spark, source, work_dir, starting).withColumns(
        {
            "block": F.concat_ws("/", "topic", "partition", F.floor(F.col("offset") / BLOCK)),
            "place": F.pmod("offset", F.lit(BLOCK)),
        }
    )
    part = F.pmod(F.xxhash64("block"), F.lit(state_partitions))
    # Dealt out before decoding, which then has as many tasks however few files there are.
    decoded = decode_messages(records.withColumn("part", part).repartition(state_partitions, "part"))
    if strict:
        decoded = require_valid(decoded)
    rows = decoded.where(F.col("outcome") != F.lit(SKIPPED_NULL)).select(
        "part",
        "block",
        "place",
        "accountNumber",
        "name",
        "amountToWithDraw",
        "topic",
        "partition",
        "offset",
        F.unix_micros("timestamp").alias("sent_us"),
        F.when(F.col("outcome") != F.lit(ACCEPTED), F.col("value")).alias("value"),
        F.when(F.col("outcome") != F.lit(ACCEPTED), F.col("outcome")).alias("reason"),
    )
    window_ms = int(window_seconds * 1000)
    schema = ", ".join(f"{name} {kind}" for name, kind in _FIRED.items())
    packed = rows.mapInArrow(_packed_by_part, "part long, records binary")
    fired = packed.groupBy("part").transformWithStateInPandas(OpenWindows(window_ms), schema, "append", "processingTime")

    def sink(batch: DataFrame, batch_id: int) -> None:
        summaries = (
            batch.where("reason is null")
            .groupBy("start_ms", "accountNumber")
            # A total that is not a number comes out of pandas as null.
            .agg(F.sum(F.coalesce("amountToWithDraw", F.lit(float("nan")))).alias("amountToWithDraw"), F.max_by("name", F.struct("read_ms", "partition", "offset")).alias("name"))
            .select(
                F.timestamp_millis("start_ms").alias("window_start"),
                F.timestamp_millis(F.col("start_ms") + window_ms).alias("window_end"),
                "accountNumber",
                "name",
                "amountToWithDraw",
                F.lit(None).cast("string").alias("atmLocation"),
                withdrawal_json().alias("value"),
            )
        )
        part = f"batch_id={batch_id}"
        if not summaries.isEmpty():
            write_batch_once(summaries, os.path.join(work_dir, "summaries", part))
            records = as_queue_records(summaries, target.topic)
            if target.is_folder:
                write_batch_once(records, os.path.join(target.path, part))
            else:
                write_queue(records, target)
        rejected = batch.where("reason is not null").withColumn("timestamp", F.timestamp_micros("sent_us")).select(*QUARANTINE_COLUMNS)
        if not rejected.isEmpty():
            write_batch_once(rejected, os.path.join(work_dir, "quarantine", part))

    with state_settings(spark, state_partitions):
        return (
            fired.writeStream.outputMode("append")
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
            .trigger(processingTime=f"{trigger_seconds} seconds")
            .foreachBatch(foreach_batch(sink))
            .start()
        )


def wall_clock_window_job(
    spark: SparkSession,
    tables_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    source: QueueEndpoint | None = None,
    work_dir: str | None = None,
    deadline_seconds: float = 3600.0,
    strict: bool = False,
    output: QueueEndpoint | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Run the processing-time job over the landed records until every window has closed.

    The records present are read from the earliest one, windowed by the
    clock, and the query is stopped once the last window holding a record has
    been published.  If that takes longer than ``deadline_seconds``, the job
    fails rather than return part of the windows.
    """
    work_dir = work_dir or new_run_dir(spark, "wall_clock_window_job")
    source = source or input_endpoint(path=table_path(tables_dir, MESSAGES))
    query = start_wall_clock_windows(
        spark, source, work_dir, window_seconds, starting="earliest", strict=strict, output=output, state_partitions=state_partitions
    )
    try:
        _wait_until_closed(query, window_seconds, deadline_seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    summaries = read_batches(spark, os.path.join(work_dir, "summaries"))
    return spark.createDataFrame([], SUMMARY) if summaries is None else summaries.drop("batch_id")


def _wait_until_closed(query: StreamingQuery, window_seconds: int, deadline_seconds: float) -> None:
    """Wait for a micro-batch that began after the end of the last window with a record."""
    start = time.time()
    last_end = start
    done = -1
    while query.exception() is None:
        for progress in query.recentProgress:
            if progress["batchId"] <= done:
                continue
            done = progress["batchId"]
            began = datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00")).astimezone(timezone.utc).timestamp()
            if progress["numInputRows"]:
                read = began + progress["durationMs"]["triggerExecution"] / 1000
                last_end = (read // window_seconds + 1) * window_seconds
            elif began > last_end:
                return
        if time.time() - start > deadline_seconds:
            raise TimeoutError(f"windows were still open after {deadline_seconds} s")
        time.sleep(0.2)
