"""Daily totals built from history in one batch and kept current by a stream from there on.

Each queue partition is cut at one offset.  The batch takes what lies before
it, the stream starts exactly there, so no record is counted by both and none
is left out, whatever its timestamp.  Both add to the same table of totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tumblecash.functions.codec import decode_messages
from tumblecash.operators import ingest
from tumblecash.operators.windows import SUMMARY_COLUMNS, summarize_windows
from tumblecash.plans.common import message_order, message_source
from tumblecash.schema import DAY_SECONDS
from tumblecash.session import new_run_dir
from tumblecash.sources.queue import QueueEndpoint, StartOffsets, read_queue
from tumblecash.streaming.sinks import (
    SeenRecords,
    WindowTotals,
    batch_folder,
    is_written,
    message_stream,
    read_batch,
    start_stream,
    write_batch_once,
)

DAY = ["window_start", "accountNumber"]
HANDOVER_SECONDS = 12 * 3600


def handover_offsets(records: DataFrame, handover: str | None = None) -> DataFrame:
    """``topic, partition, offset``: the first offset with a timestamp at or after ``handover``, else the next one.

    By default the handover is twelve hours before the newest record.
    """
    if handover is None:
        newest = records.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        at = F.timestamp_micros(F.lit((newest or 0) - HANDOVER_SECONDS * 1_000_000))
    else:
        at = F.lit(handover).cast("timestamp")
    first = F.min(F.when(F.col("timestamp") >= at, F.col("offset")))
    return records.groupBy("topic", "partition").agg(F.coalesce(first, F.max("offset") + 1).alias("offset"))


def _totals(work_dir: str) -> WindowTotals:
    return WindowTotals(os.path.join(work_dir, "totals"), DAY)


def _add(records: DataFrame, work_dir: str, number: int) -> None:
    """Add the daily totals of distinct ``records`` as batch ``number``, and their invalid ones to the quarantine."""
    classified = decode_messages(records).persist()
    try:
        write_batch_once(ingest.quarantine_rows(classified), batch_folder(os.path.join(work_dir, "quarantine"), number))
        days = summarize_windows(ingest.accepted_rows(classified), DAY_SECONDS, "timestamp", message_order())
        _totals(work_dir).write_batch(days, number)
    finally:
        classified.unpersist()


def build_history(spark: SparkSession, source: QueueEndpoint, work_dir: str, handover: str | None = None) -> StartOffsets:
    """Write the totals of all records before the handover, once; returns where the stream starts."""
    start = os.path.join(work_dir, "start")
    records = read_queue(spark, source)
    if not is_written(spark, batch_folder(start, 0)):
        write_batch_once(handover_offsets(records, handover), batch_folder(start, 0))
    cuts = read_batch(spark, start, 0)
    if not is_written(spark, batch_folder(_totals(work_dir).path, 0)):
        past = records.join(F.broadcast(cuts.withColumnRenamed("offset", "_cut")), ["topic", "partition"]).where("offset < _cut")
        _add(past.drop("_cut").dropDuplicates(ingest.RECORD_ID), work_dir, 0)
    offsets: StartOffsets = {}
    for row in cuts.collect():  # one row for each queue partition
        offsets.setdefault(row["topic"], {})[row["partition"]] = row["offset"]
    return offsets


def start_from_history(
    spark: SparkSession,
    source: QueueEndpoint,
    work_dir: str,
    offsets: StartOffsets,
    trigger_seconds: float | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream that takes over at ``offsets``; with ``trigger_seconds`` it keeps running."""
    seen = SeenRecords(os.path.join(work_dir, "seen"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _add(seen.fresh(batch, batch_id), work_dir, batch_id + 1)
        seen.add(batch, batch_id)

    records = message_stream(spark, source, work_dir, offsets, max_files_per_batch)
    writer = (
        records.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .foreachBatch(sink)
    )
    return start_stream(writer, trigger_seconds)


def daily_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current totals, and how many records of each row came with the batch and with the stream."""
    history = read_batch(spark, _totals(work_dir).path, 0).select(*DAY, F.col("row_count").alias("_batch"))
    batch = F.coalesce("_batch", F.lit(0)).cast("bigint")
    totals = _totals(work_dir).current(spark).join(history, DAY, "left")
    return totals.select(*SUMMARY_COLUMNS, "row_count", batch.alias("batch_count"), (F.col("row_count") - batch).alias("stream_count"))


def backfill_stream_handover_job(
    spark: SparkSession,
    tables_dir: str,
    handover: str | None = None,
    source: QueueEndpoint | None = None,
    work_dir: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Daily totals of the feed: history in one batch, the rest by a stream over what is available.

    Landed copies count once and invalid messages are quarantined.  A repeated
    run in the same ``work_dir`` goes on where the last one stopped.
    """
    work_dir = work_dir or new_run_dir(spark, "backfill_stream_handover_job")
    source = message_source(tables_dir, source)
    offsets = build_history(spark, source, work_dir, handover)
    start_from_history(spark, source, work_dir, offsets, max_files_per_batch=max_files_per_batch)
    return daily_totals(spark, work_dir)
