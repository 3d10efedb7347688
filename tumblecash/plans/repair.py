"""Recovering quarantined messages whose only fault is the spelling or choice of their keys.

The ingested feed lies in one folder, as tables that grow by batches:
``typed/`` (valid rows), ``quarantine/`` (each record's latest reason, null
once it is recovered) and ``daily/`` (the latest summary of each account and
day).  A repair adds a batch to each: the recovered rows, what became of the
records it looked at, and the days they belong to, restated.  All of it
follows from the recovered rows, so a repair that failed is finished by the
next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.functions.codec import decode_messages
from tumblecash.functions.timewin import window_start
from tumblecash.operators import ingest
from tumblecash.operators.windows import SUMMARY_COLUMNS, summarize_windows
from tumblecash.plans.common import message_order, message_source, report, run_folder
from tumblecash.plans.messages import daily_summaries
from tumblecash.schema import ACCEPTED, DAY_SECONDS, DECODED_COLUMNS, QUARANTINE_COLUMNS
from tumblecash.sources.queue import QueueEndpoint, read_queue
from tumblecash.streaming.sinks import ChangeLog, batch_folder, is_written, last_batch, read_batches, write_batch_once

DAY = ["window_start", "accountNumber"]
REPAIRABLE = "unknown_key"


def quarantine_log(folder: str) -> ChangeLog:
    return ChangeLog(os.path.join(folder, "quarantine"), ingest.RECORD_ID)


def daily_log(folder: str) -> ChangeLog:
    return ChangeLog(os.path.join(folder, "daily"), DAY)


def ingest_feed(spark: SparkSession, source: QueueEndpoint, folder: str) -> None:
    """Write the feed's typed rows, quarantine and daily summaries to ``folder``, unless they are there."""
    if is_written(spark, batch_folder(os.path.join(folder, "daily"), 0)):
        return
    classified = ingest.classify(read_queue(spark, source)).persist()
    try:
        write_batch_once(ingest.accepted_rows(classified), batch_folder(os.path.join(folder, "typed"), 0))
        quarantine_log(folder).write_batch(ingest.quarantine_rows(classified), 0)
        daily_log(folder).write_batch(daily_summaries(ingest.accepted_rows(classified)), 0)
    finally:
        classified.unpersist()


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Decode records rejected for an unknown key again, with their keys read leniently; returns the days restated.

    Columns: those of a summary, ``row_count`` and ``recovered_count``.  With
    nothing left to recover, no table changes and no day is returned.
    """
    quarantine, daily = quarantine_log(folder), daily_log(folder)
    typed = os.path.join(folder, "typed")
    number = last_batch(spark, daily.path) + 1
    waiting = quarantine.current(spark, upto=number - 1).where(F.col("reason") == F.lit(REPAIRABLE))
    read = decode_messages(waiting.drop("reason"), any_keys=True).persist()
    try:
        if not is_written(spark, batch_folder(typed, number)) and read.isEmpty():
            return _restated(spark, folder, number)
        accepted = F.col("outcome") == F.lit(ACCEPTED)
        write_batch_once(read.where(accepted).select(*DECODED_COLUMNS), batch_folder(typed, number))
        reason = F.when(~accepted, F.col("outcome")).alias("reason")
        quarantine.write_batch(read.select(*[c for c in QUARANTINE_COLUMNS if c != "reason"], reason), number)
        report(spark, folder, recovered=read.where(accepted).count(), still_invalid=read.where(~accepted).count())
    finally:
        read.unpersist()
    restated = _restated(spark, folder, number)
    daily.write_batch(restated.drop("recovered_count"), number)
    return restated


def _restated(spark: SparkSession, folder: str, number: int) -> DataFrame:
    """Summaries, over all typed rows, of the days with rows of batch ``number``."""
    rows = read_batches(spark, os.path.join(folder, "typed")).where(F.col("batch_id") <= number)
    rows = rows.withColumn("window_start", window_start("timestamp", DAY_SECONDS))
    recovered = rows.where(F.col("batch_id") == number).groupBy(*DAY).agg(F.count(F.lit(1)).alias("recovered_count"))
    touched = rows.join(recovered.select(*DAY), DAY, "left_semi").drop("window_start", "batch_id")
    days = summarize_windows(touched, DAY_SECONDS, "timestamp", message_order()).select(*SUMMARY_COLUMNS, "row_count")
    return days.join(recovered, DAY).select(*SUMMARY_COLUMNS, "row_count", "recovered_count")


def quarantine_repair_job(
    spark: SparkSession, tables_dir: str, source: QueueEndpoint | None = None, run_dir: str | None = None
) -> DataFrame:
    """Ingest the feed, then recover what was rejected for an unknown key; returns the days restated.

    A key counts as one of the four fields whatever the case of its ASCII
    letters, and any other key is ignored; all other rules stay.  A repeated
    run in the same ``run_dir`` recovers no record twice.
    """
    run_dir = run_folder(spark, "quarantine_repair_job", run_dir)
    ingest_feed(spark, message_source(tables_dir, source), run_dir)
    return repair_quarantine(spark, run_dir)
