"""Loading the message feed into the stored withdrawals table, numbered in arrival order.

A load appends a numbered batch beside the stored table and is safe to
repeat at any point.  Its steps, each written once and skipped when already
complete:

1. the new records, decoded and sorted by arrival: valid ones to
   ``loads/``, invalid ones with their reason to ``quarantine/``;
2. the valid rows with their numbers, in the table's own columns, to
   ``withdrawals/``, which is when readers see them;
3. the offsets taken so far, to ``seen/``.

A load that failed half-way leaves the table as it was, and is finished by
the next one before that looks for new records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumblecash.operators import ingest
from tumblecash.operators.offsets import RANGES, merged_ranges, no_offsets, offset_ranges, unseen
from tumblecash.plans.common import MESSAGE_ORDER, WITHDRAWALS, message_source, report, run_folder
from tumblecash.schema import TIMED_WITHDRAWAL, WITHDRAWAL_FIELDS
from tumblecash.sources.queue import QueueEndpoint, read_queue
from tumblecash.sources.tables import read_withdrawals, table_path
from tumblecash.streaming.sinks import batch_folder, is_written, last_batch, read_batch, read_batches, write_batch_once

LOADED = ["topic", "partition", "offset", "seq", *WITHDRAWAL_FIELDS, "arrival_ts"]
_TASK_BITS = 33


def in_arrival_order(rows: DataFrame) -> DataFrame:
    """``rows`` sorted over all tasks by arrival, with the task's number and the place in it as ``place``.

    Each task sorts one range of arrival times.
    """
    order = [*MESSAGE_ORDER, "topic"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())


def numbered(placed: DataFrame, after: int) -> DataFrame:
    """``seq`` from ``after`` + 1 on, without gaps, for rows written by ``in_arrival_order``.

    A task's numbers start after those of the tasks before it, whose row
    counts are one small row each.
    """
    task = F.shiftright("place", _TASK_BITS)
    counts = placed.groupBy(task.alias("task")).count()
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("place").bitwiseAND((1 << _TASK_BITS) - 1)
    return (
        placed.withColumn("task", task)
        .join(starts, "task")
        .withColumn("seq", F.lit(after + 1).cast("bigint") + F.col("_before") + within)
        .drop("task", "place", "_before")
    )


def stored_withdrawals(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The stored withdrawals with every batch loaded into ``table``."""
    stored = read_withdrawals(spark, table_path(tables_dir, WITHDRAWALS))
    loaded = read_batches(spark, os.path.join(table, "withdrawals"), schema=TIMED_WITHDRAWAL)
    return stored if loaded is None else stored.unionByName(loaded.drop("batch_id"))


def _append_batch(spark: SparkSession, tables_dir: str, source: QueueEndpoint | None, table: str, number: int) -> DataFrame:
    """Load batch ``number``, or finish it, and return its rows."""
    folder = {name: batch_folder(os.path.join(table, name), number) for name in ("loads", "quarantine", "withdrawals", "seen")}
    before = read_batch(spark, os.path.join(table, "seen"), number - 1, RANGES)
    before = no_offsets(spark) if before is None else before
    if not is_written(spark, folder["loads"]):
        classified = ingest.classify(unseen(read_queue(spark, message_source(tables_dir, source)), before)).persist()
        try:
            write_batch_once(ingest.quarantine_rows(classified), folder["quarantine"])
            write_batch_once(in_arrival_order(ingest.accepted_rows(classified)), folder["loads"])
        finally:
            classified.unpersist()
    placed, rejected = (read_batch(spark, os.path.join(table, name), number) for name in ("loads", "quarantine"))
    earlier = read_batches(spark, os.path.join(table, "withdrawals"), schema=TIMED_WITHDRAWAL)
    stored = read_withdrawals(spark, table_path(tables_dir, WITHDRAWALS)).select(F.max("seq").alias("seq"))
    if earlier is not None:
        stored = stored.union(earlier.where(F.col("batch_id") < number).select(F.max("seq")))
    last = stored.agg(F.max("seq")).first()[0]
    rows = numbered(placed.withColumnRenamed("timestamp", "arrival_ts"), -1 if last is None else last).select(*LOADED)
    write_batch_once(rows.select(*TIMED_WITHDRAWAL.fieldNames()), folder["withdrawals"])
    taken = offset_ranges(placed).union(offset_ranges(rejected)).unionByName(before)
    write_batch_once(merged_ranges(taken), folder["seen"])
    report(spark, table, loaded=placed.count(), quarantined=rejected.count(), batch=number)
    return rows


def withdrawals_table_load(
    spark: SparkSession, tables_dir: str, source: QueueEndpoint | None = None, table: str | None = None
) -> DataFrame:
    """Append the feed's new valid messages to the stored withdrawals; returns the appended rows.

    ``table`` is the folder of the loaded batches (a new one by default);
    ``stored_withdrawals`` reads the whole table.  A record is known by its
    topic, partition and offset: running again appends only what is new.
    Numbers go up with (timestamp, partition, offset), after all stored ones.
    """
    table = run_folder(spark, "withdrawals_table_load", table)
    done = last_batch(spark, os.path.join(table, "seen"))
    number = 0 if done is None else done + 1
    if is_written(spark, batch_folder(os.path.join(table, "loads"), number)):
        finished = _append_batch(spark, tables_dir, source, table, number)
        return finished.unionByName(_append_batch(spark, tables_dir, source, table, number + 1))
    return _append_batch(spark, tables_dir, source, table, number)
