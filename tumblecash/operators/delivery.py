"""Repeated deliveries on a queue: landed copies and repeated payloads.

An at-least-once path repeats records in two ways.  A landed copy is the
same record (same topic, partition and offset) written twice by the landing
job; it must count once.  A repeated payload is the same key and value
published again under a new offset, as a producer retry does; the feed
cannot tell a retry from a genuine repeat, so it is reported, not removed.

A payload can repeat many times (tombstones, or a producer stuck retrying),
so a group per payload could be huge.  The plan therefore never gathers a
payload's records in one place: it counts them per (payload, partition)
with map-side partial counts, then finds the payload's first record among
those few per-partition rows (at most one per queue partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tumblecash.operators.offsets import BLOCK_BITS

PARTITION = ["topic", "partition"]
PAYLOAD = ["topic", "key", "value"]


def delivery_repeats(records: DataFrame) -> DataFrame:
    """Per queue partition: rows, distinct records, landed copies and repeated payloads.

    A distinct record repeats a payload when a record earlier in arrival
    order (timestamp, then partition, then offset) in the same topic has the
    same key and value (both possibly null).  Columns: topic, partition,
    rows, records, landed_copies, repeated_payloads.
    """
    rows = records.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("rows"))
    distinct = records.select(*PAYLOAD, "partition", "offset", "timestamp").dropDuplicates([*PARTITION, "offset"])
    order = F.struct("timestamp", "partition", "offset")
    per_partition = distinct.groupBy(*PAYLOAD, "partition").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")
    )
    # Null keys and values group together, as grouping and window keys treat nulls as equal.
    whole_payload = Window.partitionBy(*PAYLOAD)
    flagged = per_partition.withColumn("_payload_first", F.min("_first").over(whole_payload))
    repeats = flagged.select(
        *PARTITION,
        "_n",
        (F.col("_n") - F.when(F.col("_first") == F.col("_payload_first"), 1).otherwise(0)).alias("_repeats"),
    )
    counted = repeats.groupBy(*PARTITION).agg(
        F.sum("_n").alias("records"), F.sum("_repeats").alias("repeated_payloads")
    )
    return rows.join(counted, PARTITION).select(
        *PARTITION,
        "rows",
        F.col("records").cast("bigint").alias("records"),
        (F.col("rows") - F.col("records")).cast("bigint").alias("landed_copies"),
        F.col("repeated_payloads").cast("bigint").alias("repeated_payloads"),
    )


RETRY_SECONDS = 120


def with_retries(records: DataFrame, within_seconds: int = RETRY_SECONDS, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Distinct ``records`` with ``original``: null, or for a producer's retry the record it repeats.

    A record is a retry if the one before it by offset in its partition has the
    same key and value and is at most ``within_seconds`` older.  ``original``
    (offset, timestamp) is the nearest earlier record that is no retry itself.
    ``records`` has topic, partition, offset, timestamp and ``payload``, which
    is equal for equal keys and values.

    A partition is cut into blocks of offsets, each a group of its own; what a
    block needs from those before it is one row per block.
    """
    piece = [*PARTITION, "_block"]
    order = Window.partitionBy(*piece).orderBy("offset")
    blocks = Window.partitionBy(*PARTITION).orderBy("_block")
    this = F.struct("payload", "timestamp")
    rows = records.withColumn("_block", F.shiftright("offset", block_bits))
    ends = rows.groupBy(*piece).agg(F.max_by(this, "offset").alias("_end")).select(*piece, F.lag("_end").over(blocks).alias("_end"))
    before = F.coalesce(F.lag(this).over(order), "_end")
    age = F.unix_micros("timestamp") - F.unix_micros(before["timestamp"])
    again = (before["payload"] == F.col("payload")) & age.between(0, within_seconds * 1_000_000)
    rows = rows.join(ends, piece).withColumn("_retry", F.coalesce(again, F.lit(False))).drop("_end")
    first = F.when(~F.col("_retry"), F.struct("offset", "timestamp"))
    lasts = rows.groupBy(*piece).agg(F.max(first).alias("_last"))
    lasts = lasts.select(*piece, F.last("_last", ignorenulls=True).over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("_last"))
    own = F.last(first, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("_own", own).join(lasts, piece)
    return found.withColumn("original", F.when(F.col("_retry"), F.coalesce("_own", "_last"))).drop("_block", "_retry", "_own", "_last")
