"""Ingest of queue records: identity, decoding, quarantine and strict checks.

A queue record is identified by (topic, partition, offset); copies landed
twice share that identity and count once.  Producer retries carry a new
offset and count again.  Decoding runs map-side, before the shuffle that
removes copies, so the shuffle carries the narrow typed row (and the raw
value only for rejected records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumblecash.functions.codec import decode_messages
from tumblecash.schema import ACCEPTED, DECODED_COLUMNS, OUTCOMES, QUARANTINE_COLUMNS, REJECTION_REASONS, SKIPPED_NULL

RECORD_ID = ["topic", "partition", "offset"]


# Largest source (by Spark's size estimate) that may be re-spread before decoding.
SPREAD_MAX_BYTES = 4 << 30


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(records: DataFrame) -> DataFrame:
    """Spread a small source with fewer splits than task slots over all of them.

    Decoding is CPU-bound and runs before the shuffle that removes copies.
    A large source already has many splits and is left alone, so decoding
    stays map-side and only narrow decoded rows are shuffled; re-spreading
    it would shuffle every raw message.  A small source (a few gigabytes at
    most) with fewer splits than the cluster's default parallelism (one big
    row group, say) is first hash-partitioned by record identity; the later
    deduplication on that identity then needs no second shuffle.
    """
    if records.isStreaming:
        return records
    slots = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= slots or _estimated_bytes(records) > SPREAD_MAX_BYTES:
        return records
    return records.repartition(slots, *RECORD_ID)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return records.dropDuplicates(RECORD_ID)


def classify(records: DataFrame) -> DataFrame:
    """Decoded records with their outcome, one row per record identity.

    Columns: the decoded columns, ``outcome``, and ``value`` (the raw bytes,
    kept only for rejected records since only the quarantine needs them).
    """
    decoded = decode_messages(spread(records)).withColumn(
        "value", F.when(F.col("outcome").isin(*REJECTION_REASONS), F.col("value"))
    )
    return distinct_records(decoded.select(*DECODED_COLUMNS, "value", "outcome"))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed withdrawals of the accepted records."""
    return classified.where(F.col("outcome") == F.lit(ACCEPTED)).select(*DECODED_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected records with topic, partition, offset, timestamp, raw value and reason."""
    return (
        classified.where(F.col("outcome").isin(*REJECTION_REASONS))
        .withColumnRenamed("outcome", "reason")
        .select(*QUARANTINE_COLUMNS)
    )


def require_valid(decoded: DataFrame) -> DataFrame:
    """Keep accepted records, drop literal nulls, and fail on any rejected one.

    The check is a filter predicate, which the optimizer cannot prune away
    the way it can prune an unused projected column, so every record is
    checked before any row leaves the stage.
    """
    outcome = F.col("outcome")
    fail = F.raise_error(
        F.concat(
            F.lit("invalid withdrawal message ("),
            outcome,
            F.lit(") at "),
            F.col("topic"),
            F.lit("/"),
            F.col("partition").cast("string"),
            F.lit("/"),
            F.col("offset").cast("string"),
        )
    )
    keep = (
        F.when(outcome == F.lit(ACCEPTED), F.lit(True))
        .when(outcome == F.lit(SKIPPED_NULL), F.lit(False))
        .otherwise(fail.cast("boolean"))
    )
    return decoded.where(keep)


def _decoded_distinct(records: DataFrame) -> DataFrame:
    """Decoded columns and outcome, one row per record identity.

    Callers filter on the outcome after this step, so the check of every
    record runs where the rows already are, after the one shuffle.
    """
    return distinct_records(decode_messages(spread(records)).select(*DECODED_COLUMNS, "outcome"))


def strict_rows(records: DataFrame) -> DataFrame:
    """Typed withdrawals of all records, failing on the first invalid one."""
    return require_valid(_decoded_distinct(records)).select(*DECODED_COLUMNS)


def lenient_rows(records: DataFrame) -> DataFrame:
    """Typed withdrawals of the valid records; invalid ones are left out."""
    return _decoded_distinct(records).where(F.col("outcome") == F.lit(ACCEPTED)).select(*DECODED_COLUMNS)


def outcome_counts(records: DataFrame) -> DataFrame:
    """Distinct records per outcome, every outcome present, zero counts included.

    Records are reduced to one row per identity and then counted per
    outcome.  The outcome travels as its small integer position in the list
    of outcomes, so both aggregates hold only fixed-width values and run as
    hash aggregates with map-side partial results; names are put back on
    the eight result rows, zero counts included.
    """
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    counted = (
        decode_messages(spread(records))
        .select(*RECORD_ID, F.array_position(names, F.col("outcome")).cast("int").alias("code"))
        .groupBy(*RECORD_ID)
        .agg(F.max("code").alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    spark = records.sparkSession
    zeros = spark.createDataFrame([(i + 1, 0) for i in range(len(OUTCOMES))], "code int, records bigint")
    return (
        counted.unionByName(zeros)
        .groupBy("code")
        .agg(F.sum("records").cast("bigint").alias("records"))
        .orderBy("code")
        .select(F.element_at(names, F.col("code")).alias("outcome"), "records")
    )
