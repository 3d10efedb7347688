"""Daily account totals from the message feed, with the feed's known faults corrected."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.functions.codec import decode_messages
from tumblecash.functions.timewin import window_start
from tumblecash.operators.delivery import with_retries
from tumblecash.operators.ingest import distinct_records, spread
from tumblecash.operators.windows import SUMMARY_COLUMNS, summarize_windows
from tumblecash.plans.common import message_order, message_source, report, run_folder, write_table
from tumblecash.schema import ACCEPTED, DAY_SECONDS, DECODED_COLUMNS, QUARANTINE_COLUMNS, REJECTION_REASONS
from tumblecash.sources.queue import QueueEndpoint, read_queue

DAY = ["window_start", "accountNumber"]


def account_in(key: Column) -> Column:
    """The account number that a record's ``key`` spells in ASCII digits, or null."""
    digits = F.regexp_extract(key.cast("string"), r"^0*([1-9][0-9]{0,9})\z", 1)
    number = digits.try_cast("bigint")
    return F.when(number <= 2147483647, number.cast("int"))


def _payload(*parts: str) -> Column:
    """Equal for equal columns, null and empty told apart."""
    return F.unhex(F.md5(F.concat_ws(":", *[F.coalesce(F.hex(p), F.lit("-")) for p in parts]).cast("binary")))


def corrected_daily_totals_job(
    spark: SparkSession, tables_dir: str, source: QueueEndpoint | None = None, run_dir: str | None = None
) -> DataFrame:
    """Daily totals in which producer retries count once and missing accounts come from the record key.

    ``recovered_count`` records of a row had no account of their own.
    ``retry_count`` retries were left out; they count on the day of the record
    they repeat.  ``retries/`` lists all of them with that record's offset,
    ``quarantine/`` the invalid records.
    """
    run_dir = run_folder(spark, "corrected_daily_totals_job", run_dir)
    records = distinct_records(spread(read_queue(spark, message_source(tables_dir, source))))
    decoded = decode_messages(records.withColumn("payload", _payload("key", "value")), account_given=True)
    rejected = F.col("outcome").isin(*REJECTION_REASONS)
    recovered = (F.col("outcome") == F.lit(ACCEPTED)) & ~F.col("account_given") & F.col("_key_account").isNotNull()
    rows = (
        decoded.withColumn("_key_account", account_in(F.col("key")))
        .withColumn("recovered", F.coalesce(recovered, F.lit(False)))
        .withColumn("accountNumber", F.when(F.col("recovered"), F.col("_key_account")).otherwise(F.col("accountNumber")))
        .select(*DECODED_COLUMNS, F.when(rejected, F.col("value")).alias("value"), "outcome", "payload", "recovered")
        .persist()  # finding retries reads the rows several times
    )
    marked = with_retries(rows).drop("payload").persist()
    try:
        quarantine = marked.where(rejected).withColumnRenamed("outcome", "reason").select(*QUARANTINE_COLUMNS)
        quarantine = write_table(quarantine, os.path.join(run_dir, "quarantine"))
        retries = marked.where("original is not null").select("topic", "partition", "offset", F.col("original.offset").alias("repeats_offset"))
        retries = write_table(retries, os.path.join(run_dir, "retries"))
        valid = marked.where(F.col("outcome") == F.lit(ACCEPTED))
        counted = valid.where("original is null").withColumn("window_start", window_start("timestamp", DAY_SECONDS))
        days = summarize_windows(counted, DAY_SECONDS, "timestamp", message_order()).select(*SUMMARY_COLUMNS, "row_count")
        keyed = counted.where("recovered").groupBy(*DAY).agg(F.count(F.lit(1)).alias("recovered_count"))
        again = valid.where("original is not null").withColumn("window_start", window_start("original.timestamp", DAY_SECONDS))
        again = again.groupBy(*DAY).agg(F.count(F.lit(1)).alias("retry_count"))
        totals = days.join(keyed, DAY, "left").join(again, DAY, "left")
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("recovered_count", "retry_count")]
        written = write_table(totals.select(*SUMMARY_COLUMNS, "row_count", *counts), os.path.join(run_dir, "daily_summaries"))
        report(spark, run_dir, quarantined=quarantine.count(), retries=retries.count())
        return written
    finally:
        marked.unpersist()
        rows.unpersist()
