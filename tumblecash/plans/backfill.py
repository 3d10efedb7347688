"""Batch jobs over the stored, typed withdrawals table.

Rows are windowed on their stored ``arrival_ts`` (rows with none are left
out) and ordered by ``seq``, the arrival sequence: the "last" row of a
window is the one with the greatest seq, whatever its timestamp.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.functions.codec import withdrawal_json
from tumblecash.functions.text import upper_text
from tumblecash.operators import windows as W
from tumblecash.plans.common import WITHDRAWALS, publish, run_folder, write_table
from tumblecash.schema import DAY_SECONDS, WINDOW_SECONDS
from tumblecash.sources.queue import QueueEndpoint
from tumblecash.sources.tables import read_withdrawals, table_path

TIME = "arrival_ts"
SEQ = "seq"
MULTI_SIZES = (10, 3600, 86400)
# Consecutive seq values per block when a long window's running totals are split.
SEQ_BLOCK = 1 << 20


def _withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_withdrawals(spark, table_path(tables_dir, WITHDRAWALS))


def backfill_summaries(rows: DataFrame, seconds: int) -> DataFrame:
    """Window summaries of typed withdrawals, with row_count and last_order (greatest seq)."""
    return W.summarize_windows(rows, seconds, TIME, SEQ)


def withdrawal_window_backfill(
    spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS, run_dir: str | None = None
) -> DataFrame:
    """Per-account window summaries of the stored withdrawals, written as a table."""
    run_dir = run_folder(spark, "withdrawal_window_backfill", run_dir)
    summaries = W.summary_columns(backfill_summaries(_withdrawals(spark, tables_dir), window_seconds))
    return write_table(summaries, os.path.join(run_dir, "summaries"))


def daily_withdrawal_backfill(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-account UTC-day totals, last name, last seq and row count, written as a table."""
    run_dir = run_folder(spark, "daily_withdrawal_backfill", run_dir)
    daily = backfill_summaries(_withdrawals(spark, tables_dir), DAY_SECONDS).select(
        *W.SUMMARY_COLUMNS, F.col("last_order").alias("last_seq"), "row_count"
    )
    return write_table(daily, os.path.join(run_dir, "daily_summaries"))


def upper_name_window_summary(spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window summaries with the last name shown upper-cased (null stays null)."""
    summaries = W.summary_columns(backfill_summaries(_withdrawals(spark, tables_dir), window_seconds))
    return summaries.withColumn("name", upper_text("name"))


def summary_backfill_publish(
    spark: SparkSession,
    tables_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    output: QueueEndpoint | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Republish window summaries of the stored withdrawals as the job's JSON messages.

    Each summary is written once as an unkeyed record to the output topic or
    folder.  Columns: window_start, window_end, accountNumber, value.
    """
    run_dir = run_folder(spark, "summary_backfill_publish", run_dir)
    messages = backfill_summaries(_withdrawals(spark, tables_dir), window_seconds).select(
        "window_start", "window_end", "accountNumber", withdrawal_json().alias("value")
    )
    written = write_table(messages, os.path.join(run_dir, "summaries"))
    publish(written, run_dir, output)
    return written


def window_ordered_total(spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window totals added strictly in seq order, bit for bit, with row counts."""
    return W.ordered_window_totals(_withdrawals(spark, tables_dir), window_seconds, TIME, order=(SEQ,))


def window_records_in_order(spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """All withdrawals of each account and window, as an array in seq order."""
    return W.records_in_order(
        _withdrawals(spark, tables_dir),
        window_seconds,
        TIME,
        fields=(SEQ, "name", "amountToWithDraw", "atmLocation"),
    )


def window_running_sum(spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Each withdrawal with its account's window total up to and including it."""
    out = W.window_running_sum(
        _withdrawals(spark, tables_dir),
        window_seconds,
        TIME,
        order=(SEQ,),
        keep=(SEQ, "accountNumber", "name"),
        block=W.sequence_block(SEQ, SEQ_BLOCK),
    )
    return out.select(SEQ, "accountNumber", "window_start", "name", "running_total")


def account_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each withdrawal with its account's cumulative total and count over all history."""
    return W.account_running_total(_withdrawals(spark, tables_dir), SEQ)


def multi_size_window_totals(spark: SparkSession, tables_dir: str, sizes=MULTI_SIZES) -> DataFrame:
    """Summaries for 10-second, hourly and daily windows in one pass."""
    out = W.multi_size_summaries(_withdrawals(spark, tables_dir), sizes, TIME, SEQ)
    return out.withColumn("window_seconds", F.col("window_seconds").cast("int"))


def upper_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every withdrawal's holder name upper-cased; a null name gives null."""
    return _withdrawals(spark, tables_dir).select(SEQ, upper_text("name").alias("name_upper"))


def keyed_upper_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased names keyed by the ATM site as a string key, kept as is.

    The per-key function keeps no state, so it needs no shuffle by key: each
    row maps to one output row in place.
    """
    return _withdrawals(spark, tables_dir).select(SEQ, "atmLocation", upper_text("name").alias("name_upper"))


def window_apply_custom(spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The per-window function hook, run with the windowing job's own function.

    Each account's window of withdrawals is passed in seq order to
    ``last_name_and_total``, which emits the window's summary (last name and
    ordered total).  Any function of the same shape can be plugged in with
    ``tumblecash.operators.apply.apply_per_window``.
    """
    from tumblecash.operators.apply import SUMMARY_SCHEMA, apply_per_window, last_name_and_total

    return apply_per_window(
        _withdrawals(spark, tables_dir), window_seconds, TIME, SEQ, last_name_and_total, SUMMARY_SCHEMA
    )
