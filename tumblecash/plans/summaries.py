"""Jobs over daily window summaries: JSON export and the daily upsert."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.functions.codec import withdrawal_json
from tumblecash.functions.timewin import window_end, window_start
from tumblecash.plans.common import WINDOW_SUMMARIES, WITHDRAWALS, run_folder
from tumblecash.schema import DAY_SECONDS
from tumblecash.sources import versioned
from tumblecash.sources.tables import read_daily_summaries, read_withdrawals, table_path

KEY = ["accountNumber", "window_start"]

# Largest mark table (one row per account and day) sent whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summary row as the job's JSON output message (repeated rows repeat).

    Columns: accountNumber, window_start, value.
    """
    summaries = read_daily_summaries(spark, table_path(tables_dir, WINDOW_SUMMARIES))
    return summaries.select(
        "accountNumber",
        "window_start",
        withdrawal_json(location="atmLocation").alias("value"),
    )


def merge_daily(target: DataFrame, withdrawals: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Merge daily summaries of new withdrawals into existing daily summaries.

    Exact repeated target rows count once.  A withdrawal counts only if its
    seq exceeds the target's last_seq for its account and day, which makes
    the merge idempotent: merging its own output again with the same
    withdrawals changes nothing.

    The per-day marks (one row per target key) are broadcast only when a
    count proves them small; otherwise the filter is a shuffled left join,
    where adaptive execution splits a busy account's partitions.
    """
    target = target.dropDuplicates(KEY)
    marks = target.select(*KEY, F.col("last_seq").alias("_mark"))
    if marks.count() <= broadcast_max_rows:
        marks = F.broadcast(marks)
    new = withdrawals.where(F.col("arrival_ts").isNotNull()).withColumn(
        "window_start", window_start("arrival_ts", DAY_SECONDS)
    )
    fresh = (
        new.join(marks, KEY, "left")
        .where(F.col("_mark").isNull() | (F.col("seq") > F.col("_mark")))
        .groupBy(*KEY)
        .agg(
            F.sum("amountToWithDraw").alias("_sum"),
            F.count(F.lit(1)).alias("_count"),
            F.max("seq").alias("_last"),
            F.max_by("name", "seq").alias("_name"),
        )
    )
    t = target.alias("t")
    n = fresh.alias("n")
    merged = t.join(n, KEY, "full")
    has_new = F.col("n._last").isNotNull()
    return merged.select(
        "accountNumber",
        "window_start",
        window_end("window_start", DAY_SECONDS).alias("window_end"),
        F.when(has_new, F.col("n._name")).otherwise(F.col("t.name")).alias("name"),
        (F.coalesce(F.col("t.amountToWithDraw"), F.lit(0.0)) + F.coalesce(F.col("n._sum"), F.lit(0.0))).alias(
            "amountToWithDraw"
        ),
        F.lit(None).cast("string").alias("atmLocation"),
        F.greatest(F.col("t.last_seq"), F.col("n._last")).alias("last_seq"),
        (F.coalesce(F.col("t.row_count"), F.lit(0)) + F.coalesce(F.col("n._count"), F.lit(0)))
        .cast("bigint")
        .alias("row_count"),
    )


def upsert_daily_table(spark: SparkSession, table: str, withdrawals: DataFrame) -> DataFrame:
    """Merge ``withdrawals`` into the versioned daily summary table at ``table``.

    The merged table is written as a new version and becomes current only
    once fully written; if the merge fails, the table stays as it was.
    """
    merged = merge_daily(versioned.read_current(spark, table), withdrawals)
    versioned.commit(merged, table)
    return versioned.read_current(spark, table)


def daily_window_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge daily summaries of the withdrawals into the daily summary table.

    With ``table`` (a versioned table folder), the merge becomes its next
    version.  With no ``table``, the summaries under ``tables_dir`` are the
    target: they are read in place, never copied or changed, and the merged
    result becomes the first version of a new versioned table in a run
    folder, which later merges can use as their target.
    """
    withdrawals = read_withdrawals(spark, table_path(tables_dir, WITHDRAWALS))
    if table is not None:
        return upsert_daily_table(spark, table, withdrawals)
    table = os.path.join(run_folder(spark, "daily_window_upsert", None), "daily_summaries")
    target = read_daily_summaries(spark, table_path(tables_dir, WINDOW_SUMMARIES))
    versioned.commit(merge_daily(target, withdrawals), table)
    return versioned.read_current(spark, table)
