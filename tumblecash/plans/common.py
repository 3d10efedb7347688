"""Shared pieces of the job plans: where inputs live and how outputs are written."""

from __future__ import annotations

import json
import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.session import new_run_dir
from tumblecash.sources import fs
from tumblecash.sources.queue import QueueEndpoint, as_queue_records, input_endpoint, output_endpoint, write_queue
from tumblecash.sources.tables import table_path

log = logging.getLogger("tumblecash")

MESSAGES = "atm_messages"
WITHDRAWALS = "withdrawals"
TEXT_LINES = "text_lines"
WINDOW_SUMMARIES = "window_summaries"

# Arrival order of queue records: time, then partition, then offset.
MESSAGE_ORDER = ("timestamp", "partition", "offset")


def message_order() -> Column:
    return F.struct(*MESSAGE_ORDER)


def message_source(tables_dir: str, source: QueueEndpoint | None = None) -> QueueEndpoint:
    return source or input_endpoint(path=table_path(tables_dir, MESSAGES))


def run_folder(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, job)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Spark's commit protocol publishes the files only when every task has
    succeeded, so a failed job leaves no partial table behind, and readers
    of the result never recompute the plan that produced it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(values: DataFrame, run_dir: str, output: QueueEndpoint | None) -> QueueEndpoint:
    """Write each ``value`` as an unkeyed record to the output topic or folder."""
    target = output or output_endpoint(path=os.path.join(run_dir, "output"))
    write_queue(as_queue_records(values, target.topic), target)
    return target


def report(spark: SparkSession, run_dir: str, **figures) -> None:
    """Record run figures (such as quarantined counts) beside the outputs."""
    log.info("run report %s: %s", run_dir, figures)
    fs.write_text(spark, os.path.join(run_dir, "report.json"), json.dumps(figures, sort_keys=True))
