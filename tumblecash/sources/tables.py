"""Readers for the stored tables: typed withdrawals, text lines, daily summaries.

Each table is read with its fixed schema (no inference), as a batch or as a
stream of Parquet files.  A table location may be a folder of Parquet files
or a single Parquet file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tumblecash.schema import DAILY_SUMMARY, TEXT_LINE, TIMED_WITHDRAWAL
from tumblecash.sources import fs


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``name.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int | None = None
) -> DataFrame:
    """A Parquet table as a stream; a single file is read as its folder plus a name filter."""
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet") and not fs.is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)


def read_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TIMED_WITHDRAWAL)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TEXT_LINE)


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, DAILY_SUMMARY)
