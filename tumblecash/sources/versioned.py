"""A Parquet table replaced as a whole, one complete version at a time.

Each version is a full Parquet folder ``v=<n>`` inside the table folder.
Spark's file commit protocol writes the ``_SUCCESS`` marker only after every
task of the write has committed, so the current version is the greatest
``n`` whose folder holds that marker.  A writer builds version ``n + 1``
beside the current one; if it fails, no marker appears and readers stay on
version ``n``.  This needs no rename, so it works the same on a local disk,
HDFS or an object store.  Old versions are kept for readers still on them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tumblecash.sources import fs

MARKER = "_SUCCESS"


def _versions(spark: SparkSession, table: str) -> list[int]:
    found = []
    for name in fs.list_names(spark, table):
        if name.startswith("v=") and name[2:].isdigit():
            found.append(int(name[2:]))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> int | None:
    """The greatest fully written version, or None if there is none."""
    for version in reversed(_versions(spark, table)):
        if fs.exists(spark, os.path.join(table, f"v={version}", MARKER)):
            return version
    return None


def read_current(spark: SparkSession, table: str) -> DataFrame:
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no committed version in {table}")
    return spark.read.parquet(os.path.join(table, f"v={version}"))


def commit(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version of ``table``; it is current once fully written.

    A failed write left earlier leaves a folder without the marker; the next
    commit takes the number after it, so a half-written folder is never reused.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") == "false":
        raise RuntimeError("versioned tables need Spark to write _SUCCESS markers")
    existing = _versions(spark, table)
    version = (existing[-1] if existing else 0) + 1
    df.write.mode("errorifexists").parquet(os.path.join(table, f"v={version}"))
    return version
