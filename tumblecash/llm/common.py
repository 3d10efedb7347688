"""Pieces shared by the corpus operations: reading documents and staging tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumblecash.session import checkpoint_root
from tumblecash.sources.tables import table_path

DOCUMENTS = "documents"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, DOCUMENTS))


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (null becomes empty), plus the columns in ``more``."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *more)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, as a path that Spark's writers and readers take.

    It lies under ``spark.checkpoint.dir``, which all executors share, and
    keeps that setting's scheme.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the files, so nothing above them runs twice and a lost
    executor costs only its own tasks.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)
