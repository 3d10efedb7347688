"""Preparing a corpus for training, in stages that each take and return documents.

Toxic documents go, then near duplicates, then personal data is replaced,
sources are mixed to their target weights, and the mix is encoded.  ``run``
writes each stage's result to the shared folder and reads it again, so a
stage starts from files and never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tumblecash.llm.bpe import encode_documents, tokenizer_path
from tumblecash.llm.common import read_documents, stage
from tumblecash.llm.jaccard import without_near_duplicates
from tumblecash.llm.mixing import mixed_documents
from tumblecash.llm.pii import redact
from tumblecash.llm.toxicity import fit_from_labels, with_toxicity
from tumblecash.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_from_labels(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with digests of the ids and of the decoded text."""
    return encode_documents(docs, tokenizer_path(), keep_ids=True).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded mix."""
    docs = read_documents(spark, tables_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name)
    return docs
