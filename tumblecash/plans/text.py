"""Upper-casing jobs over the text-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tumblecash.functions.text import upper_text
from tumblecash.plans.common import TEXT_LINES
from tumblecash.sources.tables import read_text_lines, table_path


def upper_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text line upper-cased with the full Unicode mapping; null stays null."""
    lines = read_text_lines(spark, table_path(tables_dir, TEXT_LINES))
    return lines.select("line_id", upper_text("value").alias("value_upper"))
