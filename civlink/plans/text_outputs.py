"""Text jobs over web pages and conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civlink.operators import text
from civlink.sources.tables import read_table


def count_markup_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markup tokens (starting with '<', closing tags included) per page."""
    return text.count_markup_tokens(read_table(spark, data_dir, "pages"), ["page_id"], "html")


def html_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's turns as one HTML unordered list, in turn order."""
    return text.html_list(read_table(spark, data_dir, "conversations"), ["conv_id"], "turn", "text")
