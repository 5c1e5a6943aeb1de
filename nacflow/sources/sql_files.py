"""Run ad-hoc Spark SQL text or a saved ``.sql`` file with named parameters
over the registered log views."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from nacflow.sources.tables import register_views


def read_sql_text(spark: SparkSession, text_or_path: str) -> str:
    """The query text itself, a packaged query name, or a file path (any Hadoop file system)."""
    if text_or_path.endswith(".sql"):
        packaged = resources.files("nacflow.sql").joinpath(text_or_path)
        if packaged.is_file():
            return packaged.read_text(encoding="utf-8")
        if os.path.exists(text_or_path):
            with open(text_or_path, encoding="utf-8") as fh:
                return fh.read()
        return spark.read.text(text_or_path, wholetext=True).first()[0]
    return text_or_path


def run_sql(spark: SparkSession, text_or_path: str, root: str | None = None, **params) -> DataFrame:
    """Execute Spark SQL with named parameters (``:name`` markers).

    When ``root`` is given, the landed tables below it are registered as
    views first.  Parameters are bound by Spark, never spliced into the text.
    """
    if root is not None:
        register_views(spark, root)
    text = read_sql_text(spark, text_or_path).strip().rstrip(";")
    return spark.sql(text, args=params or None)
