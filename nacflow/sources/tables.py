"""Load landed tables with their declared schemas and register them as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nacflow.schemas import TABLES
from nacflow.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table (``<root>/<name>.parquet``, a file or a folder).

    Column names are lower case as declared; Catalyst prunes unused columns
    and pushes filters into the Parquet scan.
    """
    ensure_utc(spark)
    schema = TABLES.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(table_path(root, name))
    df = spark.read.parquet(table_path(root, name))
    return df.toDF(*[c.lower() for c in df.columns])


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register each landed table as a temporary view of the same name."""
    registered = []
    for name in names or list(TABLES):
        load_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
