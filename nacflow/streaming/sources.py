"""Streaming reads of landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.schemas import TABLES
from nacflow.session import ensure_utc


def table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``source_dir`` as a stream of ``name`` rows."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def event_time(ts: str = "timestamp") -> Column:
    """Zoned event time for watermarks (log times are UTC wall times)."""
    return F.to_utc_timestamp(F.col(ts), "UTC")
