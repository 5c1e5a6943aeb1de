"""Ingest a monitoring view from the appliance database over JDBC.

The view is read in parallel: Spark splits ``[lower, upper)`` of a numeric
or timestamp column into ``partitions`` ranges, one query per task, each
fetching ``fetchsize`` rows per round trip.  The landed copy is written
partitioned by event date so later reports prune by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, view: str, partition_col: str, lower, upper,
              partitions: int, fetchsize: int = 10_000, properties: dict | None = None) -> DataFrame:
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", view)
              .option("partitionColumn", partition_col).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", partitions)
              .option("fetchsize", fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.toDF(*[c.lower() for c in df.columns])
