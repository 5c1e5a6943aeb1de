"""Keyed result tables written per micro-batch.

``foreachBatch`` is at-least-once: a batch may run again after a failure.
Each batch therefore writes only its own folder ``batch_id=<n>`` (a rerun
overwrites it), and a reader resolves every key to the row of its newest
batch.  Streaming aggregations in update mode emit the full current value
of each changed key, so the newest row per key is the current result.

``compact_keyed`` writes the resolved rows up to some batch into a sibling
``<path>__base/upto=<n>`` folder; readers then combine the newest base with
the batches after it, so read cost stays bounded as batches accumulate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.session import read_if_written


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def _base_path(path: str) -> str:
    return path.rstrip("/") + "__base"


def _newest_base(spark: SparkSession, path: str) -> int | None:
    base = read_if_written(spark, _base_path(path))
    return None if base is None else base.agg(F.max("upto")).first()[0]


def _rows(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path)
    upto = _newest_base(spark, path)
    if upto is None:
        return rows
    base = (spark.read.parquet(_base_path(path)).filter(F.col("upto") == upto)
            .withColumn("batch_id", F.col("upto").cast(rows.schema["batch_id"].dataType)).drop("upto"))
    return base.unionByName(rows.filter(F.col("batch_id") > upto))


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current value per key: the row written by the highest batch id."""
    rows = _rows(spark, path)
    payload = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), "batch_id").alias("r"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"r.{c}").alias(c) for c in columns])


def compact_keyed(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> int:
    """Write the resolved rows up to the newest batch as a new base; returns that batch id."""
    rows = _rows(spark, path)
    upto = rows.agg(F.max("batch_id")).first()[0]
    payload = [c for c in columns if c not in keys]
    resolved = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), "batch_id").alias("r")).select(
        *[F.col(c) if c in keys else F.col(f"r.{c}").alias(c) for c in columns])
    resolved.write.mode("overwrite").parquet(f"{_base_path(path)}/upto={upto}")
    return upto
