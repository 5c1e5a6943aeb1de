"""Running values over the ordered rows of a key, safe for keys that hold most rows.

Rows are range-partitioned by key and order, so that one large key spreads
over several tasks.  A task knows the running value of its own rows only; what
the parts before it add is worked out from one row per part and sent to all
tasks.  Comparison with the row before, runs, sweeps over starts and ends, and
as-of joins are all built on this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nacflow.session import materialize

PART = "_part"


def in_parts(df: DataFrame, key: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` written once in range partitions by ``key`` and ``order``, with the partition's number.

    Keys must not be null.
    """
    count = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(count, *key, *order).withColumn(PART, F.spark_partition_id()), "ordered")


def earlier(parts: DataFrame, key: Sequence[str], order: Sequence[str], **values: tuple[str, Column]) -> DataFrame:
    """``parts`` (of ``in_parts``) with a column per name: an aggregate over all earlier rows of the key.

    A value is (kind, column), of kind ``last`` (the latest that is not null),
    ``max`` or ``sum`` (0 before the first).  ``order`` should be unique within
    a key; otherwise equal rows come in any order.
    """
    over = {"last": lambda c: F.last(c, ignorenulls=True), "max": F.max, "sum": F.sum}
    whole = {"last": lambda c: F.max_by(c, F.when(c.isNotNull(), F.struct(*order))), "max": F.max, "sum": F.sum}
    both = {"last": lambda own, before: F.coalesce(own, before), "max": F.greatest,
            "sum": lambda own, before: F.coalesce(own, F.lit(0)) + F.coalesce(before, F.lit(0))}

    def before(*ordering: str):
        return Window.orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)

    named = [F.col(k).alias(f"_{k}") for k in key]
    edges = parts.groupBy(PART).agg(F.min(F.struct(*key)).alias("first"), F.max(F.struct(*key)).alias("last"))
    # Only the last key of a part can go on in the next, and only the first can have begun before.
    lasts = edges.select(F.col(PART).alias("_of"), *[F.col(f"last.{k}").alias(f"_{k}") for k in key])
    same = [F.col(k) == F.col(f"_{k}") for k in key]
    totals = parts.join(F.broadcast(lasts), [F.col(PART) == F.col("_of"), *same]).groupBy(PART, *key).agg(
        *[whole[kind](column).alias(name) for name, (kind, column) in values.items()])
    firsts = edges.select(PART, *[F.col(f"first.{k}").alias(k) for k in key], F.lit(0).alias("_own"))
    steps = firsts.unionByName(totals.withColumn("_own", F.lit(1)), allowMissingColumns=True)
    carried = steps.select(F.col(PART).alias("_of"), *named, "_own", *[
        over[kind](F.col(name)).over(before(PART, "_own").partitionBy(*key)).alias(f"_before_{name}")
        for name, (kind, _) in values.items()]).where("_own = 0").drop("_own")
    joined = parts.join(F.broadcast(carried), [F.col(PART) == F.col("_of"), *same], "left")
    return joined.select(*parts.columns, *[
        both[kind](over[kind](column).over(before(*order).partitionBy(PART, *key)), F.col(f"_before_{name}")).alias(name)
        for name, (kind, column) in values.items()])


def as_of(df: DataFrame, key: str, time: str, **logs: DataFrame) -> DataFrame:
    """``df`` with a struct per log: its latest row at or before ``time`` with the same key, or null.

    A log has the columns ``key``, ``time`` and ``tie`` (the highest wins among
    rows of one time) and the struct ``value``.  All logs are merged with
    ``df`` into one timeline, so none is joined row by row; no row of ``df`` is lost
    or doubled, and those with a null key find nothing.
    """
    held = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
    line = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.lit(1).alias("asks"), F.lit(None).cast("long").alias("tie"), held)
    for name, log in logs.items():
        rows = log.where("key is not null and time is not null").select(
            "key", "time", F.lit(0).alias("asks"), F.col("tie").cast("long").alias("tie"), F.col("value").alias(name))
        line = line.unionByName(rows, allowMissingColumns=True)
    order = ["time", "asks", "tie"]
    parts = in_parts(line.withColumnsRenamed({name: f"_{name}" for name in logs}), ["key"], order)
    found = earlier(parts, ["key"], order, **{name: ("last", F.col(f"_{name}")) for name in logs})
    matched = found.where("asks = 1").select("_row.*", *logs)
    return matched.unionByName(df.where(F.col(key).isNull()), allowMissingColumns=True)
