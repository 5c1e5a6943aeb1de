"""Seeded external shuffle of a table into training shards.

Pass one scatters the rows uniformly over buckets that fit a task's memory;
pass two shuffles each bucket in place and writes it.  The written buckets,
read one after the other, are one random order of the whole table, which is
then cut into shards whose row counts differ by at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from nacflow.session import run_folder
from nacflow.sources.tables import load_table

BUCKET_BYTES = 64 << 20
BATCH_ROWS = 2_000


def shard_rows(df: DataFrame, shards: int, seed: int, size_col: str = "text",
               bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``df`` in a seeded random order, cut into ``shards`` equal runs.

    Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each
    shard); input columns of those names are replaced.  ``df`` should be read
    from a table: the scatter hash covers each row's place in the scan, so that
    repeated rows spread over all buckets and a lost task is repeated exactly.
    Buckets are sized by the bytes of ``size_col``; null and empty values
    count as nothing, and an empty table gives an empty result.
    """
    rows = df.drop("shard", "slot")
    total = rows.agg(F.sum(F.octet_length(size_col).cast("long") + F.lit(64))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = (rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), place.alias("place"))
                 .repartitionById(buckets, F.pmod("place", F.lit(buckets)).cast("int")))
    schema = StructType([scattered.schema["row"]]).add("bucket", LongType()).add("position", LongType())
    path = run_folder(df.sparkSession, "shards")
    scattered.mapInArrow(_bucket_shuffler(seed), schema).write.parquet(path)
    written = df.sparkSession.read.schema(schema).parquet(path)
    return _cut(written, shards)


def _bucket_shuffler(seed: int):
    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        bucket = TaskContext.get().partitionId()
        table = pa.Table.from_batches(held)
        # Rows arrive in any order; sorting first makes a repeated task give the same shuffle.
        order = pc.sort_indices(table["place"]).to_numpy().copy()
        np.random.default_rng([seed, bucket]).shuffle(order)  # Fisher-Yates
        rows = table.select(["row"])
        for start in range(0, len(order), BATCH_ROWS):
            part = rows.take(pa.array(order[start:start + BATCH_ROWS]))
            n = part.num_rows
            part = part.append_column("bucket", pa.array(np.full(n, bucket, np.int64)))
            part = part.append_column("position", pa.array(np.arange(start, start + n, dtype=np.int64)))
            yield from part.combine_chunks().to_batches()
    return shuffle


def _cut(written: DataFrame, shards: int) -> DataFrame:
    """Number the rows over all buckets (one small row per bucket is summed up) and cut them."""
    sizes = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.sum("n").over(everything).alias("total"))
    place = F.col("start") + F.col("position")
    shard = F.expr(f"(start + position) * {shards} div total")
    return (written.join(F.broadcast(starts), "bucket")  # a row per bucket, which bucket_bytes keeps few
            .select("row", place.alias("place"), "total", shard.alias("shard"))
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    (F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shard_rows(load_table(spark, sf_dir, "documents"), shards=8, seed=17).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
