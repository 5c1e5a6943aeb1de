"""Fixity audit of replicated WARC archives with Merkle trees.

Each record is hashed; so are ever larger ranges of offsets, over the ordered
hashes below them, up to one root per archive file.  Two replicas whose roots
agree hold the same records.  Where roots differ, only the ranges under
differing nodes are compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nacflow.session import materialize

FILE_BYTES = 1 << 30
#: Bytes of an offset range on each level between the records and the root.
RANGES = (1 << 16, 1 << 22, 1 << 28)


def warc_record(url: Column, body: Column) -> Column:
    """A response record as it stands in a WARC file; a null url or body is empty."""
    body = F.coalesce(body, F.lit(""))
    return F.encode(F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n")), "UTF-8")


def archive_index(pages: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """(file, offset, length, hash, page_id) of each page's record in archives of about ``file_bytes``.

    Pages are dealt to files by a hash of their id and stand in its order; only
    hashes and lengths are ordered, never records.  Repeated pages give repeated records.
    """
    record = warc_record(F.col("url"), F.col("html"))
    hashed = materialize(pages.select("page_id", F.octet_length(record).cast("long").alias("length"),
                                      F.sha2(record, 256).alias("hash")), "fixity")
    files = (hashed.agg(F.sum("length")).first()[0] or 0) // file_bytes + 1
    before = Window.partitionBy("file").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return (hashed.withColumn("file", F.pmod(F.xxhash64("page_id"), F.lit(files)))
            .select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "hash", "page_id"))


def merkle_levels(index: DataFrame) -> list[DataFrame]:
    """(file, at, hash) of the records, of each level of ranges, and of the roots."""
    levels = [materialize(index.select("file", F.col("offset").alias("at"), "hash").distinct(), "fixity")]
    for size in (*RANGES, None):
        children = F.sort_array(F.collect_list(F.struct("at", "hash")))  # few: a range holds a bounded number
        at = F.lit(0).cast("long") if size is None else F.floor(F.col("at") / size) * size
        ranges = levels[-1].withColumn("range", at).groupBy("file", "range").agg(children.alias("c"))
        levels.append(materialize(ranges.select(
            "file", F.col("range").alias("at"), F.sha2(F.to_json("c"), 256).alias("hash")), "fixity"))
    return levels


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, status) of every record in which two replicas differ.

    Both are indexes with file, offset and hash.  status is ``changed``,
    ``missing`` (from the replica) or ``extra``; equal replicas, empty ones
    too, give no row.  Repeated entries count once; two different records at
    one offset are reported as changed.
    """
    ours, theirs = merkle_levels(primary), merkle_levels(replica)
    suspects = None
    for depth, size in zip(range(len(ours) - 1, -1, -1), (None, None, *reversed(RANGES))):
        pair = [ours[depth], theirs[depth]]
        if suspects is not None:
            above = F.lit(0).cast("long") if size is None else F.floor(F.col("at") / size) * size
            pair = [side.withColumn("above", above).join(
                suspects.select("file", F.col("at").alias("above")), ["file", "above"], "left_semi") for side in pair]
        a, b = (side.select("file", "at", F.col("hash").alias(name)) for side, name in zip(pair, ("ours", "theirs")))
        suspects = materialize(a.join(b, ["file", "at"], "full").where("not (ours <=> theirs)"), "fixity")
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return suspects.select("file", F.col("at").alias("offset"), status.alias("status")).distinct()
