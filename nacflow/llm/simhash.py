"""SimHash near-duplicates found by covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority of its shingles' hashes.  The
tables of a covering hash keep structured subsets of the fingerprint's bits:
bit ``i`` gets a non-zero vector m(i) of r + 1 bits, and for each non-zero
vector v one table keeps the bits with an odd <m(i), v>.  Any r differing bits
span too little of the space to meet every v, so in some table none of them
is kept: each pair within the radius shares a bucket, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nacflow.operators.graph import connected_components
from nacflow.session import materialize
from nacflow.sources.tables import load_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints of one bucket compared in one task; larger buckets are split into pairs of blocks.
BLOCK = 1 << 15


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 of all word shingles, as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z lower-cased.  Fewer
    words than a shingle make one shingle; null and blank texts give zero.
    """
    parts = text.lower().split() if text else []
    if not parts:
        return 0
    runs = zip(*(parts[i:] for i in range(words))) if len(parts) > words else [parts]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    set_bits = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def with_fingerprint(df: DataFrame, column: str = "fingerprint", text_col: str = "text",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return df.withColumn(column, of(F.col(text_col).cast("binary")))


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks such that any ``radius`` bits are all dropped by at least one."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if bin((1 + i % vectors) & v).count("1") % 2)
            for v in range(1, vectors + 1)]


def near_links(prints: DataFrame, radius: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) that join every two of the distinct ``fingerprint`` values within ``radius`` bits.

    Each bucket gives a forest that spans its linked fingerprints, never all
    pairs; following the links reaches exactly what all pairs would reach.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m - 2**64 if m >= 2**63 else m).cast("long").alias("mask"))
                      for i, m in enumerate(covering_masks(radius))])
    keys = (prints.select("fingerprint", F.explode(masks).alias("t"))
            .select(F.col("t.i").alias("i"), F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key"), "fingerprint"))
    shared = keys.groupBy("i", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    # Spark's estimate of the size leaves out that a fingerprint has a key for each mask: neither side may be broadcast.
    members = (keys.hint("merge").join(shared.withColumn("blocks", blocks), ["i", "key"])
               .withColumn("mine", mine)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("i", "key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                       "fingerprint"))
    return members.groupBy("i", "key", "low", "high").applyInArrow(_spanning_links(radius), "src long, dst long")


def _spanning_links(radius: int):
    def links(table: pa.Table) -> pa.Table:
        prints = np.sort(table["fingerprint"].to_numpy())
        left, found, queue = prints, [], []
        while len(left) or queue:
            if not queue:
                queue, left = [left[0]], left[1:]
            node = queue.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= radius
            if near.any():
                reached = left[near]
                found.append((np.full(len(reached), node), reached))
                queue.extend(reached)
                left = left[~near]
            elif not len(left):
                break
        src, dst = (np.concatenate(x) for x in zip(*found)) if found else (prints[:0], prints[:0])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
    return links


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``df``.

    component_id is the smallest id reachable over links between fingerprints
    that differ in at most ``radius`` bits.  Null and blank texts have
    fingerprint zero and link like any other; rows with a null id belong to a
    group without naming it.  Repeated rows stay repeated.  An empty table
    gives an empty result; other columns play no part.
    """
    marked = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = materialize(with_fingerprint(marked, words=words).select("id", "fingerprint"), "fingerprints")
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "fingerprints")
    links = near_links(classes.select("fingerprint"), radius)
    groups = materialize(connected_components(links), "fingerprints")
    # A table with a row for each distinct text is never broadcast, as it would pass through the driver whole.
    joined = groups.hint("merge").join(classes, groups.node == classes.fingerprint)
    named = joined.groupBy("comp").agg(F.min("least").alias("component_id"))
    linked = groups.join(named, "comp").select(F.col("node").alias("fingerprint"), "component_id")
    labels = (classes.hint("merge").join(linked, "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "least").alias("component_id")))
    labels = materialize(labels, "fingerprints")  # so that the join below can split a common fingerprint
    return marked.hint("merge").join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` without near copies: of each group only the document that gives it its id stays.

    Rows with equal ids stay or go together; rows with a null id stay.
    """
    groups = near_duplicate_groups(df, id_col, text_col)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).join(kept, id_col, "left_anti")
    return df.join(copies, id_col, "left_anti").select(df.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(load_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
