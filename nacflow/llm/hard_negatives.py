"""Hard negatives from exact inner products in a residue number system.

Vectors become whole numbers.  Their products are wanted exactly, but fast
matrix multiplication works in float32, which is exact below 2**24 only.  So
each component is reduced modulo several small primes, one float32 matrix
product is made for each prime, and the signed score is rebuilt from its
remainders (Chinese remainder theorem).  As many primes are used as the longest
vector needs.

Anchors go out in blocks of bounded size.  For each block all rows are scored
twice: for the anchors' positives, and then for negatives whose score lies in
the window under each positive's.  A task keeps only the best few per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nacflow.session import materialize, run_folder

#: Primes under 512, largest first: with remainders centred on 0, sums of DEPTH products stay below 2**24.
PRIMES = [p for p in range(511, 256, -2) if all(p % d for d in range(3, 23, 2))]
DEPTH = 256
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative scores from LOW percent of its positive's score up to all of it.
LOW = 80
#: Anchors sent to all tasks at once (about), the side of the squares in which they are scored, and the finds
#: that a task gathers before it drops all but the best.
BLOCK_ANCHORS, SQUARE, GATHERED = 16_384, 1_024, 1_000_000
_NONE = -2 ** 62


def primes_for(largest: int) -> list[int]:
    """Enough primes to tell all scores from -largest to largest apart."""
    product, chosen = 1, []
    for prime in PRIMES:
        if product > 2 * largest:
            break
        chosen.append(prime)
        product *= prime
    if product >= 2 ** 63:
        raise ValueError("scores of these vectors do not fit into 64 bits")
    return chosen


def exact_products(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """``a @ b.T`` for whole numbers, exact while results stay within half the product of ``primes``."""
    total, size = np.zeros((len(a), len(b)), np.int64), 1
    for prime in primes:
        left, right = _remainders(a, prime), _remainders(b, prime)
        found = sum((left[:, i:i + DEPTH] @ right[:, i:i + DEPTH].T).astype(np.int64) for i in range(0, a.shape[1], DEPTH))
        total += (found - total) % prime * pow(size, -1, prime) % prime * size
        size *= prime
    return np.where(total > size // 2, total - size, total)


def _remainders(rows: np.ndarray, prime: int) -> np.ndarray:
    return ((rows + prime // 2) % prime - prime // 2).astype(np.float32)


def best_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores in each row; of equal ones, the first columns."""
    if scores.shape[1] > count:
        found = np.where(allowed, scores, _NONE)
        limit = np.partition(found, -count, axis=1)[:, -count:][:, :1]
        above, equal = found > limit, found == limit
        allowed = allowed & (above | equal & (np.cumsum(equal, axis=1) <= count - above.sum(axis=1, keepdims=True)))
    return np.nonzero(allowed)


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, and the scores of their positives once these are known (_NONE for none)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    primes: list[int]
    positives: np.ndarray | None = None

    def search(self, rows: pd.DataFrame, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
        """The best of ``rows`` (by id) for each anchor: slot 0 for positives, else one slot for each positive."""
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        for at in range(0, len(self.ids), SQUARE):
            part = slice(at, at + SQUARE)
            scores = exact_products(self.vectors[part], vectors, self.primes)
            same = self.labels[part, None] == labels
            if self.positives is None:
                wanted = [(POSITIVES, same & (self.ids[part, None] != ids))]
            else:
                tops = [self.positives[part, slot, None] for slot in range(POSITIVES)]
                wanted = [(NEGATIVES, ~same & (top > _NONE) & (scores <= top) & (scores >= _percent(top, LOW))) for top in tops]
            for slot, (count, allowed) in enumerate(wanted):
                row, column = best_places(scores, allowed, count)
                yield pd.DataFrame({"anchor": at + row, "slot": slot, "id": ids[column], "score": scores[row, column]})


def _percent(value: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole numbers, rounded up, without leaving 64 bits."""
    return value // 100 * percent - -(value % 100) * percent // 100


def _best(found: pd.DataFrame, count: int) -> pd.DataFrame:
    ordered = found.sort_values(["anchor", "slot", "score", "id"], ascending=[True, True, False, True])
    return ordered.groupby(["anchor", "slot"]).head(count)


def _search(rows: DataFrame, anchors: Anchors, count: int) -> DataFrame:
    """(anchor, slot, id, score, rank) for the best ``count`` rows of each anchor and slot."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), SQUARE):
                some = batch.iloc[start:start + SQUARE].sort_values("id")
                for found in shared.value.search(some, _matrix(some["vector"], shared.value.vectors.shape[1])):
                    held.append(found)
                    size += len(found)
                    if size > GATHERED:
                        held = [_best(pd.concat(held), count)]
                        size = 0
        if held:
            yield _best(pd.concat(held), count)

    found = rows.mapInPandas(scan, "anchor int, slot int, id long, score long")
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector
    return table


def hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its POSITIVES nearest rows of the same label, up to NEGATIVES rows of
    other labels that score from LOW percent of the positive's score up to all of it.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.  A score is the inner product of the components times
    SCALE, rounded down; higher ones come first, then smaller ids.  Rows
    without id, label or vector, or with a null or non-finite component, take
    no part; rows that share an id count once, as the smallest; a shorter
    vector ends in zeros.  Other columns play no part.
    """
    spark = df.sparkSession
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * SCALE))
    rows = (df.where(is_anchor.isNotNull() & finite).select(
                F.col(f"`{id_col}`").alias("id"), is_anchor.alias("anchor"),
                F.struct(F.col(f"`{label_col}`").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .where("id is not null and row.label is not null")
            .groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")))
    rows = materialize(rows.select("id", "anchor", "row.label", "row.vector"), "negatives")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, width, count = rows.agg(F.max(squares), F.max(F.size("vector")), F.count_if("anchor")).first()
    primes = primes_for(int((longest or 0) * (1 + 1e-9)) + 1)

    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    path = run_folder(spark, "negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = -(-count // BLOCK_ANCHORS)
    for block in range(blocks):
        chosen = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toPandas()
        anchors = Anchors(chosen["id"].to_numpy(), chosen["label"].to_numpy(), _matrix(chosen["vector"], width), primes)
        _mine(rows.select("id", "label", "vector"), anchors).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _mine(rows: DataFrame, anchors: Anchors) -> DataFrame:
    near = _search(rows, anchors, POSITIVES).toPandas()
    scores = np.full((len(anchors.ids), POSITIVES), _NONE)
    scores[near["anchor"], near["rank"] - 1] = near["score"]
    near["anchor_id"] = anchors.ids[near["anchor"]]
    positives = rows.sparkSession.createDataFrame(
        near.assign(slot=near["rank"] - 1)[["anchor", "slot", "anchor_id", "id", "score"]],
        "anchor int, slot int, anchor_id long, positive_id long, positive_score long")
    found = _search(rows, replace(anchors, positives=scores), NEGATIVES)
    return found.join(F.broadcast(positives), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
