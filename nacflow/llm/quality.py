"""Quality scores by nearest-neighbour voting over latent-semantic vectors.

A bounded sample of labelled documents is turned into tf-idf vectors over
words, word shapes and word repeats, and reduced to its strongest latent
directions.  The labelled vectors are broadcast; every document is projected
in the same way, compared with all of them in exact blocked cosine products,
and scored by the labels of its nearest ones, weighted by similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.sources.tables import load_table

TERMS = 4096
SAMPLE_ROWS = 3_000
LATENT = 48
NEIGHBOURS = 15
KEEP_SCORE = 0.7
BLOCK = 512

_SHAPE = bytes(ord("X") if 65 <= c <= 90 else ord("x") if 97 <= c <= 122 or c >= 128 else ord("9") if 48 <= c <= 57 else c
               for c in range(256))
_RUNS = re.compile(rb"([^ ])\1+")


def term_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of a text and how often each occurs: lower-cased words, word shapes
    (letters as X or x, digits as 9, runs shortened) and repeats of the word before."""
    words = (text or b"").split()
    counts = Counter(words)
    found: Counter = Counter()
    for word, n in counts.items():
        found[crc32(word.lower())] += n
    for shape, n in Counter(_RUNS.sub(rb"\1", b" ".join(words).translate(_SHAPE)).split()).items():
        found[crc32(b"shape " + shape)] += n
    if repeats := sum(map(eq, words, words[1:])):
        found[crc32(b"repeat")] += repeats
    terms = np.fromiter(found.keys(), np.int64, len(found)) % TERMS
    return terms, np.fromiter(found.values(), np.float64, len(found))


def _dense(found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    table = np.zeros((len(found), TERMS), np.float32)
    for row, (terms, counts) in zip(table, found):
        np.add.at(row, terms, counts)
    return np.log1p(table, out=table)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class VotingModel:
    """Term weights, latent directions, the labelled vectors (one row each) and their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, table: np.ndarray) -> np.ndarray:
        return _unit(_unit(table * self.weights) @ self.directions)

    def score(self, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors."""
        scores = [np.zeros(0)]
        for start in range(0, len(found), BLOCK):
            similar = self.project(_dense(found[start:start + BLOCK])) @ self.vectors.T
            k = min(NEIGHBOURS, similar.shape[1])
            near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(similar, near, axis=1), 1e-6, None).astype(np.float64)
            scores.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(scores), 0.0, 1.0)


def fit_voting(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> VotingModel:
    """Learn from ``sample_rows`` labelled documents at most, drawn by a hash of their id.

    Rows with a null label or id are left out.  Only term counts of the sample
    reach the driver, never texts.  Without any labelled document, every text
    scores 0.5.
    """
    drawn = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("drawn")).agg(F.max(label_col).cast("double").alias("label"))
             .orderBy(F.xxhash64("drawn"), "drawn").limit(sample_rows))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [term_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "id": batch["id"], "terms": [t for t, _ in found],
                                "counts": [c for _, c in found]})

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sample = (rows.join(F.broadcast(drawn), F.col("id") == F.col("drawn")).select("id", "label", "text")
              .mapInPandas(counted, "label double, id long, terms array<long>, counts array<double>")
              .dropDuplicates(["id"]).toPandas().sort_values("id"))
    if sample.empty:
        return VotingModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                           np.zeros((1, 1), np.float32), np.array([0.5]))
    table = _dense(list(zip(sample["terms"], sample["counts"])))
    weights = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))).astype(np.float32) + 1
    table *= weights
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)
    directions = _strongest_directions(table)
    return VotingModel(weights, directions, _unit(table @ directions), sample["label"].to_numpy())


def _strongest_directions(table: np.ndarray) -> np.ndarray:
    """The LATENT right singular vectors of the table with the largest singular values, found by
    subspace iteration, which needs little memory beside the table."""
    basis = np.random.default_rng(3).normal(size=(len(table), LATENT + 16)).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(table @ (table.T @ basis))[0]
    _, values, found = np.linalg.svd(basis.T @ table, full_matrices=False)
    return found[:LATENT][values[:LATENT] > 1e-3].T


def with_quality(df: DataFrame, model: VotingModel, column: str = "score", text_col: str = "text") -> DataFrame:
    """``df`` with a score from 0 to 1 for every row; null and blank texts get one too.

    An input column named ``column`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([term_counts(t) for t in texts]))
    return df.withColumn(column, of(F.col(text_col).cast("binary")))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, whose labels are never learned."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def fit_on_tables(spark: SparkSession, sf_dir: str) -> VotingModel:
    labels = load_table(spark, sf_dir, "labels").where(~held_out())
    return fit_voting(load_table(spark, sf_dir, "documents"), labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    scored = with_quality(load_table(spark, sf_dir, "documents").select("doc_id", "text"), fit_on_tables(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
