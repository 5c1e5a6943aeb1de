"""Mixture-controlled packing of tokenized documents into fixed windows.

Every source is a queue with a target share of the tokens.  Deficit
round-robin serves the queues token by token: each window takes from a queue
what its share has earned so far less what it was given before, so deficits
stay below one token and are carried from window to window.  How much a queue
has been served after n tokens in all is a function of n alone; each partition
works out its own cuts from it, as if it had been handed the deficits of all
partitions before.  An exhausted queue leaves its share to the others.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nacflow.operators.lookup import bounded_broadcast
from nacflow.session import materialize, run_folder
from nacflow.sources.tables import load_table

WINDOW_TOKENS = 2048
END_ID = 1
#: Sources with a queue of their own; those with the fewest tokens beyond it share one more.
QUEUES = 256
#: Words as the byte-level vocabulary splits them before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The byte-pair vocabulary; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


@dataclass(frozen=True)
class Schedule:
    """Tokens per queue, and the speed at which each is served."""

    tokens: np.ndarray
    speeds: np.ndarray

    @property
    def total(self) -> int:
        return int(self.tokens.sum())

    def _served(self, time: np.ndarray) -> np.ndarray:
        return np.minimum(self.tokens, np.floor(time[:, None] * self.speeds)).astype(np.int64)

    def _end(self) -> float:
        return float((self.tokens / self.speeds).max()) * (1 + 1e-9) + 1e-9

    def served(self, upto: np.ndarray) -> np.ndarray:
        """How many tokens of each queue are among the first ``upto`` tokens of all windows."""
        low, high = np.zeros(len(upto)), np.full(len(upto), self._end())
        for _ in range(64):
            middle = (low + high) / 2
            early = self._served(middle).sum(axis=1) <= upto
            low, high = np.where(early, middle, low), np.where(early, high, middle)
        done = self._served(low)
        due = self._served(high) - done  # served at one moment: in the order of the queues
        spare = (upto - done.sum(axis=1))[:, None]
        return done + np.clip(spare - (np.cumsum(due, axis=1) - due), 0, due)

    def windows(self, queue: int, start: int, end: int, size: int) -> tuple[int, np.ndarray]:
        """First window that may hold the queue's tokens from ``start`` to ``end``, and what is
        served of every queue at the beginning of it and of each window up to the last."""
        times = np.array([start, end + 1]) / self.speeds[queue]
        slack = len(self.tokens) + 1
        first, last = self._served(times).sum(axis=1) + [-slack, slack]
        first, last = max(0, int(first) // size - 1), min(int(last), self.total) // size + 2
        return first, self.served(np.minimum(np.arange(first, last + 1, dtype=np.int64) * size, self.total))


def tokenize(df: DataFrame, id_col: str, text_col: str, source_col: str, ranks: bytes, end_id: int) -> DataFrame:
    """One row per document: its ids (two bytes each), their number, and where they begin among
    the tokens of its source in its part of the table."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, part = encoding(shared.value), TaskContext.get().partitionId()
        before: dict[str, int] = defaultdict(int)
        for batch in batches:
            ids = [np.array([*tokens.encode(t or "", allowed_special="all"), end_id], "<u2") for t in batch["text"]]
            starts = []
            for source, own in zip(batch["source"], ids):
                starts.append(before[source])
                before[source] += len(own)
            yield pd.DataFrame({"part": part, "source": batch["source"], "id": batch["id"], "begin": starts,
                                "tokens": [len(x) for x in ids], "ids": [x.tobytes() for x in ids]})

    named = F.when(F.col(source_col).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(source_col).cast("string")))
    schema = "part int, source string, id long, begin long, tokens long, ids binary"
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), named.alias("source"))
    path = run_folder(df.sparkSession, "packing")
    rows.mapInPandas(encode, schema).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def pack(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         weights: dict[str | None, float] | None = None, size: int = WINDOW_TOKENS, end_id: int = END_ID,
         ranks: bytes | None = None) -> DataFrame:
    """Pieces of documents with their place: id_col, start, length, ids (little-endian, four bytes
    each), doc_tokens, sequence_id, offset.

    Every id of every document, ``end_id`` after its text included, lies in
    one piece, and all sequences but the last are full.  ``weights`` gives the
    sources' target shares (1 if not named); by default each source has its
    share of all tokens, which holds to the end.  A null text is an empty one,
    a null source is a source, repeated rows are each packed, and other
    columns play no part.
    """
    spark = df.sparkSession
    docs = tokenize(df, id_col, text_col, source_col, ranks or read_ranks(), end_id)
    sizes = materialize(docs.groupBy("part", "source").agg(F.sum("tokens").alias("n")), "packing")
    largest = sizes.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").limit(QUEUES).collect()
    everything = sizes.agg(F.sum("n")).first()[0] or 0
    totals = [r["n"] for r in largest] + [everything - sum(r["n"] for r in largest)]
    given = {("-" if k is None else f"+{k}"): float(v) for k, v in (weights or {}).items()}
    speeds = [given.get(r["source"], 1.0) for r in largest] + [1.0] if weights else [max(n, 1) for n in totals]
    tokens, speeds = np.array(totals, np.int64), np.array(speeds, np.float64)
    schedule = Schedule(tokens, speeds / speeds.sum() * max(1, everything))

    queues = spark.createDataFrame([(r["source"], i) for i, r in enumerate(largest)], "source string, queue int")
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    begins = (sizes.join(F.broadcast(queues), "source", "left")
              .withColumn("queue", F.coalesce("queue", F.lit(len(largest))))
              .select("part", "source", "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    placed = docs.join(bounded_broadcast(materialize(begins, "packing")), ["part", "source"])
    rows = placed.select("part", "queue", "id", (F.col("begin") + F.col("before")).alias("begin"), "tokens", "ids")
    pieces = rows.mapInPandas(_cutter(schedule, size), "id long, start long, length long, ids binary, "
                              "doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_col)


def _cutter(schedule: Schedule, size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (_, queue), docs in batch.groupby(["part", "queue"]):
                yield _pieces(schedule, size, int(queue), docs)
    return cut


def _pieces(schedule: Schedule, size: int, queue: int, docs: pd.DataFrame) -> pd.DataFrame:
    begin, tokens = docs["begin"].to_numpy(), docs["tokens"].to_numpy()
    window, served = schedule.windows(queue, int(begin.min()), int((begin + tokens).max()), size)
    own = served[:, queue]
    ahead = (served[1:, :queue] - served[:-1, :queue]).sum(axis=1)  # tokens of earlier queues in each window
    first = np.searchsorted(own, begin, "right") - 1
    count = np.searchsorted(own, begin + tokens, "left") - first
    doc = np.repeat(np.arange(len(docs)), count)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count - first, count)
    low, high = np.maximum(own[at], begin[doc]), np.minimum(own[at + 1], (begin + tokens)[doc])
    held = high > low
    doc, at, low, high = doc[held], at[held], low[held], high[held]
    ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in docs["ids"]]
    start = low - begin[doc]
    return pd.DataFrame({
        "id": docs["id"].array[doc], "start": start, "length": high - low,
        "ids": [ids[d][4 * s:4 * e] for d, s, e in zip(doc, start, high - begin[doc])],
        "doc_tokens": tokens[doc], "sequence_id": window + at, "offset": ahead[at] + low - own[at]})


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens, mixed by source."""
    return pack(load_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
