"""Greedy word-piece token counts in one pass over each word.

The vocabulary is a trie with failure links.  When a word leaves the trie, the
link leads to the node of the text that remains after the longest pieces are
cut off, and how many pieces were popped on the way is known beforehand: the
count takes linear time and builds no piece.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.llm.packing import SPLIT, read_ranks
from nacflow.sources.tables import load_table

MEMO_WORDS = 1_000_000


class PieceCounter:
    """Counts the pieces that greedy longest-match cuts a word of bytes into."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.steps: dict[int, int] = {}  # node * 256 + byte -> node; 0 is the root
        pieces, nodes = {0}, 1
        for piece in vocabulary:
            at = 0
            for byte in piece:
                step = at << 8 | byte
                if step not in self.steps:
                    self.steps[step] = nodes
                    nodes += 1
                at = self.steps[step]
            pieces.add(at)
        below: list[list[int]] = [[] for _ in range(nodes)]
        for step in self.steps:
            below[step >> 8].append(step)
        self.link, self.popped = [-1] * nodes, [0] * nodes
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for step in below[parent]:
                node = self.steps[step]
                queue.append(node)
                if node in pieces:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, count = self.link[parent], self.popped[parent]
                while at >= 0 and at << 8 | step & 255 not in self.steps:
                    at, count = self.link[at], count + self.popped[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.steps[at << 8 | step & 255], count

    def count(self, word: bytes) -> int:
        """Number of pieces; a word that cannot be cut into pieces is one unknown token."""
        at = count = 0
        for byte in word:
            while (to := self.steps.get(at << 8 | byte)) is None:
                count += self.popped[at]
                at = self.link[at]
                if at < 0:
                    return 1
            at = to
        while at:
            count += self.popped[at]
            at = self.link[at]
            if at < 0:
                return 1
        return count


class _Known(dict):
    """Counts of words met before; emptied when full, which changes no result."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = n = self.counter.count(word.encode())
        return n


def with_token_counts(df: DataFrame, vocabulary: list[bytes], text_col: str = "text") -> DataFrame:
    """``df`` with n_words and n_tokens; input columns of those names are replaced.

    Words are split as the byte-level vocabulary splits them, white space
    included.  A null or empty text has none.
    """
    shared = df.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))
    words = regex.compile(SPLIT)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        known = shared.value.__dict__.setdefault("known", _Known(shared.value))
        found = [words.findall(t or "") for t in texts]
        return pd.DataFrame({"n_words": [len(w) for w in found], "n_tokens": [sum(map(known.__getitem__, w)) for w in found]},
                            dtype="int64")

    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("n_words", "n_tokens")]
    return df.select(*rest, count(text_col).alias("counts_found")).select(*rest, "counts_found.*")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    vocabulary = [base64.b64decode(line.split()[0]) for line in read_ranks().splitlines()]
    return with_token_counts(load_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
