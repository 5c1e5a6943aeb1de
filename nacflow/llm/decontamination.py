"""Benchmark items leaked into training documents.

The items form a BM25 inverted index with block maxima.  Each passage of every
document is a query; block-max WAND returns the items whose score reaches a
share of what the item itself would score, and each of them is verified by the
word shingles that its question and answer have in common with the passage.  One
changed word breaks most shingles of a short part, so a part that lacks shingles
is also looked for by its words in order.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.sources.tables import load_table

SHINGLE_WORDS = 5
OVERLAP = 0.8
#: Share of an item's own BM25 score that a passage must reach to be verified.
RETRIEVE = 0.7
K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
#: Items of one broadcast index; a larger benchmark is searched in several.
INDEX_ITEMS = 20_000
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def overlap(part: list[str], passage: list[str], size: int = SHINGLE_WORDS) -> float:
    """Share of the part's word shingles found in the passage; a short part is one shingle."""
    if not part:
        return 1.0
    size = min(size, len(part))
    runs = lambda words: set(zip(*(words[i:] for i in range(size))))
    wanted = runs(part)
    return len(wanted & runs(passage)) / len(wanted)


def in_order(part: list[str], passage: list[str]) -> float:
    """Share of the part's words left as they are when it is edited, word by word, into some run of the passage."""
    row = [0] * (len(passage) + 1)
    for i, word in enumerate(part, 1):
        last, row = row, [i]
        for at, other in enumerate(passage):
            row.append(min(last[at] + (word != other), last[at + 1] + 1, row[at] + 1))
    return 1 - min(row) / max(1, len(part))


def shares_held(question: list[str], answer: list[str], passage: list[str]) -> tuple[float, float] | None:
    """The shares of question and answer found in the passage, if it holds the item: OVERLAP of each part, and
    of the shingles of both together."""
    parts = question, answer
    shares = [overlap(part, passage) for part in parts]
    if min(shares) < OVERLAP:
        sizes = [max(1, len(part) - SHINGLE_WORDS + 1) if part else 0 for part in parts]
        together = sum(share * size for share, size in zip(shares, sizes)) / max(1, sum(sizes))
        if max(together, overlap(question + answer, passage)) < OVERLAP:
            return None
        shares = [share if share >= OVERLAP else in_order(part, passage) for share, part in zip(shares, parts)]
    return tuple(shares) if min(shares) >= OVERLAP else None


class ItemIndex:
    """Postings in item order, with the largest impact per term and per block of items.

    An impact is a term's BM25 weight in an item, divided by the item's score
    for its own text, so that one threshold fits items of any length.
    """

    def __init__(self, items: list[tuple[int, list[str], list[str]]]):
        self.items = [(i, q, a) for i, q, a in sorted(items) if q or a]
        texts = [Counter(q + a) for _, q, a in self.items]
        lengths = [sum(t.values()) for t in texts]
        mean = sum(lengths) / max(1, len(lengths))
        frequency = Counter(w for t in texts for w in t)
        self.stride = max([SHINGLE_WORDS * 6, *lengths])
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for place, (text, length) in enumerate(zip(texts, lengths)):
            weights = {w: np.log(1 + (len(texts) - frequency[w] + 0.5) / (frequency[w] + 0.5))
                       * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for w, n in text.items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[word].append((place, weight / own))
        self.terms = {w: t for t, w in enumerate(postings)}
        self.postings = list(postings.values())
        self.peaks = [max(x for _, x in p) for p in self.postings]
        self.blocks = np.zeros((len(self.postings), len(self.items) // BLOCK_ITEMS + 1), np.float32)
        for term, posting in enumerate(self.postings):
            for place, impact in posting:
                at = place // BLOCK_ITEMS
                self.blocks[term, at] = max(self.blocks[term, at], impact)

    def passages(self, words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """(first word, distinct known terms) of the passages in which some block of items can reach
        the threshold.  A passage is two strides long and starts at every stride, so each run of
        words as long as the longest item lies in one."""
        terms = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        known = np.flatnonzero(terms >= 0)
        stride, n = known // self.stride, len(self.terms)
        keys = np.concatenate([stride * n + terms[known], (stride[stride > 0] - 1) * n + terms[known][stride > 0]])
        if not len(keys):
            return
        keys = np.unique(keys)
        starts = np.flatnonzero(np.diff(keys // n, prepend=-1))
        bounds = np.add.reduceat(self.blocks[keys % n], starts, axis=0).max(axis=1)
        ends = np.append(starts[1:], len(keys))
        for k in np.flatnonzero(bounds >= RETRIEVE - 1e-4):
            yield int(keys[starts[k]] // n) * self.stride, keys[starts[k]:ends[k]] % n

    def search(self, terms: np.ndarray, threshold: float = RETRIEVE) -> list[tuple[int, float]]:
        """Block-max WAND: (place, score) of all items that reach ``threshold``."""
        at = {t: 0 for t in map(int, terms)}
        place = lambda t: self.postings[t][at[t]][0]
        found = []

        def advance(term: int, to: int) -> None:
            posting = self.postings[term]
            while at[term] < len(posting) and posting[at[term]][0] < to:
                at[term] += 1
            if at[term] == len(posting):
                del at[term]

        while at:
            order = sorted(at, key=place)
            bound, pivot = 0.0, None
            for k, term in enumerate(order):
                bound += self.peaks[term]
                if bound >= threshold - 1e-9:
                    pivot = place(term)
                    break
            if pivot is None:
                break
            before = [t for t in order[k:] if place(t) == pivot] + order[:k]
            block = pivot // BLOCK_ITEMS
            if self.blocks[before, block].sum() < threshold - 1e-4:
                beyond = min([(block + 1) * BLOCK_ITEMS, *(place(t) for t in order if place(t) > pivot)])
                for term in before:
                    advance(term, beyond)
                continue
            for term in before:
                advance(term, pivot)
            here = [t for t in before if t in at and place(t) == pivot]
            score = sum(self.postings[t][at[t]][1] for t in here)
            if score >= threshold - 1e-9:
                found.append((pivot, score))
            for term in here:
                advance(term, pivot + 1)
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """(item, score, question overlap, answer overlap) of every item that the text holds."""
        words, best = words_of(text), {}
        for start, terms in self.passages(words):
            passage = words[start:start + 2 * self.stride]
            for place, score in self.search(terms):
                item, question, answer = self.items[place]
                if shares := shares_held(question, answer, passage):
                    best[item] = max(best.get(item, ()), (score, *shares))
        return [(item, *found) for item, found in sorted(best.items())]


def benchmark_leaks(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, item_id, score, question_overlap, answer_overlap), one row per leaked item of each row.

    ``items`` has item_id, question and answer; a missing part counts as
    present, an item without words is never found, and equal items are each
    reported.  Null and blank texts hold no item; rows with repeated or null
    ids are each searched.
    """
    parts = -(-items.count() // INDEX_ITEMS)
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = df.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "question", "answer")
        index = df.sparkSession.sparkContext.broadcast(
            ItemIndex([(r[0], words_of(r[1]), words_of(r[2])) for r in rows.dropna(subset=["item_id"]).collect()]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                leaks = [(i, *leak) for i, text in zip(batch["id"], batch["text"]) for leak in index.value.leaks(text)]
                yield pd.DataFrame(leaks, columns=["id", "item_id", "score", "question_overlap", "answer_overlap"])
        found = found.union(texts.mapInPandas(search, schema))
    return found.withColumnRenamed("id", id_col)


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items whose text ends in the answer: its last sentence, if it has more than one."""
    parts = F.split(F.trim("text"), r"(?<=[.?!])\s+")
    asked = F.array_join(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), " ")
    return benchmark.select("item_id", asked.alias("question"),
                            F.when(F.size(parts) > 1, F.element_at(parts, -1)).alias("answer"))


def drop_leaks(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` without the documents that hold a benchmark item."""
    leaked = benchmark_leaks(df, items, id_col, text_col).select(id_col).distinct()
    return df.join(leaked, id_col, "left_anti").select(df.columns)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    items = question_and_answer(load_table(spark, sf_dir, "benchmark"))
    return benchmark_leaks(load_table(spark, sf_dir, "documents"), items)
