"""Byte-pair encoding that encodes text shared by documents only once.

A text is cut where a rolling hash of its last characters says so, so that a
passage is cut alike wherever it stands.  A chunk's ids are kept and used again
in every later document of the same Python worker.  Cuts fall inside words,
which have other ids in two halves: around each join the text is encoded anew
from the last blank of one chunk to the first of the next.  No token crosses a
blank, so from there on the ids of both chunks agree exactly with those of the
whole text.  A chunk without a blank joins its neighbours whole.
"""

from __future__ import annotations

import os
import re
from itertools import filterfalse
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nacflow.sources.tables import load_table

#: Characters that the rolling hash covers (a power of two), and the mean length of a chunk.
HASHED, CHUNK_CHARS = 16, 256
#: Characters of text whose ids a worker keeps; all are dropped when it has more, which changes no result.
KEPT_CHARS = 32_000_000
#: What a kept text counts on top of its characters.
KEPT_COST = 32
#: Texts are split into words in groups of about so many characters, to bound memory.
AT_ONCE_CHARS = 1_000_000

_BLANK = re.compile("[ \n]")


def cut_points(text: str) -> list[int]:
    """Where ``text`` is cut: its ends, and after every HASHED characters whose hash is a multiple
    of CHUNK_CHARS."""
    if len(text) <= HASHED:
        return [0, len(text)]
    rolled = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") * np.uint32(2654435761)
    step, factor = 1, np.uint32(747796405)
    with np.errstate(over="ignore"):
        while step < HASHED:
            rolled = rolled[step:] + rolled[:-step] * factor
            step, factor = 2 * step, factor * factor
    found = np.flatnonzero(rolled >> np.uint32(16) & np.uint32(CHUNK_CHARS - 1) == 0) + HASHED
    return [0, *found[found < len(text)].tolist(), len(text)]


class _Kept(dict):
    """Results by text, dropped together when their texts are longer than ``room`` in all."""

    def __init__(self, room: int):
        super().__init__()
        self.room, self.used = room, 0

    def add(self, texts: list[str], results: list) -> None:
        self.used += sum(map(len, texts)) + KEPT_COST * len(texts)
        self.update(zip(texts, results))

    def trim(self) -> None:
        if self.used > self.room:
            self.clear()
            self.used = 0


class ChunkEncoder:
    """Encodes as the tokenizer does, special tokens in the text included, without adding any.

    The tokenizer must let no token reach across a space or line feed, and give
    these no token of their own.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.words, self.chunks = _Kept(KEPT_CHARS), _Kept(KEPT_CHARS)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four little-endian bytes each."""
        ends = np.cumsum([len(text) for text in texts]) // AT_ONCE_CHARS
        starts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(starts, starts[1:]) for ids in self._encode(texts[a:b])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        self.words.trim()
        self.chunks.trim()
        cut = [[text[a:b] for a, b in zip(points, points[1:])] for text in texts for points in [cut_points(text)]]
        self._learn_chunks(set().union(*cut))
        joined = [self._join(chunks) for chunks in cut]
        self._learn_words({part for parts in joined for part in parts if isinstance(part, str)})
        return [b"".join([self.words[part] if isinstance(part, str) else part for part in parts]) for parts in joined]

    def decode(self, encoded: bytes) -> str:
        """The text of some ids, special tokens included; without a decoder, their pieces between blanks."""
        ids = np.frombuffer(encoded, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.pieces.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def _join(self, chunks: list[str]) -> list[str | bytes]:
        """The ids within the chunks, and between them the text that their joins leave to encode."""
        parts, carried = [], []
        for chunk in chunks:
            head, ids, tail = self.chunks[chunk]
            carried.append(head)
            if ids is not None:
                parts += ["".join(carried), ids]
                carried = [tail]
        return [*parts, "".join(carried)]

    def _learn_chunks(self, chunks: set[str]) -> None:
        new = list(filterfalse(self.chunks.__contains__, chunks))
        inner = []
        for chunk in new:
            first = _BLANK.search(chunk)
            last = max(chunk.rfind(" "), chunk.rfind("\n"))
            inner.append((chunk[:first.start()], chunk[first.end():last].replace("\n", " ").split(" "), chunk[last + 1:])
                         if first else (chunk, None, ""))
        self._learn_words(set().union(*[words for _, words, _ in inner if words]))
        known = self.words.__getitem__
        self.chunks.add(new, [(head, words and b"".join(map(known, words)), tail) for head, words, tail in inner])

    def _learn_words(self, words: set[str]) -> None:
        new = list(filterfalse(self.words.__contains__, words))
        encodings = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.words.add(new, [pack(f"<{len(ids)}I", *ids) for e in encodings for ids in [e.ids]])


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_ids(df: DataFrame, definition: str, column: str = "ids", text_col: str = "text") -> DataFrame:
    """``df`` with the ids of each text as ``column`` (binary, four little-endian bytes each).

    A null text is an empty one and has no ids.  Repeated rows, and texts of
    any length, are each encoded whole; an input column named ``column`` is
    replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_in_worker(shared.value).encode([t or "" for t in texts]), dtype=object)
    return df.withColumn(column, encode(F.col(f"`{text_col}`")))


def with_decoded(df: DataFrame, definition: str, column: str = "decoded", ids_col: str = "ids") -> DataFrame:
    """``df`` with the text that the ids stand for, special tokens included; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def decode(found: pd.Series) -> pd.Series:
        return pd.Series([_in_worker(shared.value).decode(ids or b"") for ids in found], dtype=object)
    return df.withColumn(column, decode(F.col(f"`{ids_col}`")))


_encoders: dict[str, ChunkEncoder] = {}


def _in_worker(definition: str) -> ChunkEncoder:
    """This worker's encoder, which outlives a task, so that later tasks use its chunks too."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = ChunkEncoder(definition)
    return _encoders[definition]


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the text they decode to."""
    definition = read_tokenizer()
    docs = with_ids(load_table(spark, sf_dir, "documents").select("doc_id", "text"), definition).drop("text")
    return with_decoded(docs, definition).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
