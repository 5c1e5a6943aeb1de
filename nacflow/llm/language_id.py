"""Language of each span of a text that may mix languages.

A word's script narrows the languages that it can belong to; letter n-grams
score it under each of them; Viterbi finds the best language per word when
every switch costs a fixed penalty, so that a borrowed word does not break a
span but a quoted sentence does.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.sources.tables import load_table

BUCKETS = 1 << 14  # as many as the 14 bits that grams_of keeps
SAMPLE_ROWS = 8_000
SWITCH = 12.0
UNKNOWN = "und"
MEMO_WORDS = 500_000

#: First code point of each range and its script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0B80, "tamil"), (0x0E00, "thai"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1E00, "latin"), (0x1F00, "greek"), (0x3040, "kana"),
    (0x3400, "han"), (0xAC00, "hangul"), (0xF900, "han"), (0xFB00, "latin"),
]
_STARTS = [start for start, _ in SCRIPTS]
_WORD = re.compile(r"[^\W\d_]+")


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def grams_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of one to three letters of all words, their ends marked by a space:
    the word that each belongs to, and its bucket."""
    code = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    letter = code != 32
    word = np.cumsum(~letter) - 1
    inner = np.flatnonzero(letter)
    pairs = code[:-1] * 1_000_003 + code[1:] + (1 << 40)
    triples = (code[inner - 1] * 1_000_003 + code[inner]) * 1_000_003 + code[inner + 1] + (1 << 60)
    hashed = np.concatenate([code[inner], pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate([word[inner], word[:-1], word[inner]]), (hashed >> np.uint64(50)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probabilities of n-grams by language, and the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray  # a row per n-gram bucket, a column per language
    scripts: dict[str, np.ndarray]  # by script: the languages that use it
    places: dict[str, int] = field(default_factory=dict)  # row of a word seen before in ``table``

    def __post_init__(self) -> None:
        self.table = np.zeros((0, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word; languages not written in its script are ruled out unless all are."""
        if len(self.places) > MEMO_WORDS:
            self.places, self.table = {}, self.table[:0]
        new = list(set(words).difference(self.places))
        if new:
            owner, bucket = grams_of(new)
            sums = np.stack([np.bincount(owner, column[bucket], len(new)) for column in self.scores.T], axis=1)
            rows = sums * (np.minimum([len(w) for w in new], 8) / np.bincount(owner, minlength=len(new)))[:, None]
            for script, allowed in self.scripts.items():
                if not allowed.all():
                    here = np.flatnonzero([script_of(w) == script for w in new])
                    rows[np.ix_(here, ~allowed)] = rows[here].min(axis=1, initial=0)[:, None] - 2 * SWITCH
            used = len(self.places)
            self.places.update(zip(new, range(used, used + len(new))))
            if len(self.places) > len(self.table):
                grown = np.empty((max(1024, 2 * len(self.places)), len(self.languages)))
                grown[:used] = self.table[:used]
                self.table = grown
            self.table[used:len(self.places)] = rows
        return self.table[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def spans(self, text: str | None) -> list[tuple[str, int, int, int]]:
        """(language, start, end, letters) of each span, in characters; nothing without a letter."""
        words = _WORD.findall(text.lower()) if text else []
        if not any(w.isalpha() for w in words):
            return []
        path = best_path(self.word_scores(words))
        cuts = np.flatnonzero(np.diff(path, prepend=-1))
        letters = np.add.reduceat(np.fromiter(map(len, words), np.int64, len(words)), cuts)
        if len(cuts) == 1:
            return [(self.languages[path[0]], 0, len(text), int(letters[0]))]
        places = [m.start() for m in _WORD.finditer(text)]
        if len(places) != len(words):  # lower-casing can split a word
            places = [m.start() for m in _WORD.finditer(text.lower())]
        starts = [0] + [min(places[c], len(text)) for c in cuts[1:]]
        return [(self.languages[path[c]], s, e, int(n))
                for c, s, e, n in zip(cuts, starts, starts[1:] + [len(text)], letters)]


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi: the language of each word with the best total, less ``switch`` per change.

    The walk is skipped when the best single language is the best path for sure:
    no run of words gains ``switch`` by leaving it, and neither do the best run
    at the beginning and the best one at the end together.
    """
    single = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, single:single + 1]]), axis=0)
    ends = gains.max() + (gains[-1] - gains).max()
    if ends <= switch and (gains - np.minimum.accumulate(gains, axis=0)).max() <= switch:
        return np.full(len(scores), single)
    best, came = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(best)
        change, leader = top - switch, best.index(top)
        came.append([k if b >= change else leader for k, b in enumerate(best)])
        best = [(b if b >= change else change) + s for b, s in zip(best, row)]
    path, at = np.empty(len(scores), np.int64), best.index(max(best))
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i][at]
    return path


def fit_languages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn n-grams and scripts from ``sample_rows`` labelled documents at most, drawn by a hash of the id.

    Rows without a text or a language are left out.  Counts per language reach
    the driver, never texts.
    """
    labelled = df.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    drawn = (labelled.select(F.col(id_col).alias("drawn")).distinct()
             .orderBy(F.xxhash64("drawn"), "drawn").limit(sample_rows))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = _WORD.findall(text.lower())
                found.update(Counter((lang, script_of(w), -1) for w in words))
                found.update({(lang, "", int(g)): int(n) for g, n in zip(*np.unique(grams_of(words)[1], return_counts=True))})
        rows = [(*key, n) for key, n in found.items()]
        yield pd.DataFrame(rows, columns=["lang", "script", "gram", "n"])

    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = (rows.join(F.broadcast(drawn), F.col("id").eqNullSafe(F.col("drawn"))).select("lang", "text")
              .mapInPandas(count, "lang string, script string, gram int, n long")
              .groupBy("lang", "script", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, max(1, len(languages))), 0.5)
    column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    grams = (counts["gram"] >= 0).to_numpy(bool)
    np.add.at(table, (counts["gram"].to_numpy(np.int64)[grams], column[grams]), counts["n"].to_numpy(float)[grams])
    words = counts[~grams].pivot_table(index="script", columns="lang", values="n", aggfunc="sum", fill_value=0)
    shares = words.reindex(columns=languages, fill_value=0) / words.sum(axis=0).reindex(languages).clip(lower=1)
    scripts = {script: (row > 0.01).to_numpy() for script, row in shares.iterrows() if (row > 0.01).any()}
    return LanguageModel(languages or [UNKNOWN], np.log(table / table.sum(axis=0)), scripts)


def with_languages(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``df`` with lang_pred, lang_share and lang_spans; input columns of those names are replaced.

    lang_pred is the language with the most letters, lang_share its share of
    all letters.  A null text, or one without a letter, is ``und`` with share
    0 and no spans.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, lang_share double, lang_spans array<struct<lang:string,start:int,end:int,letters:int>>"

    @F.pandas_udf(schema)
    def label(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans, letters = shared.value.spans(text), Counter()
            for lang, _, _, n in spans:
                letters[lang] += n
            top, most = min(letters.items(), key=lambda x: (-x[1], x[0])) if letters else (UNKNOWN, 0)
            rows.append((top, most / max(1, letters.total()),
                         [dict(zip(("lang", "start", "end", "letters"), s)) for s in spans]))
        return pd.DataFrame(rows, columns=["lang_pred", "lang_share", "lang_spans"])

    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("lang_pred", "lang_share", "lang_spans")]
    return df.select(*rest, label(F.col(text_col)).alias("lang_found")).select(*rest, "lang_found.*")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the ids, whose languages are never learned."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document."""
    docs = load_table(spark, sf_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_share").alias("score"), "lang_spans")
