import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from nacflow.llm import language_id as lid

# Made-up languages: words drawn from different syllables.
SYLLABLES = {"aa": ["ba", "do", "ki", "lu"], "bb": ["sch", "ert", "ing", "wo"], "cc": ["ёж", "ива", "сон", "да"]}


def _sentence(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def _labelled(spark, n=90):
    rng = random.Random(2)
    rows = [(i, _sentence(rng, lang, 30), lang) for i, lang in zip(range(n), itertools.cycle(SYLLABLES))]
    return spark.createDataFrame(rows + [(None, "ba do", "aa"), (900, None, "aa"), (901, "x", None)],
                                 "doc_id long, text string, lang string")


def test_walk_finds_the_best_labelling():
    rng = np.random.default_rng(4)
    for _ in range(60):
        scores = rng.normal(size=(7, 3)) * 3
        total = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(total, itertools.product(range(3), repeat=7)))
        assert abs(total(lid.best_path(scores, 2.5)) - best) < 1e-9


def test_two_halves_beat_a_third_language_together():
    scores = np.array([[11.0, -30, 0], [-30, 11, 0]])  # neither half gains the penalty of 12 alone
    assert lid.best_path(scores, 12).tolist() == [0, 1]


def test_spans_of_mixed_text(spark):
    model = lid.fit_languages(_labelled(spark))
    assert model.languages == ["aa", "bb", "cc"]
    rng = random.Random(9)
    first, second = _sentence(rng, "aa", 20), _sentence(rng, "bb", 12)
    spans = model.spans(f"{first}. {second}")
    assert [s[0] for s in spans] == ["aa", "bb"]
    assert spans[0][1:3] == (0, len(first) + 2) and spans[1][1:3] == (len(first) + 2, len(first) + 2 + len(second))
    assert [s[0] for s in model.spans(first + " wo " + first)] == ["aa"]
    assert [s[0] for s in model.spans("ЖЖЖ")] == ["cc"]  # the script alone decides


def test_odd_texts_and_empty_tables(spark, documents):
    model = lid.fit_languages(_labelled(spark))
    df = documents([None, "", "12 + 3 = ½", "badoki " * 20_000]).withColumn("lang_pred", F.lit("mine"))
    rows = {r["doc_id"]: (r["lang_pred"], r["lang_share"], len(r["lang_spans"])) for r in lid.with_languages(df, model).collect()}
    assert rows == {0: ("und", 0, 0), 1: ("und", 0, 0), 2: ("und", 0, 0), 3: ("aa", 1, 1)}
    assert lid.with_languages(df.limit(0), model).count() == 0
    unlearned = lid.fit_languages(_labelled(spark).limit(0))
    assert {r["lang_pred"] for r in lid.with_languages(df, unlearned).collect()} == {"und"}


def test_held_out_documents_get_their_language(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = lid.document_languages(spark, root).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
