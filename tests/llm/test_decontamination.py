import random

import numpy as np

from nacflow.llm import decontamination as dec

rng = random.Random(3)
VOCAB = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4))) for _ in range(250)]


def _prose(n):
    return [rng.choice(VOCAB[:rng.choice([20, 250])]) for _ in range(n)]


def test_wand_returns_what_full_scoring_returns():
    index = dec.ItemIndex([(i, _prose(rng.randint(3, 40)), _prose(5)) for i in range(120)])
    hits = 0
    for _ in range(200):
        _, question, answer = rng.choice(index.items)
        words = _prose(30) + question[:rng.randint(0, 40)] + answer
        terms = np.unique([index.terms[w] for w in words if w in index.terms])
        scores = {}
        for t in terms:
            for place, impact in index.postings[t]:
                scores[place] = scores.get(place, 0) + impact
        want = {p: round(s, 6) for p, s in scores.items() if s >= dec.RETRIEVE}
        assert {p: round(s, 6) for p, s in index.search(terms)} == want
        hits += len(want)
    assert hits > 100


def test_planted_items_are_found_and_clean_documents_are_not(spark, documents):
    items = [(i, " ".join(_prose(rng.randint(8, 40))), " ".join(_prose(6))) for i in range(30)]
    texts, want = [], set()
    for i in range(60):
        words = _prose(rng.randint(0, 900))
        if i % 3 == 0:
            _, question, answer = items[i // 3]
            at = rng.randint(0, len(words))
            words[at:at] = (question.upper() + " -- " + answer + "!").split()
            want.add((i, i // 3))
        texts.append(" ".join(words))
    texts += [None, "", "...", " ".join(items[5][1].split())]  # the last has the question only
    df, table = documents(texts), spark.createDataFrame(items, "item_id long, question string, answer string")
    found = dec.benchmark_leaks(df, table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    kept = dec.drop_leaks(df, table)
    assert kept.columns == df.columns and kept.count() == len(texts) - len(want)


def test_one_changed_word_in_a_short_answer_hides_no_item():
    question, answer = [f"q{i}" for i in range(40)], [f"a{i}" for i in range(7)]
    index = dec.ItemIndex([(1, question, answer), (2, _prose(30), _prose(5))])
    for i in range(7):
        edited = answer[:i] + ["other"] + answer[i + 1:]
        assert [leak[0] for leak in index.leaks(" ".join(_prose(50) + question + edited + _prose(50)))] == [1]
    assert index.leaks(" ".join(question + _prose(60))) == []  # without its answer
    assert index.leaks(" ".join(question + answer[::-1])) == []


def test_empty_tables_and_parts(spark, documents):
    items = spark.createDataFrame([(1, "One two three four five six. Seven eight."), (2, "Only one sentence here"),
                                   (3, ""), (4, None)], "item_id long, text string")
    split = {r["item_id"]: (r["question"], r["answer"]) for r in dec.question_and_answer(items).collect()}
    assert split[1] == ("One two three four five six.", "Seven eight.") and split[2] == ("Only one sentence here", None)
    df = documents(["one two three four five six seven eight", "only one sentence here"] * 2)
    asked = dec.question_and_answer(items)
    assert sorted((r["doc_id"], r["item_id"]) for r in dec.benchmark_leaks(df, asked).collect()) == [(0, 1), (1, 2), (2, 1), (3, 2)]
    assert dec.benchmark_leaks(df.limit(0), asked).count() == dec.benchmark_leaks(df, asked.limit(0)).count() == 0
