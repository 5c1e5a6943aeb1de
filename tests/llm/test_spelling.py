import random
import re
from collections import Counter

from pyspark.sql import functions as F

from nacflow.llm import spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(texts):
    low = "".join(t.translate({c: c + 32 for c in range(65, 91)}) + "\n" for t in texts if t)
    words = {w: n for w, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", low)).items() if len(w) >= 6 and n >= 5}
    letters, out = set("".join(words)), {}
    for word, n in words.items():
        near = [w for w in edits(word, letters) if w in words]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        out[word] = (best if best and words[best] >= 5 * n else None, n, len(near))
    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return {(w, form, root(w), n, near, words.get(form)) for w, (form, n, near) in out.items()}


def test_groups_match_brute_force(documents):
    # Made-up words: chains of misspellings, each rarer than the one before.
    rng = random.Random(7)
    texts = [None, "", "short words only", "x" * 500_000 + (" " + "é" * 200) * 6]
    for _ in range(60):
        word, n = "".join(rng.choice("abcdeéÀ") for _ in range(rng.randint(6, 9))), rng.choice([5, 30, 700])
        while n >= 5:
            texts += [" ".join([word] * n), word.replace("a", "A")]
            word, n = rng.choice(sorted(edits(word, "abé"))), n // rng.choice([1, 5, 6])
    df = documents(texts + ["Ähnlich, ähnlich; Ähnlich! ÄHNLICH"] * 5).withColumns({"word": F.lit("x"), "n": F.lit(0)})
    got = [tuple(r) for r in spelling.spelling_groups(df).collect()]
    want = expected(texts + ["Ähnlich, ähnlich; Ähnlich! ÄHNLICH"] * 5)
    assert len(got) == len(set(got)) and set(got) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_keys_of_words_are_not_broadcast(spark, capsys):
    words = spark.range(1000).select(F.concat(F.lit("word"), "id").alias("word"), F.col("id").alias("n"))
    spelling.near_words(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_documents(documents):
    assert spelling.spelling_groups(documents([None]).limit(0)).count() == 0
