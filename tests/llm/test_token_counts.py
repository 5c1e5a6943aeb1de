import base64

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nacflow.llm import token_counts
from nacflow.llm.packing import SPLIT, read_ranks


def _greedy(word, vocabulary):
    """Brute force: cut off the longest piece until nothing remains."""
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=5), max_size=12), st.lists(st.text("abcd", max_size=14), max_size=12))
def test_counts_match_greedy_cutting(vocabulary, words):
    vocabulary = {p.encode() for p in vocabulary}
    counter = token_counts.PieceCounter(vocabulary)
    for word in words:
        assert counter.count(word.encode()) == _greedy(word.encode(), vocabulary)


def test_documents(documents, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO_WORDS", 5)
    vocabulary = [base64.b64decode(line.split()[0]) for line in read_ranks().splitlines()]
    texts = [None, "", "unbelievable tokenizations, naïve ☃ users' words\n\n", "a " * 30_000, "x" * 5_000]
    df = documents(texts).withColumn("n_tokens", F.lit("mine"))
    rows = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.with_token_counts(df, vocabulary).collect()}
    known = set(vocabulary)
    for i, text in enumerate(texts):
        words = regex.findall(SPLIT, text or "")
        assert rows[i] == (len(words), sum(_greedy(w.encode(), known) for w in words))
    assert token_counts.with_token_counts(df.limit(0), vocabulary).count() == 0
