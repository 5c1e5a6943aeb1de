import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nacflow.llm import packing

TEXTS = [None, "", "one", "ünïcode ☃ text\n\n  spaces", "a<|endoftext|>b", "word " * 9_000] + [
    f"document number {i} " * (i % 37) for i in range(150)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _check_round_trip(rows, texts, tokenizer, size):
    docs, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        docs[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        joined = [x for _, ids, _ in sorted(docs[i]) for x in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {n for *_, n in docs[i]} == {len(joined)}
    for number in range(len(windows)):
        at = 0
        for offset, length in sorted(windows[number]):
            assert offset == at
            at += length
        assert at == size or number == len(windows) - 1


def test_every_token_lies_in_one_full_window(documents, tokenizer):
    df = documents(TEXTS, sources={3: None}).withColumns({"ids": F.lit(1), "queue": F.lit("x"), "part": F.lit(2)})
    _check_round_trip(packing.pack(df.repartition(3), size=512).collect(), TEXTS, tokenizer, 512)


def test_sources_beyond_the_queues_share_one(documents, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "QUEUES", 4)
    df = documents(TEXTS, sources={i: f"site{i % 23}" for i in range(len(TEXTS))})
    _check_round_trip(packing.pack(df, size=256).collect(), TEXTS, tokenizer, 256)


def test_windows_hold_the_target_shares(documents):
    texts = ["some words of a text " * 50] * 300
    df = documents(texts, sources={i: "big" if i % 10 else "small" for i in range(300)})
    source = {r["doc_id"]: r["source"] for r in df.collect()}
    for weights, share in ((None, 0.1), ({"small": 1, "big": 3}, 0.25)):
        held = defaultdict(Counter)
        for r in packing.pack(df, weights=weights).collect():
            held[r["sequence_id"]][source[r["doc_id"]]] += r["length"]
        mixed = [w for _, w in sorted(held.items())][:-1 if weights is None else len(held) // 4]
        assert all(abs(w["small"] - 2048 * share) <= 1 for w in mixed)


def test_schedule_serves_every_token_once():
    schedule = packing.Schedule(np.array([5, 0, 1_000_003, 77]), np.array([3.0, 1.0, 0.4, 9.0]))
    served = schedule.served(np.arange(0, schedule.total + 1, 7))
    assert (served.sum(axis=1) == np.arange(0, schedule.total + 1, 7)).all()
    assert (np.diff(served, axis=0) >= 0).all()


def test_empty_table(documents):
    assert packing.pack(documents(["x"]).limit(0)).count() == 0
