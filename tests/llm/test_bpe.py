import random
from hashlib import sha256
from struct import pack

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nacflow.llm import bpe

# Made up for the test: special tokens, joined marks, odd blanks and texts without any.
ODD = ["", " ", "\n\n", "<|endoftext|>", "a<|endoftext|>b " * 40, "<|startof text|>", "é ẹ́x́", "it's we'll DON'T's",
       "İstanbul ΣΑΣ ß ÀÉ", "x\r\ny\x1cz\x85q 　w", "日本語" * 400, "a" * 3000, "\U0001f600 ok �", "l'\n's", "."]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(bpe.read_tokenizer())


def _texts(spark, root):
    texts = [r[0] for r in spark.read.parquet(f"{root}/documents.parquet").select("text").limit(300).collect()]
    rng = random.Random(3)
    mixed = ["".join(rng.choice([*ODD, *texts[:20]])[:rng.randint(1, 400)] for _ in range(12)) for _ in range(60)]
    return texts + ODD + mixed + texts[:5]


def test_ids_and_text_are_those_of_the_library(spark, root, tokenizer, documents):
    texts = [*_texts(spark, root), None]
    df = documents(texts).withColumns({"ids": F.lit("old"), "texts": F.lit(1)})
    definition = bpe.read_tokenizer()
    got = {r["doc_id"]: r for r in bpe.with_decoded(bpe.with_ids(df, definition), definition).collect()}
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i]["ids"]) == pack(f"<{len(want)}I", *want), text
        assert got[i]["decoded"] == tokenizer.decode(want, skip_special_tokens=False)
    assert bpe.with_ids(df.limit(0), definition).count() == 0


def test_dropping_what_is_kept_changes_nothing(spark, root, monkeypatch):
    texts = _texts(spark, root)
    want = bpe.ChunkEncoder(bpe.read_tokenizer()).encode(texts)
    monkeypatch.setattr(bpe, "KEPT_CHARS", 1000)
    small = bpe.ChunkEncoder(bpe.read_tokenizer())
    assert [small.encode([text])[0] for text in texts] == want


def test_shared_passages_are_cut_alike():
    rng = random.Random(1)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(5000))
    chunks = [{t[a:b] for p in [bpe.cut_points(t)] for a, b in zip(p, p[1:])} for t in (passage, "Another start. " + passage)]
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1 > 5


def test_checksums_of_whole_documents(spark, root, tokenizer):
    got = {r[0]: tuple(r)[1:] for r in bpe.encoded_documents(spark, root).collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        plain = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[doc] == (len(ids), sha256(pack(f"<{len(ids)}I", *ids)).hexdigest(), sha256(plain.encode()).hexdigest())
