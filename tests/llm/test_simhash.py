import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from nacflow.llm import simhash


def _expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Brute force: prints by id; the smallest id reachable."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if label[a] != label[b] and bin(prints[a] ^ prints[b]).count("1") <= 4:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_some_mask_drops_any_four_bits():
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    for bits in combinations(range(64), 4):
        gone = sum(1 << b for b in bits)
        assert any(not gone & m for m in masks)


def test_groups_match_brute_force(documents):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one two", "ONE two", "É x", "é x", "a b c d e f"]
    for _ in range(25):
        base = [rng.choice(vocab) for _ in range(rng.choice([6, 150, 400]))]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocab)
            texts.append(" ".join(copy))
    prints = {i: _expected_print(t) for i, t in enumerate(texts)}
    rows = simhash.near_duplicate_groups(documents(texts)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == _groups(prints)


def test_split_buckets_lose_no_link(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre}
    while len(prints) < 120:
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << rng.randrange(64) for _ in range(3)))
    prints = {p % 2**64 for p in prints}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "fingerprint long")
    links = simhash.near_links(df, block=16).collect()
    assert all(bin((r["src"] ^ r["dst"]) % 2**64).count("1") <= 4 for r in links)
    from nacflow.operators.graph import connected_components
    got = {r["node"] % 2**64: r["comp"] for r in connected_components(simhash.near_links(df, block=16)).collect()}
    want = _groups({p: p for p in prints})
    same = lambda a, b, of: of.get(a, a) == of.get(b, b)
    assert all(same(a, b, got) == same(a, b, want) for a, b in combinations(prints, 2))


def test_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    simhash.near_links(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_grouping_documents_broadcasts_no_keys(documents, monkeypatch, capsys):
    components = simhash.connected_components
    monkeypatch.setattr(simhash, "connected_components", lambda links: links.explain() or components(links))
    rows = simhash.near_duplicate_groups(documents(["a text", "another text", "a text", None])).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {0: 0, 1: 1, 2: 0, 3: 3}
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_of_all_documents_are_not_broadcast(documents, monkeypatch, capsys):
    write = simhash.materialize
    monkeypatch.setattr(simhash, "materialize", lambda df, job: df.explain() or write(df, job))
    groups = simhash.near_duplicate_groups(documents(["a text", "another text", "a text", None]))
    groups.explain()
    plans = capsys.readouterr().out
    assert len(re.findall(r"SortMergeJoin.*fingerprint#", plans)) == 3
    assert not re.search(r"BroadcastHashJoin.*fingerprint#", plans)
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == {0: 0, 1: 1, 2: 0, 3: 3}


def test_one_document_of_each_group_stays(documents):
    df = documents(["long text with many words here"] * 4 + ["another line of words altogether", None, ""])
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(df).collect()) == [0, 4, 5]
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0
