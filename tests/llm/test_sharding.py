from collections import Counter

from pyspark.sql import functions as F

from nacflow.llm.sharding import document_shards, shard_rows


def _places(df):
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in df.collect()}


def test_shards_hold_every_row_once_in_gapless_slots(documents):
    df = documents([None, "", "same", "same", "x" * 50_000] + [f"text {i}" for i in range(98)])
    out = shard_rows(df, 8, seed=3, bucket_bytes=4_000)
    places = _places(out)
    assert sorted(places) == list(range(103))
    sizes = Counter(s for s, _ in places.values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(places.values()) == [(s, k) for s in range(8) for k in range(sizes[s])]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {r["doc_id"]: r["text"] for r in df.collect()}


def test_order_follows_the_seed(documents):
    df = documents([f"text {i}" for i in range(60)])
    assert _places(shard_rows(df, 4, seed=1)) == _places(shard_rows(df, 4, seed=1))
    assert _places(shard_rows(df, 4, seed=1)) != _places(shard_rows(df, 4, seed=2))


def test_clashing_columns_and_empty_tables(documents):
    df = documents(["a", "b", "c"]).withColumns({"shard": F.lit("mine"), "bucket": F.lit(9), "place": F.lit(1)})
    out = shard_rows(df, 2, seed=1)
    assert sorted(r["shard"] for r in out.collect()) in ([0, 0, 1], [0, 1, 1])
    assert {r["bucket"] for r in out.collect()} == {9}
    assert shard_rows(df.limit(0), 2, seed=1).count() == 0


def test_query_covers_the_table(spark, root):
    rows = document_shards(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert max(Counter(r["shard"] for r in rows).values()) == 125
