import numpy as np
import pytest
from pyspark.sql import functions as F

from nacflow.llm import neighbours


def _brute(vectors, queries, k=20):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        scores = table @ np.asarray(vectors[q], np.float64)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


@pytest.mark.parametrize("cell", [2048, 64])
def test_recall_and_exact_scores(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL", cell)
    rng = np.random.default_rng(1)
    vectors = {i: v.astype(np.float32) / np.float32(np.linalg.norm(v) * rng.uniform(0.97, 1)) for i, v in enumerate(rng.normal(size=(1_500, 16)))}
    for i in range(200, 500):
        vectors[i] = vectors[200]  # one vector repeated very often
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    found = {}
    for r in sorted(neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    want = _brute(vectors, range(0, 1_500, 20))
    assert found.keys() == want.keys() and all(len(v) == 20 for v in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
    for q, rows in found.items():
        for i, score in rows:
            assert abs(score - float(np.float64(vectors[q]) @ np.float64(vectors[i]))) < 1e-9
        assert rows == sorted(rows, key=lambda x: (-x[1], x[0]))


def _recall(spark, table, k=20):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    want = _brute(dict(enumerate(table)), range(0, len(table), 20), k)
    return np.mean([len(found[q] & {i for i, _ in want[q]}) / k for q in want])


def test_search_goes_on_until_nothing_improves(spark, monkeypatch):
    for name, value in {"CELL": 16, "STARTS": 2, "DEGREE": 24, "BEAM": 80, "EXPANDED": 8}.items():  # a poor start, small steps
        monkeypatch.setattr(neighbours, name, value)
    table = np.random.default_rng(2).normal(size=(3_000, 24))
    assert _recall(spark, (table / np.linalg.norm(table, axis=1, keepdims=True)).astype(np.float32)) >= 0.95


def test_lengths_that_differ(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(size=(5_000, 64))
    table *= np.exp(rng.normal(scale=0.2, size=(len(table), 1))) / np.linalg.norm(table, axis=1, keepdims=True)
    table[7] *= 100
    assert _recall(spark, table.astype(np.float32)) >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 0.0]), (40, None), (60, [1.0, None]), (80, [float("nan"), 1.0]),
            (100, [float("inf"), 1.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (None, [3.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("node", F.lit("x"))
    asks = F.col("vec_id") % 20 == 0
    assert [tuple(r) for r in neighbours.nearest(df, asks).orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert neighbours.nearest(df.limit(0), asks).count() == 0
