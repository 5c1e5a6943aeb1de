import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nacflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows):
    kept = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            whole = [math.floor(256 * float(np.float32(x))) for x in v]
            kept[i] = min(kept.get(i, (label, whole)), (label, whole))
    dot = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = set()
    for a in (i for i in kept if i % 10 == 0):
        order = sorted((i for i in kept if i != a), key=lambda i: (-dot(a, i), i))
        for p in [i for i in order if kept[i][0] == kept[a][0]][:5]:
            near = [i for i in order if kept[i][0] != kept[a][0] and 80 * dot(a, p) <= 100 * dot(a, i) <= 100 * dot(a, p)]
            out |= {(a, p, rank, i, dot(a, p), dot(a, i)) for rank, i in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("size", [1, 3000.0])
def test_matches_brute_force_on_odd_rows(spark, monkeypatch, size):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    rng = random.Random(5)
    rows = [(i, [size * round(rng.gauss(0, 1), rng.choice([0, 3])) for _ in range(6)], rng.randrange(3)) for i in range(300)]
    rows += rows[:20] + [(i, rows[0][1], 2) for i in range(300, 330)]  # repeated rows, and one vector many times
    rows += [(330, None, 1), (340, [1.0, None], 1), (350, [float("nan")] * 6, 1), (360, [0.0] * 6, 1), (370, [1.0] * 6, None),
             (380, [float("inf")] * 6, 1), (None, [1.0] * 6, 1), (390, [], 1), (400, [2.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    want = expected(rows)
    assert len(want) > 100 and len(got) == len(want) and set(got) == want


def test_no_rows_and_one_row(spark):
    df = spark.createDataFrame([(0, [1.0], 1, "x")], SCHEMA)
    for rows in (df, df.limit(0)):
        assert hn.hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact_for_any_size_and_sign():
    rng = np.random.default_rng(1)
    for bits, width in ((8, 700), (20, 64), (27, 30)):
        a, b = rng.integers(-2 ** bits, 2 ** bits, (20, width)), rng.integers(-2 ** bits, 2 ** bits, (30, width))
        assert (hn.exact_products(a, b, hn.primes_for(width * 4 ** bits)) == a @ b.T).all()
    with pytest.raises(ValueError):
        hn.primes_for(2 ** 63)
