import random

from pyspark.sql import functions as F

from nacflow.llm import quality


def _corpus(seed, n):
    """Made-up prose and made-up junk (shouted, repeated or bar-separated words)."""
    rng = random.Random(seed)
    vocab = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts, labels = [], []
    for i in range(n):
        words = [rng.choice(vocab) for _ in range(rng.randint(15, 120))]
        junk = [lambda w: " ".join(w).upper() + "!!", lambda w: " | ".join(w), lambda w: " ".join(x for x in w[:9] for _ in range(9))]
        good = i % 3 > 0
        texts.append(" ".join(words).capitalize() + "." if good else junk[i // 3 % 3](words))
        labels.append(int(good))
    return texts, labels


def test_held_out_accuracy(spark, documents):
    texts, labels = _corpus(1, 600)
    df = documents(texts)
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    model = quality.fit_voting(df, known.where(~quality.held_out()), sample_rows=300)
    assert len(model.labels) == 300
    rows = quality.with_quality(df.where(quality.held_out()), model).select("doc_id", "score").collect()
    right = [(r["score"] >= quality.KEEP_SCORE) == bool(labels[r["doc_id"]]) for r in rows]
    assert len(rows) > 100 and sum(right) / len(right) > 0.95


def test_odd_rows_get_a_score(spark, documents):
    df = documents([None, "", " ", "some words here", "word " * 30_000]).withColumn("score", F.lit("mine"))
    known = spark.createDataFrame([(3, 1), (3, 1), (4, 0), (None, 1), (2, None)], "doc_id long, quality int")
    rows = quality.with_quality(df, quality.fit_voting(df, known)).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    unlearned = quality.with_quality(df, quality.fit_voting(df, known.limit(0)))
    assert {r["score"] for r in unlearned.collect()} == {0.5}
    assert quality.with_quality(df.limit(0), quality.fit_voting(df, known)).count() == 0


def test_query_separates_the_labelled_documents(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = quality.document_quality(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.95
    assert not [r for r in rows if r["quality"] == 1 and not r["predicted"]]
