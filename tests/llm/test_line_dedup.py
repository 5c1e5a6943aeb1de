import random
from itertools import combinations

from pyspark.sql import functions as F

from nacflow.llm import line_dedup


def _edit(rng, line, edits):
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = rng.choice([line[:i] + rng.choice("abé ") + line[i:], line[:i] + line[i + 1:],
                           line[:i] + rng.choice("xyz") + line[i + 1:]])
    return line


def _near_lines(seed, bases, copies):
    rng = random.Random(seed)
    out = []
    for _ in range(bases):
        base = "".join(rng.choice("abcdefg é") for _ in range(rng.randint(21, 90)))
        out += [base] + [_edit(rng, base, rng.randint(0, 4)) for _ in range(copies)]
    return [line.strip() or "x" for line in out]


def test_banded_distance_agrees_with_the_full_table(spark):
    lines = [line for line in _near_lines(1, 40, 6)]
    pairs = [(a, b) for a, b in zip(lines, lines[1:]) if abs(len(a) - len(b)) <= 2 and min(len(a), len(b)) > 2]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        line_dedup.banded_distance(F.col("a"), F.col("b")).alias("got"), F.levenshtein("a", "b").alias("want"))
    rows = df.collect()
    assert sum(r["want"] <= 2 for r in rows) > 20
    assert all(r["got"] == r["want"] if r["want"] <= 2 else r["got"] > 2 for r in rows)


def test_links_match_brute_force(spark):
    lines = sorted(set(_near_lines(2, 30, 6)))
    df = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("line_id", F.xxhash64("line"))
    found = {frozenset((r["src"], r["dst"])) for r in line_dedup.similar_lines(df).collect()}
    pairs = spark.createDataFrame([p for p in combinations([x for x in lines if len(x) >= 20], 2)], "a string, b string")
    near = pairs.where("levenshtein(a, b) <= 2").select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    want = {frozenset((r["a"], r["b"])) for r in near.collect()}
    assert len(want) > 30 and found == want


def test_line_ends_with_carriage_returns_and_many_lines(documents):
    many = "\n".join(f"line {i % 3_000:x} " for i in range(60_000))
    texts = ["One.\r\n\r\nTwo.\r\n\r\nThree.", many]
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(texts), "doc_id").collect()}
    assert out[0] == texts[0]
    assert set(out[1].split("\n")) <= set(many.split("\n")) and len(out[1].split("\n")) == 3_000


def test_first_line_of_each_group_stays(documents):
    shared = "This licence line stands in very many documents."
    texts = [f"{shared}\nown words of the first\n\nYes.", f"own words of another\n{shared[:-1]}!", shared, None, "", "Yes.\nNo.", "Yes!"]
    df = documents(texts).withColumns({"row": F.lit(1), "kept": F.lit("x"), "old": F.lit("y")})
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(df).collect()}
    assert out == {0: texts[0], 1: "own words of another", 3: None, 4: "", 5: "No.", 6: "Yes!"}
    assert line_dedup.drop_repeated_lines(df).columns == df.columns
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0
    rows = line_dedup.line_groups(documents(["a\na", "a"])).collect()
    assert sorted((r["doc_id"], r["line_no"], r["first_doc"], r["kept"]) for r in rows) == [
        (0, 0, 0, True), (0, 1, 0, False), (1, 0, 0, False)]
