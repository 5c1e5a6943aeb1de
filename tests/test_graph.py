"""Connected components on shapes that slow label spreading down."""

from nacflow.operators import graph


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["node"]: r["comp"] for r in graph.connected_components(df).collect()}


def test_long_path_whose_names_rise_to_the_middle(spark, monkeypatch):
    rounds = []
    step = graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda e: rounds.append(1) or step(e))
    names = [f"n{min(i, 399 - i):03d}{'a' if i < 200 else 'b'}" for i in range(400)]
    found = _components(spark, list(zip(names, names[1:])))
    assert len(found) == 400 and set(found.values()) == {min(names)}
    assert len(rounds) <= 14


def test_stars_loops_repeats_and_nulls(spark):
    edges = [("hub", f"leaf{i:02d}") for i in range(50)] + [("x", "x"), ("p", "q"), ("q", "p"), ("p", "q"), (None, "p")]
    found = _components(spark, edges)
    assert found.pop("x") == "x" and found.pop("p") == found.pop("q") == "p"
    assert set(found.values()) == {"hub"} and len(found) == 51


def test_no_edges(spark):
    assert _components(spark, []) == {}
