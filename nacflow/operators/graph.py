"""Connected components of an undirected graph held as an edge DataFrame.

Alternating stars: the large-star step points every larger neighbour of a node
at the smallest node it knows, the small-star step does the same for the
smaller neighbours.  Both keep the components as they are, and chains halve
in each round, so a path of n nodes ends as one star in about log(n) rounds,
however its names run.  The minimum per node is a partial aggregate and joins
back to the edges, so a hub with very many neighbours never sits in one task.
Each round's edges are written as Parquet in the shared checkpoint folder,
which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nacflow.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, comp) for every node on an edge; comp is the smallest node of its component.

    Edges with a null end are ignored; repeated edges and loops do no harm.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    alone = ends.where("a = b").select(F.col("a").alias("node")).distinct()
    stars = materialize(_downward(ends), "components")
    state = _fingerprint(stars)
    while state[0]:
        stars = materialize(_small_star(_large_star(stars)), "components")
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    roots = stars.select(F.col("b").alias("node")).distinct()
    labels = stars.select(F.col("a").alias("node"), F.col("b").alias("comp")).union(
        roots.select("node", F.col("node").alias("comp")))
    return labels.union(alone.join(labels, "node", "left_anti").select("node", F.col("node").alias("comp")))


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct edges with the larger node first, without loops."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("a").agg(F.min("b").alias("m"))
    moved = stars.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.union(least.select("a", F.col("m").alias("b"))))


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum; equal for two rounds only when nothing moved."""
    half = F.xxhash64("a", "b")
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(half), F.sum(F.shiftright(half, 34))).first())


def with_component_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "comp").select("node", F.col("comp").alias("component"), "component_size")
