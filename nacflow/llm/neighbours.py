"""Approximate nearest neighbours by largest inner product.

NN-descent builds a neighbour graph: lists that start from cells of random
projections are improved by joins that bring together all vectors that name
the same neighbour, until hardly an entry changes.  A query walks the graph
greedily from its own node, always expanding the best nodes it has found, until
all of its best are expanded; the end of the walk is scored exactly on the
original vectors.

Equal vectors are one node, so that a vector repeated very often costs no more
than another.  Vectors are grouped into bands of similar length, which the
graph never joins; a query walks every band and the best of all bands are
merged by exact product.  Inside a band, vectors are lifted to equal length
(which keeps the order of inner products with a query) and stored in one byte
per dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from nacflow.session import materialize
from nacflow.sources.tables import load_table

DEGREE = 48
CELL = 2048
STARTS = 6
#: The graph is done when a round of joins renews no more than this share of its entries.
SETTLED = 0.01
#: Vectors compared at once around a shared neighbour, and partners each of them learns of there.
CIRCLE, TOLD = 128, 8
#: Length of a query's list, all of which is expanded in the end, and nodes expanded in each of its steps.
BEAM, EXPANDED = 250, 100
#: Longest to shortest vector of a band.
BAND = 1.1
#: Nodes of a foreign band from which a query's walk there begins, up to twice as many.
ENTRIES = 64

LISTS = "node long, ids array<long>, near array<float>"


def _codes(codes) -> np.ndarray:
    """Stored vectors as rows of length one."""
    rows = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _encode(rows: np.ndarray) -> list[bytes]:
    scaled = rows * (127 / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-30))
    return [r.tobytes() for r in np.rint(scaled).astype(np.int8)]


def _best(similar: np.ndarray, k: int) -> np.ndarray:
    k = min(k, similar.shape[1])
    return np.argpartition(-similar, k - 1, axis=1)[:, :k]


def _lists(node, ids: list, near: list) -> pd.DataFrame:
    return pd.DataFrame({"node": node, "ids": pd.Series(ids, dtype=object), "near": pd.Series(near, dtype=object)})


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``key``, cut so that no group is split."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held):
            cut = int(np.searchsorted(held[key].to_numpy(), held[key].iloc[-1]))
            if cut:
                yield held.iloc[:cut]
                held = held.iloc[cut:]
    if held is not None and len(held):
        yield held


def _merged(lists: DataFrame) -> DataFrame:
    """The DEGREE nearest of all lists of a node, as one list, and how many of them no list marked ``old`` had."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, "node"):
            node = np.repeat(group["node"].to_numpy(), [len(x) for x in group["ids"]])
            ids, near = np.concatenate(group["ids"].to_list()), np.concatenate(group["near"].to_list())
            fresh = np.repeat(~group["old"].to_numpy(bool), [len(x) for x in group["ids"]])
            order = np.lexsort((fresh, ids, node))
            node, ids, near, fresh = node[order], ids[order], near[order], fresh[order]
            once = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(ids, prepend=-1) != 0) | (np.arange(len(node)) == 0))
            order = once[np.lexsort((ids[once], -near[once], node[once]))]
            node, ids, near, fresh = node[order], ids[order], near[order], fresh[order]
            starts = np.flatnonzero(np.diff(node, prepend=node[0] - 1)) if len(node) else np.zeros(0, int)
            ends = np.append(starts[1:], len(node))
            cuts = [slice(s, min(e, s + DEGREE)) for s, e in zip(starts, ends)]
            yield _lists(node[starts], [ids[c] for c in cuts], [near[c] for c in cuts]).assign(
                fresh=np.array([fresh[c].sum() for c in cuts], np.int64))
    return lists.repartition("node").sortWithinPartitions("node").mapInPandas(merge, LISTS + ", fresh long")


def _start(nodes: DataFrame, size: int) -> DataFrame:
    """Lists from exact search inside cells of two random projections each, STARTS times."""
    bins = ceil(sqrt(size / CELL))

    def project(codes: pd.Series) -> np.ndarray:
        rows = _codes(codes)
        return rows @ np.random.default_rng(5).normal(size=(rows.shape[1], 2 * STARTS)).astype(np.float32)

    @F.pandas_udf("array<float>")
    def projections(codes: pd.Series) -> pd.Series:
        return pd.Series(list(project(codes))) if len(codes) else pd.Series([], dtype=object)

    placed = materialize(nodes.select("node", "code", "band", projections("code").alias("p")), "neighbours")
    shares = [i / bins for i in range(1, bins)] + [1.0]
    bounds = placed.groupBy("band").agg(
        F.ceil(F.sqrt(F.count(F.lit(1)) / CELL)).alias("bins"),
        F.array(*[F.percentile_approx(F.col("p")[i], shares, 10_000) for i in range(2 * STARTS)]).alias("bounds"))
    # One row per band, and few bands: lengths that differ a thousandfold make 73.
    placed = placed.join(F.broadcast(bounds), "band")

    def bin_of(i: int) -> Column:
        passed = F.size(F.filter(F.slice(F.col("bounds")[i], 1, bins - 1), lambda x: F.col("p")[i] > x))
        return F.floor(passed * F.col("bins") / bins)
    cells = F.array(*[F.struct(F.lit(i).alias("start"), (bin_of(2 * i) * (bins + 1) + bin_of(2 * i + 1)).alias("cell"))
                      for i in range(STARTS)])
    dealt = placed.select("node", "code", "band", F.explode(cells).alias("c")).select("node", "code", "band", "c.start", "c.cell")
    parts = dealt.groupBy("band", "start", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).alias("parts"))
    dealt = dealt.join(parts, ["band", "start", "cell"]).withColumn("part", F.pmod(F.xxhash64("node", "start"), F.col("parts")))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        rows, names = _codes(cell["code"].to_list()), cell["node"].to_numpy()
        ids, near = [], []
        for at in range(0, len(rows), 512):
            similar = rows[at:at + 512] @ rows.T
            similar[np.arange(len(similar)), np.arange(at, at + len(similar))] = -2
            best = _best(similar, min(DEGREE, max(1, len(rows) - 1)))
            ids += list(names[best])
            near += list(np.take_along_axis(similar, best, axis=1))
        return _lists(names, ids, near) if len(rows) > 1 else _lists(names, [ids[0][:0]], [near[0][:0]])
    return _merged(dealt.groupBy("band", "start", "cell", "part").applyInPandas(search, LISTS).withColumn("old", F.lit(False)))


def _improved(graph: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """One round of NN-descent: every vector goes to each of its neighbours and meets there that one
    and all others that name it, in circles of bounded size that are made up anew in each ``turn``."""
    worst = F.when(F.size("near") < DEGREE, F.lit(-2.0)).otherwise(F.element_at("near", -1)).cast("float")
    sent = graph.join(nodes, "node").select(F.explode(F.array_append("ids", F.col("node"))).alias("at"), "node", "code", worst.alias("worst"))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, "at"):
            names, rows, limits = group["node"].to_numpy(), _codes(group["code"].to_list()), group["worst"].to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(group["at"].to_numpy(), prepend=-1)), len(group))
            told: list[tuple] = []
            for low, high in zip(cuts, cuts[1:]):
                for at in range(low, high, CIRCLE):
                    here = slice(at, min(high, at + CIRCLE))
                    similar = rows[here] @ rows[here].T
                    np.fill_diagonal(similar, -2)
                    best = _best(similar, TOLD)
                    near = np.take_along_axis(similar, best, axis=1)
                    for name, ids, close, limit in zip(names[here], names[here][best], near, limits[here]):
                        if len(ids := ids[better := close > limit]):
                            told.append((name, ids, close[better]))
            yield _lists([t[0] for t in told], [t[1] for t in told], [t[2] for t in told]).astype({"node": "int64"})

    found = sent.repartition("at").sortWithinPartitions("at", F.xxhash64("node", F.lit(turn))).mapInPandas(meet, LISTS)
    return _merged(graph.select("node", "ids", "near", F.lit(True).alias("old")).union(found.withColumn("old", F.lit(False))))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(node, ids, near): up to DEGREE near neighbours of every node, nearest first."""
    graph = materialize(_start(nodes, nodes.count()), "neighbours")
    for turn in count():
        graph = materialize(_improved(graph, nodes, turn), "neighbours")
        fresh, entries = graph.agg(F.sum("fresh"), F.sum(F.size("ids"))).first()
        if (fresh or 0) <= SETTLED * (entries or 0):
            return graph.drop("fresh")


def _entries(nodes: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """(band, ids, codes): some nodes of every band, chosen by hash."""
    every = F.create_map(*[F.lit(x) for band, size in sizes.items() for x in (band, max(1, size // ENTRIES))])
    return nodes.where(F.pmod(F.xxhash64("node"), every[F.col("band")]) == 0).groupBy("band").agg(
        F.collect_list(F.struct("node", "code")).alias("n")).select("band", F.col("n.node").alias("ids"), F.col("n.code").alias("codes"))


def _walk(queries: DataFrame, graph: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """(node, ids): the nodes at the end of each query's greedy walk through each band, and itself.

    The walk begins at the query's own neighbours, and in other bands at a few nodes of each.
    """
    sizes = {r["band"]: r["count"] for r in nodes.groupBy("band").count().collect()}
    beam = BEAM if len(sizes) == 1 else max(BEAM // len(sizes), 4 * k)
    edges = graph.select("node", F.explode("ids").alias("to"))
    codes = nodes.select(F.col("node").alias("to"), F.col("code").alias("to_code"))
    around = materialize(edges.join(codes, "to").groupBy("node").agg(
        F.collect_list(F.struct("to", "to_code")).alias("n")).select(
        F.col("node").alias("at"), F.col("n.to").alias("ids"), F.col("n.to_code").alias("codes")), "neighbours")
    schema = "node long, band int, code binary, ids array<long>, near array<float>, done array<boolean>"
    unexpanded = F.filter("ids", lambda x, i: ~F.get("done", i))
    ids, near = F.coalesce("ids", F.array().cast("array<long>")), F.coalesce("near", F.array().cast("array<float>"))
    state = queries.join(graph, "node", "left").select("node", "band", "code", ids.alias("ids"), near.alias("near"),
                                                       F.transform(ids, lambda x: F.lit(False)).alias("done"))

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [_codes(codes) @ _codes([code])[0] for code, codes in zip(batch["code"], batch["codes"])]
            better = [x > worst for x, worst in zip(near, batch["worst"])]
            yield pd.DataFrame({"node": batch["node"], "band": batch["band"], "code": batch["code"], "ids": [x[b] for x, b in zip(batch["ids"], better)],
                                "near": [x[b] for x, b in zip(near, better)], "done": [np.zeros(b.sum(), bool) for b in better]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        ids, near, done = (np.concatenate(group[c].to_list()) for c in ("ids", "near", "done"))
        order = np.lexsort((~done.astype(bool), ids))
        order = order[np.unique(ids[order], return_index=True)[1]]  # once each, as expanded if it was
        order = order[np.argsort(-near[order], kind="stable")][:beam]
        return pd.DataFrame({**{c: group[c].iloc[:1] for c in ("node", "band", "code")}, "ids": [ids[order]],
                             "near": [near[order]], "done": [done[order].astype(bool)]})

    worst = F.when(F.size("near") < beam, F.lit(-2.0)).otherwise(F.element_at("near", -1)).cast("float")
    if len(sizes) > 1:
        foreign = F.array_remove(F.array(*[F.lit(band) for band in sizes]), F.col("band"))
        abroad = queries.select("node", "code", F.lit(-2.0).cast("float").alias("worst"), F.explode(foreign).alias("band"))
        entered = abroad.join(_entries(nodes, sizes), "band").mapInPandas(step, schema)
        state = state.union(entered.groupBy("node", "band").applyInPandas(merge, schema))
    state, ended = materialize(state, "neighbours"), []
    while not state.isEmpty():
        chosen = state.where(F.size(unexpanded) > 0).withColumn("open", F.slice(unexpanded, 1, EXPANDED))
        ended.append(state.where(F.size(unexpanded) == 0).select("node", "ids"))
        asked = chosen.select("node", "band", "code", worst.alias("worst"), F.explode("open").alias("at")).join(around, "at")
        told = asked.select("node", "band", "code", "worst", "ids", "codes").mapInPandas(step, schema)
        kept = chosen.select("node", "band", "code", "ids", "near", F.zip_with(
            "ids", "done", lambda x, d: d | F.array_contains("open", x)).alias("done"))
        state = materialize(kept.union(told).groupBy("node", "band").applyInPandas(merge, schema), "neighbours")
    found = reduce(DataFrame.union, ended) if ended else state.select("node", "ids")
    return found.select("node", F.array_remove("ids", F.col("node")).alias("ids")).union(queries.select("node", F.array("node")))


def nearest(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each query row.

    Candidates are all rows but the query's own; ties go to the smaller id.
    Null vectors, zero vectors, vectors with a null or non-finite component and
    rows without an id take no part; repeated ids count once per vector.  All
    vectors must have the same number of components; their lengths may differ,
    but each further band of lengths costs another walk per query.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"), is_query.alias("asks"))
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = rows.where("id is not null and x is not null").where(usable & F.exists("x", lambda v: v != 0)).distinct()
    vectors = materialize(valid.groupBy("x").agg(F.min("id").alias("node")), "neighbours")
    schema = "query_id long, rank int, vec_id long, score double"
    if vectors.isEmpty():
        return spark.createDataFrame([], schema)

    @F.pandas_udf(StructType().add("band", IntegerType()).add("code", BinaryType()))
    def lift(rows: pd.Series) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"band": pd.Series([], dtype="int32"), "code": pd.Series([], dtype=object)})
        table = np.stack(rows.to_list()).astype(np.float64)
        largest = np.abs(table).max(axis=1, keepdims=True)
        table /= largest
        lengths = np.log(largest) + np.log(np.linalg.norm(table, axis=1, keepdims=True))
        band = np.rint(lengths / np.log(BAND))
        table *= np.exp(np.log(largest) - (band + 0.5) * np.log(BAND))  # the longest possible of a band has length one
        rest = np.sqrt(np.maximum(1 - (table ** 2).sum(axis=1, keepdims=True), 0))
        return pd.DataFrame({"band": band[:, 0].astype(np.int32), "code": _encode(np.hstack([table, rest]))})

    @F.pandas_udf("binary")
    def level(rows: pd.Series) -> pd.Series:
        return pd.Series(_encode(np.pad(np.stack(rows.to_list()), ((0, 0), (0, 1))))) if len(rows) else pd.Series([], dtype=object)

    nodes = materialize(vectors.select("node", lift("x").alias("l")).select("node", "l.code", "l.band"), "neighbours")
    queries = materialize(valid.where("asks").select("id", "x").join(vectors, "x").select("id", "node"), "neighbours")
    asked = vectors.join(queries.select("node").distinct(), "node", "left_semi")
    asking = materialize(asked.select("node", level("x").alias("code")).join(nodes.select("node", "band"), "node"), "neighbours")
    ends = _walk(asking, neighbour_graph(nodes), nodes, k)

    product = F.aggregate(F.zip_with("q", "x", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, v: s + v)
    pairs = (ends.select(F.col("node").alias("asker"), F.explode(F.slice("ids", 1, 3 * k + 1)).alias("node"))
             .join(vectors, "node").join(asked.select(F.col("node").alias("asker"), F.col("x").alias("q")), "asker")
             .select("asker", "node", product.alias("score")))
    copies = (valid.withColumn("n", F.row_number().over(Window.partitionBy("x").orderBy("id"))).where(F.col("n") <= k + 1)
              .join(vectors, "x").select("node", "id"))
    order = Window.partitionBy("asker").orderBy(F.desc("score"), "id")
    ranked = (pairs.join(copies, "node").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
              .groupBy(F.col("asker").alias("node")).agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query")), 1, k)
    return (queries.withColumnRenamed("id", "query").join(ranked, "node").select("query", F.posexplode(others).alias("at", "f"))
            .select(F.col("query").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("f.id").alias("vec_id"), "f.score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(load_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
