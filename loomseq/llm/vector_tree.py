"""Approximate nearest neighbours by inner product, with a tree of k-means cells.

The tree is fitted on a sample of at most ``sample`` vectors; every vector is
then put into the leaf whose centres are nearest on the way down.  A query
visits leaves best bin first: a priority queue holds the cells met so far, and
the one whose centre has the largest product with the query is opened next.
How many leaves a query visits is calibrated: for up to ``PROBES`` queries the
true neighbours among all vectors are found, and the visits are widened until
the wanted share of them is reached.

A leaf's vectors and queries meet in groups of bounded size, each of which
returns the best of its own.  Defined results: vectors that are null, zero, of
another length than most (of equally frequent ones, the longest), or hold null or non-finite numbers take no part; queries with fewer
candidates than asked for return all of them if their leaves hold too few;
ties go to the smaller id; repeated rows are separate candidates, but an id
asks once, with the first of its vectors in ascending order.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 200
GROUP = 4096


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as a table of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; equal vectors give equal results wherever they stand."""
    return np.einsum("id,jd->ij", a, b)


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of up to ``k`` cells, without empty ones."""
    centres = np.unique(x[rng.choice(len(x), min(k, len(x)), replace=False)], axis=0)
    for _ in range(rounds):
        cell = nearest(x, centres)
        centres = np.array([x[cell == c].mean(axis=0) for c in np.unique(cell)])
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * x @ centres.T, axis=1)


class Tree:
    """Cells within cells; ``children[node]`` are the cells of a node, none for a leaf."""

    def __init__(self, x: np.ndarray, branch: int = 8, leaf_rows: int = 100):
        rng = np.random.default_rng(0)
        self.centres, self.children, self.leaf = [np.zeros(x.shape[1])], [[]], {}
        waiting = [(0, x)]
        for node, rows in waiting:
            centres = k_means(rows, branch, rng) if len(rows) > leaf_rows else []
            if len(centres) < 2:
                self.leaf[node] = len(self.leaf)
                continue
            cell = nearest(rows, centres)
            for c, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), rows[cell == c]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        found, waiting = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
        for node, rows in waiting:
            if node in self.leaf:
                found[rows] = self.leaf[node]
            elif len(rows):
                cell = nearest(x[rows], self.centres[self.children[node]])
                waiting += [(child, rows[cell == c]) for c, child in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray, enough) -> list[int]:
        """Leaves from best to worst, until ``enough(leaves)`` holds."""
        found, pull = [], self.centres @ query
        waiting = [(0.0, 0)]
        while waiting and not enough(found):
            _, node = heapq.heappop(waiting)
            if node in self.leaf:
                found.append(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(waiting, (-pull[child], child))
        return found


def usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def best(ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, own: np.ndarray, k: int):
    """(query, id, score) of the ``k`` best ids per query, not counting its own."""
    for q in range(len(queries)):
        row = np.where(ids == own[q], -np.inf, scores[q])
        if k < len(row):
            some = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
        else:
            some = np.arange(len(row))
        for i in some[np.lexsort((ids[some], -row[some]))][:k]:
            if row[i] > -np.inf:
                yield int(queries[q]), int(ids[i]), float(row[i])


def _found(rows) -> pa.Table:
    q, i, s = zip(*rows) if (rows := list(rows)) else ((), (), ())
    return pa.table({"query_id": pa.array(q, pa.int64()), "id": pa.array(i, pa.int64()), "score": pa.array(s, pa.float64())})


def top(found: DataFrame, k: int) -> DataFrame:
    """Keep each query's ``k`` best, and rank them from 1."""
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id")))
    return (found.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("b.id").alias("id"), (-F.col("b.less")).alias("score")))


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, sample: int = 20_000,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` nearest of every query, by the largest inner product."""
    spark = vectors.sparkSession
    rows = vectors.filter(usable(F.col(vector_column))).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "query_id long, id long, score double"
    if not usual:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "id", "score")
    rows = rows.filter(F.size("v") == usual.length)
    tree = Tree(np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").select("v").limit(sample).collect()]))
    sent = spark.sparkContext.broadcast(tree)

    def leaf(v: pa.Array) -> pa.Array:
        return pa.array(sent.value.leaves_of(matrix(v)), pa.int32())

    placed = rows.withColumn("leaf", F.arrow_udf(leaf, "int")("v")).checkpoint()
    held = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}
    asks = placed.filter("asks").groupBy("id").agg(F.min("v").alias("v"))
    width = _calibrate(placed, asks, tree, k, recall)

    def visited(v: pa.Array) -> pa.Array:
        enough = lambda leaves: len(leaves) >= width and sum(held.get(x, 0) for x in leaves) > k
        return pa.array([sent.value.visits(q, enough) for q in matrix(v)], pa.list_(pa.int32()))

    asked = asks.select(F.col("id").alias("query_id"), F.col("v").alias("q"), F.explode(F.arrow_udf(visited, "array<int>")("v")).alias("leaf")).checkpoint()
    asking = {r.leaf: r["count"] for r in asked.groupBy("leaf").count().collect()}
    parts = lambda sizes: F.get(F.array(*[F.lit(sizes.get(x, 0) // GROUP + 1) for x in range(len(tree.leaf))]), F.col("leaf"))
    # Every part of a leaf's vectors meets every part of its queries.
    mine = lambda key, sizes: F.pmod(F.xxhash64(key), parts(sizes)).cast("int")
    every = lambda sizes, name: F.explode(F.sequence(F.lit(0), parts(sizes) - 1)).alias(name)
    left = asked.select("leaf", "query_id", "q", mine("query_id", asking).alias("some"), every(held, "part"))
    right = placed.filter(F.col("leaf").isin([x for x in asking])).select("leaf", "id", "v", mine("id", held).alias("part"), every(asking, "some"))

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        if not len(a) or not len(b):
            return _found([])
        queries, ids = a["query_id"].to_numpy(), b["id"].to_numpy()
        q, v = matrix(a["q"].combine_chunks()), matrix(b["v"].combine_chunks())
        return _found(x for i in range(0, len(q), 512) for x in best(ids, queries[i:i + 512], products(q[i:i + 512], v), queries[i:i + 512], k))

    keys = ["leaf", "part", "some"]
    return top(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema), k)


def _calibrate(placed: DataFrame, asks: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The number of visited leaves at which the probes find ``recall`` of their true neighbours."""
    probes = asks.orderBy(F.xxhash64(F.lit(1), "id"), "id").limit(PROBES).collect()
    if not probes:
        return 1
    ids, q = np.array([p.id for p in probes]), np.array([p.v for p in probes])

    def exact(batches):
        for b in batches:
            for x in _found(best(b["id"].to_numpy(), ids, products(q, matrix(b["v"])), ids, k)).to_batches():
                yield x

    true = top(placed.select("id", "v").mapInArrow(exact, "query_id long, id long, score double"), k)
    near = true.join(placed.select("id", "leaf"), "id").groupBy("query_id").agg(F.collect_list("leaf").alias("leaves")).collect()
    order = {int(i): {leaf: n for n, leaf in enumerate(tree.visits(v, lambda _: False))} for i, v in zip(ids, q)}
    depth = np.sort([order[r.query_id][leaf] for r in near for leaf in r.leaves])
    return int(depth[min(len(depth) - 1, int(np.ceil(recall * len(depth))))]) + 1 if len(depth) else 1
