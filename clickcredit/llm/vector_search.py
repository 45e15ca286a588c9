"""Nearest vectors by inner product, with a hierarchical k-means tree.

The tree is built from a bounded sample; every row is then sent down to its leaf. A query
walks the tree best bin first: a priority queue holds the nodes seen so far, the one whose
center has the largest inner product with the query is opened next, and each leaf that comes
up is visited. How many leaves a query visits is calibrated: the exact neighbours of some
queries among all rows tell how far the walk must go to reach ``RECALL``.

Spark brings queries and rows of the same leaf together in bounded units. Scores are exact.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.blocks import units
from clickcredit.llm.vectors import k_means, matrix, meet, nearest, sample, usable
from clickcredit.session import materialize

NEIGHBOURS = 20
BRANCHES = 8
#: So many queries calibrate the walk, to find this share of the true neighbours.
CALIBRATION_QUERIES, RECALL = 200, 0.96
BLOCK_ROWS = 4096


@dataclass
class Tree:
    centers: list[np.ndarray]  # per node, the centers of its children
    children: list[np.ndarray]  # per node, its children: a node's index, or ~leaf
    rows: np.ndarray  # per leaf, how many vectors it holds

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> Tree:
        tree = cls([], [], np.zeros(0, np.int64))
        leaves = 0

        def split(part: np.ndarray) -> int:
            nonlocal leaves
            centers = k_means(part, BRANCHES) if len(part) > leaf_size or not tree.centers else part[:0]
            if len(centers) < 2 and tree.centers:
                leaves += 1
                return ~(leaves - 1)
            node = len(tree.centers)
            tree.centers.append(centers)
            tree.children.append(np.zeros(0, np.int64))
            own = nearest(part, centers)
            tree.children[node] = np.array([split(part[own == k]) for k in range(len(centers))])
            return node

        split(points)
        tree.rows = np.zeros(leaves, np.int64)
        return tree

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf in which each point lies."""
        at = np.zeros(len(points), np.int64)
        while len(inner := np.flatnonzero(at >= 0)):
            for node in np.unique(at[inner]):
                own = inner[at[inner] == node]
                at[own] = self.children[node][nearest(points[own], self.centers[node])]
        return ~at

    def walk(self, query: np.ndarray):
        """Leaves in the order in which a best-bin-first walk reaches them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
            else:
                for score, child in zip((self.centers[node] @ query).tolist(), self.children[node].tolist()):
                    heapq.heappush(queue, (-score, child))

    def visits(self, query: np.ndarray, leaves: int, rows: int) -> list[int]:
        """The first ``leaves`` leaves of the walk, and more until they hold ``rows`` vectors."""
        found, held = [], 0
        for leaf in self.walk(query):
            if len(found) >= leaves and held >= rows:
                break
            found.append(leaf)
            held += int(self.rows[leaf])
        return found


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray):
    """Per query the positions and scores of its ``k`` best rows that reach ``floor``; not itself.

    The matrix product only preselects: equal vectors must score equally, whatever their position.
    """
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
    if len(ids) > k:
        floor = np.maximum(floor, np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k])
    for n, (query, scores) in enumerate(zip(queries, rough)):
        at = np.flatnonzero((scores >= floor[n] - slack[n]) & (scores > -np.inf))
        exact = (rows[at] * query).sum(axis=1)
        order = np.lexsort([ids[at], -exact])[:k]
        yield at[order], exact[order]


_FOUND = "query_id long, vec_id long, score double"


def _found(parts) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _exact_neighbours(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true ``k`` best of all rows for a few queries, with their vectors' leaves."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("vec_id").to_numpy()
                best = _best(queries, query_ids, matrix(batch.column("vector"), len(ids)), ids, k, np.full(len(queries), -np.inf))
                yield _found([(np.full(len(at), query), ids[at], score) for query, (at, score) in zip(query_ids, best)])

    return _top(rows.mapInArrow(run, _FOUND), k)


def nearest_vectors(embeddings: DataFrame, is_query: str, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``is_query`` is a condition on ``vec_id``. Candidates are all rows but the query's own that
    have a vector of its length; equal scores go to the smaller id. ``usable`` says which rows
    can be compared and how repeated ones count: the others are neither queries nor candidates.
    """
    found = [_search(rows.select("vec_id", "vector"), is_query, k, recall) for rows in usable(embeddings)]
    if not found:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def _search(everything: DataFrame, is_query: str, k: int, recall: float) -> DataFrame:
    """``nearest_vectors`` among vectors of one length."""
    # Of equal vectors, only the k + 1 with the smallest ids can be among the nearest k.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = materialize(everything.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    n_rows = rows.count()
    sample_ids, points = sample(rows, n_rows)
    leaves = max(1, round(n_rows**0.5 / 2))
    tree = Tree.grow(points, max(1, len(points) // leaves))
    context = rows.sparkSession.sparkContext
    shape = context.broadcast(tree)

    def to_leaves(batches):
        for batch in batches:
            if batch.num_rows:
                leaf = shape.value.leaf(matrix(batch.column("vector"), batch.num_rows))
                yield pa.record_batch([pa.array(leaf), *batch.columns], ["cell", "id", "vector"])

    stored = materialize(rows.mapInArrow(to_leaves, "cell long, id long, vector array<double>"))
    for row in stored.groupBy("cell").count().collect():  # a row per leaf
        tree.rows[row["cell"]] = row["count"]

    tried = np.random.default_rng(9).permutation(len(points))[:CALIBRATION_QUERIES]
    exact = _exact_neighbours(rows, sample_ids[tried], points[tried], k)
    exact = exact.join(stored.select(F.col("id").alias("vec_id"), "cell"), "vec_id").select("query_id", "cell").toPandas()
    order = {id_: {leaf: n for n, leaf in enumerate(tree.walk(point), 1)} for id_, point in zip(sample_ids[tried], points[tried])}
    needed = sorted(order[query][leaf] for query, leaf in zip(exact["query_id"], exact["cell"]))
    visits = needed[int(np.ceil(recall * len(needed))) - 1] if needed else 1

    shared = context.broadcast((tree, sample_ids, points, tree.leaf(points)))

    def walk(batches):
        tree, known_ids, known, known_leaves = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                queries = matrix(part.column("vector"), part.num_rows)
                cells = [tree.visits(query, visits, k + 1) for query in queries]
                # Rows of the sample that lie in visited leaves will be found, so the k-th best
                # score among them is a lower bound that spares moving worse rows.
                scores = queries @ known.T
                visited = np.zeros((len(queries), len(tree.rows)), bool)
                for n, leaves_ in enumerate(cells):
                    visited[n, leaves_] = True
                scores[~visited[:, known_leaves]] = -np.inf
                scores[part.column("vec_id").to_numpy()[:, None] == known_ids[None, :]] = -np.inf
                floor = np.full(len(queries), -np.inf)
                if len(known) > k:
                    floor = np.partition(scores, len(known) - k, axis=1)[:, len(known) - k]
                names = ["cells", "id", "vector", "floor"]
                yield pa.record_batch([pa.array(cells, pa.list_(pa.int64())), *part.columns, pa.array(floor)], names)

    queries = (
        everything.where(is_query)
        .mapInArrow(walk, "cells array<long>, id long, vector array<double>, floor double")
        .select(F.explode("cells").alias("cell"), "id", "vector", "floor")
    )

    def search(batches):
        for unit in units(batches):
            asked = unit.column("is_query")
            own, rows = unit.filter(asked), unit.filter(pc.invert(asked))
            query_ids, ids = own.column("id").to_numpy(), rows.column("id").to_numpy()
            if len(ids) and len(query_ids):
                best = _best(
                    matrix(own.column("vector"), len(query_ids)), query_ids, matrix(rows.column("vector"), len(ids)), ids, k,
                    own.column("floor").to_numpy(),
                )
                yield _found([(np.full(len(at), query), ids[at], score) for query, (at, score) in zip(query_ids, best)])

    found = meet(stored, queries, BLOCK_ROWS).mapInArrow(search, _FOUND)
    return _top(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")
