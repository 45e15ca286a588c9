"""Connected components of a distributed set of links, and of the few links inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that is not its component's smallest.

    Alternating star contraction: every node hands its neighbours to the smallest node
    it knows, until each component is one star around its smallest node. The number of
    passes grows with the logarithm of the number of nodes; each is cut off by a checkpoint.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Both sides of the joins are plain tables, so that adaptive execution can split a node
        # with very many links; it leaves a join alone that reads an aggregate's own partitions.
        low = materialize(both.groupBy("a").agg(F.min("b").alias("low")))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        low = materialize(larger.groupBy("a").agg(F.min("b").alias("low")))
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("a", "b"))).first())


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` nodes and the links ``left[i]``-``right[i]``, the smallest node that each one reaches."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root
