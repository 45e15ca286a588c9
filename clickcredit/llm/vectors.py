"""Embedding rows as arrays: which take part, k-means on bounded samples, queries against stored rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.blocks import UNIT
from clickcredit.session import materialize


#: A sample that shapes an index holds at most about so many vectors, and so many numbers in all.
SAMPLE_VECTORS, SAMPLE_VALUES = 20_000, 8_000_000


def usable(embeddings: DataFrame) -> list[DataFrame]:
    """``vec_id``, ``label`` and ``vector`` (doubles) of the rows that can be compared, per length.

    Vectors of different lengths cannot be compared, so there is one DataFrame for each length;
    a table holds few, one per model that made its vectors. NULL and zero vectors, those with a
    NULL or non-finite component, and rows without an id take no part. An id names one vector:
    repeated rows count once, and of different vectors with one id the smallest counts.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(vector.alias("vector"), "label").alias("row"))
        .where(
            F.col("vec_id").isNotNull()
            & F.forall("row.vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("row.vector", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.label", "row.vector")
    )
    rows = materialize(rows)
    lengths = sorted(row[0] for row in rows.select(F.size("vector")).distinct().collect())
    return [rows.where(F.size("vector") == length) for length in lengths]


def sample(rows: DataFrame, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a bounded part of the ``n_rows`` rows, the same at each run."""
    size = min(SAMPLE_VECTORS, SAMPLE_VALUES // len(rows.first()["vector"]) + 1)
    share = int(min(1.0, size / n_rows) * 1_000_000) + 1
    held = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("vec_id", "vector").toArrow()
    ids = held["vec_id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], matrix(held["vector"].combine_chunks(), len(ids))[order]


def matrix(column: pa.ListArray, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1) if n else np.zeros((0, 1))


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """For each point the index of the closest center."""
    return np.argmin((centers**2).sum(axis=1) - 2 * points @ centers.T, axis=1)


def k_means(points: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """At most ``k`` centers; fewer if there are fewer different points."""
    start = np.random.default_rng(7).permutation(len(points))[: 4 * k]
    centers = np.unique(points[start], axis=0)
    centers = centers[np.random.default_rng(8).permutation(len(centers))[:k]]
    for _ in range(passes):
        own = nearest(points, centers)
        order = np.argsort(own, kind="stable")
        present, first = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(points[order], first, axis=0)
        centers = sums / np.diff(np.r_[first, len(points)])[:, None]
    return centers


def meet(stored: DataFrame, queries: DataFrame, size: int) -> DataFrame:
    """Bring the queries of each ``cell`` together with its stored rows, in bounded units.

    Both sides of a cell are dealt into blocks of about ``size`` rows, and each pair of blocks
    is one unit (see ``blocks``), so a crowded cell spreads over many tasks. Both need the
    columns ``cell`` and ``id``; the result has ``is_query`` and the columns of both.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(size)).cast("int").alias(name))

    cells = blocks(stored, "_stored").join(blocks(queries, "_asked"), "cell")

    def dealt(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return (
            rows.join(cells, "cell")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_blocks)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)))
            .drop("_stored", "_asked")
        )

    both = dealt(stored, "_low", "_stored", "_high", "_asked").withColumn("is_query", F.lit(False)).unionByName(
        dealt(queries, "_high", "_asked", "_low", "_stored").withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    return both.withColumnRenamed("cell", "_group").repartition(*UNIT).sortWithinPartitions(*UNIT)
