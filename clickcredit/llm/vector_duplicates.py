"""Near-duplicate embeddings by cosine similarity, with inverted lists and product quantisation.

Vectors are scaled to length 1, so that a cosine of at least t means a distance of at most
``reach`` = sqrt(2 - 2t). Each vector is stored in the list of its closest coarse center,
with its residual coded per subspace. Two bounds make the search complete:

* *Probes.* A neighbour within ``reach`` can only be stored in a list whose cell begins
  within ``reach`` of the vector. All such lists are probed.
* *Distances.* Table lookups give the distance to a coded vector. It is off by no more than
  the coding error, which is stored with the code; a pair whose looked-up distance exceeds
  ``reach`` by more than that cannot be a link.

Pairs that remain are decided by their exact cosine.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.blocks import units
from clickcredit.llm.components import connected, local_roots
from clickcredit.llm.vectors import k_means, matrix, meet, nearest, sample, usable
from clickcredit.session import materialize

THRESHOLD = 0.98
SUBSPACES, CODES = 8, 64
BLOCK_ROWS = 1024


def _unit(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


class Codes:
    """Coarse centers, and per subspace the code values of what remains."""

    def __init__(self, points: np.ndarray, lists: int):
        self.centers = k_means(points, lists)
        rest = points - self.centers[nearest(points, self.centers)]
        self.parts = np.array_split(np.arange(points.shape[1]), min(SUBSPACES, points.shape[1]))
        self.values = [k_means(rest[:, part], CODES) for part in self.parts]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each point."""
        own = nearest(points, self.centers)
        rest = points - self.centers[own]
        codes = np.stack([nearest(rest[:, part], values) for part, values in zip(self.parts, self.values)], axis=1)
        lost = sum(((rest[:, part] - values[code]) ** 2).sum(axis=1) for part, values, code in zip(self.parts, self.values, codes.T))
        return own, codes.astype(np.uint8), np.sqrt(lost)

    def probes(self, points: np.ndarray, reach: float) -> list[np.ndarray]:
        """The lists that may hold a point within ``reach``."""
        away = (points**2).sum(axis=1)[:, None] - 2 * points @ self.centers.T + (self.centers**2).sum(axis=1)
        own = away.argmin(axis=1)
        between = np.sqrt(np.maximum(((self.centers[own][:, None, :] - self.centers[None]) ** 2).sum(axis=2), 1e-30))
        # how far a point lies from the plane halfway between its own center and another
        margin = (away - away.min(axis=1, keepdims=True)) / (2 * between)
        return [np.flatnonzero(row <= reach + 1e-9) for row in margin]

    def distances(self, points: np.ndarray, list_: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each point to each coded vector of a list, from tables of partial distances."""
        rest = points - self.centers[list_]
        total = np.zeros((len(points), len(codes)))
        for part, values, code in zip(self.parts, self.values, codes.T):
            table = ((rest[:, part][:, None, :] - values[None]) ** 2).sum(axis=2)
            total += table[:, code]
        return np.sqrt(total)


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per id: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not NULL, their lengths are equal and their
    cosine is at least ``threshold``. ``component_id`` is the smallest id reachable over links,
    the vector's own included, and ``kept`` marks the vector that has it. ``usable`` says which
    rows can be compared and how repeated ones count; the others have no links. Rows without an
    id share one row of the result.
    """
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    found = [_linked(rows, threshold) for rows in usable(embeddings.where("label is not null"))]
    nothing = ids.limit(0).select("vec_id", F.col("vec_id").alias("component_id"), F.col("vec_id").alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(reduce(DataFrame.unionByName, found or [nothing]), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _linked(rows: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``component_id`` and ``n_links`` of the vectors with links, among vectors of one length."""
    reach = float(np.sqrt(2 - 2 * threshold))
    # Equal vectors with the same label are compared once.
    points = materialize(rows.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    n_points = points.count()
    _, known = sample(points, n_points)
    shared = rows.sparkSession.sparkContext.broadcast(Codes(_unit(known), max(1, round(n_points**0.5 / 8))))

    def store(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _unit(matrix(batch.column("vector"), batch.num_rows))
                own, codes, lost = shared.value.encode(vectors)
                probes = shared.value.probes(vectors, reach)
                columns = [
                    batch.column("label"), batch.column("vec_id"), batch.column("copies"), pa.array(list(vectors)),
                    pa.array(own), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(lost),
                    pa.array(probes, pa.list_(pa.int64())),
                ]
                yield pa.record_batch(columns, ["label", "id", "copies", "vector", "list", "codes", "lost", "probes"])

    label = points.schema["label"].dataType.simpleString()
    coded = materialize(
        points.mapInArrow(
            store,
            f"label {label}, id long, copies long, vector array<double>, list long, codes binary, lost double, probes array<long>",
        )
    )
    cell = F.xxhash64("label", "list").alias("cell")
    stored = coded.select(cell, "label", "list", "id", "copies", "vector", "codes", "lost")
    asked = coded.withColumn("list", F.explode("probes")).select(cell, "label", "list", "id", "copies", "vector")

    def compare(batches):
        for unit in units(batches):
            is_query = unit.column("is_query")
            yield _links(unit.filter(is_query), unit.filter(pc.invert(is_query)), shared.value, threshold, reach)

    links = materialize(meet(stored, asked, BLOCK_ROWS).mapInArrow(compare, "id long, root long, n_links long"))
    classes = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("links"))
    found = (
        points.withColumnRenamed("vec_id", "id")
        .join(counts, "id", "left")
        .join(classes, "id", "left")
        .where("copies > 1 or links is not null")
        .select(
            "label", "vector",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return rows.join(found, ["label", "vector"]).select("vec_id", "component_id", "n_links")


def _links(queries: pa.RecordBatch, stored: pa.RecordBatch, codes: Codes, threshold: float, reach: float) -> pa.RecordBatch:
    """What the queries of one unit find among its stored vectors, as one row per linked vector."""
    asked, held = queries.column("id").to_numpy(), stored.column("id").to_numpy()
    ids = np.union1d(asked, held)
    left = right = np.zeros(0, np.int64)
    if len(asked) and len(held):
        a, b = matrix(queries.column("vector"), len(asked)), matrix(stored.column("vector"), len(held))
        packed = np.frombuffer(b"".join(stored.column("codes").to_pylist()), np.uint8).reshape(len(held), -1)
        rough = codes.distances(a, stored.column("list")[0].as_py(), packed)
        near = rough <= reach + stored.column("lost").to_numpy()[None, :] + 1e-9
        left, right = np.nonzero(near & (asked[:, None] != held[None, :]))
        exact = np.concatenate([(a[left[i : i + 65536]] * b[right[i : i + 65536]]).sum(axis=1) for i in range(0, len(left) + 1, 65536)])
        left, right = left[exact >= threshold], right[exact >= threshold]
    links = np.zeros(len(ids), np.int64)
    left, copies = np.searchsorted(ids, asked[left]), stored.column("copies").to_numpy()[right]
    np.add.at(links, left, copies)
    right = np.searchsorted(ids, held[right])
    root = local_roots(len(ids), left, right)
    at = np.union1d(left, right)
    return pa.record_batch([pa.array(ids[at]), pa.array(ids[root[at]]), pa.array(links[at])], ["id", "root", "n_links"])


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of every row of ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
