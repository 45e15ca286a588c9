"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with the same shingles are one *text* with a key of its own; the document with
   the smallest id stands for it. Ids may be NULL or repeat: only texts are compared.
2. MinHash bands bring texts that may be similar into common buckets.
3. Inside a bucket, MinHash values are compared a few at a time. After each step, the
   posterior probability that a pair reaches the threshold follows from the number of
   equal values (uniform prior); pairs for which it is below ``TOLERANCE`` go.
4. Texts joined by the surviving pairs form candidate groups. Inside a group, exact
   similarities of whole shingle sets decide which texts are linked.

Buckets and groups are compared in blocks (see ``blocks``), so that neither a bucket nor
a group has to fit one task, and pairs never become rows.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.blocks import block_pairs, to_compare, units
from clickcredit.llm.components import connected, local_roots
from clickcredit.llm.texts import bounded, shingle_hashes, strings
from clickcredit.session import materialize

THRESHOLD = 0.8
SHINGLE_WORDS = 5
#: 25 bands of 5 values: a pair at the threshold shares a bucket with probability 0.99995.
BANDS, BAND_ROWS = 25, 5
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-5
BLOCK_ROWS = 256


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard similarity of at
    least ``threshold``; ``class_id`` is the smallest id reachable over such links, the
    document's own included. A text of fewer than ``width`` words has one shingle of all its
    words. NULL and empty texts, and those without a word, have no shingles and no links.
    Each row counts for itself, also if its ``doc_id`` is NULL or repeats another row's; a class
    has a NULL ``class_id`` only if all its ids are NULL.
    """
    return _classified(docs, threshold, width).select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def _classified(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """``doc_id`` and ``digest`` of each row's text; for rows with links, their number and the class's ``first`` row."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest"))
    marked = materialize(docs.mapInArrow(lambda it: _signatures(it, width), _SIGNATURES))
    texts = (
        marked.where("n_shingles > 0")
        .groupBy("sum_a", "sum_b", "n_shingles")
        .agg(
            F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias("first"),
            F.count("*").alias("copies"),
            F.first("signature").alias("signature"),
        )
    )
    texts = materialize(texts.withColumn("id", F.monotonically_increasing_id()))
    groups = connected(_surviving_links(texts, threshold))
    links = materialize(_verified_links(docs, texts, groups, threshold, width))
    classes = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("links"))
    found = materialize(
        texts.drop("signature")
        .join(counts, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .where("copies > 1 or links is not null")
        .select(
            "sum_a", "sum_b", "n_shingles", "first",
            F.coalesce("component", "id").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    firsts = materialize(found.groupBy("class").agg(F.min("first").alias("first")))
    found = found.drop("first").join(firsts, "class").drop("class")
    return marked.drop("signature").join(found, ["sum_a", "sum_b", "n_shingles"], "left").select(
        "doc_id", "digest", "first", "n_links"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, one with the smallest ``doc_id``.

    Rows without links all stay, whatever their ids.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    listed = materialize(
        _classified(docs, THRESHOLD, SHINGLE_WORDS)
        .where("first is not null")
        .groupBy("doc_id", "digest", stays.alias("stays"))
        .agg(F.count("*").alias("n"))
        .where("n > 1 or not stays")
        .select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "stays")
    )
    same = docs["doc_id"].eqNullSafe(listed["_id"]) & (F.xxhash64(docs["text"]) == listed["_digest"])
    kept = docs.join(listed, same, "left_anti")
    repeated = listed.where("stays")
    if repeated.isEmpty():
        return kept
    # rows equal in id and text: one of them stays
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


_SIGNATURES = "doc_id long, digest long, sum_a long, sum_b long, n_shingles int, signature binary"


def _signatures(batches, width: int):
    """MinHash values of each text, and two sums over its shingles that name the set."""
    factors = np.random.default_rng(20).integers(1, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in bounded(batches):
        hashes, first = shingle_hashes(strings(batch), width)
        counts = np.diff(first)
        some = np.flatnonzero(counts)
        at = first[some]
        values = np.zeros((batch.num_rows, len(factors)), np.uint32)
        sums = np.zeros((2, batch.num_rows), np.uint64)
        if len(some):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k, factor in enumerate(factors):
                values[some, k] = np.minimum.reduceat(short * factor, at)
            sums[0, some] = np.add.reduceat(hashes, at)
            sums[1, some] = np.add.reduceat(hashes * hashes, at)
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                batch.column("digest"),
                pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)),
                pa.array(counts.astype(np.int32)),
                pa.array([row.tobytes() for row in values], pa.binary()),
            ],
            ["doc_id", "digest", "sum_a", "sum_b", "n_shingles", "signature"],
        )


def _surviving_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that join the texts of each bucket which may reach the threshold."""
    size = 4 * BAND_ROWS
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring("signature", band * size + 1, F.lit(size))),
    )
    keyed = texts.select("id", F.explode(keys).alias("bucket"))
    # Similar texts meet in many buckets; of buckets with the same texts, one is enough.
    buckets = (
        keyed.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.min("id").alias("least"))
        .where("n > 1")
        .groupBy("n", "ids", "least")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    rows = keyed.join(buckets, "bucket").join(texts.select("id", "signature"), "id")
    needed = _needed(threshold)
    return block_pairs(rows, "bucket", "n", "id", BLOCK_ROWS).mapInArrow(
        lambda it: _compare_signatures(it, needed), "a long, b long"
    )


def _needed(threshold: float) -> list[int]:
    """Equal values that a pair needs after 1, 2, ... bands.

    With a uniform prior, the chance that the similarity is at least t, after m equal
    values of n, is that of at most m successes in n + 1 trials of probability t.
    """
    needed = []
    for n in range(BAND_ROWS, BANDS * BAND_ROWS + 1, BAND_ROWS):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _compare_signatures(batches, needed: list[int]):
    for unit in units(batches):
        ids = unit.column("id").to_numpy(zero_copy_only=False)
        values = np.frombuffer(b"".join(unit.column("signature").to_pylist()), np.uint32).reshape(len(ids), -1)
        left, right = np.nonzero(to_compare(unit))
        equal = np.zeros(len(left), np.int32)
        for step, least in enumerate(needed):
            part = values[:, step * BAND_ROWS : (step + 1) * BAND_ROWS]
            equal += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
            alive = equal >= least
            left, right, equal = left[alive], right[alive], equal[alive]
        root = local_roots(len(ids), left, right)
        joined = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.record_batch([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["a", "b"])


def _verified_links(docs: DataFrame, texts: DataFrame, groups: DataFrame, threshold: float, width: int) -> DataFrame:
    """``id``, ``root`` (a text it is linked with, directly or not) and ``n_links`` found in one unit."""
    grouped = groups.select(F.col("node").alias("id"), F.col("component").alias("candidates"))
    heads = grouped.select(F.col("candidates").alias("id"), "candidates").distinct()
    members = grouped.unionByName(heads)
    sizes = members.groupBy("candidates").agg(F.count("*").alias("n"))
    members = members.join(sizes, "candidates").join(texts.select("id", "copies", "first"), "id")
    same = docs["doc_id"].eqNullSafe(F.col("first.doc_id")) & (docs["digest"] == F.col("first.digest"))
    rows = members.join(docs, same).drop("first", "doc_id", "digest").dropDuplicates(["id"])
    return block_pairs(rows, "candidates", "n", "id", BLOCK_ROWS).mapInArrow(
        lambda it: _compare_shingles(it, threshold, width), "id long, root long, n_links long"
    )


def _compare_shingles(batches, threshold: float, width: int):
    for unit in units(batches):
        ids = unit.column("id").to_numpy(zero_copy_only=False)
        copies = unit.column("copies").to_numpy(zero_copy_only=False)
        sets = []
        for part in bounded([unit]):
            hashes, first = shingle_hashes(strings(part), width)
            sets += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        sizes = np.array([len(s) for s in sets])
        common = _common(sets)
        linked = to_compare(unit) & (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9)
        left, right = np.nonzero(linked)
        root = local_roots(len(ids), left, right)
        n_links = linked @ copies + linked.T @ copies
        some = np.flatnonzero(n_links)
        yield pa.record_batch(
            [pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(n_links[some].astype(np.int64))],
            ["id", "root", "n_links"],
        )


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """For each two sets, how many elements they share."""
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[inverse]
    keep = shared[inverse]
    row, column = row[keep], column[keep]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [start, start + columns])
        held = np.zeros((len(sets), columns), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total
