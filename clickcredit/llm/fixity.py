"""Audit replicas of web archive files with hash trees.

Each record of a WARC file is hashed. Records that begin in the same range of offsets are
hashed together in order, these ranges in ranges ``FAN_OUT`` times as long, and so on up to one
root per file. Replicas of a file are equal if their roots are; below a differing root, only
the ranges that differ are opened, down to the damaged records. Ranges are aligned to offsets,
so records that are missing in one replica do not shift the others.

Ranges hold few records, whatever the size of a file, so a huge file is hashed in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.session import materialize

#: Bytes of a file in a lowest range, and ranges in the next longer one.
RANGE_BYTES = 1 << 20
FAN_OUT = 16


def hash_tree(records: DataFrame, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """Levels of the trees of all files, records first, each as ``file``, ``place`` and ``digest``.

    ``records`` has ``file``, ``offset`` (of the record's first byte) and ``record`` (its bytes).
    ``place`` is the offset of a record, and the number of a range in the levels above. A NULL
    record is hashed unlike an empty one; rows without a file or offset are left out, and exact
    repeats count once.
    """
    leaf = F.sha2(F.coalesce(F.concat(F.lit("1").cast("binary"), F.col("record").cast("binary")), F.lit("0").cast("binary")), 256)
    level = records.where("file is not null and offset is not null").select(
        "file", F.col("offset").cast("long").alias("place"), leaf.alias("digest")
    )
    levels = [materialize(level.distinct())]
    span, top = range_bytes, 1
    while top:
        level = (
            levels[-1]
            .groupBy("file", F.floor(F.col("place") / F.lit(span)).cast("long").alias("range"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("held"))
            .select("file", F.col("range").alias("place"), F.sha2(F.to_json("held").cast("binary"), 256).alias("digest"))
        )
        levels.append(materialize(level))
        top = levels[-1].agg(F.max("place")).first()[0]
        span = FAN_OUT
    return levels


def damaged_records(replica: DataFrame, other: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records in which two replicas differ: ``file``, ``offset`` and ``damage``.

    ``damage`` says that a record is ``changed``, ``missing`` in the other replica, or ``added``
    there. A file that only one replica has differs in all its records. Of two different
    records at one offset in the same replica, each is compared.
    """
    trees = [hash_tree(rows, range_bytes) for rows in (replica, other)]
    height = max(map(len, trees))
    # A shorter tree lacks the top levels only because all its ranges there would be number 0.
    for tree, rows in zip(trees, (replica, other)):
        while len(tree) < height:
            tree.append(_parents(tree[-1]))
    differing = None
    for depth in reversed(range(height)):
        sides = [tree[depth] for tree in trees]
        if differing is not None:
            span = range_bytes if depth == 0 else FAN_OUT
            above = differing.select("file", F.col("place").alias("range"))
            number = F.floor(F.col("place") / F.lit(span)).cast("long")
            sides = [side.withColumn("range", number).join(above, ["file", "range"], "left_semi").drop("range") for side in sides]
        differing = _differences(*sides)
        if depth:
            differing = materialize(differing)
    damage = F.when(F.size("ours") == 0, "added").when(F.size("theirs") == 0, "missing").otherwise("changed")
    return differing.select("file", F.col("place").alias("offset"), damage.alias("damage"))


def _parents(level: DataFrame) -> DataFrame:
    return level.select(
        "file",
        F.floor(F.col("place") / F.lit(FAN_OUT)).cast("long").alias("place"),
        F.sha2(F.to_json(F.array(F.struct("place", "digest"))).cast("binary"), 256).alias("digest"),
    )


def _differences(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Places whose digests differ, with the digests that each side has there."""
    both = ours.withColumn("side", F.lit(0)).unionByName(theirs.withColumn("side", F.lit(1)))
    held = [F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("digest")))).alias(name) for side, name in enumerate(("ours", "theirs"))]
    return both.groupBy("file", "place").agg(*held).where("ours <> theirs")
