"""A hash tree over a table of documents, with a proof for every row.

Every row is a leaf. Within its language, leaves stand in the order of ``doc_id``; every run of
eight becomes one node of the next level, until one node per language is left, and the languages'
nodes become the root in the same way.

Where a leaf stands is counted, not sorted: the ids of a language are kept as bitmaps of 32,768
ids each, with the number of ids before each bitmap in a directory beside them. A row's place is
the number of smaller ids, which its own bitmap and the directory give. Levels are then reduced by
key: eight slots a node, each filled by the row that stands there. So a language that holds most
rows spreads over the cluster like any other, and no task sees more than one node's slots at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.session import materialize

RUN = 8
#: A bitmap holds the ids that differ in these lowest bits only; directories group theirs by this many.
BITMAP_BITS, DIRECTORY_BITS = 15, 17
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Stands before the bitmaps of all other ids.
_NULL_IDS = -(1 << (64 - BITMAP_BITS))


def digest(values: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; ``-`` for NULL."""
    parts = []
    for name in COLUMNS:
        value = values.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return _sha256(F.concat(*parts))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _tree(lang: Column) -> Column:
    """The language as a key that is never NULL and orders NULL first."""
    return F.coalesce(F.concat(F.lit("="), lang), F.lit(""))


def _bitmap() -> Column:
    return F.coalesce(F.shiftright("doc_id", BITMAP_BITS), F.lit(_NULL_IDS))


def _bit() -> Column:
    return F.coalesce(F.col("doc_id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)), F.lit(0))


def id_bitmaps(docs: DataFrame) -> DataFrame:
    """Per language (``tree``) and ``bitmap`` number: its ``ids``, how many stand ``before`` them, and the language's ``n``."""
    held = docs.select(_tree(F.col("lang")).alias("tree"), _bitmap().alias("bitmap"), _bit().alias("bit"))
    bitmaps = materialize(held.groupBy("tree", "bitmap").agg(F.bitmap_construct_agg("bit").alias("ids")))
    counts = bitmaps.select("tree", "bitmap", F.bitmap_count("ids").alias("n"))
    return bitmaps.join(_directory(counts, 64 - BITMAP_BITS), ["tree", "bitmap"])


def _directory(counts: DataFrame, bits: int) -> DataFrame:
    """For each number of up to ``bits`` bits, the sum ``before`` it in its tree, and the tree's whole sum ``n``.

    Numbers are summed within groups that share their upper bits, then the groups in the same
    way, so that no window holds more rows than a directory can have.
    """
    upper = F.shiftright("bitmap", DIRECTORY_BITS) if bits > DIRECTORY_BITS else F.lit(0).cast("long")
    grouped = counts.withColumn("upper", upper)
    group = Window.partitionBy("tree", "upper")
    earlier = group.orderBy("bitmap").rowsBetween(Window.unboundedPreceding, -1)
    own = grouped.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "n": F.sum("n").over(group)})
    if bits <= DIRECTORY_BITS:
        return own.drop("upper")
    sums = grouped.groupBy("tree", F.col("upper").alias("bitmap")).agg(F.sum("n").alias("n"))
    above = _directory(sums, bits - DIRECTORY_BITS)
    above = above.select("tree", F.col("bitmap").alias("upper"), F.col("before").alias("more"), F.col("n").alias("all"))
    return own.join(above, ["tree", "upper"]).select(
        "tree", "bitmap", (F.col("before") + F.col("more")).alias("before"), F.col("all").alias("n")
    )


def _place() -> Column:
    """The number of ids before ``bit`` in ``ids`` and in the bitmaps before."""
    whole = F.floor(F.col("bit") / 8).cast("int")
    last = F.conv(F.hex(F.substring("ids", whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.expr("shiftleft(1, cast(bit % 8 as int)) - 1")
    return F.col("before") + F.bitmap_count(F.substring("ids", F.lit(1), whole)) + F.bit_count(last.bitwiseAND(below))


def _runs(nodes: DataFrame) -> DataFrame:
    """The next level above ``nodes``: ``n`` nodes a tree over ``below`` ones, with their hashes as ``slots``."""
    slot = F.col("place") % RUN
    # The smallest hash, if several rows share a place.
    slots = F.array(*[F.min(F.when(slot == k, F.col("hash"))) for k in range(RUN)])
    runs = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), F.col("n").alias("below")).agg(slots.alias("slots"))
    joined = _sha256(F.array_join("slots", ""))
    return runs.select(
        "*",
        F.ceil(F.col("below") / RUN).alias("n"),
        F.when(F.col("below") == 1, F.get("slots", F.lit(0))).otherwise(joined).alias("hash"),
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves(tree, place, n, hash)``, where ``n`` is the number of places of the tree."""
    most = leaves.agg(F.max("n")).first()[0] or 1
    levels = [materialize(_runs(leaves))]
    while (most := -(-most // RUN)) > 1:
        levels.append(materialize(_runs(levels[-1].where("n > 1"))))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    return reduce(DataFrame.unionByName, [level.where("n = 1").select("tree", "hash") for level in levels])


def _siblings(slot: Column) -> Column:
    """What stands left and right of a slot; nothing for the only leaf of a tree, which is not hashed again."""
    left = F.array_join(F.slice("slots", F.lit(1), slot), "")
    right = F.array_join(F.slice("slots", slot + 2, F.lit(RUN)), "")
    return F.when(F.col("below") > 1, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.array())


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the ``path`` from each node to the root.

    ``tops`` holds, per tree, the path of its last node; its other columns come along.
    """
    kept = [c for c in tops.columns if c not in ("tree", "path")]
    tops = tops.withColumns({"place": F.lit(0).cast("long"), "n": F.lit(1).cast("long")})
    known = tops
    for level in reversed(levels[1:]):
        slots = level.drop("hash").join(known, ["tree", "place", "n"]).select("*", F.posexplode("slots").alias("slot", "hash"))
        nodes = slots.where("hash is not null").select(
            "tree",
            (F.col("place") * RUN + F.col("slot")).alias("place"),
            F.col("below").alias("n"),
            F.concat(_siblings(F.col("slot")), "path").alias("path"),
            *kept,
        )
        known = tops.unionByName(nodes)
    return levels[0].drop("hash").join(known, ["tree", "place", "n"])


def manifest(docs: DataFrame, **more: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``leaf``, the ``subroot`` of its language, the ``root`` and a ``path``.

    ``path`` lists, level by level, what stands ``left`` and ``right`` of the row's node, so that
    ``folded`` can compute the root again from a leaf. ``more`` are further columns to compute.

    NULLs count as values of their own: a NULL language is one more tree, before all others, and
    a NULL id comes before all ids. Rows that share both language and id share one place, which
    holds the smallest of their leaves: exact copies have the same proof, and the paths of other
    rows lead to another root. An empty table gives an empty result.
    """
    bitmaps = id_bitmaps(docs)
    rows = docs.select("doc_id", digest({}).alias("leaf"), _tree(F.col("lang")).alias("tree"), _bitmap().alias("bitmap"), _bit().alias("bit"), *[column.alias(name) for name, column in more.items()])
    leaves = materialize(rows.join(bitmaps, ["tree", "bitmap"]).select("doc_id", "leaf", "tree", _place().alias("place"), "n", *more))
    levels = _levels(leaves.withColumnRenamed("leaf", "hash"))
    subroots = _tops(levels)
    # The languages are the leaves of one more tree. There is one row for each.
    order = Window.partitionBy(F.lit(0)).orderBy("tree")
    everything = Window.partitionBy(F.lit(0))
    languages = materialize(
        subroots.select(
            F.lit("").alias("tree"),
            F.col("tree").alias("language"),
            (F.row_number().over(order) - 1).cast("long").alias("place"),
            F.count(F.lit(1)).over(everything).alias("n"),
            "hash",
        )
    )
    upper = _levels(languages)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = _tops(upper).select("tree", F.col("hash").alias("root"), no_path.alias("path"))
    tops = _placed(languages, _paths(upper, root), "root").select("root", "path", F.col("language").alias("tree"), F.col("hash").alias("subroot"))
    return _placed(leaves, _paths(levels, tops), "root", "subroot").select("doc_id", "leaf", "subroot", "root", "path", *more)


def _placed(nodes: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """``nodes`` with their own paths, and ``columns`` of the run that each one stands in."""
    above = runs.select("tree", F.col("place").alias("run"), "below", "slots", F.col("path").alias("above"), *columns)
    found = nodes.select("*", F.floor(F.col("place") / RUN).alias("run"), F.col("n").alias("below")).join(above, ["tree", "run", "below"])
    return found.withColumn("path", F.concat(_siblings((F.col("place") % RUN).cast("int")), "above"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: _sha256(F.concat(step["left"], node, step["right"])))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, checked against rows of which a third has been changed.

    In every row whose id has a CRC-32 that 3 divides, the text's letters A to Z are made lower
    case before its leaf is folded; such a row is ``verified`` only if that changes nothing.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = digest({"text": F.translate("text", capitals, capitals.lower())})
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = manifest(spark.read.parquet(f"{data_dir}/documents.parquet"), changed=F.when(picked, changed))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    found = rows.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        _sha256(proof).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
