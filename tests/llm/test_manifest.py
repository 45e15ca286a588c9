"""The hash tree of a table equals a plain one over sorted rows. All rows are made up."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clickcredit.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, bit long, path string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(nodes):
    """The root of ``nodes`` and, for each of them, the siblings up to it."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, own in enumerate(at):
            run = own // 8 * 8
            siblings[k] += [h for i, h in enumerate(nodes[run : run + 8], run) if i != own]
            at[k] = own // 8
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[2])]
    trees = [plain_tree([leaf(r) for r in g]) for g in groups]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    return {
        (r[2], r[0]): (leaf(r), subroot, root, sha(*own, *above))
        for g, (subroot, siblings), above in zip(groups, trees, upper)
        for r, own in zip(g, siblings)
    }


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "own", 1, "own") for r in rows], SCHEMA).repartition(5)
    return manifest.manifest(docs, lang=F.col("lang")).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()


def proof(row):
    return sha(*[step.left + step.right for step in row.path])


@pytest.mark.parametrize("langs", [["en"], [None, "en", "", "é", "z"], [f"l{k}" for k in range(11)]])
def test_equals_a_plain_tree(spark, langs):
    ids = [None, -(1 << 63), -70_000, -1, 0, 1, 32_767, 32_768, 40_000, 1 << 40, (1 << 63) - 1, *range(100, 400, 3)]
    rows = [(id_, f"text {id_}" * 3, langs[-1], "web", id_) for id_ in ids]
    rows += [(7 * k, None if k % 2 else "ä☃", lang, None, None) for lang in langs[:-1] for k in range(1 + 9 * (lang == "en"))]
    result = found(spark, rows)
    assert {(r.lang, r.doc_id): (r.leaf, r.subroot, r.root, proof(r)) for r in result} == expected(rows)
    assert len(result) == len(rows) and all(r.folded == r.root for r in result)


def test_rows_that_share_an_id(spark):
    one, other = (1, "a", "en", "web", 1), (1, "b", "en", "web", 1)
    rest = [(k, "c", "en", "web", 1) for k in range(2, 12)]
    held = min([one, other], key=leaf)
    result = found(spark, [one, one, other, *rest])
    assert len(result) == 13
    root = expected([held, *rest])["en", 2][2]
    assert all(r.root == root and (r.folded == root) == (r.doc_id != 1 or r.leaf == leaf(held)) for r in result)


def test_one_row_and_none(spark):
    row = (5, "a", "en", "web", 1)
    (only,) = found(spark, [row])
    assert only.root == only.subroot == only.leaf == only.folded == leaf(row) and only.path == []
    assert found(spark, []) == []
