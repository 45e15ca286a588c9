"""The fixity audit of replicas. Records and their damage are made up for the tests."""

from clickcredit.llm.fixity import damaged_records, hash_tree

SCHEMA = "file string, offset long, record binary"


def archive(n=400):
    return {("big.warc", 37 * i): b"record %d" % i for i in range(n)} | {("small.warc", 0): b"only", ("same.warc", 5): None}


def frame(spark, records):
    return spark.createDataFrame([(f, o, None if r is None else bytearray(r)) for (f, o), r in records.items()], SCHEMA)


def test_damage_is_located(spark):
    ours, theirs = archive(), archive()
    theirs["big.warc", 37 * 10] = b"flipped"
    theirs["big.warc", 37 * 11] = None
    del theirs["big.warc", 37 * 399], theirs["small.warc", 0]
    theirs["big.warc", 10**9] = b"far behind the end"
    found = damaged_records(frame(spark, ours), frame(spark, theirs), range_bytes=100).collect()
    assert sorted(map(tuple, found)) == [
        ("big.warc", 370, "changed"), ("big.warc", 407, "changed"), ("big.warc", 37 * 399, "missing"),
        ("big.warc", 10**9, "added"), ("small.warc", 0, "missing"),
    ]


def test_equal_replicas_have_equal_roots(spark):
    records = frame(spark, archive())
    assert damaged_records(records, records.unionByName(records).repartition(3), 100).count() == 0
    roots = hash_tree(records, 100)[-1]
    assert roots.count() == 3 and roots.where("place <> 0").count() == 0


def test_empty_replicas(spark):
    nothing, records = frame(spark, {}), frame(spark, archive(3))
    assert damaged_records(nothing, nothing).count() == 0
    assert {r.damage for r in damaged_records(records, nothing).collect()} == {"missing"}
