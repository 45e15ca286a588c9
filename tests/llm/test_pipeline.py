"""The whole pipeline over the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from clickcredit.llm import near_duplicates
from tests.support import scale_dir


def test_stages_hand_on_documents_and_pack_them(spark):
    data = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, data)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()


def test_columns_of_any_name_stay(spark):
    text = " ".join(f"word{k}" for k in range(60))  # made up for the test
    rows = [(1, text), (1, text), (2, text + " more"), (3, "quite another text"), (None, None)]
    names = ["_id", "_digest", "digest", "first", "stays", "id", "n"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(7).alias(n) for n in names])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3] and {r._id for r in kept.collect()} == {7}
