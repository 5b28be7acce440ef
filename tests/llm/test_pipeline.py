import os

import corpus_pipeline
from corpora import documents, odd_texts


def test_stages_keep_columns_and_drop_what_they_should(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    item = spark.read.parquet(f"{location}/benchmark.parquet").first().text
    planted = documents(spark, [item, "one two three four five six seven eight"] + ["A fresh and harmless text, number %d" % i for i in range(3)], 10**6)
    docs = docs.unionByName(planted).unionByName(planted.where("doc_id = 1000001").selectExpr("doc_id + 100 as doc_id", "text", "lang", "source", "n_chars"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, location)
        assert left.columns == docs.columns
        docs = spark.createDataFrame(left.collect(), docs.schema)
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {i for i in ids if i >= 10**6} == {10**6 + i for i in (1, 2, 3, 4)}


def test_odd_rows_pass_through(spark, data_root):
    docs = documents(spark, odd_texts())
    location = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame((left := stage(spark, docs, location)).collect(), left.schema)
    assert docs.select("doc_id").distinct().count() > 5


def test_one_document_of_each_group_is_left_whatever_its_id(spark, data_root):
    """Made-up texts: ids that several texts share, missing ids, and repeated rows."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, d), (3, d), (3, d + " end"), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, data_root).collect()]
    assert len(left) == 6 and {(1, a), (2, b), (None, c), (4, ""), (5, None)} < set(left)
    assert sum(text in (d, d + " end") for _, text in left) == 1
