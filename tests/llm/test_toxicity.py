"""Held-out accuracy, and texts and labels that are missing."""

from pyspark.sql import functions as F

from reelwise.llm import toxicity

DOCS, LABELS = "doc_id long, text string, label string, score double", "doc_id long, toxic int"


def test_whole_texts_of_english_are_caught(spark, sf001):
    truth = (spark.read.parquet(f"{sf001}/labels.parquet")
             .join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").filter("lang = 'en'"))
    found = toxicity.document_toxicity(spark, sf001).join(truth.select("doc_id", "toxic"), "doc_id").filter("held_out")
    right = {r.toxic: r.right for r in found.groupBy("toxic").agg(
        F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.9 and right[0] > 0.97


def test_missing_texts_and_one_sided_labels(spark):
    docs = spark.createDataFrame([(1, "nice words", "x", 0.1), (2, None, "x", 0.1), (None, "", "x", 0.1)], DOCS)
    for labels, expected in (([], 0), ([(1, 1), (2, None), (None, 0)], 1)):
        model = toxicity.train(docs, spark.createDataFrame(labels, LABELS))
        assert [round(r.score) for r in toxicity.score(docs, model).collect()] == [expected] * 3
    both = toxicity.train(docs, spark.createDataFrame([(1, 1), (2, 0)], LABELS))
    assert toxicity.score(docs, both).count() == 3
