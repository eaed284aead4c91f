"""Stages keep clean documents and the columns of the table, also with missing values."""

import pytest

import corpus_pipeline


def test_run_returns_segmentations(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").count()
    found = corpus_pipeline.run(spark, sf001)
    kept = found.select("doc_id").distinct().count()
    assert 0.7 * docs < kept < docs and found.count() <= 2 * kept


@pytest.mark.parametrize("rows", [0, 4])
def test_stages_on_odd_tables(spark, tmp_path, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "one two three", None, None, 13), (2, "one two three", None, None, 13)]
    docs = spark.createDataFrame(table[:rows], schema)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.count() == (3 if rows else 0)  # the null and the empty text are near duplicates
    corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
