"""Prepares a text corpus for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs``; ``data_dir`` holds the tables that a stage needs besides. ``run`` stores
every stage's result in the shared checkpoint folder, so that a lost executor
costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import contamination, private_data, segmentation, simhash, texts, toxicity
from reelwise.settings import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity classifier accepts; it learns from the labelled ones among them."""
    model = toxicity.train(docs, texts.read(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    return contamination.without_leaks(docs, texts.read(spark, data_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and credentials masked."""
    return private_data.without_private_data(docs, private_data.train(docs))


def segment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled subword segmentations of each document, ready for training."""
    return segmentation.sample_segmentations(docs, segmentation.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", mask_private_data),
    ("segmentation", segment),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs, work = texts.read(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{work}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
