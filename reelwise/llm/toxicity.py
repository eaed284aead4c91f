"""Toxic texts by a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

Each n-gram that a text contains counts as its log-count ratio: how much more
often toxic texts contain it than others. A logistic regression weighs these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import texts
from reelwise.settings import new_work_dir

NGRAMS = (4, 5, 6)
BUCKETS = 1 << 20
# The classifier is fitted on this many labelled rows at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# N-grams that the classifier weighs: those whose ratio differs most significantly from even.
FEATURES = 4096
# Bytes of text that one numpy pass takes.
PASS_BYTES = 1_000_000
SMOOTHING = 1.0
THRESHOLD = 0.3
# Of four equal parts of the documents, chosen by a hash of the id, one is held out of training.
FOLDS, HELD_OUT_FOLD = 4, 2


def held_out() -> Column:
    """Whether a row belongs to the part that no model may learn from; rows without an id do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


@dataclass
class ToxicityModel:
    """Bucket of each weighed n-gram in ascending order, its weight, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def text_buckets(data: np.ndarray, starts: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, n-gram bucket) pairs, only the ``wanted`` buckets if given.

    N-grams are bytes with A-Z lower-cased, white space and punctuation included.
    """
    data = texts.lower_ascii(data).astype(np.uint32)
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int64), np.diff(starts))
    found, hashed = [], np.zeros(len(data), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        if len(data) < n:
            break
        hashed = hashed[:len(data) - n + 1] * np.uint32(0x9E3779B1) + data[n - 1:] + np.uint32(1)
        if n in NGRAMS:
            bucket = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(12)
            inside = text[:len(bucket)] == text[n - 1:]
            if wanted is not None:
                inside &= wanted[bucket]
            found.append(text[:len(bucket)][inside] * BUCKETS + bucket[inside])
    pairs = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]
    return pairs // BUCKETS, pairs % BUCKETS


def _document_counts(rows: DataFrame) -> DataFrame:
    """(bucket, toxic, clean): how many texts of each kind contain an n-gram of the bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy()
            for first, _, data, starts in texts.passes(batch.column(0), PASS_BYTES):
                text, bucket = text_buckets(data, starts)
                for kind in (0, 1):
                    counts[kind] += np.bincount(bucket[label[first + text] == kind], minlength=BUCKETS)
        seen = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, counts[1, seen], counts[0, seen])],
                                         ["bucket", "toxic", "clean"])

    return (rows.select("text", "label").mapInArrow(run, "bucket long, toxic long, clean long")
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier on up to ``rows`` documents with a ``toxic`` label of 0 or 1.

    Other labels and rows without an id are left out. Without a row of either
    label, the model answers the label it has seen, or 0 if there is none.
    """
    spark = docs.sparkSession
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    path = f"{new_work_dir(spark, 'toxicity')}/training"
    docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").write.parquet(path)
    sample = spark.read.parquet(path)
    total = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(total) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 20.0 if 1 in total else -20.0)

    in_toxic, in_clean = F.col("toxic") + SMOOTHING, F.col("clean") + SMOOTHING
    ratio = F.log(in_toxic / in_clean) - float(np.log((total[1] + SMOOTHING) / (total[0] + SMOOTHING)))
    top = (_document_counts(sample).select("bucket", ratio.alias("ratio"),
                                           (F.abs(ratio) / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("significance"))
           .orderBy(F.desc("significance"), "bucket").limit(FEATURES).toPandas().sort_values("bucket"))
    buckets, ratios = top["bucket"].to_numpy(), top["ratio"].to_numpy()
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in texts.passes(batch.column(0), PASS_BYTES):
                text, bucket = text_buckets(data, starts, wanted)
                ends = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.searchsorted(buckets, bucket)))
                yield pa.RecordBatch.from_arrays([batch.column(1)[first:last], found], ["label", "found"])

    vector = F.udf(lambda found: Vectors.sparse(len(ratios), found, ratios[found]), VectorUDT())
    training = (sample.select("text", "label").mapInArrow(features, "label long, found array<long>")
                .select(F.col("label").cast("double").alias("label"), vector("found").alias("features")).cache())
    fitted = LogisticRegression(regParam=1e-3, standardization=False, maxIter=60).fit(training)
    training.unpersist()
    return ToxicityModel(buckets, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def text_scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """How likely each text is toxic, from 0 to 1; null texts count as empty ones."""
    wanted, weight = np.zeros(BUCKETS, bool), np.zeros(BUCKETS)
    wanted[model.buckets], weight[model.buckets] = True, model.weights
    sums = np.full(len(column), model.intercept)
    for first, last, data, starts in texts.passes(column, PASS_BYTES):
        text, bucket = text_buckets(data, starts, wanted)
        sums[first:last] += np.bincount(text, weight[bucket], last - first)
    return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` as (doc_id, score) by the whole text of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_scores(batch.column(1), model))],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    return texts.keep_rows(docs, lambda column: text_scores(column, model) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs, labels = (texts.read(spark, data_dir, name) for name in ("documents", "labels"))
    model = train(docs, labels.filter(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= threshold).cast("int").alias("predicted"))
