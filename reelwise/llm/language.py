"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with up to ``MAX_ORDER`` bytes. A
language's score for a text is the exact length of the code that its frozen
tree would need: the longest known context codes the next byte if it has seen
it, or else codes an escape and leaves the byte to the next shorter one. The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import texts

MAX_ORDER = 3
UNDETERMINED = "und"
# Of five equal parts of the documents, chosen by a hash of the id, one is held out of training.
FOLDS, HELD_OUT_FOLD = 5, 0


def held_out(doc_id: str = "doc_id", folds: int = FOLDS, fold: int = HELD_OUT_FOLD) -> Column:
    """Whether a row belongs to the part that no model may learn from; rows without an id do."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))


def windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the ``MAX_ORDER`` bytes before it in its text, zeros before the first."""
    found = data.astype(np.uint32)
    for back in range(1, MAX_ORDER + 1):
        before = np.zeros(len(data), np.uint32)
        before[back:] = data[:-back]
        for k in range(back):  # the first bytes of a text don't see the text before it
            first = starts[:-1] + k
            before[first[first < starts[1:]]] = 0
        found |= before << np.uint32(8 * back)
    return found


def count_windows(docs: DataFrame) -> DataFrame:
    """(lang, window, n) over all texts with a language, added up within a task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = batch.column(1).filter(pa.array(langs == lang))
                parts = seen.setdefault(lang, [])
                for _, _, data, starts in texts.passes(own):
                    parts.append(np.unique(windows(data, starts), return_counts=True))
                if len(parts) > 8:
                    seen[lang] = [merged(parts)]
        for lang, parts in seen.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(n)], ["lang", "window", "n"])

    counted = docs.filter("lang is not null and text is not null").select("lang", "text")
    return (counted.mapInArrow(run, "lang string, window long, n long")
            .groupBy("lang", "window").agg(F.sum("n").alias("n")))


class ContextTree:
    """Frozen statistics of one language: for each order, counts of grams and of their contexts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.orders = []
        for order in range(MAX_ORDER, -1, -1):
            grams, place = np.unique(keys & np.uint32(2 ** (8 * order + 8) - 1), return_inverse=True)
            n = np.bincount(place, counts, len(grams))
            contexts, place, distinct = np.unique(grams >> np.uint32(8), return_inverse=True, return_counts=True)
            total = np.bincount(place, n, len(contexts)) + distinct
            self.orders.append((order, grams, -np.log2(n / total[place]), contexts, -np.log2(distinct / total)))

    def code_lengths(self, keys: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each window, given the bytes before it."""
        bits, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for order, grams, cost, contexts, escape in self.orders:
            own = keys[open_] & np.uint32(2 ** (8 * order + 8) - 1)
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            known = grams[at] == own
            bits[open_[known]] += cost[at[known]]
            open_, own = open_[~known], own[~known] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            seen = contexts[at] == own
            bits[open_[seen]] += escape[at[seen]]
        bits[open_] += 8  # a byte that the language has never seen
        return bits


def train(docs: DataFrame) -> dict[str, ContextTree]:
    """A context tree for each language, from all texts of ``docs`` that have one.

    The result has one entry for each distinct run of four bytes in a language,
    which depends on the alphabet and hardly on the number of documents.
    """
    counts = count_windows(docs).toArrow()
    own = {lang: counts.filter(pc.equal(counts["lang"], lang)) for lang in counts["lang"].unique().to_pylist()}
    return {lang: ContextTree(rows["window"].to_numpy().astype(np.uint32), rows["n"].to_numpy()) for lang, rows in own.items()}


def predict(docs: DataFrame, model: dict[str, ContextTree]) -> DataFrame:
    """``docs`` as (doc_id, lang_pred, score) by the whole text of each row.

    ``score`` is the probability of the language if all are equally frequent.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language. Ties go to the first language
    by name.
    """
    names = sorted(model)
    shared = docs.sparkSession.sparkContext.broadcast([model[name] for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            worded = batch.column(2).to_numpy(zero_copy_only=False)
            for first, last, data, starts in texts.passes(batch.column(1)) if names else ():
                keys, place = np.unique(windows(data, starts), return_inverse=True)
                full = np.flatnonzero(np.diff(starts))
                if not len(full):
                    continue
                bits = np.stack([np.add.reduceat(tree.code_lengths(keys)[place], starts[full]) for tree in shared.value])
                weight = np.exp2(np.maximum(bits.min(axis=0) - bits, -1000))
                for row, lang, p in zip(first + full, bits.argmin(axis=0), 1 / weight.sum(axis=0)):
                    if worded[row]:
                        best[row], score[row] = names[lang], p
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("worded"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = texts.read(spark, data_dir, "documents")
    model = train(docs.filter(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
