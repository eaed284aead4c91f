"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items that share a run of ``MIN_WORDS`` words are
compared: the longest common run of words is marked in both, then the longest
among what is left, and so on. An item is leaked if the marked runs cover most
of it, in whatever order they stand. Common runs come from Karp-Rabin hashes
that roll over the words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import texts

MIN_WORDS = 5
MIN_COVERAGE = 0.8
# Benchmark text that is sent to the executors at once; a longer benchmark takes several passes.
BLOCK_BYTES = 32_000_000


def rolling(words: np.ndarray, owner: np.ndarray, n: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all runs of ``n`` words within one text, and their hashes."""
    size = max(0, len(words) - n + 1)
    hashed = np.zeros(size, np.uint64)
    for k in range(n):
        hashed = hashed * texts.BASE + words[k:k + size]
    at = np.flatnonzero(owner[:size] == owner[n - 1:]) if size else np.zeros(0, np.int64)
    return at, hashed[at]


def tile(a: np.ndarray, b: np.ndarray, seeds: np.ndarray, n: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in a, start in b, words) from all pairs of positions where ``n`` words agree."""
    pairs = seeds[np.lexsort((seeds[:, 0], seeds[:, 0] - seeds[:, 1]))]
    new = np.ones(len(pairs), bool)
    new[1:] = (np.diff(pairs[:, 0]) != 1) | (np.diff(pairs[:, 1]) != 1)
    begin = np.flatnonzero(new)
    runs = np.diff(np.append(begin, len(pairs))) + n - 1
    queue = [(-int(run), int(i), int(j)) for run, (i, j) in zip(runs, pairs[begin])]
    heapq.heapify(queue)
    in_a, in_b, tiles = np.zeros(len(a), bool), np.zeros(len(b), bool), []
    while queue:
        run, i, j = heapq.heappop(queue)
        taken = in_a[i:i - run] | in_b[j:j - run]
        if not taken.any():
            in_a[i:i - run] = in_b[j:j - run] = True
            tiles.append((i, j, -run))
            continue
        free = np.flatnonzero(np.diff(np.concatenate([[1], taken, [1]])))  # starts and ends of what is left
        for low, high in free.reshape(-1, 2).tolist():
            if high - low >= n:
                heapq.heappush(queue, (low - high, i + low, j + low))
    return tiles


class Benchmark:
    """Items of a benchmark with an index of their runs of words."""

    def __init__(self, ids: list, items: list[str | None]):
        self.ids = ids
        words, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, data, starts in texts.passes(pc.utf8_lower(pa.array(items, pa.string()))):
            found, item = texts.word_hashes(data, starts)
            words.append(found)
            owner.append(item + first)
        self.words, self.owner = np.concatenate(words), np.concatenate(owner)
        self.starts = np.searchsorted(self.owner, np.arange(len(ids) + 1))
        at, hashed = rolling(self.words, self.owner)
        order = np.argsort(hashed, kind="stable")
        self.at, self.hashed = at[order], hashed[order]

    def leaks(self, column: pa.Array, min_coverage: float) -> Iterator[tuple[int, int, float, list]]:
        """(row, item, coverage, tiles) for every text of the column that holds an item."""
        for first, _, data, starts in texts.passes(pc.utf8_lower(column)):
            words, owner = texts.word_hashes(data, starts)
            at, hashed = rolling(words, owner)
            low = np.searchsorted(self.hashed, hashed)
            hit = np.flatnonzero(self.hashed[np.minimum(low, len(self.hashed) - 1)] == hashed) if len(self.hashed) else []
            if not len(hit):
                continue
            at, low, high = at[hit], low[hit], np.searchsorted(self.hashed, hashed[hit], "right")
            # One row for each place in an item that starts with the same words.
            copies = high - low
            here = np.repeat(at, copies)
            there = self.at[np.repeat(low - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
            pair = np.stack([owner[here], self.owner[there]], axis=1)
            order = np.lexsort((pair[:, 1], pair[:, 0]))
            here, there, pair = here[order], there[order], pair[order]
            cuts = np.flatnonzero((np.diff(pair, axis=0) != 0).any(axis=1)) + 1
            for low_, high_ in zip([0, *cuts], [*cuts, len(pair)]):
                text, item = pair[low_]
                a, b = np.searchsorted(owner, [text, text + 1]), self.starts[item:item + 2]
                length = int(b[1] - b[0])
                # No tiling can cover more words than the shared runs reach.
                if (len(np.unique(there[low_:high_])) * MIN_WORDS) < min_coverage * length:
                    continue
                seeds = np.stack([here[low_:high_] - a[0], there[low_:high_] - b[0]], axis=1)
                tiles = tile(words[a[0]:a[1]], self.words[b[0]:b[1]], seeds)
                coverage = sum(t[2] for t in tiles) / length
                if coverage >= min_coverage:
                    yield first + int(text), int(item), coverage, tiles


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size, dealt by a hash of the item."""
    items = benchmark.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Benchmark([r.item_id for r in rows], [r.text for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every document that holds a benchmark item.

    ``tiles`` lists where runs of words stand in document and item, as word
    numbers. Null and empty texts hold nothing, and items of fewer than
    ``MIN_WORDS`` words are never found. Repeated rows are reported each.
    """
    doc_kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = (f"doc_id {doc_kind}, item_id {item_kind}, coverage double, "
              "tiles array<struct<doc_word:int,item_word:int,words:int>>")

    def search(block: Benchmark) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(shared.value.leaks(batch.column(1), min_coverage))
                tiles = [[dict(zip(("doc_word", "item_word", "words"), t)) for t in f[3]] for f in found]
                kind = pa.list_(pa.struct([(c, pa.int32()) for c in ("doc_word", "item_word", "words")]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([shared.value.ids[f[1]] for f in found], pa.int64() if item_kind == "bigint" else None),
                     pa.array([f[2] for f in found], pa.float64()), pa.array(tiles, kind)],
                    ["doc_id", "item_id", "coverage", "tiles"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = [search(block) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(column: pa.Array, shared=shared) -> np.ndarray:
            kept = np.ones(len(column), bool)
            for row, *_ in shared.value.leaks(column, min_coverage):
                kept[row] = False
            return kept

        docs = texts.keep_rows(docs, clean)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold an item of the benchmark, with the item and how much of it they hold."""
    return find_leaks(texts.read(spark, data_dir, "documents"), texts.read(spark, data_dir, "benchmark"))
