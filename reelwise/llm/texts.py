"""Texts of an Arrow column as flat byte arrays, for work that numpy does over many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelwise.settings import table_path

# Bytes of text that one numpy pass takes; a longer single text is a pass of its own.
PASS_BYTES = 2_000_000

# Base of the polynomial hashes; odd, so that powers of it can be divided out.
BASE = np.uint64(0x100000001B3)

# Bytes that words are made of: letters, digits and whatever isn't ASCII.
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus, with the columns its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def passes(column: pa.Array, limit: int = PASS_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, starts)`` for runs of rows of a string column.

    ``data`` holds the UTF-8 bytes of rows ``first`` to ``last - 1`` and
    ``starts`` the offset of each text in it, with the total at the end. Nulls
    are empty texts. Runs hold at most ``limit`` bytes or one text.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def keep_rows(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for which ``keep`` is true of their text."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(place))))

    return docs.mapInArrow(run, docs.schema)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``, from sums that roll over all of it once."""
    def powers(base: int) -> np.ndarray:
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), base, np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers(int(BASE))[:-1])])
    return mix((sums[end] - sums[begin]) * powers(pow(int(BASE), -1, 1 << 64))[begin])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and the text it is in; words are runs of letters and digits."""
    inside = _WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = slice_hashes(data, begin, end)
    return hashes, np.searchsorted(starts, begin, "right") - 1
