"""Token files: the ids of a tokenized corpus, entropy-coded, in the order of document ids.

A file holds blocks that can be decoded on their own. Ids are coded by a range
asymmetric numeral system (rANS) with one frequency table for the whole corpus;
each block interleaves many coders so that numpy advances them together. A block
has checkpoints from which decoding can start, and a checksum of its ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwise.llm import texts
from reelwise.settings import new_work_dir

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
BLOCK_TOKENS = 1 << 18
LANES = 1024
CHECKPOINT_STEPS = 128
# Frequencies add up to a power of two; states have 31 to 63 bits and give off 32 at a time.
FREQUENCY_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
# Words that a worker remembers the ids of; beyond it, it starts afresh.
CACHED_WORDS = 2_000_000

# Marks that may follow a word. Without those that special tokens hold.
_MARKS = b"!\"#$%&()*+,-./:;=?@[]^_`{}~"

_BLOCK = "part int, block int, doc_ids array<long>, lengths array<int>"


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to counts that add up to ``2 ** FREQUENCY_BITS``; only unseen ids get none."""
    seen = np.flatnonzero(counts)
    total = 1 << FREQUENCY_BITS
    if len(seen) > total:
        raise ValueError(f"more than {total} distinct ids")
    table = np.zeros(len(counts), np.int64)
    if len(seen):
        spare = total - len(seen)
        table[seen] = 1 + (counts[seen] / counts.sum() * spare).astype(np.int64)
        table[counts.argmax()] += total - table.sum()
    return table


class Coder:
    """Encodes and decodes blocks of ids under one frequency table."""

    def __init__(self, table: np.ndarray):
        self.frequency = table.astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, ids: np.ndarray) -> dict:
        """``words`` (the coded stream), and a state of every lane and a place in the stream for each checkpoint."""
        lanes = int(np.clip(len(ids) // 64, 1, LANES))
        steps = -(-len(ids) // lanes)
        grid = np.full(steps * lanes, ids[0] if len(ids) else 0)
        grid[:len(ids)] = ids
        grid = grid.reshape(steps, lanes)
        words, given = np.zeros((steps, lanes), np.uint32), np.zeros((steps, lanes), bool)
        state, states = np.full(lanes, _LOW), []
        for step in range(steps - 1, -1, -1):
            frequency, below = self.frequency[grid[step]], self.below[grid[step]]
            over = state >= frequency << np.uint64(63 - FREQUENCY_BITS)
            words[step], given[step] = state.astype(np.uint32), over
            state = np.where(over, state >> _WORD, state)
            whole, rest = np.divmod(state, frequency)
            state = (whole << np.uint64(FREQUENCY_BITS)) + rest + below
            if step % CHECKPOINT_STEPS == 0:
                states.append(state)
        before = np.append(0, np.cumsum(given.sum(axis=1)))[:-1][::CHECKPOINT_STEPS]
        return {"lanes": lanes, "words": words[given].tobytes(), "states": np.array(states[::-1], np.uint64).tobytes(),
                "places": before.tolist(), "crc32": zlib.crc32(ids.astype("<u4").tobytes())}

    def decode(self, block: dict, size: int, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The ids of a block of ``size``, or of some stretches between its checkpoints.

        Whole blocks are checked against their checksum.
        """
        lanes, words = block["lanes"], np.frombuffer(block["words"], np.uint32).astype(np.uint64)
        steps = -(-size // lanes)
        first = checkpoint * CHECKPOINT_STEPS
        last = steps if checkpoints is None else min(steps, first + checkpoints * CHECKPOINT_STEPS)
        if first >= last:
            return np.zeros(0, np.uint32)
        state = np.frombuffer(block["states"], np.uint64).reshape(-1, lanes)[checkpoint]
        at, grid, mask = block["places"][checkpoint], np.zeros((last - first, lanes), np.uint32), np.uint64((1 << FREQUENCY_BITS) - 1)
        for step in range(last - first):
            slot = state & mask
            symbol = grid[step] = self.symbol[slot]
            state = self.frequency[symbol] * (state >> np.uint64(FREQUENCY_BITS)) + slot - self.below[symbol]
            under = np.flatnonzero(state < _LOW)
            state[under] = state[under] << _WORD | words[at:at + len(under)]
            at += len(under)
        ids = grid.ravel()[:size - first * lanes]
        if len(ids) == size and zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids doesn't match its checksum")
        return ids


# Of this worker; it outlives a task.
_ids_of_words: dict[bytes, bytes] = {}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts word by word and remembers what words became.

    The tokenizer must ignore case, drop white space, never join what it
    separates, take letters apart from what follows them, know plain letters by
    themselves, and mark the last piece of a word in its vocabulary.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.last = np.array([(tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(tokenizer.get_vocab_size())])

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [_packed(f.ids) for f in found]

    def _encode_letters(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of letters only, encoded as one text and cut at the marks."""
        ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        if len(ends) != len(words):  # a letter fell apart when its case changed
            return self._encode(words)
        data = ids.tobytes()
        return [data[low:high] for low, high in zip([0, *ends], ends)]

    def learn(self, words: set[bytes]) -> None:
        """Add the ids of new words to those remembered."""
        # A word with marks behind it is its letters and the marks.
        marked = {}
        for word in words:
            bare = word.rstrip(_MARKS)
            if len(bare) < len(word) and bare.decode()[-1:].lower()[-1:].isalpha():
                marked[word] = bare, word[len(bare):]
        # difference() looks up the new words; subtracting keys() would walk all remembered ones.
        new = words.difference(marked) | set().union(*marked.values()).difference(_ids_of_words)
        plain, letters, other = [], [], []
        for word in new:
            (plain if word.isalpha() and word.islower() else letters if word.decode().isalpha() else other).append(word)
        pieces = self.tokenizer.model.tokenize
        _ids_of_words.update((w, _packed([p.id for p in pieces(w.decode())])) for w in plain)
        for low in range(0, len(letters), 1000):
            _ids_of_words.update(zip(letters[low:low + 1000], self._encode_letters(letters[low:low + 1000])))
        _ids_of_words.update(zip(other, self._encode(other)))
        _ids_of_words.update((w, _ids_of_words[bare] + _ids_of_words[marks]) for w, (bare, marks) in marked.items())

    def encode(self, batch: list[str | None]) -> list[bytes]:
        """Ids of each whole text and the end id, as little-endian 32-bit integers."""
        encoded = ((text or "").encode() for text in batch)
        # Special tokens are told by their exact spelling.
        split = [(data if b"<|" in data else data.lower()).split() for data in encoded]
        if len(_ids_of_words) > CACHED_WORDS:
            _ids_of_words.clear()
        self.learn(set().union(*split).difference(_ids_of_words))
        end = np.array([END_ID], "<u4").tobytes()
        return [b"".join(map(_ids_of_words.__getitem__, words)) + end for words in split]


def _tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Ids of runs of documents in ascending order of ``doc_id``, nulls first; ``part`` counts ranges of ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, count = WordEncoder(Tokenizer.from_str(shared.value)), TaskContext.get().partitionId(), 0
        doc_ids, found, size = [], [], 0

        def block() -> pa.RecordBatch:
            small = np.frombuffer(b"".join(found), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([count], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(f) // 4 for f in found]], pa.list_(pa.int32())),
                 pa.array([small.astype("<u2" if small.max() < 1 << 16 else "<u4").tobytes()])],
                ["part", "block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            ids, column = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for low in range(0, len(ids), 500):
                for doc_id, data in zip(ids[low:low + 500], encoder.encode(column[low:low + 500])):
                    doc_ids.append(doc_id)
                    found.append(data)
                    size += len(data) // 4
                    if size >= BLOCK_TOKENS:
                        yield block()
                        doc_ids, found, size, count = [], [], 0, count + 1
        if found:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, f"{_BLOCK}, ids binary")


def _unpacked(ids: bytes, lengths: list[int]) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * sum(lengths) else "<u4")


def write(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Tokenize ``docs`` and write token files and their frequency table below ``path``.

    Null texts are empty; every document has its end id at least. Repeated rows
    are stored each.
    """
    spark = docs.sparkSession
    work = f"{new_work_dir(spark, 'token-files')}/ids"
    _tokenize(docs, tokenizer_file).write.option("compression", "zstd").parquet(work)
    tokens = spark.read.parquet(work)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.bincount(_unpacked(ids, lengths), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    # One row for each entry of the vocabulary at most.
    rows = tokens.select("ids", "lengths").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    table = frequency_table(counts)
    spark.range(1).select(F.lit(table.astype("<u4").tobytes()).alias("frequencies")).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                coded = coder.encode(_unpacked(one.column(4)[0].as_py(), one.column(3)[0].as_py()))
                coded = pa.RecordBatch.from_pylist([coded], pa.schema([
                    ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int64())),
                    ("crc32", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*one.columns[:4], *coded.columns], [*one.schema.names[:4], *coded.schema.names])

    tokens.mapInArrow(encode, f"{_BLOCK}, lanes int, words binary, states binary, places array<long>, crc32 long").write.option(
        "compression", "none").parquet(f"{path}/blocks")


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in token files.

    ``start`` counts the ids of all documents before it, ``ids`` holds its own as
    little-endian 32-bit integers, the end id included.
    """
    table = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first().frequencies, "<u4")
    shared = spark.sparkContext.broadcast(table)
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # Two levels, so that no window holds all blocks: ranges of ids, and blocks within one.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    offsets = sizes.select("part", "block", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("start")).join(parts, "part").select(
        "part", "block", (F.col("start") + F.col("before")).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for row in range(len(batch)):
                block = batch.slice(row, 1).to_pylist()[0]
                ends = np.cumsum(block["lengths"])
                data = coder.decode(block, int(ends[-1])).astype("<u4").tobytes()
                own = [data[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), block["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(own), pa.int32()), pa.array([block["block"]] * len(own), pa.int32()),
                     pa.array(block["doc_ids"], pa.int64()), pa.array(ends - block["lengths"], pa.int64()),
                     pa.array(block["lengths"], pa.int64()), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own)],
                    ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32", "ids"])

    found = blocks.mapInArrow(run, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long, ids binary")
    return found.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "ids")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of the ids of every document, read back from token files."""
    path = f"{new_work_dir(spark, 'token-files')}/files"
    write(texts.read(spark, data_dir, "documents"), path, default_tokenizer())
    return read(spark, path).drop("ids")
