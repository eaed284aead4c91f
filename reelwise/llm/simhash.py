"""Near-duplicate texts by SimHash, with links found by meet-in-the-middle ball hashing.

Two fingerprints at most ``2 r`` bits apart have a value in the middle that is
at most ``r`` bits from both. So every fingerprint emits all variants within
``r`` bits, and fingerprints that share a variant are exactly those to link.

The variants are dealt by their leading bits. A fingerprint travels once to
each prefix that its variants can have, with the number of bits still free to
flip, and its variants under that prefix are spelled out where they are
compared. The shuffle then carries a few dozen short rows a fingerprint rather
than thousands. Where many fingerprints crowd under one prefix, as those of near
copies do, they are dealt again by more bits until every block is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import texts
from reelwise.llm.components import local_roots, star_components
from reelwise.settings import new_work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints that share a prefix, on average; their variants are compared at once.
BLOCK = 1024
# A block with more variants than this is dealt again, by so many more bits.
BLOCK_VARIANTS = 1 << 23
MORE_BITS = 8

# Which of the eight bits are set in each byte value, most significant first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle; one without words, or
    null, has fingerprint zero. A bit is set if it is set in over half the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(flat[i:j], seed) for i, j in zip(first, last)], dtype=">u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def _masks(bits: range, flips: int) -> np.ndarray:
    """All ways to flip exactly ``flips`` of the given bit positions."""
    return np.array([sum(1 << b for b in some) for some in combinations(bits, flips)], dtype=np.uint64)


def _block_links(fps: np.ndarray, prefix: int, bits: int, left: np.ndarray, masks: list[np.ndarray],
                 max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints whose variants meet under one prefix of so many bits."""
    tail = np.uint64((1 << (64 - bits)) - 1)
    moved = (fps & tail) | np.uint64(prefix << (64 - bits) & 0xFFFFFFFFFFFFFFFF)
    variants, owners = [], []
    for flips, mask in enumerate(masks):
        able = np.flatnonzero(left >= flips)
        variants.append((moved[able, None] ^ mask[None, :]).ravel())
        owners.append(np.repeat(able, len(mask)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    a, b = owner[same], owner[same + 1]
    near = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
    roots = local_roots(len(fps), a[near], b[near])
    linked = np.flatnonzero(roots != np.arange(len(fps)))
    return fps[linked], fps[roots[linked]]


def _deal(rows: DataFrame, bits: int, more: int, radius: int) -> DataFrame:
    """(prefix, fp, left) for prefixes with ``more`` bits than the ``bits`` that those of ``rows`` have."""
    moves = F.array(*[F.array(*[F.struct(F.lit(int(mask)).cast("long").alias("mask"), F.lit(flips).alias("flips"))
                                for flips in range(min(left, more) + 1) for mask in _masks(range(more), flips)])
                      for left in range(radius + 1)])
    own = F.shiftrightunsigned("fp", 64 - bits - more).bitwiseAND(F.lit((1 << more) - 1).cast("long"))
    return rows.select("prefix", "fp", "left", F.explode(moves[F.col("left")]).alias("move")).select(
        F.shiftleft("prefix", more).bitwiseOR(own.bitwiseXOR(F.col("move.mask"))).alias("prefix"), "fp",
        (F.col("left") - F.col("move.flips")).alias("left"))


def deal_blocks(fingerprints: DataFrame, radius: int) -> list[tuple[int, DataFrame]]:
    """Pairs of a number of bits and the (prefix, fp, left) rows dealt by so many leading bits.

    Every variant within ``radius`` bits of a fingerprint is under exactly one of
    its prefixes, with ``left`` bits still free to flip. No prefix has more than
    ``BLOCK_VARIANTS`` variants, unless all bits are dealt; then it is one variant
    with the few fingerprints around it.
    """
    spark = fingerprints.sparkSession
    work = new_work_dir(spark, "simhash-blocks")
    rows = fingerprints.select(F.lit(0).cast("long").alias("prefix"), "fp", F.lit(radius).alias("left"))
    bits, more, blocks = 0, max(1, int(np.ceil(np.log2(fingerprints.count() / BLOCK + 1)))), []
    while True:
        rows, bits = _deal(rows, bits, more, radius), bits + more
        if bits == 64:
            return [*blocks, (bits, rows)]
        sizes = F.array(*[F.lit(sum(comb(64 - bits, flips) for flips in range(left + 1))).cast("long") for left in range(radius + 1)])
        (rows.groupBy("prefix").agg(F.sum(sizes[F.col("left")]).alias("variants"))
         .filter(F.col("variants") > BLOCK_VARIANTS).select("prefix").write.parquet(f"{work}/{bits}"))
        crowded = spark.read.parquet(f"{work}/{bits}")
        if crowded.isEmpty():
            return [*blocks, (bits, rows)]
        blocks.append((bits, rows.join(crowded, "prefix", "left_anti")))
        rows, more = rows.join(crowded, "prefix", "left_semi"), min(MORE_BITS, 64 - bits)


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` at most ``max_bits`` (even) bits apart.

    Fingerprints within reach of each other are connected, not all paired: a
    block returns one link at most for each fingerprint that it holds.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides go half the way")
    radius = max_bits // 2

    def links(bits: int, rows: DataFrame) -> DataFrame:
        masks = [_masks(range(64 - bits), flips) for flips in range(min(radius, 64 - bits) + 1)]

        def run(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("fp")  # blocks then agree on roots, which leaves fewer different links
            a, b = _block_links(block["fp"].to_numpy().view(np.uint64), int(block["prefix"].iloc[0]), bits,
                                block["left"].to_numpy(), masks, max_bits)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        return rows.groupBy("prefix").applyInPandas(run, "a long, b long")

    return reduce(DataFrame.unionByName, [links(bits, rows) for bits, rows in deal_blocks(fingerprints, radius)])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, root, component_id) of every row of ``docs``.

    Rows are in one component if a chain of fingerprints leads from one to the
    other with at most ``max_bits`` differing bits a step. ``root`` names the
    component; ``component_id`` is its smallest ``doc_id``, null only if all its
    ids are null. Null and wordless texts have fingerprint zero and are linked
    like others. Repeated rows stay repeated; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'simhash')}/fingerprints"
    with_fingerprint(docs, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)
    by_print = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = star_components(link_fingerprints(by_print.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    by_print = by_print.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = by_print.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(by_print.select("fp", "root").join(least, "root"), "fp").select(
        "doc_id", "fp", "root", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the one with the smallest id.

    A row without an id stays only if no row of its component has one, and then
    alone. Ids are expected to be unique; rows that repeat the chosen id stay together.
    """
    def signed(text: str | None) -> int:
        found = fingerprint(text, shingle_words)
        return found - (1 << 64) if found >> 63 else found

    found = near_duplicates(docs, shingle_words, max_bits)
    ids = found.filter("component_id is not null").select(F.col("component_id").alias("kept_id")).distinct()
    nameless = found.filter("component_id is null").select("fp", "root").distinct()
    chosen = (docs.filter("doc_id is null").select(F.struct("*").alias("doc"), F.udf(signed, "long")("text").alias("fp"))
              .join(nameless, "fp").dropDuplicates(["root"]).select("doc.*"))
    return docs.join(ids, F.col("doc_id") == F.col("kept_id"), "left_semi").union(chosen)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document of its group."""
    found = near_duplicates(texts.read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
