"""Shards are balanced, gapless and stay mostly as they are when one is added."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwise.llm import sharding


def shards_of(df, shards):
    rows = sharding.assign(df, "point", shards).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = Counter(r.shard for r in rows)
    assert max(counts[s] for s in range(shards)) - min(counts[s] for s in range(shards)) <= 1
    return {r.id: r.shard for r in rows}


@pytest.mark.parametrize("n", [0, 1, 7, 5003])
def test_balanced_and_gapless(spark, n):
    df = spark.range(n).withColumn("point", F.xxhash64("id"))
    assert len(shards_of(df, 8)) == n


def test_a_new_shard_moves_few_rows(spark):
    df = spark.range(20000).withColumn("point", F.xxhash64("id"))
    old, new = shards_of(df, 8), shards_of(df, 9)
    moved = sum(old[i] != new[i] for i in old) / len(old)
    assert moved < 0.35  # dealing by remainder would move eight ninths


def test_repeated_rows_and_equal_points(spark):
    df = spark.range(900).select((F.col("id") % 3).alias("id"), F.lit(7).cast("long").alias("point"), F.lit(None).alias("shard_note"))
    rows = sharding.assign(df, "point", 4).collect()
    assert len(rows) == 900 and set(Counter(r.shard for r in rows).values()) == {225}


def test_overflow_goes_to_the_next_shard_with_room():
    assert sharding.fill([5, 0, 1], [0, 1, 2], [2, 2, 2]) == [(0, 0, 2), (2, 2, 1), (0, 1, 2), (0, 2, 1)]
    with pytest.raises(ValueError):
        sharding.fill([5], [0], [4])


def test_documents_with_nulls(spark, tmp_path):
    rows = [(None, None, "x"), (None, "é", "x"), (3, "", None), (3, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == [(0, 1, 0), (0, 3, zlib.crc32("é".encode())), (3, 1, 0), (3, 1, 0)]
