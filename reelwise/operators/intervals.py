"""Sets of message positions, kept as intervals of offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERVALS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
])

# Offsets are first joined within blocks of this many, so that no task holds a whole topic partition.
BLOCK_OFFSETS = 100_000


def of_positions(messages: DataFrame) -> DataFrame:
    """The intervals that the positions of ``messages`` form; neighbouring blocks aren't joined yet."""
    block = F.floor(F.col("offset") / BLOCK_OFFSETS)
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    # Among consecutive offsets, the offset minus its rank stays the same.
    return (
        messages.select("topic", "partition", "offset", block.alias("_block"))
        .withColumn("_run", F.col("offset") - F.dense_rank().over(within))
        .groupBy("topic", "partition", "_block", "_run")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .select(*INTERVALS.fieldNames())
    )


def merged(intervals: DataFrame) -> DataFrame:
    """The same positions in as few intervals as possible."""
    ordered = Window.partitionBy("topic", "partition").orderBy("first", "last")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("long")
    return (
        intervals.withColumn("_apart", apart)
        .withColumn("_run", F.sum("_apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("topic", "partition", "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(*INTERVALS.fieldNames())
    )


def outside(messages: DataFrame, intervals: DataFrame) -> DataFrame:
    """Messages whose position lies in none of the intervals."""
    def same(name: str) -> Column:
        return F.col(f"m.{name}") == F.col(f"i.{name}")

    inside = F.col("m.offset").between(F.col("i.first"), F.col("i.last"))
    return messages.alias("m").join(intervals.alias("i"), same("topic") & same("partition") & inside, "left_anti")
