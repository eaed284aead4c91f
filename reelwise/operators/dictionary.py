"""Dense integer codes for string ids, and positions in a sorted result.

The model needs integer ids. A code is the number of ids of the same kind
that sort before the id (code-point order), so codes run 0..n-1 without gaps.

Numbering is done without pulling ids through one task or the Spark driver: the
rows are range-partitioned on the sort key and sorted within each partition;
one small aggregate gives every partition's row count, a running sum over
those counts (one row per partition) gives each partition's first position,
and each row adds its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.settings import new_work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _ranges(df: DataFrame, keys: list[str], group_col: str | None = None, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Sorted rows with their range ``_pid`` and place ``_pos``, and the first position of each range.

    The ranges are stored and read back: Spark draws their boundaries from a
    sample, and counting and numbering must see the same ones, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'numbering')}/ranges"
    ordered = df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)
    ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos",
        F.monotonically_increasing_id()
        - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS),
    ).write.parquet(path)
    tagged = spark.read.parquet(path)
    grouping = ["_pid"] + ([group_col] if group_col else [])
    # one row per (partition, group): its size and its first position
    counts = tagged.groupBy(*grouping).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    part_w = (
        Window.partitionBy(group_col) if group_col else Window.partitionBy()
    ).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return tagged, counts.withColumn("_start", F.coalesce(F.sum("_n").over(part_w), F.lit(0)))


def dense_index(
    df: DataFrame, order_col: str, out_col: str = "idx", partitions: int | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Adds ``out_col``: 0-based position of each row in ``order_col`` order.

    ``order_col`` must be unique (within ``group_col`` when given); with
    ``group_col`` the numbering restarts for every group.
    """
    tagged, offsets = _ranges(df, [group_col, order_col] if group_col else [order_col], group_col, partitions)
    grouping = ["_pid"] + ([group_col] if group_col else [])
    return (
        tagged.join(F.broadcast(offsets.drop("_n")), grouping)
        .withColumn(out_col, F.col("_start") + F.col("_pos") - F.col("_first"))
        .drop("_pid", "_pos", "_start", "_first")
    )


def distinct_ids(training: DataFrame) -> DataFrame:
    """``kind, id``: distinct users (kind 'user') and movies (kind 'movie')."""
    users = training.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    movies = training.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"))
    return users.unionByName(movies).distinct()


def id_dictionary(ids: DataFrame) -> DataFrame:
    """``kind, id, idx``: dense 0-based codes per kind in code-point order."""
    return dense_index(ids, "id", "idx", group_col="kind").select(
        "kind", "id", F.col("idx").cast("int").alias("idx")
    )


def encode_ids(training: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``movie_id`` by their integer codes."""
    users = dictionary.where(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("idx").alias("user_idx")
    )
    movies = dictionary.where(F.col("kind") == "movie").select(
        F.col("id").alias("movie_id"), F.col("idx").alias("movie_idx")
    )
    return (
        training.join(users, "user_id")
        .join(movies, "movie_id")
        .drop("user_id", "movie_id")
    )


def decode_ids(coded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_ids`; other columns are kept."""
    users = dictionary.where(F.col("kind") == "user").select(
        F.col("idx").alias("user_idx"), F.col("id").alias("user_id")
    )
    movies = dictionary.where(F.col("kind") == "movie").select(
        F.col("idx").alias("movie_idx"), F.col("id").alias("movie_id")
    )
    return (
        coded.join(users, "user_idx").join(movies, "movie_idx").drop("user_idx", "movie_idx")
    )


def page(df: DataFrame, order_cols: list[str], offset: int = 0, size: int = 10,
         top_k_limit: int = 100_000) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of ``df`` sorted by ``order_cols``.

    ``order_cols`` must identify a row, so pages at offsets 0, size, 2*size...
    hold every row exactly once. Shallow pages use a distributed top-k (each
    partition keeps offset+size rows). For deep pages the sorted rows are stored
    in ranges, and only the ranges that hold a part of the page are read.
    """
    if offset + size <= top_k_limit:
        return df.orderBy(*order_cols).offset(offset).limit(size)
    tagged, offsets = _ranges(df, order_cols)
    held = offsets.where((F.col("_start") < offset + size) & (F.col("_start") + F.col("_n") > offset)).collect()
    if not held:
        return df.limit(0)
    start = F.create_map(*[F.lit(x) for r in held for x in (r["_pid"], r["_start"] - r["_first"])])
    position = start[F.col("_pid")] + F.col("_pos")
    return (
        tagged.where(F.col("_pid").isin([r["_pid"] for r in held]) & position.between(offset, offset + size - 1))
        .orderBy(*order_cols)
        .drop("_pid", "_pos")
    )


def page_after(df: DataFrame, order_cols: list[str], last: Sequence, size: int = 10) -> DataFrame:
    """The ``size`` rows that follow the row whose ``order_cols`` are ``last``.

    Continues from a page without numbering the rows before it: each partition drops
    them and keeps its first ``size`` others, however deep the page is. As in a sort,
    nulls come first.
    """
    follows, equal = F.lit(False), F.lit(True)
    for name, value in zip(order_cols, last, strict=True):
        later = F.col(name).isNotNull() if value is None else F.coalesce(F.col(name) > F.lit(value), F.lit(False))
        follows = follows | (equal & later)
        equal = equal & F.col(name).eqNullSafe(F.lit(value))
    return df.where(follows).orderBy(*order_cols).limit(size)
