"""Connected components: inside one block with numpy, across blocks with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.settings import new_work_dir


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a-b, the smallest node each one reaches."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
    return root


def star_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node other than the roots themselves.

    ``links`` has the columns ``a`` and ``b``, any comparable type; ``root`` is
    the smallest node of the component. Large and small stars alternate until
    every node hangs on its root. Each round is written below the checkpoint
    folder and read back, so lost executors repeat one round at most. A node
    with very many neighbours is a hot key of a plain equi-join, which adaptive
    execution splits; minima are taken before the shuffle.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")

    def kept(edges: DataFrame, step: str) -> DataFrame:
        edges.write.parquet(f"{work}/{step}")
        return spark.read.parquet(f"{work}/{step}")

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = kept(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, turn = summary(edges), 0
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = kept(both.filter("b > a").join(least, "a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), f"large-{turn}")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = kept(small, f"small-{turn}")
        after = summary(edges)
        if after == before:
            break
        before, turn = after, turn + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
