"""Session settings helper and the input spreading rule."""

from __future__ import annotations

from reelwise.settings import cluster_settings
from reelwise.sources.tables import spread


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 * 2**30, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 128  # two waves at least
    huge = cluster_settings(100 * 2**40, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_spread_only_when_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2
