"""Every user's newest recommendation list, kept beside the history.

The history grows by a run at every publishing, and a lookup needs one list of it.
This table has one row per user, in folders by a hash of the user id, so a batch of
requests reads the folders of its users and none of the past runs.

An update reads the table and the runs published since, and writes a new snapshot.
Lookups keep reading the old one until the new one is complete. If a job ends between
publishing a run and updating the table, the next update takes that run in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.history import read_history
from reelwise.sources.tables import has_stage, read_stage, write_stage

BUCKETS = 256

_NEWEST = "user_id string, movies_id array<string>, run_id long, bucket int"


def _bucket(user_id: str) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


def _newest(lists: DataFrame) -> DataFrame:
    """One list per user: that of the greatest run, ties to the greater list."""
    kept = F.max(F.struct("run_id", "movies_id")).alias("kept")
    return lists.groupBy("user_id").agg(kept).select("user_id", "kept.movies_id", "kept.run_id")


def update_newest(spark: SparkSession, history_path: str, path: str, run_id: int) -> None:
    """Take run ``run_id``, and any later than the table knows, into the table below ``path``.

    Without a table, it is made from the whole history. A run may be published again:
    users that its first version had and its second lacks get their older list back.
    """
    history = read_history(spark, history_path)
    lists = history
    if has_stage(spark, path):
        stored = read_stage(spark, path, _NEWEST).drop("bucket")
        known = stored.agg(F.max("run_id")).first()[0]
        is_new = F.lit(True) if known is None else (F.col("run_id") > known) | (F.col("run_id") == run_id)
        lists = stored.where(F.col("run_id") != run_id).unionByName(history.where(is_new))
        replaced = stored.where(F.col("run_id") == run_id).select("user_id")
        if not replaced.isEmpty():
            lists = lists.unionByName(history.join(replaced, "user_id", "left_semi"))
    found = _newest(lists).withColumn("bucket", _bucket("user_id"))
    # One task writes a folder, so the number of files doesn't grow with the cluster.
    write_stage(found.repartition("bucket"), path, ("bucket",))


def read_newest(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """``user_id, movies_id, run_id`` of every user, or of those in ``wanted`` (a ``user_id`` column).

    Only the folders of wanted users are read. There are at most ``BUCKETS``
    numbers of folders to collect for that.
    """
    stored = read_stage(spark, path, _NEWEST)
    if wanted is not None:
        buckets = [row[0] for row in wanted.select(_bucket("user_id")).distinct().collect()]
        stored = stored.where(F.col("bucket").isin(buckets)).join(wanted, "user_id", "left_semi")
    return stored.drop("bucket")
