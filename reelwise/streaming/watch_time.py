"""Incremental watch time: one row per (user_id, movie_id), kept current as events arrive.

A Structured Streaming aggregation keeps ``net`` and the newest-event struct
per pair in the state store (checkpointed, so it survives restarts). In
``update`` mode every micro-batch emits only the pairs it changed; each such
batch of changes is stored under its batch id (overwriting that batch's
folder, so a replayed batch writes the same files again). The current table
is the newest stored version of every pair, which :func:`current_watch_time`
reads. Every ``compact_every`` batches the query folds the current table into
a snapshot (``snapshots/upto=N``), so a read touches one snapshot plus the
changes written after it, however long the stream has run.

No watermark is used: a late event for an old pair must still change it, so
state holds one small row per pair seen. Use the RocksDB state store provider
for large pair counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelwise.operators.engagement import metric_from_parts, watch_time_aggregates
from reelwise.sources.tables import MOVIE_FRAME

UPDATES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def read_event_stream(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """The event table (a folder of Parquet files) as a stream.

    ``options`` go to the file source, e.g. ``maxFilesPerTrigger``.
    """
    return spark.readStream.schema(MOVIE_FRAME).options(**(options or {})).parquet(path)


def running_watch_time(events: DataFrame) -> DataFrame:
    """Streaming aggregate: current metric per pair."""
    return (
        events.groupBy("user_id", "movie_id")
        .agg(*watch_time_aggregates())
        .select("user_id", "movie_id", metric_from_parts(F.col("net"), F.col("last")).alias("metric"))
    )


def start(
    events: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the query that upserts changed pairs into ``table_path``."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        (
            changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .parquet(f"{table_path}/updates/batch_id={batch_id}")
        )
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            snapshot(changed.sparkSession, table_path, batch_id)

    writer = (
        running_watch_time(events)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_snapshot(spark: SparkSession, table_path: str) -> int | None:
    """Highest ``upto`` among the snapshot folders (a directory listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table_path}/snapshots")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len("upto="):]))
    return max(found) if found else None


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    """Stored versions newer than the latest snapshot, plus that snapshot."""
    upto = latest_snapshot(spark, table_path)
    updates = spark.read.schema(UPDATES).parquet(f"{table_path}/updates")
    if upto is None:
        return updates
    base = spark.read.schema(UPDATES).parquet(f"{table_path}/snapshots/upto={upto}")
    # partition pruning on batch_id skips every change already in the snapshot
    return base.unionByName(updates.where(F.col("batch_id") > upto))


def current_watch_time(spark: SparkSession, table_path: str) -> DataFrame:
    """Newest stored metric of every pair (one row per pair)."""
    newest = F.max_by(F.col("metric"), F.col("batch_id"))
    return (
        _versions(spark, table_path)
        .groupBy("user_id", "movie_id")
        .agg(newest.alias("metric"))
    )


def snapshot(spark: SparkSession, table_path: str, upto: int) -> None:
    """Fold every change up to batch ``upto`` into ``snapshots/upto=<upto>``."""
    versions = _versions(spark, table_path).where(F.col("batch_id") <= upto)
    folded = versions.groupBy("user_id", "movie_id").agg(
        F.max_by(F.col("metric"), F.col("batch_id")).alias("metric"),
        F.max("batch_id").alias("batch_id"),
    )
    folded.write.mode("overwrite").parquet(f"{table_path}/snapshots/upto={upto}")
