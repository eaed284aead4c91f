"""The most watched movies of every hour, kept current while player messages arrive.

The stream keeps every (hour, movie, viewer) it has seen in its checkpointed
state and passes each on once, however often or late it is reported. A
micro-batch adds its new viewers per hour and movie to the counts, then writes
the charts of the hours it touched. Both are stored under the number of the
batch, so a batch that is repeated after a failure replaces its own files.

There is no watermark: a report counts in its own hour however late it arrives.
Use the RocksDB state store provider, as the state grows with the viewers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.functions import events as ev
from reelwise.functions.ids import merged_id
from reelwise.settings import TOP_N
from reelwise.streaming.ingest import with_checks

HOUR = 3600

_COUNTS = "hour long, movie_id string, viewers long, batch_id long"
_CHARTS = "hour long, rank int, movie_id string, viewers long, batch_id long"


def viewer_reports(messages: DataFrame) -> DataFrame:
    """``user_id, movie_id, event_timestamp, frame_time`` of every valid message; a missing event time is the broker's."""
    return with_checks(messages).where(F.size("errors") == 0).select(
        merged_id(F.coalesce(F.col("key").cast("string"), F.lit(""))).alias("user_id"),
        merged_id("_movie_id").alias("movie_id"),
        F.coalesce("_event_timestamp", ev.epoch_seconds(F.col("timestamp"))).alias("event_timestamp"),
        F.col("_frame_time").alias("frame_time"),
    )


def hourly_viewers(messages: DataFrame) -> DataFrame:
    """``hour, movie_id, user_id`` of every valid message."""
    at = F.col("event_timestamp")
    return viewer_reports(messages).select((at - F.pmod(at, F.lit(HOUR))).alias("hour"), "movie_id", "user_id")


def start(messages: DataFrame, path: str, checkpoint_path: str, n: int = TOP_N) -> StreamingQuery:
    """Bring the charts below ``path`` up to date with all messages that have arrived."""

    def update(viewers: DataFrame, batch_id: int) -> None:
        spark = viewers.sparkSession
        added = viewers.groupBy("hour", "movie_id").agg(F.count(F.lit(1)).alias("viewers"))
        added.write.mode("overwrite").parquet(f"{path}/counts/batch_id={batch_id}")
        counts = spark.read.schema(_COUNTS).parquet(f"{path}/counts").where(F.col("batch_id") <= batch_id)
        touched = counts.where(F.col("batch_id") == batch_id).select("hour").distinct()
        totals = counts.join(touched, "hour", "left_semi").groupBy("hour", "movie_id").agg(F.sum("viewers").alias("viewers"))
        best = Window.partitionBy("hour").orderBy(F.desc("viewers"), "movie_id")
        ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
        ranked.write.mode("overwrite").parquet(f"{path}/charts/batch_id={batch_id}")

    return (
        hourly_viewers(messages).dropDuplicates(["hour", "movie_id", "user_id"])
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def current_charts(spark: SparkSession, path: str) -> DataFrame:
    """``hour, rank, movie_id, viewers``: the newest chart of every hour."""
    charts = spark.read.schema(_CHARTS).parquet(f"{path}/charts")
    newest = charts.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
    return charts.join(newest, ["hour", "batch_id"], "left_semi").select("hour", "rank", "movie_id", "viewers")
