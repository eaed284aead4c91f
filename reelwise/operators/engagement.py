"""Watch time and watch ratio.

Watch time of a (user, movie) pair follows the project's signed-sum rule::

    net    = sum(frame_time of 'stopped') - sum(frame_time of 'starting')
    last   = frame_time of the newest event (created_at, then event_timestamp,
             then frame_time break ties)
    metric = net if net > 0 else last + net

Both parts are decomposable aggregates, so Spark computes them with a partial
aggregation before the shuffle: a pair that holds a third of all rows still
leaves each map task as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ids import canonical_id


def signed_frame(event_type: Column, frame_time: Column) -> Column:
    """+frame for 'stopped', -frame for 'starting', 0 for any other type."""
    return (
        F.when(event_type == "stopped", frame_time)
        .when(event_type == "starting", -frame_time)
        .otherwise(F.lit(0))
    )


def watch_time_aggregates() -> list[Column]:
    """Aggregate expressions producing ``net`` and ``last``.

    ``last`` is the ``frame_time`` field of the greatest
    ``(created_at, event_timestamp, frame_time)`` struct, i.e. the position of
    the newest event with frame_time itself as the final tie-break.
    """
    newest = F.max(F.struct("created_at", "event_timestamp", "frame_time"))
    return [
        F.sum(signed_frame(F.col("event_type"), F.col("frame_time"))).alias("net"),
        newest.getField("frame_time").alias("last"),
    ]


def metric_from_parts(net: Column, last: Column) -> Column:
    return F.when(net > 0, net).otherwise(last + net).cast("double")


def watch_time(events: DataFrame, keys: tuple[str, str] = ("user_id", "movie_id")) -> DataFrame:
    """One row per (user_id, movie_id) with the watch metric (may be negative).

    Ids are grouped exactly as written; see :func:`canonical_events` to merge
    spellings first. Every row counts, repeated ones too.
    """
    return (
        events.groupBy(*keys)
        .agg(*watch_time_aggregates())
        .select(*keys, metric_from_parts(F.col("net"), F.col("last")).alias("metric"))
    )


def canonical_watch_time(events: DataFrame) -> DataFrame:
    """Watch time per canonical (user_id, movie_id).

    Equal to ``watch_time(canonical_events(events))`` but cheaper: events are
    first aggregated per pair as written (``net`` is a sum and the newest
    event a max, so both combine), then only the far fewer pair rows get
    their canonical ids and are merged.
    """
    raw = events.groupBy("user_id", "movie_id").agg(
        F.sum(signed_frame(F.col("event_type"), F.col("frame_time"))).alias("net"),
        F.max(F.struct("created_at", "event_timestamp", "frame_time")).alias("newest"),
    )
    keyed = raw.select(
        canonical_id("user_id").alias("user_id"),
        canonical_id("movie_id").alias("movie_id"),
        "net",
        "newest",
    )
    merged = keyed.groupBy("user_id", "movie_id").agg(
        F.sum("net").alias("net"), F.max("newest").alias("newest")
    )
    return merged.select(
        "user_id", "movie_id",
        metric_from_parts(F.col("net"), F.col("newest.frame_time")).alias("metric"),
    )


def canonical_events(events: DataFrame) -> DataFrame:
    """Events with user_id and movie_id replaced by their canonical ids."""
    return events.withColumn("user_id", canonical_id("user_id")).withColumn(
        "movie_id", canonical_id("movie_id")
    )


def split_negative(watch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): pairs with metric < 0 are rejected, 0 is kept."""
    kept = watch.where(F.col("metric") >= 0)
    rejected = watch.where(F.col("metric") < 0).withColumn(
        "errors", F.array(F.lit("metric is negative"))
    )
    return kept, rejected


def ratio(metric: Column, duration: Column) -> Column:
    """metric / duration as a double; null when the duration is 0 or null."""
    return F.try_divide(metric.cast("double"), duration.cast("double"))


def watch_ratio(watch: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join of watch time to the catalog; metric becomes metric / duration.

    Pairs whose movie has no catalog row drop out. Ratios are not capped, so a
    movie watched twice gives about 2. The catalog holds one row per movie, so
    the join is many-to-one; adaptive execution broadcasts it when its
    measured size allows and falls back to a sort-merge join otherwise.
    """
    meta = metadata.select(F.col("id").alias("movie_id"), "duration")
    return watch.join(meta, "movie_id", "inner").select(
        "user_id", "movie_id", ratio(F.col("metric"), F.col("duration")).alias("metric")
    )


def watch_ratio_inline(events: DataFrame) -> DataFrame:
    """Watch ratio in one aggregate over events that carry ``movie_duration``.

    Ids are canonicalised, the metric is computed as in :func:`watch_time`
    (negative values included) and divided by the largest duration seen on the
    pair's rows; null when that is null or 0.
    """
    keyed = canonical_events(events)
    return (
        keyed.groupBy("user_id", "movie_id")
        .agg(*watch_time_aggregates(), F.max("movie_duration").alias("duration"))
        .select(
            "user_id",
            "movie_id",
            ratio(metric_from_parts(F.col("net"), F.col("last")), F.col("duration")).alias("metric"),
        )
    )
