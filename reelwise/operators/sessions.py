"""Sittings of viewers, and the event table without repeated reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = 1800
HOUR = 3600

_REPORT = ["user_id", "movie_id", "frame_time", "event_type", "event_timestamp"]


def viewing_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """When each user watched each movie, and from where to where.

    A report more than ``gap`` seconds after the one before it begins a new
    session. Reports of the same second are first merged, so a viewer's row count
    in the window is bounded by the seconds with a report.
    """
    pair = ["user_id", "movie_id"]
    seconds = events.groupBy(*pair, "event_timestamp").agg(
        F.min("frame_time").alias("low"), F.max("frame_time").alias("high"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*pair).orderBy("event_timestamp")
    begins = F.coalesce(F.col("event_timestamp") - F.lag("event_timestamp").over(order) > gap, F.lit(True))
    numbered = seconds.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(order))
    return numbered.groupBy(*pair, "session").agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.min_by("low", "event_timestamp").alias("first_frame"),
        F.max_by("high", "event_timestamp").alias("last_frame"),
        F.sum("n").alias("reports"),
    ).drop("session")


def peak_by_hour(sittings: DataFrame) -> DataFrame:
    """``hour, peak, peak_at``: the most sessions open in one second of each hour, and the first such second.

    Sessions are cut at full hours, so every hour is counted on its own. Openings and
    closings are summed by second before the running total, which then has at most
    3600 rows an hour, however many viewers there are.
    """
    def hour_of(second: str) -> Column:
        return F.col(second) - F.pmod(F.col(second), F.lit(HOUR))

    pieces = sittings.select("started_at", "ended_at", F.explode(
        F.sequence(hour_of("started_at"), hour_of("ended_at"), F.lit(HOUR).cast("long"))).alias("hour"))
    changes = pieces.select("hour", F.explode(F.array(
        F.struct(F.greatest("started_at", "hour").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("ended_at") + 1).alias("second"), F.lit(-1).alias("change")),
    )).alias("x")).select("hour", "x.*").where(F.col("second") < F.col("hour") + HOUR)
    by_second = changes.groupBy("hour", "second").agg(F.sum("change").alias("change"))
    open_then = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    return by_second.withColumn("open", open_then).groupBy("hour").agg(
        F.max("open").alias("peak"), F.max_by("second", F.struct("open", -F.col("second"))).alias("peak_at"))


def without_repeats(events: DataFrame) -> DataFrame:
    """One row per report: of rows with equal content, the one stored first, ties to the smallest id."""
    stored = F.min(F.struct("created_at", "id"))
    return events.groupBy(*_REPORT).agg(stored.alias("kept")).select(*_REPORT, "kept.*").select(*events.columns)
