"""Jobs that load legacy ratings into the event table and the report tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import backfill
from reelwise.settings import new_work_dir
from reelwise.sources import catalog
from reelwise.sources.tables import MOVIE_FRAME, VIEWS_PROGRESS, read_table, write_quarantine

TABLE_RELOAD_SQL = "SELECT * FROM views_progress"

RATING_NORMALIZE_SQL = """
SELECT user_id, movie_id, rated_at,
       CASE WHEN rating IS NULL THEN NULL WHEN rating > 0 THEN rating / 10 ELSE 0.0 END AS normalized
FROM ratings
"""


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _now() -> Column:
    return F.date_trunc("second", F.current_timestamp())


def rating_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings on the backfill scale (rating / 10, 0 when not positive)."""
    return backfill.rating_normalize(_ratings(spark, data_dir))


def backfill_events(spark: SparkSession, ratings: DataFrame, backfill_path: str,
                    quarantine_path: str, load_time: Column | None = None, seed: int = 1001) -> DataFrame:
    """Append the backfill events of ``ratings`` to ``backfill_path``.

    The backfill lives in its own folder next to the event table (a streaming
    file sink only lists the files it wrote itself); readers union the two,
    see :func:`read_events_with_backfill`.
    """
    rated, rejected = backfill.split_null_ratings(ratings)
    if rejected is not None:
        write_quarantine(rejected, quarantine_path)
    events = backfill.ratings_to_events(rated, load_time if load_time is not None else _now(), seed)
    events.write.mode("append").parquet(backfill_path)
    return spark.read.schema(MOVIE_FRAME).parquet(backfill_path)


def read_events_with_backfill(spark: SparkSession, events_path: str, backfill_path: str) -> DataFrame:
    """The event table and its backfill folder as one DataFrame."""
    events = spark.read.schema(MOVIE_FRAME).parquet(events_path)
    return events.unionByName(spark.read.schema(MOVIE_FRAME).parquet(backfill_path))


def ratings_backfill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each legacy rating as a starting and a stopped event."""
    work = new_work_dir(spark, "ratings-backfill")
    return backfill_events(spark, _ratings(spark, data_dir), f"{work}/backfill", f"{work}/quarantine")


def watch_time_with_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical watch time over the event table plus the legacy-ratings backfill.

    The ratings are backfilled into their own folder, read together with the
    event table, and the validated watch-time stage is computed over both:
    the input the recommendation run trains on once old ratings are loaded.
    """
    from reelwise.plans.stages import StagePaths, run_watch_time_stage

    work = new_work_dir(spark, "watch-time-backfill")
    backfill_events(spark, _ratings(spark, data_dir), f"{work}/backfill", f"{work}/quarantine/ratings")
    events = read_table(spark, data_dir, "movie_frame").unionByName(
        spark.read.schema(MOVIE_FRAME).parquet(f"{work}/backfill")
    )
    return run_watch_time_stage(spark, events, StagePaths(work))


def _database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def load_views_progress(
    spark: SparkSession,
    ratings: DataFrame,
    database: str,
    location: str,
    truncate_first: bool = False,
    batch_size: int = 5_000_000,
    load_time: Column | None = None,
    quarantine_path: str | None = None,
    seed: int = 1001,
) -> DataFrame:
    """Ratings with a rating become report rows in ``database.views_progress``."""
    rated, rejected = backfill.split_null_ratings(ratings)
    if rejected is not None and quarantine_path:
        write_quarantine(rejected, quarantine_path)
    first_id = 0 if truncate_first else catalog.next_id(spark, database, "views_progress")
    rows = backfill.ratings_to_views(rated, load_time if load_time is not None else _now(), seed, first_id)
    return catalog.load(spark, rows, database, "views_progress", location, truncate_first, batch_size)


def views_progress_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings into a fresh report table (created, then loaded)."""
    work = new_work_dir(spark, "views-load")
    return load_views_progress(
        spark, _ratings(spark, data_dir), _database("reports"), f"{work}/warehouse",
        truncate_first=True, quarantine_path=f"{work}/quarantine",
    )


def load_views_by_position(
    spark: SparkSession,
    ratings: DataFrame,
    database: str,
    location: str,
    frame_position: int = 3,
    load_time: Column | None = None,
) -> DataFrame:
    """Truncate the string-id report table, then load the ratings by position."""
    rows = backfill.ratings_to_views_by_position(
        ratings, load_time if load_time is not None else _now(), frame_position
    )
    return catalog.load(spark, rows, database, "views_progress_text", location, truncate_first=True)


def views_progress_load_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by column position into the string-id report layout."""
    work = new_work_dir(spark, "views-load-positional")
    return load_views_by_position(spark, _ratings(spark, data_dir), _database("columnar"),
                                  f"{work}/warehouse")


def reload_table(spark: SparkSession, rows: DataFrame, database: str, table: str, location: str,
                 truncate_first: bool = False, drop_table: bool = False) -> DataFrame | None:
    """Create if absent, optionally truncate, load; or drop the table when asked."""
    if drop_table:
        catalog.drop(spark, f"`{database}`.`{table}`")
        return None
    return catalog.load(spark, rows, database, table, location, truncate_first)


def table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report table twice, the second time truncating: one copy remains."""
    work = new_work_dir(spark, "table-reload")
    views = read_table(spark, data_dir, "views_progress").select(*VIEWS_PROGRESS.fieldNames())
    database = _database("reload")
    reload_table(spark, views, database, "views_progress", f"{work}/warehouse")
    return reload_table(spark, views, database, "views_progress", f"{work}/warehouse",
                        truncate_first=True)
