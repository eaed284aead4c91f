"""The scheduled recommendation run, end to end, as one Spark application.

events + catalog -> watch time stage -> metadata stage -> watch ratio stage
-> ALS lists (or imported demo lists) -> list validation -> history run.

Stages are written as snapshots (and read back), so a failure late in the
run restarts from the last snapshot rather than the raw events. Publishing
uses dynamic partition overwrite on ``run_id``: a retry of the same run
replaces only that run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions import ids
from reelwise.operators.model import BLOCKS, AlsParams
from reelwise.plans import loading, serving
from reelwise.plans.stages import StagePaths, run_ratio_stages, training_rows
from reelwise.plans.training import build_lists
from reelwise.settings import model_store, new_work_dir
from reelwise.sources import history
from reelwise.sources.tables import read_table, spread
from reelwise.streaming import ingest

REFRESH_RUN_ID = 1005


REBUILD_RUN_ID = 1


def one_spelling(events: DataFrame, metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events and catalog with every UUID in one spelling.

    Clients spell the same user or movie in several ways. Merged before any
    grouping, a list leaves out what its user saw under any of them, and every
    user gets one document.
    """
    return (
        events.withColumns({c: ids.one_spelling(c) for c in ("user_id", "movie_id")}),
        metadata.withColumn("id", ids.one_spelling("id")),
    )


def run_refresh(
    spark: SparkSession,
    events: DataFrame,
    metadata: DataFrame,
    history_path: str,
    run_id: int,
    work_dir: str,
    demo_lists: DataFrame | None = None,
    params: AlsParams | None = None,
    stored_params: str | None = None,
    ratings: DataFrame | None = None,
    load_time: Column | None = None,
    repair_catalog: bool = False,
    bad_rows: str = "quarantine",
    csv_path: str | None = None,
    blocks: int = BLOCKS,
    newest_path: str | None = None,
) -> DataFrame:
    """One run; returns the stored documents ``run_id, user_id, movies_id``.

    ``ratings`` adds legacy ratings to the viewing history. ``repair_catalog``
    fills missing ids and durations instead of rejecting the rows. ``bad_rows``
    is ``quarantine``, ``drop`` or ``fail``, which ends the run before anything is
    published. ``csv_path`` also saves the published lists as CSV. ``blocks`` sets how
    many blocks ALS works on at a time. ``newest_path`` is the table of every user's
    newest list, which lookups read; it is brought up to date with the run.
    """
    paths = StagePaths(work_dir)
    if ratings is not None:
        past = loading.backfill_events(spark, ratings, f"{work_dir}/backfill", paths.quarantine("ratings"), load_time)
        events = events.select(*past.columns).unionByName(past)
    events, metadata = one_spelling(events, metadata)
    ratios = run_ratio_stages(spark, events, metadata, paths, bad_rows, repair_catalog)
    cached = []
    if demo_lists is not None:
        lists = demo_lists
    else:
        lists = build_lists(spark, training_rows(ratios), params, stored_params, cached=cached, blocks=blocks)
    stored = serving.publish(spark, lists, history_path, run_id, paths.quarantine("lists"), newest_path)
    if csv_path:
        history.export_csv(stored, csv_path)
    # the run is written: training rows and codes are no longer needed
    for enc in cached:
        enc.release()
    return stored


def recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full recompute from raw events and catalog to a published history run.

    Training uses the parameters a tuning run stored for these tables, if any.
    """
    work = new_work_dir(spark, "refresh")
    return run_refresh(
        spark,
        read_table(spark, data_dir, "movie_frame"),
        read_table(spark, data_dir, "movie_metadata"),
        f"{work}/history",
        REFRESH_RUN_ID,
        work,
        stored_params=f"{model_store(spark, data_dir)}/als_trials",
    )


def recommendation_rebuild(spark: SparkSession, data_dir: str, run_id: int = REBUILD_RUN_ID,
                           bad_rows: str = "quarantine") -> DataFrame:
    """Set up recommendations from raw sources: the player topic, legacy ratings and the catalog.

    Messages and ratings become one viewing history with one load time, missing
    catalog values are filled, and the published lists are also saved as CSV.
    """
    work = new_work_dir(spark, "rebuild")
    messages = spread(read_table(spark, data_dir, "playback_messages"))
    now = F.lit(spark.range(1).select(F.date_trunc("second", F.current_timestamp())).first()[0]).cast("timestamp")
    ingest.load_batch(spark, messages, f"{work}/movie_frame", f"{work}/quarantine/messages", now)
    return run_refresh(
        spark, ingest.read_event_table(spark, f"{work}/movie_frame"), read_table(spark, data_dir, "movie_metadata"),
        f"{work}/history", run_id, work, ratings=read_table(spark, data_dir, "ratings"), load_time=now,
        repair_catalog=True, bad_rows=bad_rows, csv_path=f"{work}/lists_csv",
    )
