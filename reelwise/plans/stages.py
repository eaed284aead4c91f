"""The first stages of the recommendation run, each written as a snapshot.

``watch time``  events -> canonical ids -> signed-sum metric; negatives quarantined
``metadata``    catalog export -> one duration per canonical movie id
``watch ratio`` watch time joined to metadata, metric / duration

Every stage writes a new snapshot and the next stage reads it back
with the declared schema. Reading the snapshot back also cuts the lineage, so
a lost executor later in the run recomputes from the snapshot, not from the
raw events.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ids import canonical_id, hash_int
from reelwise.operators import engagement, validation
from reelwise.sources import tables


@dataclass(frozen=True)
class StagePaths:
    """Where one run keeps its snapshots and rejected rows."""

    root: str

    @property
    def watch_time(self) -> str:
        return f"{self.root}/stages/watch_time"

    @property
    def metadata(self) -> str:
        return f"{self.root}/stages/metadata"

    @property
    def watch_ratio(self) -> str:
        return f"{self.root}/stages/watch_ratio"

    def quarantine(self, stage: str) -> str:
        return f"{self.root}/quarantine/{stage}"


def _store(
    kept: DataFrame, rejected: DataFrame | None, stage_path: str, quarantine_path: str
) -> None:
    """Write the kept rows as the stage snapshot and the rejects to quarantine."""
    if rejected is None:
        tables.write_stage(kept, stage_path)
        return
    tables.write_stage(kept, stage_path)
    tables.write_quarantine(rejected, quarantine_path)


def run_watch_time_stage(
    spark: SparkSession, events: DataFrame, paths: StagePaths, policy: str = "quarantine"
) -> DataFrame:
    """Validated watch time per canonical (user, movie); metric >= 0 only."""
    watch = engagement.canonical_watch_time(events)
    # kept and rejected rows come from one aggregate: keep it for both writes
    watch = watch.persist(StorageLevel.MEMORY_AND_DISK)
    kept, rejected = engagement.split_negative(watch)
    if policy == "fail":
        if rejected.limit(1).collect():
            raise validation.RejectedRowsError("negative watch time")
        rejected = None
    elif policy == "drop":
        rejected = None
    _store(kept, rejected, paths.watch_time, paths.quarantine("watch_time"))
    watch.unpersist()
    return tables.read_stage(spark, paths.watch_time, tables.WATCH_METRIC)


def fill_metadata_defaults(metadata: DataFrame, seed: int = 1001) -> DataFrame:
    """Opt-in catalog repair applied before validation.

    A null id becomes a new random UUID (unique per row); a null duration
    becomes 216000 * k with k in 1..3 drawn from a seeded hash of the id, so
    a rerun and another row of the movie draw the same k; ``generated`` marks it. Present but malformed durations are left for
    validation to reject.
    """
    k = hash_int(F.coalesce("id", "title"), seed=seed, low=1, high=3)
    return metadata.select(
        F.coalesce(F.col("id"), F.expr("uuid()")).alias("id"),
        "title",
        F.coalesce(F.col("duration"), (k * 216000).cast("string")).alias("duration"),
        F.col("duration").isNull().alias("generated"),
    )


def _prefer_real_durations(metadata: DataFrame) -> DataFrame:
    """Drop rows with a generated duration where the same movie has a valid one."""
    keyed = metadata.withColumn("movie", canonical_id("id"))
    real = keyed.where(~F.col("generated") & (validation.parsed_duration(F.col("duration")) >= 0)).select("movie")
    return (
        keyed.where(~F.col("generated"))
        .unionByName(keyed.where("generated").join(real, "movie", "left_anti"))
        .drop("movie", "generated")
    )


def run_metadata_stage(
    spark: SparkSession,
    metadata: DataFrame,
    paths: StagePaths,
    policy: str = "quarantine",
    fill_defaults: bool = False,
    seed: int = 1001,
) -> DataFrame:
    """One ``(id, duration)`` per canonical movie id, as the metadata snapshot."""
    source = fill_metadata_defaults(metadata, seed) if fill_defaults else metadata
    if fill_defaults:
        # uuid() is drawn once: freeze the repaired rows before validating them
        source = _prefer_real_durations(_freeze(spark, source, paths))
    good, rejected = validation.validate_metadata(source, policy)
    _store(good, rejected, paths.metadata, paths.quarantine("metadata"))
    return tables.read_stage(spark, paths.metadata, tables.METADATA_STAGE)


def _freeze(spark: SparkSession, df: DataFrame, paths: StagePaths) -> DataFrame:
    """Write ``df`` once and read it back, so random values are drawn once."""
    path = f"{paths.root}/stages/metadata_repaired"
    tables.write_stage(df, path)
    return tables.read_stage(spark, path, df.schema)


def run_watch_ratio_stage(spark: SparkSession, paths: StagePaths) -> DataFrame:
    """Watch time / duration per pair, from the two snapshots."""
    watch = tables.read_stage(spark, paths.watch_time, tables.WATCH_METRIC)
    meta = tables.read_stage(spark, paths.metadata, tables.METADATA_STAGE)
    tables.write_stage(engagement.watch_ratio(watch, meta), paths.watch_ratio)
    return tables.read_stage(spark, paths.watch_ratio, tables.WATCH_METRIC)


def run_ratio_stages(
    spark: SparkSession,
    events: DataFrame,
    metadata: DataFrame,
    paths: StagePaths,
    policy: str = "quarantine",
    fill_defaults: bool = False,
) -> DataFrame:
    """Watch time and metadata stages, then the watch ratio; returns the ratios.

    The first two stages do not depend on each other, so their Spark jobs are
    submitted from two threads and share the cluster; the ratio stage starts
    when both snapshots exist.
    """
    with ThreadPoolExecutor(max_workers=2, thread_name_prefix="stage") as pool:
        watch = pool.submit(run_watch_time_stage, spark, events, paths, policy)
        meta = pool.submit(run_metadata_stage, spark, metadata, paths, policy, fill_defaults)
        watch.result()
        meta.result()
    return run_watch_ratio_stage(spark, paths)


def training_rows(ratios: DataFrame) -> DataFrame:
    """Ratio rows usable for training: the metric is not null."""
    return ratios.where(F.col("metric").isNotNull())
