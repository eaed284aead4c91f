"""Jobs from raw events and catalog to watch ratios, popularity and the anonymous list.

Each job takes ``(spark, data_dir)``: ``data_dir`` is the folder holding the
project's Parquet tables (``movie_frame.parquet``, ``movie_metadata.parquet``
and so on). Jobs that write snapshots do so in a fresh folder below the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.events import day_key
from reelwise.functions.ids import canonical_id, merged_id, one_spelling
from reelwise.operators import audience, engagement, ranking, sessions
from reelwise.plans import sql_expr
from reelwise.plans.stages import (
    StagePaths,
    run_metadata_stage,
    run_ratio_stages,
    run_watch_time_stage,
    training_rows,
)
from reelwise.settings import PARTITION_ZONE, new_work_dir
from reelwise.sources.tables import EVENT_TABLE, read_table

# SQL (DuckDB dialect) stating what each job returns; the tests compare against it.
WATCH_TIME_SQL = sql_expr.watch_time_sql(canonical=False)

WATCH_TIME_STAGE_SQL = f"SELECT * FROM ({sql_expr.watch_time_sql(canonical=True)}) w WHERE metric >= 0"

METADATA_STAGE_SQL = sql_expr.metadata_stage_sql()

WATCH_RATIO_STAGE_SQL = sql_expr.watch_ratio_sql()

MOVIE_POPULARITY_SQL = f"""
SELECT movie_id, SUM(metric) AS popularity
FROM ({sql_expr.watch_ratio_sql()}) r
WHERE metric IS NOT NULL
GROUP BY movie_id
"""

ANONYMOUS_TOP_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY round(popularity, 9) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, popularity AS score
FROM ({MOVIE_POPULARITY_SQL}) p
ORDER BY round(popularity, 9) DESC, movie_id
LIMIT 10
"""

RESULT_PAGE_SQL = f"""
SELECT * FROM ({WATCH_TIME_SQL}) w ORDER BY user_id, movie_id LIMIT 10
"""

CANONICAL_IDS_SQL = f"""
SELECT raw, {sql_expr.canonical_sql('raw')} AS canonical
FROM (SELECT user_id AS raw FROM movie_frame UNION SELECT movie_id FROM movie_frame) t
"""

_VIEWS_SQL = f"""
SELECT {sql_expr.merged_sql('user_id')} AS user_id, {sql_expr.merged_sql('movie_id')} AS movie_id, max(frame_time) AS furthest
FROM movie_frame GROUP BY 1, 2
"""

ALSO_WATCHED_SQL = f"""
WITH v AS MATERIALIZED ({_VIEWS_SQL}),
n AS (SELECT movie_id, count(*) AS viewers FROM v GROUP BY 1),
c AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS common
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
s AS (SELECT c.*, common / sqrt(n.viewers * o.viewers) AS score
      FROM c JOIN n ON n.movie_id = c.movie_id JOIN n o ON o.movie_id = c.other_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, other_id) AS INTEGER) AS rank,
       other_id, common, score
FROM s QUALIFY rank <= 10
"""

AUDIENCE_RETENTION_SQL = f"""
WITH v AS MATERIALIZED ({_VIEWS_SQL}),
m AS ({sql_expr.metadata_stage_sql(sql_expr.merged_sql('id'))})
SELECT movie_id, CAST(tenth AS INTEGER) AS tenth, count(*) AS viewers,
       count(*) FILTER (furthest * 10 >= tenth * duration) AS reached,
       count(*) FILTER (furthest * 10 >= tenth * duration) / count(*) AS share
FROM v JOIN m ON m.id = v.movie_id, range(1, 11) t(tenth)
WHERE duration > 0
GROUP BY 1, 2
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_frame")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_metadata")


def watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch time per (user_id, movie_id) exactly as written in the event table."""
    return engagement.watch_time(_events(spark, data_dir))


def result_page(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 10,
                after: tuple[str, str] | None = None) -> DataFrame:
    """Rows offset+1 .. offset+size of watch time sorted by user_id, movie_id.

    With ``after``, the (user_id, movie_id) that ended the page before, the next rows.
    """
    from reelwise.operators.dictionary import page, page_after

    if after is not None:
        return page_after(watch_time(spark, data_dir), ["user_id", "movie_id"], after, size)
    return page(watch_time(spark, data_dir), ["user_id", "movie_id"], offset, size)


def canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct user or movie id text of the event table and its canonical form."""
    events = _events(spark, data_dir)
    raw = (
        events.select(F.col("user_id").alias("raw"))
        .unionByName(events.select(F.col("movie_id").alias("raw")))
        .distinct()
    )
    return raw.select("raw", canonical_id("raw").alias("canonical"))


def watch_time_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 of the run: watch time per canonical pair, negatives quarantined."""
    paths = StagePaths(new_work_dir(spark, "watch-time-stage"))
    return run_watch_time_stage(spark, _events(spark, data_dir), paths)


def metadata_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog export validated into one duration per canonical movie id."""
    paths = StagePaths(new_work_dir(spark, "metadata-stage"))
    return run_metadata_stage(spark, _catalog(spark, data_dir), paths)


def metadata_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog stage with missing ids and durations filled instead of rejected."""
    paths = StagePaths(new_work_dir(spark, "metadata-defaults"))
    return run_metadata_stage(spark, _catalog(spark, data_dir), paths, fill_defaults=True)


def watch_ratios(spark: SparkSession, data_dir: str, paths: StagePaths | None = None) -> DataFrame:
    """Stages 1 and 2 of the run: watch time divided by the movie's duration."""
    paths = paths or StagePaths(new_work_dir(spark, "watch-ratio-stage"))
    return run_ratio_stages(spark, _events(spark, data_dir), _catalog(spark, data_dir), paths)


def watch_ratio_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 output: implicit ratings used for training."""
    return watch_ratios(spark, data_dir)


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sittings rebuilt from single reports, with all spellings of an id merged."""
    merged = {c: merged_id(c) for c in ("user_id", "movie_id")}
    return sessions.viewing_sessions(_events(spark, data_dir).withColumns(merged))


def _furthest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The furthest position of every viewer and movie, spellings of an id merged.

    Rows are merged as written first, so that ids are parsed once per pair.
    """
    furthest = F.max("frame_time").alias("frame_time")
    written = _events(spark, data_dir).groupBy("user_id", "movie_id").agg(furthest)
    merged = [merged_id(c).alias(c) for c in ("user_id", "movie_id")]
    return written.select(*merged, "frame_time").groupBy("user_id", "movie_id").agg(furthest)


def also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten movies its viewers most typically watched too."""
    path = f"{new_work_dir(spark, 'also-watched')}/views"
    _furthest_positions(spark, data_dir).select("user_id", "movie_id").write.parquet(path)
    return audience.also_watched(spark.read.parquet(path))


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each movie's viewers that got to every tenth of its length."""
    paths = StagePaths(new_work_dir(spark, "audience-retention"))
    catalog = _catalog(spark, data_dir).withColumn("id", one_spelling("id"))
    return audience.retention(_furthest_positions(spark, data_dir), run_metadata_stage(spark, catalog, paths))


def event_table_cleanup(spark: SparkSession, data_dir: str, zone: str = PARTITION_ZONE) -> DataFrame:
    """The event table without redelivered and copied reports, written anew by day and read back.

    The old table is not touched, so a failed run leaves it readable.
    """
    path = f"{new_work_dir(spark, 'event-cleanup')}/movie_frame"
    cleaned = sessions.without_repeats(_events(spark, data_dir))
    cleaned.withColumn("day", day_key(F.col("created_at"), zone)).write.partitionBy("day").parquet(path)
    return spark.read.schema(EVENT_TABLE).parquet(path)


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of watch ratios per movie: the basis of the anonymous list."""
    return ranking.movie_popularity(watch_ratios(spark, data_dir))


def anonymous_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies shown to anonymous visitors."""
    ratios = training_rows(watch_ratios(spark, data_dir))
    return ranking.global_top(ranking.movie_popularity(ratios))
