"""Progress report jobs over the ``views_progress`` table."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.operators import reports
from reelwise.settings import new_work_dir
from reelwise.sources.tables import read_table

log = logging.getLogger(__name__)

# SQL (DuckDB dialect) stating what each report returns; the tests compare against it.
TOTAL_ROWS_SQL = "SELECT COUNT(*) AS total_rows FROM views_progress"

TOP_MOVIES_BY_VIEWS_SQL = """
SELECT movie_id, COUNT(*) AS movie_count FROM views_progress
GROUP BY movie_id ORDER BY movie_count DESC, movie_id LIMIT 20
"""

RARELY_VIEWED_COUNT_SQL = """
SELECT COUNT(*) AS movie_count FROM (
  SELECT movie_id FROM views_progress GROUP BY movie_id HAVING COUNT(*) < 10) t
"""

TOP_MOVIES_BY_FRAMES_SQL = """
SELECT movie_id, CAST(SUM(movie_frame) AS BIGINT) AS sum_movie_frame FROM views_progress
GROUP BY movie_id ORDER BY sum_movie_frame DESC, movie_id LIMIT 20
"""

TOP_USERS_BY_MOVIES_SQL = """
SELECT user_id, COUNT(DISTINCT movie_id) AS movies_count FROM views_progress
GROUP BY user_id ORDER BY movies_count DESC, user_id LIMIT 20
"""

TOP_USERS_BY_PROGRESS_SQL = """
SELECT user_id, CAST(SUM(f) AS BIGINT) AS total_user_movies_frame FROM (
  SELECT user_id, movie_id, MAX(movie_frame) AS f FROM views_progress GROUP BY user_id, movie_id) t
GROUP BY user_id ORDER BY total_user_movies_frame DESC, user_id LIMIT 20
"""

REPORT_SUITE_SQL = f"""
SELECT 'total_rows' AS report, 1 AS rank, CAST(NULL AS BIGINT) AS entity_id, total_rows AS value
FROM ({TOTAL_ROWS_SQL}) a
UNION ALL
SELECT 'rarely_viewed_count', 1, CAST(NULL AS BIGINT), movie_count FROM ({RARELY_VIEWED_COUNT_SQL}) b
UNION ALL
SELECT 'top_movies_by_views', CAST(row_number() OVER (ORDER BY movie_count DESC, movie_id) AS INTEGER),
       movie_id, movie_count FROM ({TOP_MOVIES_BY_VIEWS_SQL}) c
UNION ALL
SELECT 'top_movies_by_frames', CAST(row_number() OVER (ORDER BY sum_movie_frame DESC, movie_id) AS INTEGER),
       movie_id, sum_movie_frame FROM ({TOP_MOVIES_BY_FRAMES_SQL}) d
UNION ALL
SELECT 'top_users_by_movies', CAST(row_number() OVER (ORDER BY movies_count DESC, user_id) AS INTEGER),
       user_id, movies_count FROM ({TOP_USERS_BY_MOVIES_SQL}) e
UNION ALL
SELECT 'top_users_by_progress',
       CAST(row_number() OVER (ORDER BY total_user_movies_frame DESC, user_id) AS INTEGER),
       user_id, total_user_movies_frame FROM ({TOP_USERS_BY_PROGRESS_SQL}) f
"""

SUITE_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("value", T.LongType()),
])


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "views_progress")


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_rows(_views(spark, data_dir))


def top_movies_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_movies_by_views(_views(spark, data_dir))


def rarely_viewed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rarely_viewed_count(_views(spark, data_dir))


def top_movies_by_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_movies_by_frames(_views(spark, data_dir))


def top_users_by_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_users_by_movies(_views(spark, data_dir))


def top_users_by_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_users_by_progress(_views(spark, data_dir))


def approx_top_users_by_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies per user estimated from HLL sketches."""
    return reports.approx_movies_per_user(_views(spark, data_dir))


def run_report_suite(spark: SparkSession, views: DataFrame, out_dir: str) -> DataFrame:
    """Run the six reports one after another, timing each.

    Each report's (small) result is written to ``out_dir/results`` as it
    finishes, so the timing covers the full computation and nothing passes
    through the Spark driver; run times go to ``out_dir/timings`` as JSON lines.
    """
    timings = []
    for name, report in reports.REPORTS.items():
        started = time.perf_counter()
        rows = reports.as_suite_rows(name, report(views))
        rows.write.mode("append").parquet(f"{out_dir}/results")
        seconds = time.perf_counter() - started
        timings.append({"report": name, "seconds": round(seconds, 6)})
        log.info("report %s took %.3f s", name, seconds)
    # six literal rows built in the JVM
    timing_rows = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t["report"]).alias("report"), F.lit(t["seconds"]).cast("double").alias("seconds"))
        for t in timings
    ])))
    timing_rows.coalesce(1).write.mode("overwrite").json(f"{out_dir}/timings")
    return spark.read.schema(SUITE_SCHEMA).parquet(f"{out_dir}/results")


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six progress reports as one benchmark workload, in one table."""
    return run_report_suite(spark, _views(spark, data_dir), new_work_dir(spark, "report-suite"))


def timings_of(spark: SparkSession, out_dir: str) -> list[dict]:
    """Run times recorded by :func:`run_report_suite` (a handful of rows)."""
    return [r.asDict() for r in spark.read.json(f"{out_dir}/timings").collect()]
