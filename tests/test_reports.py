"""Progress reports against SQL stating the expected rows, on the table and on hand-made rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from reelwise.operators import reports
from reelwise.plans import reporting
from tests.oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        (reporting.total_rows, reporting.TOTAL_ROWS_SQL),
        (reporting.top_movies_by_views, reporting.TOP_MOVIES_BY_VIEWS_SQL),
        (reporting.rarely_viewed_count, reporting.RARELY_VIEWED_COUNT_SQL),
        (reporting.top_movies_by_frames, reporting.TOP_MOVIES_BY_FRAMES_SQL),
        (reporting.top_users_by_movies, reporting.TOP_USERS_BY_MOVIES_SQL),
        (reporting.top_users_by_progress, reporting.TOP_USERS_BY_PROGRESS_SQL),
        (reporting.report_suite, reporting.REPORT_SUITE_SQL),
    ],
)
def test_reports_match_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


def _small(spark):
    rows = [(1, 10, 100), (1, 10, 300), (1, 20, 50), (2, 10, 200)]
    ts = datetime.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(i, u, m, 4.0, f, ts) for i, (u, m, f) in enumerate(rows)],
        "id long, user_id long, movie_id long, rating double, movie_frame long, created timestamp",
    )


def test_reports_hand_case(spark):
    v = _small(spark)
    assert reports.total_rows(v).collect()[0][0] == 4
    assert [tuple(r) for r in reports.top_movies_by_views(v).collect()] == [(10, 3), (20, 1)]
    assert reports.rarely_viewed_count(v).collect()[0][0] == 2
    assert [tuple(r) for r in reports.top_movies_by_frames(v).collect()] == [(10, 600), (20, 50)]
    assert [tuple(r) for r in reports.top_users_by_movies(v).collect()] == [(1, 2), (2, 1)]
    assert [tuple(r) for r in reports.top_users_by_progress(v).collect()] == [(1, 350), (2, 200)]


def test_distinct_and_max_matter(spark):
    # repeated snapshots of one movie count once and only the furthest frame counts
    v = _small(spark).unionByName(_small(spark).withColumn("movie_frame", F.lit(1)))
    assert [tuple(r) for r in reports.top_users_by_movies(v).collect()] == [(1, 2), (2, 1)]
    assert [tuple(r) for r in reports.top_users_by_progress(v).collect()] == [(1, 350), (2, 200)]


def test_approx_counts_within_error(spark, sf001):
    views = spark.read.parquet(f"{sf001}/views_progress.parquet")
    exact = {r.user_id: r.n for r in views.groupBy("user_id").agg(F.count_distinct("movie_id").alias("n")).collect()}
    got = {r.user_id: r.approx_movies_count for r in reporting.approx_top_users_by_movies(spark, sf001).collect()}
    assert set(got) == set(exact)
    for u, n in exact.items():
        if n < 20:
            assert got[u] == n
        else:
            assert abs(got[u] - n) <= 0.05 * n


def test_approx_counts_large_sets(spark):
    # one user with 50,000 distinct movies, another with 19 repeated many times
    big = spark.range(50_000).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("movie_id"))
    small = spark.range(1900).select(F.lit(2).cast("long").alias("user_id"), (F.col("id") % 19).alias("movie_id"))
    got = {r.user_id: r.approx_movies_count for r in reports.approx_movies_per_user(big.unionByName(small)).collect()}
    assert abs(got[1] - 50_000) <= 0.05 * 50_000
    assert got[2] == 19


def test_report_suite_records_run_times(spark, sf001, tmp_path):
    views = spark.read.parquet(f"{sf001}/views_progress.parquet")
    out = reporting.run_report_suite(spark, views, str(tmp_path / "suite"))
    assert out.select("report").distinct().count() == 6
    times = {t["report"]: t["seconds"] for t in reporting.timings_of(spark, str(tmp_path / "suite"))}
    assert set(times) == set(reports.REPORTS) and all(v > 0 for v in times.values())
