"""Progress reports over the ``views_progress`` table.

Each report is a grouped aggregate followed by a top-k; Spark plans the
aggregate with a map-side partial step and the ``orderBy().limit()`` as a
TakeOrderedAndProject, so only k rows per partition reach the final merge.
Ties always go to the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_K = 20
RARE_VIEWS = 10


def total_rows(views: DataFrame) -> DataFrame:
    return views.agg(F.count(F.lit(1)).alias("total_rows"))


def top_movies_by_views(views: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        views.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.col("movie_count").desc(), F.col("movie_id").asc())
        .limit(k)
    )


def rarely_viewed_count(views: DataFrame, threshold: int = RARE_VIEWS) -> DataFrame:
    """Number of movies with fewer than ``threshold`` rows (movies with none are not counted)."""
    per_movie = views.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.where(F.col("n") < threshold).agg(F.count(F.lit(1)).alias("movie_count"))


def top_movies_by_frames(views: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        views.groupBy("movie_id")
        .agg(F.sum("movie_frame").cast("long").alias("sum_movie_frame"))
        .orderBy(F.col("sum_movie_frame").desc(), F.col("movie_id").asc())
        .limit(k)
    )


def top_users_by_movies(views: DataFrame, k: int = TOP_K) -> DataFrame:
    """Users with the most distinct movies.

    ``count_distinct`` is planned as two aggregates: first on (user, movie),
    which spreads even a user holding a third of all rows over many tasks,
    then a count per user.
    """
    return (
        views.groupBy("user_id")
        .agg(F.count_distinct("movie_id").alias("movies_count"))
        .orderBy(F.col("movies_count").desc(), F.col("user_id").asc())
        .limit(k)
    )


def top_users_by_progress(views: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per user, the sum over movies of the furthest frame reached."""
    furthest = views.groupBy("user_id", "movie_id").agg(F.max("movie_frame").alias("f"))
    return (
        furthest.groupBy("user_id")
        .agg(F.sum("f").cast("long").alias("total_user_movies_frame"))
        .orderBy(F.col("total_user_movies_frame").desc(), F.col("user_id").asc())
        .limit(k)
    )


def approx_movies_per_user(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct movies per user from a mergeable HLL sketch.

    ``hll_sketch_agg`` is a sketch aggregate with a map-side partial step, so
    a heavy user is summarised on every executor before the shuffle. With
    ``lg_config_k`` 14 the relative standard error is about 0.8%; small sets
    are kept as exact coupon lists, so users with few movies get exact counts.
    The sketches can be stored and merged later (``hll_union_agg``).
    """
    return (
        views.groupBy("user_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", lg_config_k))
             .cast("double").alias("approx_movies_count"))
    )


REPORTS = {
    "total_rows": total_rows,
    "top_movies_by_views": top_movies_by_views,
    "rarely_viewed_count": rarely_viewed_count,
    "top_movies_by_frames": top_movies_by_frames,
    "top_users_by_movies": top_users_by_movies,
    "top_users_by_progress": top_users_by_progress,
}


def as_suite_rows(name: str, result: DataFrame) -> DataFrame:
    """One report's rows in the common ``report, rank, entity_id, value`` shape."""
    cols = result.columns
    if len(cols) == 1:
        return result.select(
            F.lit(name).alias("report"),
            F.lit(1).cast("int").alias("rank"),
            F.lit(None).cast("long").alias("entity_id"),
            F.col(cols[0]).cast("long").alias("value"),
        )
    entity, value = cols
    # at most k rows: the ranking window sees only the report's own result
    from pyspark.sql import Window

    w = Window.orderBy(F.col(value).desc(), F.col(entity).asc())
    return result.select(
        F.lit(name).alias("report"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(entity).cast("long").alias("entity_id"),
        F.col(value).cast("long").alias("value"),
    )
