"""What audiences have in common, and how far into a movie they get."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.dictionary import dense_index
from reelwise.settings import TOP_N

TENTHS = 10

# Movies of one viewer that one task pairs with all others of that viewer.
_PART_MOVIES = 1000

# About so many pairs of movies are counted and ranked by one task.
_TASK_PAIRS = 1_000_000


def also_watched(views: DataFrame, n: int = TOP_N) -> DataFrame:
    """For every movie, the ``n`` movies with the most similar audience.

    ``views`` has each pair of ``user_id`` and ``movie_id`` once. The score is the
    cosine of the two audiences: common viewers over the root of the product of
    their sizes.

    A few views can make very many pairs. The number of tasks therefore follows from
    the number of pairs, and both the movies of a viewer with very many and the pairs
    of a movie with very many are dealt over several tasks. Pairs are shuffled once,
    as integer codes, which are in the order of the ids.
    """
    watched = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("watched"))
    sizes = views.join(watched, "user_id", "left").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.coalesce(F.sum("watched"), F.lit(0)).alias("pairs"))
    movies = dense_index(sizes, "movie_id", "code")
    tasks = (movies.agg(F.sum("pairs")).first()[0] or 0) // _TASK_PAIRS + 1

    own = views.join(watched, "user_id").join(movies, "movie_id").withColumn("parts", F.ceil(F.col("watched") / _PART_MOVIES))
    one = own.select("user_id", F.pmod("code", "parts").alias("part"), F.col("code").alias("a"), F.col("viewers").alias("viewers_a"),
                     (F.floor(F.col("pairs") / _TASK_PAIRS) + 1).alias("slices"))
    other = own.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                       F.col("code").alias("b"), F.col("viewers").alias("viewers_b"))
    one, other = (side.repartition(tasks, "user_id", "part") for side in (one, other))
    pairs = one.join(other, ["user_id", "part"]).where("a <> b").select("a", F.pmod("b", "slices").alias("slice"), "b", "viewers_a", "viewers_b")
    common = pairs.repartition(tasks, "a", "slice").groupBy("a", "slice", "b", "viewers_a", "viewers_b").agg(F.count(F.lit(1)).alias("common"))
    scored = common.withColumn("score", F.col("common") / F.sqrt(F.col("viewers_a") * F.col("viewers_b")))

    def best(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.round("score", 9).desc(), "b")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    ranked = best(best(scored, "a", "slice"), "a")
    return (
        ranked.join(movies.select(F.col("code").alias("a"), "movie_id"), "a")
        .join(movies.select(F.col("code").alias("b"), F.col("movie_id").alias("other_id")), "b")
        .select("movie_id", "rank", "other_id", "common", "score")
    )


def retention(furthest: DataFrame, metadata: DataFrame) -> DataFrame:
    """Ten rows per movie: how many of its viewers got to each tenth of its length.

    ``furthest`` has the furthest ``frame_time`` of every viewer and movie. Movies
    without a duration above 0 have no rows.
    """
    lengths = metadata.where(F.col("duration") > 0).select(F.col("id").alias("movie_id"), "duration")
    reached = [
        F.count_if(F.col("frame_time") * TENTHS >= F.col("duration") * tenth).alias(f"reached_{tenth}")
        for tenth in range(1, TENTHS + 1)
    ]
    counted = furthest.join(lengths, "movie_id").groupBy("movie_id").agg(F.count(F.lit(1)).alias("viewers"), *reached)
    rows = F.array(*[
        F.struct(F.lit(tenth).alias("tenth"), F.col(f"reached_{tenth}").alias("reached")) for tenth in range(1, TENTHS + 1)
    ])
    return counted.select("movie_id", "viewers", F.inline(rows)).select(
        "movie_id", "tenth", "viewers", "reached", (F.col("reached") / F.col("viewers")).alias("share"))
