"""Whether recommendations matched what users watched afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.settings import NIL_UUID


def uptake(history: DataFrame, events: DataFrame) -> DataFrame:
    """Per published run, how much of its lists was watched while they were current.

    A user's document is current from its publication until that user's next one,
    also if that is empty. Of several documents of a user in one run the one stored
    last counts. The anonymous list is left out. Every listed movie looks for one
    report of its user in its time, so a busy viewer's reports are never multiplied.
    """
    runs = history.select("run_id").distinct()
    stored = (
        history.where(F.col("user_id") != NIL_UUID)
        .groupBy("run_id", "user_id")
        .agg(F.max_by(F.struct("movies_id", "published_at"), "doc_id").alias("doc"))
        .select("run_id", "user_id", "doc.*")
    )
    following = Window.partitionBy("user_id").orderBy("published_at", "run_id")
    listed = stored.withColumn("until", F.lead("published_at").over(following)).where(F.size("movies_id") > 0).select(
        "run_id", "user_id", "published_at", "until", F.explode_outer(F.array_distinct("movies_id")).alias("movie_id"))
    # players may report any number of seconds, also more than a timestamp can hold
    reports = events.select("user_id", "movie_id", F.col("event_timestamp").alias("at"))

    def second(name: str) -> Column:
        """The first whole second that isn't before a time."""
        return F.ceil(F.unix_micros(name) / F.lit(1_000_000).cast("decimal(7,0)"))

    in_time = (F.col("r.at") >= second("l.published_at")) & (F.col("l.until").isNull() | (F.col("r.at") < second("l.until")))
    same = (F.col("l.user_id") == F.col("r.user_id")) & (F.col("l.movie_id") == F.col("r.movie_id"))
    watched = listed.alias("l").join(reports.alias("r"), same & in_time, "left_semi").groupBy("run_id", "user_id").agg(
        F.count(F.lit(1)).alias("watched"))
    documents = listed.groupBy("run_id", "user_id").agg(F.count("movie_id").alias("listed"))
    totals = documents.join(watched, ["run_id", "user_id"], "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lists"), F.sum("listed").alias("listed"), F.sum("watched").alias("watched"),
        F.count("watched").alias("hit_users"))
    counts = ["lists", "listed", "watched", "hit_users"]
    return runs.join(totals, "run_id", "left").select("run_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]).withColumn(
        "hit_rate", F.try_divide("hit_users", "lists"))


def backtest(lists: DataFrame, training: DataFrame, later: DataFrame) -> DataFrame:
    """Two rows: how many later views the personal lists and the anonymous list foresaw.

    ``later`` has each (user, movie) watched after training once. Those count whose
    user and movie both occur in ``training``, but not together.
    """
    pair = ["user_id", "movie_id"]
    test = later.join(training, pair, "left_anti")
    for key in pair:
        test = test.join(training.select(key).distinct(), key, "left_semi")
    listed = lists.select("user_id", F.explode("movies_id").alias("movie_id"))
    own = listed.withColumn("model", F.lit(1))
    popular = listed.where(F.col("user_id") == NIL_UUID).select("movie_id", F.lit(1).alias("popularity"))
    users = test.join(own, pair, "left").join(popular, "movie_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count("model").alias("model"), F.count("popularity").alias("popularity"))

    def judged(method: str) -> list:
        return [F.coalesce(F.sum(method), F.lit(0)).alias(f"{method}_hits"), F.count_if(F.col(method) > 0).alias(f"{method}_users")]

    methods = ("model", "popularity")
    totals = users.agg(F.count(F.lit(1)).alias("test_users"), F.coalesce(F.sum("pairs"), F.lit(0)).alias("test_pairs"),
                       *[c for method in methods for c in judged(method)])
    rows = F.array(*[F.struct(F.lit(m).alias("method"), F.col(f"{m}_hits").alias("hits"), F.col(f"{m}_users").alias("hit_users")) for m in methods])
    return totals.select("test_users", "test_pairs", F.inline(rows)).select(
        "method", "test_users", "test_pairs", "hits", "hit_users", F.try_divide("hits", "test_pairs").alias("recall"))
