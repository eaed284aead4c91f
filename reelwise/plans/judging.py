"""Jobs that compare recommendation lists with what users watched next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ids import merged_id
from reelwise.operators import outcomes
from reelwise.operators.model import AlsParams
from reelwise.plans import sql_expr
from reelwise.plans.refresh import one_spelling
from reelwise.plans.stages import StagePaths, run_ratio_stages, training_rows
from reelwise.plans.training import build_lists
from reelwise.settings import NIL_UUID, new_work_dir
from reelwise.sources.tables import read_table

# 22 March 2024, 00:00 UTC.
BACKTEST_CUTOFF = 1711065600

_PAIR = ("user_id", "movie_id")

# SQL (DuckDB dialect) stating what the job returns; the tests compare against it.
RECOMMENDATION_UPTAKE_SQL = f"""
WITH h AS (
  SELECT run_id, {sql_expr.merged_sql('user_id')} AS user_id, doc_id, movies_id, published_at FROM recommendation_history),
d AS MATERIALIZED (
  SELECT * FROM h WHERE user_id <> '{NIL_UUID}'
  QUALIFY row_number() OVER (PARTITION BY run_id, user_id ORDER BY doc_id DESC) = 1),
e AS MATERIALIZED (
  SELECT DISTINCT {sql_expr.merged_sql('user_id')} AS user_id, {sql_expr.merged_sql('movie_id')} AS movie_id, event_timestamp
  FROM movie_frame),
credited AS (
  SELECT DISTINCT e.user_id, e.movie_id, d.run_id
  FROM e JOIN d ON d.user_id = e.user_id AND epoch_us(d.published_at) <= e.event_timestamp * 1000000
  QUALIFY row_number() OVER (PARTITION BY e.user_id, e.movie_id, e.event_timestamp ORDER BY d.published_at DESC, d.run_id DESC) = 1),
m AS (SELECT DISTINCT run_id, user_id, {sql_expr.merged_sql('x')} AS movie_id
      FROM (SELECT run_id, user_id, unnest(movies_id) AS x FROM d) WHERE x IS NOT NULL),
w AS (SELECT run_id, count(*) AS watched, count(DISTINCT user_id) AS hit_users
      FROM m JOIN credited USING (run_id, user_id, movie_id) GROUP BY 1),
l AS (SELECT run_id, count(*) AS listed FROM m GROUP BY 1),
n AS (SELECT run_id, count(*) AS lists FROM d WHERE len(movies_id) > 0 GROUP BY 1)
SELECT run_id, coalesce(lists, 0) AS lists, coalesce(listed, 0) AS listed, coalesce(watched, 0) AS watched,
       coalesce(hit_users, 0) AS hit_users, coalesce(hit_users, 0) / nullif(lists, 0) AS hit_rate
FROM (SELECT DISTINCT run_id FROM h) LEFT JOIN n USING (run_id) LEFT JOIN l USING (run_id) LEFT JOIN w USING (run_id)
"""


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every published run's lists was watched while they were current."""
    history = read_table(spark, data_dir, "recommendation_history").withColumns({
        "user_id": merged_id("user_id"), "movies_id": F.transform("movies_id", merged_id)})
    events = read_table(spark, data_dir, "movie_frame").withColumns({c: merged_id(c) for c in _PAIR})
    return outcomes.uptake(history, events)


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: int = BACKTEST_CUTOFF) -> DataFrame:
    """Lists from reports before ``cutoff``, compared with what was watched from then on.

    Without any report before it there are no lists, and nothing was foreseen.
    """
    work = new_work_dir(spark, "backtest")
    events, catalog = one_spelling(read_table(spark, data_dir, "movie_frame"), read_table(spark, data_dir, "movie_metadata"))
    past = events.where(F.col("event_timestamp") < cutoff)
    later = events.where(F.col("event_timestamp") >= cutoff).select(*_PAIR).distinct().select(*[merged_id(c).alias(c) for c in _PAIR]).distinct()
    training, cached = training_rows(run_ratio_stages(spark, past, catalog, StagePaths(work))), []
    if training.isEmpty():
        return outcomes.backtest(spark.createDataFrame([], "user_id string, movies_id array<string>"), training, later)
    build_lists(spark, training, AlsParams(), cached=cached).write.parquet(f"{work}/lists")
    for kept in cached:
        kept.release()
    return outcomes.backtest(spark.read.parquet(f"{work}/lists"), training, later)
