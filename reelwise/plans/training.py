"""Model-side jobs: ids and codes, candidate pairs, split, ALS fit/score/tune, lists.

All of them start from the training rows: watch-ratio rows with a non-null
metric, produced by the ratio stages from ``movie_frame`` and
``movie_metadata``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import dictionary, model, ranking, recommend
from reelwise.plans import sql_expr
from reelwise.plans.stages import StagePaths, training_rows
from reelwise.plans.watching import watch_ratios
from reelwise.settings import DEFAULT_SEED, TOP_N, model_store, new_work_dir
from reelwise.sources.tables import read_stage

_TRAINING_SQL = f"SELECT * FROM ({sql_expr.watch_ratio_sql()}) r WHERE metric IS NOT NULL"

DISTINCT_IDS_SQL = f"""
SELECT DISTINCT 'user' AS kind, user_id AS id FROM ({_TRAINING_SQL}) t
UNION
SELECT DISTINCT 'movie', movie_id FROM ({_TRAINING_SQL}) t
"""

ID_DICTIONARY_SQL = f"""
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INTEGER) AS idx
FROM ({DISTINCT_IDS_SQL}) d
"""

IDS_ENCODE_SQL = f"""
SELECT u.idx AS user_idx, m.idx AS movie_idx, t.metric
FROM ({_TRAINING_SQL}) t
JOIN ({ID_DICTIONARY_SQL}) u ON u.kind = 'user' AND u.id = t.user_id
JOIN ({ID_DICTIONARY_SQL}) m ON m.kind = 'movie' AND m.id = t.movie_id
"""

CANDIDATE_PAIRS_SQL = f"""
SELECT u.id AS user_id, m.id AS movie_id
FROM (SELECT id FROM ({DISTINCT_IDS_SQL}) d WHERE kind = 'user') u,
     (SELECT id FROM ({DISTINCT_IDS_SQL}) d WHERE kind = 'movie') m
"""

UNSEEN_PAIRS_SQL = f"""
SELECT c.user_id, c.movie_id FROM ({CANDIDATE_PAIRS_SQL}) c
ANTI JOIN ({_TRAINING_SQL}) t ON t.user_id = c.user_id AND t.movie_id = c.movie_id
"""


def training(spark: SparkSession, data_dir: str, paths: StagePaths | None = None) -> DataFrame:
    """Watch-ratio rows with a non-null metric."""
    return training_rows(watch_ratios(spark, data_dir, paths))


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users and movies the model is trained on (``kind, id``)."""
    return dictionary.distinct_ids(training(spark, data_dir))


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense integer codes per kind, in id order."""
    return dictionary.id_dictionary(dictionary.distinct_ids(training(spark, data_dir)))


def ids_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with integer codes in place of string ids."""
    rows = training(spark, data_dir)
    codes = dictionary.id_dictionary(dictionary.distinct_ids(rows))
    return dictionary.encode_ids(rows, codes).select("user_idx", "movie_idx", "metric")


def _users_and_movies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.select("user_id").distinct(), rows.select("movie_id").distinct()


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training user with every training movie, seen or not."""
    rows = training(spark, data_dir)
    users, movies = _users_and_movies(rows)
    return ranking.user_movie_pairs(users, movies)


def unseen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs without a training row: the only pairs that may be recommended."""
    rows = training(spark, data_dir)
    users, movies = _users_and_movies(rows)
    return ranking.user_movie_pairs(users, movies, seen=rows)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows labelled 'train' (60% expected) or 'validation' by a seeded hash."""
    return model.split(training(spark, data_dir), seed=DEFAULT_SEED)


@dataclass
class Encoded:
    """Training rows, their codes and the coded rows, cached for one run."""

    rows: DataFrame
    codes: DataFrame
    coded: DataFrame

    def release(self) -> None:
        for df in (self.coded, self.codes, self.rows):
            df.unpersist()


def _codes(rows: DataFrame) -> DataFrame:
    """Dense codes of the users and movies in ``rows``, kept for reuse."""
    return dictionary.id_dictionary(dictionary.distinct_ids(rows)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def encode(rows: DataFrame) -> Encoded:
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    codes = _codes(rows)
    coded = dictionary.encode_ids(rows, codes).select("user_idx", "movie_idx", "metric").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    return Encoded(rows, codes, coded)


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS with the default settings; returns the learned factors.

    ``kind, id, features``: one row per training user and movie, ids decoded.
    """
    enc = encode(training(spark, data_dir))
    fitted = model.fit(enc.coded, model.AlsParams())
    codes_u = enc.codes.where(F.col("kind") == "user").select(F.col("idx").alias("fid"), "kind", "id")
    codes_m = enc.codes.where(F.col("kind") == "movie").select(F.col("idx").alias("fid"), "kind", "id")
    uf = fitted.userFactors.withColumnRenamed("id", "fid").join(codes_u, "fid")
    mf = fitted.itemFactors.withColumnRenamed("id", "fid").join(codes_m, "fid")
    return uf.select("kind", "id", "features").unionByName(mf.select("kind", "id", "features"))


def als_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split and score the validation pairs the model knows.

    ``user_id, movie_id, metric, prediction``; pairs with a user or movie
    absent from the train split are dropped by the model.
    """
    rows = model.split(training(spark, data_dir), seed=DEFAULT_SEED)
    codes = _codes(rows)
    coded = dictionary.encode_ids(rows, codes)
    train = coded.where(F.col("split") == "train").select("user_idx", "movie_idx", "metric")
    validation = coded.where(F.col("split") == "validation")
    fitted = model.fit(train, model.AlsParams())
    scored = model.score(fitted, validation)
    return dictionary.decode_ids(scored, codes).select(
        "user_id", "movie_id", "metric", F.col("prediction").cast("double").alias("prediction")
    )


def run_tuning(spark: SparkSession, rows: DataFrame, out_dir: str,
               grid: list[model.AlsParams] | None = None, seed: int = DEFAULT_SEED,
               store: str | None = None) -> DataFrame:
    """Grid search on a seeded 60/40 split; stores and returns the trials table.

    The trials go to ``out_dir/als_trials`` and, when ``store`` is given, also
    to ``store/als_trials`` where later training runs look for them.
    """
    labelled = model.split(rows, seed=seed)
    codes = _codes(labelled)
    coded = dictionary.encode_ids(labelled, codes).select("user_idx", "movie_idx", "metric", "split")
    train = coded.where(F.col("split") == "train").drop("split").persist(StorageLevel.MEMORY_AND_DISK)
    validation = coded.where(F.col("split") == "validation").persist(StorageLevel.MEMORY_AND_DISK)
    trials = model.tune(train, validation, grid, seed)
    train.unpersist()
    validation.unpersist()
    codes.unpersist()
    frame = model.trials_frame(spark, trials)
    model.store_trials(frame, f"{out_dir}/als_trials")
    if store:
        model.store_trials(frame, f"{store}/als_trials")
    return read_stage(spark, f"{out_dir}/als_trials", frame.schema)


def als_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 108-point grid search; the best trial is stored for later training."""
    out_dir = new_work_dir(spark, "als-tuning")
    return run_tuning(spark, training(spark, data_dir), out_dir,
                      store=model_store(spark, data_dir))


def build_lists(
    spark: SparkSession,
    rows: DataFrame,
    params: model.AlsParams | None = None,
    stored_params: str | None = None,
    n: int = TOP_N,
    seed: int = DEFAULT_SEED,
    cached: list[Encoded] | None = None,
    blocks: int = model.BLOCKS,
) -> DataFrame:
    """Personal lists from a fitted ALS model plus the anonymous row.

    ``blocks`` is the number of blocks of users and of movies that ALS works on at a
    time; very large training tables need more.

    The result is lazy and reads cached training rows and codes; pass a list
    as ``cached`` to receive them and release them once the lists are stored.
    """
    chosen = model.resolve_params(spark, params, stored_params)
    enc = encode(rows)
    if cached is not None:
        cached.append(enc)
    fitted = model.fit(enc.coded, chosen, seed, blocks)
    personal = recommend.personal_lists(fitted, enc.coded, enc.codes, n)
    return recommend.with_anonymous(personal, recommend.anonymous_list(enc.rows, n))


def recommend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's ten best unseen movies plus the anonymous list.

    Uses the parameters a tuning run stored for these tables, otherwise the
    defaults.
    """
    stored = f"{model_store(spark, data_dir)}/als_trials"
    return build_lists(spark, training(spark, data_dir), stored_params=stored)
