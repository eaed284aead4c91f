"""ALS model: split, fit, score, evaluate and tune.

The model is Spark MLlib's alternating least squares in explicit-feedback,
non-negative mode, trained on integer-coded (user, movie, watch ratio) rows.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ids import hash_unit
from reelwise.settings import DEFAULT_SEED
from reelwise.sources.tables import if_stored, read_stage, write_stage


@dataclass(frozen=True)
class AlsParams:
    """Model settings; ``alpha`` only matters for implicit feedback."""

    rank: int = 5
    regular: float = 0.1
    iter: int = 5
    alpha: float = 10.0


# Sums run in another order with another number of blocks, which can change a model
# slightly. The number is therefore a setting and doesn't follow the data; raise it
# for training tables beyond a few hundred million rows.
BLOCKS = 10

# The tuning grid: rank x regularisation x iterations x alpha (alpha fastest).
GRID_RANKS = (5, 10, 15, 20)
GRID_REGULARS = (0.1, 1.0, 10.0)
GRID_ITERS = (5, 10, 20)
GRID_ALPHAS = (10.0, 20.0, 40.0)


def default_grid() -> list[AlsParams]:
    return [
        AlsParams(rank, reg, it, alpha)
        for rank, reg, it, alpha in product(GRID_RANKS, GRID_REGULARS, GRID_ITERS, GRID_ALPHAS)
    ]


def estimator(params: AlsParams, seed: int = DEFAULT_SEED, user_col: str = "user_idx",
              item_col: str = "movie_idx", rating_col: str = "metric",
              blocks: int = BLOCKS) -> ALS:
    """Explicit, non-negative ALS; pairs of unknown ids get no prediction.

    ``blocks`` sets the user and item block counts, i.e. the parallelism of
    every ALS iteration.
    """
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=params.rank,
        maxIter=params.iter,
        regParam=params.regular,
        alpha=params.alpha,
        implicitPrefs=False,
        nonnegative=True,
        coldStartStrategy="drop",
        seed=seed,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
    )


def fit(encoded: DataFrame, params: AlsParams = AlsParams(), seed: int = DEFAULT_SEED,
        blocks: int = BLOCKS) -> ALSModel:
    """Fit ALS with ``blocks`` blocks of users and of movies."""
    return estimator(params, seed, blocks=blocks).fit(encoded)


def score(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Adds ``prediction``; pairs with a user or movie unknown to the model drop out."""
    return model.transform(pairs)


def split(training: DataFrame, seed: int = DEFAULT_SEED, train_share: float = 0.6) -> DataFrame:
    """Adds ``split`` = 'train' or 'validation' from a seeded hash of the pair.

    Unlike ``randomSplit``, the assignment depends only on (user_id, movie_id)
    and the seed, so it does not change with partitioning or row order.
    """
    draw = hash_unit(F.col("user_id"), F.col("movie_id"), seed=seed)
    return training.withColumn(
        "split", F.when(draw < train_share, F.lit("train")).otherwise(F.lit("validation"))
    )


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "metric") -> DataFrame:
    """One row: ``rmse`` over the rows, and their number ``n``."""
    diff = F.col(prediction).cast("double") - F.col(label).cast("double")
    return scored.agg(
        F.sqrt(F.avg(diff * diff)).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


def mean_baseline_rmse(train: DataFrame, scored: DataFrame, label: str = "metric") -> float:
    """RMSE of always predicting the training mean, over the rows in ``scored``.

    Pass the rows the model could score, so both errors cover the same pairs.
    """
    mean = train.agg(F.avg(label)).first()[0]
    return scored.select(
        F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean), 2)))
    ).first()[0]


def tune(
    train: DataFrame,
    validation: DataFrame,
    grid: list[AlsParams] | None = None,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> list[dict]:
    """Fit every grid point on ``train`` and measure RMSE on ``validation``.

    Explicit ALS ignores ``alpha``, so settings that differ only in alpha are
    fitted once and share the error. Distinct settings are fitted from up to
    ``parallelism`` threads, i.e. as concurrent Spark jobs (each fit is
    seeded, so the outcome does not depend on the order). Returns one dict per
    trial, numbered in grid order, with ``best`` set on the lowest finite
    RMSE (earliest on ties). Raises when no trial has a finite error.
    """
    grid = grid or default_grid()
    settings = list(dict.fromkeys((p.rank, p.regular, p.iter) for p in grid))

    def measure(key: tuple) -> float:
        rank, regular, iters = key
        fitted = fit(train, AlsParams(rank, regular, iters), seed)
        value = rmse(score(fitted, validation)).first()["rmse"]
        return float("nan") if value is None else float(value)

    with ThreadPoolExecutor(max_workers=max(1, parallelism), thread_name_prefix="als-fit") as pool:
        by_setting = dict(zip(settings, pool.map(measure, settings)))
    trials = [
        {"trial": number, **asdict(p), "rmse": by_setting[(p.rank, p.regular, p.iter)]}
        for number, p in enumerate(grid)
    ]
    finite = [t for t in trials if math.isfinite(t["rmse"])]
    if not finite:
        raise RuntimeError("no tuning trial produced a finite validation error")
    winner = min(finite, key=lambda t: (t["rmse"], t["trial"]))
    for t in trials:
        t["best"] = t["trial"] == winner["trial"]
    return trials


def trials_frame(spark: SparkSession, trials: list[dict]) -> DataFrame:
    """The tuning trials (one row per grid point) as a DataFrame, built in the JVM."""
    rows = [
        F.struct(
            F.lit(t["trial"]).cast("int").alias("trial"),
            F.lit(t["rank"]).cast("int").alias("rank"),
            F.lit(float(t["regular"])).cast("double").alias("regular"),
            F.lit(t["iter"]).cast("int").alias("iter"),
            F.lit(float(t["alpha"])).cast("double").alias("alpha"),
            F.lit(float(t["rmse"])).cast("double").alias("rmse"),
            F.lit(bool(t["best"])).alias("best"),
        )
        for t in trials
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def store_trials(trials: DataFrame, path: str) -> None:
    """Persist the trials table; the best row is what later training uses."""
    write_stage(trials.coalesce(1), path)


def load_best(spark: SparkSession, path: str) -> AlsParams | None:
    """The stored winner (lowest rmse, then trial), or None when nothing is stored."""
    trials = if_stored(lambda: read_stage(
        spark, path, "trial int, rank int, regular double, iter int, alpha double, rmse double, best boolean"))
    row = trials.where(F.col("best")).orderBy("rmse", "trial").limit(1).collect() if trials is not None else []
    if not row:
        return None
    r = row[0]
    return AlsParams(r["rank"], r["regular"], r["iter"], r["alpha"])


def resolve_params(
    spark: SparkSession, given: AlsParams | None = None, stored_path: str | None = None
) -> AlsParams:
    """Parameters by precedence: argument, stored best, defaults."""
    if given is not None:
        return given
    if stored_path:
        best = load_best(spark, stored_path)
        if best is not None:
            return best
    return AlsParams()
