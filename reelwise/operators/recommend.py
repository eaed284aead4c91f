"""From watch ratios to recommendation lists.

Steps: distinct ids -> dense codes -> encode -> ALS fit -> best unseen movies
per user -> decode -> ranked arrays, plus the anonymous (nil-UUID) row built
from overall popularity.

Best unseen movies are found without scoring every (user, movie) pair. Movies are
taken in the order of the length of their factors, the longest first. A score is
never more than the product of both lengths, so a user is done once that product
is below the lowest score in the full list; most movies are then never looked at,
and the lists are still exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators import dictionary, ranking
from reelwise.settings import TOP_N

# Movies and users scored by one multiplication.
MOVIES_AT_ONCE, USERS_AT_ONCE = 256, 1024
# Movies whose factors are sent to the executors together; a larger catalog is searched in parts.
MOVIES_SENT = 2_000_000
_NO_MOVIE = np.iinfo(np.int64).max


class Catalog:
    """Movie factors in the order of their length, for exact searches of the best unseen movies."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray):
        length = np.sqrt((factors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.factors, self.length = ids[order].astype(np.int64), factors[order].astype(np.float64), length[order]
        self.by_id = np.argsort(self.ids)
        self.scored = 0  # pairs so far

    def best(self, users: np.ndarray, row: np.ndarray, seen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` best movies of each user and their scores; ties go to the smaller id.

        Movie ``seen[i]`` is left out for user ``row[i]``. Where fewer movies are left, the
        last places have the score minus infinity.
        """
        users = users.astype(np.float64)
        length = np.sqrt((users ** 2).sum(axis=1))
        ids, scores = np.full((len(users), n), _NO_MOVIE), np.full((len(users), n), -np.inf)
        known = np.minimum(np.searchsorted(self.ids, seen, sorter=self.by_id), len(self.ids) - 1)
        place = self.by_id[known]
        here = self.ids[place] == seen
        order = np.argsort(place[here], kind="stable")
        row, place = row[here][order], place[here][order]
        # Users without any factor score all movies alike, so the smallest ids are theirs.
        for user in np.flatnonzero(length == 0):
            own = self.ids[place[row == user]]
            first = self.ids[self.by_id[:n + len(own)]]
            first = first[~np.isin(first, own)][:n]
            ids[user, :len(first)], scores[user, :len(first)] = first, 0.0
        open_ = np.flatnonzero(length > 0)
        for low in range(0, len(self.ids), MOVIES_AT_ONCE):
            # A little more than the product, for what rounding adds to a score.
            open_ = open_[length[open_] * self.length[low] * (1 + 1e-9) >= scores[open_, -1]]
            if not len(open_):
                break
            high = min(low + MOVIES_AT_ONCE, len(self.ids))
            found = users[open_] @ self.factors[low:high].T
            self.scored += found.size
            at = slice(*np.searchsorted(place, [low, high]))
            turn = np.full(len(users), -1)
            turn[open_] = np.arange(len(open_))
            hidden = turn[row[at]] >= 0
            found[turn[row[at]][hidden], place[at][hidden] - low] = -np.inf
            found = np.hstack([scores[open_], found])
            least = np.partition(found, -n, axis=1)[:, -n]
            user, column = np.nonzero((found >= least[:, None]) & (found > -np.inf))
            movie = np.where(column < n, ids[open_[user], np.minimum(column, n - 1)], self.ids[np.maximum(column - n, 0) + low])
            score = found[user, column]
            order = np.lexsort((movie, -score, user))
            user, movie, score = user[order], movie[order], score[order]
            rank = np.arange(len(user)) - np.searchsorted(user, user)
            kept = rank < n
            ids[open_[user[kept]], rank[kept]], scores[open_[user[kept]], rank[kept]] = movie[kept], score[kept]
        return ids, scores


def _factors(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best_of(catalog: Catalog, users: DataFrame, n: int) -> DataFrame:
    """``user_idx, movies``: the best movies of one catalog, as structs of minus the score and the movie."""
    shared = users.sparkSession.sparkContext.broadcast(catalog)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), USERS_AT_ONCE):
                batch = whole.slice(low, USERS_AT_ONCE)
                seen = batch.column(2)
                row = np.repeat(np.arange(len(batch)), np.diff(seen.offsets.to_numpy()))
                ids, scores = shared.value.best(_factors(batch.column(1)), row, seen.flatten().to_numpy(), n)
                found = scores > -np.inf
                ends = np.append(0, np.cumsum(found.sum(axis=1))).astype(np.int32)
                movies = pa.StructArray.from_arrays([pa.array(-scores[found]), pa.array(ids[found].astype(np.int32))], ["neg", "movie_idx"])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), movies)], ["user_idx", "movies"])

    return users.mapInArrow(run, "user_idx int, movies array<struct<neg: double, movie_idx: int>>")


def best_unseen(model: ALSModel, encoded: DataFrame, n: int = TOP_N, movies_sent: int = MOVIES_SENT) -> DataFrame:
    """``user_idx, movies``: each user's n best unseen movie codes, best first.

    Equal scores rank by code; codes follow id order, so ties go to the smaller
    id. Users who have seen everything get no row. Only one row per user is
    shuffled, with the codes of the movies seen, at most one for each in the catalog.

    The factors of up to ``movies_sent`` movies are sent to all executors. A larger
    catalog is cut into parts that are searched one by one, and each user's best of
    all parts are merged.
    """
    seen = encoded.groupBy("user_idx").agg(F.collect_set("movie_idx").alias("seen"))
    users = model.userFactors.withColumnRenamed("id", "user_idx").join(seen, "user_idx").select("user_idx", "features", "seen")
    parts = max(1, -(-model.itemFactors.count() // movies_sent))
    found = None
    for part in range(parts):
        items = model.itemFactors.where(F.pmod(F.hash("id"), F.lit(parts)) == part).toArrow()
        if not len(items):
            continue
        best = _best_of(Catalog(items["id"].to_numpy(), _factors(items["features"])), users, n)
        found = best if found is None else found.unionByName(best)
    if parts > 1:
        found = found.groupBy("user_idx").agg(F.slice(F.array_sort(F.flatten(F.collect_list("movies"))), 1, n).alias("movies"))
    return found.where(F.size("movies") > 0).select("user_idx", F.col("movies.movie_idx").alias("movies"))


def personal_lists(model: ALSModel, encoded: DataFrame, codes: DataFrame, n: int = TOP_N) -> DataFrame:
    """``user_id, movies_id`` for every training user with an unseen movie."""
    ranked = best_unseen(model, encoded, n).select(
        "user_idx", F.posexplode("movies").alias("rank", "movie_idx")
    )
    decoded = dictionary.decode_ids(ranked, codes)
    return ranking.ranked_list(decoded.select("user_id", "rank", "movie_id"))


def anonymous_list(training: DataFrame, n: int = TOP_N) -> DataFrame:
    """The nil-UUID row: the n movies with the largest total watch ratio."""
    return ranking.anonymous_row(ranking.global_top(ranking.movie_popularity(training), n))


def with_anonymous(personal: DataFrame, anonymous: DataFrame) -> DataFrame:
    """Personal lists plus the anonymous row (by column name)."""
    return personal.select("user_id", "movies_id").unionByName(anonymous.select("user_id", "movies_id"))
