"""Legacy star ratings turned into viewing history and report rows.

Random draws are replaced by seeded hashes of the row, so a rerun (or a
recomputed partition after a lost executor) draws the same values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.events import normalized_rating
from reelwise.functions.ids import canonical_id, hash_int, uuid5
from reelwise.operators.validation import apply_policy, errors_of

# Backfill scale: a start in minutes 0..10 and a stop after k * 216000 frames.
START_STEP = 60
START_STEPS = (0, 10)
LENGTH_UNIT = 216000
LENGTH_FACTORS = (1, 3)
FRAME_RANGE = (1, 7200)


def rating_normalize(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rated_at, normalized`` for every rating row."""
    return ratings.select(
        "user_id", "movie_id", "rated_at", normalized_rating(F.col("rating")).alias("normalized")
    )


def _row_draw_inputs() -> list[Column]:
    return [F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("rated_at")]


def split_null_ratings(ratings: DataFrame, policy: str = "quarantine"):
    """(rows with a rating, rejected rows): a null rating cannot be backfilled."""
    return apply_policy(ratings, errors_of((F.col("rating").isNull(), "rating is missing")), policy)


def ratings_to_events(ratings: DataFrame, load_time: Column, seed: int = 1001,
                      load_id: str | None = None) -> DataFrame:
    """Each rating becomes a ``starting`` and a ``stopped`` event.

    start = 60 * a with a in 0..10; stop = floor(n * b * 216000 + start) with
    n the normalised rating and b in 1..3. Ids are canonical ids of the
    legacy numbers; both events carry the load time. Ids of the events are
    derived from ``load_id`` (by default a new one for each call) and the row's
    position in its input split, so repeated rows and loads get distinct ids.
    """
    a = hash_int(*_row_draw_inputs(), seed=seed, low=START_STEPS[0], high=START_STEPS[1])
    b = hash_int(*_row_draw_inputs(), seed=seed + 1, low=LENGTH_FACTORS[0], high=LENGTH_FACTORS[1])
    start = (a * START_STEP).cast("long")
    stop = F.floor(normalized_rating(F.col("rating")) * b * LENGTH_UNIT + start).cast("long")
    created = F.date_trunc("second", load_time)
    row_key = F.concat_ws("/", F.lit("backfill"), F.lit(load_id or uuid.uuid4().hex),
                          F.monotonically_increasing_id().cast("string"))
    pairs = ratings.select(
        row_key.alias("row_key"),
        canonical_id(F.col("user_id").cast("string")).alias("user_id"),
        canonical_id(F.col("movie_id").cast("string")).alias("movie_id"),
        F.array(
            F.struct(F.lit("starting").alias("event_type"), start.alias("frame_time")),
            F.struct(F.lit("stopped").alias("event_type"), stop.alias("frame_time")),
        ).alias("events"),
        created.alias("created_at"),
    )
    return pairs.select("*", F.inline("events")).select(
        uuid5(F.concat_ws("/", "row_key", "event_type")).alias("id"),
        "user_id",
        "movie_id",
        "frame_time",
        "event_type",
        F.unix_seconds("created_at").alias("event_timestamp"),
        "created_at",
    )


def ratings_to_views(ratings: DataFrame, load_time: Column, seed: int = 1001, first_id: int = 0) -> DataFrame:
    """Report rows: ratings plus a synthetic playhead in 1..7200 and the load time.

    ``id`` is unique per row (partition number in the high bits, position in
    the low bits), without a shuffle, and not below ``first_id``.
    """
    frame = hash_int(*_row_draw_inputs(), seed=seed, low=FRAME_RANGE[0], high=FRAME_RANGE[1])
    return ratings.select(
        (F.monotonically_increasing_id() + first_id).alias("id"),
        "user_id",
        "movie_id",
        "rating",
        frame.alias("movie_frame"),
        F.date_trunc("second", load_time).alias("created"),
    )


def ratings_to_views_by_position(
    ratings: DataFrame, load_time: Column, frame_position: int = 3, first_id: int = 0
) -> DataFrame:
    """String-id report rows from columns 1, 2 and ``frame_position + 1`` of the input.

    Columns are taken by position, not name: the first two are the user and
    movie ids (as decimal text) and the chosen one becomes ``movie_frame``.
    """
    cols = ratings.columns
    return ratings.select(
        (F.monotonically_increasing_id() + first_id).alias("id"),
        F.col(cols[0]).cast("string").alias("user_id"),
        F.col(cols[1]).cast("string").alias("movie_id"),
        F.col(cols[frame_position]).cast("long").alias("movie_frame"),
        F.date_trunc("second", load_time).alias("created"),
    )
