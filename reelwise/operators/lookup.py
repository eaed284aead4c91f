"""Answering recommendation lookups from the published history, in batch.

The history is append-only: one document per user per run. A lookup returns
the user's newest list; when that is missing or empty it falls back to the
anonymous (nil-UUID) user's newest list, and to an empty list when there is
none. Here a whole table of requests is answered by joins instead of one
database request per lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.ids import normalize_uuid
from reelwise.operators.validation import apply_policy, errors_of
from reelwise.settings import NIL_UUID


def _empty() -> Column:
    return F.array().cast("array<string>")


def latest_per_user(history: DataFrame) -> DataFrame:
    """Each user's newest document: greatest run_id, then greatest doc_id.

    A max over a (run_id, doc_id, movies_id) struct is a plain aggregate, so
    it is partially aggregated on the map side; a user present in every run
    reaches the shuffle as one row per map task.
    """
    newest = F.max(F.struct("run_id", "doc_id", "movies_id")).alias("newest")
    return history.groupBy("user_id").agg(newest).select(
        "user_id",
        F.col("newest.run_id").alias("run_id"),
        F.col("newest.doc_id").alias("doc_id"),
        F.col("newest.movies_id").alias("movies_id"),
    )


def history_find(
    history: DataFrame,
    where: Column | None = None,
    order: list[Column] | None = None,
    limit: int = 1,
) -> DataFrame:
    """Filtered, sorted and limited documents, numbered ``rank`` 1..limit.

    The filter is pushed down to the Parquet scan; the sort plus limit runs
    as a distributed top-k.
    """
    order = order or [F.col("run_id").desc(), F.col("doc_id").desc()]
    found = history if where is None else history.where(where)
    top = found.orderBy(*order).limit(limit)
    # numbering runs over at most ``limit`` rows
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def validate_requests(requests: DataFrame, policy: str = "quarantine"):
    """Requests whose user id is a UUID spelling; adds ``requested_user_id``."""
    errors = errors_of((normalize_uuid(F.col("user_id")).isNull(), "user_id is not a UUID"))
    kept, rejected = apply_policy(requests, errors, policy)
    return kept.withColumn("requested_user_id", normalize_uuid(F.col("user_id"))), rejected


def answer(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """``request_id, requested_user_id, user_id, movies_id`` per valid request.

    ``latest`` holds one row per user id (see :func:`latest_per_user`), so the
    fallback is at most one row: it is a scalar subquery, evaluated once and
    shipped to every task as a value.
    """
    own = latest.select(
        F.col("user_id").alias("requested_user_id"), F.col("movies_id").alias("own")
    )
    fallback = latest.where(F.col("user_id") == NIL_UUID).select("movies_id").scalar()
    joined = requests.join(own, "requested_user_id", "left").withColumn("fallback", fallback)
    has_own = F.coalesce(F.size("own") > 0, F.lit(False))
    return joined.select(
        "request_id",
        "requested_user_id",
        F.when(has_own, F.col("requested_user_id")).otherwise(F.lit(NIL_UUID)).alias("user_id"),
        F.when(has_own, F.col("own")).otherwise(F.coalesce("fallback", _empty())).alias("movies_id"),
    )


# A JSON-style array whose elements are all quoted strings (either quote, with escapes).
_QUOTED = r"""(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')"""
_STRING_ARRAY = rf"^\s*\[\s*(?:{_QUOTED}\s*(?:,\s*{_QUOTED}\s*)*)?\]\s*$"


def parse_list_text(text: Column) -> Column:
    """List text to ``array<string>``; null when it is not a JSON-style array.

    Double- or single-quoted strings and whitespace around tokens are
    accepted. Truncated text, trailing characters after the closing bracket
    and non-array values give null. Elements are kept exactly as written.
    """
    parsed = F.from_json(text, "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return F.when(text.rlike(_STRING_ARRAY), parsed)


def list_to_text(movies: Column) -> Column:
    """A list as compact JSON array text; an empty list is ``[]``."""
    return F.to_json(F.coalesce(movies, _empty()))
