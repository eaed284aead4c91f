"""Row validation with a bad-row policy.

Checks are Column expressions that fill an ``errors array<string>`` column.
:func:`apply_policy` then splits rows into kept and rejected ones:

* ``quarantine`` (default) returns both so the caller can store the rejects;
* ``drop`` discards the rejects;
* ``fail`` raises when any row is rejected (one small job: ``limit(1)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ids import canonical_id, is_uuid, normalize_uuid

POLICIES = ("quarantine", "drop", "fail")


class RejectedRowsError(ValueError):
    """Raised by the ``fail`` policy."""


def errors_of(*rules: tuple[Column, str]) -> Column:
    """Array of the messages whose condition is true (a null condition counts as false)."""
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(cond, F.array(F.lit(msg))).otherwise(none) for cond, msg in rules])


def apply_policy(
    df: DataFrame, errors: Column, policy: str = "quarantine"
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` by ``errors``; returns (kept rows, rejected rows with errors)."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    marked = df.withColumn("errors", errors)
    kept = marked.where(F.size("errors") == 0).drop("errors")
    rejected = marked.where(F.size("errors") > 0)
    if policy == "fail":
        bad = rejected.limit(1).collect()
        if bad:
            raise RejectedRowsError(f"rejected row: {bad[0].asDict()}")
        return kept, None
    if policy == "drop":
        return kept, None
    return kept, rejected


# ---------------------------------------------------------------- catalog

_DURATION_TEXT = r"^[+-]?[0-9]+\z"


def parsed_duration(raw: Column) -> Column:
    """Duration text (spaces trimmed) as a whole number, or null."""
    t = F.trim(raw)
    return F.when(t.rlike(_DURATION_TEXT), t.try_cast("long"))


def metadata_errors(id_col: Column, duration_raw: Column) -> Column:
    d = parsed_duration(duration_raw)
    return errors_of(
        (id_col.isNull(), "id is missing"),
        (duration_raw.isNull(), "duration is missing"),
        (duration_raw.isNotNull() & d.isNull(), "duration is not a whole number"),
        (d < 0, "duration is negative"),
    )


def validate_metadata(
    metadata: DataFrame, policy: str = "quarantine"
) -> tuple[DataFrame, DataFrame | None]:
    """Catalog rows to one ``(id, duration)`` per canonical movie id.

    A row is valid when the id is present and the duration is integer text
    (optional sign, surrounding spaces ignored) with a value >= 0. Exact
    repeats collapse; a canonical id carrying two different durations is
    ambiguous, so all of its rows are rejected.
    """
    rows = metadata.select(
        F.col("id").alias("raw_id"), F.col("duration").alias("raw_duration")
    )
    kept, rejected = apply_policy(
        rows, metadata_errors(F.col("raw_id"), F.col("raw_duration")), policy
    )
    typed = kept.select(
        canonical_id(F.col("raw_id")).alias("id"),
        parsed_duration(F.col("raw_duration")).alias("duration"),
        "raw_id",
        "raw_duration",
    )
    spread = typed.groupBy("id").agg(
        F.min("duration").alias("lo"), F.max("duration").alias("hi")
    )
    good = spread.where(F.col("lo") == F.col("hi")).select("id", F.col("lo").alias("duration"))
    conflicts = None
    if policy == "quarantine" or policy == "fail":
        conflicts = (
            typed.join(spread.where(F.col("lo") != F.col("hi")).select("id"), "id", "left_semi")
            .select("raw_id", "raw_duration")
            .withColumn("errors", F.array(F.lit("id has conflicting durations")))
        )
        if policy == "fail":
            if conflicts.limit(1).collect():
                raise RejectedRowsError("catalog ids with conflicting durations")
            conflicts = None
    if rejected is not None and conflicts is not None:
        rejected = rejected.unionByName(conflicts)
    return good, rejected


# ---------------------------------------------------------- recommendation lists


def validate_recommendations(
    recs: DataFrame, policy: str = "quarantine"
) -> tuple[DataFrame, DataFrame | None]:
    """Lists whose user id and every element parse as UUIDs, in canonical text.

    A null list counts as empty. Passing rows come back with the user id and
    every element in lower-case 8-4-4-4-12 form, element order kept. Ids are
    never hashed here: a non-UUID id rejects the row.
    """
    movies = F.coalesce(F.col("movies_id"), F.array().cast("array<string>"))
    errors = errors_of(
        (~is_uuid(F.col("user_id")), "user_id is not a UUID"),
        (~F.forall(movies, lambda m: is_uuid(m)), "movies_id holds a non-UUID id"),
    )
    base = recs.select("user_id", movies.alias("movies_id"))
    kept, rejected = apply_policy(base, errors, policy)
    kept = kept.select(
        normalize_uuid(F.col("user_id")).alias("user_id"),
        F.transform("movies_id", lambda m: normalize_uuid(m)).alias("movies_id"),
    )
    return kept, rejected
