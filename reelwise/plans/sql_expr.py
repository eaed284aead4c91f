"""Portable SQL fragments for the expected-result queries kept beside each job.

These queries state in plain SQL (DuckDB dialect) what a job returns;
the tests run them on the same tables and compare. These helpers spell the
few expressions that need more than one line in SQL.
"""

from __future__ import annotations

from reelwise.settings import ID_NAMESPACE

_NS_HEX = ID_NAMESPACE.replace("-", "")


def uuid_hex_sql(x: str) -> str:
    """SQL for the 32 hex digits of a UUID spelling (or a non-matching text)."""
    stripped = f"regexp_replace(replace(replace({x}, 'urn:', ''), 'uuid:', ''), '^[{{}}]+|[{{}}]+$', '', 'g')"
    return f"replace({stripped}, '-', '')"


def is_uuid_sql(x: str) -> str:
    return f"coalesce(regexp_matches({uuid_hex_sql(x)}, '^[0-9a-fA-F]{{32}}$'), false)"


def hyphenate_sql(h: str) -> str:
    return (
        f"(substr(lower({h}),1,8) || '-' || substr(lower({h}),9,4) || '-' || substr(lower({h}),13,4)"
        f" || '-' || substr(lower({h}),17,4) || '-' || substr(lower({h}),21,12))"
    )


def normalize_uuid_sql(x: str) -> str:
    return f"CASE WHEN {is_uuid_sql(x)} THEN {hyphenate_sql(uuid_hex_sql(x))} END"


def uuid5_sql(x: str) -> str:
    h = f"sha1(unhex('{_NS_HEX}') || encode({x}))"
    return (
        f"(substr({h},1,8) || '-' || substr({h},9,4) || '-5' || substr({h},14,3) || '-' || "
        f"substr('89ab', (CAST(('0x' || substr({h},17,1)) AS INTEGER) % 4) + 1, 1) || "
        f"substr({h},18,3) || '-' || substr({h},21,12))"
    )


def canonical_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {is_uuid_sql(x)} THEN {x} ELSE {uuid5_sql(x)} END)"


def merged_sql(x: str) -> str:
    return f"coalesce({normalize_uuid_sql(x)}, {uuid5_sql(x)})"


def md5_bucket_sql(*parts: str, modulus: int) -> str:
    text = " || '|' || ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"(CAST('0x' || substr(md5({text}),1,8) AS BIGINT) % {modulus})"


WATCH_TIME_SQL_TEMPLATE = """
SELECT user_id, movie_id,
       CAST(CASE WHEN net > 0 THEN net ELSE last + net END AS DOUBLE) AS metric
FROM (
  SELECT {user} AS user_id, {movie} AS movie_id,
         CAST(SUM(CASE WHEN event_type = 'stopped' THEN frame_time
                       WHEN event_type = 'starting' THEN -frame_time ELSE 0 END) AS BIGINT) AS net,
         first(frame_time ORDER BY created_at DESC, event_timestamp DESC, frame_time DESC) AS last
  FROM movie_frame
  GROUP BY 1, 2
) g
"""


def watch_time_sql(canonical: bool) -> str:
    if canonical:
        return WATCH_TIME_SQL_TEMPLATE.format(
            user=canonical_sql("user_id"), movie=canonical_sql("movie_id")
        )
    return WATCH_TIME_SQL_TEMPLATE.format(user="user_id", movie="movie_id")


def metadata_stage_sql(key: str = canonical_sql("id")) -> str:
    d = "trim(duration, ' ')"
    return f"""
WITH valid AS (
  SELECT {key} AS id, TRY_CAST({d} AS BIGINT) AS duration
  FROM movie_metadata
  WHERE id IS NOT NULL AND duration IS NOT NULL
    AND regexp_matches({d}, '^[+-]?[0-9]+$') AND TRY_CAST({d} AS BIGINT) >= 0
)
SELECT id, min(duration) AS duration FROM valid GROUP BY id HAVING min(duration) = max(duration)
"""


def watch_ratio_sql() -> str:
    return f"""
WITH w AS ({watch_time_sql(True)}),
     m AS ({metadata_stage_sql()})
SELECT w.user_id, w.movie_id,
       CAST(w.metric AS DOUBLE) / NULLIF(CAST(m.duration AS DOUBLE), 0) AS metric
FROM w JOIN m ON w.movie_id = m.id
WHERE w.metric >= 0
"""

