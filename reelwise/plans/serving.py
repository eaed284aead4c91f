"""Jobs over published lists: import, validate, publish, export, find and look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators import lookup, validation
from reelwise.plans import sql_expr
from reelwise.settings import NIL_UUID, new_work_dir
from reelwise.sources import history as history_io
from reelwise.sources import newest_lists
from reelwise.sources.tables import read_table, write_quarantine

# SQL (DuckDB dialect) stating what each job returns; the tests compare against it.
LATEST_PER_USER_SQL = """
SELECT user_id, run_id, doc_id, movies_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY run_id DESC, doc_id DESC) AS rn
  FROM recommendation_history) t
WHERE rn = 1
"""

HISTORY_FIND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY run_id DESC, doc_id DESC) AS INTEGER) AS rank,
       doc_id, run_id, user_id, movies_id
FROM recommendation_history WHERE user_id = '{NIL_UUID}'
ORDER BY run_id DESC, doc_id DESC LIMIT 1
"""

RECS_LOOKUP_SQL = f"""
WITH latest AS ({LATEST_PER_USER_SQL}),
req AS (SELECT request_id, {sql_expr.normalize_uuid_sql('user_id')} AS rid FROM lookup_requests),
nil AS (SELECT movies_id FROM latest WHERE user_id = '{NIL_UUID}')
SELECT request_id, rid AS requested_user_id,
       CASE WHEN coalesce(len(l.movies_id) > 0, false) THEN rid ELSE '{NIL_UUID}' END AS user_id,
       CASE WHEN coalesce(len(l.movies_id) > 0, false) THEN l.movies_id
            ELSE coalesce((SELECT movies_id FROM nil), CAST([] AS VARCHAR[])) END AS movies_id
FROM req LEFT JOIN latest l ON l.user_id = req.rid
WHERE rid IS NOT NULL
"""

RECS_CSV_EXPORT_SQL = """
SELECT run_id, user_id, to_json(movies_id)::VARCHAR AS movies_id FROM recommendation_history
"""

PUBLISH_RUN_ID = 1005


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommendation_history")


def latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's newest published document."""
    return lookup.latest_per_user(_history(spark, data_dir))


def history_find(spark: SparkSession, data_dir: str, user_id: str = NIL_UUID, limit: int = 1) -> DataFrame:
    """A user's most recent documents (exact id match), newest first."""
    found = lookup.history_find(_history(spark, data_dir), F.col("user_id") == user_id, limit=limit)
    return found.select("rank", "doc_id", "run_id", "user_id", "movies_id")


def _wanted(requests: DataFrame, quarantine_path: str | None) -> tuple[DataFrame, DataFrame]:
    """Valid requests, and the users whose lists answer them, the anonymous one included."""
    valid, rejected = lookup.validate_requests(requests)
    if rejected is not None and quarantine_path:
        write_quarantine(rejected, quarantine_path)
    anonymous = valid.sparkSession.range(1).select(F.lit(NIL_UUID).alias("user_id"))
    return valid, valid.select(F.col("requested_user_id").alias("user_id")).unionByName(anonymous).distinct()


def run_lookup(requests: DataFrame, history: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Answer valid requests from the history; malformed ids go to quarantine.

    Only the documents of requested users (and of the anonymous user) are
    aggregated: the history is first semi-joined to the requested ids, which
    adaptive execution broadcasts when the batch of requests is small.
    """
    valid, wanted = _wanted(requests, quarantine_path)
    relevant = history.join(wanted, "user_id", "left_semi")
    return lookup.answer(valid, lookup.latest_per_user(relevant))


def lookup_newest(spark: SparkSession, requests: DataFrame, newest_path: str,
                  quarantine_path: str | None = None) -> DataFrame:
    """As :func:`run_lookup`, but from the table of newest lists, however long the history is."""
    valid, wanted = _wanted(requests, quarantine_path)
    return lookup.answer(valid, newest_lists.read_newest(spark, newest_path, wanted))


def recs_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the batch of lookup requests, falling back to the anonymous list."""
    work = new_work_dir(spark, "recs-lookup")
    requests = read_table(spark, data_dir, "lookup_requests")
    return run_lookup(requests, _history(spark, data_dir), f"{work}/quarantine/requests")


def import_lists(precomputed: DataFrame) -> DataFrame:
    """``user_id, movies_id`` from an imported list file; other columns ignored."""
    return precomputed.select("user_id", lookup.parse_list_text(F.col("movies_id")).alias("movies_id"))


def demo_recs_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists from the imported list file (the demo-mode source)."""
    return import_lists(read_table(spark, data_dir, "precomputed_recs"))


def recs_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported lists that pass the UUID checks, in canonical text."""
    work = new_work_dir(spark, "recs-validate")
    kept, rejected = validation.validate_recommendations(demo_recs_import(spark, data_dir))
    if rejected is not None:
        write_quarantine(rejected, f"{work}/quarantine/lists")
    return kept


def publish(spark: SparkSession, lists: DataFrame, history_path: str, run_id: int,
            quarantine_path: str | None = None, newest_path: str | None = None) -> DataFrame:
    """Validate lists and store them as run ``run_id``; returns the stored run.

    ``newest_path`` is the table of newest lists to bring up to date, if there is one.
    """
    kept, rejected = validation.validate_recommendations(lists)
    if rejected is not None and quarantine_path:
        write_quarantine(rejected, quarantine_path)
    history_io.publish_run(kept, history_path, run_id)
    if newest_path:
        newest_lists.update_newest(spark, history_path, newest_path, run_id)
    return history_io.read_run(spark, history_path, run_id)


def recs_history_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the imported lists as a new run of a history folder."""
    work = new_work_dir(spark, "recs-publish")
    return publish(spark, demo_recs_import(spark, data_dir), f"{work}/history", PUBLISH_RUN_ID,
                   f"{work}/quarantine/lists")


def recs_publish_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the imported lists after all earlier runs, then answer the lookup requests with them.

    Earlier lists still answer users that the new run lacks.
    """
    work = new_work_dir(spark, "recs-serve")
    past = _history(spark, data_dir)
    # A user's documents of one run become one, as the stored history has no document ids.
    newest = F.max_by("movies_id", "doc_id").alias("movies_id")
    past.groupBy("run_id", "user_id").agg(newest).write.partitionBy("run_id").parquet(f"{work}/history")
    newest_lists.update_newest(spark, f"{work}/history", f"{work}/newest", 0)
    run_id = (past.agg(F.max("run_id")).first()[0] or 0) + 1
    publish(spark, demo_recs_import(spark, data_dir), f"{work}/history", run_id, f"{work}/quarantine/lists", f"{work}/newest")
    return lookup_newest(spark, read_table(spark, data_dir, "lookup_requests"), f"{work}/newest", f"{work}/quarantine/requests")


def recs_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to CSV and return the file read back."""
    work = new_work_dir(spark, "recs-export")
    history_io.export_csv(_history(spark, data_dir), f"{work}/lists_csv")
    return history_io.read_exported_csv(spark, f"{work}/lists_csv")
