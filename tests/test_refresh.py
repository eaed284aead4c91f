"""The end-to-end refresh run: stages, lists, validation and the history run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelwise.operators.validation import RejectedRowsError
from reelwise.plans import refresh, serving
from reelwise.settings import NIL_UUID
from reelwise.sources import history as history_io
from reelwise.sources.tables import read_table


def test_refresh_publishes_one_run_and_retries_replace_it(spark, sf0001, tmp_path):
    events = read_table(spark, sf0001, "movie_frame")
    meta = read_table(spark, sf0001, "movie_metadata")
    hist = str(tmp_path / "history")
    first = refresh.run_refresh(spark, events, meta, hist, 7, str(tmp_path / "w1")).collect()
    users = [r.user_id for r in first]
    assert users.count(NIL_UUID) == 1
    assert all(r.run_id == 7 and 0 < len(r.movies_id) <= 10 for r in first)
    assert all(len(set(r.movies_id)) == len(r.movies_id) for r in first)
    # ids in canonical text
    assert all(u == u.lower() and len(u) == 36 for u in users)
    # a second run and a retry of the second run
    demo = serving.import_lists(read_table(spark, sf0001, "precomputed_recs"))
    refresh.run_refresh(spark, events, meta, hist, 8, str(tmp_path / "w2"), demo_lists=demo)
    again = refresh.run_refresh(spark, events, meta, hist, 8, str(tmp_path / "w3"), demo_lists=demo)
    stored = history_io.read_history(spark, hist)
    assert stored.where("run_id = 7").count() == len(first)
    assert stored.where("run_id = 8").count() == again.count()
    valid_demo = demo.where(F.col("user_id").isNotNull()).count()
    assert again.count() <= valid_demo


def test_rebuild_from_raw_sources(spark, sf0001):
    rows = refresh.recommendation_rebuild(spark, sf0001).collect()
    users = [r.user_id for r in rows]
    assert len(set(users)) == len(users) and users.count(NIL_UUID) == 1
    with pytest.raises(RejectedRowsError):
        refresh.recommendation_rebuild(spark, sf0001, bad_rows="fail")


def test_one_document_per_user(spark, sf001):
    rows = refresh.recommendation_refresh(spark, sf001)
    assert rows.count() == rows.select("user_id").distinct().count()
