"""Watch time, ratio stages and the anonymous list against SQL stating the expected rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelwise.operators import engagement
from reelwise.plans import watching
from tests.oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_over(sf001)


def test_watch_time_matches_sql(spark, sf001, con):
    assert_same_rows(watching.watch_time(spark, sf001), con, watching.WATCH_TIME_SQL,
                     ["user_id", "movie_id", "metric"])


def test_canonical_ids_match_sql(spark, sf001, con):
    assert_same_rows(watching.canonical_ids(spark, sf001), con, watching.CANONICAL_IDS_SQL)


def test_watch_time_stage_matches_sql(spark, sf001, con):
    assert_same_rows(watching.watch_time_stage(spark, sf001), con, watching.WATCH_TIME_STAGE_SQL)


def test_metadata_stage_matches_sql(spark, sf001, con):
    assert_same_rows(watching.metadata_stage(spark, sf001), con, watching.METADATA_STAGE_SQL)


def test_watch_ratio_stage_matches_sql(spark, sf001, con):
    assert_same_rows(watching.watch_ratio_stage(spark, sf001), con, watching.WATCH_RATIO_STAGE_SQL)


def test_movie_popularity_matches_sql(spark, sf001, con):
    assert_same_rows(watching.movie_popularity(spark, sf001), con, watching.MOVIE_POPULARITY_SQL)


def test_anonymous_top_movies_matches_sql(spark, sf001, con):
    df = watching.anonymous_top_movies(spark, sf001)
    assert df.columns == ["rank", "movie_id", "score"]
    assert_same_rows(df, con, watching.ANONYMOUS_TOP_MOVIES_SQL)


# Hand-worked sessions: (events in created_at order, expected metric).
CASES = [
    ([("starting", 10), ("stopped", 100)], 90),
    ([("starting", 0), ("stopped", 100), ("starting", 50), ("stopped", 200)], 250),
    ([("starting", 10), ("viewed", 70)], 60),
    ([("viewed", 30), ("viewed", 60)], 60),
    ([("starting", 40)], 0),
    ([("stopped", 90)], 90),
    ([("starting", 0), ("stopped", 100), ("starting", 100), ("viewed", 150)], 150),
    ([("starting", 0), ("stopped", 100), ("starting", 20), ("viewed", 50)], 80),
    ([("starting", 50), ("stopped", 50)], 50),
    ([("starting", 100), ("stopped", 70)], 40),
    ([("starting", 100), ("viewed", 30)], -70),
    ([("Stopped", 500), ("paused", 20)], 20),
]


def test_watch_time_hand_cases(spark):
    rows = []
    for case_no, (events, _) in enumerate(CASES):
        for i, (etype, frame) in enumerate(events):
            rows.append((f"e{case_no}-{i}", "u", f"m{case_no}", frame, etype, 1000 + i, i))
    df = spark.createDataFrame(
        rows, "id string, user_id string, movie_id string, frame_time long, "
              "event_type string, event_timestamp long, sec int",
    ).withColumn("created_at", F.timestamp_seconds(F.col("sec") + 1_700_000_000)).drop("sec")
    # shuffle row order: the result must not depend on it
    got = {r.movie_id: r.metric for r in engagement.watch_time(df.orderBy(F.rand(7))).collect()}
    for case_no, (_, expected) in enumerate(CASES):
        assert got[f"m{case_no}"] == expected, case_no


def test_last_position_tie_breaks(spark):
    # same created_at: greater event_timestamp wins, then greater frame_time
    df = spark.createDataFrame(
        [("a", "u", "m", 10, "viewed", 5), ("b", "u", "m", 30, "viewed", 7),
         ("c", "u", "m", 20, "viewed", 7)],
        "id string, user_id string, movie_id string, frame_time long, event_type string, "
        "event_timestamp long",
    ).withColumn("created_at", F.timestamp_seconds(F.lit(1_700_000_000)))
    assert engagement.watch_time(df).collect()[0].metric == 30


def _brute_watch_time(rows):
    """Plain-Python signed-sum watch time, for comparison."""
    out = {}
    for key in {(r[0], r[1]) for r in rows}:
        mine = [r for r in rows if (r[0], r[1]) == key]
        net = sum(r[2] if r[3] == "stopped" else -r[2] if r[3] == "starting" else 0 for r in mine)
        last = max(mine, key=lambda r: (r[5], r[4], r[2]))[2]
        out[key] = float(net if net > 0 else last + net)
    return out


_event = st.tuples(
    st.sampled_from(["u1", "U1", "u2"]), st.sampled_from(["7", "m", "8A7BA04E-23F8-42CB-9BD3-CBEA133D7C79"]),
    st.integers(-5, 100), st.sampled_from(["starting", "stopped", "viewed", "Stopped", "paused"]),
    st.integers(0, 3), st.integers(0, 3),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(_event, min_size=1, max_size=60))
def test_watch_time_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(f"e{i}", u, m, f, t, ts, c) for i, (u, m, f, t, ts, c) in enumerate(rows)],
        "id string, user_id string, movie_id string, frame_time long, event_type string, "
        "event_timestamp long, c int",
    ).withColumn("created_at", F.timestamp_seconds(F.col("c") + 1_700_000_000)).drop("c")
    got = {(r.user_id, r.movie_id): r.metric for r in engagement.watch_time(df.repartition(3)).collect()}
    assert got == _brute_watch_time([(u, m, f, t, ts, c) for u, m, f, t, ts, c in rows])
    two_level = engagement.canonical_watch_time(df).collect()
    direct = engagement.watch_time(engagement.canonical_events(df)).collect()
    assert sorted(map(tuple, two_level)) == sorted(map(tuple, direct))


def test_a_failed_stage_write_leaves_the_old_snapshot(spark, tmp_path):
    from reelwise.sources import tables

    path = str(tmp_path / "stage")
    with pytest.raises(AnalysisException):
        tables.read_stage(spark, path, "id long")
    tables.write_stage(spark.range(5), path)
    with pytest.raises(Exception, match="stop here"):
        tables.write_stage(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop here"))).otherwise(F.col("id")).alias("id")), path)
    assert tables.read_stage(spark, path, "id long").count() == 5
    tables.write_stage(tables.read_stage(spark, path, "id long").where("id > 1"), path)
    assert tables.read_stage(spark, path, "id long").count() == 3
