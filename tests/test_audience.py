"""Audience reports, the live chart, and what users did with their recommendations."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from reelwise.operators import audience, outcomes
from reelwise.plans import ingesting, judging, watching
from reelwise.settings import NIL_UUID
from reelwise.sources.tables import PLAYBACK_MESSAGES, read_table
from reelwise.streaming import chart, ingest
from tests.oracle import assert_same_rows, duckdb_over


def test_also_watched(spark, sf001, monkeypatch):
    want = duckdb_over(sf001)
    assert_same_rows(watching.also_watched(spark, sf001), want, watching.ALSO_WATCHED_SQL,
                     ["movie_id", "rank", "other_id", "common", "score"])
    monkeypatch.setattr(audience, "_PART_MOVIES", 3)  # most viewers are dealt over several tasks
    assert_same_rows(watching.also_watched(spark, sf001), want, watching.ALSO_WATCHED_SQL)


def test_also_watched_gets_tasks_by_the_number_of_pairs(spark, monkeypatch):
    # one viewer of 60 movies makes nearly all pairs; all are viewers of the first movie
    views = [("heavy", f"m{j:02d}") for j in range(60)] + [(f"u{i}", m) for i in range(20) for m in ("m00", f"m{i + 1:02d}")]
    monkeypatch.setattr(audience, "_TASK_PAIRS", 50)
    got = audience.also_watched(spark.createDataFrame(views, "user_id string, movie_id string"), n=3)
    watchers = defaultdict(set)
    for user, movie in views:
        watchers[movie].add(user)
    want = set()
    for a in watchers:
        found = [(-round(len(common) / (len(watchers[a]) * len(watchers[b])) ** 0.5, 9), b, len(common))
                 for b in watchers if a != b and (common := watchers[a] & watchers[b])]
        want |= {(a, rank, b, common) for rank, (_, b, common) in enumerate(sorted(found)[:3], 1)}
    assert {tuple(r)[:4] for r in got.collect()} == want
    dealt = [int(n) for n in re.findall(r"hashpartitioning\([^()]*, (\d+)\), REPARTITION_BY_NUM", got._jdf.queryExecution().toString())]
    assert dealt and min(dealt) >= 60 * 59 // 50


def test_audience_retention(spark, sf001):
    assert_same_rows(watching.audience_retention(spark, sf001), duckdb_over(sf001), watching.AUDIENCE_RETENTION_SQL,
                     ["movie_id", "tenth", "viewers", "reached", "share"])


def test_recommendation_uptake(spark, sf001):
    assert_same_rows(judging.recommendation_uptake(spark, sf001), duckdb_over(sf001), judging.RECOMMENDATION_UPTAKE_SQL,
                     ["run_id", "lists", "listed", "watched", "hit_users", "hit_rate"])


def test_backtest_counts(spark):
    pairs = "user_id string, movie_id string"
    training = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "c"), ("w", "d")], pairs)
    later = spark.createDataFrame([("u", "a"), ("u", "c"), ("u", "d"), ("v", "a"), ("v", "new"), ("x", "a")], pairs)
    lists = spark.createDataFrame([("u", ["c", "d"]), ("v", ["b"]), (NIL_UUID, ["a", "d"])], "user_id string, movies_id array<string>")
    got = {r.method: tuple(r)[1:] for r in outcomes.backtest(lists, training, later).collect()}
    assert got == {"model": (2, 3, 2, 1, 2 / 3), "popularity": (2, 3, 2, 2, 2 / 3)}
    none = outcomes.backtest(lists, training, later.limit(0)).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, 0, 0, None)] * 2


def test_backtest_ignores_later_rows_in_training(spark, sf0001):
    rows = {r.method: r for r in judging.recommendation_backtest(spark, sf0001).collect()}
    assert set(rows) == {"model", "popularity"}
    assert all(0 <= r.hit_users <= r.hits <= r.test_pairs for r in rows.values())
    nothing_before = judging.recommendation_backtest(spark, sf0001, cutoff=2**40).collect()
    assert all(r.test_pairs == 0 and r.recall is None for r in nothing_before)


def test_hourly_chart_does_not_depend_on_batches(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "playback_messages")
    viewers = defaultdict(set)
    for r in chart.hourly_viewers(messages).collect():
        viewers[r.hour, r.movie_id].add(r.user_id)
    hours = defaultdict(list)
    for (hour, movie), users in viewers.items():
        hours[hour].append((-len(users), movie))
    want = {(hour, rank, movie, -n) for hour, found in hours.items() for rank, (n, movie) in enumerate(sorted(found)[:10], 1)}
    assert {tuple(r) for r in ingesting.hourly_top_movies(spark, sf0001).collect()} == want

    topic, path, checkpoint = (str(tmp_path / name) for name in ("topic", "chart", "checkpoint"))
    early = F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == 0
    for part in (messages.where(early), messages.where(~early)):  # the second run goes on from the checkpoint
        part.repartition(2).write.mode("append").parquet(topic)
        stream = spark.readStream.schema(PLAYBACK_MESSAGES).option("maxFilesPerTrigger", 1).parquet(topic)
        ingest.run_until_caught_up([chart.start(stream, path, checkpoint)])
    assert {tuple(r) for r in chart.current_charts(spark, path).collect()} == want


def test_uptake_takes_any_number_of_seconds(spark):
    # made-up reports, one in microseconds instead of seconds
    history = spark.sql("""SELECT 'd1' AS doc_id, 1L AS run_id, 'u' AS user_id, array('a', 'b') AS movies_id, timestamp'2024-03-01 00:00:00.5' AS published_at
                           UNION ALL SELECT 'd2', 2L, 'u', array('a', 'c'), timestamp'2024-03-02 00:00:00'""")
    at = [("a", 1709251200), ("b", 1709251201), ("a", 1709337600), ("c", 1709251200000000)]
    events = spark.createDataFrame([("u", m, t) for m, t in at], "user_id string, movie_id string, event_timestamp long")
    assert {r.run_id: r.watched for r in outcomes.uptake(history, events).collect()} == {1: 1, 2: 2}


def test_backtest_without_a_past(spark, sf0001):
    rows = judging.recommendation_backtest(spark, sf0001, cutoff=0).collect()
    assert len(rows) == 2 and all(r.hits == r.test_pairs == 0 for r in rows)
