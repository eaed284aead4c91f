"""Sessions against a plain loop, and the event table without repeats."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from reelwise.functions.ids import canonical_id, one_spelling
from reelwise.operators import sessions
from reelwise.plans import ingesting, watching
from reelwise.sources.tables import read_table


def test_sessions_match_a_plain_loop(spark, sf0001):
    events = read_table(spark, sf0001, "movie_frame").withColumns({c: canonical_id(one_spelling(c)) for c in ("user_id", "movie_id")})
    want, last = [], None
    for r in sorted(events.collect(), key=lambda r: (r.user_id, r.movie_id, r.event_timestamp)):
        key = (r.user_id, r.movie_id)
        if last != key or r.event_timestamp - want[-1][-1].event_timestamp > sessions.SESSION_GAP:
            want.append([])
        want[-1].append(r)
        last = key
    want = {(s[0].user_id, s[0].movie_id, s[0].event_timestamp, s[-1].event_timestamp,
             min(r.frame_time for r in s if r.event_timestamp == s[0].event_timestamp),
             max(r.frame_time for r in s if r.event_timestamp == s[-1].event_timestamp), len(s)) for s in want}
    assert {tuple(r) for r in watching.viewing_sessions(spark, sf0001).collect()} == want


def test_cleanup_keeps_the_first_copy(spark, sf001):
    events = read_table(spark, sf001, "movie_frame")
    cleaned = watching.event_table_cleanup(spark, sf001)
    content = ["user_id", "movie_id", "frame_time", "event_type", "event_timestamp"]
    assert cleaned.count() == events.select(*content).distinct().count() == cleaned.select("id").distinct().count()
    assert sessions.without_repeats(cleaned.drop("day")).count() == cleaned.count()
    earlier = events.alias("e").join(cleaned.alias("c"), content).where("e.created_at < c.created_at")
    assert earlier.count() == 0


def test_filled_durations_give_way_to_real_ones(spark, sf001):
    for folder in (sf001, os.path.join(os.path.dirname(sf001), "sf0.001")):
        plain = {r.id: r.duration for r in watching.metadata_stage(spark, folder).collect()}
        filled = {r.id: r.duration for r in watching.metadata_defaults(spark, folder).where(F.col("id").isin(list(plain))).collect()}
        assert filled == plain


def test_peaks_match_counting_every_second(spark):
    rng = random.Random(5)
    rows = [(s, s + rng.choice([0, 1, 40, 3599, 3600, 9000])) for s in (rng.randrange(-4000, 20000) for _ in range(150))]
    rows += [(7200, 7200), (7199, 7200), (7199, 7199), (90000, 90000)]
    seconds = Counter(second for first, last in rows for second in range(first, last + 1))
    want = {}
    for second, n in sorted(seconds.items()):
        hour = second // 3600 * 3600
        if n > want.get(hour, (0,))[0]:
            want[hour] = (n, second)
    sittings = spark.createDataFrame(rows, "started_at long, ended_at long")
    assert {r.hour: (r.peak, r.peak_at) for r in sessions.peak_by_hour(sittings).collect()} == want
    assert sessions.peak_by_hour(sittings.limit(0)).count() == 0


def test_peaks_of_the_topic(spark, sf001):
    peaks = ingesting.peak_streams(spark, sf001)
    hours = {r.hour for r in ingesting.hourly_top_movies(spark, sf001).collect()}
    found = peaks.collect()
    assert hours <= {r.hour for r in found} and all(r.hour <= r.peak_at < r.hour + 3600 and r.peak > 0 for r in found)
    assert dict(peaks.dtypes) == {"hour": "bigint", "peak": "bigint", "peak_at": "bigint"}
