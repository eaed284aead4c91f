"""Player-message decoding, validation, ingest (batch and stream) and publishing."""

from __future__ import annotations

import datetime
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from reelwise.plans import ingesting
from reelwise.sources.tables import PLAYBACK_MESSAGES
from reelwise.streaming import ingest
from reelwise.streaming import watch_time as streaming_watch_time
from reelwise.operators.engagement import watch_time
from tests.oracle import assert_same_rows, duckdb_over

_INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_MISSING = object()


def _whole(v):
    """Python reading of 'a whole number': int, integer text, or float cut to zero."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v) or abs(v) >= 2**63:
            return None
        return int(v)
    if isinstance(v, str) and _INT_TEXT.match(v):
        n = int(v.strip())
        return n if -(2**63) <= n < 2**63 else None
    return None


def brute_force(value: bytes | None):
    """(valid, movie_id, frame_time, type, timestamp) by plain Python rules."""
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except Exception:
        return (False, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None)
    mid = obj.get("movie_id", _MISSING)
    movie = mid if isinstance(mid, str) else (str(mid) if isinstance(mid, int) and not isinstance(mid, bool) else None)
    ft_raw = obj.get("frame_time", _MISSING)
    frame = None if ft_raw is _MISSING else _whole(ft_raw)
    event = obj.get("event", _MISSING)
    etype = ets = None
    ok = movie is not None and frame is not None and frame >= 0 and isinstance(event, dict)
    if isinstance(event, dict):
        t = event.get("type", _MISSING)
        if t is not _MISSING:
            etype = t if isinstance(t, str) else None
            ok = ok and t in ("starting", "stopped", "viewed")
        ts = event.get("timestamp", _MISSING)
        if ts is not _MISSING:
            ets = _whole(ts)
            ok = ok and ets is not None
    return (ok, movie, frame, etype, ets)


def test_validation_matches_brute_force(spark, sf001):
    msgs = spark.read.schema(PLAYBACK_MESSAGES).parquet(f"{sf001}/playback_messages.parquet")
    checked = ingest.validate_messages(msgs).join(ingest.decode_messages(msgs), ["topic", "partition", "offset"])
    raw = {(r.topic, r.partition, r.offset): bytes(r.value) if r.value is not None else None
           for r in msgs.select("topic", "partition", "offset", "value").collect()}
    mismatches = []
    for r in checked.collect():
        want = brute_force(raw[(r.topic, r.partition, r.offset)])
        got = (r.valid, r.movie_id, r.frame_time, r.event_type, r.event_timestamp)
        if got != want:
            mismatches.append((raw[(r.topic, r.partition, r.offset)][:200], got, want))
    assert not mismatches, mismatches[:5]


# Message values made up for the test.
CASES = [
    ('{"movie_id":"m","frame_time":0,"event":{"type":"starting","timestamp":1}}', True),
    ('{"movie_id":"m","frame_time":5,"event":{}}', True),
    ('{"movie_id":7,"frame_time":"12","event":{},"extra":1}', True),
    ('{"movie_id":"m","frame_time":-1,"event":{}}', False),
    ('{"movie_id":"m","frame_time":5}', False),
    ('{"movie_id":"m","frame_time":5,"event":{"type":"paused"}}', False),
    ('{"movie_id":"m","frame_time":5,"event":{"type":null}}', False),
    ('{bad', False),
    ('{"movie_id":"m","frame_time":12.7,"event":{"type":"Stopped"}}', False),
    ('{"movie_id":1.5,"frame_time":1,"event":{}}', False),
    ('{"movie_id":"m","frame_time":"12.5","event":{}}', False),
    ('[{"movie_id":"m","frame_time":1,"event":{}}]', False),
    ('{"movie_id":"m","frame_time":1,"event":null}', False),
    ('{"movie_id":"m","frame_time":1,"event":{}} x', False),
    ('{"movie_id":"m","frame_time":1,"event":{}}] x', False),
    ('{"movie_id":"m","frame_time":1,"event":{}}, 1', False),
    (' \n{"movie_id":12345678901234567890123456789012345678901234,"frame_time":1,"event":{}}\n', True),
    ('null', False),
]


def _messages(spark, values, keys=None):
    ts = datetime.datetime(2024, 3, 1, 12, 0, 0, tzinfo=datetime.timezone.utc)
    rows = [("movie_frame", 0, i, ts, (keys[i] if keys else b"user-%d" % i),
             v.encode("utf-8") if isinstance(v, str) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PLAYBACK_MESSAGES)


def test_validation_hand_cases(spark):
    msgs = _messages(spark, [v for v, _ in CASES] + [b"\xc3\x28", b""])
    got = {r.offset: r.valid for r in ingest.validate_messages(msgs).collect()}
    for i, (_, ok) in enumerate(CASES):
        assert got[i] == ok == brute_force(CASES[i][0].encode())[0], CASES[i]
    assert got[len(CASES)] is False and got[len(CASES) + 1] is False


def test_defaults_applied_after_checks(spark):
    now = F.lit(datetime.datetime(2024, 3, 31, 22, 30, 5, tzinfo=datetime.timezone.utc)).cast("timestamp")
    msgs = _messages(spark, ['{"movie_id":7,"frame_time":"12","event":{}}'], keys=[None])
    rows, rejected = ingest.to_event_rows(msgs, now)
    r = rows.collect()[0]
    assert (r.user_id, r.movie_id, r.frame_time, r.event_type) == ("", "7", 12, "viewed")
    assert r.event_timestamp == int(datetime.datetime(2024, 3, 31, 22, 30, 5, tzinfo=datetime.timezone.utc).timestamp())
    assert r.day == 20240401  # after 21:00 UTC it is the next day in Moscow
    assert rejected.count() == 0


def test_time_columns_match_sql(spark, sf001):
    assert_same_rows(ingesting.event_time_columns(spark, sf001), duckdb_over(sf001),
                     ingesting.EVENT_TIME_COLUMNS_SQL)


def test_batch_ingest_rerun_adds_nothing(spark, sf001, tmp_path):
    msgs = spark.read.schema(PLAYBACK_MESSAGES).parquet(f"{sf001}/playback_messages.parquet")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    ingest.load_batch(spark, msgs, table, quarantine)
    first = ingest.read_event_table(spark, table).count()
    ingest.load_batch(spark, msgs, table, quarantine)
    assert ingest.read_event_table(spark, table).count() == first
    valid = ingest.validate_messages(msgs).where("valid").count()
    assert first == valid


def test_stream_equals_batch_across_restarts(spark, sf001, tmp_path):
    msgs = spark.read.schema(PLAYBACK_MESSAGES).parquet(f"{sf001}/playback_messages.parquet")
    topic = str(tmp_path / "topic")
    parts = msgs.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.parquet(topic, mode="append")
    table, quarantine, ck = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck")

    def run():
        stream = ingest.read_topic_stream(spark, topic, options={"maxFilesPerTrigger": 2})
        ingest.run_until_caught_up([ingest.start_stream_ingest(stream, table, quarantine, ck, available_now=True)])

    run()
    run()  # a restart with nothing new adds nothing
    parts[1].write.parquet(topic, mode="append")
    run()
    streamed = ingest.read_event_table(spark, table)
    batch, _ = ingest.to_event_rows(msgs)
    cols = ["id", "user_id", "movie_id", "frame_time", "event_type"]
    assert streamed.count() == batch.count()
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert spark.read.parquet(quarantine).count() == msgs.count() - batch.count()


def test_stream_watch_time_equals_batch(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/movie_frame.parquet")
    source = str(tmp_path / "events")
    for i, part in enumerate(events.randomSplit([0.3, 0.3, 0.4], seed=5)):
        part.write.parquet(source, mode="append")
    table, ck = str(tmp_path / "wt"), str(tmp_path / "ck")
    for _ in range(2):
        stream = streaming_watch_time.read_event_stream(spark, source, {"maxFilesPerTrigger": 1})
        q = streaming_watch_time.start(stream, table, ck, available_now=True, compact_every=2)
        q.awaitTermination()
    assert streaming_watch_time.latest_snapshot(spark, table) is not None
    got = streaming_watch_time.current_watch_time(spark, table)
    want = watch_time(events)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_publish_then_ingest_gives_back_rows(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/movie_frame.parquet").where(
        F.col("event_type").isin("starting", "stopped", "viewed") & (F.col("frame_time") >= 0))
    msgs = ingesting.to_messages(events).withColumn("topic", F.lit("movie_frame")).withColumn(
        "partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id()).withColumn(
        "timestamp", F.current_timestamp())
    rows, rejected = ingest.to_event_rows(msgs.select(*PLAYBACK_MESSAGES.fieldNames()))
    cols = ["user_id", "movie_id", "frame_time", "event_type", "event_timestamp"]
    assert rejected.count() == 0
    assert rows.select(cols).exceptAll(events.select(cols)).count() == 0
    assert events.select(cols).exceptAll(rows.select(cols)).count() == 0


def test_message_json_is_compact_and_ordered(spark):
    df = spark.createDataFrame([("u", "фильм \"x\"", 5, "viewed", 9)],
                               "user_id string, movie_id string, frame_time long, event_type string, event_timestamp long")
    r = ingesting.to_messages(df).collect()[0]
    assert bytes(r.value).decode("utf-8") == '{"movie_id":"фильм \\"x\\"","frame_time":5,"event":{"type":"viewed","timestamp":9}}'
    assert bytes(r.key) == b"u"


@pytest.mark.parametrize("job,sql", [
    (ingesting.event_json_decode, ingesting.EVENT_JSON_DECODE_SQL),
    (ingesting.event_validate, ingesting.EVENT_VALIDATE_SQL),
])
def test_decode_and_validate_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql)


def test_publish_matches_sql(spark, sf001):
    got = sorted((bytes(r.key), bytes(r.value)) for r in ingesting.event_topic_publish(spark, sf001).collect())
    want = sorted((bytes(k), bytes(v)) for k, v in duckdb_over(sf001).execute(ingesting.EVENT_TOPIC_PUBLISH_SQL).fetchall())
    assert got == want


def test_batch_ingest_recovers_from_an_uncommitted_load(spark, sf001, tmp_path):
    msgs = spark.read.schema(PLAYBACK_MESSAGES).parquet(f"{sf001}/playback_messages.parquet")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    now = F.lit(datetime.datetime(2024, 4, 2, 10, 0, 0, tzinfo=datetime.timezone.utc)).cast("timestamp")
    # a load that wrote its intent and part of its rows, then stopped before committing
    spark.createDataFrame([("crashed", "intent", 20240402)], ingest.LOAD_LOG) \
        .write.mode("append").json(f"{table}/_loads")
    rows, _ = ingest.to_event_rows(msgs.where("offset % 2 = 0"), now)
    rows.select(*ingest.EVENT_COLUMNS).write.mode("append").partitionBy("day").parquet(table)
    ingest.load_batch(spark, msgs, table, quarantine, now)
    loaded = ingest.read_event_table(spark, table)
    valid = ingest.validate_messages(msgs).where("valid").count()
    assert loaded.count() == valid
    assert loaded.select("id").distinct().count() == valid
    ingest.load_batch(spark, msgs, table, quarantine, now)
    assert ingest.read_event_table(spark, table).count() == valid


def test_batch_ingest_takes_parts_in_any_order(spark, sf0001, tmp_path):
    msgs = spark.read.schema(PLAYBACK_MESSAGES).parquet(f"{sf0001}/playback_messages.parquet")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    for part in (msgs.where("offset % 10 > 6"), msgs.where("offset % 2 = 0"), msgs, msgs.limit(0), msgs):
        ingest.load_batch(spark, part, table, quarantine)
    loaded = ingest.read_event_table(spark, table)
    valid = ingest.validate_messages(msgs).where("valid").count()
    assert loaded.count() == valid == loaded.select("id").distinct().count()
    assert spark.read.parquet(quarantine).count() == msgs.count() - valid
    log = spark.read.schema(ingest.LOAD_LOG).json(f"{table}/_loads")
    assert log.where("status = 'committed'").select("load_id").distinct().count() == 5


def test_repeated_members_and_fractions(spark):
    # made-up messages
    values = ['{"movie_id": "a", "movie_id": "b", "frame_time": 1, "event": {}}', '{"movie_id": 1.0, "frame_time": 1, "event": {}}',
              '{"movie_id": 17, "frame_time": 1, "event": {}}']
    msgs = spark.createDataFrame([("t", 0, i, None, None, bytearray(v.encode())) for i, v in enumerate(values)], PLAYBACK_MESSAGES)
    rows = {r.offset: (r.movie_id, list(r.errors)) for r in ingest.with_checks(msgs).withColumnRenamed("_movie_id", "movie_id").collect()}
    assert rows == {0: ("b", []), 1: (None, ["movie_id is not a string or integer"]), 2: ("17", [])}


def test_a_repeated_micro_batch_replaces_its_rows(spark, sf0001, tmp_path):
    msgs = spark.read.schema(PLAYBACK_MESSAGES).parquet(f"{sf0001}/playback_messages.parquet")
    topic, ck = str(tmp_path / "topic"), tmp_path / "ck"
    msgs.repartition(4).write.parquet(topic)
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")

    def run():
        stream = ingest.read_topic_stream(spark, topic, options={"maxFilesPerTrigger": 1})
        ingest.run_until_caught_up([ingest.start_stream_ingest(stream, table, quarantine, str(ck), available_now=True)])
        return sorted(map(tuple, ingest.read_event_table(spark, table).collect())), spark.read.parquet(quarantine).count()

    first = run()
    assert len(first[0]) + first[1] == msgs.count()
    # as if the query had stopped after writing its last batch, before noting that it was done
    for name in ("3", ".3.crc"):
        (ck / "commits" / name).unlink()
    assert run() == first


def test_loaded_offsets_are_few_intervals(spark, sf0001, tmp_path, monkeypatch):
    from reelwise.operators import intervals
    from reelwise.sources.tables import read_stage

    monkeypatch.setattr(intervals, "BLOCK_OFFSETS", 7)
    msgs = spark.read.schema(PLAYBACK_MESSAGES).parquet(f"{sf0001}/playback_messages.parquet")
    table = str(tmp_path / "t")

    def stored():
        return {tuple(r) for r in read_stage(spark, f"{table}/_offsets", intervals.INTERVALS).collect()}

    def expected(rows):
        taken, found = {tuple(r) for r in rows.select("topic", "partition", "offset").collect()}, set()
        for topic, partition, first in taken:
            if (topic, partition, first - 1) not in taken:
                last = first
                while (topic, partition, last + 1) in taken:
                    last += 1
                found.add((topic, partition, first, last))
        return found

    ingest.load_batch(spark, msgs.where("offset % 5 <> 0"), table, str(tmp_path / "q"))
    assert stored() == expected(msgs.where("offset % 5 <> 0"))
    ingest.load_batch(spark, msgs, table, str(tmp_path / "q"))
    assert stored() == expected(msgs)


def _message_table(spark, tmp_path):
    """A tables folder whose topic is stored in three part files; the messages are made up for this test."""
    value = F.concat(F.lit('{"movie_id": "'), (F.col("id") % 5).cast("string"), F.lit('", "frame_time": 7, "event": {"timestamp": 1709290000}}'))
    rows = spark.range(0, 60, 1, 3).select(
        F.lit("movie_frame").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(1709290000)).alias("timestamp"),
        F.encode(F.col("id").cast("string"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))
    rows.write.parquet(f"{tmp_path}/playback_messages.parquet")
    return str(tmp_path)


def test_stream_reads_a_topic_of_several_files(spark, tmp_path):
    got = ingesting.playback_stream_ingest(spark, _message_table(spark, tmp_path))
    assert sorted(int(r.user_id) for r in got.collect()) == list(range(60))


def test_watch_time_stream_reads_a_table_of_several_files(spark, tmp_path):
    spark.range(0, 60, 1, 3).select(
        F.col("id").cast("string").alias("id"), (F.col("id") % 20).cast("string").alias("user_id"), F.lit("m").alias("movie_id"),
        F.col("id").alias("frame_time"), F.lit("stopped").alias("event_type"), F.lit(1709290000).cast("long").alias("event_timestamp"),
        F.timestamp_seconds(F.lit(1709290000)).alias("created_at")).write.parquet(f"{tmp_path}/movie_frame.parquet")
    got = {int(r.user_id): r.metric for r in ingesting.stream_watch_time(spark, str(tmp_path)).collect()}
    assert got == {user: 3 * user + 60.0 for user in range(20)}


def test_hourly_chart_reads_a_topic_of_several_files(spark, tmp_path):
    got = ingesting.hourly_top_movies(spark, _message_table(spark, tmp_path)).collect()
    assert sorted((r.rank, r.viewers) for r in got) == [(rank, 12) for rank in range(1, 6)]
