"""Ingest jobs: decode, validate, publish and load player messages; derive time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions import events as ev
from reelwise.operators import sessions
from reelwise.settings import PARTITION_ZONE, new_work_dir
from reelwise.sources.tables import read_table, spread, stream_path
from reelwise.streaming import chart, ingest
from reelwise.streaming import watch_time as streaming_watch_time

EVENT_TIME_COLUMNS_SQL = """
SELECT id, CAST(floor(epoch(created_at)) AS BIGINT) AS created_epoch,
       CAST(strftime(created_at AT TIME ZONE 'Europe/Moscow', '%Y%m%d') AS INTEGER) AS day
FROM movie_frame
"""


def _whole_sql(p: str) -> str:
    """SQL for a whole-number member: integer, integer text, or number cut toward zero."""
    return (
        f"CASE WHEN {p}_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({p}_s AS BIGINT) "
        f"WHEN {p}_t = 'DOUBLE' THEN TRY_CAST(trunc(CAST({p}_s AS DOUBLE)) AS BIGINT) "
        f"WHEN {p}_t = 'VARCHAR' AND regexp_matches({p}_s, '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(trim({p}_s) AS BIGINT) END"
    )


_MESSAGE_MEMBERS_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", try(decode(value)) AS t FROM playback_messages),
j AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t END AS js FROM m),
ty AS (
  SELECT *, json_type(js) AS top_t,
         json_type(js, '$.movie_id') AS mid_t, json_extract_string(js, '$.movie_id') AS mid_s,
         json_type(js, '$.frame_time') AS ft_t, json_extract_string(js, '$.frame_time') AS ft_s,
         json_type(js, '$.event') AS ev_t,
         json_type(js, '$.event.type') AS et_t, json_extract_string(js, '$.event.type') AS et_s,
         json_type(js, '$.event.timestamp') AS ets_t, json_extract_string(js, '$.event.timestamp') AS ets_s
  FROM j),
d AS (
  SELECT *, coalesce(top_t = 'OBJECT', false) AS obj,
         coalesce(top_t = 'OBJECT' AND ev_t = 'OBJECT', false) AS ev_obj,
         CASE WHEN top_t = 'OBJECT' AND mid_t IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN mid_s END AS movie_id,
         CASE WHEN top_t = 'OBJECT' THEN {_whole_sql('ft')} END AS frame_time,
         CASE WHEN top_t = 'OBJECT' AND ev_t = 'OBJECT' AND et_t = 'VARCHAR' THEN et_s END AS event_type,
         CASE WHEN top_t = 'OBJECT' AND ev_t = 'OBJECT' THEN {_whole_sql('ets')} END AS event_timestamp
  FROM ty)
"""

EVENT_JSON_DECODE_SQL = _MESSAGE_MEMBERS_SQL + """
SELECT topic, "partition", "offset", movie_id, frame_time, event_type, event_timestamp FROM d
"""

EVENT_VALIDATE_SQL = _MESSAGE_MEMBERS_SQL + """
, e AS (
  SELECT topic, "partition", "offset", list_filter([
    CASE WHEN t IS NULL THEN 'value is not UTF-8 text' END,
    CASE WHEN t IS NOT NULL AND js IS NULL THEN 'value is not JSON' END,
    CASE WHEN js IS NOT NULL AND NOT obj THEN 'value is not a JSON object' END,
    CASE WHEN obj AND mid_t IS NULL THEN 'movie_id is missing' END,
    CASE WHEN obj AND mid_t = 'NULL' THEN 'movie_id is null' END,
    CASE WHEN obj AND mid_t <> 'NULL' AND movie_id IS NULL THEN 'movie_id is not a string or integer' END,
    CASE WHEN obj AND ft_t IS NULL THEN 'frame_time is missing' END,
    CASE WHEN obj AND ft_t = 'NULL' THEN 'frame_time is null' END,
    CASE WHEN obj AND ft_t <> 'NULL' AND frame_time IS NULL THEN 'frame_time is not a whole number' END,
    CASE WHEN obj AND frame_time < 0 THEN 'frame_time is negative' END,
    CASE WHEN obj AND ev_t IS NULL THEN 'event is missing' END,
    CASE WHEN obj AND ev_t = 'NULL' THEN 'event is null' END,
    CASE WHEN obj AND ev_t IS NOT NULL AND ev_t <> 'NULL' AND NOT ev_obj THEN 'event is not an object' END,
    CASE WHEN ev_obj AND et_t = 'NULL' THEN 'event.type is null' END,
    CASE WHEN ev_obj AND et_t <> 'NULL' AND coalesce(event_type NOT IN ('starting', 'stopped', 'viewed'), true)
         THEN 'event.type is unknown' END,
    CASE WHEN ev_obj AND ets_t = 'NULL' THEN 'event.timestamp is null' END,
    CASE WHEN ev_obj AND ets_t <> 'NULL' AND event_timestamp IS NULL THEN 'event.timestamp is not a whole number' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM d)
SELECT topic, "partition", "offset", len(errors) = 0 AS valid, errors FROM e
"""

EVENT_TOPIC_PUBLISH_SQL = """
SELECT encode(user_id) AS key,
       encode(CAST(json_object('movie_id', movie_id, 'frame_time', frame_time,
                               'event', json_object('type', event_type, 'timestamp', event_timestamp))
                   AS VARCHAR)) AS value
FROM movie_frame
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "playback_messages"))


def event_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's JSON value as typed columns, without checks or defaults."""
    return ingest.decode_messages(_messages(spark, data_dir))


def event_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message marked valid or invalid, with the rules it breaks."""
    return ingest.validate_messages(_messages(spark, data_dir))


def time_columns(events: DataFrame, zone: str = PARTITION_ZONE) -> DataFrame:
    return events.select(
        "id",
        ev.epoch_seconds(F.col("created_at")).alias("created_epoch"),
        ev.day_key(F.col("created_at"), zone).alias("day"),
    )


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds and partition day of each event's ingest time."""
    return time_columns(read_table(spark, data_dir, "movie_frame"))


def to_messages(events: DataFrame) -> DataFrame:
    """Event rows as keyed JSON player messages (``key, value`` bytes)."""
    return events.select(
        F.encode(F.col("user_id"), "UTF-8").alias("key"),
        ev.encode_message_value(
            F.col("movie_id"), F.col("frame_time"), F.col("event_type"), F.col("event_timestamp")
        ).alias("value"),
    )


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                     options: dict | None = None) -> None:
    """Write messages to a topic (``fmt="kafka"`` with ``topic`` in options) or a folder."""
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)


def event_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table as player messages; returns the written messages."""
    target = f"{new_work_dir(spark, 'topic-publish')}/topic"
    publish_messages(to_messages(read_table(spark, data_dir, "movie_frame")), target)
    return spark.read.schema("key binary, value binary").parquet(target)


def playback_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole topic into a day-partitioned event table in one batch."""
    work = new_work_dir(spark, "batch-ingest")
    ingest.load_batch(spark, _messages(spark, data_dir), f"{work}/movie_frame", f"{work}/quarantine")
    return ingest.read_event_table(spark, f"{work}/movie_frame")


def playback_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the event table until caught up; returns the table."""
    work = new_work_dir(spark, "stream-ingest")
    stream = ingest.read_topic_stream(spark, stream_path(data_dir, "playback_messages"))
    query = ingest.start_stream_ingest(
        stream, f"{work}/movie_frame", f"{work}/quarantine", f"{work}/checkpoints",
        available_now=True,
    )
    ingest.run_until_caught_up([query])
    return ingest.read_event_table(spark, f"{work}/movie_frame")


def stream_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch time kept current by a streaming aggregation over the event table."""
    work = new_work_dir(spark, "stream-watch-time")
    events = streaming_watch_time.read_event_stream(spark, stream_path(data_dir, "movie_frame"))
    query = streaming_watch_time.start(events, f"{work}/watch_time", f"{work}/checkpoint",
                                       available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return streaming_watch_time.current_watch_time(spark, f"{work}/watch_time")


def hourly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the most viewers in every hour, from the topic read as a stream."""
    work = new_work_dir(spark, "hourly-top-movies")
    stream = ingest.read_topic_stream(spark, stream_path(data_dir, "playback_messages"))
    ingest.run_until_caught_up([chart.start(stream, f"{work}/chart", f"{work}/checkpoint")])
    return chart.current_charts(spark, f"{work}/chart")


def peak_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies played at the same time at the peak of every hour, to size the player service."""
    reports = chart.viewer_reports(spread(read_table(spark, data_dir, "playback_messages")))
    return sessions.peak_by_hour(sessions.viewing_sessions(reports))
