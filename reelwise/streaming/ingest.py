"""Player messages -> day-partitioned event table, as a stream or a batch.

One transform, :func:`to_event_rows`, serves both paths:

1. validate each message (rules in :func:`reelwise.functions.events.with_message_checks`);
2. only then apply defaults (type ``viewed``, timestamp = ingest time);
3. flatten: key -> ``user_id``, ``event.*`` -> ``event_type, event_timestamp``;
4. add ``id`` (UUIDv5 of the message's topic/partition/offset, so a replay
   of the same message gets the same id), ``created_at`` (ingest time,
   whole seconds) and ``day`` (yyyymmdd of ``created_at`` in the partition zone).

Rejected messages keep their position and the list of broken rules and go
to a quarantine folder.

The streaming path is one Structured Streaming query that reads the topic once
and writes both outputs. Each micro-batch has folders of its own, so a batch that
is repeated after a restart replaces what it wrote before. The batch path stores
which offsets it has loaded, as intervals, for the same effect.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelwise.functions import events as ev
from reelwise.functions.ids import uuid5
from reelwise.operators import intervals
from reelwise.settings import DEFAULT_EVENT_TYPE, PARTITION_ZONE
from reelwise.sources.tables import EVENT_TABLE, PLAYBACK_MESSAGES, if_stored, read_stage, write_stage

EVENT_COLUMNS = [f.name for f in EVENT_TABLE.fields]


def ingest_clock() -> Column:
    """Ingest time in whole seconds (fixed for one query or micro-batch)."""
    return F.date_trunc("second", F.current_timestamp())


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable event id derived from the message position."""
    return uuid5(F.concat_ws("/", topic, partition.cast("string"), offset.cast("string")))


def with_checks(messages: DataFrame) -> DataFrame:
    """Messages plus ``errors`` (empty when valid) and the typed members."""
    return ev.with_message_checks(messages)


def to_event_rows(
    messages: DataFrame, now: Column | None = None, zone: str = PARTITION_ZONE,
    checked: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(event rows, rejected messages) from raw player messages.

    ``checked`` may pass in ``with_checks(messages)`` computed (and kept)
    by the caller.
    """
    now = ingest_clock() if now is None else now
    checked = with_checks(messages) if checked is None else checked
    valid = checked.where(F.size("errors") == 0)
    created = F.date_trunc("second", now)
    rows = valid.select(
        message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("id"),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("user_id"),
        F.col("_movie_id").alias("movie_id"),
        F.col("_frame_time").alias("frame_time"),
        F.coalesce(F.col("_event_type"), F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        F.coalesce(F.col("_event_timestamp"), ev.epoch_seconds(created)).alias("event_timestamp"),
        created.alias("created_at"),
        ev.day_key(created, zone).alias("day"),
    )
    rejected = checked.where(F.size("errors") > 0).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "errors"
    )
    return rows, rejected


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed members of every message, null where absent or not convertible."""
    return with_checks(messages).select(
        "topic", "partition", "offset",
        F.col("_movie_id").alias("movie_id"),
        F.col("_frame_time").alias("frame_time"),
        F.col("_event_type").alias("event_type"),
        F.col("_event_timestamp").alias("event_timestamp"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, valid, errors`` for every message."""
    return with_checks(messages).select(
        "topic", "partition", "offset", (F.size("errors") == 0).alias("valid"), "errors"
    )


# ------------------------------------------------------------------ batch


LOAD_LOG = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("day", T.IntegerType()),
])


def load_batch(
    spark: SparkSession,
    messages: DataFrame,
    table_path: str,
    quarantine_path: str,
    now: Column | None = None,
    zone: str = PARTITION_ZONE,
) -> None:
    """Append valid messages not yet loaded to the event table; quarantine the rest.

    A load may bring any part of the topic, in any order. The offsets taken are
    stored next to the table as intervals (``_offsets``, hidden from its readers),
    a few for each topic partition once its gaps are filled. Messages inside them
    are skipped, so reruns add nothing and no message is lost.

    A load log (``_loads``) records an intent before writing and a commit
    afterwards. If an earlier load wrote rows but failed before it committed,
    its rows are found by an anti join on ``id`` limited to that load's day
    partitions; the next load that commits closes it. Loads into one table are
    expected to run one after another.

    The ingest time is evaluated once, so all rows of a load share it.
    """
    root = table_path.rstrip("/")
    log_path, offsets_path = f"{root}/_loads", f"{root}/_offsets"
    clock = ingest_clock() if now is None else F.date_trunc("second", now)
    stamp = spark.range(1).select(clock.alias("t"), ev.day_key(clock, zone).alias("d")).first()
    created = F.lit(stamp["t"]).cast("timestamp")

    log = if_stored(lambda: spark.read.schema(LOAD_LOG).json(log_path))
    open_loads = []
    if log is not None:
        done = log.where(F.col("status") == "committed").select("load_id")
        open_loads = log.where(F.col("status") == "intent").join(done, "load_id", "left_anti").collect()
    loaded = if_stored(lambda: read_stage(spark, offsets_path, intervals.INTERVALS))
    fresh = messages if loaded is None else intervals.outside(messages, loaded)

    load_id = uuid.uuid4().hex

    def record(status: str, load_ids: list[str]) -> None:
        ids = F.explode(F.array(*map(F.lit, load_ids)))
        spark.range(1).select(ids.alias("load_id"), F.lit(status).alias("status"), F.lit(stamp["d"]).cast("int").alias("day")
                              ).write.mode("append").json(log_path)

    record("intent", [load_id])
    checked = with_checks(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    rows, rejected = to_event_rows(fresh, created, zone, checked=checked)
    if open_loads:
        table = if_stored(lambda: spark.read.schema(EVENT_TABLE).parquet(table_path))
        if table is not None:
            written = table.where(F.col("day").isin(sorted({r["day"] for r in open_loads})))
            rows = rows.join(written.select("id"), "id", "left_anti")
    # files sorted by id inside each day give row groups tight id ranges,
    # so lookups by id skip most of them (a local sort, no shuffle)
    (
        rows.select(*EVENT_COLUMNS).sortWithinPartitions("day", "id")
        .write.mode("append").partitionBy("day").parquet(table_path)
    )
    rejected.write.mode("append").parquet(quarantine_path)
    taken = intervals.of_positions(checked)
    write_stage(intervals.merged(taken if loaded is None else taken.unionByName(loaded)), offsets_path)
    record("committed", [load_id, *(r["load_id"] for r in open_loads)])
    checked.unpersist()


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(EVENT_TABLE).parquet(table_path).select(*EVENT_COLUMNS)


# ----------------------------------------------------------------- stream


def read_topic_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """A streaming DataFrame with the topic columns ``topic, partition, offset,
    timestamp, key, value``.

    ``fmt="kafka"`` reads a real topic (``options`` carries
    ``kafka.bootstrap.servers`` and ``subscribe``); any file format reads a
    folder of files with the same columns, which is how tests and replays feed
    the same query.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(PLAYBACK_MESSAGES)
        return reader.load(source)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")


def start_stream_ingest(
    messages: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    zone: str = PARTITION_ZONE,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest query: valid rows to the table, rejects to quarantine.

    Restarting with the same paths resumes after the last finished micro-batch. One
    that was broken off is repeated with the same messages and the same ingest time,
    and replaces its own folders in both outputs (``batch_id=<n>``, below each day in
    the event table).
    """
    # the clock is part of the stream, which repeats it along with a batch
    clocked = messages.withColumn("_clock", ingest_clock())

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = with_checks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        rows, rejected = to_event_rows(batch, F.col("_clock"), zone, checked=checked)
        (
            rows.select(*EVENT_COLUMNS, F.lit(batch_id).alias("batch_id")).sortWithinPartitions("day", "id")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(table_path)
        )
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        checked.unpersist()

    writer = clocked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
