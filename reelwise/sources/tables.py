"""Declared schemas and Parquet stage readers/writers.

Every stage is read with an explicit schema, so a changed or corrupt upstream
file fails fast instead of silently changing types, and Spark never has to
infer a schema by listing footers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelwise.settings import table_path

MOVIE_FRAME = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("frame_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

EVENT_TABLE = T.StructType(MOVIE_FRAME.fields + [T.StructField("day", T.IntegerType())])

PLAYBACK_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

MOVIE_METADATA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

VIEWS_PROGRESS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("movie_frame", T.LongType()),
    T.StructField("created", T.TimestampType()),
])

RECOMMENDATION_HISTORY = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movies_id", T.ArrayType(T.StringType())),
    T.StructField("published_at", T.TimestampType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

PRECOMPUTED_RECS = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movies_id", T.StringType()),
])

# Stage outputs of the recommendation run.
WATCH_METRIC = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("metric", T.DoubleType()),
])

METADATA_STAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("duration", T.LongType()),
])

SCHEMAS = {
    "movie_frame": MOVIE_FRAME,
    "playback_messages": PLAYBACK_MESSAGES,
    "movie_metadata": MOVIE_METADATA,
    "ratings": RATINGS,
    "views_progress": VIEWS_PROGRESS,
    "recommendation_history": RECOMMENDATION_HISTORY,
    "lookup_requests": LOOKUP_REQUESTS,
    "precomputed_recs": PRECOMPUTED_RECS,
}


# Snapshots of a stage are folders numbered from 1.
_SNAPSHOT = "snapshot-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from a folder of Parquet tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """What a file stream reads to get one of the project's tables.

    A table is one file or a folder of part files. As a pattern, the name matches
    both; a stream can't take the plain path of a single file.
    """
    return table_path(data_dir, name).removesuffix(".parquet") + "[.]parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a small-partitioned input over the cluster before per-row work.

    A table stored as one large Parquet row group is read by a single task.
    When the input has fewer partitions than the cluster has cores, rows are
    dealt round-robin to ``defaultParallelism`` partitions so that parsing
    and hashing run in parallel. Large inputs already arrive in many splits
    and are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def _snapshots(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the snapshots below ``path``, and whether each was written to its end."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [found.getPath().getName() for found in files.listStatus(folder)] if files.exists(folder) else []
    numbers = {int(name.removeprefix(_SNAPSHOT)): name for name in names if name.startswith(_SNAPSHOT)}
    return {number: files.exists(hadoop.Path(f"{path}/{name}/_SUCCESS")) for number, name in numbers.items()}


def read_stage(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The newest complete snapshot of a stage, with its declared schema."""
    whole = [number for number, complete in _snapshots(spark, path).items() if complete]
    return spark.read.schema(schema).parquet(f"{path}/{_SNAPSHOT}{max(whole, default=0)}")


def has_stage(spark: SparkSession, path: str) -> bool:
    """Whether a stage has a complete snapshot."""
    return any(_snapshots(spark, path).values())


def if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the stage's new snapshot, in one folder for each value of ``partition_by``.

    Every write gets a folder of its own, which readers turn to once it is
    complete. A failed run leaves the previous snapshot as it was, and a job that
    still reads that one isn't disturbed. Old snapshots stay until whoever owns the
    folder removes them.
    """
    number = max(_snapshots(df.sparkSession, path), default=0) + 1
    df.write.partitionBy(*partition_by).parquet(f"{path}/{_SNAPSHOT}{number}")


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected rows with their reasons for later inspection."""
    rejected.write.mode("append").parquet(path)
