"""Constants shared by every job and the helpers that find the working folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# The anonymous visitor; the popularity list is stored under this user id.
NIL_UUID = "00000000-0000-0000-0000-000000000000"

# Namespace of the name-based (version 5) UUIDs that replace non-UUID ids.
ID_NAMESPACE = "6ba7b816-9dad-11d1-80b4-00c04fd430c8"

# Event types a player may report.
EVENT_TYPES = ("starting", "stopped", "viewed")
DEFAULT_EVENT_TYPE = "viewed"

# Zone whose calendar day partitions the event table.
PARTITION_ZONE = "Europe/Moscow"

# Recommendation defaults.
TOP_N = 10
DEFAULT_SEED = 1001


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    Stage snapshots, sinks and stream checkpoints live below it so that every
    executor sees them. The setting belongs to the cluster; a job never invents
    a machine-local folder when it is missing.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster before running reelwise jobs"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/reelwise/{job}-{uuid.uuid4().hex[:12]}"


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Where tuning results for the tables in ``data_dir`` are kept.

    Stable across runs (unlike :func:`new_work_dir`), so a later training run
    on the same tables finds the parameters a tuning run stored.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/reelwise/models/{key}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def cluster_settings(input_bytes: int, total_cores: int,
                     partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` on ``total_cores``.

    Pass them to ``SparkSession.builder.config(map=...)``. Shuffles start with
    about one partition per ``partition_bytes`` of input, and at least two waves
    of tasks. Adaptive execution then coalesces
    small partitions, splits skewed join partitions and turns joins with a
    small measured side into broadcasts.
    Streaming state lives in RocksDB so that per-pair watch-time state can
    exceed executor memory.
    """
    by_size = -(-input_bytes // partition_bytes)
    shuffle_partitions = max(2 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
