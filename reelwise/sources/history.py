"""The recommendation history: an append-only table partitioned by run.

Each publish writes one run partition (``run_id=<n>``) with dynamic
partition overwrite: earlier runs are never touched, and a retry of the same
run replaces only that run's files, so retries add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movies_id", T.ArrayType(T.StringType())),
    T.StructField("run_id", T.LongType()),
])

EXPORT = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movies_id", T.StringType()),
])


_CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "nullValue": "\\N"}


def publish_run(lists: DataFrame, path: str, run_id: int) -> None:
    """Store ``user_id, movies_id`` rows as run ``run_id`` of the history."""
    (
        lists.select("user_id", "movies_id", F.lit(run_id).cast("long").alias("run_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history with its declared schema (``run_id`` stays bigint)."""
    return spark.read.schema(STORED).parquet(path)


def read_run(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """One run; the filter on the partition column prunes all other runs."""
    return read_history(spark, path).where(F.col("run_id") == run_id).select(
        "run_id", "user_id", "movies_id"
    )


def export_csv(history: DataFrame, path: str) -> None:
    """Write ``run_id, user_id, movies_id`` as CSV with a header and no index.

    Lists become compact JSON array text. Fields are quoted with double
    quotes and inner quotes doubled, as spreadsheet tools expect. Spaces and line
    breaks in ids stay as they are; a missing id is written as ``\\N``.
    """
    from reelwise.operators.lookup import list_to_text

    (
        history.select("run_id", "user_id", list_to_text(F.col("movies_id")).alias("movies_id"))
        .write.mode("overwrite")
        .options(**_CSV)
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported list file back with its declared types."""
    return (
        spark.read.schema(EXPORT)
        .options(**_CSV, multiLine=True)
        .csv(path)
    )
