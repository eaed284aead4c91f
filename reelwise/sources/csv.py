"""Delimited-text readers: by header name, by position, and typed with skipped lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.operators.validation import parsed_duration


def read_catalog_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Catalog export read by header name: ``id string, duration bigint``.

    Column order in the file does not matter. Fields use double quotes with
    inner quotes doubled. An empty id is null; the duration is integer text
    with surrounding spaces ignored, otherwise null. A missing file raises.
    ``multi_line`` allows quoted newlines at the cost of one task per file.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.select(
        F.when(F.col("id") != "", F.col("id")).alias("id"),
        parsed_duration(F.col("duration")).alias("duration"),
    )


def read_positional_csv(
    spark: SparkSession, path: str, columns: T.StructType, header: bool = True
) -> DataFrame:
    """Name the first ``len(columns)`` fields by position; further fields are dropped.

    The header line (if any) is skipped but not used for names. Empty fields
    are null.
    """
    return (
        spark.read.schema(columns)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_typed_text(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    quote: str = '"',
    skip_lines: int = 1,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    time_zone: str = "UTC",
) -> DataFrame:
    """Typed read of delimited text after skipping ``skip_lines`` leading lines per file.

    With at most one skipped line this is the CSV reader's header handling.
    More lines are skipped without a single-task scan: every line is read
    with its file and split start; lines of a file's first split are numbered
    by their position in that split, and the first ``skip_lines`` are dropped.
    The rest is parsed with ``from_csv`` under the declared schema.
    """
    options = {
        "sep": sep,
        "quote": quote,
        "timestampFormat": timestamp_format,
        "timeZone": time_zone,
    }
    if skip_lines <= 1:
        return spark.read.schema(schema).options(**options).option("header", skip_lines == 1).csv(path)

    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # a split is read in order by one task, so within a file's first split the
    # position order is the line order; only those rows are numbered per file
    from pyspark.sql import Window

    head = lines.where(F.col("_start") == 0).withColumn(
        "_line", F.row_number().over(Window.partitionBy("_file").orderBy("_pos"))
    )
    body = head.where(F.col("_line") > skip_lines).select("value").unionByName(
        lines.where(F.col("_start") > 0).select("value")
    )
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return body.select(F.from_csv(F.col("value"), ddl, options).alias("r")).select("r.*")
