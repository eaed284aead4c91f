"""Report tables in the Spark SQL catalog: create, truncate, load, drop.

Repeated benchmark loads must not pile up, so a load can empty its target
first. Tables are managed tables of a database whose location is given by
the caller (a shared folder), which is what makes ``TRUNCATE TABLE`` and
``DROP TABLE`` legal and keeps the data where the cluster can reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SQL_TYPES = {
    T.LongType: "BIGINT",
    T.IntegerType: "INT",
    T.DoubleType: "DOUBLE",
    T.StringType: "STRING",
    T.TimestampType: "TIMESTAMP",
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {_SQL_TYPES[type(f.dataType)]}" for f in schema.fields)


def ensure_table(spark: SparkSession, database: str, table: str, schema: T.StructType,
                 location: str) -> str:
    """Create the database (at ``location``) and the table if absent; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet")
    return name


def truncate(spark: SparkSession, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {name}")


def drop(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def next_id(spark: SparkSession, database: str, table: str) -> int:
    """One more than the largest ``id`` of a report table; 0 if it is absent or empty."""
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(name):
        return 0
    largest = spark.table(name).agg(F.max("id")).first()[0]
    return 0 if largest is None else largest + 1


def load(
    spark: SparkSession,
    rows: DataFrame,
    database: str,
    table: str,
    location: str,
    truncate_first: bool = False,
    batch_size: int = 5_000_000,
) -> DataFrame:
    """Create the target if needed, optionally empty it, then append ``rows``.

    Rows are written by column name; ``batch_size`` caps the rows per output
    file, the file-table analogue of an insert batch. Returns the table.
    """
    name = ensure_table(spark, database, table, rows.schema, location)
    if truncate_first:
        truncate(spark, name)
    target_cols = spark.table(name).columns
    (
        rows.select(*target_cols)
        .write.option("maxRecordsPerFile", batch_size)
        .insertInto(name, overwrite=False)
    )
    return spark.table(name)
