"""Balanced shards by consistent hashing with bounded loads.

Shards own points on a ring, several each. A row goes to the shard of the next
point clockwise from its own hash; if that shard is full, it continues to the
next one with room. With capacities that add up to the number of rows, row
counts of shards differ by one at most, and a changed number of shards still
leaves most rows where they were.

Which rows overflow is decided for whole arcs between points, from counts of
rows; each row then only needs its rank within its arc.
"""

from __future__ import annotations

import json
from collections import deque
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm import texts
from reelwise.settings import new_work_dir

SHARDS = 8
POINTS = 64  # of each shard on the ring
# The ring has at least this many cells for every point. Ranks are taken within a cell.
CELLS_PER_POINT = 32
CELL_ROWS = 50_000


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(position, shard) of every point in clockwise order; positions have 63 bits."""
    def place(name: str) -> int:
        return int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "big") >> 1
    return sorted((place(f"{shard}/{point}"), shard) for shard in range(shards) for point in range(points))


def fill(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int]]:
    """(arc, shard, rows) such that every row finds a shard, the nearest clockwise with room.

    ``counts`` are the rows of each arc, ``owners`` the shard of the point that
    ends it, ``room`` the capacity of each shard; rows nearest to a point have
    precedence over those that overflowed from arcs before.
    """
    if sum(counts) > sum(room):
        raise ValueError("the shards have less room than there are rows")
    room, taken, over = list(room), [], deque()

    def put(arc: int, rows: int, shard: int) -> int:
        n = min(rows, room[shard])
        if n:
            room[shard] -= n
            taken.append((arc, shard, n))
        return rows - n

    left = [put(arc, rows, owners[arc]) for arc, rows in enumerate(counts)]
    for turn in (0, 1):
        for arc, shard in enumerate(owners):
            if turn == 0 and left[arc]:
                over.append((arc, left[arc]))
            while over and room[shard]:
                first, rows = over.popleft()
                if rest := put(first, rows, shard):
                    over.appendleft((first, rest))
    return taken


def assign(rows: DataFrame, key: str, shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """``rows`` with the columns ``shard`` and ``slot``, the place within the shard from 0 on.

    ``key`` names a column of evenly spread longs, best a hash of the row's id.
    Rows are expected to come from a stored table, as they are read twice.
    Rows with equal keys are ordered by their other columns.
    """
    spark = rows.sparkSession
    total = rows.count()
    bits = max(shards * points * CELLS_PER_POINT, total // CELL_ROWS).bit_length()
    placed = rows.withColumn("_at", F.shiftrightunsigned(key, 1)).withColumn("_cell", F.shiftright("_at", 63 - bits))
    tokens = [(position >> (63 - bits), shard) for position, shard in ring(shards, points)]
    ends = F.from_json(F.lit(json.dumps([token for token, _ in tokens])), "array<long>")
    cells = placed.groupBy("_cell").agg(F.count("*").alias("n")).withColumn(
        "_arc", (F.size(F.filter(ends, lambda end: end < F.col("_cell"))) % len(tokens)).cast("int"))
    path = f"{new_work_dir(spark, 'sharding')}/cells"
    cells.write.parquet(path)
    cells = spark.read.parquet(path)
    counts = {r["_arc"]: r.n for r in cells.groupBy("_arc").agg(F.sum("n").alias("n")).collect()}
    room = [total // shards + (shard < total % shards) for shard in range(shards)]

    spans, used, filled = [], [0] * len(tokens), [0] * shards
    for arc, shard, n in fill([counts.get(arc, 0) for arc in range(len(tokens))], [s for _, s in tokens], room):
        spans.append({"_arc": arc, "shard": shard, "_from": used[arc], "_to": used[arc] + n, "_slot": filled[shard]})
        used[arc] += n
        filled[shard] += n
    schema = "array<struct<_arc:int,shard:int,_from:long,_to:long,_slot:long>>"
    # A few spans for each point of the ring, however many rows there are.
    quota = F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(spans)), schema))))

    before = Window.partitionBy("_arc").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_cell").orderBy("_at", *[c for c in rows.columns if c != key])
    ranked = (placed.join(cells.select("_cell", "_arc", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")), "_cell")
              .withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1))
    found = ranked.join(quota, (ranked["_arc"] == quota["_arc"]) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to")))
    return found.select(*rows.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document and its place there; shards have equally many rows, or one more.

    A document without an id is placed by its text. A null text has size 1 and
    the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    slim = texts.read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("point"))
    path = f"{new_work_dir(spark, 'sharding')}/documents"
    slim.write.parquet(path)
    placed = assign(spark.read.parquet(path), "point", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
