"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations that begin with the same turns share a path. Long unshared paths
are kept as one edge, and the trie is searched as a z-fast trie: every edge is
filed under the hash of one prefix, the one whose length is divisible by the
highest power of two on that edge. A binary search over such lengths finds the
edge where a conversation leaves the trie in few lookups, whatever its length.

Conversations are dealt to tasks in ascending order of their turns, so a task
holds all but two paths of its part of the trie alone: those of its first and its
last conversation. Only nodes on these paths are joined across tasks. A popular
opening, or a conversation with very many copies, is thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.settings import new_work_dir

# Characters of conversation ids that are handed on in one row, and rows that are given out at once.
ENDS_CHARS = 8192
ROWS_AT_ONCE = 20_000
_ROOT = bytes(16)
_FACTORS = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

_FIELDS = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
# Of nodes that other tasks may have too: hashes of the prefix and of the one before it, size of the last text, ids ending there.
_SHARED = pa.schema([*_FIELDS, ("node", pa.binary()), ("parent", pa.binary()), ("size", pa.int64()), ("part", pa.int32()),
                     ("chunk", pa.int32()), ("ends", pa.string())])


def gather(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the role and text of each conversation's turns, in their order.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. A turn without a
    number comes first; equal numbers follow the order of role and text. Null roles
    and texts are empty. Rows without a conversation are left out. The texts of one
    conversation are held together in memory.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(slots=True, eq=False)
class Edge:
    """Turns ``low + 1`` to ``high`` of ``path``, the prefix hashes of a conversation, and the node at their end."""

    low: int
    high: int
    path: list[bytes]
    sizes: list[int]
    above: Edge | None
    ends: list[int] = field(default_factory=list)
    shared: bool = False
    # Of the conversations through it, and of the edges below that no other task has.
    first: int = 2 ** 63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0


class Trie:
    """A z-fast trie over prefix hashes."""

    def __init__(self):
        self.root = Edge(0, 0, [_ROOT], [], None)
        self.edges = [self.root]
        self.handles: dict[bytes, Edge] = {}
        self.tops: dict[bytes, Edge] = {}  # by the first prefix on each edge

    def exit_edge(self, path: list[bytes]) -> Edge:
        """The last edge that ``path`` takes a turn of."""
        edge, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            else:
                edge, low = found, found.high
        # The handle of the last edge may lie beyond the turns it shares with the path.
        if edge.high < len(path) - 1 and path[edge.high] == edge.path[edge.high]:
            edge = self.tops.get(path[edge.high + 1], edge)
        return edge

    def _file(self, edge: Edge) -> None:
        self.handles[edge.path[fattest(edge.low, edge.high)]] = edge
        self.tops[edge.path[edge.low + 1]] = edge

    def insert(self, path: list[bytes], sizes: list[int], conv_id: int) -> Edge:
        """Add a conversation and return the edge it ends at."""
        edge, last = self.exit_edge(path), len(path) - 1
        low, high = edge.low, min(edge.high, last)
        while low < high:  # the turns that both share
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == edge.path[middle] else (low, middle - 1)
        if low < edge.high:
            upper = Edge(edge.low, low, edge.path, edge.sizes, edge.above)
            del self.handles[edge.path[fattest(edge.low, edge.high)]]
            edge.low, edge.above = low, upper
            self._file(edge)
            self._file(upper)
            self.edges.append(upper)
            edge = upper
        if low < last:
            edge = Edge(low, last, path, sizes, edge)
            self._file(edge)
            self.edges.append(edge)
        edge.ends.append(conv_id)
        return edge

    def sum_up(self, ends: list[Edge]) -> None:
        """Fill in what edges know of all below them. Those above ``ends`` are shared with other tasks."""
        for edge in ends:
            while edge is not None and not edge.shared:
                edge.shared, edge = True, edge.above
        for edge in sorted(self.edges, key=lambda e: -e.high):
            edge.n_convs += len(edge.ends)
            edge.first = min(edge.first, *edge.ends) if edge.ends else edge.first
            above = edge.above
            if above is not None:
                above.n_convs += edge.n_convs
                above.first = min(above.first, edge.first)
                if not edge.shared:
                    edge.n_leaves = edge.n_leaves or 1
                    above.n_children += 1
                    above.n_leaves += edge.n_leaves
                    above.saved += edge.saved + (edge.n_convs - 1) * sum(edge.sizes[edge.low:edge.high])


def _sha256(conv_ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


_NO_ENDS = _sha256([])


def _own_rows(edge: Edge) -> Iterator[tuple]:
    """A row for every node of an edge that no other task has."""
    saved, children, ends = edge.saved, edge.n_children, _sha256(edge.ends) if edge.ends else _NO_ENDS
    for depth in range(edge.high, edge.low, -1):
        saved += (edge.n_convs - 1) * edge.sizes[depth - 1]
        top = depth == edge.low + 1
        above = edge.path[edge.low] if top and edge.above.shared else None
        yield (edge.first, depth, edge.above.first if top else edge.first, edge.n_convs, children, edge.n_leaves, saved, ends,
               None, above, None, None, None, None)
        children, ends = 1, _NO_ENDS


def _shared_rows(edge: Edge, part: int, chars: int) -> Iterator[tuple]:
    """Rows for the nodes of an edge that other tasks may have; sums are of what hangs on the node here alone."""
    ids = ",".join(map(str, sorted(edge.ends)))
    for depth in range(edge.high, edge.low if edge.above else -1, -1):
        node, above = edge.path[depth], edge.path[depth - 1] if depth else None
        size = edge.sizes[depth - 1] if depth else 0
        own = (edge.n_convs, edge.n_children, edge.n_leaves, edge.saved) if depth == edge.high else (edge.n_convs, 0, 0, 0)
        yield edge.first, depth, None, *own, None, node, above, size, part, 0, ids[:chars] if depth == edge.high else ""
    for place in range(chars, len(ids), chars):
        yield (edge.first, edge.high, None, 0, 0, 0, 0, None, edge.path[edge.high], edge.path[edge.high - 1] if edge.high else None, 0, part,
               place // chars, ids[place:place + chars])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _prefixes(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes], list[int]]]:
    """(conversation, hashes of all its prefixes, sizes of its texts); the hash of a prefix depends on all turns in it."""
    lists = batch.column(1)
    ends = lists.offsets.to_numpy().astype(np.int64)
    turns = lists.values.slice(ends[0], ends[-1] - ends[0])
    ends -= ends[0]
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
    lanes = []
    for name, factor in zip("ab", _FACTORS):
        powers = np.multiply.accumulate(np.full(int(place.max(initial=0)) + 1, factor, np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(turns.field(name).to_numpy().view(np.uint64) * powers[place]))
        lanes.append(sums[1:] - np.repeat(sums[ends[:-1]], np.diff(ends)))
    hashes = np.stack(lanes, axis=1).view("V16").ravel().tolist() if len(turns) else []
    sizes = turns.field("size").to_pylist()
    for conv_id, low, high in zip(batch.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
        yield conv_id, [_ROOT, *hashes[low:high]], sizes[low:high]


def _grow(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[pa.RecordBatch]:
    """The nodes of the trie over the conversations of one task."""
    trie, first, last = Trie(), None, None
    for batch in batches:
        for conv_id, path, sizes in _prefixes(batch):
            last = trie.insert(path, sizes, conv_id)
            first = first or last
    if first is None:
        return
    # An edge that was split later still ends where its conversation does.
    trie.sum_up([first, last, trie.root])
    part = TaskContext.get().partitionId()
    yield from _batches((row for edge in trie.edges for row in (_shared_rows(edge, part, chars) if edge.shared else _own_rows(edge))), _SHARED)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that several tasks have, from rows sorted by node, task and chunk."""
    nodes = {}
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in (
        "node", "parent", "depth", "size", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "chunk"))))
    for node, own in groupby(rows, key=lambda row: row[0]):
        digest, comma, total = hashlib.sha256(), "", [0, 0, 0, 0]
        first, text_size = 2 ** 63 - 1, 0
        for _, parent, depth, size, conv_id, *counts, ends, chunk in own:
            first, text_size = min(first, conv_id), max(text_size, size)
            total = [a + b for a, b in zip(total, counts)]
            digest.update(((comma if chunk == 0 and ends else "") + ends).encode())
            comma = comma or ("," if ends else "")
        nodes[node] = [depth, parent, first, text_size, *total, digest.hexdigest()]
    for node, (depth, parent, _, size, n_convs, children, leaves, saved, _) in sorted(nodes.items(), key=lambda item: -item[1][0]):
        nodes[node][6] = leaves = leaves if children else 1
        nodes[node][7] = saved = saved + (n_convs - 1) * size
        if parent is not None:
            for place, more in (5, 1), (6, leaves), (7, saved):
                nodes[parent][place] += more
    yield from _batches(((first, depth, nodes[parent][2] if parent is not None else None, *counts, ends, node)
                         for node, (depth, parent, first, _, *counts, ends) in nodes.items()), pa.schema([*_FIELDS, ("node", pa.binary())]))


def nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of ``conversations`` (conv_id, turns), the empty one included.

    ``turns`` is an array of structs of ``role`` and ``text``, none of them null, as ``gather``
    returns it; ``conv_id`` is a unique long. Conversations without turns end at the
    root. An empty table has no nodes. Columns:

    * ``conv_id``: the smallest conversation that begins so; ``depth``: number of turns;
      both tell the node. ``parent_conv_id``: the same of the opening without its last turn.
    * ``n_convs``: conversations that begin so; ``n_children``: openings that are one turn
      longer; ``n_leaves``: openings from here on that nobody continues.
    * ``saved_tokens``: characters that needn't be stored or processed again from here
      on, as every turn of a shared opening counts once.
    * ``ends_sha256``: hash of the ids of the conversations that end here.
    """
    spark = conversations.sparkSession
    work = new_work_dir(spark, "conversation-trie")
    # Two hashes of each turn make 128 bits; the texts themselves aren't needed again.
    hashed = conversations.select(F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(
        F.xxhash64(t["role"], t["text"]).alias("a"), F.xxhash64(t["text"], t["role"]).alias("b"),
        F.length(t["text"]).cast("long").alias("size"))).alias("turns"))
    hashed.write.parquet(f"{work}/turns")
    hashed = spark.read.parquet(f"{work}/turns")
    kinds = ", ".join(f"{f.name} {kind}" for f, kind in zip(_SHARED, ["long"] * 7 + ["string", "binary", "binary", "long", "int", "int", "string"]))
    chars = ENDS_CHARS
    ordered = hashed.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    ordered.mapInArrow(lambda batches: _grow(batches, chars), kinds).write.parquet(f"{work}/parts")
    found = spark.read.parquet(f"{work}/parts")
    columns = _FIELDS.names
    # Two paths for each task of the step before, so a single task can hold them.
    kinds = ", ".join(kinds.split(", ")[:9])
    found.filter("node is not null").repartition(1).sortWithinPartitions("node", "part", "chunk").mapInArrow(_join, kinds).write.parquet(
        f"{work}/joined")
    joined = spark.read.parquet(f"{work}/joined")
    own = found.filter("node is null")
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    hanging = own.filter("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return own.filter("parent is null").select(columns).unionByName(hanging.select(columns)).unionByName(joined.select(columns))
