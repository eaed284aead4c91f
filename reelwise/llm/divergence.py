"""How the wording of a corpus differs between its sources.

Every language keeps the terms that enough of its documents use. They go in
order into a minimal acyclic transducer: an automaton that shares the beginnings
and the endings of terms, and whose steps add up to the place of a term in the
order. Texts are then streamed through it a second time, which counts kept terms
by their places and passes over all others. The places also settle ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm import texts
from reelwise.operators.dictionary import dense_index
from reelwise.settings import new_work_dir

# A term is kept if so many documents of its language hold it.
LEAST_DOCS = 30
# Terms of each source that are reported, those it uses more than its language does.
TOP_TERMS = 50
# Frequencies are parts of this, counts being raised by SMOOTHING.
SCALE, SMOOTHING = 1_000_000_000, 5
# Terms that one transducer holds; a larger vocabulary takes several passes over the texts.
PASS_TERMS = 2_000_000
# Distinct counts that a task gathers before it hands them on.
GATHERED = 1_000_000
# Terms and sources that are compared in one piece.
BLOCK_TERMS, BLOCK_SOURCES = 4096, 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all parts, and where each part starts, with the end last."""
    return np.frombuffer(b"".join(parts), np.uint8), np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64)


class Transducer:
    """Maps each of the sorted distinct ``keys`` to its place among them."""

    def __init__(self, keys: list[bytes]):
        data, start = _joined(keys)
        size = np.diff(start)
        # Bytes that each key has in common with the one before it.
        common = np.zeros(len(keys), np.int64)
        alike = np.arange(1, len(keys))
        depth = 0
        while len(alike):
            alike = alike[np.minimum(size[alike], size[alike - 1]) > depth]
            alike = alike[data[start[alike] + depth] == data[start[alike - 1] + depth]]
            common[alike] += 1
            depth += 1
        common[:1] = -1
        # A prefix is told by the first key that has it. States are equal if the same endings follow;
        # their hashes are made of those one byte further on, from the longest keys to the empty prefix.
        longest = np.argsort(-size, kind="stable")
        hashes, steps, finals = np.zeros(len(keys), np.uint64), [], []
        below = np.zeros(0, np.int64)
        for depth in range(int(size.max(initial=0)), -1, -1):
            reach = longest[:np.searchsorted(-size[longest], -depth, "right")]
            own = np.sort(reach[common[reach] < depth])
            whole = size[own] == depth
            sums = whole.astype(np.uint64)
            if len(below):
                byte = data[start[below] + depth]
                above = np.searchsorted(own, below, "right") - 1
                np.add.at(sums, above, texts.mix(hashes[below] + (byte.astype(np.uint64) + np.uint64(1)) * texts.BASE))
            mixed = texts.mix(sums + texts.BASE)
            if len(below):
                steps.append((mixed[above], byte, hashes[below], below - own[above]))
            hashes[own] = mixed
            finals.append(mixed[whole])
            below = own
        source, byte, target, skipped = (np.concatenate(c) for c in zip(*steps)) if steps else (np.zeros(0, np.uint64),) * 4
        states = np.unique(np.concatenate([source, target, hashes[:1]]))
        step, first = np.unique(np.searchsorted(states, source) * 256 + byte.astype(np.int64), return_index=True)
        self.step, self.next, self.skipped = step, np.searchsorted(states, target[first]), skipped[first].astype(np.int64)
        self.final = np.isin(states, np.concatenate(finals)) if keys else np.zeros(1, bool)
        self.start = int(np.searchsorted(states, hashes[0])) if keys else 0

    def walk(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(slice, state, sum of the steps) for each slice of ``data`` that can be followed to its end."""
        at, which, total, done = begin, np.arange(len(begin)), np.zeros(len(begin), np.int64), []
        while len(at) and len(self.step):
            step = state * 256 + data[at]
            place = np.minimum(np.searchsorted(self.step, step), len(self.step) - 1)
            known = np.flatnonzero(self.step[place] == step)
            place, at, which = place[known], at[known] + 1, which[known]
            state, total = self.next[place], total[known] + self.skipped[place]
            ended = at == end[which]
            done.append((which[ended], state[ended], total[ended]))
            on = ~ended
            at, which, state, total = at[on], which[on], state[on], total[on]
        return tuple(np.concatenate(c) for c in zip(*done)) if done else (np.zeros(0, np.int64),) * 3


def _opening(lang: str) -> bytes:
    """What keys of a language begin with; it keeps the order of languages."""
    return lang.encode().hex().encode() + b"\0"


def vocabulary(docs: DataFrame, least: int = LEAST_DOCS) -> DataFrame:
    """(lang, term, place): terms that at least ``least`` documents of a language hold, numbered in the order of both."""
    terms = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(r"[^\x00-\x60\x7B-\x7F]+"), F.lit(0))
    kept = docs.select("lang", F.explode(F.array_distinct(terms)).alias("term")).groupBy("lang", "term").count().filter(F.col("count") >= least)
    return dense_index(kept.select(F.struct("lang", "term").alias("key")), "key", "place").select("key.lang", "key.term", "place")


def recount(docs: DataFrame, transducer: Transducer, offset: int = 0) -> DataFrame:
    """(lang, source, place, n): how often each source uses each term of the transducer.

    Every source also has a row with the place -1 and n 0. Rows of one place may
    repeat and have to be added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(transducer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, groups, found, counts = shared.value, {}, np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            langs, sources = (pa.array(c, pa.string()) for c in zip(*groups))
            group = pa.array(keys >> 40)
            place = (keys & (1 << 40) - 1) - 1
            return pa.RecordBatch.from_arrays([langs.take(group), sources.take(group), pa.array(np.where(place < 0, -1, place + offset)),
                                               pa.array(counts)], ["lang", "source", "place", "n"])

        for batch in batches:
            pairs = list(zip(*(batch.column(i).to_pylist() for i in (0, 1))))
            group = np.array([groups.setdefault(p, len(groups)) for p in pairs], np.int64)
            langs = sorted({lang for lang, _ in pairs})
            data, start = _joined([_opening(lang) for lang in langs])
            which, state, before = machine.walk(data, start[:-1], start[1:], np.full(len(langs), machine.start))
            begins = {langs[i]: (s, b) for i, s, b in zip(which.tolist(), state.tolist(), before.tolist())}
            opening = np.array([begins.get(lang, (-1, 0)) for lang, _ in pairs], np.int64).reshape(-1, 2)
            for first, last, data, starts in texts.passes(batch.column(2)):
                # A byte that is no letter parts the texts.
                data = np.append(np.insert(texts.lower_ascii(data), starts[:-1], 0), np.uint8(0))
                edges = np.flatnonzero(np.diff(_LETTER[data])) + 1
                begin, end = edges[::2], edges[1::2]
                owner = first + np.searchsorted(starts[:-1] + np.arange(last - first), begin, "right") - 1
                known = opening[owner, 0] >= 0
                begin, end, owner = begin[known], end[known], owner[known]
                which, state, total = machine.walk(data, begin, end, opening[owner, 0])
                whole = machine.final[state]
                owner = owner[which[whole]]
                new, n = np.unique(group[owner] << 40 | total[whole] + opening[owner, 1] + 1, return_counts=True)
                found, back = np.unique(np.concatenate([found, new]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, n]), len(found)).astype(np.int64)
                if len(found) > GATHERED:
                    yield rows(found, counts)
                    found, counts = found[:0], counts[:0]
        if groups:
            yield rows(np.append(np.arange(len(groups)) << 40, found), np.append(np.zeros(len(groups), np.int64), counts))

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, place long, n long")


def _share(n: str, total: str) -> Column:
    """A smoothed frequency in parts of ``SCALE``, exactly rounded down, plus one."""
    return F.expr(f"1 + (cast({n} + {SMOOTHING} as decimal(19,0)) * {SCALE}bd) div cast({total} + {SMOOTHING} * n_terms as decimal(19,0))")


def _shares(n: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """The same for arrays; three digits at a time, so that no product is too large."""
    rest, whole, share = n + SMOOTHING, total + SMOOTHING * n_terms, np.zeros_like(n)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of differences in frequency for each two sources, over a block of terms and one or two blocks of sources."""
    own, used = rows[rows["column"] < 0].sort_values("source"), rows[rows["column"] >= 0]
    sources, n_terms = own["source"].to_numpy(), int(own["n_terms"].iloc[0])
    counts = np.zeros((len(sources), int(own["width"].iloc[0])), np.int64)
    counts[np.searchsorted(sources, used["source"]), used["column"].to_numpy(np.int64)] = used["n"]
    share = _shares(counts, own["total"].to_numpy(np.int64)[:, None], n_terms) if n_terms else counts
    tile, (one, two) = own["tile"].to_numpy(), rows[["one", "two"]].iloc[0]
    found = []
    for i in np.flatnonzero(tile == one):
        others = np.flatnonzero((tile == two) & ((np.arange(len(tile)) > i) | (one != two)))
        value = np.array([np.abs(share[i] - share[j]).sum() for j in others], np.int64)
        found.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[i], "item": sources[others], "value": value}))
    return pd.concat(found) if found else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def compare_sources(docs: DataFrame, least: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what tells the sources of each language apart.

    ``docs`` has the columns ``lang``, ``source`` and ``text``; nulls are empty strings. Terms
    are runs of letters, A to Z in lower case, and of characters beyond ASCII. The
    frequency of a term is its smoothed share of all kept terms, in billionths.

    * ``part`` "pair": ``item`` is every other source of the language, ``value`` the sum of the
      differences in frequency over all kept terms, zero if there are none.
    * ``part`` "term": the ``top`` terms that the source uses more than its language as a
      whole, by that difference.

    Ranks start at one for each source and part, with the largest value first and
    equal values in the order of their items.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "divergence")
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    vocabulary(docs, least).write.parquet(f"{work}/terms")
    terms = spark.read.parquet(f"{work}/terms")
    for turn, low in enumerate(range(0, max(terms.count(), 1), PASS_TERMS)):
        part = terms.filter(F.col("place").between(low, low + PASS_TERMS - 1)).toArrow().sort_by("place")
        keys = [_opening(lang) + term.encode() for lang, term in zip(part["lang"].to_pylist(), part["term"].to_pylist())]
        recount(docs, Transducer(keys), low).groupBy("lang", "source", "place").agg(F.sum("n").alias("n")).write.parquet(f"{work}/counts/turn={turn}")
    counts = spark.read.parquet(f"{work}/counts").select("lang", "source", "place", "n")

    # One row for each source of each language.
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.min("place").alias("first_place"))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(sizes, "lang", "left").fillna(0, ["n_terms", "first_place"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.ceil(F.count("*") / BLOCK_SOURCES).alias("tiles"))
    groups = groups.join(langs, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
    used = counts.filter("place >= 0").join(groups, ["lang", "source"])

    # Every block of terms has a row for each source, also for those that use none of them.
    place = F.col("place") - F.col("first_place")
    used_in = used.withColumns({"block": F.floor(place / BLOCK_TERMS), "column": place % BLOCK_TERMS, "width": F.lit(0).cast("long")})
    last = F.greatest(F.lit(0), F.floor((F.col("n_terms") - 1) / BLOCK_TERMS))
    every = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last))).withColumns({
        "column": F.lit(-1).cast("long"), "n": F.lit(0).cast("long"),
        "width": F.least(F.lit(BLOCK_TERMS).cast("long"), F.col("n_terms") - F.col("block") * BLOCK_TERMS)})
    blocks = used_in.drop("place").unionByName(every)
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).withColumns(
        {"one": F.least("tile", "other"), "two": F.greatest("tile", "other")})
    half = blocks.groupBy("lang", "block", "one", "two").applyInPandas(_distances, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    excess = used.withColumn("lang_n", F.sum("n").over(Window.partitionBy("place"))).select(
        "source", "place", (_share("n", "total") - _share("lang_n", "lang_total")).alias("value"), "lang").filter("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    best = excess.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    best = best.join(terms.select("place", "term"), "place").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.unionByName(best)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ in their wording."""
    return compare_sources(texts.read(spark, data_dir, "documents"))
