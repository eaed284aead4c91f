"""Sampled subword segmentations of texts, and back to text.

A text has very many segmentations into the pieces of a SentencePiece model.
``SAMPLES`` distinct ones are drawn without replacement by Gumbel top-k: every
segmentation's log probability gets Gumbel noise, and a best-first search over
the lattice finds the largest sums without listing the rest. Whatever hangs on
an edge that a drawn path did not take waits in a queue, with the largest sum in
it drawn from a Gumbel distribution cut off at the sum of that path.

Pieces never continue past a space, so the lattice of a text is a chain of small
lattices, one for each word, and repeated words share theirs.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from reelwise.llm import texts

SAMPLES = 2
MODEL_NAME = "piece_bpe_32k.model"
_SPACE = 32
# The largest value that Gumbel noise takes when it is made of a 53-bit uniform number.
_MOST_NOISE = 37.0
# Bytes of text sampled at once; a worker needs about 110 bytes of memory for each.
PASS_BYTES = 250_000


@dataclass
class Pieces:
    """Pieces as a trie over bytes, with log probabilities.

    Models trained by merging pairs only rank their pieces. Their probabilities
    follow Zipf's law here: they fall with the rank.
    """

    steps: np.ndarray  # node * 256 + byte, ascending
    next: np.ndarray
    piece: np.ndarray  # of each node, -1 if none ends there
    logp: np.ndarray
    byte_piece: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        trie, ends, ranks, byte_piece = {}, [-1], np.full(size, size), np.full(256, model.unk_id())
        for i in range(size):
            if model.is_byte(i):
                byte_piece[int(model.id_to_piece(i)[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                node = 0
                for byte in model.id_to_piece(i).replace("▁", " ").encode():
                    if (node, byte) not in trie:
                        trie[node, byte] = len(ends)
                        ends.append(-1)
                    node = trie[node, byte]
                ends[node] = i
                ranks[i] = min(size, -model.get_score(i))
        steps = np.array([node * 256 + byte for node, byte in trie])
        order = np.argsort(steps)
        weight = 1 / (ranks + 10.0)
        return cls(steps[order].astype(np.int32), np.array(list(trie.values()), np.int32)[order], np.array(ends, np.int32),
                   np.log(weight / weight.sum()), byte_piece.astype(np.int32))


class Lattice:
    """All ways to cut words into pieces, with the probability of each edge given its start."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, pieces: Pieces):
        """``ends`` has the end of the word for every byte of ``data``."""
        ends = ends.astype(np.int32)
        at, node, found = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32), []
        length = 0
        while len(at):
            step = node * np.int32(256) + data[at + length]
            place = np.minimum(np.searchsorted(pieces.steps, step), len(pieces.steps) - 1)
            known = pieces.steps[place] == step
            at, node, length = at[known], pieces.next[place[known]], length + 1
            whole = pieces.piece[node] >= 0
            found.append((at[whole], np.full(whole.sum(), length, np.int32), pieces.piece[node[whole]]))
            inside = at + length < ends[at]
            at, node = at[inside], node[inside]
        start, length, piece = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int32)] * 3
        # Characters that no piece spells are written byte by byte.
        lead = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        width = np.diff(np.append(lead, len(data)))
        char = np.repeat(np.arange(len(lead), dtype=np.int32), width)
        spelled = np.zeros(len(lead), bool)
        spelled[char[start[length == width[char[start]]]]] = True
        raw = np.flatnonzero(~spelled[char]).astype(np.int32)
        start = np.concatenate([start, raw])
        self.length = np.concatenate([length, np.ones(len(raw), np.int32)])
        self.piece = np.concatenate([piece, pieces.byte_piece[data[raw]]])
        order = np.argsort(start, kind="stable")
        self.start = start = start[order]
        self.length, self.piece = self.length[order], self.piece[order]
        self.first = np.append(0, np.cumsum(np.bincount(start, minlength=len(data))))

        # Total probability of all ways from each byte to the end of its word, the last bytes first.
        rest, weight = np.full(len(data) + 1, -np.inf), np.zeros(len(start))
        away = ends[start] - start
        short = away.max(initial=0) < 2 ** 16  # numpy sorts short integers much faster
        order = np.argsort(away.astype(np.uint16) if short else away, kind="stable")
        cuts = np.flatnonzero(np.diff(away[order])) + 1
        for edges in np.split(order, cuts) if len(order) else ():
            to = start[edges] + self.length[edges]
            weight[edges] = pieces.logp[self.piece[edges]] + np.where(to == ends[start[edges]], 0, rest[to])
            group = np.flatnonzero(np.diff(start[edges], prepend=-1))
            rest[start[edges[group]]] = np.logaddexp.reduceat(weight[edges], group)
        with np.errstate(invalid="ignore"):
            self.logq = np.where(np.isfinite(weight), weight - rest[start], -np.inf)
        total = np.cumsum(np.exp(self.logq))
        base = np.append(0, total)[self.first[start]]
        self.upto = total - base
        self.upto[self.first[1:][np.diff(self.first) > 0] - 1] = np.inf

    def choose(self, at: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge from each byte, by its probability."""
        edge, open_ = self.first[at], np.arange(len(at))
        while len(open_):
            open_ = open_[self.upto[edge[open_]] <= chance[open_]]
            edge[open_] += 1
        return edge


def _uniform(key: np.ndarray | np.uint64, sample: int, place: np.ndarray, use: int) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on nothing but the arguments."""
    salt = np.uint64((sample * 4 + use) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    mixed = texts.mix((place.astype(np.uint64) + salt) * np.uint64(0xD1342543DE82EF95) ^ key)
    return ((mixed >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def _branches(logq: np.ndarray, aside: np.ndarray, before: float, bound: float, key: np.uint64, turn: int,
              places: np.ndarray, wanted: int) -> list[tuple[float, int, float]]:
    """The ``wanted`` best (sum, node, log probability up to it) of what a path left aside.

    ``logq`` has the path's edges, ``aside`` the probability of the other edges at each node.
    """
    take = 256
    while True:
        head = logq[:take]
        prefix = before + np.cumsum(head) - head
        with np.errstate(divide="ignore"):
            noisy = prefix + np.log(aside[:take]) - np.log(-np.log(_uniform(key, turn, places[:take], 1)))
        sums = -np.logaddexp(-bound, -noisy)
        best = np.argsort(-sums, kind="stable")[:wanted]
        # Nodes further on have less probability; noise can't lift them above what is found.
        if take >= len(logq) or len(best) == wanted and prefix[-1] + _MOST_NOISE < sums[best[-1]]:
            return [(float(sums[i]), int(i), float(prefix[i])) for i in best if np.isfinite(sums[i])]
        take *= 4


def sample_texts(data: np.ndarray, starts: np.ndarray, keys: np.ndarray, pieces: Pieces,
                 samples: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, piece counts, pieces, log probabilities, log inclusion probabilities) for each sample.

    ``keys`` seeds each text. No text may be empty. Texts with fewer
    segmentations than ``samples`` are missing from the later ones.
    """
    n = len(starts) - 1
    data = np.insert(data, starts[:-1], _SPACE)  # models expect a space before the first word
    starts = starts + np.arange(n + 1)
    cut = data == _SPACE
    cut[1:] &= data[:-1] != _SPACE
    cut[starts[:-1]] = True
    begin = np.flatnonzero(cut)
    end, row = np.append(begin[1:], len(data)), np.searchsorted(starts, begin, "right") - 1
    _, first, word = np.unique(texts.slice_hashes(data, begin, end), return_index=True, return_inverse=True)
    size = (end - begin)[first]
    low = np.cumsum(size) - size
    lattice = Lattice(data[np.repeat(begin[first] - low, size) + np.arange(size.sum())], np.repeat(low + size, size), pieces)

    def walk(path: np.ndarray, words: np.ndarray, place: np.ndarray, turn: int) -> None:
        """Draw edges from ``place`` to the end of each of the ``words``."""
        left, who = end[words] - place, row[words]
        node = low[word[words]] + place - begin[words]
        while len(node):
            edge = lattice.choose(node, _uniform(keys[who], turn, place - starts[who], 0))
            path[place], step = edge, lattice.length[edge]
            on = left > step
            node, place, left, who = (node + step)[on], (place + step)[on], (left - step)[on], who[on]

    # What each text draws next: (minus the sum, place, log probability before it, sample it branches off from, edges taken there).
    noise = -np.log(-np.log(_uniform(keys, 0, np.zeros(n), 2)))
    drawn = {text: (-noise[text], int(starts[text]), 0.0, -1, []) for text in range(n)}
    queues: list[list] = [[] for _ in range(n)]
    paths, members = [], []
    for turn in range(samples):
        path = np.full(len(data), -1, np.int32)
        where = np.full(n, len(data))
        resumed = []
        for text, (_, place, _, parent, gone) in drawn.items() if turn else ():
            path[starts[text]:place] = paths[parent][starts[text]:place]
            edges = np.arange(*lattice.first[lattice.start[gone[0]]:][:2])
            chance = np.cumsum(np.where(np.isin(edges, gone), 0, np.exp(lattice.logq[edges])))
            draw = _uniform(keys[text], turn, np.array([place - starts[text]]), 3)[0] * chance[-1]
            edge = int(edges[np.searchsorted(chance, draw, "right")])
            path[place], where[text] = edge, place
            gone.append(edge)
            inside = np.searchsorted(begin, place, "right") - 1
            if place + lattice.length[edge] < end[inside]:
                resumed.append((inside, place + lattice.length[edge]))
        if turn:
            words = np.flatnonzero(begin > where[row])
            more = np.array(resumed, np.int64).reshape(-1, 2)
            walk(path, np.append(words, more[:, 0]), np.append(begin[words], more[:, 1]), turn)
        else:
            walk(path, np.arange(len(begin)), begin, turn)
        paths.append(path)
        members.append(np.array(list(drawn), np.int64))
        following = {}
        for text, (bound, place, before, _, gone) in drawn.items():
            nodes = place + np.flatnonzero(path[place:starts[text + 1]] >= 0)
            logq = lattice.logq[path[nodes]]
            aside = -np.expm1(np.minimum(logq, 0))
            gone = gone or [int(path[place])]
            edges = np.diff(lattice.first[lattice.start[gone[0]]:][:2])[0]
            aside[0] = max(0, 1 - np.exp(lattice.logq[gone]).sum()) if len(gone) < edges else 0
            for total, i, ahead in _branches(logq, aside, before, -bound, keys[text], turn, nodes - starts[text], samples - turn):
                heapq.heappush(queues[text], (-total, int(nodes[i]), ahead, turn, gone if i == 0 else [int(path[nodes[i]])]))
            if queues[text]:
                following[text] = heapq.heappop(queues[text])
        drawn = following

    # Each sample was drawn because its sum is above the largest one not drawn.
    threshold = np.full(n, -np.inf)
    for text, (total, *_) in drawn.items():
        threshold[text] = -total
    result = []
    for path, member in zip(paths, members):
        if not len(member):
            break
        used = np.flatnonzero(path >= 0)
        cuts = np.searchsorted(used, starts)
        counts = np.diff(cuts)
        sums = np.append(0, np.cumsum(lattice.logq[path[used]]))
        logp = np.minimum(np.diff(sums[cuts]), 0)
        over = np.minimum(logp - threshold, 700)
        with np.errstate(divide="ignore"):
            inclusion = np.where(over < -30, over, np.log(-np.expm1(-np.exp(over))))
        result.append((member, counts[member], lattice.piece[path[used]], logp[member], inclusion[member]))
    return result


class Speller:
    """Turns ids of pieces into text as the model does, most texts by joining the bytes of their pieces."""

    def __init__(self, proto: bytes):
        self.model = SentencePieceProcessor(model_proto=proto)
        size = self.model.vocab_size()
        plain = [not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)) for i in range(size)]
        spelled = [self.model.id_to_piece(i).replace("▁", " ").encode() if plain[i] else b"" for i in range(size)]
        self.plain, self.data = np.array(plain), np.frombuffer(b"".join(spelled), np.uint8)
        self.size = np.array([len(s) for s in spelled])
        self.start = np.cumsum(self.size) - self.size

    def spell(self, lists: pa.ListArray) -> pa.Array:
        """The text that each list of ids spells, null for a null list."""
        ends = lists.offsets.to_numpy()
        ids = lists.values.to_numpy()[ends[0]:ends[-1]]
        ends = ends - ends[0]
        size = self.size[ids]
        after = np.append(0, np.cumsum(size))
        data = self.data[np.repeat(self.start[ids] - after[:-1], size) + np.arange(after[-1])]
        # The space before the first word belongs to the model.
        first = after[ends[:-1]]
        full = first < after[ends[1:]]
        first[full] += data[first[full]] == _SPACE
        # Bytes may be no text, which the model replaces.
        other = np.append(0, np.cumsum(~self.plain[ids]))
        special = other[ends[1:]] > other[ends[:-1]]
        body = data.tobytes()
        return pa.array([None if not valid else self.model.decode(ids[i:j].tolist()) if odd else body[low:high].decode()
                         for i, j, low, high, odd, valid in zip(ends.tolist(), ends[1:].tolist(), first.tolist(), after[ends[1:]].tolist(),
                                                                special.tolist(), lists.is_valid().to_pylist())], pa.string())


def round_trip(lists: pa.ListArray, text: pa.Array, speller: Speller) -> tuple[pa.Array, pa.Array]:
    """The XXH64 of what each list of ids spells, as a signed long, and whether that equals ``text``; null texts are empty."""
    spelled = speller.spell(lists)
    sums = np.array([xxhash.xxh64_intdigest(x) for x in spelled.to_pylist()], np.uint64)
    return pa.array(sums.view(np.int64)), pc.equal(spelled.cast(text.type), text.fill_null(""))


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES, check: bool = False) -> DataFrame:
    """(doc_id, sample, ids, log_prob, log_inclusion): up to ``samples`` segmentations of each whole text.

    Samples of a text are distinct; a text with fewer segmentations has fewer
    rows. A null or empty text has one, without pieces. ``log_prob`` is the
    segmentation's probability among all of the text; ``log_inclusion`` the one of
    being drawn, so that weighting samples by the ratio makes sums over them
    unbiased. Draws depend on ``doc_id`` alone; repeated rows repeat them.

    With ``check``, the ids of every row are decoded again: ``decoded_xxh64`` is the
    hash of the decoded text and ``intact`` tells whether it equals the original.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(proto) if check else None

        def rows(own: pa.RecordBatch, turn: int, counts: np.ndarray, found: np.ndarray, *scores: np.ndarray) -> pa.RecordBatch:
            ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int32)))
            return pa.RecordBatch.from_arrays(
                [own.column(0), pa.array(np.full(len(own), turn, np.int32)), lists, *map(pa.array, scores),
                 *(round_trip(lists, own.column(1), speller) if check else ())], names)

        for batch in batches:
            keys = texts.mix(batch.column(2).to_numpy().view(np.uint64))
            for first, last, data, starts in texts.passes(batch.column(1), PASS_BYTES):
                part = batch.select(["doc_id", "text"]).slice(first, last - first)
                full = np.diff(starts) > 0
                none = np.zeros((~full).sum())
                yield rows(part.filter(pa.array(~full)), 0, none, none[:0], none, none)
                if full.any():
                    own, seeds = part.filter(pa.array(full)), keys[first:last][full]
                    found = sample_texts(data, np.append(starts[:-1][full], starts[-1]), seeds, shared.value, samples)
                    for turn, (member, *values) in enumerate(found):
                        yield rows(own.take(pa.array(member)), turn, *values)

    proto = SentencePieceProcessor(model_file=model_file).serialized_model_proto() if check else None
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double"
    schema += ", decoded_xxh64 long, intact boolean" if check else ""
    names = ["doc_id", "sample", "ids", "log_prob", "log_inclusion", *(["decoded_xxh64", "intact"] if check else [])]
    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(run, schema)


def decode(samples: DataFrame, model_file: str) -> DataFrame:
    """``samples`` with the ``text`` that their ``ids`` spell; null ids spell null."""
    schema = StructType([*samples.schema.fields, StructField("text", StringType())])
    place = samples.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(proto)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, speller.spell(batch.column(place))], schema.names)

    proto = SentencePieceProcessor(model_file=model_file).serialized_model_proto()
    return samples.mapInArrow(run, schema)


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, each decoded again and compared with its text."""
    return sample_segmentations(texts.read(spark, data_dir, "documents"), default_model(), check=True)
