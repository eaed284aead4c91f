"""Samples against all segmentations of short texts, and exact round trips of long ones."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from sentencepiece import SentencePieceProcessor

from reelwise.llm import segmentation

SCHEMA = "doc_id long, text string, ids string, sample string"


def all_segmentations(text, pieces):
    """Every way to spell a text, with its probability."""
    vocabulary = {}

    def spell(node, path):
        if pieces.piece[node] >= 0:
            vocabulary[path] = pieces.piece[node]
        for i in np.flatnonzero(pieces.steps // 256 == node):
            if (path + bytes([pieces.steps[i] % 256])) in wanted:
                spell(pieces.next[i], path + bytes([pieces.steps[i] % 256]))

    data = b" " + text.encode()
    wanted = {data[i:j] for i in range(len(data)) for j in range(i + 1, len(data) + 1)}
    spell(0, b"")

    def cut(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in vocabulary:
                for ids, logp in cut(rest[n:]):
                    piece = int(vocabulary[rest[:n]])
                    yield (piece, *ids), logp + pieces.logp[piece]

    ways = dict(cut(data))
    total = sum(map(math.exp, ways.values()))
    return {ids: math.exp(logp) / total for ids, logp in ways.items()}


def test_samples_are_unbiased_and_distinct():
    pieces = segmentation.Pieces.load(segmentation.default_model())
    ways = all_segmentations("the on", pieces)
    n, samples = 6000, 3
    data = np.frombuffer(b"the on" * n, np.uint8)
    keys = segmentation.texts.mix(np.arange(1, n + 1))
    drawn, weight = defaultdict(list), Counter()
    for turn, (member, counts, found, logp, inclusion) in enumerate(
            segmentation.sample_texts(data, np.arange(n + 1) * 6, keys, pieces, samples)):
        for text, ids, p, q in zip(member, np.split(found, np.cumsum(counts)[:-1]), logp, inclusion):
            ids = tuple(ids.tolist())
            assert math.isclose(math.exp(p), ways[ids], rel_tol=1e-6)
            drawn[text].append(ids)
            weight[ids] += math.exp(p - q) / n
    assert all(len(set(d)) == samples for d in drawn.values()) and len(drawn) == n
    first = Counter(d[0] for d in drawn.values())
    second = Counter(d[1] for d in drawn.values())
    for ids, p in ways.items():
        expected = sum(q * p / (1 - q) for other, q in ways.items() if other != ids)
        assert abs(first[ids] / n - p) < 0.03 and abs(second[ids] / n - expected) < 0.03
        assert p < 0.02 or abs(weight[ids] - p) < 0.25 * p + 0.01


def test_round_trip_and_odd_rows(spark, sf001):
    model = segmentation.default_model()
    rows = [(1, None, None, None), (2, "", None, None), (3, "a", None, None), (None, "  two  spaces\n\tß 梦𝄞 ", None, None),
            (3, "a", None, None)]
    odd = segmentation.sample_segmentations(spark.createDataFrame(rows, SCHEMA), model, 3)
    found = segmentation.decode(odd, model).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r.text == texts[r.doc_id] for r in found) and {r.doc_id for r in found} == {1, 2, 3, None}
    assert sum(r.doc_id == 1 for r in found) == 1

    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(200).cache()
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = segmentation.decode(segmentation.sample_segmentations(docs, model), model).collect()
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows) == 400
    assert all(r.text == texts[r.doc_id] and r.log_prob <= 0 and r.log_inclusion <= 0 for r in rows)


def test_every_document_is_decoded_and_compared(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = segmentation.document_segmentations(spark, sf0001).drop("ids").collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.intact and r.decoded_xxh64 % 2 ** 64 == xxhash.xxh64_intdigest(texts[r.doc_id] or "") for r in rows)


def test_texts_that_do_not_survive_are_noticed():
    model = SentencePieceProcessor(model_file=segmentation.default_model())
    ids = pa.array([model.encode("good words"), model.encode("good words"), []], pa.list_(pa.int32()))
    speller = segmentation.Speller(model.serialized_model_proto())
    sums, intact = segmentation.round_trip(ids, pa.array(["good words", "good  words", None]), speller)
    assert intact.to_pylist() == [True, False, True] and sums[0] == sums[1] != sums[2]


def test_ids_spell_what_the_model_decodes():
    model = SentencePieceProcessor(model_file=segmentation.default_model())
    drawn = np.random.default_rng(5)
    lists = [drawn.integers(0, model.vocab_size(), n).tolist() for n in drawn.integers(0, 12, 500)]
    lists += [drawn.integers(300, model.vocab_size(), n).tolist() for n in drawn.integers(0, 12, 500)]
    lists += [None, [], model.encode("  two  spaces"), model.encode("梦𝄞 ▁ x")]
    found = segmentation.Speller(model.serialized_model_proto()).spell(pa.array(lists, pa.list_(pa.int32())).slice(1))
    assert found.to_pylist() == [None if ids is None else model.decode(ids) for ids in lists[1:]]
