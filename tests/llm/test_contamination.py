"""Tiles against a plain greedy search, and leaks in whole tables."""

import random

import numpy as np

from reelwise.llm import contamination

DOCS, ITEMS = "doc_id long, text string, item_id string, coverage int", "item_id long, text string, doc_id string"


def plain_tiles(a, b, n):
    """Search all pairs of positions for the longest unmarked match, again and again."""
    in_a, in_b, total = [False] * len(a), [False] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and not in_a[i + k] and not in_b[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best
        if k < n:
            return total
        for x in range(k):
            in_a[x - i] = in_b[x - j] = True
        total += k


def test_tiles_cover_as_much_as_a_plain_search():
    rng = random.Random(3)
    for _ in range(30):
        a, b = (np.array([rng.randint(0, 2) for _ in range(n)], np.uint64) for n in (40, 25))
        seeds = np.array([(i, j) for i in range(36) for j in range(21) if (a[i:i + 5] == b[j:j + 5]).all()]).reshape(-1, 2)
        tiles = contamination.tile(a, b, seeds) if len(seeds) else []
        assert all((a[i:i + n] == b[j:j + n]).all() for i, j, n in tiles)
        assert sum(t[2] for t in tiles) == plain_tiles(a.tolist(), b.tolist(), 5)


def test_copied_and_reordered_passages_are_found(spark):
    item = [f"word{i}" for i in range(40)]
    halves = " ".join(item[20:] + ["between"] + item[:20])
    other = " ".join(f"other{i}" for i in range(900))
    docs = [(1, f"{other} {' '.join(item).upper()}. {other}", "x", 1), (2, halves, "x", 1), (3, " ".join(item[:30]), "x", 1),
            (4, other, "x", 1), (5, None, "x", 1), (6, "", "x", 1), (None, " ".join(item), "x", 1), (2, halves, "x", 1)]
    docs = spark.createDataFrame(docs, DOCS)
    items = spark.createDataFrame([(70, "Word0, " + " ".join(item[1:]), "x"), (71, None, "x"), (72, "word1 word2", "x")], ITEMS)
    found = contamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.coverage) for r in found) == [(0, 70, 1), (1, 70, 1), (2, 70, 1), (2, 70, 1)]
    assert [(t.doc_word, t.item_word, t.words) for t in next(r for r in found if r.doc_id == 1).tiles] == [(900, 0, 40)]
    clean = contamination.without_leaks(docs, items)
    assert clean.schema == docs.schema and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]


def test_several_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 60)
    texts = [" ".join(f"{c}{i}" for i in range(12)) for c in "abcdef"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts[:4])], ITEMS)
    assert sorted((r.doc_id, r.item_id) for r in contamination.find_leaks(docs, items).collect()) == [(i, i) for i in range(4)]
    assert contamination.without_leaks(docs, items).count() == 2
    assert contamination.find_leaks(docs, items.limit(0)).count() == 0
    assert contamination.find_leaks(docs.limit(0), items).count() == 0
