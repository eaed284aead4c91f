"""The trie against a direct count of all openings, for made-up conversations."""

import hashlib
import random

import pytest

from reelwise.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def openings(conversations):
    """What the trie says, from the sequences of all conversations."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in below)]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(m) == len(node) + 1 for m in below), len(leaves),
                  sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            assert trie.fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


@pytest.mark.parametrize("ranges", [1, 7])
def test_equals_a_direct_count(spark, monkeypatch, ranges):
    monkeypatch.setattr(trie, "ENDS_CHARS", 10)
    draw = random.Random(ranges)
    rows, conversations = [], {}
    for conv_id in draw.sample(range(5000), 400):
        # Few different turns, so that openings meet; a third are copies of one conversation.
        texts = ["a", "b", "a"] if draw.random() < 0.33 else [draw.choice(["a", "b", "ö𝄞", ""]) for _ in range(draw.choice([1, 2, 3, 5, 9, 17]))]
        conversations[conv_id] = tuple(("user", t) for t in texts)
        rows += [(conv_id, turn, "user", text, "other") for turn, text in enumerate(texts)]
    draw.shuffle(rows)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(ranges == 1).lower())
    found = trie.nodes(trie.gather(spark.createDataFrame(rows, TURNS))).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == openings(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "x", None), (2, 0, None, "", None), (2, 0, None, "", None), (None, 0, "user", "x", None),
            (-3, 5, "user", "long " * 100_000, None)]
    found = trie.nodes(trie.gather(spark.createDataFrame(rows, TURNS)))
    assert {tuple(r) for r in found.collect()} == openings({
        1: (("", ""), ("user", "x")), 2: (("", ""), ("", "")), -3: (("user", "long " * 100_000),)})
    assert trie.nodes(trie.gather(spark.createDataFrame([], TURNS))).isEmpty()
    no_turns = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<role string, text string>>")
    assert {tuple(r) for r in trie.nodes(no_turns).collect()} == openings({4: (), 2: ()})
