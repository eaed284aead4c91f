"""Near-duplicate components against comparing every pair."""

import math
import random
from collections import Counter

import pytest
import xxhash

from reelwise.llm import simhash

SCHEMA = "doc_id long, text string, fp string, root long"


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in (text or "")).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=4):
    group = dict(enumerate(range(len(prints))))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_fingerprint_matches_bit_by_bit_count():
    for text in (None, "", "  ", "One", "a b c", "É Ab c d e F g", "x y " * 300):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains and clusters around the first ones
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            near ^= 1 << bit
        prints.append(near)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    roots = {r.node: r.root for r in simhash.star_components(simhash.link_fingerprints(df)).collect()}
    found, expected = {}, {}
    for i, g in plain_components(prints).items():
        found.setdefault(roots.get(signed[i], signed[i]), set()).add(i)
        expected.setdefault(g, set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_crowded_prefixes_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_VARIANTS", 60_000)
    rng = random.Random(6)
    centres = 0xFEDCBA9876543210, 0xFEDCBA9876543210 ^ 0o222222  # six bits apart, none of which changes below
    prints = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(0, 60, 3), rng.randint(0, 5))) for _ in range(400)}
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    blocks = simhash.deal_blocks(df, 2)
    assert len(blocks) > 2
    spelled = 0
    for bits, rows in blocks:
        size = [1, 65 - bits, 65 - bits + math.comb(64 - bits, 2)]
        variants = Counter()
        for r in rows.collect():
            variants[r.prefix] += size[r.left]
        assert max(variants.values(), default=0) <= 60_000
        spelled += sum(variants.values())
    assert spelled == len(signed) * (1 + 64 + math.comb(64, 2))

    roots = {r.node: r.root for r in simhash.star_components(simhash.link_fingerprints(df)).collect()}
    found, expected = {}, {}
    for i, g in plain_components(sorted(prints)).items():
        found.setdefault(roots.get(signed[i], signed[i]), set()).add(i)
        expected.setdefault(g, set()).add(i)
    assert len(expected) > 1 and sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


@pytest.mark.parametrize("rows", [[], [(None, None, "x", 1)]])
def test_empty_and_null_tables(spark, rows):
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.fp, r.component_id) for r in found] == [(None, 0, None)] * len(rows)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(3, long, "x", 1), (1, long.upper(), "x", 1), (2, long + " end", "x", 1), (7, "other words here now", "x", 1),
            (9, None, "x", 1), (8, " \t ", "x", 1), (None, long, "x", 1)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fp", "root"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7, 8]


def test_documents_without_ids_are_deduplicated(spark):
    named, nameless = (" ".join(f"{c}{i}" for i in range(400)) for c in "ab")
    rows = [(1, named, "x", 1), (None, named, "x", 1), (None, nameless, "x", 1), (None, nameless + " end", "x", 1), (None, nameless, "y", 2)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (1, "a")]
