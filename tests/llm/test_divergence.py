"""Sources compared term by term in plain Python, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelwise.llm import divergence

DOCS = "doc_id long, lang string, source string, text string, value string"


def by_hand(rows, least):
    """The same comparison with dictionaries."""
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, _ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(found)
        spread[lang or ""].update(set(found))
    result = set()
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= least]
        own = {s: {t: counts[g, s][t] for t in kept} for g, s in counts if g == lang}

        def share(c):
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}

        shares, whole = {s: share(c) for s, c in own.items()}, share({t: sum(c[t] for c in own.values()) for t in kept})
        for s, p in shares.items():
            parts = {"pair": [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s],
                     "term": [(whole[t] - p[t], t.encode()) for t in kept if own[s][t] and p[t] > whole[t]]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items)[:50 if part == "term" else None], 1):
                    result.add((lang, s, part, item.decode(), -value, rank))
    return result


def made_up(n, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeß梦𝄞") for _ in range(draw.randint(1, 4))) for _ in range(150)]
    rows = [(i, draw.choice(["en", "en", "de", "", None]), draw.choice(["a", "b", "c", "é", None]),
             draw.choice([" ", "1", "-\n"]).join(draw.choice(words[:draw.randint(1, 150)]).upper() for _ in range(draw.randint(0, 60))), "x")
            for i in range(n)]
    return rows + [(n, "en", "b", None, None), (n, "xx", "only", "rare", None), (n, "xx", "other", "", None), (n, "en", "c", "long " * 50_000, None)]


def test_transducer_numbers_its_keys():
    draw = random.Random(3)
    keys = sorted({bytes(draw.choice(b"abc") for _ in range(draw.randint(0, 7))) for _ in range(700)} | {b"a" * 5000})
    machine = divergence.Transducer(keys)
    others = [k + b"z" for k in keys] + [b"abcabcabcabc"]
    data, start = divergence._joined(keys + others)
    full = np.flatnonzero(np.diff(start))
    which, state, place = machine.walk(data, start[full], start[full + 1], np.full(len(full), machine.start))
    whole = machine.final[state]
    found = dict(zip(full[which[whole]].tolist(), place[whole].tolist()))
    assert found == {i: i for i, key in enumerate(keys) if key}
    assert len(np.unique(machine.next)) < len(keys) + 5000  # endings are shared


@pytest.mark.parametrize("limits", [{}, {"PASS_TERMS": 40, "GATHERED": 50, "BLOCK_TERMS": 16, "BLOCK_SOURCES": 2}])
def test_equals_a_comparison_by_hand(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    rows = made_up(300, 1)
    found = [tuple(r) for r in divergence.compare_sources(spark.createDataFrame(rows, DOCS), 9).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(rows, 9)
    assert {"pair", "term"} == {r[2] for r in found}


def test_no_documents(spark):
    assert divergence.compare_sources(spark.createDataFrame([], DOCS)).isEmpty()


def test_all_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "source", "text", "source").collect()
    assert {tuple(r) for r in divergence.source_divergence(spark, sf001).collect()} == by_hand(rows, 30)
