"""Detections against a search by hand, and made-up texts with known licenses."""

import random
import re

from reelwise.llm import licenses

DOCS = "doc_id long, text string, licenses string, label string"
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def base_by_hand(text):
    """Words, places of the phrases and their labels, from a list of all words."""
    words = re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def kept_by_hand(text, rules):
    """Every match, without those inside others and those that a better ranked neighbour overlaps."""
    found = sorted({(m.start(), -m.end(), r.rank, r.label) for r in rules for m in re.finditer(r.pattern, text)})
    kept = []
    for d in found:
        if all(-d[1] > -k[1] for k in kept):
            kept.append(d)

    def beaten(i, j):
        return 0 <= j < len(kept) and kept[j][0] < -kept[i][1] and kept[i][0] < -kept[j][1] and kept[j][2] < kept[i][2]
    return [(s, -e, rank, label) for i, (s, e, rank, label) in enumerate(kept) if not beaten(i, i - 1) and not beaten(i, i + 1)]


def test_known_texts(spark):
    texts = {
        "Licensed under the Apache License,\n Version 2.0 (the License)": "apache,apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "This is under the GNU Lesser General\nPublic License v2.1, or the MIT License.": "lgpl-2.1,mit",
        "released under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "Creative Commons Attribution-NonCommercial 3.0 Unported": "cc-by-nc-3.0",
        "GPLv3": "gpl-3.0",
        "Apache 2.4 serves pages": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "neither the name of the\nfirm nor of others may be used to endorse or promote products": "bsd-3-clause",
        "summit licenses": "",
    }
    rows = licenses.license_labels(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts.values()))
    assert len(licenses.rules()) > 300


def test_overlaps_are_settled(spark):
    draw = random.Random(2)
    rules = [licenses.Rule(i % 3, f"l{i}", p[0], licenses.in_words(p)) for i, p in enumerate(
        ["a b", "b", "a b c", "c d", "b c d e", "d", "e a", "e a b", "c"])]
    texts = [draw.choice(["", " ", "é-"]).join(["", *(draw.choice(["A ", "b.", "c", " c ", "d  ", "E", " e "]) for _ in range(draw.randint(0, 90)))])
             for _ in range(200)]
    found = licenses.detect(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS), rules).collect()
    assert len(found) == len(texts)
    assert all([tuple(d) for d in r.licenses] == kept_by_hand(r.text, rules) for r in found)


def test_odd_rows(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "CC by cc BY\x00mitK license"), (3, "ccby mit licenses é1 ſpdx"), (4, "mit license; " * 50_000),
            (5, "GNU general public license apache license")]
    found = licenses.license_labels(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)).collect()
    assert sorted((r.doc_id or 0, *tuple(r)[1:6]) for r in found) == sorted((i or 0, *base_by_hand(t)) for i, t in rows)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert licenses.license_labels(spark.createDataFrame([], DOCS)).isEmpty()


def test_all_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r)[1:6] for r in licenses.document_licenses(spark, sf001).collect()}
    assert found == {i: base_by_hand(t) for i, t in texts.items()}
    assert any(r[1] for r in found.values())
