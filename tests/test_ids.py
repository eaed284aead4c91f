"""Canonical ids against Python's uuid module, on generated text."""

from __future__ import annotations

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.functions.ids import canonical_id, is_uuid, normalize_uuid, uuid5

NAMESPACE = uuid.UUID("6ba7b816-9dad-11d1-80b4-00c04fd430c8")


def python_canonical(raw: str) -> str:
    h = raw.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if len(h) == 32 and all(c in "0123456789abcdefABCDEF" for c in h):
        return raw
    return str(uuid.uuid5(NAMESPACE, raw))


uuid_spellings = st.uuids().flatmap(lambda u: st.sampled_from([
    str(u), str(u).upper(), "{" + str(u) + "}", "urn:uuid:" + str(u), u.hex, u.hex.upper(),
]))
texts = st.one_of(st.text(max_size=40), st.integers(min_value=0).map(str), uuid_spellings,
                  uuid_spellings.map(lambda s: s + " "), uuid_spellings.map(lambda s: s[:-1]))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_canonical_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = df.select("raw", canonical_id("raw").alias("c"), canonical_id(canonical_id("raw")).alias("cc"),
                    normalize_uuid("raw").alias("n"), is_uuid("raw").alias("u")).collect()
    for r in out:
        assert r.c == python_canonical(r.raw), r.raw
        assert r.cc == r.c
        try:
            expected = str(uuid.UUID(r.raw)) if python_canonical(r.raw) == r.raw else None
        except ValueError:
            expected = None
        if r.n is not None or expected is not None:
            assert r.n == expected, r.raw
        assert r.u == (r.n is not None)


def test_uuid5_known_values(spark):
    df = spark.createDataFrame([("0",), ("1",), ("296",), ("",), ("фильм",)], "raw string")
    got = [r[0] for r in df.select(uuid5("raw")).collect()]
    assert got == ["357a3fc1-a185-5ff2-ad9d-57376aada9c8", "b13629bb-557f-5237-a6e5-5b42bf46b7e1",
                   "fcb35267-e5c3-5c3d-981b-49a7988a9d6e", "a8901e14-42d1-5ae6-a441-e50768599c73",
                   "f2f17d2e-a938-5a7d-a4bc-f5f51b0b0c50"]
