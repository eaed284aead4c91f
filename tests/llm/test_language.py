"""PPM code lengths against a direct computation, and held-out accuracy."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelwise.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"


def plain_code_length(text, training):
    """Walk the contexts of every byte from the longest to the empty one."""
    tree = defaultdict(Counter)
    for t in training:
        padded = b"\0" * language.MAX_ORDER + t.encode()
        for i in range(language.MAX_ORDER, len(padded)):
            for order in range(language.MAX_ORDER + 1):
                tree[order, padded[i - order:i]][padded[i]] += 1
    bits, padded = 0.0, b"\0" * language.MAX_ORDER + text.encode()
    for i in range(language.MAX_ORDER, len(padded)):
        for order in range(language.MAX_ORDER, -1, -1):
            seen = tree.get((order, padded[i - order:i]))
            if seen is None:
                continue
            total = sum(seen.values()) + len(seen)
            if padded[i] in seen:
                bits -= math.log2(seen[padded[i]] / total)
                break
            bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


def test_scores_follow_from_exact_code_lengths(spark):
    known = {"en": ["the cat and the dog", "then there"], "de": ["der hund und die katze", "über"]}
    rows = [(i, t, lang, "x") for i, (lang, t) in enumerate((k, t) for k, v in known.items() for t in v)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    queries = [(10, "the katze", None, None), (11, "ü", None, None), (12, "die dogs", None, None)]
    for r in language.predict(spark.createDataFrame(queries, SCHEMA), model).collect():
        text = dict((q[0], q[1]) for q in queries)[r.doc_id]
        bits = {lang: plain_code_length(text, own) for lang, own in known.items()}
        best = min(sorted(bits), key=bits.get)
        assert r.lang_pred == best
        assert math.isclose(r.score, 1 / sum(2 ** (bits[best] - b) for b in bits.values()), rel_tol=1e-6)


def test_texts_without_letters_and_models_without_languages(spark):
    rows = [(1, None, "en", None), (2, "", "en", None), (3, "12 !", "en", None), (None, "word", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    for model in ({}, language.train(spark.createDataFrame([(9, "word", "en", None)], SCHEMA))):
        found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(df, model).collect()}
        assert found[1] == found[2] == found[3] == ("und", 0.0)
        assert found[None][0] == ("en" if model else "und")
    assert language.predict(df.limit(0), {}).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
