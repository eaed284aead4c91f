"""Exact round trips, decoding from checkpoints, and ids equal to the tokenizer's own."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelwise.llm import token_files


@pytest.mark.parametrize("size", [0, 1, 63, 5000, 300_000])
def test_blocks_round_trip(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.3, size), 40_000)
    coder = token_files.Coder(token_files.frequency_table(np.bincount(ids, minlength=40_001)))
    block = coder.encode(ids)
    assert (coder.decode(block, size) == ids).all()
    assert size < 10_000 or len(block["words"]) < 1.01 * size * entropy(ids) / 8 + 8192
    stride = token_files.CHECKPOINT_STEPS * block["lanes"]
    for k in range(len(block["places"])):
        assert (coder.decode(block, size, k, 1) == ids[k * stride:(k + 1) * stride]).all()
    if size > 1:
        with pytest.raises(ValueError):
            coder.decode(block | {"crc32": block["crc32"] ^ 1}, size)


def entropy(ids):
    p = np.bincount(ids) / len(ids)
    return -(p[p > 0] * np.log2(p[p > 0])).sum()


def test_documents_against_the_tokenizer(spark, sf001, tmp_path):
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    odd = [(-5, "It's  A\x1ctab\tand\n\nline é É ΑΣ <|endoftext|> 123 don't!?", "x"), (-4, None, "x"), (-3, "", "x"), (None, "null id", "x")]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "text", "lang as ids").limit(300)
    docs = docs.unionAll(spark.createDataFrame(odd, "doc_id long, text string, ids string")).cache()
    token_files.write(docs, str(tmp_path / "t"), token_files.default_tokenizer())
    found = {r.doc_id: r for r in token_files.read(spark, str(tmp_path / "t")).collect()}
    start = 0
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4")
        own = found[r.doc_id]
        assert (own.start, own.n_tokens, own.ids_crc32, bytes(own.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes())
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write(docs, str(tmp_path / "t"), token_files.default_tokenizer())
    assert token_files.read(spark, str(tmp_path / "t")).count() == 0
