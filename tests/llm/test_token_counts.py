"""Counts from the digest cache equal direct counts; only misses are encoded."""

import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from hopper.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["one two", "one two", "one▁two", None, "", "ünï <|endoftext|> 漢字", "x " * 50_000]


def direct(name, text):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        return len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    return len(tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_and_cache(spark, scratch, name):
    path, cache = os.path.join(FOLDER, name), f"{scratch}/cache"
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    for _ in range(2):
        rows = count_tokens(df, path, cache).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            text = r.text or ""
            assert (r.n_bytes, r.n_tokens) == (len(text.encode()), direct(name, text))
            assert r.over_limit == (r.n_tokens > 4096)
    stored = spark.read.parquet(cache)
    # The second run finds all contents in the cache.
    assert stored.count() == stored.select("digest").distinct().count() == (4 if name.endswith(".model") else 5)
    assert count_tokens(df.limit(0), path, cache).count() == 0


def test_another_tokenizer_has_counts_of_its_own(spark, scratch):
    df = spark.createDataFrame([(1, "unbelievable tokenizers")], "doc_id long, text string")
    for name in ("piece_bpe_32k.model", "word_bpe_49k.json"):
        row = count_tokens(df, os.path.join(FOLDER, name), f"{scratch}/both").first()
        assert row.n_tokens == direct(name, "unbelievable tokenizers")
    assert spark.read.parquet(f"{scratch}/both").select(F.countDistinct("tokenizer")).first()[0] == 2
