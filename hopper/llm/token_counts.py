"""Token counts kept in a cache keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
import importlib.metadata
import os
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopper.llm.text import whole, works_with
from hopper.session import is_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"
#: Characters handed to the tokenizer at once.
BATCH_CHARS = 4_000_000


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer's file and of the library version that runs it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as f:
        content = f.read()
    return hashlib.sha256(content + f"{library} {importlib.metadata.version(library)}".encode()).hexdigest()


def load_counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, without begin, end or added special tokens."""
    if name.endswith(".model"):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def normalised(text: str | Column, tokenizer_file: str) -> Column:
    """The text with characters that the tokenizer can't tell apart made equal.

    SentencePiece reads its word marker as a blank; other tokenizers see each
    character, so their texts stay as they are.
    """
    return F.replace(whole(text), F.lit("▁"), F.lit(" ")) if tokenizer_file.endswith(".model") else whole(text)


@works_with("_n", "_digest", "_known")
def count_tokens(texts: DataFrame, tokenizer_file: str, cache: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to each row.

    Counts come from the Parquet table ``cache``, which is created if absent.
    Contents that it lacks for this tokenizer version are encoded once each,
    however often they repeat, and appended to it. Rows stay as many as they
    were; other columns are kept, and columns with the added names replaced.
    A NULL text counts as empty: no bytes, no tokens.
    """
    spark = texts.sparkSession
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    version, name = tokenizer_version(tokenizer_file), os.path.basename(tokenizer_file)
    digest = F.unhex(F.sha2(normalised(text, tokenizer_file).cast("binary"), 256))

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("_n"))

    def encode(batches):
        count = load_counter(name, content)
        for pdf in batches:
            part = pdf["_text"].str.len().cumsum() // BATCH_CHARS
            for _, rows in pdf.groupby(part):
                yield pd.DataFrame({"digest": rows["digest"], "tokenizer": version, "n_tokens": count(rows["_text"].tolist())})

    missing = texts.select(digest.alias("digest"), whole(text).alias("_text"))
    if is_table(spark, cache):
        missing = missing.join(known().select("digest"), "digest", "left_anti")
    missing = missing.groupBy("digest").agg(F.first("_text").alias("_text"))
    missing.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)

    # Only the digest and the columns asked for travel to the join.
    rows = texts.drop("n_tokens", "over_limit").withColumn("n_bytes", F.octet_length(whole(text)).cast("long"))
    found = rows.withColumn("_digest", digest).join(known().withColumnRenamed("digest", "_known"), F.col("_digest") == F.col("_known"))
    return found.withColumn("n_tokens", F.col("_n")).withColumn("over_limit", F.col("_n") > limit).drop("_digest", "_known", "_n")
