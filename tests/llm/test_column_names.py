"""Columns named like those that an operator works with come out as they went in."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hopper.llm import bag_minhash, license_scan, line_cleaning, quality_model, repeated_passages, source_mix, token_counts

NAMES = ["_n", "_DIGEST", "_known", "_mix", "_copy", "_expected", "_id", "_chosen", "_stats", "_lines", "_removed", "_scan", "_words", "_size", "_short", "_first", "_kept", "_spans", "~_n"]
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

OPERATORS = {
    "token counts": lambda d, folder: token_counts.count_tokens(d, MODEL, f"{folder}/cache"),
    "line cleaning": lambda d, folder: line_cleaning.clean_documents(d),
    "license scan": lambda d, folder: license_scan.scan_licenses(d),
    "features": lambda d, folder: quality_model.with_features(d),
    "near-duplicates": lambda d, folder: bag_minhash.keep_one(d),
    "passages": lambda d, folder: repeated_passages.remove_repeats(d),
    "mix": lambda d, folder: source_mix.apply_mix(d, source_mix.plan_mix(d, [1], 1.0)),
}


def _documents(spark, names):
    rows = spark.createDataFrame([(1, "a few words of text", "x"), (2, None, "x")], "doc_id long, text string, source string")
    return rows.select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names))


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_columns_of_any_name(spark, scratch, name):
    rows = OPERATORS[name](_documents(spark, NAMES), scratch).select("doc_id", *(f"`{n}`" for n in NAMES)).collect()
    assert sorted(map(tuple, rows)) == [(i, *(f"{n} {i}" for n in NAMES)) for i in (1, 2)]


def test_stages_keep_columns_named_like_results(spark, scratch):
    names = ["n_bytes", "n_spans", "lines", "score", "document"]
    docs = _documents(spark, names).withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.remove_repeated_passages):
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        assert sorted(map(tuple, out.select("doc_id", *names).collect())) == [(i, *(f"{n} {i}" for n in names)) for i in (1, 2)]
