"""Runnable jobs over the tables below one folder, each of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.llm import bag_minhash, license_scan, line_cleaning, quality_model, repeated_passages, source_mix, token_counts, topk, warc
from hopper.llm.sentencepiece_codec import encode_and_decode
from hopper.session import new_workspace

#: Sources take these weights in turn; the mix has one and a half times all words.
MIX_WEIGHTS, MIX_SHARE = [3, 1, 2], 1.5
#: Labelled documents that the quality model is fitted to at most.
FIT_ROWS = 50_000


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    texts = _table(spark, tables_dir, "documents").select("doc_id", "text")
    done = encode_and_decode(texts, piece_model())
    return done.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, by way of a digest cache for this run."""
    texts = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cache = new_workspace(spark, "token-counts")
    counted = token_counts.count_tokens(texts, piece_model(), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document; longer documents are likelier."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", F.log1p(F.length("text")).alias("weight"))
    sizes = source_mix.plan_mix(documents, MIX_WEIGHTS, MIX_SHARE, weight="weight").sizes
    return sizes.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, then read the records back."""
    folder = f"{new_workspace(spark, 'warc')}/archives"
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return page_records(spark, folder)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in web archives, with length and digest of the payloads as stored.

    Revisits store no payload; theirs are taken from the headers.
    """
    records = warc.read_archives(spark, folder).where(F.col("record_type").isin("response", "revisit"))
    stored = F.col("record_type") == "response"
    return records.select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, warc.base32(F.sha1("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
        "target_uri",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of greatest inner product for every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", topk.whole_steps("embedding").alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def line_cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of line-first cleaning for each document."""
    judged = line_cleaning.clean_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.round("lost", 6).alias("lost")
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels found in each document."""
    scanned = license_scan.scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scanned.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def held_out() -> Column:
    """The third of documents whose labels the quality model never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_features(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The quality model's features of all documents, worked out once and kept as a table."""
    folder = f"{new_workspace(documents.sparkSession, 'quality')}/features"
    quality_model.with_features(documents.select(*keep, "text")).drop("text").write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def fitted_model(features: DataFrame, labels: DataFrame) -> quality_model.AdditiveModel:
    """A model fitted to the quality labels outside the held-out third."""
    return quality_model.fit(*quality_model.training_rows(features, labels.where(~held_out()), "quality", FIT_ROWS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score and class."""
    features = quality_features(_table(spark, tables_dir, "documents"), ["doc_id"])
    scored = quality_model.score(features, fitted_model(features, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return bag_minhash.near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "class_id")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    left = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
