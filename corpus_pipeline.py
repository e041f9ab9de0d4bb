"""From raw documents to token ids: filter, de-duplicate, mix and encode.

STAGES lists the steps in order. Each is a function of (spark, docs,
tables_dir) that returns a DataFrame; run() writes each result as Parquet and
hands it to the next step. All steps but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.llm import bag_minhash, jobs, quality_model, repeated_passages, sentencepiece_codec, source_mix
from hopper.llm.text import put_aside
from hopper.session import new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to the labels of ``tables_dir``, rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    labelled = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    model = jobs.fitted_model(jobs.quality_features(labelled, ["doc_id"]), labels)
    # Within a struct, the documents' own columns can't meet those of the features.
    features = quality_model.with_features(docs.select("text", F.struct("*").alias("document")))
    return quality_model.score(features, model).where("score >= 0.5").select("document.*")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return bag_minhash.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; characters parted by a cut go too."""
    free, back = put_aside(docs, ["n_bytes", "n_removed", "n_spans"])
    left = repeated_passages.remove_repeats(free, whole_characters=True)
    left = left.withColumn("text", F.col("text").cast("string")).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(free.columns).withColumnsRenamed(back)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources come near their weights."""
    return source_mix.apply_mix(docs, source_mix.plan_mix(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text (markers read as blanks)."""
    done = sentencepiece_codec.encode_and_decode(docs, jobs.piece_model())
    same = F.col("decoded_text") == F.replace(F.coalesce("text", F.lit("")), F.lit(sentencepiece_codec.MARK), F.lit(" "))
    return done.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_near_duplicate),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``."""
    folder = new_workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
