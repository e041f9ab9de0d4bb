"""Each stage's decisions show in its output, on documents with odd rows too."""

import os

import sentencepiece

import corpus_pipeline
from tests.conftest import data_dir


def test_stages(spark, scratch):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        counts.append(docs.count())
        if number < 4:
            assert docs.columns == columns
    raw, good, single, cut, mixed, encoded = counts
    assert 0.7 * raw < good < 0.95 * raw and 0.7 * good < single < good
    assert cut == single and mixed == encoded
    copies = docs.groupBy("doc_id").count().selectExpr("max(count)").first()[0]
    assert copies == 2
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = dict(spark.read.parquet(f"{scratch}/3").select("doc_id", "text").collect())
    for row in docs.collect():
        assert row.round_trip and row.token_ids == library.encode(texts[row.doc_id] or "")


def test_cuts_take_whole_characters_and_no_others(spark):
    # Made-up texts; "é" and "è" share their first byte, "é" and "ũ" their last.
    passage = "a passage of more than fifty bytes that two texts have in common"
    rows = [(1, f"one é{passage}é"), (2, f"t\ufffdo ũ{passage}è \ufffd end"), (3, "short \ufffd")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    got = {r.doc_id: (r.text, r.n_chars) for r in left.collect()}
    assert {i: t for i, (t, _) in got.items()} == {1: rows[0][1], 2: "t\ufffdo  \ufffd end", 3: "short \ufffd"}
    assert all(n == len(t) for t, n in got.values())
