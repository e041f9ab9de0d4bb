"""Encoding by distinct marked words equals the library's own encoding and decoding."""

import os
import random

import pytest
import sentencepiece

from hopper.llm.sentencepiece_codec import PieceTable, encode_and_decode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_match_the_library(library):
    # Made-up texts that mix blanks, markers, control characters and special strings.
    parts = ["a", "the", "ing", " ", "  ", "▁", "\n", "\t", "\x00", "é", "漢", "😀", "<s>", "</s>", "<0x41>", " ", "́"]
    rng = random.Random(5)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(4000)]
    with open(MODEL, "rb") as f:
        table = PieceTable(f.read(), limit=500)
    for start in range(0, len(texts), 400):
        some = texts[start : start + 400]
        ids, back = table.convert(some)
        for text, packed, decoded in zip(some, ids, back):
            want = library.encode(text)
            assert memoryview(packed).cast("i").tolist() == want
            assert decoded == library.decode(want)


def test_odd_rows_and_clashing_columns(spark, library):
    long_text = "word and words " * 30_000
    rows = [(1, "A b  c", 7), (1, "A b  c", 7), (2, None, 8), (None, "", 9), (3, long_text, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, TOKEN_IDS int")
    out = encode_and_decode(df, MODEL)
    assert out.columns == ["doc_id", "text", "token_ids", "decoded_text"]
    got = sorted(out.collect(), key=str)
    assert len(got) == 5
    for row in got:
        want = library.encode(row.text or "")
        assert row.token_ids == want and row.decoded_text == library.decode(want)
    assert encode_and_decode(df.limit(0), MODEL).count() == 0
