"""Text statistics against a plain count, and verdicts on labelled documents."""

import re
from collections import Counter

import pytest

from hopper.llm.line_cleaning import clean_documents
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def check(rows):
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(r.text), r.text


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir(scale)}/labels.parquet").dropDuplicates(["doc_id"]).dropna()
    rows = clean_documents(docs).collect()
    assert len(rows) == docs.count()
    check(rows)
    quality = {r.doc_id: r.quality for r in labels.collect()}
    good = [r.kept for r in rows if quality.get(r.doc_id) == 1 and not r.base_failed]
    poor = [r.kept for r in rows if quality.get(r.doc_id) == 0]
    assert sum(good) / len(good) > 0.98 and sum(poor) / len(poor) < 0.2


def test_lines_and_odd_rows(spark):
    prose = "The ship left the harbour before dawn, and nobody saw it go."
    page = "\n".join(["Home | News | Sport | About", prose, "Accept cookies to go on.", "", "It came back on Monday.", "BUY NOW!! BEST PRICES!! TODAY!!"])
    rows = [(1, page, 0), (1, page, 0), (None, None, 0), (2, "", 0), (3, "a b c d e f a b c d e f", 0), (4, "x y\tz\x0b " * 9_000, 0), (5, "A a b\x85c d", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, KEPT int")
    out = clean_documents(df).collect()
    assert len(out) == 7
    check(out)
    assert out[0].clean_text == f"{prose}\n\nIt came back on Monday." and out[0].kept
    assert [r.kept for r in out[2:]] == [False] * 5
    assert clean_documents(df.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["यह एक अच्छा और पूरा वाक्य है जो यहाँ ठीक से समाप्त होता है।", "هل هذه جملة عربية جيدة وكاملة تنتهي هنا بعلامة استفهام صحيحة؟", "یہ ایک اچھا اور مکمل جملہ ہے جو یہاں ختم ہوتا ہے۔"])
def test_sentences_of_other_scripts_stay(spark, text):
    assert clean_documents(spark.createDataFrame([(text,)], "text string")).first().kept
