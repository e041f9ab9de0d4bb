"""Removed bytes equal those of a plain search for repeated 50-byte strings."""

import random

import pytest

from hopper.llm.repeated_passages import remove_repeats
from tests.conftest import data_dir


def plain(rows):
    """(bytes, removed, spans, rest) for each row, by filing all 50-byte strings under their smallest id."""
    last, first = 1 << 63, {}
    texts = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - 49):
            key = t[k : k + 50]
            first[key] = min(first.get(key, last), i)
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def check(spark, rows):
    df = spark.createDataFrame([(n, *r, 0) for n, r in enumerate(rows)], "row long, doc_id long, text string, N_SPANS int")
    got = {r.row: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in remove_repeats(df).collect()}
    assert len(got) == len(rows)
    for n, want in enumerate(plain(rows)):
        assert got[n] == want, (n, rows[n][0], want[:3], got[n][:3])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text")
    check(spark, [tuple(r) for r in docs.collect()])


def test_shared_pieces_at_all_offsets(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [letters(n) for n in (44, 49, 50, 51, 60, 90, 300)] + ["ab" * 60, "z" * 130]
    rows = []
    for i in range(150):
        rows.append((rng.choice([i, i, i, None]), "".join(rng.choice([letters(rng.randrange(90)), rng.choice(shared)]) for _ in range(rng.randrange(7)))))
    rows += [(3, rows[5][1]), (400, rows[5][1]), (None, None), (7, ""), (500, shared[-3] * 2_000), (501, shared[-3] * 2_000)]
    check(spark, rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
