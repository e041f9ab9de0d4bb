"""Signatures estimate weighted similarity; classes equal those of a full comparison."""

import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from hopper.llm import bag_minhash as bm
from tests.conftest import data_dir


def bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def full_classes(rows):
    """Classes by comparing all pairs of texts that share a run of words."""
    texts = {t or "" for _, t in rows}
    bags, runs, parent = {t: bag(t) for t in texts}, {}, {t: t for t in texts}

    def root(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for t, b in bags.items():
        for run in b:
            runs.setdefault(run, []).append(t)
    for a, b in {tuple(sorted(p)) for ts in runs.values() for p in combinations(ts, 2)}:
        if similarity(bags[a], bags[b]) >= 0.8:
            parent[root(a)] = root(b)
    first = {}
    for i, t in rows:
        r = root(t or "")
        first[r] = min(first.get(r, i), i)
    return {i: first[root(t or "")] for i, t in rows}


def test_signing_many_texts_takes_little_memory():
    words = [np.random.default_rng(i).integers(0, 1 << 62, 500) for i in range(4000)]
    texts = pd.DataFrame({"digest": b"", "id": range(4000), "words": words})
    tracemalloc.start()
    signed = sum(len(part) for part in bm._bands([texts]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed == 4000 and peak < 100e6


def test_registers_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(2)
    for _ in range(5):
        weights = rng.integers(0, 9, (2, 60))
        runs = rng.integers(0, 1 << 62, 60).astype(np.uint64)
        text = np.concatenate([np.full(w.sum(), i) for i, w in enumerate(weights)])
        run = np.concatenate([np.repeat(runs, w) for w in weights])
        a, b = bm.bag_minhash(text, run, 2, registers=4000)
        want = np.minimum(*weights).sum() / np.maximum(*weights).sum()
        assert abs(np.mean(a == b) - want) < 0.04


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").dropDuplicates(["doc_id"]).collect()]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = bm.near_duplicates(df).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.class_id for r in out} == full_classes(rows)
    assert sorted(r.doc_id for r in out if r.leader) == sorted({r.class_id for r in out})


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(bm, "BLOCK", 4)
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):
        words = list(base)
        for k in rng.integers(0, 120, 1 + i % 4):
            words[k] = f"x{rng.integers(1 << 40)}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r.class_id for r in bm.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == full_classes(rows)


def test_texts_that_share_only_a_template_stay_apart(spark, scratch, monkeypatch):
    monkeypatch.setattr(bm, "SKETCHES", 64)
    rng = np.random.default_rng(5)
    template = " ".join(f"t{i}" for i in range(60))
    own = [" ".join(f"u{x}" for x in rng.integers(0, 1 << 40, 38)) for _ in range(800)]
    rows = [(i, f"{template} {o}") for i, o in enumerate(own)] + [(1000 + i, f"{template} {o} end") for i, o in enumerate(own[:50])]
    assert 0.35 < similarity(bag(rows[0][1]), bag(rows[1][1])) < 0.5
    df = spark.createDataFrame(rows, "doc_id long, text string")
    _, nodes = bm.signed_texts(df, scratch + "/signed")
    met = bm._meetings(nodes, scratch + "/met")
    # Most share a band with some other text, but their sketches tell them apart.
    assert met.where("node <> hub").select("node").distinct().count() > 600
    text = {r.node: r.first % 1000 for r in nodes.collect()}
    links = {(r.a, r.b) for r in bm._like_sketches(met).collect()}
    assert {text[a] for a, b in links if text[a] == text[b]} == set(range(50))
    assert len({frozenset(p) for p in links if text[p[0]] != text[p[1]]}) < 40
    got = {r.doc_id: r.class_id for r in bm.near_duplicates(df).collect()}
    assert got == {i: i % 1000 for i, _ in rows}


def test_odd_rows(spark):
    rows = [(5, None, 1), (4, "", 1), (3, "a b", 1), (2, "a  b", 1), (2, "c", 1), (None, "c", 1), (None, "z", 1), (7, "q " * 30_000, 1), (7, "q " * 30_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    out = sorted(((str(r.doc_id), r.class_id, r.leader) for r in bm.near_duplicates(df).collect()), key=str)
    assert out == sorted(
        [("5", 4, False), ("4", 4, True), ("3", 2, False), ("2", 2, True), ("2", 2, True), ("None", 2, False), ("None", None, True), ("7", 7, True), ("7", 7, True)],
        key=str,
    )
    assert bm.near_duplicates(df.limit(0)).count() == 0
