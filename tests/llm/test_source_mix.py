"""Targets by repeated resharing, and mixes that come near them."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hopper.llm.source_mix import apply_mix, plan_mix
from tests.conftest import data_dir


def targets_by_resharing(sizes, weights, share, most):
    """Give every open source its share; stop those above their limit; go on with the rest."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, out = share * sum(sizes.values()), set(names), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if left * weight[s] / total >= most * sizes[s]}
        if not over:
            out |= {s: left * weight[s] / total for s in open_sources}
            break
        out |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_sources -= over
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_mix_of_all_sources(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    mix = plan_mix(docs, [3, 1, 2], 1.5)
    rows = mix.sizes.collect()
    texts = docs.select("doc_id", "text", "source").collect()
    assert sorted((r.id, r.size) for r in rows) == sorted((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in texts)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    want = targets_by_resharing(sizes, [3, 1, 2], 1.5, 2.0)
    for source, target in want.items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 0.02 * target
    again = plan_mix(docs, [3, 1, 2], 1.5)
    assert sorted(map(str, again.sizes.collect())) == sorted(map(str, rows))
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_heavier_documents_are_taken_more_often(spark):
    # Source "a" gets three fifths of its words, "b" as many as two copies of each document.
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', 20) AS text", "IF(id < 5000, 'a', 'b') AS source", "1 + id % 3 AS weight")
    mix = plan_mix(docs, [3, 2], 5000 / 6000, weight="weight")
    taken = mix.sizes.groupBy("source", (F.col("id") % 3).alias("w")).agg(F.avg("copies").alias("mean"))
    mean = {(r.source, r.w): r["mean"] for r in taken.collect()}
    assert [mean["a", w] for w in range(3)] == pytest.approx([0.3, 0.6, 0.9], abs=0.04)
    assert [mean["b", w] for w in range(3)] == [2, 2, 2]
    assert mix.sizes.where("source = 'a'").agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == 60_000
    applied = apply_mix(docs, mix, weight="weight").groupBy("doc_id").count()
    assert {tuple(r) for r in applied.collect()} == {(r.id, r.copies) for r in mix.sizes.collect() if r.copies}


def test_odd_rows(spark):
    rows = [(None, None, None, 1), (1, "a b c", "x", 1), (1, "a b c", "x", 1), (2, "", "x", 2), (3, "w " * 20_000, "y", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mix = plan_mix(df, [1], 1.5)
    assert mix.sizes.count() == 5
    assert set(apply_mix(df, mix).columns) == set(df.columns)
    empty = df.limit(0)
    assert plan_mix(empty, [1], 1.5).sizes.count() == 0
    assert apply_mix(empty, plan_mix(empty, [1], 1.5)).count() == 0
