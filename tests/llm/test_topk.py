"""The threshold algorithm gives what scoring every row gives."""

import numpy as np
import pytest

from hopper.llm.jobs import nearest_vectors
from hopper.llm.topk import threshold_search, top_k
from tests.conftest import data_dir


def brute(vectors, asked, k):
    out = set()
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_all_vectors(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").select("vec_id", "embedding").collect()
    sound = {i: v for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    steps = {i: [int(np.floor(64 * x)) for x in v] for i, v in sound.items()}
    got = nearest_vectors(spark, data_dir(scale)).collect()
    want = brute(steps, [i for i in steps if i % 20 == 0], 20)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_lists_are_left_early_when_the_bound_allows():
    # A few long vectors beat all others, so the bound falls below the k-th score soon.
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 3, (5000, 4))
    rows[:10] += 1000
    ids = np.arange(5000)
    q, found, score = threshold_search(ids, rows, np.array([-1]), np.array([[1, 2, 0, 1]]), 5)
    order = sorted(range(5000), key=lambda i: (-int(rows[i] @ [1, 2, 0, 1]), i))[:5]
    assert found.tolist() == order and q.tolist() == [0] * 5


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [1]), (2, []), (3, None), (None, [5, 5]), (4, [1, 2]), (5, [1 << 40, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in top_k(df, df.where("vec_id = 0"), 3).collect()]
    assert got == [(0, 1, 5, (1 << 40) + 2), (0, 2, 4, 5), (0, 3, 1, 1)]
    assert top_k(df.limit(0), df, 3).count() == 0 and top_k(df, df.limit(0), 3).count() == 0
