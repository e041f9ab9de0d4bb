"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into blocks. Each block sorts its rows by every dimension
and reads these lists from the end that favours a query, scoring the rows it
meets in full. Once the best score that an unread row could have is below the
k-th score found, the query is done with the block. Each block gives its best
k rows per query; the best of all blocks are the answer.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Candidates in a block, and queries that meet a block in one task.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096
#: Queries that read the lists together.
GROUP = 256
#: Whole numbers up to here are exact as doubles.
EXACT = float(1 << 53)
#: Stands for the score of a query's own row.
NONE = -(1 << 63) + 1


def whole_steps(vector: str | Column, steps: int = 64) -> Column:
    """Each component x as floor(steps * x); NULL unless all components are finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    sound = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(sound, F.transform(v, lambda x: F.floor(x.cast("double") * steps)))


def _product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as int64, by floating point where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if largest < EXACT:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def threshold_search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The k best (query position, id, score) for each query, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    n = len(ids)
    lists = np.argsort(rows, axis=0, kind="stable")
    found = []
    for start in range(0, len(queries), GROUP):
        active = np.arange(start, min(start + GROUP, len(queries)))
        best_score = np.full((len(active), 0), 0, np.int64)
        best_row = np.full((len(active), 0), 0, np.int64)
        seen = np.zeros(n, bool)
        depth = 0
        while len(active):
            depth = min(n, max(64, depth * 4))
            met = np.zeros(n, bool)
            met[lists[:depth].ravel()] = True
            met[lists[n - depth :].ravel()] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            q = queries[active]
            score = _product(q, rows[new])
            row = np.broadcast_to(new, score.shape)
            own = query_ids[active][:, None] == ids[new][None, :]
            score = np.concatenate([best_score, np.where(own, NONE, score)], axis=1)
            row = np.concatenate([best_row, row], axis=1)
            if score.shape[1] > k:
                # All rows that beat or equal the k-th score, so that ties can go by id.
                kth = -np.partition(-score, k - 1, axis=1)[:, k - 1 : k]
                kept_score, kept_row = np.empty((len(active), k), np.int64), np.empty((len(active), k), np.int64)
                for i in range(len(active)):
                    at = np.flatnonzero(score[i] >= kth[i])
                    at = at[np.lexsort((row[i][at], -score[i][at]))[:k]]
                    kept_score[i], kept_row[i] = score[i][at], row[i][at]
                score, row = kept_score, kept_row
            if depth >= n or seen.all():
                done = np.ones(len(active), bool)
            else:
                # No unread row has a greater component than the next one in each list.
                high, low = rows[lists[n - 1 - depth], np.arange(rows.shape[1])], rows[lists[depth], np.arange(rows.shape[1])]
                bound = _product(np.maximum(q, 0), high[None, :])[:, 0] + _product(np.minimum(q, 0), low[None, :])[:, 0]
                done = (score.shape[1] >= k) & (bound < score.min(axis=1, initial=np.iinfo(np.int64).max))
            for i in np.flatnonzero(done):
                real = score[i] > NONE
                found.append((np.full(real.sum(), active[i]), ids[row[i][real]], score[i][real]))
            active, best_score, best_row = active[~done], score[~done], row[~done]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k candidates of greatest inner product for each query: query_id, rank, vec_id, score.

    Vectors are arrays of whole numbers. Rows with a NULL id or vector take no
    part, and no row is a candidate for a query of its own id. Of several rows
    with one id the greatest vector counts. A shorter vector reads as zero
    past its end. Ties go to the smaller id. Queries with fewer than k
    candidates get them all; other columns are ignored.
    """

    def one_per_id(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
        return rows.where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.max("v").alias("v"))

    blocks = max(1, -(-candidates.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    deal = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = one_per_id(candidates).select("id", "v", deal(1, blocks).alias("block"), every(groups).alias("part"))
    right = one_per_id(queries).select("id", "v", every(blocks).alias("block"), deal(2, groups).alias("part"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if len(rows) == 0 or len(asked) == 0:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(rows["v"].map(len).max(), asked["v"].map(len).max(), 1)
        query_ids = asked["id"].to_numpy()
        q, ids, score = threshold_search(rows["id"].to_numpy(), _matrix(rows["v"], width), query_ids, _matrix(asked["v"], width), k)
        return pd.DataFrame({"query_id": query_ids[q.astype(np.int64)], "vec_id": ids, "score": score})

    best = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
