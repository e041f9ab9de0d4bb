"""Keyed merge (upsert) on plain Parquet, without row-level table operations.

Semantics: a target row matches when every key column is non-null and
equal; each matching target row (repeats included) takes all values of the
source winner; unmatched winners and NULL-key source rows are inserted;
nothing is deleted.

Plan: the source is reduced to one winner per key with a partial
aggregate (``max`` over a struct ordered by the tie-break columns); the
target is left-joined to the staged winners, which Catalyst broadcasts when
the staged files are below the broadcast threshold, so a large target is
streamed without a shuffle; inserts are winners anti-joined with the keys
that matched (found from a key-only scan of the target).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "__matched"
CONFLICT = "__conflict"
ROWS = "__rows"
WIN_PREFIX = "__w_"


class DuplicateKeyError(ValueError):
    pass


def key_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def winners(source: DataFrame, keys: list[str], order_by: list[str] | None) -> DataFrame:
    """One row per non-null key: the greatest by ``order_by`` (NULL lowest).

    Exact repeats collapse on their own. Without ``order_by`` a key with two
    different rows is a conflict, flagged in column ``__conflict``.
    """
    rest = [c for c in source.columns if c not in keys]
    present = source.where(key_present(keys))
    if order_by:
        ordered = list(order_by) + [c for c in rest if c not in order_by]
        best = F.max(F.struct(*ordered)).alias("__best")
        agg = present.groupBy(*keys).agg(best, F.count(F.lit(1)).alias(ROWS))
        return agg.select(
            *keys, *[F.col(f"__best.{c}").alias(c) for c in rest], F.lit(False).alias(CONFLICT), ROWS
        )
    row = F.struct(*rest)
    agg = present.groupBy(*keys).agg(
        F.max(row).alias("__best"), F.min(row).alias("__least"), F.count(F.lit(1)).alias(ROWS)
    )
    return agg.select(
        *keys,
        *[F.col(f"__best.{c}").alias(c) for c in rest],
        (F.col("__best") != F.col("__least")).alias(CONFLICT),
        ROWS,
    )


def null_key_rows(source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows with a NULL key column; exact repeats once (``__rows`` counts them)."""
    return (
        source.where(~key_present(keys))
        .groupBy(*source.columns)
        .agg(F.count(F.lit(1)).alias(ROWS))
        .withColumn(CONFLICT, F.lit(False))
    )


def merge_source(source: DataFrame, keys: list[str], order_by: list[str] | None) -> DataFrame:
    """The rows a merge applies: winners plus NULL-key rows.

    ``__conflict`` flags keys with different rows; ``__rows`` is how many
    source rows each applied row stands for.
    """
    return winners(source, keys, order_by).unionByName(null_key_rows(source, keys))


def apply_to_target(target: DataFrame, applied: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows with matched ones replaced; adds boolean ``__matched``.

    ``applied`` must hold unique non-null keys (winners). Its columns keep
    their names up to the join: with :func:`not_in_target` beside it, Spark then
    moves the winners to their keys' partitions once for both.
    """
    old, new = (lambda c: F.col(f"old.`{c}`")), (lambda c: F.col(f"new.`{c}`"))
    same = [old(k) == new(k) for k in keys]
    joined = target.alias("old").join(applied.select(*target.columns).alias("new"), same, "left")
    hit = new(keys[0]).isNotNull()
    cols = []
    for c in target.columns:
        typ = target.schema[c].dataType
        cols.append(old(c) if c in keys else F.when(hit, new(c).cast(typ)).otherwise(old(c)).alias(c))
    return joined.select(*cols, hit.alias(MATCHED))


def not_in_target(applied: DataFrame, hit_keys: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Winners, in the target's columns, whose key is not among ``hit_keys``, those that the target has."""
    return applied.select(*columns).join(hit_keys, keys, "left_anti").select(*columns)


def merge_changes(source: DataFrame, target: DataFrame, keys: list[str], order_by: list[str] | None) -> DataFrame:
    """Kept source rows with the number of target rows each matches and the action."""
    applied = merge_source(source, keys, order_by).drop(CONFLICT, ROWS)
    counts = target.where(key_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("matched_rows"))
    joined = applied.join(counts, keys, "left")
    matched = F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint")
    return joined.withColumn("matched_rows", matched).withColumn(
        "action", F.when(matched > 0, "update").otherwise("insert")
    )
