"""Pre-write checks and reconciliation between a source and its Raw copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions.columns import ntz_literal

from hopper.operators.merge import key_present


def schema_check(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """Column-by-column comparison (names without case) of source and target."""
    def listing(df):
        return {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}

    src, tgt = listing(source), listing(target)
    rows = []
    for low in list(src) + [n for n in tgt if n not in src]:
        s, t = src.get(low), tgt.get(low)
        if s and t:
            status = "both" if s[1] == t[1] else "type_differs"
        else:
            status = "only_source" if s else "only_target"
        rows.append(((s or t)[0], status, s[1] if s else None, t[1] if t else None))
    return spark.createDataFrame(rows, "column_name string, status string, source_type string, target_type string")


def refuse_new_columns(source: DataFrame, target: DataFrame) -> None:
    """Raise when the source has columns the target lacks (targets never evolve)."""
    have = {c.lower() for c in target.columns}
    extra = [c for c in source.columns if c.lower() not in have]
    if extra:
        raise ValueError(f"source columns missing from the target: {extra}")


def source_key_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys on two or more rows, with row count and count of distinct versions.

    Versions are counted by first collapsing exact repeats, then counting
    per key. Rows are hash-partitioned once on the key; both aggregations
    reuse that layout.
    """
    present = df.where(key_present(keys)).repartition(*keys)
    per_row = present.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") > 1)


def reconcile(source: DataFrame, target: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Categories of keys: only_source, only_target, same, different, null_key.

    For each key the sets of distinct rows over ``columns`` are compared
    (NULL equals NULL, as grouping does). Both sides are tagged, unioned and
    hash-partitioned once on the key; both aggregations reuse that layout.
    """
    tagged = source.select(*columns, F.lit(1).alias("side")).unionByName(
        target.select(*columns, F.lit(2).alias("side"))
    )
    null_rows = tagged.where(~key_present(keys)).agg(F.count(F.lit(1)).alias("keys")).select(
        F.lit("null_key").alias("category"), "keys"
    )
    keyed = tagged.where(key_present(keys)).repartition(*keys)
    rows = keyed.groupBy(*columns).agg(F.bit_or("side").alias("sides"))
    per_key = rows.groupBy(*keys).agg(
        F.bit_or("sides").alias("any_side"), F.bool_and(F.col("sides") == 3).alias("all_both")
    )
    category = (
        F.when(F.col("any_side") == 1, "only_source")
        .when(F.col("any_side") == 2, "only_target")
        .when(F.col("all_both"), "same")
        .otherwise("different")
    )
    counted = per_key.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("keys"))
    return counted.unionByName(null_rows.where(F.col("keys") > 0))


def missed_late_rows(
    source: DataFrame,
    target: DataFrame,
    keys: list[str],
    change_column: str,
    insert_column: str,
    lookbacks: list[int],
) -> DataFrame:
    """Per lookback: source rows whose key is absent from the target and that
    an incremental extract from that lookback's mark would not read.

    The mark is midnight of (target maximum - lookback days); all lookbacks
    are counted in one aggregation over the anti-joined rows.
    """
    top = target.agg(F.max(change_column)).first()[0]
    absent = source.where(key_present(keys)).join(target.select(*keys).distinct(), keys, "left_anti")
    stats = []
    for lookback in lookbacks:
        if top is None:
            unread = F.lit(False)
        else:
            mark = dt.datetime.combine((top - dt.timedelta(days=lookback)).date(), dt.time())
            m = ntz_literal(mark)
            read = F.coalesce(F.col(change_column) >= m, F.lit(False)) | F.coalesce(
                F.col(insert_column) >= m, F.lit(False)
            )
            unread = ~read
        stats.append(
            F.count_if(unread).alias(f"unread{len(stats)}")
        )
    # Counting per key first keeps one row per key, where distinct counts would repeat each row.
    per_key = absent.groupBy(*keys).agg(*stats)
    totals = [
        F.struct(
            F.lit(int(lookback)).alias("lookback_days"),
            F.coalesce(F.sum(f"unread{i}"), F.lit(0)).cast("bigint").alias("missed_rows"),
            F.count_if(F.col(f"unread{i}") > 0).cast("bigint").alias("missed_keys"),
        )
        for i, lookback in enumerate(lookbacks)
    ]
    return per_key.agg(F.array(*totals).alias("r")).select(F.explode("r").alias("r")).select("r.*")
