"""Composite Raw loads: extract, transform, protect, write, log.

Each load is one lazy chain from the extract to the write; actions happen
only where a result must be known before continuing (the high-water mark,
the row count that decides batching, the staged merge inputs).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions.columns import MONTH_CODE_COLUMN, parse_list
from hopper.functions.protect import Secrets, encrypt_columns, tokenize_columns
from hopper.functions.transforms import apply_transform
from hopper.operators import batches as B
from hopper.operators import merge as M
from hopper.operators import sinks
from hopper.operators import versions as V
from hopper.operators.audit import APPEND, OVERWRITE, LoadStats, append_log, stats_frame, write_time
from hopper.operators.marks import mark_value
from hopper.plans.entity import EntitySpec
from hopper.session import is_table, remove_own_folder
from hopper.sources import relational as R
from hopper.warehouse import Warehouse

BATCH_THRESHOLD = 1_000_000
BATCHES = 10
#: Rows in a sorted range of a batched load, at most about.
RANGE_ROWS = 2_000_000


def protect(df: DataFrame, spec: EntitySpec, secrets: Secrets | None) -> DataFrame:
    """Transform, then tokens if flagged, then encryption if flagged."""
    out = apply_transform(df, spec.transform)
    if spec.tokenize and spec.token_classes:
        out = tokenize_columns(out, spec.token_classes, _need(secrets))
    if spec.encrypt and parse_list(spec.encrypt_columns) not in ([], ["NA"]):
        out = encrypt_columns(out, spec.encrypt_columns, _need(secrets))
    return out


def _need(secrets: Secrets | None) -> Secrets:
    if secrets is None:
        raise ValueError("this entity tokenizes or encrypts: secrets are required")
    return secrets


def ordered_batches(
    df: DataFrame, order_column: str, keys: list[str], warehouse: Warehouse, rows: int, batches: int = BATCHES, protect=None
) -> tuple[list[DataFrame], DataFrame, str]:
    """``df`` in batches of near-equal size, in order of the change column and keys, NULLs first.

    The rows are staged once, after ``protect`` where given. Returns the batches, all rows with their
    ``batchno``, and the staging folder.
    """
    stage = warehouse.staging("batches")
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // RANGE_ROWS))
    staged = B.stage_ranked(df, B.order_columns(order_column, keys), stage, ranges, protect)
    offsets, total = B.partition_offsets(staged)
    numbered = staged.withColumn(B.RANK, B.global_rank(offsets))
    frames = []
    for _, start, end in B.batch_rank_bounds(total, batches):
        # Only the staged files of these ranges are read.
        files = F.col(B.PID).between(*B.partitions_for(offsets, total, start, end))
        frames.append(numbered.where(files).where((F.col(B.RANK) >= start) & (F.col(B.RANK) < end)).drop(B.PID, B.POS, B.RANK))
    return frames, numbered.withColumn("batchno", B.batch_of(F.col(B.RANK), total, batches)), stage


def batched_append(
    df: DataFrame, path: str, table_name: str, order_column: str, keys: list[str], warehouse: Warehouse, rows: int,
    load_time: dt.datetime | None = None, log_path: str | None = None, month_column: str | None = None,
    own_columns: list[str] | None = None, batches: int = BATCHES, protect=None,
) -> list[LoadStats]:
    """Append a large extract in ordered batches, each logged; they come into force together."""
    frames, _, stage = ordered_batches(df, order_column, keys, warehouse, rows, batches, protect)
    ready = [sinks.fit_to_target(part, path, load_time, month_column, own_columns) for part in frames]
    written = sinks.store_all(ready, path, "append")
    stats = [LoadStats(table_name, APPEND, n, n, 0, write_time()) for n in written]
    append_log(df.sparkSession, log_path, stats)
    warehouse.drop_staging(stage)
    return stats


def batched_merge(
    df: DataFrame, path: str, table_name: str, keys: list[str], warehouse: Warehouse, rows: int, order_column: str,
    log_path: str | None, batches: int = BATCHES, current: DataFrame | None = None, **options,
) -> list[LoadStats]:
    """Merge a large extract into an existing target in batches of ascending change date, each logged.

    Later changes of a key come in later batches and win, as in one merge.
    If a batch fails, the target goes back to what it held before the first.
    """
    spark = df.sparkSession
    ties = [c for c in options.get("order_by") or [] if c != order_column]
    frames, numbered, stage = ordered_batches(df, order_column, [*keys, *ties], warehouse, rows, batches)
    # Rows without a key are compared with each other only, so they go together.
    keyed = M.key_present(sinks.spelled(keys, df.columns))
    unkeyed = numbered.where(~keyed).select(df.columns)
    before, stats, name = V.present(spark, path), [], V.writer.get()
    try:
        for number, part in enumerate(frames):
            # Only the last batch signs for the load.
            V.writer.set(name if number == len(frames) - 1 else None)
            part = part.where(keyed)
            part = part if number else part.unionByName(unkeyed)
            stats.append(sinks.write_merge(part, path, table_name, keys, warehouse, current=None if number else current, **options))
    except BaseException:
        if stats and before is not None:
            V.restore(spark, path, before.at)
        elif stats:
            remove_own_folder(spark, f"{path}/_versions")  # the table did not exist before
        raise
    finally:
        V.writer.set(name)
    append_log(spark, log_path, stats)
    warehouse.drop_staging(stage)
    return stats


def batched_overwrite(
    df: DataFrame,
    path: str,
    table_name: str,
    order_column: str,
    keys: list[str],
    warehouse: Warehouse,
    rows: int | None = None,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    threshold: int = BATCH_THRESHOLD,
    batches: int = BATCHES,
    protect=None,
) -> tuple[list[LoadStats], DataFrame]:
    """Overwrite a target in ``batches`` ordered batches once it reaches ``threshold`` rows.

    Batch 1 is logged as the overwrite and the rest as appends; they come into
    force together. Below the threshold there is one write. ``protect``
    (DataFrame -> DataFrame) tokenizes or encrypts the rows before they are stored.
    Returns the statistics and a summary ``(batchno, rows, min_change,
    max_change)`` computed on the executors.
    """
    spark = df.sparkSession
    rows = df.count() if rows is None else rows
    summary_cols = [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(order_column).alias("min_change"),
        F.max(order_column).alias("max_change"),
    ]
    if rows < threshold:
        stats = sinks.write_overwrite(df if protect is None else protect(df), path, table_name, load_time, log_path)
        summary = sinks.read_target(spark, path).agg(*summary_cols).select(F.lit(1).alias("batchno"), "*")
        return [stats], summary
    frames, numbered, stage = ordered_batches(df, order_column, keys, warehouse, rows, batches, protect)
    by_month = is_table(spark, path) and sinks.partitioned_by(spark, path, sinks.MONTH_CODE_COLUMN)
    month = "IA_INSERT_DT" if by_month and "IA_INSERT_DT" in df.columns else None
    parts = [sinks.prepare(part, load_time, month) for part in frames]
    # One after the other, but in force together.
    out_stats = [
        LoadStats(table_name, APPEND if i else OVERWRITE, written, written, 0, write_time())
        for i, written in enumerate(sinks.store_all(parts, path, "overwrite"))
    ]
    append_log(spark, log_path, out_stats)
    summary = numbered.groupBy("batchno").agg(*summary_cols)
    summary_path = warehouse.staging("batch-summary")
    summary.write.parquet(summary_path)
    warehouse.drop_staging(stage)
    return out_stats, spark.read.parquet(summary_path)


def protect_and_write(
    df: DataFrame,
    spec: EntitySpec,
    path: str,
    warehouse: Warehouse,
    secrets: Secrets | None = None,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    current: DataFrame | None = None,
    rows: int | None = None,
    threshold: int = BATCH_THRESHOLD,
    batches: int = BATCHES,
) -> list[LoadStats]:
    """Protect one extract and write it in the entity's ``cdcLogic`` mode.

    Extracts of ``threshold`` rows or more are written in ordered batches,
    by the change column or else the first key column. A missing listed column
    raises before anything is written.
    """
    spec.validate(df.columns)
    name, spark = spec.target_table, df.sparkSession
    rows = df.count() if rows is None else rows
    order_column = spec.change_column or next(iter(spec.primary_key), None) or df.columns[0]
    large = rows >= threshold
    shaped = apply_transform(df, spec.transform)
    columns_only = replace(spec, transform=None)

    def guard(rows: DataFrame) -> DataFrame:
        return protect(rows, columns_only, secrets)

    if spec.cdc_logic == "merge":
        order = [c for c in (spec.change_column, *spec.tie_break) if c] or None
        options = dict(
            order_by=order, load_time=load_time, month_column=spec.month_of(shaped.columns), protect=guard, own_columns=_added(shaped, df)
        )
        # A merge that creates its target is a single write.
        if large and (current is not None or is_table(spark, path)):
            return batched_merge(
                shaped, path, name, list(spec.primary_key), warehouse, rows, order_column, log_path, batches, current, **options
            )
        result = sinks.write_merge(
            shaped, path, name, list(spec.primary_key), warehouse, order, load_time, log_path,
            spec.month_of(shaped.columns), current, guard, _added(shaped, df),
        )
        return [] if result is None else [result]
    out = guard(shaped)
    if spec.cdc_logic == "overwrite":
        if large:
            stats, _ = batched_overwrite(
                shaped, path, name, order_column, list(spec.primary_key), warehouse,
                rows, load_time, log_path, threshold, batches, guard,
            )
            return stats
        return [sinks.write_overwrite(out, path, name, load_time, log_path)]
    month = spec.month_of(out.columns)
    if large:
        return batched_append(
            shaped, path, name, order_column, list(spec.primary_key), warehouse, rows, load_time, log_path, month, _added(out, df), batches, guard
        )
    return [sinks.write_append(out, path, name, load_time, log_path, month, _added(out, df))]


def _added(shaped: DataFrame, read: DataFrame) -> list[str]:
    """Columns that the load put beside those it read."""
    known = {c.lower() for c in read.columns}
    return [c for c in shaped.columns if c.lower() not in known]


def extract(spark: SparkSession, spec: EntitySpec, source, target: DataFrame | None):
    """Read an entity's rows by load type; returns the rows and how many they are at the source."""
    given = next(iter(spec.partition_columns), None)
    if spec.full_refresh:
        split = given or next(iter(spec.primary_key), None)
        return R.full_refresh_extract(spark, source, split, parallelism=3, balanced=given is not None)
    mark = mark_value(target, spec.change_column, spec.lookback_days) if target is not None else None
    rows = R.incremental_extract(spark, source, spec.cdc_condition, mark, spec.change_column, given, 3 if given else 1)
    return rows, source.count(spark, R.change_filter(source, spec.cdc_condition, mark, spec.change_column))


def load_entity(
    spark: SparkSession,
    spec: EntitySpec,
    source,
    warehouse: Warehouse,
    secrets: Secrets | None = None,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    target_path: str | None = None,
    current: DataFrame | None = None,
    threshold: int = BATCH_THRESHOLD,
) -> DataFrame:
    """Load one relational entity and return the load-log rows it appended.

    The spec is validated (modes, sizes, listed columns against the source
    schema) before any data is read. ``current`` overrides the target's
    present contents (read from the warehouse otherwise).
    """
    spec.validate()
    spec.validate(source.read(spark).columns)
    path = target_path or warehouse.path(spec.target_table)
    # Only the mark needs the target's rows here; the write finds the target and its layout by itself.
    present = sinks.read_target(spark, path) if current is None and is_table(spark, path) else current
    if spec.backfill:
        stats, _ = backfill(
            spark, spec, source, path, warehouse, secrets, load_time, log_path
        )
    else:
        rows, count = extract(spark, spec, source, present)
        stats = protect_and_write(
            rows, spec, path, warehouse, secrets, load_time, log_path, current, count, threshold
        )
    return stats_frame(spark, stats).drop("data_time")


def backfill(
    spark: SparkSession,
    spec: EntitySpec,
    source,
    path: str,
    warehouse: Warehouse,
    secrets: Secrets | None = None,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
) -> tuple[list[LoadStats], DataFrame]:
    """Rebuild a target from the whole source in time slices of the split column.

    One parallel read with a predicate per slice is staged completely; only
    then is the target replaced, with every row once. One log row per slice.
    Returns the statistics and ``(slice_no, lower_bound, upper_bound, rows)``.
    """
    column = spec.split_column
    rows, slices = R.time_slice_extract(spark, source, column, spec.recurrence or "monthly")
    stage = warehouse.staging("backfill")
    protect(rows, spec, secrets).write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    counts = dict(staged.groupBy("slice_no").count().collect())
    # Appends and merges to come need the month code that they write themselves.
    month = None if spec.cdc_logic == "overwrite" else spec.month_of(staged.columns)
    rebuilt = sinks.write_overwrite(staged.drop("slice_no"), path, spec.target_table, load_time, None, month)
    written = rebuilt.insert_record_count
    now = write_time()
    stats = [
        LoadStats(spec.target_table, OVERWRITE if i == 0 else APPEND, counts.get(i, 0), counts.get(i, 0), 0, now)
        for i, _, _ in slices
    ] or [LoadStats(spec.target_table, OVERWRITE, written, written, 0, now)]
    append_log(spark, log_path, stats)
    plan = spark.createDataFrame(
        [(int(i), lo, hi, int(counts.get(i, 0))) for i, lo, hi in slices],
        "slice_no int, lower_bound timestamp_ntz, upper_bound timestamp_ntz, rows bigint",
    )
    warehouse.drop_staging(stage)
    return stats, plan


def onboard(
    spark: SparkSession,
    specs: list[EntitySpec],
    sources: dict,
    warehouse: Warehouse,
    secrets: Secrets | None = None,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Load new sources for the first time, by their entity rows alone, and report what has arrived.

    One row per target and month code: the rows, and the distinct values of
    the source's first column. Targets without a month column have one row
    with a NULL month code.
    """
    reports = []
    for spec in specs:
        load_entity(spark, spec, sources[spec.source_table], warehouse, secrets, load_time, warehouse.load_log)
        loaded = warehouse.read(spec.target_table)
        month = F.col(MONTH_CODE_COLUMN) if MONTH_CODE_COLUMN in loaded.columns else F.lit(None).cast("string")
        counts = loaded.groupBy(month.alias(MONTH_CODE_COLUMN)).agg(F.count("*").alias("rows"), F.count_distinct(F.col(loaded.columns[0])).alias("keys"))
        reports.append(counts.select(F.lit(spec.target_table).alias("targetTablename"), MONTH_CODE_COLUMN, "rows", "keys"))
    return reduce(DataFrame.union, reports)
