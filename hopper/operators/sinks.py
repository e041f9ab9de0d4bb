"""Writers for Raw and Bronze tables, each returning its load statistics.

Every write makes a new version of its target (:mod:`hopper.operators.versions`)
and puts it in force when it is complete: until then, and if the write fails,
readers see the old rows. So a merge can read the target while it writes the
result, without a staged copy. Row counts come from ``Observation`` metrics
collected by the write itself, so the data is read once per write.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hopper.functions.columns import (
    LOAD_TIME_COLUMN,
    MONTH_CODE_COLUMN,
    add_load_timestamp,
    month_code_of,
    normalize_strings,
)
from hopper.operators import merge as M
from hopper.operators import versions as V
from hopper.operators.compare import refuse_new_columns
from hopper.operators.audit import APPEND, MERGE, OVERWRITE, LoadStats, append_log, write_time
from hopper.session import is_table, list_files
from hopper.warehouse import Warehouse

_log = logging.getLogger(__name__)


def prepare(
    df: DataFrame, load_time: dt.datetime | None, month_column: str | None
) -> DataFrame:
    """Plain strings, optional month code, then the load time."""
    out = normalize_strings(df)
    if month_column:
        out = out.withColumn(MONTH_CODE_COLUMN, month_code_of(F.col(month_column)))
    return add_load_timestamp(out, load_time, LOAD_TIME_COLUMN)


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, its month code as text also where it names folders."""
    return V.read(spark, path)


def _observed_append(df: DataFrame, path: str) -> int:
    """Append to a plain table; returns the rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


def store(df: DataFrame, path: str, mode: str, action: str | None = None) -> int:
    """Write ``df`` in the layout that the target has already; returns the rows written.

    Targets in month folders stay so, also when nothing is left in them.
    """
    return store_all([df], path, mode, action)[0]


def store_all(frames: list[DataFrame], path: str, mode: str, action: str | None = None) -> list[int]:
    """Write several DataFrames one after the other as one change of the target; returns the rows of each."""
    spark, schema = frames[0].sparkSession, frames[0].schema
    months = is_table(spark, path) and V.by_month(spark, path)
    if months:
        if MONTH_CODE_COLUMN not in schema.names:
            raise ValueError(f"{path} is stored by month; the rows have no {MONTH_CODE_COLUMN}")
        schema = StructType([StructField(f.name, StringType()) if f.name == MONTH_CODE_COLUMN else f for f in schema])
    parts, rows = [], []
    try:
        for df in frames:
            written, metrics = V.write_files(df, path, months)
            parts += written
            rows.append(int(metrics["rows"]))
        publish = (lambda now: (parts, sum(rows))) if mode == "overwrite" else (lambda now: ([*(now.parts if now else ()), *parts], (now.rows if now else 0) + sum(rows)))
        V.publish(spark, path, action or mode, schema, publish, months, counts=[(n, n, 0) for n in rows])
    except BaseException:
        V.discard(spark, path, parts)
        raise
    return rows


def spelled(names: list[str] | None, columns: list[str]) -> list[str]:
    """The names as ``columns`` spell them; names are compared without case."""
    known = {c.lower(): c for c in columns}
    return [known.get(n.lower(), n) for n in names or []]


def write_overwrite(
    df: DataFrame,
    path: str,
    table_name: str,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    month_column: str | None = None,
) -> LoadStats:
    """Replace the target's rows with ``df`` stamped with the load time."""
    spark = df.sparkSession
    if month_column is None and "IA_INSERT_DT" in df.columns and MONTH_CODE_COLUMN not in df.columns:
        # A target in month folders needs the code even if the caller asks for none.
        month_column = "IA_INSERT_DT" if is_table(spark, path) and V.by_month(spark, path) else None
    rows = store(prepare(df, load_time, month_column), path, "overwrite")
    stats = LoadStats(table_name, OVERWRITE, rows, rows, 0, write_time())
    append_log(df.sparkSession, log_path, [stats])
    return stats


def write_append(
    df: DataFrame,
    path: str,
    table_name: str,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    month_column: str | None = "IA_INSERT_DT",
    own_columns: list[str] | None = None,
) -> LoadStats:
    """Append ``df`` with month code and load time; existing rows stay.

    Columns that an existing target lacks are refused, except ``own_columns``,
    which the load added itself; those are left out and logged.
    """
    rows = fit_to_target(df, path, load_time, month_column, own_columns)
    rows = store(rows, path, "append")
    stats = LoadStats(table_name, APPEND, rows, rows, 0, write_time())
    append_log(df.sparkSession, log_path, [stats])
    return stats


def fit_to_target(df: DataFrame, path: str, load_time: dt.datetime | None, month_column: str | None, own_columns: list[str] | None) -> DataFrame:
    """Rows to append, with month code and load time, in the columns of an existing target."""
    rows = prepare(df, load_time, month_column)
    if not is_table(df.sparkSession, path):
        return rows
    target = read_target(df.sparkSession, path)
    refuse_new_columns(df.drop(*(own_columns or [])), target)
    return _align(rows, target)


def _align(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` in the target's column names, order and types; names match without case.

    Columns the target lacks are left out and logged; callers have refused
    those that come from the source.
    """
    have = {c.lower() for c in df.columns}
    extra = sorted(have - {c.lower() for c in like.columns})
    if extra:
        _log.warning("columns that the target lacks are not written: %s", extra)
    cols = []
    for field in like.schema.fields:
        if field.name.lower() in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _last(df: DataFrame, names: list[str]) -> DataFrame:
    tail = [n for n in names if n in df.columns]
    return df.select(*[c for c in df.columns if c not in tail], *tail)


def _stage_applied(
    source: DataFrame, keys: list[str], order_by: list[str] | None, path: str, protect=None
) -> tuple[DataFrame, int]:
    """Stage winners and NULL-key rows; returns them and the source row count.

    ``protect`` (tokens, encryption) runs on the staged winners only, after
    repeats are collapsed on plaintext: randomized ciphertext would make
    exact repeats look different.
    """
    spark = source.sparkSession
    applied = M.merge_source(source, keys, order_by)
    if protect is not None:
        applied = _last(protect(applied), [M.CONFLICT, M.ROWS, MONTH_CODE_COLUMN, LOAD_TIME_COLUMN])
    applied.write.mode("overwrite").option("compression", "zstd").parquet(path)
    staged = spark.read.parquet(path)
    rows, conflicts = staged.agg(
        F.coalesce(F.sum(M.ROWS), F.lit(0)), F.count_if(F.col(M.CONFLICT))
    ).first()
    if conflicts:
        raise M.DuplicateKeyError(f"source holds different rows for one key of {keys}")
    return staged.drop(M.CONFLICT, M.ROWS), int(rows)


def write_merge(
    df: DataFrame,
    path: str,
    table_name: str,
    keys: list[str],
    warehouse: Warehouse,
    order_by: list[str] | None = None,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    month_column: str | None = "IA_INSERT_DT",
    current: DataFrame | None = None,
    protect=None,
    own_columns: list[str] | None = None,
) -> LoadStats | None:
    """Upsert ``df`` into the target on ``keys``.

    ``current`` is the target's present contents (read from ``path`` when
    None). A merge that creates its target returns None and logs nothing.
    Duplicate source keys raise unless ``order_by`` picks the winner. Source
    columns the target lacks raise, except ``own_columns``, which the load
    added itself: an older target may lack them, so they are left out and logged.
    ``protect`` (DataFrame -> DataFrame) tokenizes or encrypts the rows that
    will be written, after de-duplication. A target stored in
    ``year_month_code`` partitions is merged partition-wise
    (:func:`write_merge_by_partition`).
    """
    spark = df.sparkSession
    if current is None and month_column and is_table(spark, path) and V.by_month(spark, path):
        return write_merge_by_partition(
            df, path, table_name, keys, warehouse, MONTH_CODE_COLUMN, order_by, load_time, log_path,
            month_column, protect, own_columns,
        )
    base = V.present(spark, path) if current is None else None
    if base is not None:
        current = V.read(spark, path, base)
    if current is not None:
        refuse_new_columns(df.drop(*(own_columns or [])), current)
    source = prepare(df, load_time, month_column)
    keys, order_by = spelled(keys, source.columns), spelled(order_by, source.columns)
    applied_path = warehouse.staging("merge-source")
    applied, source_rows = _stage_applied(source, keys, order_by, applied_path, protect)
    try:
        if current is None:
            store(applied, path, "overwrite", "create")
            return None
        applied, keys = _align(applied, current), spelled(keys, current.columns)
        with_keys = applied.where(M.key_present(keys))
        no_keys = applied.where(~M.key_present(keys))
        hit_keys = current.select(*keys).join(with_keys.select(*keys), keys, "left_semi").distinct()
        inserts = M.not_in_target(with_keys, hit_keys, keys, current.columns).unionByName(no_keys)
        final = M.apply_to_target(current, with_keys, keys).unionByName(
            inserts.withColumn(M.MATCHED, F.lit(None).cast("boolean"))
        )
        counts = [F.count_if(F.col(M.MATCHED)).alias("updated"), F.count_if(F.col(M.MATCHED).isNull()).alias("inserted")]
        found = _publish_merged(final, path, *counts, columns=current.columns, based_on=base, source_rows=source_rows)
        stats = LoadStats(
            table_name, MERGE, source_rows, int(found["inserted"]), int(found["updated"]), write_time()
        )
        append_log(spark, log_path, [stats])
        return stats
    finally:
        warehouse.drop_staging(applied_path)


def _publish_merged(
    merged: DataFrame, path: str, *counts, columns: list[str], based_on: V.Version | None, source_rows: int, kept: list[str] | None = None
) -> dict:
    """Write merged rows as the next version, beside the ``kept`` months of the last; returns the observed counts."""
    spark, months = merged.sparkSession, kept is not None
    schema = StructType([merged.schema[c] for c in columns])
    observed = Observation()
    rows = merged.observe(observed, *counts).select(*columns)
    parts, written = V.write_files(rows, path, months)
    found = observed.get
    # A merge by month writes only some of the rows; inserts are all that it adds.
    total = based_on.rows + int(found["inserted"]) if months else int(written["rows"])
    counts_logged = [(source_rows, int(found["inserted"]), int(found["updated"]))]
    V.publish(spark, path, MERGE, schema, lambda _: ([*(kept or []), *parts], total), months, based_on, parts, counts_logged)
    return found


def write_merge_by_partition(
    df: DataFrame,
    path: str,
    table_name: str,
    keys: list[str],
    warehouse: Warehouse,
    partition_column: str = MONTH_CODE_COLUMN,
    order_by: list[str] | None = None,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    month_column: str | None = "IA_INSERT_DT",
    protect=None,
    own_columns: list[str] | None = None,
) -> LoadStats:
    """Merge into a target partitioned by ``partition_column``, rewriting only
    the partitions the merge touches.

    A partition is touched when a matched row leaves or changes in it or a
    winner enters it. Only the key and partition columns of the whole target
    are scanned (a semi-join with the staged winners finds the matched rows);
    touched partitions are then read in full by partition pruning, merged and
    written once. The new version has these months in place of the old ones,
    all at once, and the untouched months' own files.
    """
    spark = df.sparkSession
    source = prepare(df, load_time, month_column)
    base = V.present(spark, path)
    target = V.read(spark, path, base)
    refuse_new_columns(df.drop(*(own_columns or [])), target)
    keys, order_by = spelled(keys, source.columns), spelled(order_by, source.columns)
    applied_path = warehouse.staging("pmerge-source")
    applied, source_rows = _stage_applied(source, keys, order_by, applied_path, protect)
    try:
        applied, keys = _align(applied, target), spelled(keys, target.columns)
        with_keys = applied.where(M.key_present(keys))
        no_keys = applied.where(~M.key_present(keys))
        hits_path = warehouse.staging("pmerge-hits")
        target.select(*keys, partition_column).join(with_keys.select(*keys), keys, "left_semi").write.parquet(
            hits_path
        )
        hits = spark.read.parquet(hits_path)
        touched_rows = hits.select(partition_column).unionByName(applied.select(partition_column)).distinct()
        touched = [r[0] for r in touched_rows.collect()]
        in_touched = F.col(partition_column).isin([t for t in touched if t is not None])
        if None in touched:
            in_touched = in_touched | F.col(partition_column).isNull()
        current = target.where(in_touched)
        updated = M.apply_to_target(current, with_keys, keys)
        inserts = M.not_in_target(with_keys, hits.select(*keys).distinct(), keys, target.columns).unionByName(no_keys)
        merged = updated.unionByName(inserts.withColumn(M.MATCHED, F.lit(None).cast("boolean")))
        counts = [F.count_if(F.col(M.MATCHED)).alias("updated"), F.count_if(F.col(M.MATCHED).isNull()).alias("inserted")]
        names = {f"{partition_column}={'__HIVE_DEFAULT_PARTITION__' if t is None else t}" for t in touched}
        kept = [p for p in base.parts if p.rpartition("/")[2] not in names]
        found = _publish_merged(merged, path, *counts, columns=target.columns, based_on=base, source_rows=source_rows, kept=kept)
        stats = LoadStats(
            table_name, MERGE, source_rows, int(found["inserted"]), int(found["updated"]), write_time()
        )
        warehouse.drop_staging(hits_path)
        append_log(spark, log_path, [stats])
        return stats
    finally:
        warehouse.drop_staging(applied_path)


def write_merge_bucketed(
    df: DataFrame,
    table_name: str,
    keys: list[str],
    warehouse: Warehouse,
    order_by: list[str] | None = None,
    load_time: dt.datetime | None = None,
    log_path: str | None = None,
    month_column: str | None = "IA_INSERT_DT",
    log_name: str | None = None,
) -> LoadStats:
    """Upsert ``df`` into a catalog table bucketed by ``keys``; its buckets stay.

    The target is read bucket by bucket and only the source's winners are
    shuffled, to the buckets they belong to; one full join gives updates,
    inserts and untouched rows. The result is complete in a bucketed table of
    its own before the target is overwritten.
    """
    spark = df.sparkSession
    target = spark.table(table_name)
    refuse_new_columns(df, target)
    applied_path, result_path = warehouse.staging("bucket-source"), warehouse.staging("bucket-result")
    applied, source_rows = _stage_applied(prepare(df, load_time, month_column), keys, order_by, applied_path)
    applied = _align(applied, target)
    new = applied.select(*[F.col(c).alias(M.WIN_PREFIX + c) for c in target.columns], F.lit(True).alias("__new"))
    same_key = [F.col(k) == F.col(M.WIN_PREFIX + k) for k in keys]
    joined = target.withColumn("__old", F.lit(True)).join(new, same_key, "full_outer")
    obs = Observation()
    joined = joined.observe(
        obs, F.count_if(F.col("__old") & F.col("__new")).alias("updated"), F.count_if(F.col("__old").isNull()).alias("inserted")
    )
    result = joined.select(*[F.when(F.col("__new"), F.col(M.WIN_PREFIX + c)).otherwise(F.col(c)).alias(c) for c in target.columns])
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table_name}").where("col_name = 'Num Buckets'").first()["data_type"])
    result_name = f"merge_result_{uuid.uuid4().hex}"
    result.write.bucketBy(buckets, *keys).option("path", result_path).saveAsTable(result_name)
    spark.table(result_name).write.mode("overwrite").insertInto(table_name)
    # The table is external, so its files are the staging folder's to remove.
    spark.sql(f"DROP TABLE {result_name}")
    warehouse.drop_staging(result_path)
    warehouse.drop_staging(applied_path)
    stats = LoadStats(log_name or table_name, MERGE, source_rows, int(obs.get["inserted"]), int(obs.get["updated"]), write_time())
    append_log(spark, log_path, [stats])
    return stats


def partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """True when the table at ``path`` is stored in ``column=value`` folders."""
    if column == MONTH_CODE_COLUMN:
        return V.by_month(spark, path)
    return any(name.startswith(f"{column}=") for name in list_files(spark, path))


def read_partitioned(spark: SparkSession, path: str, partition_column: str, partition_type: str = "string") -> DataFrame:
    """Read a partitioned table keeping its partition column's declared type.

    Partition values live in folder names; without a schema Spark would
    infer ``202403`` as an integer.
    """
    if V.latest(spark, path):
        return V.read(spark, path)
    inferred = spark.read.parquet(path).schema
    fields = [f for f in inferred.fields if f.name != partition_column]
    schema = StructType(fields).add(partition_column, partition_type)
    return spark.read.schema(schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_column: str, mode: str = "overwrite") -> None:
    """Write ``df`` in ``column=value`` folders.

    The ``rebalance`` hint lets adaptive execution group each partition's
    rows into few files and split a partition that is too large for one
    task, so a hot month does not become one long task.
    """
    writer = df.hint("rebalance", partition_column).write.mode(mode).option("compression", "zstd")
    writer.partitionBy(partition_column).parquet(path)


def table_snapshot(source: DataFrame, path: str) -> int:
    """Replace the target with an exact copy of ``source``; returns rows written."""
    spark = source.sparkSession
    parts, metrics = V.write_files(source, path)
    V.publish(spark, path, "snapshot", source.schema, lambda _: (parts, int(metrics["rows"])), written=parts)
    return int(metrics["rows"])


def truncate_table(spark: SparkSession, path: str) -> bool:
    """Empty the table at ``path`` keeping its schema; no-op when absent."""
    if not is_table(spark, path):
        return False
    schema = read_target(spark, path).schema
    store(spark.createDataFrame([], schema), path, "overwrite")
    return True


def update_where(df: DataFrame, column: str, value, predicate) -> DataFrame:
    """Set ``column`` to ``value`` on rows meeting ``predicate``; order kept."""
    new = F.when(predicate, F.lit(value)).otherwise(F.col(column))
    return df.select(*[new.cast(df.schema[column].dataType).alias(c) if c == column else F.col(c) for c in df.columns])


def rewrite_table(
    spark: SparkSession, path: str, change, warehouse: Warehouse, current: DataFrame | None = None
) -> DataFrame:
    """Apply ``change`` (DataFrame -> DataFrame) to a table and replace it.

    ``current`` is the table's present contents where they are stored elsewhere.
    """
    store(change(current if current is not None else read_target(spark, path)), path, "overwrite", "rewrite")
    return read_target(spark, path)


def remove_deleted(
    source: DataFrame,
    path: str,
    keys: list[str],
    warehouse: Warehouse,
    removed_path: str,
    current: DataFrame | None = None,
) -> int:
    """Take out target rows whose key ``source`` no longer has; returns how many.

    ``source`` must hold the whole source table. Keys are compared exactly;
    rows with a NULL key column can't be matched and stay. Removed rows are
    appended to ``removed_path`` before the target is replaced. ``current`` is
    the target's present contents where they are stored elsewhere.
    """
    spark = source.sparkSession
    target = current if current is not None else read_target(spark, path)
    known = source.where(M.key_present(keys)).select(*keys).distinct().withColumn("__gone", F.lit(False))
    # Rows without a key would all meet in one task of the join.
    keyed = target.where(M.key_present(keys)).join(known, keys, "left").withColumn("__gone", F.col("__gone").isNull())
    unkeyed = target.where(~M.key_present(keys)).withColumn("__gone", F.lit(False))
    staged_path = warehouse.staging("deletions")
    keyed.select(*target.columns, "__gone").unionByName(unkeyed).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    removed = _observed_append(staged.where("__gone").drop("__gone"), removed_path)
    if removed or current is not None:
        store(staged.where("NOT __gone").drop("__gone"), path, "overwrite", "deletions")
    warehouse.drop_staging(staged_path)
    return removed


__all__ = [
    "prepare",
    "read_target",
    "remove_deleted",
    "rewrite_table",
    "store",
    "table_snapshot",
    "truncate_table",
    "update_where",
    "write_append",
    "write_merge",
    "write_merge_bucketed",
    "write_merge_by_partition",
    "write_overwrite",
    "partitioned_by",
    "write_partitioned",
    "read_partitioned",
]
