"""Erasure requests: contact data of given customers leave a table and its earlier versions."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.operators import sinks, versions
from hopper.session import new_workspace, remove_own_folder

REPORT_SCHEMA = "table_name string, rows_changed long, folders_left array<string>"


def erase(spark: SparkSession, path: str, requests: DataFrame, key: str, columns: list[str]) -> tuple[int, list[str]]:
    """Set ``columns`` to NULL in rows whose ``key`` is in ``requests``; returns the rows changed.

    All other rows and columns stay, rows with a NULL key too. The new
    contents are put in force when complete; then the earlier versions are
    given up, also when nothing was left to change, so that a run stopped
    in between can be repeated. Folders that an earlier process wrote are
    returned second, for the caller to remove: until then they hold the
    erased values. No other write to the table may run meanwhile.
    """
    folder = new_workspace(spark, "erasure")
    requests.select(F.col(key).alias("_erased")).dropna().distinct().write.parquet(folder)
    asked = spark.read.parquet(folder)
    rows = sinks.read_target(spark, path)
    filled = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    changed = rows.where(filled).join(asked, F.col(key) == F.col("_erased"), "left_semi").count()
    if changed:
        marked = rows.join(asked, F.col(key) == F.col("_erased"), "left")
        emptied = marked.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in columns})
        sinks.store(emptied.select(rows.columns), path, "overwrite", "erase")
    now = versions.latest(spark, path)
    left = versions.forget(spark, path, now.at + dt.timedelta(seconds=1)) if now else []
    remove_own_folder(spark, folder)
    return changed, left


def erase_all(spark: SparkSession, requests: DataFrame, key: str, tables: dict[str, tuple[str, list[str]]], report: str) -> None:
    """Erase in several tables (name: path and columns) and append the rows changed in each to ``report``."""
    done = [(name, *erase(spark, path, requests, key, columns)) for name, (path, columns) in tables.items()]
    spark.createDataFrame(done, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(report)
