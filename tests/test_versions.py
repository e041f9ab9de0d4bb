"""A target changes in one step: failed writes leave it alone, and earlier contents come back."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hopper.operators import sinks
from hopper.warehouse import Warehouse

SCHEMA = "k int, v string, IA_INSERT_DT timestamp_ntz"
JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
OLD = [(1, "a", JAN), (2, "b", FEB), (2, "b", FEB), (3, None, None)]
NEW = [(2, "B", JAN), (4, "d", FEB)]


def rows(spark, path):
    return sorted((tuple(r)[:2] for r in sinks.read_target(spark, path).collect()), key=str)


def failing(df, after=0):
    """``df``, whose reading fails once a task comes to a key above ``after``."""
    return df.withColumn("v", F.when(F.col("k") > after, F.raise_error(F.lit("source lost")).cast("string")).otherwise(F.col("v")))


def write(kind, df, path, wh):
    if kind == "overwrite":
        sinks.write_overwrite(df, path, "raw.t", log_path=wh.load_log, month_column="IA_INSERT_DT")
    elif kind == "append":
        sinks.write_append(df, path, "raw.t", log_path=wh.load_log)
    elif kind == "snapshot":
        sinks.table_snapshot(df, path)
    else:
        sinks.write_merge(df, path, "raw.t", ["k"], wh, order_by=["v"], log_path=wh.load_log)


@pytest.mark.parametrize("kind", ["overwrite", "append", "snapshot", "merge", "month merge"])
def test_tables_are_stored_with_zstd(spark, scratch, kind):
    wh = Warehouse(spark, scratch)
    path = wh.path("raw.t")
    start = sinks.prepare(spark.createDataFrame(OLD, SCHEMA), None, "IA_INSERT_DT")
    if kind == "month merge":
        sinks.write_partitioned(start, path, "year_month_code")
    else:
        sinks.table_snapshot(start, path)
    write(kind, spark.createDataFrame(NEW, SCHEMA), path, wh)
    groups = [f.row_group(n) for f in map(pq.read_metadata, Path(path).rglob("*.parquet")) for n in range(f.num_row_groups)]
    assert {g.column(c).compression for g in groups for c in range(g.num_columns)} == {"ZSTD"}
