"""Shared job settings: input tables, example parameters, run warehouses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hopper.operators import sinks
from hopper.session import new_workspace
from hopper.sources.relational import TableSource
from hopper.warehouse import Warehouse

# Load time stamped by the example jobs (a parameter, never the clock).
LOAD_TIME = dt.datetime(2025, 1, 2, 3, 4, 5)

SERIAL_KEYS = ["SERIAL_NO", "PRODUCT_NO"]
SERIAL_ORDER = ["LAST_UPD_DT", "QTY", "STATUS_CD"]
SERIAL_COLUMNS = [
    "SERIAL_NO", "PRODUCT_NO", "CUST_ID", "SHIP_DT", "IA_INSERT_DT", "LAST_UPD_DT",
    "QTY", "UNIT_PRICE", "STATUS_CD", "SHIP_TO_EMAIL", "SHIP_TO_PHONE", "REMARKS",
]
INCREMENTAL_CONDITION = "LAST_UPD_DT >= {} OR IA_INSERT_DT >= {}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the input table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def source(tables_dir: str, name: str) -> TableSource:
    """The input table ``name`` as a relational source."""
    return TableSource(path=table_path(tables_dir, name))


def warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse below the session's checkpoint folder for one run."""
    return Warehouse(spark, new_workspace(spark, label))


def seeded(spark: SparkSession, wh: Warehouse, name: str, tables_dir: str, input_name: str) -> str:
    """Start a warehouse table as a snapshot of an input table; returns its path."""
    path = wh.path(name)
    sinks.table_snapshot(table(spark, tables_dir, input_name), path)
    return path
