"""Erased values leave the table and its stored files; everything else stays."""

import glob

import pytest
from pyspark.sql import functions as F

from hopper.operators import erasure, sinks

# made-up customers and addresses for the test
ROWS = [(1, "a@example.test", 5), (1, "a@example.test", 5), (2, "b@example.test", 6), (None, "a@example.test", 7), (1, None, 8)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_erased_values_are_in_no_stored_file(spark, scratch, monkeypatch):
    path, report = f"{scratch}/t", f"{scratch}/report"
    sinks.table_snapshot(spark.createDataFrame(ROWS, "id long, mail string, n int"), path)
    requests = spark.createDataFrame([(1,), (1,), (9,), (None,)], "id long")
    forget = erasure.versions.forget

    def stop(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(erasure.versions, "forget", stop)
    with pytest.raises(RuntimeError):
        erasure.erase(spark, path, requests, "id", ["mail"])
    monkeypatch.setattr(erasure.versions, "forget", forget)
    erasure.erase_all(spark, requests, "id", {"t": (path, ["mail"])}, report)

    expect = [(i, None if i == 1 else mail, n) for i, mail, n in ROWS]
    assert _rows(sinks.read_target(spark, path)) == sorted(expect, key=repr)
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert files and sum(spark.read.parquet(f).where(F.col("id") == 1).where("mail IS NOT NULL").count() for f in files) == 0
    assert _rows(spark.read.parquet(report)) == [("t", 0, [])]


def test_rows_changed_are_counted(spark, scratch):
    path = f"{scratch}/t"
    sinks.table_snapshot(spark.createDataFrame(ROWS, "id long, mail string, n int"), path)
    assert erasure.erase(spark, path, spark.createDataFrame([], "id long"), "id", ["mail"]) == (0, [])
    assert erasure.erase(spark, path, spark.createDataFrame([(1,)], "id long"), "id", ["mail"]) == (2, [])
