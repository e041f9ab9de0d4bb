"""Targets stored in month folders keep rows, types and layout through every write."""

import datetime as dt
from dataclasses import replace

import pytest

from hopper.operators import sinks
from hopper.sources import relational as R
from hopper.warehouse import Warehouse

SCHEMA = "k int, v string, IA_INSERT_DT timestamp_ntz"
JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)


@pytest.fixture()
def target(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = sinks.prepare(spark.createDataFrame([(1, "a", JAN), (2, "b", FEB), (3, "c", None)], SCHEMA), None, "IA_INSERT_DT")
    sinks.write_partitioned(rows, wh.path("raw.t"), "year_month_code")
    return wh, wh.path("raw.t")


def content(spark, path):
    assert sinks.partitioned_by(spark, path, "year_month_code")
    df = sinks.read_target(spark, path)
    assert df.schema["year_month_code"].dataType.simpleString() == "string"
    return sorted(((r.k, r.v, r.year_month_code) for r in df.collect()), key=str)


def saved(spark, wh, name, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(wh.path(name))
    return R.TableSource(path=wh.path(name))


def test_append_overwrite_truncate(spark, target):
    wh, path = target
    more = spark.createDataFrame([(4, "d", FEB), (5, "e", None)], SCHEMA)
    sinks.write_append(more, path, "raw.t")
    first = [(1, "a", "202401"), (2, "b", "202402"), (3, "c", None), (4, "d", "202402"), (5, "e", None)]
    assert content(spark, path) == first
    sinks.write_overwrite(more, path, "raw.t")
    assert content(spark, path) == [(4, "d", "202402"), (5, "e", None)]
    before = sinks.read_target(spark, path).schema
    assert sinks.truncate_table(spark, path)
    assert content(spark, path) == [] and sinks.read_target(spark, path).schema == before
    sinks.write_append(more, path, "raw.t")
    assert content(spark, path) == [(4, "d", "202402"), (5, "e", None)]


def test_names_match_without_case(spark, target):
    wh, path = target
    source = spark.createDataFrame([(2, "new", FEB)], "K int, V string, ia_insert_dt timestamp_ntz")
    sinks.write_merge(source, path, "raw.t", ["k"], wh, order_by=["v"])
    assert (2, "new", "202402") in content(spark, path)


def test_remote_queries_parse(spark):
    parse = spark._jsparkSession.sessionState().sqlParser().parsePlan
    for table in ("SCOWN.T", "SELECT A FROM T", "(SELECT A FROM T WHERE B = ')')", "(select A from T) x", "(SELECT A FROM T) AS x", "(SELECT A FROM T) UNION (SELECT A FROM U)"):
        source = R.JdbcSource("jdbc:x", table)
        assert source._props()["preferTimestampNTZ"] == "true"
        for relation in (source.relation(), source.relation("A >= 1"), source.count_query(), source.bounds_query("A"), source.quantile_query("A", 3), source.quantile_query("A", 3, "A > 1 OR A IS NULL")):
            parse(f"SELECT * FROM {relation}")
            assert "x src" not in relation and ") x" not in relation
