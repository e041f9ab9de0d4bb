"""Parallel reads in near-equal ranges over several columns."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopper.jobs import loads
from hopper.sources import relational as R
from tests.conftest import data_dir

SOURCE = R.JdbcSource("jdbc:none", "T")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_no_range_is_much_larger_than_the_mean(spark, scale):
    counts = [r["count"] for r in loads.even_parallel_extract(spark, data_dir(scale)).groupBy("range_no").count().collect()]
    assert len(counts) == 16
    assert max(counts) <= -(-1.5 * sum(counts) // 16)


def test_one_value_spans_ranges_and_equal_rows_stay_together(spark, scratch):
    rows = [(1, "a'b")] * 30 + [(7, f"s{i:03d}") for i in range(60)] + [(None, None), (None, "x"), (9, None)]
    spark.createDataFrame(rows, "a int, b string").write.parquet(f"{scratch}/t")
    out = R.even_extract(spark, R.TableSource(path=f"{scratch}/t"), ["a", "b"], 8).collect()
    assert sorted(map(repr, ((r["a"], r["b"]) for r in out))) == sorted(map(repr, rows))
    assert len({r["range_no"] for r in out if r["a"] == 7}) >= 5
    assert len({r["range_no"] for r in out if r["a"] == 1}) == 1
    spark.createDataFrame([], "a int, b string").write.parquet(f"{scratch}/none")
    assert R.even_extract(spark, R.TableSource(path=f"{scratch}/none"), ["a", "b"]).collect() == []


VALUES = st.tuples(st.none() | st.integers(0, 3), st.none() | st.sampled_from(["", "a", "b'", "c"]))


@settings(max_examples=60, deadline=None)
@given(rows=st.lists(VALUES, max_size=25), keys=st.lists(VALUES, max_size=5))
def test_remote_ranges_hold_each_row_once_in_order(rows, keys):
    con = duckdb.connect()
    con.execute("CREATE TABLE T (A INTEGER, B VARCHAR)")
    if rows:
        con.executemany("INSERT INTO T VALUES (?, ?)", rows)
    order = lambda r: [(v is not None, v) if v is not None else (False,) for v in r]
    found = []
    for predicate in R.key_range_predicates(SOURCE, ["A", "B"], keys):
        found += sorted(con.execute(f"SELECT * FROM T WHERE {predicate}").fetchall(), key=order)
    assert found == sorted(rows, key=order)


def test_remote_keys_are_those_that_begin_each_share():
    con = duckdb.connect()
    con.execute("CREATE TABLE T AS SELECT CASE WHEN i < 10 THEN NULL ELSE 5 END AS A, i AS B FROM range(40) r(i)")
    query = SOURCE.key_cut_query(["A", "B"], R.share_starts(40, 4))
    assert sorted(con.execute(f"SELECT B FROM {query}").fetchall()) == [(10,), (20,), (30,)]
