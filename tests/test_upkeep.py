"""Deletions at the source, key rotation and checked parallel conditions."""

import pytest

from hopper.functions.protect import Secrets, decrypt_columns, encrypt_columns, reencrypt_columns
from hopper.operators import sinks
from hopper.sources.relational import JdbcSource, TableSource, predicate_scan
from hopper.warehouse import Warehouse


def test_deleted_rows_leave_once_and_are_kept_apart(spark, scratch):
    wh = Warehouse(spark, scratch)
    path, gone = wh.path("raw.t"), wh.path("raw.t_deleted")
    schema = "a string, b string, year_month_code string"
    rows = [("x", "1", "202401"), ("x", "1", "202401"), ("X", "1", "202402"), ("y", None, "202402"), ("z", "1", None), ("z", "1", None)]
    sinks.write_partitioned(spark.createDataFrame(rows, schema), path, "year_month_code")
    source = spark.createDataFrame([("x", "1"), ("n", "1")], "a string, b string")
    assert sinks.remove_deleted(source, path, ["a", "b"], wh, gone) == 3
    assert sinks.remove_deleted(source, path, ["a", "b"], wh, gone) == 0
    left = sinks.read_target(spark, path).select("a", "b", "year_month_code").collect()
    assert sorted(map(tuple, left), key=repr) == [("x", "1", "202401"), ("x", "1", "202401"), ("y", None, "202402")]
    assert sorted(r["a"] for r in spark.read.parquet(gone).collect()) == ["X", "z", "z"]


def test_rotated_columns_open_with_the_new_key_only(spark, scratch):
    old, new = Secrets.generate(), Secrets.generate()
    rows = [(1, "Zoë  A"), (2, ""), (3, None)]
    wh = Warehouse(spark, scratch)
    path = wh.path("raw.c")
    encrypt_columns(spark.createDataFrame(rows, "id int, name string"), "name", old).write.parquet(path)
    table = sinks.rewrite_table(spark, path, lambda df: reencrypt_columns(df, "name", old, new), wh)
    assert sorted(map(tuple, decrypt_columns(table, "name", new).collect())) == rows
    with pytest.raises(Exception):
        decrypt_columns(table, "name", old).collect()
    before = sorted(map(tuple, table.collect()))
    with pytest.raises(Exception):
        sinks.rewrite_table(spark, path, lambda df: reencrypt_columns(df, "name", old, new), wh)
    assert sorted(map(tuple, sinks.read_target(spark, path).collect())) == before


def test_text_that_was_never_encrypted_stops_a_rotation(spark):
    plain = spark.createDataFrame([("not hex",)], "name string")
    with pytest.raises(Exception, match="not encrypted"):
        reencrypt_columns(plain, "name", Secrets.generate(), Secrets.generate()).collect()


@pytest.mark.parametrize(
    "conditions, counts",
    [(["v < 2", "v >= 2"], "1 rows meet no condition and 0"), (["v < 2", "v >= 1", "v IS NULL"], "0 rows meet no condition and 2")],
)
def test_conditions_with_gaps_or_overlaps_are_refused(spark, scratch, conditions, counts):
    spark.createDataFrame([(0,), (1,), (1,), (2,), (None,)], "v int").write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError, match=counts):
        predicate_scan(spark, TableSource(path=f"{scratch}/t"), conditions)


def test_remote_tally_parses(spark):
    query = JdbcSource("jdbc:none", "SELECT * FROM t").tally_query(["v < 2", "v IS NULL"])
    spark._jsparkSession.sessionState().sqlParser().parsePlan(f"SELECT * FROM {query}")


def test_bucketed_merge_keeps_buckets_and_logs(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "a string, b string, v int, Delta_Insert_Timestamp timestamp_ntz"
    rows = [("x", "1", 1, None), ("x", "1", 1, None), ("y", None, 2, None), ("z", "1", 3, None)]
    spark.createDataFrame(rows, schema).write.bucketBy(3, "a", "b").option("path", wh.path("raw.t")).saveAsTable("bucketed_t")
    source = spark.createDataFrame([("x", "1", 8), ("x", "1", 9), ("y", None, 5), ("y", None, 5), ("n", "1", 6)], "a string, b string, v int")
    stats = sinks.write_merge_bucketed(source, "bucketed_t", ["a", "b"], wh, ["v"], log_path=wh.load_log, month_column=None)
    assert (stats.source_records_count, stats.insert_record_count, stats.update_record_count) == (5, 2, 2)
    got = sorted((tuple(r) for r in spark.table("bucketed_t").select("a", "b", "v").collect()), key=repr)
    assert got == sorted([("x", "1", 9), ("x", "1", 9), ("y", None, 2), ("y", None, 5), ("z", "1", 3), ("n", "1", 6)], key=repr)
    described = {r[0]: r[1] for r in spark.sql("DESCRIBE EXTENDED bucketed_t").collect()}
    assert described["Num Buckets"] == "3" and described["Bucket Columns"] == "[`a`, `b`]"
    assert sinks.read_target(spark, wh.load_log).count() == 1
