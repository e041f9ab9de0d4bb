import pytest
from pyspark.sql import functions as F

from hopper.operators import merge as M
from hopper.operators import sinks
from hopper.warehouse import Warehouse

SCHEMA = "k int, v string, IA_INSERT_DT timestamp_ntz"


def _rows(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def _merge(spark, scratch, target, source, order_by=None):
    wh = Warehouse(spark, scratch)
    path = wh.path("raw.t")
    if target is not None:
        sinks.prepare(spark.createDataFrame(target, SCHEMA), None, "IA_INSERT_DT").write.parquet(path)
    stats = sinks.write_merge(
        spark.createDataFrame(source, SCHEMA), path, "raw.t", ["k"], wh, order_by, log_path=wh.load_log
    )
    return sinks.read_target(spark, path), stats, wh


def test_merge_updates_inserts_and_null_keys(spark, scratch):
    out, stats, wh = _merge(
        spark, scratch, [(1, "a", None), (2, "b", None), (None, "n", None)], [(2, "B", None), (3, "C", None), (None, "m", None)]
    )
    assert _rows(out) == [(1, "a"), (2, "B"), (3, "C"), (None, "m"), (None, "n")]
    assert (stats.update_record_count, stats.insert_record_count) == (1, 2)
    log = sinks.read_target(spark, wh.load_log).first()
    assert log["action_type"] == "Merge" and log["overall_health"] == pytest.approx(1.0)


def test_merge_updates_every_repeated_target_row(spark, scratch):
    out, stats, _ = _merge(spark, scratch, [(2, "b", None), (2, "c", None)], [(2, "B", None)])
    assert _rows(out) == [(2, "B"), (2, "B")]
    assert stats.update_record_count == 2 and stats.insert_record_count == 0


def test_duplicate_source_keys_raise_without_order(spark, scratch):
    with pytest.raises(M.DuplicateKeyError):
        _merge(spark, scratch, [(1, "a", None)], [(2, "B", None), (2, "C", None)])


def test_duplicate_source_keys_pick_latest_with_order(spark, scratch):
    out, stats, _ = _merge(spark, scratch, [(1, "a", None)], [(2, "B", None), (2, "C", None)], order_by=["v"])
    assert _rows(out) == [(1, "a"), (2, "C")]
    assert stats.source_records_count == 2


def test_exact_repeats_count_once(spark, scratch):
    out, stats, _ = _merge(spark, scratch, [(1, "a", None)], [(2, "B", None), (2, "B", None)])
    assert _rows(out) == [(1, "a"), (2, "B")]
    assert stats.source_records_count == 2 and stats.insert_record_count == 1


def test_merge_creating_target_logs_nothing(spark, scratch):
    out, stats, wh = _merge(spark, scratch, None, [(1, "a", None)])
    assert stats is None and _rows(out) == [(1, "a")]
    assert not wh.exists("audit.load_log")


def test_merging_twice_changes_nothing(spark, scratch):
    target = [(1, "a", None), (2, "b", None)]
    source = [(2, "B", None), (3, "C", None)]
    first, _, wh = _merge(spark, scratch, target, source)
    once = _rows(first)
    sinks.write_merge(spark.createDataFrame(source, SCHEMA), wh.path("raw.t"), "raw.t", ["k"], wh)
    assert _rows(sinks.read_target(spark, wh.path("raw.t"))) == once


def test_partitioned_merge_rewrites_only_touched_partitions(spark, scratch):
    import datetime as dt

    wh = Warehouse(spark, scratch)
    path = wh.path("raw.p")
    jan, feb, mar = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)
    target = spark.createDataFrame([(1, "a", jan), (2, "b", feb), (3, "c", mar)], SCHEMA)
    sinks.prepare(target, None, "IA_INSERT_DT").write.partitionBy("year_month_code").parquet(path)
    import os

    local = path.replace("file:", "")
    march_files = sorted(os.listdir(f"{local}/year_month_code=202403"))
    source = spark.createDataFrame([(1, "A", feb)], SCHEMA)
    stats = sinks.write_merge_by_partition(source, path, "raw.p", ["k"], wh)
    out = sinks.read_partitioned(spark, path, "year_month_code")
    assert sorted((r["k"], r["v"], r["year_month_code"]) for r in out.collect()) == [
        (1, "A", "202402"), (2, "b", "202402"), (3, "c", "202403")
    ]
    assert sorted(os.listdir(f"{local}/year_month_code=202403")) == march_files
    assert out.where(F.col("year_month_code") == "202401").count() == 0
    assert (stats.update_record_count, stats.insert_record_count) == (1, 0)


def test_schema_guards(spark, scratch):
    from hopper.operators import compare

    source = spark.createDataFrame([(1, "a", "x")], "k int, v string, extra string")
    target = spark.createDataFrame([(1, "a")], "K int, v string")
    with pytest.raises(ValueError):
        compare.refuse_new_columns(source, target)
    compare.refuse_new_columns(source.drop("extra"), target)
    report = {r["column_name"]: r["status"] for r in compare.schema_check(spark, source, target).collect()}
    assert report == {"k": "both", "v": "both", "extra": "only_source"}
    wh = Warehouse(spark, scratch)
    path = wh.path("raw.s")
    sinks.prepare(spark.createDataFrame([(1, "a", None)], SCHEMA), None, "IA_INSERT_DT").write.parquet(path)
    wider = spark.createDataFrame([(1, "b", None, "x")], SCHEMA + ", extra string")
    with pytest.raises(ValueError):
        sinks.write_merge(wider, path, "raw.s", ["k"], wh)
    with pytest.raises(ValueError):
        sinks.write_append(wider, path, "raw.s")
    sinks.write_merge(wider, path, "raw.s", ["k"], wh, own_columns=["extra"])
    assert _rows(sinks.read_target(spark, path)) == [(1, "b")]
    assert "extra" not in sinks.read_target(spark, path).columns


def test_write_merge_uses_partitions_of_a_partitioned_target(spark, scratch):
    import datetime as dt
    import os

    wh = Warehouse(spark, scratch)
    path = wh.path("raw.p")
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    target = spark.createDataFrame([(1, "a", jan), (2, "b", feb)], SCHEMA)
    sinks.write_partitioned(sinks.prepare(target, None, "IA_INSERT_DT"), path, "year_month_code")
    local = path.replace("file:", "")
    january = sorted(os.listdir(f"{local}/year_month_code=202401"))
    stats = sinks.write_merge(spark.createDataFrame([(2, "B", feb)], SCHEMA), path, "raw.p", ["k"], wh)
    assert sorted(os.listdir(f"{local}/year_month_code=202401")) == january
    out = sinks.read_partitioned(spark, path, "year_month_code")
    assert _rows(out) == [(1, "a"), (2, "B")] and stats.update_record_count == 1


def test_small_winners_are_broadcast(spark, scratch):
    from tests.conftest import data_dir

    serials = spark.read.parquet(f"{data_dir('sf0.001')}/serials.parquet").limit(50)
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_serials.parquet")
    keys = ["SERIAL_NO", "PRODUCT_NO"]
    staged = f"{scratch}/w"
    M.merge_source(sinks.prepare(serials, None, "IA_INSERT_DT"), keys, ["LAST_UPD_DT"]).drop(
        M.CONFLICT, M.ROWS
    ).write.parquet(staged)
    winners = spark.read.parquet(staged).where(M.key_present(keys))
    plan = M.apply_to_target(raw, winners, keys)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reads_path_sees_its_own_target(spark, scratch):
    from hopper.session import reads_path

    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    assert reads_path(df, path) and reads_path(df, "file:" + path) and reads_path(df, "file://" + path)
    assert not reads_path(df, f"{scratch}/other") and not reads_path(df, path + "x")


def test_winners_are_moved_once_for_updates_and_inserts(spark, scratch):
    schema, keys = "k string, part string, v int", ["k", "part"]
    old, new = f"{scratch}/old", f"{scratch}/new"
    spark.createDataFrame([("a", "1", 1), ("a", "1", 2), ("b", None, 3), ("c", "1", 4)], schema).write.parquet(old)
    spark.createDataFrame([("a", "1", 10), ("d", "1", 20)], schema).write.parquet(new)
    target, winners = spark.read.parquet(old), spark.read.parquet(new).where(M.key_present(keys))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        inserts = M.not_in_target(winners, target.select(*keys).distinct(), keys, target.columns)
        merged = M.apply_to_target(target, winners, keys).drop(M.MATCHED).unionByName(inserts)
        assert "ReusedExchange" in merged._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, merged.collect()), key=repr)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows == [("a", "1", 10), ("a", "1", 10), ("b", None, 3), ("c", "1", 4), ("d", "1", 20)]
