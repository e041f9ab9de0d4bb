import datetime as dt

import pytest
from pyspark.sql import functions as F

from hopper.functions.protect import Secrets, decrypt_columns
from hopper.jobs import loads as J
from hopper.jobs.common import LOAD_TIME, SERIAL_KEYS, table
from hopper.operators import sinks
from hopper.plans import loads as PL
from hopper.sources import relational as R
from hopper.warehouse import Warehouse
from tests.conftest import data_dir


def test_batched_overwrite_equals_single_write(spark, scratch):
    serials = table(spark, data_dir("sf0.001"), "serials")
    wh = Warehouse(spark, scratch)
    stats, summary = PL.batched_overwrite(
        serials, wh.path("raw.b"), "raw.b", "LAST_UPD_DT", SERIAL_KEYS, wh, load_time=LOAD_TIME,
        log_path=wh.load_log, threshold=100,
    )
    n = serials.count()
    sizes = [r["rows"] for r in summary.orderBy("batchno").collect()]
    q, m = divmod(n, 10)
    assert sizes == [q + 1] * m + [q] * (10 - m)
    assert [s.action_type for s in stats] == ["Overwrite"] + ["append"] * 9
    written = sinks.read_target(spark, wh.path("raw.b")).drop("Delta_Insert_Timestamp")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, serials.collect()), key=repr)
    ordered = summary.orderBy("batchno").collect()
    for a, b in zip(ordered, ordered[1:]):
        assert a["max_change"] is None or b["min_change"] is None or a["max_change"] <= b["min_change"]


def test_customer_load_protects_and_round_trips(spark):
    out = J.customer_domain_load(spark, data_dir("odd"))
    src = table(spark, data_dir("odd"), "cust_accounts")
    assert out.count() == src.count()
    joined = out.alias("o").join(src.alias("s"), "CUST_ID")
    bad_domain = joined.where(
        ~F.col("o.Domain").eqNullSafe(F.substring_index(F.col("s.CUST_HIER5_NAME"), "@", -1))
    ).count()
    assert bad_domain == 0
    assert joined.where(F.col("o.CUST_NAME") == F.col("s.CUST_NAME")).count() == 0
    assert out.where(F.col("CUST_HIER5_NAME").isNull() != F.col("CUST_HIER5_NAME_tokenized").isNull()).count() == 0
    assert out.columns[-5:] == [
        "Domain", "CUST_HIER5_NAME_tokenized", "PHONE_NO_tokenized", "year_month_code", "Delta_Insert_Timestamp"
    ]


def test_hourly_run_outcomes(spark):
    out = {r["targetTablename"]: (r["outcome"], r["status"]) for r in J.raw_hourly_run(spark, data_dir("sf0.001")).collect()}
    assert out["raw.cust_accounts"] == ("loaded", "Completed")
    assert out["raw.serials"] == ("loaded", "Completed")
    assert out["raw.serials_log"] == ("loaded", "Completed")


def test_slice_predicates_cover_every_row_once(spark):
    source = R.TableSource(path=f"{data_dir('odd')}/serials.parquet")
    df, slices = R.time_slice_extract(spark, source, "SHIP_DT", "quarterly")
    preds = R.slice_predicates(R.JdbcSource("jdbc:none", "T"), "SHIP_DT", slices)
    view = source.read(spark)
    view.createOrReplaceTempView("slice_src")
    total = 0
    for i, p in enumerate(preds):
        sql_pred = p.replace("TIMESTAMP '", "TIMESTAMP_NTZ '")
        part = spark.sql(f"SELECT * FROM slice_src WHERE {sql_pred}")
        assert df.where(F.col("slice_no") == i).count() == part.count()
        total += part.count()
    assert total == view.count()


def test_jdbc_relations_alias_subqueries():
    src = R.JdbcSource("jdbc:x", "SELECT * FROM SCOWN.SERIALS")
    assert src.relation() == "(SELECT * FROM SCOWN.SERIALS) src_rel"
    assert R.JdbcSource("jdbc:x", "SCOWN.SERIALS").relation() == "SCOWN.SERIALS"
    where = R.JdbcSource("jdbc:x", "SCOWN.SERIALS").relation("A >= 1")
    assert where == "(SELECT * FROM SCOWN.SERIALS WHERE A >= 1) src_rel"
    mark = dt.datetime(2024, 9, 23)
    cond = R.fill_condition("L >= {} OR I >= {}", R.JdbcSource("jdbc:x", "T"), mark)
    assert cond == "L >= TIMESTAMP '2024-09-23 00:00:00.000000' OR I >= TIMESTAMP '2024-09-23 00:00:00.000000'"


def test_balanced_ranges_cover_every_row_once(spark):
    source = R.TableSource(path=f"{data_dir('odd')}/serials.parquet")
    view = source.read(spark)
    view.createOrReplaceTempView("range_src")
    for column in ("CUST_ID", "LAST_UPD_DT"):
        cuts = source.quantiles(spark, column, 10)
        preds = R.range_predicates(R.TableSource(path="unused"), column, cuts)
        sizes = [spark.sql(f"SELECT count(*) FROM range_src WHERE {p}").first()[0] for p in preds]
        assert sum(sizes) == view.count()
    assert sorted(map(tuple, R.balanced_extract(spark, source, "CUST_ID").collect()), key=repr) == sorted(
        map(tuple, view.collect()), key=repr
    )


def test_jdbc_quantile_query_text():
    src = R.JdbcSource("jdbc:x", "SCOWN.SERIALS")
    preds = R.range_predicates(src, "CUST_ID", [10, 20])
    assert preds == ["(CUST_ID < 10 OR CUST_ID IS NULL)", "CUST_ID >= 10 AND CUST_ID < 20", "CUST_ID >= 20"]


def test_parallel_incremental_extract_equals_single_read(spark):
    source = R.TableSource(path=f"{data_dir('odd')}/serials.parquet")
    mark = dt.datetime(2024, 6, 1)
    cond = "LAST_UPD_DT >= {} OR IA_INSERT_DT >= {}"
    single = R.incremental_extract(spark, source, cond, mark)
    split = R.incremental_extract(spark, source, cond, mark, split_column="CUST_ID", parts=4)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)
    jdbc = R.JdbcSource("jdbc:x", "SCOWN.SERIALS")
    assert "WHERE LAST_UPD_DT >= TIMESTAMP" in jdbc.relation(R.fill_condition(cond, jdbc, mark))


def test_jdbc_remote_queries_are_aliased_aggregates():
    src = R.JdbcSource("jdbc:x", "SCOWN.SERIALS", fetchsize=10000)
    assert src.count_query() == "(SELECT COUNT(*) AS ROW_COUNT FROM SCOWN.SERIALS) cnt_rel"
    assert src.bounds_query("CUST_ID") == "(SELECT MIN(CUST_ID) AS LO, MAX(CUST_ID) AS HI FROM SCOWN.SERIALS) b_rel"
    q = src.quantile_query("LAST_UPD_DT", 10, "LAST_UPD_DT >= TIMESTAMP '2024-09-23 00:00:00.000000'")
    assert "NTILE(10) OVER (ORDER BY LAST_UPD_DT)" in q and q.endswith("q_rel")
    assert "WHERE LAST_UPD_DT >= TIMESTAMP '2024-09-23 00:00:00.000000'" in q
    assert src._props()["fetchsize"] == "10000"
    sub = R.JdbcSource("jdbc:x", "(SELECT A, B FROM T WHERE C = 1)")
    assert sub.relation() == "(SELECT A, B FROM T WHERE C = 1) src_rel"
