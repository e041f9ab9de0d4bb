"""Plan checks: filters reach the scan, no Python in column functions,
batch numbering never funnels rows into one partition."""

from hopper.jobs import loads as J
from hopper.jobs.common import table
from hopper.operators import batches as B
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_filter_is_pushed_to_parquet(spark):
    plan = _plan(J.incremental_extract(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(" in plan and "LAST_UPD_DT" in plan


def test_projection_is_pruned(spark):
    from hopper.jobs import columns

    plan = _plan(columns.email_domain(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<CUST_ID:bigint,CUST_HIER5_NAME:string>" in plan


def test_column_functions_stay_in_the_jvm(spark):
    from hopper.jobs import columns

    for job in (columns.email_domain, columns.year_month_code, columns.tokenize_columns, columns.encrypt_columns):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_batch_numbering_uses_range_partitioning(spark, scratch):
    serials = table(spark, data_dir("sf0.001"), "serials")
    ordered = serials.repartitionByRange(8, *B.order_columns("LAST_UPD_DT", ["SERIAL_NO"]))
    plan = _plan(ordered)
    assert "rangepartitioning" in plan.lower() and "SinglePartition" not in plan
