import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopper.operators import batches as B


def _sizes(spark, scratch, n, batches=10, partitions=4):
    df = spark.range(n).withColumn("c", (F.col("id") % 7).cast("long"))
    out, rows = B.assign_batches(df, B.order_columns("c", ["id"]), scratch + "/s", batches, partitions)
    counts = dict(out.groupBy("batchno").count().collect())
    return rows, [counts[k] for k in sorted(counts)], out


def test_batch_sizes_23_and_3(spark, scratch):
    assert _sizes(spark, scratch, 23)[1] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert _sizes(spark, scratch + "b", 3)[1] == [1, 1, 1]


def test_batches_follow_global_order(spark, scratch):
    _, _, out = _sizes(spark, scratch, 101)
    rows = sorted(out.collect(), key=lambda r: (r["c"], r["id"]))
    assert [r["batchno"] for r in rows] == sorted(r["batchno"] for r in rows)


@settings(max_examples=15, deadline=None)
@given(n=st.integers(min_value=0, max_value=60), b=st.integers(min_value=1, max_value=12))
def test_batch_rank_bounds_match_ntile(n, b):
    bounds = B.batch_rank_bounds(n, b)
    q, m = divmod(n, b)
    expected = [q + 1] * m + [q] * (b - m) if q else [1] * n
    assert [end - start for _, start, end in bounds] == expected


def test_ranked_staging_is_not_one_partition(spark, scratch):
    df = spark.range(1000).withColumn("c", F.col("id") % 3)
    staged = B.stage_ranked(df, B.order_columns("c", ["id"]), scratch + "/r", 8)
    assert staged.select(B.PID).distinct().count() > 1


def test_results_do_not_depend_on_session_time_zone(spark):
    from hopper.jobs import analysis, control, loads
    from tests.conftest import data_dir

    tables = data_dir("sf0.001")
    jobs = [analysis.high_water_mark, analysis.missed_late_rows, loads.incremental_extract,
            analysis.time_slices, control.stale_targets, loads.time_slice_extract]
    utc = [sorted(map(tuple, job(spark, tables).collect()), key=repr) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [sorted(map(tuple, job(spark, tables).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
