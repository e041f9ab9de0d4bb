import os

from pyspark.sql import functions as F

from hopper.operators.sinks import update_where
from hopper.warehouse import Warehouse


def test_names_map_to_folders_and_staging_is_own(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.path("raw.serials") == f"{scratch}/raw/serials"
    assert wh.path("/abs/path") == "/abs/path"
    stage = wh.staging("x")
    spark.range(2).write.parquet(stage)
    wh.drop_staging(f"{scratch}/raw")
    assert os.path.exists(stage)
    wh.drop_staging(stage)
    assert not os.path.exists(stage)
    assert not wh.exists("raw.nothing")


def test_update_where_keeps_order_types_and_other_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id int, g string, status string")
    out = update_where(df, "status", "Running", F.col("g") == "a")
    assert out.columns == df.columns and out.schema == df.schema
    assert sorted(map(tuple, out.collect())) == [(1, "a", "Running"), (2, "b", "x")]
