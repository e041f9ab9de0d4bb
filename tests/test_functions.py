import datetime as dt

import pytest
from pyspark.sql import functions as F

from hopper.functions import columns as C
from hopper.functions import protect as P


def test_email_domain_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, "a@b.c"), (2, "a@b@c"), (3, "none"), (4, "a@"), (5, ""), (6, None), (7, " X@Y.Z ")],
        "id int, email string",
    )
    got = dict(C.email_domain(df, "email").select("id", "Domain").collect())
    assert got == {1: "b.c", 2: "c", 3: "none", 4: "", 5: "", 6: None, 7: "Y.Z "}


def test_year_month_code_keeps_wall_clock(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 31, 23, 59, 59),), (dt.datetime(1999, 1, 1),), (None,)], "d timestamp_ntz"
    )
    got = [r[0] for r in C.year_month_code(df, "d").select("year_month_code").collect()]
    assert got == ["202403", "199901", None]


def test_normalize_strings_keeps_values_and_types(spark):
    df = spark.createDataFrame([(" a ", 1, "t")], "s string, n int, x_tokenized string")
    out = C.normalize_strings(df)
    assert out.collect()[0] == (" a ", 1, "t")
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "int", "string"]


def test_add_load_timestamp_is_last_and_constant(spark):
    t = dt.datetime(2025, 1, 2, 3, 4, 5)
    out = C.add_load_timestamp(spark.range(3), t)
    assert out.columns[-1] == "Delta_Insert_Timestamp"
    assert {r[0] for r in out.select("Delta_Insert_Timestamp").collect()} == {t}


def test_tokens_equal_for_equal_values_and_null_for_null(spark):
    secrets = P.Secrets.generate()
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "")], "id int, v string")
    got = dict(P.tokenize_columns(df, {"v": "EMAIL"}, secrets).select("id", "v_tokenized").collect())
    assert got[1] == got[2] and got[1] != got[3]
    assert got[4] is None and got[5] is not None and got[5] != ""
    other = dict(P.tokenize_columns(df, {"v": "PHONE"}, secrets).select("id", "v_tokenized").collect())
    assert other[1] != got[1]


def test_tokens_match_hmac_sha256(spark):
    import hashlib
    import hmac

    # made-up key material for the test
    secrets = P.Secrets(b"k" * 32, b"e" * 32)
    df = spark.createDataFrame([("héllo",)], "v string")
    token = P.tokenize_columns(df, {"v": "EMAIL"}, secrets).first()["v_tokenized"]
    expect = hmac.new(b"k" * 32, b"EMAIL\x00" + "héllo".encode(), hashlib.sha256).hexdigest()
    assert token == expect


def test_token_column_exists_for_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    out = P.tokenize_columns(df, {"v": "EMAIL"}, P.Secrets.generate())
    assert out.columns == ["v", "v_tokenized"] and out.count() == 0


def test_token_lookup_keeps_every_row(spark):
    secrets = P.Secrets.generate()
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b")], "id int, v string")
    mapping = P.token_map(df, "v", "EMAIL", secrets)
    assert mapping.count() == 2
    looked = P.token_lookup(df, "v", mapping)
    direct = P.tokenize_columns(df, {"v": "EMAIL"}, secrets)
    assert sorted(looked.collect()) == sorted(direct.collect())


def test_encrypt_round_trip_and_order(spark):
    secrets = P.Secrets.generate()
    df = spark.createDataFrame(
        [(1, "Ann", 12.5, "x"), (2, None, None, "y")], "id int, name string, limit_ double, other string"
    ).withColumn("limit_", F.col("limit_").cast("decimal(14,2)"))
    enc = P.encrypt_columns(df, " name , limit_", secrets)
    assert enc.columns == df.columns
    row = enc.where("id = 1").first()
    assert row["name"] != "Ann" and row["limit_"] != "12.50"
    dec = P.decrypt_columns(enc, "name,limit_", secrets).orderBy("id").collect()
    assert [tuple(r) for r in dec] == [(1, "Ann", "12.50", "x"), (2, None, None, "y")]


def test_encrypt_na_and_missing_column(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    secrets = P.Secrets.generate()
    assert P.encrypt_columns(df, "NA", secrets).collect() == df.collect()
    with pytest.raises(ValueError):
        P.encrypt_columns(df, "name,missing", secrets)


def test_secret_never_in_plan_text(spark):
    # made-up key material for the test
    secrets = P.Secrets(bytes(range(32)), bytes(range(32, 64)))
    df = spark.createDataFrame([("a",)], "v string")
    out = P.encrypt_columns(P.tokenize_columns(df, {"v": "EMAIL"}, secrets), "v", secrets)
    plan = out._jdf.queryExecution().toString()
    for material in (secrets.token_secret, secrets.encryption_key, *secrets._pads()):
        assert material.hex() not in plan.lower()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
