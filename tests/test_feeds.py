"""Feeds read by their settings: any columns, delimiter and packing."""

import io
import os
import zipfile

from hopper.functions.protect import Secrets, decrypt_columns
from hopper.sources import landing as L
from hopper.streaming import feeds

FEED = feeds.Feed("PARTS", [f"C{i}" for i in range(12)], "||", encrypted="C1")


def _put(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as f:
        f.write(data)


def _zip(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def _run(spark, scratch, secrets):
    feeds.ingest(feeds.feed_files(spark, f"{scratch}/in", FEED), FEED, f"{scratch}/out", f"{scratch}/ckpt", secrets)
    return feeds.records(spark, f"{scratch}/out", FEED)


def test_all_columns_arrive_once_and_failures_are_named(spark, scratch):
    secrets = Secrets.generate()
    os.makedirs(f"{scratch}/in")
    assert _run(spark, scratch, secrets).count() == 0
    # made-up records
    full = "||".join(f"v{i}" for i in range(12))
    _put(f"{scratch}/in", "PARTS_1.dat", b"\xef\xbb\xbf" + f"{full}||extra\r\n\r\n\na||||c".encode())
    _put(f"{scratch}/in", "PARTS_2.zip", _zip(x=full, y="", z=full))
    # deliberately damaged: the second member's text no longer fits its checksum
    _put(f"{scratch}/in", "PARTS_3.zip", _zip(x=full, y="plain words").replace(b"plain words", b"plain w0rds", 1))
    _put(f"{scratch}/in", "PARTS_4.dat.tmp", full.encode())
    _run(spark, scratch, secrets)
    rows = decrypt_columns(_run(spark, scratch, secrets), "C1", secrets)
    got = sorted(((r["file"].rsplit("/")[-1], r["member"], *r[2:]) for r in rows.collect()), key=repr)
    values = tuple(f"v{i}" for i in range(12))
    short = ("a", None, "c", *[None] * 9)
    assert got == sorted(
        [("PARTS_1.dat", None, *values), ("PARTS_1.dat", None, *short), ("PARTS_2.zip", "x", *values), ("PARTS_2.zip", "z", *values)], key=repr
    )
    failed = feeds.failures(spark, f"{scratch}/out").collect()
    assert [r["file"].rsplit("/")[-1] for r in failed] == ["PARTS_3.zip"] and "damaged" in failed[0]["error"]


def test_archives_are_opened_once_per_listing(spark):
    listing = spark.createDataFrame([("SHIPFEED_1.zip", bytearray(b"x"))], "path string, content binary")
    for result in (L.unzip_lines(listing), L.landing_file_stats(listing)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInPandas") == 1
