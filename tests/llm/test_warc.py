"""Archives read back what was written; filters reach the reader."""

import base64
import glob
import gzip
import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from hopper.llm.jobs import archived_pages, page_records
from hopper.llm.warc import read_archives, write_archives
from tests.conftest import data_dir


def check(rows, pages):
    groups = defaultdict(list)
    for page, html in pages:
        groups[html or ""].append(page)
    got = {r.page_id: r for r in rows}
    assert len(got) == len(rows) == len(pages)
    for html, members in groups.items():
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        for page in members:
            r = got[page]
            assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), digest)
            first = page == max(members)
            assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", max(members)))


def test_all_pages(spark):
    folder = data_dir("odd")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
    check(archived_pages(spark, folder).collect(), [tuple(p) for p in pages])


def test_damaged_payloads_show(spark, scratch):
    # The pages and their damage are made up for this test.
    pages = spark.createDataFrame([(1, "u", "sound page"), (2, "u", "sound page"), (3, "v", "the last page")], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/sound")
    local = str(scratch).removeprefix("file://").removeprefix("file:")
    os.makedirs(f"{local}/damaged")
    for n, part in enumerate(glob.glob(f"{local}/sound/part-*")):
        with gzip.open(part) as source, open(f"{local}/damaged/{n}.warc", "wb") as target:
            target.write(source.read().replace(b"sound page", b"s0und page").replace(b"the last page", b"the last"))
    # A shorter payload takes the record's closing blank lines into its length.
    got = {r.page_id: r for r in page_records(spark, f"{scratch}/damaged").collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    assert (got[2].payload_bytes, got[2].payload_digest) == (10, digest(b"s0und page"))
    assert (got[1].payload_bytes, got[1].payload_digest) == (10, digest(b"sound page"))
    assert got[3].payload_digest != digest(b"the last page")


def test_payloads_and_filters(spark, scratch):
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\nContent-Length: 9\r\n\r\nü漢\r\n\r\n"
    rows = [(1, "http://a\nb", "x", 0), (2, None, "x", 0), (3, "u", None, 0), (4, "u", tricky, 0), (None, "u", "x", 0), (5, "u", "y" * 3_000_000, 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, id int")
    write_archives(df, f"{scratch}/a")
    back = read_archives(spark, f"{scratch}/a")
    assert back.count() == 6
    responses = {r.record_id: bytes(r.payload).decode() for r in back.where("record_type = 'response'").collect()}
    assert responses == {"<urn:page:2>": "x", "<urn:page:3>": "", "<urn:page:4>": tricky, None: "x", "<urn:page:5>": "y" * 3_000_000}
    revisits = back.where(F.col("record_type").isin("revisit"))
    assert [(r.record_id, r.refers_to, r.payload) for r in revisits.collect()] == [("<urn:page:1>", "<urn:page:2>", None)]
    # Spark keeps no filter of its own on the record type: the reader has taken it.
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert "= revisit" not in plan.split("BatchScan")[0]
    write_archives(df.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
