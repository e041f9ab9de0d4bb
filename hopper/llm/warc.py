"""Web archives (WARC 1.1): a writer, and a PySpark data source that reads them.

Archives are written with Spark's text sink, whose line separator ends each
record, so they can lie in any store that Spark writes to. The data source
plans one partition per archive, takes filters on record type and headers,
parses a record's headers before anything else and skips the payloads that
the filters or the chosen columns don't need.
"""

from __future__ import annotations

import gzip
import re
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from hopper.llm.text import whole

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def base32(digits: Column) -> Column:
    """Upper-case base32 of a SHA-1 digest's hexadecimal digits, as archives label payloads."""
    # 20 bits, five hexadecimal digits, make four digits of base 32.
    parts = [F.lpad(F.upper(F.conv(F.substring(digits, i, 5), 16, 32)), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), record_id.cast("string"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def write_archives(pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads the one with the greatest id is stored as a
    ``response``; the others are ``revisit`` records that refer to it and hold
    its HTTP headers only. A NULL payload counts as empty. A NULL id or URL
    leaves its header out; pages without an id are always responses. Line
    breaks in a URL are percent-encoded. Other columns are not stored.
    """
    rows = pages.select(
        F.col(record_id).alias("id"), F.col(url).alias("url"), whole(html).alias("body"), F.sha1(whole(html).cast("binary")).alias("digest")
    )
    # The winner per digest is a partial aggregate, so many copies of one page don't meet in one task.
    first = rows.groupBy("digest").agg(F.max("id").alias("kept")).withColumnRenamed("digest", "_d")
    rows = rows.join(first, F.col("digest") == F.col("_d"))
    revisit = F.col("id").isNotNull() & (F.col("id") != F.col("kept"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\n"),
        _header("WARC-Record-ID", record_urn(F.col("id"))),
        _header("WARC-Target-URI", uri),
        F.lit("WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:"),
        base32(F.col("digest")),
        F.lit("\r\n"),
        F.when(
            revisit,
            F.concat(
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                record_urn(F.col("kept")),
                F.lit("\r\n"),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(END),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


@dataclass
class Archive(InputPartition):
    path: str


class WarcSource(DataSource):
    """``spark.read.format("warc").option("payload", "false").load(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.folder = options["path"]
        self.payload = str(options.get("payload", "true")).lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters):
        """Take equality and IN filters on header columns; give the rest back to Spark."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (column == "record_type" and isinstance(f, IsNotNull)):
                yield f

    def partitions(self):
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        archives = [f.path for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        return [Archive(p) for p in sorted(archives)] or [Archive("")]

    def read(self, partition):
        from pyarrow import fs

        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(partition.path, compression=None) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            yield from self.records(stream)

    def records(self, stream):
        """Rows of one archive; payloads of records not wanted are passed over unread."""
        import io

        lines = io.BufferedReader(stream, 1 << 20) if not isinstance(stream, io.BufferedReader) else stream
        while headers := _read_headers(lines):
            left = int(headers["content-length"])
            row = {c: headers.get(h) for c, h in HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            if all(row[c] in values for c, values in self.wanted.items()):
                http = _read_headers(lines)
                left -= http.pop("", 0)
                body = None
                if self.payload and row["record_type"] == "response":
                    body, left = lines.read(left), 0
                size = int(http["content-length"]) if "content-length" in http else None
                yield (*row.values(), size, body)
            _skip(lines, left)


def _read_headers(lines) -> dict:
    """Header fields by lower-case name up to the empty line; "" holds the bytes read. Empty at the end."""
    fields, size = {}, 0
    while line := lines.readline():
        size += len(line)
        if line == b"\r\n":
            if fields or size > 2:
                fields[""] = size
                return fields
            size = 0  # the blank lines after the record before
            continue
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower() if colon else "start"] = value.strip()
    return fields


def _skip(lines, count: int) -> None:
    while count > 0 and (part := lines.read(min(count, 1 << 20))):
        count -= len(part)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives below ``path``, filters on headers applied while reading.

    ``payload_bytes`` is the full payload's length, also for revisits, which
    keep the HTTP headers. ``payload`` is NULL for revisits and when
    ``payload`` is False. Filter push-down for Python sources is switched on
    for the session, which the source needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_of(urn: Column) -> Column:
    """The id inside a record's URN."""
    return F.regexp_extract(urn, re.escape("<urn:page:") + "(-?[0-9]+)>", 1).try_cast("long")
