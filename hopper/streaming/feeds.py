"""Delimited feeds described by settings alone: names, columns, delimiter, passphrase.

Every file is opened once: one step on the executors decrypts and unzips it
and hands on its texts, or the reason why it could not. The Bronze table
takes both: records, and one row with ``error`` for each failed file.
"""

from __future__ import annotations

import io
import os
import sys
import tempfile
import zipfile
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions.protect import Secrets
from hopper.session import is_table
from hopper.sources import landing as L
from hopper.streaming.files import BINARY_FILE_SCHEMA, start_append

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXTS_SCHEMA = "file string, member string, content binary, error string"


@dataclass(frozen=True)
class Feed:
    """Which files a feed takes and how its records look.

    Files whose base name contains ``pattern`` and ends in ``.dat`` or
    ``.zip`` are taken; with a ``passphrase``, those ending in ``.dat.gpg`` or
    ``.zip.gpg`` instead. ``encrypted`` columns are stored as ciphertext.
    """

    pattern: str
    columns: list[str]
    delimiter: str = L.FIELD_SEP
    encrypted: str | None = None
    passphrase: str | None = field(default=None, repr=False)

    @property
    def suffixes(self) -> list[str]:
        return [L.suffix_for(self.passphrase is not None, zipped) for zipped in (False, True)]


def feed_files(spark: SparkSession, directory: str, feed: Feed) -> DataFrame:
    """Stream of the files in ``directory``, late deliveries included."""
    glob = L.landing_glob(feed.pattern, "") + "{" + ",".join(feed.suffixes) + "}"
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return reader.option("pathGlobFilter", glob).option("maxFileAge", "36500d").load(directory)


def _texts(data: bytes, zipped: bool):
    """(member, text) of each text in a file; an archive is tested whole before its first one."""
    if not zipped:
        yield None, data
        return
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        damaged = archive.testzip()
        if damaged:
            raise zipfile.BadZipFile(f"damaged member {damaged}")
        for info in archive.infolist():
            if not info.is_dir():
                yield info.filename, archive.read(info)


def open_files(files: DataFrame, feed: Feed) -> DataFrame:
    """``(file, member, content, error)``: each text of each taken file, or why a file has none.

    A file that fails at any point gives its error only, nothing of its sound part.
    """
    secret = feed.passphrase.encode() if feed.passphrase is not None else None

    def row(file, member, content, error):
        return pd.DataFrame({"file": [file], "member": [member], "content": [content], "error": [error]})

    def run(batches):
        with tempfile.TemporaryDirectory(prefix="hopper-gpg-") as home:
            os.chmod(home, 0o700)
            for pdf in batches:
                for path, content in zip(pdf["path"], pdf["content"]):
                    data, error = bytes(content), None
                    if secret is not None:
                        data, error = L._gpg_decrypt(data, secret, home)
                    if error is None:
                        try:
                            for member, text in _texts(data, path.removesuffix(".gpg").endswith(".zip")):
                                yield row(path, member, text, None)
                        except Exception as exc:
                            error = f"{type(exc).__name__}: {exc}"
                    if error is not None:
                        yield row(path, None, None, error)

    taken = F.lit(False)
    for suffix in feed.suffixes:
        taken = taken | L.takes(feed.pattern, suffix)
    return files.where(taken).select("path", "content").mapInPandas(run, TEXTS_SCHEMA)


def feed_rows(files: DataFrame, feed: Feed) -> DataFrame:
    """``file``, ``member``, the feed's columns as text, and ``error`` (NULL for records).

    One row per non-empty line; lines end at LF, and a trailing CR and a
    leading byte-order mark are dropped. Empty and missing fields are NULL,
    extra ones are dropped.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^" + L.BOM, "")
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, "\r\\z", ""))
    rows = open_files(files, feed).select("file", "member", "error", F.explode_outer(F.filter(lines, lambda x: x != "")).alias("line"))
    rows = rows.where("line IS NOT NULL OR error IS NOT NULL")
    rows = rows.select("file", "member", "error", L.split_fields(F.col("line"), feed.delimiter).alias("_f"))
    fields = [F.nullif(F.get("_f", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(feed.columns)]
    return rows.select("file", "member", *fields, "error")


def ingest(files: DataFrame, feed: Feed, target: str, checkpoint: str, secrets: Secrets | None = None) -> None:
    """Append the records and failures of newly arrived files to ``target``, each file once."""
    start_append(feed_rows(files, feed), target, checkpoint, feed.encrypted, secrets)


def records(spark: SparkSession, target: str, feed: Feed) -> DataFrame:
    """The feed's records in its Bronze table; none before the first file came."""
    if not is_table(spark, target):
        names = ["file", "member", *feed.columns]
        return spark.createDataFrame([], ", ".join(f"`{n}` string" for n in names))
    return spark.read.parquet(target).where("error IS NULL").drop("error")


def failures(spark: SparkSession, target: str) -> DataFrame:
    """Files that could not be decrypted or opened, with the reason."""
    return spark.read.parquet(target).where("error IS NOT NULL").select("file", "error")
