"""Landing files: selection, decryption, unzipping, line splitting and parsing.

Inputs are DataFrames shaped like Spark's ``binaryFile`` source
(``path, modificationTime, length, content``), batch or streaming. Text
work (decoding, line splitting, field splitting, validation) is done with
built-in column functions; only OpenPGP decryption (the ``gpg`` tool) and
ZIP extraction run in Python, on the executors.
A file is one row, so parallelism is per file and a single file or archive
member is limited to Spark's 2 GB value size.
"""

from __future__ import annotations

import io
import os
import re
import subprocess
import sys
import tempfile
import zipfile

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_COLUMNS = [
    # field order of the ship feed's U+001C-delimited records
    "SHIPMENT_ID",
    "SERIAL_NO",
    "PRODUCT_NO",
    "CUST_ID",
    "EVENT_TS",
    "QTY",
    "AMOUNT",
    "CONTACT_EMAIL",
    "NOTE",
]
FIELD_SEP = "\x1c"
BOM = "\ufeff"
EVENT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Executor-side functions of this module are shipped with the job, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def suffix_for(is_encrypted: bool, is_zipped: bool) -> str:
    """File suffix a feed takes for its encrypted / zipped flags."""
    return (".zip" if is_zipped else ".dat") + (".gpg" if is_encrypted else "")


def flag(value) -> bool:
    if isinstance(value, bool):
        return value
    return str(value).strip().upper() == "Y"


def takes(pattern: str, suffix: str) -> Column:
    name = base_name(F.col("path"))
    return name.contains(pattern) & name.endswith(suffix)


def select_landing_files(files: DataFrame, pattern: str, is_encrypted, is_zipped) -> DataFrame:
    """Files whose base name contains ``pattern`` and ends with the flags' suffix."""
    return files.where(takes(pattern, suffix_for(flag(is_encrypted), flag(is_zipped))))


def _glob_escape(text: str) -> str:
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in text)


def landing_glob(pattern: str, suffix: str) -> str:
    return f"*{_glob_escape(pattern)}*{_glob_escape(suffix)}"


def read_landing(spark: SparkSession, directory: str, pattern: str, is_encrypted, is_zipped) -> DataFrame:
    """Batch read of the files a feed takes from a landing directory."""
    suffix = suffix_for(flag(is_encrypted), flag(is_zipped))
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", landing_glob(pattern, suffix)).load(directory)
    )
    return files.where(takes(pattern, suffix))


# -- decryption -------------------------------------------------------------

DECRYPTED_SCHEMA = "path string, content binary, error string"


def _gpg_decrypt(data: bytes, passphrase: bytes, home: str) -> tuple[bytes | None, str | None]:
    read_fd, write_fd = os.pipe()
    try:
        os.write(write_fd, passphrase + b"\n")
    finally:
        os.close(write_fd)
    try:
        proc = subprocess.run(
            [
                "gpg", "--batch", "--yes", "--quiet", "--no-tty", "--no-autostart",
                "--no-symkey-cache", "--pinentry-mode", "loopback", "--homedir", home,
                "--passphrase-fd", str(read_fd), "--decrypt",
            ],
            input=data,
            capture_output=True,
            pass_fds=(read_fd,),
        )
    finally:
        os.close(read_fd)
    if proc.returncode != 0:
        message = proc.stderr.decode("utf-8", "replace").strip() or f"gpg exit {proc.returncode}"
        return None, message
    return proc.stdout, None


def decrypt_files(files: DataFrame, passphrase: str | bytes) -> DataFrame:
    """OpenPGP-decrypt each file on the executors with the ``gpg`` tool.

    Output ``(path, content, error)``: path without its final ``.gpg``; the
    plain bytes, or NULL content and a message for a wrong passphrase or
    damaged input. The passphrase reaches ``gpg`` through a pipe, never a
    command line, configuration or plan.
    """
    secret = passphrase.encode("utf-8") if isinstance(passphrase, str) else bytes(passphrase)

    def run(batches):
        with tempfile.TemporaryDirectory(prefix="hopper-gpg-") as home:
            os.chmod(home, 0o700)
            yield from _decrypted(batches, secret, home)

    return files.select("path", "content").mapInArrow(run, DECRYPTED_SCHEMA)


def _decrypted(batches, secret: bytes, home: str):
    """Each file's plain bytes go out before the next file is decrypted, so memory holds one of them."""
    fields = pa.schema([("path", pa.string()), ("content", pa.binary()), ("error", pa.string())])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            plain, error = _gpg_decrypt(bytes(content.as_py()), secret, home)
            row = {"path": path.as_py().removesuffix(".gpg"), "content": plain, "error": error}
            yield pa.RecordBatch.from_pylist([row], fields)


# -- archives ---------------------------------------------------------------

MEMBERS_SCHEMA = "archive string, member string, content binary, error string"


def _members(path: str, data: bytes):
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            out = [(path, info.filename, zf.read(info), None) for info in zf.infolist() if not info.is_dir()]
        return out
    except Exception as exc:
        return [(path, None, None, f"{type(exc).__name__}: {exc}")]


def unzip_members(files: DataFrame) -> DataFrame:
    """One row per archive member ``(archive, member, content, error)``.

    An archive that cannot be read gives one row with NULL member and
    content and a non-empty error. Members with equal names in different
    archives stay apart, keyed by archive path.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows.extend(_members(path, bytes(content)))
                if len(rows) >= 256:
                    yield pd.DataFrame(rows, columns=["archive", "member", "content", "error"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "member", "content", "error"])

    return files.select("path", "content").mapInPandas(run, MEMBERS_SCHEMA)


# -- lines and fields ---------------------------------------------------------

def split_lines(
    df: DataFrame, content: str = "content", keep: list[str] | None = None, outer: bool = False
) -> DataFrame:
    """One row per line of ``content`` with ``line_no`` (from 1) and ``line``.

    UTF-8 text, split at LF; one trailing CR per line and a byte-order mark
    at the start are removed; the empty piece after a final LF is not a
    line; empty lines inside are kept. NULL content gives no lines, or with
    ``outer`` one row with NULL number and line.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != content]
    text = F.regexp_replace(F.make_valid_utf8(F.col(content).cast("string")), "^" + BOM, "")
    # Only the line and its number leave the generator: anything taken from the
    # text beside them would be worked out again for every line.
    pieces = F.split(F.regexp_replace(text, "\n\\z", ""), "\n", -1)
    texts = df.where(text.isNull() | (text != ""))
    exploded = texts.select(*keep, (F.posexplode_outer if outer else F.posexplode)(pieces).alias("_pos", "_raw"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("_raw"), "\r\\z", "").alias("line"),
    )


def split_fields(line: Column, delimiter: str = FIELD_SEP) -> Column:
    return F.split(line, re.escape(delimiter), -1)


def parse_delimited(
    lines: DataFrame, keep: list[str], columns: list[str] = FEED_COLUMNS, delimiter: str = FIELD_SEP
) -> DataFrame:
    """Fields of each non-empty line into ``columns`` as strings.

    Empty and missing fields are NULL; extra fields are dropped; blanks and
    case are kept.
    """
    fields = split_fields(F.col("line"), delimiter)
    cols = [F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(name) for i, name in enumerate(columns)]
    return lines.where(F.col("line") != "").select(*keep, fields.alias("_f")).select(*keep, *cols)


def delimited_scan(files: DataFrame, pattern: str = "SHIPFEED") -> DataFrame:
    """Records of plain ``.dat`` files: ``file`` then the feed's nine columns."""
    taken = select_landing_files(files, pattern, False, False)
    lines = split_lines(taken.select(F.col("path").alias("file"), "content"), keep=["file"])
    return parse_delimited(lines, ["file"])


def text_records(spark: SparkSession, directory: str, pattern: str = "SHIPFEED", stream: bool = False) -> DataFrame:
    """Records of plain ``.dat`` files read with Spark's text source.

    Unlike :func:`delimited_scan` over ``binaryFile`` rows, a large file is
    split into line ranges read by many tasks, with no 2 GB limit per file.
    Lines end at LF; a trailing CR and a byte-order mark at the start of a
    line are removed (only a file's first line carries one in practice).
    Batch or streaming (``stream=True``).
    """
    glob = landing_glob(pattern, ".dat")
    if stream:
        reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    else:
        reader = spark.read.format("text")
    lines = reader.option("lineSep", "\n").option("pathGlobFilter", glob).load(directory)
    file = F.col("_metadata.file_path")
    clean = F.regexp_replace(F.regexp_replace(F.col("value"), "^" + BOM, ""), "\r$", "")
    picked = lines.select(file.alias("file"), clean.alias("line")).where(
        base_name(F.col("file")).contains(pattern) & base_name(F.col("file")).endswith(".dat")
    )
    return parse_delimited(picked, ["file"])


def archive_records(files: DataFrame, pattern: str = "SHIPFEED") -> tuple[DataFrame, DataFrame]:
    """Records of readable ``.zip`` archives and the list of unreadable ones.

    Returns ``(records, errors)``: records carry ``archive`` and ``member``
    then the nine feed columns; errors are ``(archive, error)``.
    """
    taken = select_landing_files(files, pattern, False, True)
    members = unzip_members(taken)
    good = members.where(F.col("error").isNull())
    lines = split_lines(good.select("archive", "member", "content"), keep=["archive", "member"])
    records = parse_delimited(lines, ["archive", "member"])
    errors = members.where(F.col("error").isNotNull()).select("archive", "error")
    return records, errors


def feed_records(
    files: DataFrame,
    pattern: str,
    is_encrypted,
    is_zipped,
    passphrase: str | bytes | None = None,
    columns: list[str] = FEED_COLUMNS,
    delimiter: str = FIELD_SEP,
) -> tuple[DataFrame, DataFrame]:
    """Records of the files a feed takes, for any encrypted / zipped flags.

    Encrypted files are decrypted on the executors first (paths lose their
    ``.gpg``); zipped files are unzipped; lines are split into ``columns``
    at ``delimiter``. Returns ``(records, unreadable)``: records carry ``archive``
    and ``member`` (both the file's path and NULL member for plain files),
    unreadable rows are ``(archive, error)`` for files that could not be
    decrypted or opened. Works on batch and streaming inputs alike.
    """
    encrypted, zipped = flag(is_encrypted), flag(is_zipped)
    taken = select_landing_files(files, pattern, encrypted, zipped).select("path", "content")
    failed = None
    if encrypted:
        if passphrase is None:
            raise ValueError("an encrypted feed needs its passphrase")
        plain = decrypt_files(taken, passphrase)
        failed = plain.where(F.col("error").isNotNull()).select(F.col("path").alias("archive"), "error")
        taken = plain.where(F.col("error").isNull()).select("path", "content")
    if zipped:
        members = unzip_members(taken)
        bad = members.where(F.col("error").isNotNull()).select("archive", "error")
        failed = bad if failed is None else failed.unionByName(bad)
        good = members.where(F.col("error").isNull()).select("archive", "member", "content")
    else:
        good = taken.select(F.col("path").alias("archive"), F.lit(None).cast("string").alias("member"), "content")
    lines = split_lines(good, keep=["archive", "member"])
    records = parse_delimited(lines, ["archive", "member"], columns, delimiter)
    if failed is None:
        failed = taken.where(F.lit(False)).select(
            F.col("path").alias("archive"), F.lit(None).cast("string").alias("error")
        )
    return records, failed


def unzip_lines(files: DataFrame, pattern: str = "SHIPFEED") -> DataFrame:
    """Lines of every member of each taken archive, with error rows for
    unreadable archives (member, line_no and line NULL)."""
    taken = select_landing_files(files, pattern, False, True)
    lines = split_lines(unzip_members(taken), keep=["archive", "member", "error"], outer=True)
    return lines.select("archive", "member", "line_no", "line", "error")


# -- validation -----------------------------------------------------------------

TYPED_FEED = {"CUST_ID": "bigint", "EVENT_TS": "timestamp", "QTY": "int", "AMOUNT": "decimal(18,2)"}


def rejection_reason(line: Column) -> Column:
    """First failed check of a record, or NULL when it is valid.

    Fields are trimmed first. Checks, in order: exactly nine fields; a
    shipment id; a real ``yyyy-MM-dd HH:mm:ss`` time; an integer quantity;
    a decimal amount.
    """
    fields = split_fields(line)
    f = [F.trim(F.get(fields, i)) for i in range(len(FEED_COLUMNS))]
    ts_shape = f[4].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    ts_real = F.try_to_timestamp(f[4], F.lit(EVENT_TS_FORMAT)).isNotNull()
    qty_ok = f[5].rlike(r"^[+-]?[0-9]+$") & f[5].try_cast("int").isNotNull()
    amount_ok = f[6].rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
    return (
        F.when(F.size(fields) != len(FEED_COLUMNS), "field_count")
        .when(F.coalesce(f[0], F.lit("")) == "", "missing_id")
        .when(~F.coalesce(ts_shape & ts_real, F.lit(False)), "bad_timestamp")
        .when(~F.coalesce(qty_ok, F.lit(False)), "bad_quantity")
        .when(~F.coalesce(amount_ok, F.lit(False)), "bad_amount")
    )


def typed_record(line: Column) -> list[Column]:
    """The nine trimmed fields of a valid record, typed per :data:`TYPED_FEED`."""
    fields = split_fields(line)
    out = []
    for i, name in enumerate(FEED_COLUMNS):
        value = F.nullif(F.trim(F.get(fields, i)), F.lit(""))
        if name == "EVENT_TS":
            value = F.to_timestamp_ntz(value, F.lit(EVENT_TS_FORMAT))
        elif name in TYPED_FEED:
            value = value.try_cast(TYPED_FEED[name])
        out.append(value.alias(name))
    return out


def landing_texts(files: DataFrame, pattern: str) -> DataFrame:
    """``(path, member, content, error)`` of taken ``.dat`` files and ``.zip`` members."""
    plain = select_landing_files(files, pattern, False, False).select(
        "path", F.lit(None).cast("string").alias("member"), "content", F.lit(None).cast("string").alias("error")
    )
    zipped = unzip_members(select_landing_files(files, pattern, False, True))
    return plain.unionByName(zipped.withColumnRenamed("archive", "path"))


def landing_lines(files: DataFrame, pattern: str = "SHIPFEED") -> tuple[DataFrame, DataFrame]:
    """All lines of taken ``.dat`` files and readable ``.zip`` members.

    Returns ``(lines, unreadable)``. Lines carry ``path``, ``member`` (NULL
    for plain files), ``source`` (path, or ``path!member``), ``line_no`` and
    ``line``; ``unreadable`` lists archives that could not be opened.
    """
    both = landing_texts(files, pattern)
    unreadable = both.where(F.col("error").isNotNull()).select("path", "error")
    lines = split_lines(both.where(F.col("error").isNull()).select("path", "member", "content"), keep=["path", "member"])
    source = F.when(F.col("member").isNull(), F.col("path")).otherwise(
        F.concat(F.col("path"), F.lit("!"), F.col("member"))
    )
    return lines.withColumn("source", source), unreadable


def quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split non-empty lines into typed good records and rejected lines.

    Returns ``(accepted, rejected)``; rejected rows are
    ``(source, line_no, reason, line)``.
    """
    records = lines.where(F.col("line") != "").withColumn("reason", rejection_reason(F.col("line")))
    rejected = records.where(F.col("reason").isNotNull()).select("source", "line_no", "reason", "line")
    accepted = records.where(F.col("reason").isNull()).select("source", "line_no", *typed_record(F.col("line")))
    return accepted, rejected


def landing_file_stats(files: DataFrame, pattern: str = "SHIPFEED") -> DataFrame:
    """Per taken ``.dat`` / ``.zip`` file: readable, records and bad records."""
    taken = files.where(takes(pattern, ".dat") | takes(pattern, ".zip")).select("path")
    lines = split_lines(landing_texts(files, pattern), keep=["path", "error"], outer=True)
    record = F.col("line") != ""
    per_file = lines.groupBy("path").agg(
        F.count_if(record).alias("records"),
        F.count_if(record & rejection_reason(F.col("line")).isNotNull()).alias("bad_records"),
        F.max("error").alias("error"),
    )
    out = taken.join(per_file, "path", "left")
    readable = F.col("error").isNull()
    return out.select(
        "path",
        readable.alias("readable"),
        F.when(readable, F.coalesce("records", F.lit(0))).cast("bigint").alias("records"),
        F.when(readable, F.coalesce("bad_records", F.lit(0))).cast("bigint").alias("bad_records"),
    )


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Files whose bytes repeat another file's, with the group's first delivery.

    Files are grouped by SHA-256 digest and length of their content (the
    content itself is never shuffled); the first delivery is the earliest
    ``modificationTime``, then the smallest path.
    """
    keyed = files.where(F.length("content") > 0).select(
        "path", "modificationTime", F.sha2("content", 256).alias("digest"), F.col("length")
    )
    groups = keyed.groupBy("digest", "length").agg(
        F.min(F.struct("modificationTime", "path")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    return keyed.join(groups, ["digest", "length"]).select(
        "path", F.col("first.path").alias("first_path"), F.col("copies").cast("bigint")
    )
