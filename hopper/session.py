"""Session helpers: shared work folders and small Hadoop file-system calls."""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staging tables, checkpoints and run folders live below it, so every
    executor can reach them. A local session that names no folder gets a fresh
    temporary one; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="hopper-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/hopper/{label}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI (``file:/...``, ``hdfs://...``)."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def _location(uri: str) -> tuple[str, str, str]:
    parts = urlsplit(uri)
    scheme = (parts.scheme or "file").lower()
    host = "" if scheme == "file" else parts.netloc.lower()
    return scheme, host, parts.path.rstrip("/") or "/"


def reads_path(df, path: str) -> bool:
    """True when ``df`` reads any file below ``path`` (True when unsure)."""
    try:
        files = df.inputFiles()
        root = _location(qualified(df.sparkSession, path))
    except Exception:
        return True
    for f in files:
        scheme, host, file_path = _location(f)
        if (scheme, host) == root[:2] and (file_path == root[2] or file_path.startswith(root[2] + "/")):
            return True
    return False


def is_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (a folder with data or _SUCCESS)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    if not fs.getFileStatus(hpath).isDirectory():
        return True
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name in ("_SUCCESS", "_versions") or not name.startswith(("_", ".")):
            return True
    return False


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def read_text_file(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears complete or not at all; False if ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.rename(draft, hpath):
        return True
    fs.delete(draft, False)
    return False
