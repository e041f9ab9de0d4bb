"""Landing-file streams that load content sent again only once within a time window.

Each micro-batch compares its files' digests with a table of the contents seen
before, kept beside the stream's checkpoint. Only digest, path and time are
shuffled; the files themselves are opened where they are read. The records, the
list of skipped files and the table of contents each change in one step and name
the micro-batch they belong to, so that a batch repeated after a stop adds nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopper.operators import sinks, versions
from hopper.session import is_table, new_workspace, remove_own_folder
from hopper.sources import landing as L

SKIPPED_SCHEMA = "path string, modificationTime timestamp, digest string"


def mark_repeats(files: DataFrame, seen: DataFrame | None, window_days: int | None) -> DataFrame:
    """Add ``skipped`` to files (path, modificationTime, digest).

    True where an equal digest comes earlier, by time and then path, and at
    most ``window_days`` (of 24 hours) before; at any time without a window.
    ``seen`` (digest, last_seen) stands before all files.
    """
    rows = files.select("path", "modificationTime", "digest", F.lit(False).alias("old"))
    if seen is not None:
        known = seen.select(F.lit(None).cast("string").alias("path"), F.col("last_seen").alias("modificationTime"), "digest", F.lit(True).alias("old"))
        rows = rows.unionByName(known)
    before = Window.partitionBy("digest").orderBy(F.col("old").desc(), "modificationTime", "path").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max("modificationTime").over(before)
    near = last.isNotNull() if window_days is None else F.col("modificationTime") <= last + F.expr(f"INTERVAL {24 * window_days} HOURS")
    return rows.withColumn("skipped", F.coalesce(near, F.lit(False))).where("NOT old").drop("old")


def still_remembered(files: DataFrame, seen: DataFrame | None, window_days: int | None) -> DataFrame:
    """(digest, last_seen) after ``files``, without contents older than the window before the newest."""
    rows = files.select("digest", F.col("modificationTime").alias("last_seen"))
    rows = rows if seen is None else rows.unionByName(seen)
    last = rows.groupBy("digest").agg(F.max("last_seen").alias("last_seen"))
    if window_days is None:
        return last
    newest = rows.agg(F.max("last_seen")).first()[0]
    return last.where(F.col("last_seen") >= F.lit(newest) - F.expr(f"INTERVAL {24 * window_days} HOURS"))


def _store_once(df: DataFrame, path: str, mode: str, batch: int) -> None:
    """Write the micro-batch's rows unless the table has them already."""
    now = versions.latest(df.sparkSession, path)
    if now is not None and now.by and int(now.by.rpartition("-")[2]) >= batch:
        return
    token = versions.writer.set(f"batch-{batch}")
    try:
        sinks.store(df, path, mode)
    finally:
        versions.writer.reset(token)


def ingest_new_content(files: DataFrame, target: str, checkpoint: str, pattern: str = "SHIPFEED", window_days: int | None = None) -> None:
    """Append the records of newly arrived plain files to ``target``, but not of repeated content.

    A file is skipped if an earlier one had the same bytes, at most
    ``window_days`` before; a skipped file counts as an earlier one, too.
    Contents not seen for that long are forgotten; without a window they are
    kept for ever. Read the target with ``versions.read`` and the skipped
    files with :func:`skipped_files`. One stream writes to a target.
    Runs until every available file is processed, then stops.
    """
    contents, skipped = f"{checkpoint}/contents", f"{checkpoint}/skipped"

    def load(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        seen = versions.read(spark, contents) if is_table(spark, contents) else None
        folder = new_workspace(spark, "deliveries")
        digests = batch.select("path", "modificationTime", F.sha2("content", 256).alias("digest"))
        mark_repeats(digests, seen, window_days).write.parquet(folder)
        marked = spark.read.parquet(folder)
        repeats = marked.where("skipped").drop("skipped")
        # The list is a table of known size: Spark broadcasts it only when it is small.
        fresh = batch.join(repeats.select("path"), "path", "left_anti")
        _store_once(L.delimited_scan(fresh, pattern), target, "append", number)
        _store_once(repeats, skipped, "append", number)
        # Last, so that a repeated batch is judged by the same contents.
        _store_once(still_remembered(marked, seen, window_days), contents, "overwrite", number)
        remove_own_folder(spark, folder)

    taken = L.select_landing_files(files, pattern, False, False)
    query = taken.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def skipped_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Path, time and digest of the files that the stream skipped as repeated."""
    path = f"{checkpoint}/skipped"
    return versions.read(spark, path) if is_table(spark, path) else spark.createDataFrame([], SKIPPED_SCHEMA)
