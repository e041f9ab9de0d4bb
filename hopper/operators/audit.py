"""Load statistics: one row per write, kept in an append-only Parquet log."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions.columns import ntz_literal
from hopper.operators import versions as V

LOAD_LOG_SCHEMA = (
    "table_name string, data_time timestamp_ntz, action_type string, "
    "source_records_count bigint, insert_record_count bigint, "
    "update_record_count bigint, overall_health double"
)

OVERWRITE, APPEND, MERGE = "Overwrite", "append", "Merge"


@dataclass(frozen=True)
class LoadStats:
    """What one write did, as the load log records it."""

    table_name: str
    action_type: str
    source_records_count: int
    insert_record_count: int
    update_record_count: int
    data_time: dt.datetime

    @property
    def overall_health(self) -> float:
        """1 for an empty source; (inserted + updated) / source for a merge; 0 otherwise."""
        if self.source_records_count == 0:
            return 1.0
        if self.action_type == MERGE:
            return (self.insert_record_count + self.update_record_count) / self.source_records_count
        return 0.0

    def as_tuple(self):
        return (
            self.table_name,
            self.data_time,
            self.action_type,
            int(self.source_records_count),
            int(self.insert_record_count),
            int(self.update_record_count),
            float(self.overall_health),
        )


def write_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def stats_frame(spark: SparkSession, stats: list[LoadStats]) -> DataFrame:
    return spark.createDataFrame([s.as_tuple() for s in stats], LOAD_LOG_SCHEMA)


def append_log(spark: SparkSession, log_path: str | None, stats: list[LoadStats]) -> None:
    """Append statistics rows to the load log at ``log_path`` (if given); loads may do so at the same time."""
    if log_path and stats:
        rows = stats_frame(spark, stats).coalesce(1)
        parts, _ = V.write_files(rows, log_path)
        add = lambda now: ([*(now.parts if now else ()), *parts], (now.rows if now else 0) + len(stats))
        V.publish(spark, log_path, "append", rows.schema, add, written=parts)


def logged_again(version: V.Version, table_name: str) -> list[LoadStats]:
    """The log rows of the write that made ``version``."""
    if version.action == "create":
        return []
    first = {"append": APPEND, "overwrite": OVERWRITE}.get(version.action, MERGE)
    return [
        LoadStats(table_name, APPEND if i and first == OVERWRITE else first, *counts, version.at) for i, counts in enumerate(version.counts)
    ]


#: Rows in a file of the compacted log.
LOG_FILE_ROWS = 5_000_000


def compact_log(spark: SparkSession, log_path: str) -> tuple[int, int]:
    """Merge the log's many small files into a few; returns the number of files before and after.

    Rows stay as they are. Loads may append meanwhile: their rows are kept
    beside the merged ones. A compaction that is stopped changes nothing.
    """
    base = V.present(spark, log_path)
    if base is None:
        return 0, 0
    rows = V.read(spark, log_path, base)
    before, few = len(rows.inputFiles()), -(-base.rows // LOG_FILE_ROWS) or 1
    if before <= few:
        return before, before
    parts, _ = V.write_files(rows.coalesce(few), log_path)
    merged = set(base.parts)

    def swap(now: V.Version) -> tuple[list[str], int]:
        if not merged <= set(now.parts):
            raise V.TableChanged(f"{log_path} was compacted by another run")
        return [*parts, *(p for p in now.parts if p not in merged)], now.rows

    V.publish(spark, log_path, "compact", rows.schema, swap, written=parts)
    return before, len(V.read(spark, log_path).inputFiles())


def latest_load_metrics(log: DataFrame) -> DataFrame:
    """Newest logged write of each kind per table.

    Ties on ``data_time`` go to the larger source, then insert, then update
    count. One partial-aggregated pass with ``max`` over a struct.
    """
    newest = F.max(
        F.struct("data_time", "source_records_count", "insert_record_count", "update_record_count")
    )
    return log.groupBy("table_name", "action_type").agg(newest.alias("m")).select(
        "table_name",
        "action_type",
        F.col("m.data_time").alias("data_time"),
        F.col("m.source_records_count").alias("source_records_count"),
        F.col("m.insert_record_count").alias("insert_record_count"),
    )


def load_health_summary(log: DataFrame) -> DataFrame:
    """Per target: writes, rows read and written, empty loads, health, last load.

    Rows logged twice (identical) count once.
    """
    return log.distinct().groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("source_records_count").cast("bigint").alias("source_rows"),
        F.sum("insert_record_count").cast("bigint").alias("inserted"),
        F.sum("update_record_count").cast("bigint").alias("updated"),
        F.count_if(F.col("source_records_count") == 0).alias("empty_loads"),
        F.min("overall_health").alias("min_health"),
        F.avg("overall_health").alias("avg_health"),
        F.max("data_time").alias("last_load"),
    )


def stale_targets(
    entities: DataFrame, log: DataFrame, at: dt.datetime, hours: int = 48, prefix: str = "raw."
) -> DataFrame:
    """Active targets with no logged write in the ``hours`` before ``at``."""
    at_lit = ntz_literal(at)
    candidates = (
        entities.where((F.col("isActive") == "Y") & F.col("targetTablename").startswith(prefix))
        .select("targetTablename")
        .distinct()
    )
    last = (
        log.where(F.col("data_time") <= at_lit)
        .groupBy("table_name")
        .agg(F.max("data_time").alias("last_load"))
    )
    joined = candidates.join(last, candidates["targetTablename"] == last["table_name"], "left")
    cutoff = F.timestamp_add("HOUR", F.lit(-hours), at_lit)
    return joined.where(F.col("last_load").isNull() | (F.col("last_load") < cutoff)).select(
        "targetTablename", "last_load"
    )
