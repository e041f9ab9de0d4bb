"""Jobs for extracts, sinks and composite Raw/Bronze loads.

Relational sources are read through :class:`~hopper.sources.relational.TableSource`
over the input folder; a deployment passes a ``JdbcSource`` instead, and the
extract logic is the same. Writes go to a fresh warehouse per run, so inputs
are never modified: merges read the current Raw copy from the input folder
and write the merged table to the warehouse (a new version in a new place);
appends and truncation start from a snapshot of it there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.functions.protect import process_secrets
from hopper.jobs.common import (
    INCREMENTAL_CONDITION,
    LOAD_TIME,
    SERIAL_KEYS,
    SERIAL_ORDER,
    seeded,
    source,
    table,
    warehouse,
)
from hopper.operators import marks, sinks
from hopper.operators.audit import stats_frame
from hopper.plans import loads as PL
from hopper.plans import runs
from hopper.plans.entity import EntitySpec
from hopper.sources import relational as R

LOOKBACK_DAYS = 7
#: What decides between changes of one serial at the same time.
SERIAL_TIES = ("QTY", "STATUS_CD")


def _entity(spark: SparkSession, tables_dir: str, target: str) -> EntitySpec:
    rows = table(spark, tables_dir, "entities").where(F.col("targetTablename") == target).orderBy("JobId").collect()
    if not rows:
        raise ValueError(f"no entity loads {target}")
    return EntitySpec.from_row(rows[0])


# -- extracts -------------------------------------------------------------------

def jdbc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials rows on one connection."""
    return R.jdbc_scan(spark, source(tables_dir, "serials"))


def jdbc_partitioned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials rows, split into 16 customer-id ranges that never filter."""
    return R.partitioned_scan(spark, source(tables_dir, "serials"), "CUST_ID", 10_000, 20_000, 16)


#: The hot customer apart from the others, both split by ship date, and what has NULLs.
SERIAL_PARTS = [
    "CUST_ID = 10000 AND SHIP_DT < '2022-01-01'",
    "CUST_ID = 10000 AND SHIP_DT >= '2022-01-01'",
    "CUST_ID <> 10000 AND SHIP_DT < '2022-01-01'",
    "CUST_ID <> 10000 AND SHIP_DT >= '2022-01-01'",
    "CUST_ID IS NULL OR SHIP_DT IS NULL",
]


def jdbc_predicate_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials rows, one parallel read for each of five conditions checked for gaps and overlaps."""
    return R.predicate_scan(spark, source(tables_dir, "serials"), SERIAL_PARTS)


def full_refresh_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials rows, counted at the source and read in three ranges."""
    df, _ = R.full_refresh_extract(spark, source(tables_dir, "serials"), "CUST_ID", parallelism=3)
    return df


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials changed since the Raw copy's mark less seven days."""
    mark = marks.mark_value(table(spark, tables_dir, "raw_serials"), "LAST_UPD_DT", LOOKBACK_DAYS)
    return R.incremental_extract(spark, source(tables_dir, "serials"), INCREMENTAL_CONDITION, mark)


def time_slice_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials rows with their monthly ship-date slice."""
    df, _ = R.time_slice_extract(spark, source(tables_dir, "serials"), "SHIP_DT", "monthly")
    return df


# -- sinks ------------------------------------------------------------------------

def write_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer accounts overwritten into raw.cust_accounts with the load time."""
    wh = warehouse(spark, "write-overwrite")
    path = wh.path("raw.cust_accounts")
    sinks.write_overwrite(table(spark, tables_dir, "cust_accounts"), path, "raw.cust_accounts", LOAD_TIME, wh.load_log)
    return sinks.read_target(spark, path)


def write_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials changed after 2024-09-30 appended to the Raw copy."""
    wh = warehouse(spark, "write-append")
    path = seeded(spark, wh, "raw.serials", tables_dir, "raw_serials")
    late = table(spark, tables_dir, "serials").where(F.col("LAST_UPD_DT") > F.lit("2024-09-30 23:59:59").cast("timestamp_ntz"))
    sinks.write_append(late, path, "raw.serials", LOAD_TIME, wh.load_log)
    return sinks.read_target(spark, path)


def write_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials merged into the Raw copy on the business key, latest change winning."""
    wh = warehouse(spark, "write-merge")
    path = wh.path("raw.serials")
    sinks.write_merge(
        table(spark, tables_dir, "serials"), path, "raw.serials", SERIAL_KEYS, wh, SERIAL_ORDER,
        LOAD_TIME, wh.load_log, current=table(spark, tables_dir, "raw_serials"),
    )
    return sinks.read_target(spark, path)


def merge_by_month_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serials merge into a month-partitioned Raw copy, rewriting touched months only."""
    wh = warehouse(spark, "merge-by-month")
    path = wh.path("raw.serials")
    sinks.write_partitioned(table(spark, tables_dir, "raw_serials"), path, "year_month_code")
    sinks.write_merge_by_partition(
        table(spark, tables_dir, "serials"), path, "raw.serials", SERIAL_KEYS, wh,
        order_by=SERIAL_ORDER, load_time=LOAD_TIME, log_path=wh.load_log,
    )
    return sinks.read_partitioned(spark, path, "year_month_code").select(*table(spark, tables_dir, "raw_serials").columns)


def table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer accounts copied to bronze.cust_accounts."""
    wh = warehouse(spark, "snapshot")
    path = wh.path("bronze.cust_accounts")
    sinks.table_snapshot(table(spark, tables_dir, "cust_accounts"), path)
    return sinks.read_target(spark, path)


def truncate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Raw serials copy emptied with its schema kept (and a missing table left alone)."""
    wh = warehouse(spark, "truncate")
    path = seeded(spark, wh, "raw.serials", tables_dir, "raw_serials")
    sinks.truncate_table(spark, path)
    sinks.truncate_table(spark, wh.path("raw.not_there"))
    return sinks.read_target(spark, path)


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of three writes: an overwrite, an append and a merge."""
    wh = warehouse(spark, "load-stats")
    stats = [
        sinks.write_overwrite(
            table(spark, tables_dir, "cust_accounts"), wh.path("raw.cust_accounts"), "raw.cust_accounts",
            LOAD_TIME, wh.load_log,
        ),
        sinks.write_append(
            table(spark, tables_dir, "serials").where(
                F.col("LAST_UPD_DT") > F.lit("2024-09-30 23:59:59").cast("timestamp_ntz")
            ),
            wh.path("raw.serials_log"), "raw.serials_log", LOAD_TIME, wh.load_log,
        ),
        sinks.write_merge(
            table(spark, tables_dir, "serials"), wh.path("raw.serials"), "raw.serials", SERIAL_KEYS, wh,
            SERIAL_ORDER, LOAD_TIME, wh.load_log, current=table(spark, tables_dir, "raw_serials"),
        ),
    ]
    return stats_frame(spark, [s for s in stats if s is not None]).drop("data_time")


# -- composite loads --------------------------------------------------------------

def full_refresh_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All serials loaded into raw.serials, replacing its rows."""
    wh = warehouse(spark, "full-refresh")
    path = wh.path("raw.serials")
    df, rows = R.full_refresh_extract(spark, source(tables_dir, "serials"), "CUST_ID", parallelism=3)
    sinks.write_overwrite(df, path, "raw.serials", LOAD_TIME, wh.load_log)
    return sinks.read_target(spark, path)


def append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed serials appended to the Raw copy in append mode."""
    wh = warehouse(spark, "append-load")
    path = seeded(spark, wh, "raw.serials", tables_dir, "raw_serials")
    mark = marks.mark_value(sinks.read_target(spark, path), "LAST_UPD_DT", LOOKBACK_DAYS)
    rows = R.incremental_extract(spark, source(tables_dir, "serials"), INCREMENTAL_CONDITION, mark)
    sinks.write_append(rows, path, "raw.serials", LOAD_TIME, wh.load_log)
    return sinks.read_target(spark, path)


def incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental merge of changed serials into the Raw copy (flagship)."""
    wh = warehouse(spark, "incremental-upsert")
    path = wh.path("raw.serials")
    current = table(spark, tables_dir, "raw_serials")
    mark = marks.mark_value(current, "LAST_UPD_DT", LOOKBACK_DAYS)
    rows = R.incremental_extract(spark, source(tables_dir, "serials"), INCREMENTAL_CONDITION, mark)
    sinks.write_merge(rows, path, "raw.serials", SERIAL_KEYS, wh, SERIAL_ORDER, LOAD_TIME, wh.load_log, current=current)
    return sinks.read_target(spark, path)


def batched_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-refresh overwrite of serials, in ten ordered batches from a million rows."""
    wh = warehouse(spark, "batched-load")
    serials = table(spark, tables_dir, "serials")
    _, summary = PL.batched_overwrite(
        serials, wh.path("raw.serials"), "raw.serials", "LAST_UPD_DT", SERIAL_KEYS, wh,
        load_time=LOAD_TIME, log_path=wh.load_log,
    )
    return summary.select("batchno", "rows", "min_change", "max_change")


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly backfill of serials by ship date into a history table."""
    wh = warehouse(spark, "backfill")
    spec = EntitySpec(
        job_id=0, data_flow_fk="", source_table="serials", target_table="raw.serials_history",
        cdc_logic="overwrite", table_size="huge", split_load=True, recurrence="quarterly", split_column="SHIP_DT",
    )
    _, plan = PL.backfill(spark, spec, source(tables_dir, "serials"), wh.path(spec.target_table), wh, None, LOAD_TIME, wh.load_log)
    return plan


def customer_domain_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of raw.cust_accounts with domain, tokens and encryption."""
    wh = warehouse(spark, "customer-load")
    spec = _entity(spark, tables_dir, "raw.cust_accounts")
    path = wh.path(spec.target_table)
    PL.load_entity(spark, spec, source(tables_dir, "cust_accounts"), wh, process_secrets(), LOAD_TIME, wh.load_log, path)
    return sinks.read_target(spark, path)


def protect_and_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials with e-mail tokens and encrypted phone written by overwrite."""
    wh = warehouse(spark, "protect-write")
    spec = EntitySpec(
        job_id=0, data_flow_fk="", source_table="serials", target_table="raw.serials", cdc_logic="overwrite",
        table_size="small", tokenize=True, token_classes={"SHIP_TO_EMAIL": "EMAIL"},
        encrypt=True, encrypt_columns="SHIP_TO_PHONE",
    )
    path = wh.path(spec.target_table)
    PL.protect_and_write(table(spark, tables_dir, "serials"), spec, path, wh, process_secrets(), LOAD_TIME, wh.load_log)
    return sinks.read_target(spark, path)


def load_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw.serials entity from its control row; returns its log rows."""
    wh = warehouse(spark, "load-entity")
    spec = replace(_entity(spark, tables_dir, "raw.serials"), tie_break=SERIAL_TIES)
    return PL.load_entity(
        spark, spec, source(tables_dir, "serials"), wh, process_secrets(), LOAD_TIME, wh.load_log,
        wh.path(spec.target_table), current=table(spark, tables_dir, "raw_serials"),
    )


def bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of the Raw serials table into bronze.serials."""
    wh = warehouse(spark, "bronze-load")
    spec = _entity(spark, tables_dir, "bronze.serials")
    path = wh.path(spec.target_table)
    runs.snapshot_entity(spark, table(spark, tables_dir, "raw_serials"), path)
    return sinks.read_target(spark, path)


def raw_hourly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly Raw run at 03:30 (due hour 9) over copies of the control tables."""
    import datetime as dt

    wh = warehouse(spark, "raw-run")
    control = runs.ControlTables(
        seeded(spark, wh, "control.flows", tables_dir, "flows"),
        seeded(spark, wh, "control.entities", tables_dir, "entities"),
    )
    sources = {
        "SCOWN.SERIALS": source(tables_dir, "serials"),
        "SCOWN.CUST_ACCOUNTS": source(tables_dir, "cust_accounts"),
    }
    return runs.raw_hourly_run(
        spark, control, sources, wh, dt.datetime(2024, 3, 5, 3, 30, 0), 330, process_secrets(), LOAD_TIME,
        targets={"raw.serials": table(spark, tables_dir, "raw_serials")},
        tie_breaks={"raw.serials": SERIAL_TIES},
    )


# Result SQL (DuckDB dialect) for the jobs above. T is LOAD_TIME.

_T = "TIMESTAMP '2025-01-02 03:04:05'"
_MARK = (
    "(SELECT CAST(date_trunc('day', max(LAST_UPD_DT) - INTERVAL 7 DAY) AS TIMESTAMP) FROM raw_serials)"
)
_CHANGED = f"SELECT * FROM serials WHERE LAST_UPD_DT >= {_MARK} OR IA_INSERT_DT >= {_MARK}"
_WINNER_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "LAST_UPD_DT", "QTY", "STATUS_CD", "CUST_ID", "SHIP_DT", "IA_INSERT_DT",
        "UNIT_PRICE", "SHIP_TO_EMAIL", "SHIP_TO_PHONE", "REMARKS",
    ]
)
_MERGE_INTO_RAW = """
WITH src AS (
  SELECT DISTINCT *, strftime(IA_INSERT_DT, '%Y%m') AS year_month_code, {t} AS Delta_Insert_Timestamp
  FROM ({source})
),
w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SERIAL_NO, PRODUCT_NO ORDER BY {order}) AS rn
    FROM src WHERE SERIAL_NO IS NOT NULL AND PRODUCT_NO IS NOT NULL
  ) WHERE rn = 1
)
SELECT t.* FROM raw_serials t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.SERIAL_NO = t.SERIAL_NO AND w.PRODUCT_NO = t.PRODUCT_NO)
UNION ALL
SELECT w.* FROM raw_serials t JOIN w ON w.SERIAL_NO = t.SERIAL_NO AND w.PRODUCT_NO = t.PRODUCT_NO
UNION ALL
SELECT w.* FROM w
WHERE NOT EXISTS (SELECT 1 FROM raw_serials t WHERE t.SERIAL_NO = w.SERIAL_NO AND t.PRODUCT_NO = w.PRODUCT_NO)
UNION ALL
SELECT * FROM src WHERE SERIAL_NO IS NULL OR PRODUCT_NO IS NULL
"""

JDBC_SCAN_SQL = "SELECT * FROM serials"
JDBC_PARTITIONED_SCAN_SQL = "SELECT * FROM serials"
JDBC_PREDICATE_SCAN_SQL = """
SELECT *, CASE WHEN CUST_ID IS NULL OR SHIP_DT IS NULL THEN 4
               ELSE (CUST_ID <> 10000)::INT * 2 + (SHIP_DT >= TIMESTAMP '2022-01-01')::INT END AS predicate_no
FROM serials
"""
FULL_REFRESH_EXTRACT_SQL = "SELECT * FROM serials"
INCREMENTAL_EXTRACT_SQL = _CHANGED

TIME_SLICE_EXTRACT_SQL = """
WITH b AS (SELECT min(SHIP_DT) AS lo, max(SHIP_DT) AS hi FROM serials),
k AS (SELECT lo, greatest(1, (year(hi) - year(lo)) * 12 + month(hi) - month(lo)) AS k FROM b WHERE lo IS NOT NULL),
s AS (SELECT lo, k, unnest(range(k)) AS i FROM k),
sl AS (SELECT CAST(i AS INTEGER) AS slice_no, lo + to_months(CAST(i AS INTEGER)) AS lower_bound,
              CASE WHEN i < k - 1 THEN lo + to_months(CAST(i + 1 AS INTEGER)) END AS upper_bound FROM s)
SELECT x.*, coalesce(sl.slice_no, 0) AS slice_no FROM serials x
LEFT JOIN sl ON x.SHIP_DT >= sl.lower_bound AND (sl.upper_bound IS NULL OR x.SHIP_DT < sl.upper_bound)
"""

WRITE_OVERWRITE_SQL = f"SELECT *, {_T} AS Delta_Insert_Timestamp FROM cust_accounts"

WRITE_APPEND_SQL = f"""
SELECT * FROM raw_serials
UNION ALL
SELECT *, strftime(IA_INSERT_DT, '%Y%m') AS year_month_code, {_T} AS Delta_Insert_Timestamp
FROM serials WHERE LAST_UPD_DT > TIMESTAMP '2024-09-30 23:59:59'
"""

#: The merge of all serials, for any load time ``t``.
MERGE_SERIALS_SQL = _MERGE_INTO_RAW.format(t="{t}", source="SELECT * FROM serials", order=_WINNER_ORDER)
WRITE_MERGE_SQL = MERGE_SERIALS_SQL.format(t=_T)
MERGE_BY_MONTH_PARTITIONS_SQL = WRITE_MERGE_SQL
INCREMENTAL_UPSERT_SQL = _MERGE_INTO_RAW.format(t=_T, source=_CHANGED, order=_WINNER_ORDER)

TABLE_SNAPSHOT_SQL = "SELECT * FROM cust_accounts"
TRUNCATE_TABLE_SQL = "SELECT * FROM raw_serials WHERE false"
BRONZE_LOAD_SQL = "SELECT * FROM raw_serials"
FULL_REFRESH_LOAD_SQL = f"SELECT *, {_T} AS Delta_Insert_Timestamp FROM serials"

APPEND_LOAD_SQL = f"""
SELECT * FROM raw_serials
UNION ALL
SELECT *, strftime(IA_INSERT_DT, '%Y%m') AS year_month_code, {_T} AS Delta_Insert_Timestamp
FROM ({_CHANGED})
"""

_MERGE_STATS = """
src AS (SELECT DISTINCT * FROM ({source})),
w AS (SELECT DISTINCT SERIAL_NO, PRODUCT_NO FROM src WHERE SERIAL_NO IS NOT NULL AND PRODUCT_NO IS NOT NULL),
upd AS (SELECT count(*) AS n FROM raw_serials t JOIN w USING (SERIAL_NO, PRODUCT_NO)),
ins AS (
  SELECT (SELECT count(*) FROM w WHERE NOT EXISTS (
            SELECT 1 FROM raw_serials t WHERE t.SERIAL_NO = w.SERIAL_NO AND t.PRODUCT_NO = w.PRODUCT_NO))
       + (SELECT count(*) FROM src WHERE SERIAL_NO IS NULL OR PRODUCT_NO IS NULL) AS n
),
mg AS (SELECT 'raw.serials' AS table_name, 'Merge' AS action_type, (SELECT count(*) FROM ({source})) AS s,
              ins.n AS i, upd.n AS u FROM ins, upd)
"""

_HEALTH = "CASE WHEN s = 0 THEN 1.0 WHEN action_type = 'Merge' THEN (i + u) / s ELSE 0.0 END"

LOAD_STATS_SQL = (
    "WITH ov AS (SELECT 'raw.cust_accounts' AS table_name, 'Overwrite' AS action_type, count(*) AS s, "
    "count(*) AS i, 0 AS u FROM cust_accounts),\n"
    "ap AS (SELECT 'raw.serials_log' AS table_name, 'append' AS action_type, count(*) AS s, count(*) AS i, "
    "0 AS u FROM serials WHERE LAST_UPD_DT > TIMESTAMP '2024-09-30 23:59:59'),\n"
    + _MERGE_STATS.format(source="SELECT * FROM serials")
    + f"SELECT table_name, action_type, s AS source_records_count, i AS insert_record_count, "
    f"u AS update_record_count, {_HEALTH} AS overall_health "
    "FROM (SELECT * FROM ov UNION ALL SELECT * FROM ap UNION ALL SELECT * FROM mg)"
)

LOAD_ENTITY_SQL = (
    "WITH "
    + _MERGE_STATS.format(source=_CHANGED)
    + f"SELECT table_name, action_type, s AS source_records_count, i AS insert_record_count, "
    f"u AS update_record_count, {_HEALTH} AS overall_health FROM mg"
)

BATCHED_LOAD_SQL = """
WITH n AS (SELECT count(*) AS n FROM serials),
b AS (
  SELECT LAST_UPD_DT,
    CASE WHEN (SELECT n FROM n) < 1000000 THEN 1
         ELSE ntile(10) OVER (ORDER BY LAST_UPD_DT ASC NULLS FIRST, SERIAL_NO ASC NULLS FIRST,
                                       PRODUCT_NO ASC NULLS FIRST) END AS batchno
  FROM serials
)
SELECT CAST(batchno AS INTEGER) AS batchno, count(*) AS rows, min(LAST_UPD_DT) AS min_change,
       max(LAST_UPD_DT) AS max_change
FROM b GROUP BY batchno
"""

BACKFILL_SQL = """
WITH b AS (SELECT min(SHIP_DT) AS lo, max(SHIP_DT) AS hi FROM serials),
k AS (SELECT lo, greatest(1, ((year(hi) - year(lo)) * 12 + month(hi) - month(lo)) // 3) AS k FROM b WHERE lo IS NOT NULL),
s AS (SELECT lo, k, unnest(range(k)) AS i FROM k),
sl AS (SELECT CAST(i AS INTEGER) AS slice_no, lo + to_months(CAST(3 * i AS INTEGER)) AS lower_bound,
              CASE WHEN i < k - 1 THEN lo + to_months(CAST(3 * (i + 1) AS INTEGER)) END AS upper_bound FROM s),
r AS (
  SELECT coalesce(sl.slice_no, 0) AS slice_no FROM serials x
  LEFT JOIN sl ON x.SHIP_DT >= sl.lower_bound AND (sl.upper_bound IS NULL OR x.SHIP_DT < sl.upper_bound)
)
SELECT sl.slice_no, sl.lower_bound, sl.upper_bound, (SELECT count(*) FROM r WHERE r.slice_no = sl.slice_no) AS rows
FROM sl
"""


def balanced_range_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every serials row once, read in ten ranges of near-equal size.

    Split points are change-date quantiles computed at the source, so the
    ranges stay balanced however the dates cluster (a third of them share
    one nightly second).
    """
    return R.balanced_extract(spark, source(tables_dir, "serials"), "LAST_UPD_DT", 10)


BALANCED_RANGE_EXTRACT_SQL = "SELECT * FROM serials"


def even_parallel_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every serials row once, read in 16 near-equal ranges of customer and serial number."""
    return R.even_extract(spark, source(tables_dir, "serials"), ["CUST_ID", "SERIAL_NO"], 16)


#: The ranges start at the rows that begin each sixteenth; equal keys stay together.
EVEN_PARALLEL_EXTRACT_SQL = """
WITH placed AS (
  SELECT CUST_ID, SERIAL_NO, row_number() OVER (ORDER BY CUST_ID NULLS FIRST, SERIAL_NO NULLS FIRST) - 1 AS place, count(*) OVER () AS n
  FROM serials
), keys AS (
  SELECT CUST_ID, SERIAL_NO, min(place) AS a, max(place) AS b, any_value(n) AS n FROM placed GROUP BY ALL
), cuts AS (
  SELECT *, EXISTS (SELECT 1 FROM range(1, 16) r(k) WHERE k * n // 16 > 0 AND k * n // 16 BETWEEN a AND b) AS cut FROM keys
), numbered AS (
  SELECT CUST_ID, SERIAL_NO, CAST(sum(CAST(cut AS INTEGER)) OVER (ORDER BY a) AS INTEGER) AS range_no FROM cuts
)
SELECT s.*, range_no FROM serials s
JOIN numbered k ON s.CUST_ID IS NOT DISTINCT FROM k.CUST_ID AND s.SERIAL_NO IS NOT DISTINCT FROM k.SERIAL_NO
"""
