"""Jobs over the control tables: selection, planning, gates, graph, status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopper.operators import audit
from hopper.operators import sinks
from hopper.plans import control as C
from hopper.jobs.common import table, warehouse

# Example run times: 20:00 plus 330 minutes is hour 1; 02:00 plus 330 minutes is hour 7.
DUE_RUN_TIMES = [dt.datetime(2024, 3, 5, 20, 0, 0), dt.datetime(2024, 3, 5, 2, 0, 0)]
STALE_AT = dt.datetime(2024, 12, 31, 0, 0, 0)
FLOW_COLUMNS = ["dataGroupId", "dataFlowGroup", "dataFlowId", "targetLayer", "DataFlow_Status"]


def due_raw_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flows due at 20:00 and at 02:00 (plus the 330-minute offset)."""
    flows = table(spark, tables_dir, "flows")
    parts = [C.due_raw_flows(flows, r, 330) for r in DUE_RUN_TIMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flows_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active flows of data group SC."""
    flows = C.flows_by_key(table(spark, tables_dir, "flows"), dataGroupId="SC", active_only=True)
    return flows.select("dataGroupId", "dataFlowGroup", "dataFlowId", "targetLayer", "sourceFormat", "isActive")


def ready_bronze_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze flows handed over by their Raw side, with their flow keys."""
    return C.ready_bronze_flows(table(spark, tables_dir, "flows"))


def load_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active entities of every Raw flow in job order, with their load strategy."""
    return C.load_plan(table(spark, tables_dir, "flows"), table(spark, tables_dir, "entities"))


def dependency_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether all and any of each entity's listed jobs are Completed."""
    return C.dependency_readiness(table(spark, tables_dir, "entities"))


def dependency_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load wave of every entity; NULL when it can never load."""
    return C.dependency_levels(table(spark, tables_dir, "entities"))


def dependency_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose dependencies loop back to them, with their cycle's id."""
    return C.dependency_cycles(table(spark, tables_dir, "entities"))


def control_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configuration problem in the control tables, one row per entity and problem."""
    return C.control_table_validation(table(spark, tables_dir, "flows"), table(spark, tables_dir, "entities"))


def flow_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow key, how many entities are completed, running, failed or without status."""
    return C.flow_progress(table(spark, tables_dir, "entities"))


def stale_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active Raw targets with no logged write in the 48 hours before 2024-12-31."""
    return audit.stale_targets(table(spark, tables_dir, "entities"), table(spark, tables_dir, "load_log"), STALE_AT, 48)


def _rewritten(spark: SparkSession, tables_dir: str, name: str, change) -> DataFrame:
    wh = warehouse(spark, f"control-{name}")
    path = wh.path(f"control.{name}")
    sinks.table_snapshot(table(spark, tables_dir, name), path)
    return sinks.rewrite_table(spark, path, change, wh)


def update_entity_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow of raw.serials set Running, then its job id set Completed."""
    entities = table(spark, tables_dir, "entities")
    row = entities.where(F.col("targetTablename") == "raw.serials").select("dataFlowFK", "JobId").first()

    def change(df: DataFrame) -> DataFrame:
        df = C.set_entity_status(df, "Running", data_flow_fk=row["dataFlowFK"])
        return C.set_entity_status(df, "Completed", job_id=row["JobId"])

    out = _rewritten(spark, tables_dir, "entities", change)
    return out.select("JobId", "dataFlowFK", "targetTablename", "status")


def update_flow_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, Silver and Gold flows of group SC01 handed over."""
    out = _rewritten(
        spark, tables_dir, "flows", lambda df: C.set_flow_status(df, "SC01", "Ready for DLT")
    )
    return out.select(*FLOW_COLUMNS)


def update_bronze_flow_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze flows of group SC01 marked Completed."""
    out = _rewritten(
        spark, tables_dir, "flows", lambda df: C.set_flow_status(df, "SC01", "Completed", layers=("Bronze",))
    )
    return out.select(*FLOW_COLUMNS)


def latest_load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the newest logged write of each kind per table."""
    return audit.latest_load_metrics(table(spark, tables_dir, "load_log"))


def load_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes, rows, empty loads, health and last load per table from the load log."""
    return audit.load_health_summary(table(spark, tables_dir, "load_log"))


# Result SQL (DuckDB dialect) for the jobs above.

DUE_RAW_FLOWS_SQL = """
SELECT h.hour, f.dataGroupId, f.dataFlowGroup, f.dataFlowId, f.sourceFormat
FROM flows f, (VALUES (1), (7)) AS h(hour)
WHERE f.targetLayer = 'Raw'
  AND TRY_CAST(trim(f.jobSchedule['Load_Start_Time']) AS INTEGER) = h.hour
"""

FLOWS_BY_KEY_SQL = """
SELECT dataGroupId, dataFlowGroup, dataFlowId, targetLayer, sourceFormat, isActive
FROM flows WHERE dataGroupId = 'SC' AND isActive = 'Y'
"""

READY_BRONZE_FLOWS_SQL = """
SELECT dataGroupId, dataFlowGroup, dataFlowId, sourceFormat,
       dataGroupId || '-' || dataFlowGroup || '-' || dataFlowId AS flow_key
FROM flows WHERE targetLayer = 'Bronze' AND DataFlow_Status = 'Ready for DLT'
"""

LOAD_PLAN_SQL = """
WITH f AS (
  SELECT dataGroupId || '-' || dataFlowGroup || '-' || dataFlowId AS k, max(sourceFormat) AS sf
  FROM flows WHERE targetLayer = 'Raw' GROUP BY 1
)
SELECT e.dataFlowFK, e.JobId, e.targetTablename,
  CASE
    WHEN f.sf = 'Files' THEN 'files'
    WHEN NOT coalesce(e.tableProperties['tablesize'] IN ('small', 'huge'), false)
      OR NOT coalesce(e.cdcLogic IN ('overwrite', 'append', 'merge'), false) THEN 'invalid'
    WHEN e.tableProperties['tablesize'] = 'huge' AND e.splitLoad = 'Y' THEN 'backfill'
    WHEN e.loadType = 'Full Refresh' THEN 'full'
    ELSE 'incremental'
  END AS strategy,
  CAST(row_number() OVER (PARTITION BY e.dataFlowFK ORDER BY e.JobId, e.targetTablename) AS INTEGER) AS job_order
FROM entities e JOIN f ON e.dataFlowFK = f.k
WHERE e.isActive = 'Y'
"""

DEPENDENCY_READINESS_SQL = """
WITH e AS (SELECT row_number() OVER () AS rid, * FROM entities),
items AS (
  SELECT rid, trim(x) AS item FROM e, unnest(string_split(loadDependency, ',')) AS t(x)
),
done AS (SELECT DISTINCT JobId FROM entities WHERE status = 'Completed'),
flags AS (
  SELECT rid, bool_and(d.JobId IS NOT NULL) AS a, bool_or(d.JobId IS NOT NULL) AS o
  FROM items LEFT JOIN done d ON TRY_CAST(items.item AS BIGINT) = d.JobId
  WHERE items.item <> ''
  GROUP BY rid
)
SELECT JobId, targetTablename, loadDependency,
       coalesce(a, true) AS ready_all, coalesce(o, true) AS ready_any
FROM e LEFT JOIN flags USING (rid)
"""

FLOW_PROGRESS_SQL = """
SELECT dataFlowFK, count(*) AS entities,
  count(*) FILTER (WHERE status = 'Completed') AS completed,
  count(*) FILTER (WHERE status = 'Running') AS running,
  count(*) FILTER (WHERE status = 'Failed') AS failed,
  count(*) FILTER (WHERE status IS NULL) AS no_status
FROM entities GROUP BY dataFlowFK
"""

STALE_TARGETS_SQL = """
WITH c AS (
  SELECT DISTINCT targetTablename FROM entities
  WHERE isActive = 'Y' AND starts_with(targetTablename, 'raw.')
),
l AS (
  SELECT table_name, max(data_time) AS last_load FROM load_log
  WHERE data_time <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY table_name
)
SELECT c.targetTablename, l.last_load FROM c LEFT JOIN l ON c.targetTablename = l.table_name
WHERE l.last_load IS NULL OR l.last_load < TIMESTAMP '2024-12-29 00:00:00'
"""

UPDATE_ENTITY_STATUS_SQL = """
WITH e AS (SELECT dataFlowFK, JobId FROM entities WHERE targetTablename = 'raw.serials' ORDER BY JobId LIMIT 1)
SELECT x.JobId, x.dataFlowFK, x.targetTablename,
  CASE WHEN x.JobId = (SELECT JobId FROM e) THEN 'Completed'
       WHEN x.dataFlowFK = (SELECT dataFlowFK FROM e) THEN 'Running'
       ELSE x.status END AS status
FROM entities x
"""

UPDATE_FLOW_STATUS_SQL = """
SELECT dataGroupId, dataFlowGroup, dataFlowId, targetLayer,
  CASE WHEN dataFlowGroup = 'SC01' AND targetLayer IN ('Bronze', 'Silver', 'Gold') THEN 'Ready for DLT'
       ELSE DataFlow_Status END AS DataFlow_Status
FROM flows
"""

UPDATE_BRONZE_FLOW_STATUS_SQL = """
SELECT dataGroupId, dataFlowGroup, dataFlowId, targetLayer,
  CASE WHEN dataFlowGroup = 'SC01' AND targetLayer = 'Bronze' THEN 'Completed'
       ELSE DataFlow_Status END AS DataFlow_Status
FROM flows
"""

LATEST_LOAD_METRICS_SQL = """
SELECT table_name, action_type, data_time, source_records_count, insert_record_count FROM (
  SELECT *, row_number() OVER (
    PARTITION BY table_name, action_type
    ORDER BY data_time DESC, source_records_count DESC, insert_record_count DESC, update_record_count DESC
  ) AS rn FROM load_log
) WHERE rn = 1
"""

LOAD_HEALTH_SUMMARY_SQL = """
SELECT table_name, count(*) AS loads, sum(source_records_count) AS source_rows,
  sum(insert_record_count) AS inserted, sum(update_record_count) AS updated,
  count(*) FILTER (WHERE source_records_count = 0) AS empty_loads,
  min(overall_health) AS min_health, avg(overall_health) AS avg_health, max(data_time) AS last_load
FROM (SELECT DISTINCT * FROM load_log) GROUP BY table_name
"""

_JOB_EDGES = """
items AS (
  SELECT e.JobId AS dst, TRY_CAST(trim(x) AS BIGINT) AS src
  FROM entities e, unnest(string_split(e.loadDependency, ',')) AS t(x) WHERE trim(x) <> ''
),
edges AS (SELECT DISTINCT src, dst FROM items WHERE src IN (SELECT JobId FROM entities)),
reach(a, b) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.a, e.dst FROM reach r JOIN edges e ON r.b = e.src
),
on_cycle AS (
  SELECT r1.b AS JobId, min(r1.a) AS cycle_id
  FROM reach r1 JOIN reach r2 ON r1.a = r2.b AND r1.b = r2.a
  GROUP BY r1.b
)
"""

DEPENDENCY_CYCLES_SQL = "WITH RECURSIVE " + _JOB_EDGES + "SELECT JobId, cycle_id FROM on_cycle"

DEPENDENCY_LEVELS_SQL = """
WITH RECURSIVE e AS (SELECT row_number() OVER () AS rid, JobId, targetTablename, loadDependency FROM entities),
n AS (SELECT count(*) AS c FROM e),
items AS (
  SELECT e.rid, trim(x) AS item FROM e, unnest(string_split(e.loadDependency, ',')) AS t(x) WHERE trim(x) <> ''
),
walk(rid, item, depth) AS (
  SELECT rid, item, 1 FROM items
  UNION
  SELECT w.rid, i.item, w.depth + 1
  FROM walk w JOIN e ON e.JobId = TRY_CAST(w.item AS BIGINT) JOIN items i ON i.rid = e.rid
  WHERE w.depth <= (SELECT c FROM n)
),
bad AS (
  SELECT DISTINCT rid FROM walk
  WHERE TRY_CAST(item AS BIGINT) IS NULL
     OR TRY_CAST(item AS BIGINT) NOT IN (SELECT JobId FROM e)
     OR depth > (SELECT c FROM n)
)
SELECT e.JobId, e.targetTablename,
  CASE WHEN e.rid IN (SELECT rid FROM bad) THEN NULL
       ELSE CAST(coalesce((SELECT max(depth) FROM walk w WHERE w.rid = e.rid), 0) AS INTEGER) END AS level
FROM e
"""

CONTROL_TABLE_VALIDATION_SQL = "WITH RECURSIVE " + _JOB_EDGES + """,
e AS (SELECT row_number() OVER () AS rid, * FROM entities),
fk AS (
  SELECT dataGroupId || '-' || dataFlowGroup || '-' || dataFlowId AS k, max(sourceFormat) AS sf, count(*) AS n
  FROM flows GROUP BY 1
),
jc AS (SELECT JobId, count(*) AS n FROM entities GROUP BY 1),
unk AS (
  SELECT DISTINCT e.rid FROM e, unnest(string_split(e.loadDependency, ',')) AS t(x)
  WHERE trim(x) <> '' AND (TRY_CAST(trim(x) AS BIGINT) IS NULL
                           OR TRY_CAST(trim(x) AS BIGINT) NOT IN (SELECT JobId FROM entities))
)
SELECT e.JobId, e.targetTablename, 'duplicate_job_id' AS problem FROM e JOIN jc USING (JobId) WHERE jc.n > 1
UNION ALL
SELECT JobId, targetTablename, 'unknown_cdc_logic' FROM e
WHERE NOT coalesce(cdcLogic IN ('overwrite', 'append', 'merge'), false)
UNION ALL
SELECT JobId, targetTablename, 'unknown_table_size' FROM e
WHERE NOT coalesce(tableProperties['tablesize'] IN ('small', 'huge'), false)
UNION ALL
SELECT JobId, targetTablename, 'unknown_dependency' FROM e WHERE rid IN (SELECT rid FROM unk)
UNION ALL
SELECT JobId, targetTablename, 'dependency_cycle' FROM e WHERE JobId IN (SELECT JobId FROM on_cycle)
UNION ALL
SELECT JobId, targetTablename, 'bad_split_config' FROM e
WHERE splitLoad = 'Y'
  AND (NOT coalesce(splitLoadConfigurations['recurrence'] IN ('monthly', 'quarterly', 'yearly'), false)
       OR coalesce(trim(splitLoadConfigurations['splitColumn']), '') = '')
UNION ALL
SELECT e.JobId, e.targetTablename, 'missing_change_column' FROM e JOIN fk ON e.dataFlowFK = fk.k
WHERE e.loadType <> 'Full Refresh' AND fk.sf = 'Oracle DB' AND coalesce(trim(e.cdcConfiguration['ColumnName']), '') = ''
UNION ALL
SELECT JobId, targetTablename, 'orphan_entity' FROM e WHERE dataFlowFK NOT IN (SELECT k FROM fk)
UNION ALL
SELECT NULL, NULL, 'duplicate_flow' FROM fk WHERE n > 1
"""
