"""Control-table queries: which flows run, which entities load, in what order.

Everything is one DataFrame over the flows and entities tables instead of
one query per flow, so a whole estate is planned in a few Spark jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopper.operators import graph
from hopper.operators.sinks import update_where

FLOW_KEYS = ["dataGroupId", "dataFlowGroup", "dataFlowId"]
CDC_MODES = ["overwrite", "append", "merge"]
TABLE_SIZES = ["small", "huge"]
RECURRENCES = ["monthly", "quarterly", "yearly"]


def flow_key(prefix: str = "") -> Column:
    """``dataGroupId-dataFlowGroup-dataFlowId``; NULL if a part is NULL."""
    a, b, c = (F.col(prefix + k) for k in FLOW_KEYS)
    return F.concat(a, F.lit("-"), b, F.lit("-"), c)


def schedule_hour(run_time: dt.datetime, offset_minutes: int = 330) -> int:
    return (run_time + dt.timedelta(minutes=offset_minutes)).hour


def due_raw_flows(flows: DataFrame, run_time: dt.datetime, offset_minutes: int = 330) -> DataFrame:
    """Raw flows whose ``Load_Start_Time`` (as an integer) is the hour of
    ``run_time + offset``. Padding is ignored; missing or unreadable never due."""
    hour = schedule_hour(run_time, offset_minutes)
    start = F.expr("try_cast(trim(jobSchedule['Load_Start_Time']) AS INT)")
    due = flows.where((F.col("targetLayer") == "Raw") & (start == F.lit(hour)))
    return due.select(F.lit(hour).alias("hour"), *FLOW_KEYS, "sourceFormat")


def flows_by_key(
    flows: DataFrame,
    dataGroupId: str | None = None,
    dataFlowGroup: str | None = None,
    dataFlowId: str | None = None,
    active_only: bool = True,
) -> DataFrame:
    """Flows matching every given key exactly; only ``isActive = 'Y'`` by default."""
    cond = F.lit(True)
    for name, value in zip(FLOW_KEYS, (dataGroupId, dataFlowGroup, dataFlowId)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    if active_only:
        cond = cond & (F.col("isActive") == "Y")
    return flows.where(cond)


def ready_bronze_flows(flows: DataFrame) -> DataFrame:
    """Bronze flows whose Raw side handed over (``Ready for DLT``)."""
    ready = flows.where((F.col("targetLayer") == "Bronze") & (F.col("DataFlow_Status") == "Ready for DLT"))
    return ready.select(*FLOW_KEYS, "sourceFormat", flow_key().alias("flow_key"))


def distinct_flows(flows: DataFrame) -> DataFrame:
    """One row per flow key, with its layer and source format."""
    return flows.groupBy(flow_key().alias("flow_key")).agg(
        F.max("targetLayer").alias("targetLayer"), F.max("sourceFormat").alias("sourceFormat")
    )


def strategy(source_format: Column) -> Column:
    size = F.col("tableProperties")["tablesize"]
    valid = size.isin(TABLE_SIZES) & F.col("cdcLogic").isin(CDC_MODES)
    return (
        F.when(source_format == "Files", "files")
        .when(~F.coalesce(valid, F.lit(False)), "invalid")
        .when((size == "huge") & (F.col("splitLoad") == "Y"), "backfill")
        .when(F.col("loadType") == "Full Refresh", "full")
        .otherwise("incremental")
    )


def load_plan(flows: DataFrame, entities: DataFrame) -> DataFrame:
    """Active entities of every Raw flow, in job order, with a load strategy."""
    raw = distinct_flows(flows).where(F.col("targetLayer") == "Raw")
    active = entities.where(F.col("isActive") == "Y")
    joined = active.join(raw, active["dataFlowFK"] == raw["flow_key"])
    order = Window.partitionBy("dataFlowFK").orderBy("JobId", "targetTablename")
    return joined.select(
        "dataFlowFK",
        "JobId",
        "targetTablename",
        strategy(F.col("sourceFormat")).alias("strategy"),
        F.row_number().over(order).cast("int").alias("job_order"),
    )


def with_row_id(entities: DataFrame, name: str = "_row") -> DataFrame:
    """Entities with a row id, written once so every later use sees the same ids."""
    return graph._cut(entities.withColumn(name, F.monotonically_increasing_id()))


def dependency_readiness(entities: DataFrame, statuses: DataFrame | None = None) -> DataFrame:
    """Whether all / any listed job ids are ``Completed`` for every entity row.

    ``statuses`` (``JobId, status``) defaults to the entities' own. Unknown
    or non-integer ids are not complete; a NULL or blank list is ready.
    """
    statuses = entities if statuses is None else statuses
    rows = with_row_id(entities)
    done = statuses.where(F.col("status") == "Completed").select(F.col("JobId").alias("dep_id")).distinct()
    done = done.withColumn("complete", F.lit(True))
    items = graph.listed_ids(rows).join(done, "dep_id", "left")
    flags = items.groupBy("_row").agg(
        F.bool_and(F.coalesce("complete", F.lit(False))).alias("all_done"),
        F.bool_or(F.coalesce("complete", F.lit(False))).alias("any_done"),
    )
    out = rows.join(flags, "_row", "left")
    return out.select(
        "JobId",
        "targetTablename",
        "loadDependency",
        F.coalesce("all_done", F.lit(True)).alias("ready_all"),
        F.coalesce("any_done", F.lit(True)).alias("ready_any"),
    )


def dependency_levels(entities: DataFrame) -> DataFrame:
    """Load wave of every entity row; NULL when it can never load."""
    rows = with_row_id(entities)
    lv = graph.levels(rows)
    return rows.join(lv, "_row", "left").select("JobId", "targetTablename", "level")


def dependency_cycles(entities: DataFrame) -> DataFrame:
    """Job ids whose dependencies loop back to them, with their cycle's id."""
    return graph.cycles(entities)


def control_table_validation(flows: DataFrame, entities: DataFrame) -> DataFrame:
    """Every configuration problem, one row per entity row and problem."""
    rows = with_row_id(entities)
    ids = rows.select(F.col("JobId").alias("dep_id")).distinct().withColumn("known", F.lit(True))
    per_job = rows.groupBy("JobId").agg(F.count(F.lit(1)).alias("job_rows"))
    unknown = (
        graph.listed_ids(rows)
        .join(ids, "dep_id", "left")
        .where(F.col("known").isNull())
        .select("_row")
        .distinct()
        .withColumn("unknown_dep", F.lit(True))
    )
    cyc = graph.cycles(rows).select("JobId").withColumn("on_cycle", F.lit(True))
    fl = distinct_flows(flows).select("flow_key", F.col("sourceFormat").alias("flow_format"))
    x = (
        rows.join(per_job, "JobId", "left")
        .join(unknown, "_row", "left")
        .join(cyc, "JobId", "left")
        .join(fl, rows["dataFlowFK"] == fl["flow_key"], "left")
    )
    size = F.col("tableProperties")["tablesize"]
    split = F.col("splitLoadConfigurations")
    change_col = F.col("cdcConfiguration")["ColumnName"]
    checks = {
        "duplicate_job_id": F.col("job_rows") > 1,
        "unknown_cdc_logic": ~F.coalesce(F.col("cdcLogic").isin(CDC_MODES), F.lit(False)),
        "unknown_table_size": ~F.coalesce(size.isin(TABLE_SIZES), F.lit(False)),
        "unknown_dependency": F.col("unknown_dep").isNotNull(),
        "dependency_cycle": F.col("on_cycle").isNotNull(),
        "bad_split_config": (F.col("splitLoad") == "Y")
        & (
            ~F.coalesce(split["recurrence"].isin(RECURRENCES), F.lit(False))
            | F.coalesce(F.trim(split["splitColumn"]) == "", F.lit(True))
        ),
        "missing_change_column": (F.col("loadType") != "Full Refresh")
        & (F.col("flow_format") == "Oracle DB")
        & F.coalesce(F.trim(change_col) == "", F.lit(True)),
        "orphan_entity": F.col("flow_key").isNull(),
    }
    problems = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    per_entity = x.select(
        "JobId", "targetTablename", F.explode(F.array_compact(problems)).alias("problem")
    )
    dup_flows = (
        flows.groupBy(flow_key().alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(None).cast("bigint").alias("JobId"),
            F.lit(None).cast("string").alias("targetTablename"),
            F.lit("duplicate_flow").alias("problem"),
        )
    )
    return per_entity.unionByName(dup_flows)


class ControlTableError(ValueError):
    pass


def stop_on_problems(problems: DataFrame, selected: DataFrame) -> None:
    """Raise when any selected entity (``JobId, targetTablename``) has a
    configuration problem other than ``duplicate_flow``."""
    found = (
        problems.where(F.col("problem") != "duplicate_flow")
        .join(selected.select("JobId", "targetTablename").distinct(), ["JobId", "targetTablename"])
        .limit(20)
        .collect()
    )
    if found:
        listed = ", ".join(f"{r['JobId']}/{r['targetTablename']}: {r['problem']}" for r in found)
        raise ControlTableError(f"control tables have problems for entities to load: {listed}")


def flow_progress(entities: DataFrame) -> DataFrame:
    """Per flow key: entity rows and how many are completed, running, failed, unset."""
    return entities.groupBy("dataFlowFK").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status") == "Running").alias("running"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("status").isNull()).alias("no_status"),
    )


def set_entity_status(
    entities: DataFrame, status: str, data_flow_fk: str | None = None, job_id: int | None = None
) -> DataFrame:
    """Status of all entities of one flow key, or else of one job id."""
    if data_flow_fk is not None:
        pred = F.col("dataFlowFK") == F.lit(data_flow_fk)
    elif job_id is not None:
        pred = F.col("JobId") == F.lit(job_id)
    else:
        raise ValueError("give a flow key or a job id")
    return update_where(entities, "status", status, pred)


def set_flow_status(
    flows: DataFrame, data_flow_group: str, status: str, layers=("Bronze", "Silver", "Gold")
) -> DataFrame:
    """``DataFlow_Status`` of the given layers' flows of one flow group."""
    pred = (F.col("dataFlowGroup") == F.lit(data_flow_group)) & F.col("targetLayer").isin(list(layers))
    return update_where(flows, "DataFlow_Status", status, pred)
