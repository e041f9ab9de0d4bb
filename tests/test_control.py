import datetime as dt

from hopper.jobs import control as J
from hopper.plans import control as C
from tests.conftest import data_dir

ENT = "JobId bigint, targetTablename string, loadDependency string, status string"


def _ent(spark, rows):
    return spark.createDataFrame(rows, ENT)


def test_readiness_all_and_any(spark):
    rows = [(1, "a", None, "Completed"), (2, "b", None, "Running")]
    lists = [None, "1", "1,2", "2", "9", " ", "1, ,"]
    rows += [(10 + i, f"t{i}", dep, None) for i, dep in enumerate(lists)]
    got = {r["JobId"]: (r["ready_all"], r["ready_any"]) for r in C.dependency_readiness(_ent(spark, rows)).collect()}
    assert [got[10 + i] for i in range(len(lists))] == [
        (True, True), (True, True), (False, True), (False, False), (False, False), (True, True), (True, True)
    ]


def _levels_brute(rows):
    jobs = {}
    for job, tgt, dep, _ in rows:
        jobs.setdefault(job, []).append((tgt, dep))
    memo = {}

    def level(job, seen):
        if job not in jobs:
            return None
        if job in seen:
            return None
        vals = []
        for _, dep in jobs[job]:
            vals.append(row_level(dep, seen | {job}))
        return None if any(v is None for v in vals) else max(vals)

    def row_level(dep, seen):
        ids = [x.strip() for x in (dep or "").split(",") if x.strip()]
        if not ids:
            return 0
        tops = []
        for i in ids:
            if not i.lstrip("-").isdigit():
                return None
            v = level(int(i), seen)
            if v is None:
                return None
            tops.append(v)
        return 1 + max(tops)

    out = {}
    for job, tgt, dep, _ in rows:
        out[(job, tgt)] = row_level(dep, {job})
    del memo
    return out


def _cycles_brute(rows):
    edges = {}
    present = {r[0] for r in rows}
    for job, _, dep, _ in rows:
        for i in [x.strip() for x in (dep or "").split(",") if x.strip()]:
            if i.lstrip("-").isdigit() and int(i) in present:
                edges.setdefault(int(i), set()).add(job)

    def reach(start):
        seen, todo = set(), [start]
        while todo:
            for nxt in edges.get(todo.pop(), ()):
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return seen

    r = {j: reach(j) for j in present}
    return {j: min(k for k in present if j in r[k] and k in r[j]) for j in present if j in r[j]}


def test_levels_and_cycles_on_built_graph(spark):
    rows = [
        (1, "a", None, None), (2, "b", "1", None), (3, "c", "2, 1", None), (4, "d", "9999", None),
        (5, "e", "4", None), (6, "f", "7", None), (7, "g", "6", None), (8, "h", "8", None),
        (9, "i", "6", None), (3, "c2", "", None), (10, "j", "3", None), (11, "k", "x", None),
    ]
    df = _ent(spark, rows)
    got = {(r["JobId"], r["targetTablename"]): r["level"] for r in C.dependency_levels(df).collect()}
    assert got == _levels_brute(rows)
    cyc = {r["JobId"]: r["cycle_id"] for r in C.dependency_cycles(df).collect()}
    assert cyc == _cycles_brute(rows) == {6: 6, 7: 6, 8: 8}


def test_levels_and_cycles_on_entities_table(spark):
    entities = J.table(spark, data_dir("sf0.001"), "entities")
    rows = [tuple(r) for r in entities.select("JobId", "targetTablename", "loadDependency", "status").collect()]
    got = {(r["JobId"], r["targetTablename"]): r["level"] for r in C.dependency_levels(entities).collect()}
    assert got == _levels_brute(rows)
    cyc = {r["JobId"]: r["cycle_id"] for r in C.dependency_cycles(entities).collect()}
    assert cyc == _cycles_brute(rows)


def test_due_flows_hour_from_offset(spark):
    flows = spark.createDataFrame(
        [("A", "A1", "A1R1", "Raw", "Oracle DB", {"Load_Start_Time": "01"}),
         ("A", "A1", "A1R2", "Raw", "Oracle DB", {"Load_Start_Time": " 1"}),
         ("A", "A1", "A1R3", "Raw", "Oracle DB", {"Load_Start_Time": "x"}),
         ("A", "A1", "A1R4", "Raw", "Oracle DB", None),
         ("A", "A1", "A1B1", "Bronze", "Files", {"Load_Start_Time": "1"})],
        "dataGroupId string, dataFlowGroup string, dataFlowId string, targetLayer string, sourceFormat string, "
        "jobSchedule map<string,string>",
    )
    due = C.due_raw_flows(flows, dt.datetime(2024, 3, 5, 20, 0), 330)
    assert sorted(r["dataFlowId"] for r in due.collect()) == ["A1R1", "A1R2"]


def test_validation_finds_known_problems(spark):
    out = J.control_table_validation(spark, data_dir("sf0.01"))
    problems = {r["problem"] for r in out.collect()}
    assert {"duplicate_job_id", "unknown_cdc_logic", "unknown_dependency", "dependency_cycle", "duplicate_flow"} <= problems
    dup = out.where("problem = 'duplicate_flow'").collect()
    assert all(r["JobId"] is None and r["targetTablename"] is None for r in dup)


def test_status_updates_keep_other_rows(spark):
    out = J.update_flow_status(spark, data_dir("sf0.001"))
    flows = J.table(spark, data_dir("sf0.001"), "flows")
    assert out.count() == flows.count()
