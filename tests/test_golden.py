"""A small hand-checked report: ten entries, four tasks, two teams.

The period is 2024-01-01 to 2024-01-03 in America/Sao_Paulo. The entries cover
the ordinary case, numeric JSON leaves, a task crossing midnight, a blocked
task, a quarter hour, a moved task (join miss), a zero total, an entry after
the end-of-day bound and a member of another team.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from timeledger.operators import entries as E
from timeledger.operators import grid as G
from timeledger.operators import summaries as S
from timeledger.plans.jobs import export_task_reports
from timeledger.plans.report import WeeklyReport
from timeledger.settings import ReportSpec
from timeledger.sources.api_json import scan_teams, scan_time_entries

SPEC = ReportSpec(start_date="2024-01-01", end_date="2024-01-03", tz="America/Sao_Paulo", today="2024-01-31")

TEAMS = {"teams": [
    {"id": "100", "members": [
        {"user": {"id": 1, "username": "ana", "email": "ana@example.com"}},
        {"user": {"id": 2, "username": "bo", "email": "bo@example.com"}},
        {"user": {"id": 3, "username": "cy", "email": "cy@example.com"}}]},
    {"id": "200", "members": [{"user": {"id": 4, "username": "dee", "email": "dee@example.com"}}]},
]}


def _entry(eid, task, start, end, duration, uid, name, description=""):
    return {"id": eid, "task": task, "description": description, "start": start, "end": end,
            "duration": duration, "user": {"id": uid, "username": name}}


DESIGN1 = {"id": "t1", "name": "Design"}
ENTRIES = {"data": [
    _entry("e1", DESIGN1, "1704110400000", "1704117600000", "7200000", 1, "ana", "sketch"),
    _entry("e2", {"id": "t2", "name": "Design"}, 1704128400000, 1704133800000, 5400000, 1, "ana"),
    _entry("e3", {"id": "t3", "name": 'Review, "final"'}, "1704162600000", "1704166200000", "3600000", 1, "ana"),
    _entry("e4", DESIGN1, "1704250800000", "1704252600000", "1800000", 1, "ana"),
    _entry("e5", "0", "1704200400000", "1704204000000", "3600000", 1, "ana"),
    _entry("e6", {"id": "t3", "name": 'Review, "final"'}, "1704286800000", "1704287700000", "900000", 2, "bo"),
    _entry("e7", {"id": "t4", "name": "Moved"}, "1704290400000", "1704293100000", "2700000", 2, "bo"),
    _entry("e8", DESIGN1, "1704294000000", "1704294000000", "0", 3, "cy"),
    _entry("e9", DESIGN1, "1704337199500", "1704340799500", "3600000", 1, "ana"),
    _entry("e10", {"id": "t5", "name": "Other"}, "1704110400000", "1704114000000", "3600000", 4, "dee"),
]}

TASKS = [
    ("t1", "t1", "L1", "Alpha", "F1", "S1"),
    ("t2", "t2", "L2", "Alpha", "F2", "S1"),
    ("t3", "t3", "L3", "Customer onboarding programme", "F1", "S1"),
    ("t4", "t4x", "L1", "Alpha", "F1", "S1"),
    ("t5", "t5", "L4", "Beta", "F3", "S2"),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "teams.json").write_text(json.dumps(TEAMS))
    (folder / "time_entries.json").write_text(json.dumps(ENTRIES))
    teams = scan_teams(spark, str(folder / "teams.json"))
    raw = scan_time_entries(spark, str(folder / "time_entries.json"))
    # The task of a saved entry is kept as JSON text; the reader returns the raw object text.
    time_entries = raw.select(
        "id", "task", "description", "start", "end", "duration", "user", "billable", "at",
        F.lit("100").alias("team_id"), F.lit(dt.datetime(2024, 1, 4)).cast("timestamp").alias("fetched_at"),
        F.lit(1).cast("bigint").alias("response_id"), "entry_pos",
    )
    tasks = spark.createDataFrame(
        [(lk, i, "n", (lid, lname), (fid, None), (sid,), dt.datetime(2024, 1, 4), None) for lk, i, lid, lname, fid, sid in TASKS],
        "lookup_id STRING, id STRING, name STRING, list STRUCT<id: STRING, name: STRING>, "
        "folder STRUCT<id: STRING, name: STRING>, space STRUCT<id: STRING>, fetched_at TIMESTAMP, err STRING",
    )
    return WeeklyReport(time_entries, teams, tasks, SPEC)


def test_period_bounds():
    assert (SPEC.start_ms, SPEC.end_ms) == (1704078000000, 1704337199000)


def test_counts(report):
    assert E.count_entries(report.selected).first()["n_entries"] == 8
    assert report.report_entries.count() == 7
    assert E.count_tasks(report.flat).first()["n_tasks"] == 4


def test_user_totals(report):
    totals = {r["user_name"]: r["total_hours"] for r in S.user_totals(report.rows).collect()}
    assert totals == {"ana": 5.0, "bo": 1.0, "cy": 0.0}


def test_project_share(report):
    got = {(r["user_name"], r["list_name"]): (r["hours"], r["share"]) for r in report.project_share().collect()}
    assert got == {
        ("ana", "Alpha"): (4.0, 0.8),
        ("ana", "Customer onboarding programme"): (1.0, 0.2),
        ("bo", "Customer onboarding programme"): (0.25, 0.25),
        ("cy", "Alpha"): (0.0, None),
    }


def test_summary_lines(report):
    lines = {(r["user_name"], r["list_name"]): r["line"] for r in report.summary_lines().collect()}
    assert lines[("ana", "Alpha")] == "### Alpha                |  4.0 hrs | 80.00%"
    assert lines[("ana", "Customer onboarding programme")] == "### Customer onboarding programme |  1.0 hrs | 20.00%"
    assert lines[("bo", "Customer onboarding programme")] == "### Customer onboarding programme |  0.2 hrs | 25.00%"
    assert lines[("cy", "Alpha")] == "### Alpha                |  0.0 hrs |   nan%"


def test_task_report_file(report, tmp_path):
    out = tmp_path / "tasks"
    back = export_task_reports(report, str(out))
    files = list((out / "user_name=ana").glob("*.txt"))
    assert len(files) == 1
    assert files[0].read_text() == (
        ",Project,Task,hours\n0,Alpha,Design,4.0\n1,Customer onboarding programme,\"Review, \"\"final\"\"\",1.0\n"
    )
    rows = sorted((r["user_name"], r["row_no"], r["Project"], r["Task"], r["hours"]) for r in back.collect())
    assert ("ana", 1, "Customer onboarding programme", 'Review, "final"', 1.0) in rows


def test_daily_timesheet(report):
    daily = report.daily_timesheet()
    got = {
        (r["user_name"], r["list_name"], r["day"], r["all_projects"], r["all_days"]): r["hours"] for r in daily.collect()
    }
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert got[("ana", "Alpha", d1, False, False)] == 3.5
    assert got[("ana", "Alpha", d3, False, False)] == 0.5
    assert got[("ana", "Alpha", None, False, True)] == 4.0
    assert got[("ana", None, d2, True, False)] == 0.0
    assert got[("ana", None, None, True, True)] == 5.0
    assert got[("bo", None, None, True, True)] == 0.25
    assert got[("cy", None, None, True, True)] == 0.0
    assert ("ana", "Alpha", d2, False, False) not in got
    assert len([k for k in got if k[0] == "bo" and k[3] and not k[4]]) == 3


def test_instant_grid_totals_agree(report):
    grid = report.timesheet_by_instant()
    rows = grid.collect()
    for user in ("ana", "bo", "cy"):
        grand = [r["hours"] for r in rows if r["user_name"] == user and r["all_projects"] and r["all_slots"]][0]
        by_slot = sum(r["hours"] for r in rows if r["user_name"] == user and r["all_projects"] and not r["all_slots"])
        by_project = sum(r["hours"] for r in rows if r["user_name"] == user and not r["all_projects"] and r["all_slots"])
        assert grand == pytest.approx(by_slot) == pytest.approx(by_project)


def test_blank_cells(report):
    cells = G.blank_cells(report.daily_timesheet(), SPEC)
    got = {(r["user_name"], r["list_name"], r["day"], r["all_days"]): r["cell"] for r in cells.collect()}
    assert got[("ana", "Alpha", dt.date(2024, 1, 2), False)] == ""
    assert got[("ana", "Alpha", dt.date(2024, 1, 1), False)] == "3.5"
    assert got[("cy", None, dt.date(2024, 1, 1), False)] == "0.0"


def test_task_documents_and_snapshots_read_back(spark, report, tmp_path):
    from timeledger.sources.api_json import scan_tasks
    from timeledger.sources.snapshots import (
        read_entries_snapshot, read_tasks_snapshot, write_entries_snapshot, write_tasks_snapshot,
    )

    docs = tmp_path / "task_docs.jsonl"
    docs.write_text("\n".join(json.dumps({
        "id": i, "name": "n", "list": {"id": lid, "name": lname}, "folder": {"id": fid}, "space": {"id": sid},
    }) for _, i, lid, lname, fid, sid in TASKS) + "\n" + json.dumps({"err": "Task not found", "ECODE": "ITEM_013"}) + "\n")
    scanned = scan_tasks(spark, str(docs), multi_line=False)
    assert scanned.where(F.col("id").isNotNull()).count() == len(TASKS)
    assert scanned.where(F.col("err").isNotNull()).select("ecode").first()["ecode"] == "ITEM_013"

    entries_path, tasks_path = str(tmp_path / "entries_snapshot"), str(tmp_path / "tasks_snapshot")
    write_entries_snapshot(report.selected, entries_path, rows_per_document=3)
    back = read_entries_snapshot(spark, entries_path)
    assert back.count() == 8
    assert back.exceptAll(report.selected.select("id", "task", "description", "start", "end", "duration", "user")).count() == 0
    raw_docs = [json.loads(line) for f in (tmp_path / "entries_snapshot").glob("part-*") for line in f.read_text().splitlines()]
    assert all(set(doc) == {"data"} and len(doc["data"]) <= 3 for doc in raw_docs)

    write_tasks_snapshot(report.lookups, tasks_path)
    write_tasks_snapshot(report.lookups, tasks_path)
    tasks_back = {r["lookup_id"]: r["id"] for r in read_tasks_snapshot(spark, tasks_path).collect()}
    assert tasks_back == {"t1": "t1", "t2": "t2", "t3": "t3", "t4": "t4x"}
