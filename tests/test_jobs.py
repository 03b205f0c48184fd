"""Jobs that write: restarts, re-runs and replaced outputs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from timeledger import catalog
from timeledger.catalog import STANDARD_SPEC
from timeledger.plans import jobs as J
from timeledger.sources.tables import read_table
from timeledger.streaming.ingest import response_stream, start_response_ingest


def test_batch_ingest_rerun_loads_nothing_new(spark, odd_root, tmp_path):
    responses = read_table(spark, odd_root, "entry_responses")
    landed, quarantine = str(tmp_path / "landed"), str(tmp_path / "quarantine")
    first = J.land_responses(responses, landed, quarantine)
    assert first is not None
    assert J.land_responses(responses, landed, quarantine) is None
    assert J.read_landed(spark, landed).count() == catalog.ingest_entry_responses(spark, odd_root).count()
    bad = J.read_quarantine(spark, quarantine)
    failed = responses.where((F.col("status") != 200)).count()
    assert bad.count() >= failed
    assert set(r["reason"] for r in bad.collect()) <= {"http_status", "unreadable_body"}


def test_request_batch_resumes_without_redoing(spark, odd_root, tmp_path):
    base = odd_root
    out = str(tmp_path / "requests")
    args = [read_table(spark, base, n) for n in ("time_entries", "teams", "tasks", "report_requests")]
    first = J.run_report_requests(*args, catalog.AS_OF, out)
    rows = sorted(first.collect())
    status = {r["request_id"]: r["status"] for r in J.read_request_status(spark, out).collect()}
    assert set(status) == {r["request_id"] for r in args[3].collect()}
    assert set(status.values()) <= {"done", "empty", "invalid"}
    invalid = {r["request_id"] for r in args[3].where(F.col("member_no") < 1).collect()}
    assert all(status[i] == "invalid" for i in invalid)
    again = J.run_report_requests(*args, catalog.AS_OF, out)
    assert sorted(again.collect()) == rows
    assert J.read_request_status(spark, out).count() == len(status)


def test_publish_rerun_replaces_only_its_partitions(spark, odd_root, tmp_path):
    base = odd_root
    out = str(tmp_path / "published")
    current = catalog.current_time_entries(spark, base)
    tasks = read_table(spark, base, "tasks")
    full = J.publish_entries(current, tasks, STANDARD_SPEC.tz, out)
    n = full.count()
    n_teams = full.select("team_id").distinct().count()
    one_team = full.select("team_id").where(F.col("team_id").isNotNull()).first()["team_id"]
    again = J.publish_entries(current.where(F.col("team_id") == one_team), tasks, STANDARD_SPEC.tz, out)
    assert again.count() == n
    team_dirs = [d for d in os.listdir(out) if d.startswith("team_id=")]
    assert len(team_dirs) == n_teams


def test_published_entries_leave_their_old_partitions(spark, odd_root, tmp_path):
    tasks = read_table(spark, odd_root, "tasks")
    out = str(tmp_path / "published")
    base = read_table(spark, odd_root, "time_entries").limit(0)

    def entries(*rows):  # Made-up entries (id, team, start).
        given = spark.createDataFrame(list(rows), "id STRING, team_id STRING, start STRING").withColumn("task", F.lit('{"id": "t"}'))
        return base.unionByName(given, allowMissingColumns=True)

    day = 86_400_000
    J.publish_entries(entries(("a", "x", f"{day}"), ("b", "x", f"{day}"), ("c", "x", f"{2 * day}"), ("d", "y", f"{day}")), tasks, "UTC", out)
    # "a" and "c" move to a third day: "a" leaves "b" behind, "c" leaves an empty day.
    for _ in range(2):
        again = J.publish_entries(entries(("a", "x", f"{3 * day}"), ("c", "x", f"{3 * day}")), tasks, "UTC", out)
        assert sorted((r["time_id"], r["team_id"], r["local_date"].day) for r in again.collect()) == [("a", "x", 4), ("b", "x", 2), ("c", "x", 4), ("d", "y", 2)]
    back = J.publish_entries(entries(("c", "x", f"{2 * day}")), tasks, "UTC", out)
    assert sorted((r["time_id"], r["local_date"].day) for r in back.collect()) == [("a", 4), ("b", 2), ("c", 3), ("d", 2)]


def test_weekly_job_writes_two_files_per_user(spark, odd_root, tmp_path):
    report = catalog.weekly_report(spark, odd_root)
    run = J.timesheet_report_job(report, str(tmp_path / "run"))
    files = run.files.collect()
    users = {r["user_name"] for r in report.rows.where(F.col("user_name").isNotNull()).select("user_name").collect()}
    assert {r["user_name"] for r in files} == users
    assert len(files) == 2 * len(users)
    for r in files:
        assert r["file_name"] == f"{r['user_name']} - {r['kind']} Mar 02 - Mar 15.csv"
    tasks_dir = tmp_path / "run" / "report" / "tarefas 2026-03-02 - 2026-03-15 America-Sao_Paulo team 0"
    sheets_dir = tmp_path / "run" / "report" / "timesheet 2026-03-02 - 2026-03-15 America-Sao_Paulo team 0"
    assert len([d for d in os.listdir(tasks_dir) if d.startswith("user_name=")]) == len(users)
    written = list(tasks_dir.glob("user_name=*/*.txt"))
    assert len(written) == len(users)
    assert all(f.read_text().splitlines()[0] == ",Project,Task,hours" for f in written)
    assert len([d for d in os.listdir(sheets_dir) if d.startswith("user_name=")]) == len(users)
    assert (tmp_path / "run" / "data" / "time_entries").exists()
    assert (tmp_path / "run" / "data" / "tasks").exists()
    assert run.summary.count() == report.project_share().count()


def test_quarantine_job_splits_rows(spark, odd_root, tmp_path):
    from timeledger.operators.quality import quarantine_bad_entries

    entries = read_table(spark, odd_root, "time_entries")
    out = str(tmp_path / "quarantine")
    good = J.quarantine_entries(entries, out)
    stored = J.read_quarantined_entries(spark, out)
    expected = quarantine_bad_entries(entries)
    assert stored.count() == expected.count()
    assert stored.select("response_id", "entry_pos", "id", "reasons").exceptAll(expected).count() == 0
    bad_keys = stored.select("response_id", "entry_pos")
    assert good.join(bad_keys, ["response_id", "entry_pos"], "left_semi").count() == 0
    assert good.count() + entries.join(bad_keys, ["response_id", "entry_pos"], "left_semi").count() == entries.count()
    assert good.columns == entries.columns


def test_responses_without_entries_are_processed_once(spark, tmp_path):
    from timeledger.streaming.ingest import RESPONSES_SCHEMA

    # Made-up responses: one without entries, one failed.
    responses = spark.createDataFrame([(1, "t", "", None, 200, '{"data": []}'), (2, "t", "", None, 500, '{"err": "x"}')], RESPONSES_SCHEMA)
    landed, bad = str(tmp_path / "landed"), str(tmp_path / "bad")
    assert J.land_responses(responses, landed, bad) is not None
    assert J.land_responses(responses, landed, bad) is None
    assert J.land_responses(responses, landed, bad) is None
    assert J.read_quarantine(spark, bad).count() == 1
