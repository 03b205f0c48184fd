"""Work that must not grow faster than the tables: wide timesheets, many requests, repeated merges and scans."""

import datetime as dt

import pytest

from timeledger import catalog
from timeledger.operators.periods import in_period
from timeledger.operators.versions import current_entries_where
from timeledger.plans import jobs, replay
from timeledger.session import reliable_checkpoint
from timeledger.sources import merged_table

SLOTS = 20_000
LABEL = 'a "b",\nc'


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder of small saved tables with made-up people, entries and requests."""
    folder, at = str(tmp_path_factory.mktemp("tables")), dt.datetime(2026, 3, 20)
    user = "STRUCT<id: STRING, username: STRING, email: STRING, role: INT>"
    members = [({"id": f"u{i}", "username": f"name {i}", "email": None, "role": 1},) for i in range(3)]
    start = catalog.STANDARD_SPEC.start_ms
    entries = [
        (f"e{i}", f'{{"id": "k{i % 4}", "name": "n{i % 4}"}}', "", str(start + i * 3_600_000), None, "60000", (f"u{i % 3}", f"name {i % 3}"), True, "0", "t", at, i, 0)
        for i in range(60)
    ]
    tables = {
        "teams": ([("t", "first", 0, members)], f"team_id STRING, team_name STRING, team_pos INT, members ARRAY<STRUCT<user: {user}>>"),
        "time_entries": (entries, "id STRING, task STRING, description STRING, start STRING, `end` STRING, duration STRING, user STRUCT<id: STRING, username: STRING>, "
                         "billable BOOLEAN, at STRING, team_id STRING, fetched_at TIMESTAMP, response_id BIGINT, entry_pos INT"),
        "tasks": ([(f"k{i}", f"k{i}", f"n{i}", (f"l{i}", f"list {i}"), ("f", None), ("s",), at) for i in range(3)],
                  "lookup_id STRING, id STRING, name STRING, list STRUCT<id: STRING, name: STRING>, folder STRUCT<id: STRING, name: STRING>, space STRUCT<id: STRING>, fetched_at TIMESTAMP"),
        "report_requests": ([(i, None, i if i < 4 else None, "2026-03-02", "2026-03-05", "UTC", "pt" if i % 2 else "en", at) for i in range(8)],
                            "request_id INT, team_id STRING, member_no INT, start_date STRING, end_date STRING, tz STRING, lang STRING, requested_at TIMESTAMP"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_runs_that_save_entries_read_the_history_once(spark, base, tmp_path):
    for run in (jobs.timesheet_report_job, replay.save_run):
        report = catalog.weekly_report(spark, base)
        assert _scans(report.in_period) == 1
        run(report, str(tmp_path / run.__name__))
        assert _scans(report.selected) == 0


def test_period_entries_scan_the_history_once(spark, base):
    entries = spark.read.parquet(f"{base}/time_entries.parquet")
    assert _scans(current_entries_where(entries, in_period(0, 1))) == 1


def test_merging_known_rows_again_stores_only_newer_ones(spark, tmp_path, monkeypatch):
    stored = []

    def record(df):
        stored.append(df.count())
        return df.checkpoint()

    monkeypatch.setattr(merged_table, "reliable_checkpoint", record)
    schema = "id STRING, at INT, text STRING"
    rows = [(f"k{i}", 1, "old") for i in range(50)]
    for lot in (rows, [*rows, ("k7", 2, "new"), ("k8", 0, "late")]):
        merged_table.merge_rows(spark.createDataFrame(lot, schema), str(tmp_path), schema, "id", ["at"])
    assert stored == [1]
    merged_table.fold_versions(spark, str(tmp_path), schema, "id")
    back = {tuple(r) for r in merged_table.read_version(spark, str(tmp_path), schema).collect()}
    assert back == {*rows, ("k7", 2, "new")} - {("k7", 1, "old")}
