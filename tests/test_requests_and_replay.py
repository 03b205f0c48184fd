"""Missing request spans, saved runs and task periods against brute force, on small made-up rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from timeledger import catalog
from timeledger.operators.taskdocs import task_project_history
from timeledger.plans import replay
from timeledger.settings import ReportSpec
from timeledger.plans.report import WeeklyReport

RESPONSES = "response_id BIGINT, team_id STRING, query STRING, fetched_at TIMESTAMP, status INT, body STRING"


def _at(minute):
    return dt.datetime(2026, 1, 5) + dt.timedelta(minutes=minute)


def _ask(start, end, users):
    return f"start_date={start}&end_date={end}&assignee={users}"


@pytest.fixture
def tables(spark):
    """A small team whose names, tasks and descriptions are made up to be hard to save."""
    texts = ['say "hi",\nnext\r\nline\t', "  padded  ", "", None, "日本語 é \\   end", "0"]
    spec = ReportSpec(start_date="2026-01-05", end_date="2026-01-06", tz="UTC")
    user = "STRUCT<id: STRING, username: STRING, email: STRING, role: INT>"
    members = [({"id": f"u{i}", "username": text, "email": None, "role": 1},) for i, text in enumerate(texts)]
    teams = spark.createDataFrame(
        [("t2", "later", 1, members[:1]), ("t1", "first", 0, members + members[:2])], f"team_id STRING, team_name STRING, team_pos INT, members ARRAY<STRUCT<user: {user}>>"
    )
    start = str(spec.start_ms + 1000)
    entries = spark.createDataFrame(
        [(f"e{i}", f'{{"id": "k{i}", "name": "n{i}"}}' if i % 3 else "0" if i % 2 else None, text, start, None, "60000", (f"u{i}", text), True, "0", "t1", _at(i), i, 0) for i, text in enumerate(texts * 3)],
        "id STRING, task STRING, description STRING, start STRING, `end` STRING, duration STRING, user STRUCT<id: STRING, username: STRING>, "
        "billable BOOLEAN, at STRING, team_id STRING, fetched_at TIMESTAMP, response_id BIGINT, entry_pos INT",
    )
    tasks = spark.createDataFrame(
        [(f"k{i}", f"k{i}", text, (f"l{i}", text), ("f", None), ("s",), _at(i)) for i, text in enumerate(texts)],
        "lookup_id STRING, id STRING, name STRING, list STRUCT<id: STRING, name: STRING>, folder STRUCT<id: STRING, name: STRING>, space STRUCT<id: STRING>, fetched_at TIMESTAMP",
    )
    return entries, teams, tasks, spec


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("rows_per_document", [2, 1000])
def test_saved_run_gives_the_same_report(spark, tables, tmp_path, rows_per_document):
    entries, teams, tasks, spec = tables
    report = WeeklyReport(entries, teams, tasks, spec)
    replay.save_run(report, str(tmp_path), rows_per_document)
    shown = ["time_id", "lookup_id", "user_name", "task_name", "list_name", "hours"]
    rebuilt = replay.replay_report(spark, str(tmp_path))
    assert report.rows.count() == 4
    assert _rows(rebuilt.select(shown)) == _rows(report.rows.select(shown))
    documents = {r["id"]: r["name"] for r in tasks.collect()}
    for row in rebuilt.collect():
        assert row["doc_name"] == documents.get(row["lookup_id"])
        assert row["member_no"] == int(row["time_id"][1:]) + 1


def test_periods_hold_the_project_of_their_time(spark, odd_root):
    tasks = spark.read.parquet(f"{odd_root}/tasks.parquet")
    periods = task_project_history(tasks.unionByName(tasks))
    assert periods.exceptAll(task_project_history(tasks)).count() == 0
    asof = catalog.entries_asof_task_list(spark, odd_root).where("doc_fetched_at IS NOT NULL")
    held = asof.alias("e").join(periods.alias("p"), F.expr("e.task_id = p.task_id AND valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"))
    assert held.count() == asof.count()
    assert held.where(~F.col("e.list_id").eqNullSafe(F.col("p.list_id")) | ~F.col("e.list_name").eqNullSafe(F.col("p.list_name"))).count() == 0


def test_a_task_that_returns_gets_a_new_period(spark):
    doc = "lookup_id STRING, id STRING, name STRING, list STRUCT<id: STRING, name: STRING>, fetched_at TIMESTAMP"
    rows = [("k", "k", "n", ("1", "A"), _at(0)), ("k", "k", "n", ("1", "A"), _at(1)), ("k", "k", None, ("1", "A"), _at(2)), ("k", "k", None, ("1", "A"), _at(3)),
            ("k", "k", "n", ("1", "A"), _at(4)), ("z", "k", "other", ("2", "B"), _at(4)), ("k", None, None, None, _at(5))]
    got = _rows(task_project_history(spark.createDataFrame(rows, doc)))
    assert got == [("k", _at(0), _at(2), "n", "1", "A"), ("k", _at(2), _at(4), None, "1", "A"), ("k", _at(4), None, "n", "1", "A")]
