"""Physical plans of the report queries: no Python in the hot path, pruned scans,
superseded versions dropped before the shuffle, no window over all rows."""

import contextlib
import io
import os
import re

import pytest

from timeledger import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["project_share", "task_report_rows", "daily_timesheet", "timesheet_by_instant", "weekly_project_hours",
     "weekly_restatements", "overlapping_user_entries", "entries_asof_task_list", "quarantine_bad_entries",
     "report_requests_batch", "user_totals", "blank_cells"],
)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_versions_are_limited_before_the_shuffle(spark, data_root):
    plan = _plan(catalog.current_time_entries(spark, os.path.join(data_root, "sf0.001")))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, flags=re.M)
    first_limit = nodes.index("WindowGroupLimit")
    assert "Exchange" in nodes[first_limit + 1:]


def test_history_scan_reads_only_needed_columns(spark, data_root):
    report = catalog.weekly_report(spark, os.path.join(data_root, "sf0.001"), materialize=False)
    for df in (report.rows, report.referenced):
        schemas = re.findall(r"ReadSchema: (struct<.*>)", _plan(df))
        entry_scans = [s for s in schemas if "fetched_at" in s and "response_id" in s]
        assert entry_scans
        for schema in entry_scans:
            assert "billable" not in schema and ",at:" not in schema


def test_windows_are_partitioned(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for name in ("project_share", "task_report_rows", "weekly_restatements", "entries_asof_task_list"):
        plan = _plan(getattr(catalog, name)(spark, base))
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
            assert spec.strip(), f"{name} has a window without a partition key"
