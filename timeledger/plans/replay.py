"""A report run saved as the service's own documents, and the report rebuilt from them.

When the service can't be reached, or a past report has to be shown again, the
saved roster, entries and task documents are enough: nothing else is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.operators import entries as E
from timeledger.operators.roster import team_members
from timeledger.plans.report import WeeklyReport
from timeledger.sources import snapshots as SN
from timeledger.sources.api_json import scan_tasks, scan_teams, scan_time_entries
from timeledger.sources.versioned import current_folder, replace_folder


def save_run(report: WeeklyReport, path: str, rows_per_document: int = SN.DEFAULT_ROWS_PER_DOCUMENT) -> None:
    """Save the documents behind ``report`` under ``path``: ``roster``, ``entries`` and ``tasks``.

    The three replace those of the last run together; a stopped run leaves the
    last one's in place. Text, nulls and empty text return as they were.
    """

    report.checkpoint_selected()

    def write(folder: str) -> None:
        SN.write_roster_snapshot(report.teams, f"{folder}/roster")
        SN.write_entries_snapshot(report.selected, f"{folder}/entries", rows_per_document)
        SN.write_tasks_snapshot(report.lookups, f"{folder}/tasks", rows_per_document)

    replace_folder(report.time_entries.sparkSession, path, write)


def replay_report(spark: SparkSession, path: str) -> DataFrame:
    """The report rows of the run saved under ``path``, with each user's roster number and the task document's own name."""
    folder = current_folder(spark, path)
    members = team_members(scan_teams(spark, f"{folder}/roster", multi_line=False))
    numbers = members.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("member_no").alias("member_no"))
    entries = E.drop_blocked(scan_time_entries(spark, f"{folder}/entries", multi_line=False))
    docs = scan_tasks(spark, f"{folder}/tasks", layout="snapshot", multi_line=False).select(
        "lookup_id", "id", F.col("name").alias("doc_name"), F.col("list.id").alias("list_id"), F.col("list.name").alias("list_name"),
        F.col("folder.id").alias("folder_id"), F.col("space.id").alias("space_id"),
    )
    rows = E.enrich_entries(E.flatten_entries(entries), E.flatten_tasks(docs))
    named = rows.join(docs.select("lookup_id", "doc_name"), "lookup_id", "left").join(numbers, "user_id", "left")
    return named.select("time_id", "lookup_id", "member_no", "user_name", "task_name", "doc_name", "list_name", "hours")
