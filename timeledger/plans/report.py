"""The weekly timesheet report for one period, zone and member selection.

    time_entries --current versions of the period--> filter_assignees (selected)
        --drop_blocked--> report entries --flatten--> flat entries
    tasks --lookup of referenced ids--> task dimension
    flat entries LEFT JOIN task dimension --> report rows (enriched)
    report rows --> project share, task report, timesheet grids

Nothing is collected to the driver. The report entries (the period's current,
unblocked entries of the selected members, in the columns reports use) are
checkpointed once per run in the shared checkpoint folder, so the history is
scanned and de-duplicated once for both report branches (flattening and the
referenced tasks); the other properties are lazy DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.text import report_file_name, summary_line, task_file_kind
from timeledger.operators import entries as E
from timeledger.operators import grid as G
from timeledger.operators import summaries as S
from timeledger.operators.periods import in_period
from timeledger.operators.roster import filter_assignees
from timeledger.operators.versions import current_entries_where
from timeledger.session import reliable_checkpoint
from timeledger.settings import ReportSpec


# Entry columns the report branches read (flattening and the task lookup).
REPORT_ENTRY_COLUMNS = [
    "id", "task", "description", "start", "end", "duration", "user", "response_id", "entry_pos",
]


class WeeklyReport:
    """Lazy DataFrames of one report run over the saved tables."""

    def __init__(
        self, time_entries: DataFrame, teams: DataFrame, tasks: DataFrame, spec: ReportSpec, materialize: bool = True
    ):
        self.time_entries = time_entries
        self.teams = teams
        self.tasks = tasks
        self.spec = spec
        self.materialize = materialize

    # -- selection ---------------------------------------------------------
    @cached_property
    def in_period(self) -> DataFrame:
        """Current entries that start inside the period."""
        return current_entries_where(self.time_entries, in_period(self.spec.start_ms, self.spec.end_ms))

    @cached_property
    def selected(self) -> DataFrame:
        """Entries of the period whose user is a selected member, blocked ones included."""
        return filter_assignees(self.in_period, self.teams, self.spec.team_pos, self.spec.member_no)

    @cached_property
    def report_entries(self) -> DataFrame:
        """Selected entries with a visible task, in the columns the reports use.

        Both the flat entries and the referenced tasks derive from these rows,
        so they are checkpointed once instead of being recomputed from the
        history by each branch.
        """
        entries = E.drop_blocked(self.selected).select(*REPORT_ENTRY_COLUMNS)
        return reliable_checkpoint(entries) if self.materialize else entries

    @cached_property
    def flat(self) -> DataFrame:
        return E.flatten_entries(self.report_entries)

    # -- task dimension ----------------------------------------------------
    @cached_property
    def referenced(self) -> DataFrame:
        return E.referenced_tasks(self.report_entries)

    @cached_property
    def lookups(self) -> DataFrame:
        return E.lookup_tasks(self.tasks, self.referenced)

    @cached_property
    def task_dim(self) -> DataFrame:
        return E.flatten_tasks(self.lookups)

    @cached_property
    def rows(self) -> DataFrame:
        """The report rows: flat entries joined to their project, with hours."""
        return E.enrich_entries(self.flat, self.task_dim)

    def checkpoint_selected(self) -> "WeeklyReport":
        """Materialise the selected entries, for runs that save them and report on them, so the history is read once."""
        self.__dict__["selected"] = reliable_checkpoint(self.selected.select(*REPORT_ENTRY_COLUMNS))
        return self

    def checkpoint_rows(self) -> "WeeklyReport":
        """Materialise the report rows in the shared checkpoint folder, for runs that build several reports."""
        self.__dict__["rows"] = reliable_checkpoint(self.rows)
        return self

    # -- reports -----------------------------------------------------------
    def project_share(self) -> DataFrame:
        return S.project_share(self.rows)

    def task_report(self) -> DataFrame:
        return S.task_report_rows(S.task_hours(self.rows))

    def padded(self) -> DataFrame:
        return G.padded_rows(self.rows, self.spec)

    def timesheet_by_instant(self, keep_padding_row: bool = False) -> DataFrame:
        return G.timesheet_by_instant(self.padded(), keep_padding_row)

    def daily_timesheet(self) -> DataFrame:
        return G.daily_timesheet(self.padded(), self.spec.tz)

    def summary_lines(self) -> DataFrame:
        share = self.project_share()
        return share.select(
            "user_name",
            "list_name",
            F.upper("user_name").alias("header"),
            summary_line("list_name", "hours", "share").alias("line"),
        )

    def report_file_names(self) -> DataFrame:
        users = self.rows.where(F.col("user_name").isNotNull()).select("user_name").distinct()
        langs = users.select("user_name", F.explode(F.array(F.lit("pt"), F.lit("en"))).alias("lang"))
        start, end = self.spec.start_label, self.spec.end_label
        return langs.select(
            "user_name",
            "lang",
            report_file_name("user_name", task_file_kind("lang"), start, end).alias("tasks_file"),
            report_file_name("user_name", F.lit("timesheet"), start, end).alias("timesheet_file"),
        )
