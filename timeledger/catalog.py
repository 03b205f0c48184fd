"""Named queries over a folder of saved tables.

Each function takes a SparkSession and the folder holding the saved tables
(``teams``, ``time_entries``, ``tasks``, ``entry_responses``,
``report_requests``) and returns a DataFrame. They run the library's jobs with
the weekly report's standard parameters: zone America/Sao_Paulo, the period
2026-03-02 to 2026-03-15, everyone in the first team, and 2026-07-06 as the
as-of date that an empty end date stands for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.operators import entries as E
from timeledger.operators import estimates as X
from timeledger.operators import grid as G
from timeledger.operators import history as H
from timeledger.operators import overlaps as O
from timeledger.operators import periods as P
from timeledger.operators import quality as Q
from timeledger.operators import requests as RQ
from timeledger.operators import roster as R
from timeledger.operators import suggest as SG
from timeledger.operators import summaries as S
from timeledger.operators import taskdocs as TD
from timeledger.operators.responses import saved_candidates
from timeledger.operators.versions import current_time_entries as _current
from timeledger.plans import jobs as J
from timeledger.plans import refresh as RF
from timeledger.plans import replay as RP
from timeledger.plans import request_files as RQF
from timeledger.plans.report import WeeklyReport
from timeledger.session import work_path
from timeledger.settings import ReportSpec, local_instant_ms
from timeledger.sources import snapshots as SN
from timeledger.sources.tables import read_table, table_path
from timeledger.streaming import daily_hours as ST_D
from timeledger.streaming import ingest as ST_I

AS_OF = "2026-07-06"
STANDARD_SPEC = ReportSpec(
    start_date="2026-03-02", end_date="2026-03-15", tz="America/Sao_Paulo", today=AS_OF
)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def weekly_report(
    spark: SparkSession, base: str, spec: ReportSpec = STANDARD_SPEC, materialize: bool = True
) -> WeeklyReport:
    """The weekly report over the saved tables under ``base``."""
    return WeeklyReport(
        _t(spark, base, "time_entries"), _t(spark, base, "teams"), _t(spark, base, "tasks"), spec, materialize
    )


# -- entry versions and selection ---------------------------------------------
def current_time_entries(spark, base):
    """Latest saved version of every entry id."""
    return _current(_t(spark, base, "time_entries"))


def filter_period(spark, base):
    """Current entries starting inside the standard period."""
    return weekly_report(spark, base).in_period


def filter_assignees(spark, base):
    """Period entries of first-team members, blocked tasks included."""
    return weekly_report(spark, base).selected


def drop_blocked(spark, base):
    """The report entries: selected entries with a visible task that has an id."""
    return E.drop_blocked(weekly_report(spark, base).selected)


def count_entries(spark, base):
    """Number of selected entries before blocked tasks are dropped."""
    return E.count_entries(weekly_report(spark, base).selected)


# -- flat entries and the task dimension ----------------------------------------
def flatten_entries(spark, base):
    """Report entries as nine flat, typed columns."""
    return weekly_report(spark, base).flat


def localize_times(spark, base):
    """Local wall-clock start and end, and local start date, of each report entry."""
    return E.localize_times(weekly_report(spark, base).flat, STANDARD_SPEC.tz)


def with_hours(spark, base):
    """Each report entry's duration in hours."""
    return E.with_hours(weekly_report(spark, base).flat).select("time_id", "time_duration", "hours")


def count_tasks(spark, base):
    """Exact number of distinct task ids among the report entries."""
    return E.count_tasks(weekly_report(spark, base).flat)


def referenced_tasks(spark, base):
    """Distinct referenced task ids in document order with their last known name."""
    return weekly_report(spark, base).referenced


def lookup_tasks(spark, base):
    """The latest successful task document per referenced task id."""
    return weekly_report(spark, base).lookups


def flatten_tasks(spark, base):
    """The task dimension: space, folder, list and the document's own task id."""
    return weekly_report(spark, base).task_dim


def enrich_entries(spark, base):
    """Report rows: flat entries left-joined to their project, with hours."""
    return weekly_report(spark, base).rows


# -- summaries -----------------------------------------------------------------
def user_totals(spark, base):
    """Each user's total time, including entries without a project."""
    return S.user_totals(weekly_report(spark, base).rows)


def project_hours(spark, base):
    """Hours per user and project name."""
    return S.project_hours(weekly_report(spark, base).rows)


def project_share(spark, base):
    """Hours per user and project and the project's share of the user's time (flagship)."""
    return weekly_report(spark, base).project_share()


def task_hours(spark, base):
    """Hours per user, project and task name."""
    return S.task_hours(weekly_report(spark, base).rows)


def task_report_rows(spark, base):
    """Task-report lines numbered from 0 per user."""
    return weekly_report(spark, base).task_report()


def order_report(spark, base):
    """Project-hours rows in report order with a global position."""
    return S.order_report(S.project_hours(weekly_report(spark, base).rows))


def summary_lines(spark, base):
    """The printed per-user header and '### project | hours | percent' lines."""
    return weekly_report(spark, base).summary_lines()


def report_file_names(spark, base):
    """Each user's task-report and timesheet file names in both wordings."""
    return weekly_report(spark, base).report_file_names()


# -- timesheet grid --------------------------------------------------------------
def pad_entries(spark, base):
    """Report rows with a project plus a zero-hour row per user and period day."""
    return G.pad_entries(weekly_report(spark, base).rows, STANDARD_SPEC)


def timesheet_by_instant(spark, base):
    """The timesheet grid by exact start instant, with totals."""
    return weekly_report(spark, base).timesheet_by_instant()


def daily_timesheet(spark, base):
    """The timesheet grid by local day, with totals."""
    return weekly_report(spark, base).daily_timesheet()


def order_timesheet(spark, base):
    """Daily timesheet rows in display order with a global position."""
    return G.order_timesheet(weekly_report(spark, base).daily_timesheet())


def blank_cells(spark, base):
    """The full daily grid per user as text, '' where nothing was logged."""
    return G.blank_cells(weekly_report(spark, base).daily_timesheet(), STANDARD_SPEC)


# -- rosters ------------------------------------------------------------------------
def first_team(spark, base):
    """The first team of the roster with its member count."""
    return R.first_team(_t(spark, base, "teams"))


def team_members(spark, base):
    """The first team's listed members, numbered from 1."""
    return R.team_members(_t(spark, base, "teams"))


def number_members(spark, base):
    """Every team's listed members, numbered from 1."""
    return R.number_members(_t(spark, base, "teams"))


def select_member(spark, base):
    """The second member of the first team (the member menu's choice 2)."""
    return R.select_member(_t(spark, base, "teams"), member_no=2)


def assignee_list(spark, base):
    """Each team's member ids as the comma list an entry request sends."""
    return R.assignee_list(_t(spark, base, "teams"))


def username_collisions(spark, base):
    """Usernames held by two or more user ids across all rosters."""
    return R.username_collisions(_t(spark, base, "teams"))


def user_directory(spark, base):
    """One row per user id across rosters with normalised email and teams."""
    return R.user_directory(_t(spark, base, "teams"))


# -- periods ----------------------------------------------------------------------------
def period_bounds(spark, base):
    """Each report request's period days and epoch-millisecond bounds in its zone."""
    return P.period_bounds(_t(spark, base, "report_requests"), AS_OF)


def period_labels(spark, base):
    """Short period labels and end-date text of each report request."""
    return P.period_labels(_t(spark, base, "report_requests"), AS_OF)


def date_spine(spark, base):
    """Every local day of each report request's period with its midnight."""
    return P.date_spine(_t(spark, base, "report_requests"), AS_OF)


# -- entry versions, quality and history ------------------------------------------------
def repeated_entry_ids(spark, base):
    """Entry ids saved more than once, marking real edits."""
    return Q.repeated_entry_ids(_t(spark, base, "time_entries"))


def running_timers(spark, base):
    """Current entries whose timer is still running."""
    return Q.running_timers(current_time_entries(spark, base))


def quarantine_bad_entries(spark, base):
    """Write saved entry rows breaking field rules, with every reason, to a quarantine table; read it back."""
    out = work_path(spark, "quarantined_entries")
    J.quarantine_entries(_t(spark, base, "time_entries"), out)
    return J.read_quarantined_entries(spark, out).select("response_id", "entry_pos", "id", "reasons")


def entry_quality_summary(spark, base):
    """Quarantined rows per team and reason."""
    return Q.entry_quality_summary(_t(spark, base, "time_entries"))


def load_task_docs(spark, base):
    """The latest lookup per requested task id, failed lookups marked."""
    return TD.load_task_docs(_t(spark, base, "tasks"))


def task_redirects(spark, base):
    """Moved task ids resolved through redirect chains; cycles give null."""
    return TD.task_redirects(TD.load_task_docs(_t(spark, base, "tasks")))


def entries_asof_task_list(spark, base):
    """Each entry's project as it was when the entry was fetched."""
    return TD.entries_asof_task_list(current_time_entries(spark, base), _t(spark, base, "tasks"))


def task_project_history(spark, base):
    """Each task's name and project as periods of validity."""
    return TD.task_project_history(_t(spark, base, "tasks"))


def _published(spark, base):
    return H.publish_enriched_entries(current_time_entries(spark, base), _t(spark, base, "tasks"), STANDARD_SPEC.tz)


def publish_enriched_entries(spark, base):
    """Write and read back the enriched entries table partitioned by team and local date."""
    return J.publish_entries(
        current_time_entries(spark, base), _t(spark, base, "tasks"), STANDARD_SPEC.tz, work_path(spark, "published")
    )


def weekly_project_hours(spark, base):
    """Hours and entry counts per week, user and project over the whole history."""
    return H.weekly_project_hours(_published(spark, base))


def team_project_totals(spark, base):
    """Hours, people and entries per team and project over the whole history."""
    return H.team_project_totals(_published(spark, base))


def unmatched_entry_hours(spark, base):
    """Per user, time on tasks without a usable document."""
    return H.unmatched_entry_hours(_published(spark, base))


def weekly_restatements(spark, base):
    """Per user and week, time the weekly report saw versus the current data."""
    return H.weekly_restatements(_t(spark, base, "time_entries"), STANDARD_SPEC.tz)


def missing_timesheet_days(spark, base):
    """Weekdays of the period on which a first-team member logged nothing."""
    spec = STANDARD_SPEC
    members = R.first_listing(_t(spark, base, "teams"), spec.team_pos)
    next_midnight = local_instant_ms(spec.end_day + dt.timedelta(days=1), spec.tz)
    return H.missing_timesheet_days(
        _t(spark, base, "time_entries"), members, spec.days, spec.tz, spec.start_ms, next_midnight
    )


def overlapping_user_entries(spark, base):
    """Pairs of one user's entries whose intervals overlap."""
    return O.overlapping_user_entries(current_time_entries(spark, base))


def approx_distinct_tasks(spark, base):
    """Estimated distinct tasks per team."""
    return X.approx_distinct_tasks(current_time_entries(spark, base))


def approx_duration_quantiles(spark, base):
    """Approximate median and 90th-percentile duration per user."""
    return X.approx_duration_quantiles(current_time_entries(spark, base))


def suggest_entry_project(spark, base):
    """A suggested project for entries no report can place."""
    return SG.suggest_entry_project(current_time_entries(spark, base), _t(spark, base, "tasks"))


def suggest_entry_project_accuracy(spark, base):
    """How often project suggestions are right on entries whose project is known."""
    return SG.suggestion_accuracy(current_time_entries(spark, base), _t(spark, base, "tasks"))


# -- responses, merges and snapshots ----------------------------------------------------------
def ingest_entry_responses(spark, base):
    """Land the saved responses once (bad ones quarantined) and read the rows back."""
    landed, quarantine = work_path(spark, "landed"), work_path(spark, "quarantine")
    J.land_responses(_t(spark, base, "entry_responses"), landed, quarantine)
    return J.read_landed(spark, landed)


def plan_refetches(spark, base):
    """Time spans, per team and user, that failed requests left missing."""
    return RQ.plan_refetches(_t(spark, base, "entry_responses"))


def upsert_time_entries(spark, base):
    """Merge landed responses into the entries table as a new version and read it back."""
    landed, quarantine = work_path(spark, "landed"), work_path(spark, "quarantine")
    J.land_responses(_t(spark, base, "entry_responses"), landed, quarantine)
    return J.merge_into_entries(_t(spark, base, "time_entries"), J.read_landed(spark, landed), work_path(spark, "merged"))


def compact_landed_responses(spark, base):
    """Land and merge the responses in three lots, fold the parts and versions into one each, and read both tables."""
    landed, merged, quarantine = (work_path(spark, name) for name in ("landed", "merged", "quarantine"))
    responses = _t(spark, base, "entry_responses")
    for lot in range(3):
        J.land_responses(responses.where(F.pmod(F.xxhash64("response_id"), F.lit(3)) == lot), landed, quarantine)
        J.merge_into_entries(_t(spark, base, "time_entries"), J.read_landed(spark, landed), merged)
    J.compact_landed(spark, landed)
    J.compact_merged(spark, merged)
    columns = ["id", "response_id", "entry_pos", "fetched_at", "start_ms", "duration_ms", "user_id", "task_id"]
    tables = {"landed": J.read_landed(spark, landed), "merged": J.read_merged(spark, merged)}
    landed_rows, merged_rows = (rows.select(F.lit(name).alias("table_name"), *columns) for name, rows in tables.items())
    return landed_rows.unionByName(merged_rows)


def refresh_dashboard_hours(spark, base):
    """Build the dashboard feed from the saved entries, then refresh it with the new responses; lists the changed figures."""
    landed, quarantine, merged, feed = (work_path(spark, name) for name in ("landed", "quarantine", "merged", "feed"))
    tasks, tz = _t(spark, base, "tasks"), STANDARD_SPEC.tz
    J.merge_candidates(saved_candidates(_t(spark, base, "time_entries")), merged)
    RF.refresh_feed(spark, merged, tasks, tz, feed)
    return RF.refresh_dashboard(_t(spark, base, "entry_responses"), tasks, tz, landed, quarantine, merged, feed)


def write_entries_snapshot(spark, base):
    """Write the selected entries as a JSON snapshot and read it back."""
    path = work_path(spark, "snapshots", "time_entries")
    SN.write_entries_snapshot(weekly_report(spark, base).selected, path)
    return SN.read_entries_snapshot(spark, path)


def write_tasks_snapshot(spark, base):
    """Write the looked-up task documents as a JSON map snapshot and read it back."""
    path = work_path(spark, "snapshots", "tasks")
    SN.write_tasks_snapshot(weekly_report(spark, base).lookups, path)
    return SN.read_tasks_snapshot(spark, path)


def replay_saved_report(spark, base):
    """Save the documents behind the weekly report and rebuild its rows from them alone."""
    path = work_path(spark, "saved_run")
    RP.save_run(weekly_report(spark, base), path)
    return RP.replay_report(spark, path)


# -- report files and whole runs ----------------------------------------------------------------
def export_task_reports(spark, base):
    """Write one task-report CSV per user and read the files back."""
    return J.export_task_reports(weekly_report(spark, base), work_path(spark, "task_reports"))


def export_daily_timesheets(spark, base):
    """Write one daily timesheet CSV per user and read the cells back."""
    return J.export_daily_timesheets(weekly_report(spark, base), work_path(spark, "daily_timesheets"))


def export_instant_timesheets(spark, base):
    """Write one start-instant timesheet CSV per user and read the records back."""
    return J.export_instant_timesheets(weekly_report(spark, base), work_path(spark, "instant_timesheets"))


def export_instant_timesheets_cells(spark, base):
    """Write one start-instant timesheet CSV per user and read the filled cells back."""
    return J.export_instant_timesheets_cells(weekly_report(spark, base), work_path(spark, "instant_timesheets"))


def timesheet_report_job(spark, base):
    """The weekly run: snapshots and both report files per user; lists the files."""
    return J.timesheet_report_job(weekly_report(spark, base), work_path(spark, "weekly_run")).files


def report_requests_batch(spark, base):
    """Run every report request's project share in one resumable pass."""
    return J.run_report_requests(
        _t(spark, base, "time_entries"), _t(spark, base, "teams"), _t(spark, base, "tasks"),
        _t(spark, base, "report_requests"), AS_OF, work_path(spark, "requests"),
    )


def report_request_files(spark, base):
    """Write both report files of every user of every report request; return the manifest."""
    return RQF.write_request_files(
        _t(spark, base, "time_entries"), _t(spark, base, "teams"), _t(spark, base, "tasks"),
        _t(spark, base, "report_requests"), AS_OF, work_path(spark, "request_files"),
    )


def project_share_all_teams(spark, base):
    """The project-share report of every team at once."""
    return J.project_share_all_teams(
        _t(spark, base, "time_entries"), _t(spark, base, "teams"), _t(spark, base, "tasks"), STANDARD_SPEC
    )


# -- streaming ----------------------------------------------------------------------------------
def stream_ingest_entry_responses(spark, base):
    """Land the responses with a streaming query and read the rows back."""
    landed, quarantine = work_path(spark, "stream_landed"), work_path(spark, "stream_quarantine")
    stream = ST_I.response_stream(spark, _stream_glob(base, "entry_responses"))
    query = ST_I.start_response_ingest(stream, landed, quarantine, work_path(spark, "checkpoints"))
    query.awaitTermination()
    return read_parts_landed(spark, landed)


def stream_upsert_entries(spark, base):
    """Merge the responses into the stored entries while they stream in, and read the table back."""
    merged = work_path(spark, "merged")
    J.merge_candidates(saved_candidates(_t(spark, base, "time_entries")), merged)
    stream = ST_I.response_stream(spark, _stream_glob(base, "entry_responses"))
    query = ST_I.start_entry_merge(stream, merged, work_path(spark, "stream_quarantine"), work_path(spark, "checkpoints"))
    query.awaitTermination()
    return J.read_merged(spark, merged)


def stream_daily_user_hours(spark, base):
    """Daily hours per user kept current by a streaming query over saved entries."""
    deltas = work_path(spark, "daily_deltas")
    stream = ST_D.entry_stream(spark, _stream_glob(base, "time_entries"))
    query = ST_D.start_daily_user_hours(stream, STANDARD_SPEC.tz, deltas, work_path(spark, "checkpoints"))
    query.awaitTermination()
    return ST_D.daily_user_hours(spark, deltas)


def _stream_glob(base, name):
    """A file-stream path for a saved table: a glob, so a table stored as one file streams too."""
    return table_path(base, name) + "*"


def read_parts_landed(spark, landed):
    """Rows landed by the streaming ingestion under ``landed``."""
    return J.read_landed(spark, landed, name="batch")


def report_request_status(spark, base):
    """Each report request's outcome after a batch run: done, empty or invalid."""
    out = work_path(spark, "requests")
    J.run_report_requests(
        _t(spark, base, "time_entries"), _t(spark, base, "teams"), _t(spark, base, "tasks"),
        _t(spark, base, "report_requests"), AS_OF, out,
    )
    return J.read_request_status(spark, out)


def billable_project_hours(spark, base):
    """Billable, non-billable and unflagged hours per week and project over the whole history."""
    return H.billable_project_hours(current_time_entries(spark, base), _t(spark, base, "tasks"), STANDARD_SPEC.tz)
