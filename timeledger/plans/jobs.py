"""Jobs that write outputs: report files, snapshots, ingestion, merges, publishing.

Every job writes under a folder given by the caller and is safe to re-run:
outputs are replaced whole, or written as new committed parts that readers
pick up only once finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.operators import grid as G
from timeledger.operators import quality as Q
from timeledger.operators import roster as R
from timeledger.operators import summaries as S
from timeledger.operators.history import PUBLISHED_COLUMNS, publish_enriched_entries
from timeledger.operators.periods import period_bounds
from timeledger.operators.responses import LANDED_COLUMNS, MERGED_COLUMNS, STORED_COLUMNS, parse_responses, response_candidates, saved_candidates
from timeledger.operators.versions import ENTRY_VERSION_ORDER
from timeledger.plans.report import WeeklyReport
from timeledger.plans.selections import ReportTimes, project_share_by, report_times
from timeledger.session import reliable_checkpoint
from timeledger.settings import ReportSpec
from timeledger.sources import report_files as RF
from timeledger.sources import snapshots as SN
from timeledger.sources.merged_table import fold_versions, merge_rows, read_version
from timeledger.sources.versioned import commit_part, committed_parts, part_path, read_latest, read_named_parts, read_parts, write_new_version, write_part

LANDED_SCHEMA = (
    "response_id BIGINT, entry_pos INT, id STRING, task_id STRING, task_name STRING, task_blocked BOOLEAN, "
    "description STRING, start_ms BIGINT, end_ms BIGINT, duration_ms BIGINT, user_id STRING, user_name STRING, "
    "billable BOOLEAN, team_id STRING, fetched_at TIMESTAMP"
)
QUARANTINE_SCHEMA = "response_id BIGINT, team_id STRING, fetched_at TIMESTAMP, status INT, reason STRING"
MERGED_SCHEMA = (
    "id STRING, source STRING, fetched_at TIMESTAMP, response_id BIGINT, entry_pos INT, start_ms BIGINT, "
    "duration_ms BIGINT, user_id STRING, task_id STRING, user_name STRING, team_id STRING"
)
PROCESSED_SCHEMA = "response_id BIGINT"
PUBLISHED_SCHEMA = (
    "time_id STRING, user_id STRING, user_name STRING, task_id STRING, task_name STRING, list_id STRING, "
    "list_name STRING, folder_id STRING, space_id STRING, start_ms BIGINT, time_duration BIGINT, hours DOUBLE, "
    "emptied BOOLEAN, team_id STRING, local_date DATE"
)


def _period_folder(kind: str, spec: ReportSpec) -> str:
    """A folder of its own for each period, zone, team and member, so that runs replace only their own files."""
    who = f"team {spec.team_pos}" + (f" member {spec.member_no}" if spec.member_no else "")
    return f"{kind} {spec.start_day} - {spec.end_day} {spec.tz.replace('/', '-')} {who}"


# -- report files ----------------------------------------------------------------
def export_task_reports(report: WeeklyReport, path: str) -> DataFrame:
    """Write one task-report CSV per user under ``path`` and read the files back."""
    rows = report.task_report().where(F.col("user_name").isNotNull())
    RF.write_task_reports(rows, path)
    return RF.read_task_reports(report.time_entries.sparkSession, path)


def export_daily_timesheets(report: WeeklyReport, path: str) -> DataFrame:
    """Write one wide daily timesheet CSV per user under ``path`` and read the files back."""
    cells = G.blank_cells(report.daily_timesheet(), report.spec)
    RF.write_daily_timesheets(cells, report.spec.days, path)
    return RF.read_daily_timesheets(report.time_entries.sparkSession, path)


def export_instant_timesheets(report: WeeklyReport, path: str) -> DataFrame:
    """Write each user's start-instant timesheet CSV under ``path``; return its records.

    Returned rows: user_name, line_no (0 is the header), label (first field)
    and n_fields, read back from the files.
    """
    RF.write_instant_timesheets(report.timesheet_by_instant(), report.spec.tz, path)
    lines = RF.read_lines(report.time_entries.sparkSession, path)
    n_fields = F.length("rest") - F.length(F.replace("rest", F.lit(","), F.lit(""))) + 1
    return lines.select("user_name", "line_no", "label", n_fields.cast("int").alias("n_fields"))


def export_instant_timesheets_cells(report: WeeklyReport, path: str) -> DataFrame:
    """Write each user's start-instant timesheet CSV under ``path`` and read its filled cells back."""
    RF.write_instant_timesheets(report.timesheet_by_instant(), report.spec.tz, path)
    cells = RF.read_filled_cells(report.time_entries.sparkSession, path)
    return cells.select("user_name", "line_no", "column_no", "label", F.col("column").alias("slot"), F.col("cell").cast("double").alias("hours"))


@dataclass
class ReportRun:
    """What a weekly run returns: the files written and the users' summary lines."""
    files: DataFrame
    summary: DataFrame


def timesheet_report_job(report: WeeklyReport, out_dir: str) -> ReportRun:
    """The weekly run: both snapshots, then per user a task report and an instant timesheet.

    Outputs go under ``out_dir``: ``data/time_entries`` and ``data/tasks`` for
    the snapshots and ``report/<kind> <from> - <to>/`` for the report files of
    the period, each replaced by a re-run. Returns the files written (two per
    user with report rows) and the users' summary lines.
    """
    spec = report.spec
    report.checkpoint_selected().checkpoint_rows()
    SN.write_entries_snapshot(report.selected, f"{out_dir}/data/time_entries")
    SN.write_tasks_snapshot(report.lookups, f"{out_dir}/data/tasks")
    task_kind = "tasks" if spec.lang == "en" else "tarefas"
    rows = report.rows.where(F.col("user_name").isNotNull())
    users = rows.select("user_name").distinct()
    RF.write_task_reports(
        report.task_report().where(F.col("user_name").isNotNull()),
        f"{out_dir}/report/{_period_folder(task_kind, spec)}",
        users=users,
    )
    RF.write_instant_timesheets(
        report.timesheet_by_instant(), spec.tz, f"{out_dir}/report/{_period_folder('timesheet', spec)}"
    )
    tail = f" {spec.start_label} - {spec.end_label}.csv"
    files = file_rows(rows, task_kind).select(
        "user_name", "kind", F.concat("user_name", F.lit(" - "), "kind", F.lit(tail)).alias("file_name"), "n_rows"
    )
    return ReportRun(files=files, summary=report.summary_lines())


def file_rows(rows: DataFrame, task_kind: str, by: Sequence[str] = ()) -> DataFrame:
    """The two files of each user of some report rows: user_name, kind and the number of data rows, the totals' included."""
    who = [*by, "user_name"]
    users = rows.select(*who).distinct()
    tasks = S.task_hours(rows, by).groupBy(*who).agg(F.count(F.lit(1)).alias("_n"))
    projects = rows.where(F.col("list_name").isNotNull()).groupBy(*who).agg(F.count_distinct("list_name").alias("_n"))
    task_files, sheet_files = (
        users.join(counts, who, "left").select(
            *who, F.lit(kind).alias("kind"), (F.coalesce("_n", F.lit(0)) + totals).cast("bigint").alias("n_rows")
        )
        for kind, counts, totals in ((task_kind, tasks, 0), ("timesheet", projects, 1))
    )
    return task_files.unionByName(sheet_files)


# -- ingestion of saved responses ----------------------------------------------
def _run_key(ids: DataFrame, column: str) -> str:
    """A key that depends only on the set of values in ``column``, so a re-run of the same set reuses it."""
    row = ids.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(column).cast("decimal(38,0)")).alias("h")
    ).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 62):x}"


def land_responses(responses: DataFrame, landed_dir: str, quarantine_dir: str, name: str = "run") -> str | None:
    """Parse responses not loaded before; append good rows and quarantine bad responses.

    Every processed response is listed in a ledger, also one without entries,
    and is skipped from then on. A part's rows and its share of the ledger are
    committed by one marker, so after a stop at any point, and whatever has
    arrived since, each response is landed once. ``name`` tells apart parts of
    different origin in one folder.
    Returns the key of the part written, or None when nothing was new.
    """
    spark = responses.sparkSession
    done = read_named_parts(spark, landed_dir, "processed", committed_parts(spark, landed_dir, name), PROCESSED_SCHEMA)
    fresh = responses.dropDuplicates(["response_id"]).join(done, "response_id", "left_anti")
    ids = fresh.select("response_id")
    if ids.limit(1).count() == 0:
        return None
    key = _run_key(ids, "response_id")
    good, bad = parse_responses(fresh)
    write_part(bad, quarantine_dir, name, key)
    good.select(*LANDED_COLUMNS).write.mode("overwrite").parquet(part_path(landed_dir, name, key))
    ids.write.mode("overwrite").parquet(part_path(landed_dir, "processed", key))
    commit_part(spark, landed_dir, name, key)
    return key


def read_landed(spark: SparkSession, landed_dir: str, name: str = "run") -> DataFrame:
    """The landed response rows of every finished ingestion part."""
    return read_parts(spark, landed_dir, name, LANDED_SCHEMA).select(*LANDED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_dir: str, name: str = "run") -> DataFrame:
    """The quarantined responses; one that a stopped run had set aside before counts once."""
    return read_parts(spark, quarantine_dir, name, QUARANTINE_SCHEMA).dropDuplicates(["response_id"])


def compact_landed(spark: SparkSession, landed_dir: str, name: str = "run") -> str | None:
    """Fold all landed parts and their ledger into one part, which replaces them in a single step.

    Readers see the old parts or the new one. Parts that land in the meantime
    stay beside it, and a stopped compaction leaves everything as it was.
    Returns the key of the new part, or None when there was nothing to fold.
    """
    parts = committed_parts(spark, landed_dir, name)
    if len(parts) < 2:
        return None
    rows, done = (read_named_parts(spark, landed_dir, kind, parts, schema) for kind, schema in ((name, LANDED_SCHEMA), ("processed", PROCESSED_SCHEMA)))
    key = "folded-" + _run_key(spark.createDataFrame([(p,) for p in parts], "part STRING"), "part")
    rows.write.mode("overwrite").parquet(part_path(landed_dir, name, key))
    done.write.mode("overwrite").parquet(part_path(landed_dir, "processed", key))
    commit_part(spark, landed_dir, name, key, replaces=parts)
    return key


def merge_candidates(candidates: DataFrame, table_dir: str) -> int:
    """Merge entry versions into the stored entries, rewriting only buckets in which something changes; returns the new version."""
    return merge_rows(candidates.select(*STORED_COLUMNS), table_dir, MERGED_SCHEMA, "id", ENTRY_VERSION_ORDER)


def merge_into_entries(time_entries: DataFrame, landed: DataFrame, table_dir: str) -> DataFrame:
    """Merge saved entries and landed response rows into the stored entries; return the table.

    Newest version per id wins, so rows that arrive late or again, from either
    side, are taken in without harm, and an interrupted write leaves the
    previous version in place.
    """
    merge_candidates(saved_candidates(time_entries).unionByName(response_candidates(landed)), table_dir)
    return read_merged(time_entries.sparkSession, table_dir)


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored entries, one row per id."""
    return read_version(spark, table_dir, MERGED_SCHEMA).select(*MERGED_COLUMNS)


def compact_merged(spark: SparkSession, table_dir: str) -> int:
    """Fold all versions of the stored entries into one; merges that finish in the meantime stay on top of it."""
    return fold_versions(spark, table_dir, MERGED_SCHEMA, "id")


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published entries, one row each."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(table_dir).where("emptied IS NULL").select(*PUBLISHED_COLUMNS)


def publish_entries(current: DataFrame, tasks: DataFrame, tz: str, table_dir: str) -> DataFrame:
    """Write the enriched entries partitioned by team and local date; return the table read back.

    ``current`` holds all entries of the teams and days that it touches. A re-run
    replaces the partitions of its entries and those that some of them have left
    since the last run, and no others. A partition that lost its last entry keeps
    one row, marked as ``emptied``, which ``read_published`` leaves out.
    """
    published = publish_enriched_entries(current, tasks, tz).withColumn("emptied", F.lit(None).cast("boolean"))
    spark = published.sparkSession
    try:
        before = read_published(spark, table_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        published = published.unionByName(_left_partitions(before, published), allowMissingColumns=True)
    # One task per (team, day) file; an explicit count keeps the writers parallel
    # instead of letting the shuffle be coalesced into a few tasks.
    n_writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        published.repartition(n_writers, "team_id", "local_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("team_id", "local_date")
        .parquet(table_dir)
    )
    return read_published(spark, table_dir)


def _left_partitions(before: DataFrame, published: DataFrame) -> DataFrame:
    """New content for the partitions that entries have left and that ``published`` doesn't write itself."""
    def within(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
        places = places.toDF("_team", "_date")
        return rows.join(places, F.col("team_id").eqNullSafe(F.col("_team")) & F.col("local_date").eqNullSafe(F.col("_date")), how)

    now = reliable_checkpoint(published.select("time_id", "team_id", "local_date"))
    ids = now.select("time_id")
    moved = before.join(ids, "time_id", "left_semi").select("team_id", "local_date").distinct()
    left = reliable_checkpoint(within(moved, now.select("team_id", "local_date").distinct(), "left_anti"))
    staying = reliable_checkpoint(within(before, left, "left_semi").join(ids, "time_id", "left_anti"))
    emptied = within(left, staying.select("team_id", "local_date").distinct(), "left_anti").withColumn("emptied", F.lit(True))
    return staying.unionByName(emptied, allowMissingColumns=True)


# -- many reports at once -----------------------------------------------------------
REQUEST_STATUS_SCHEMA = "request_id INT, status STRING, run INT"
REQUEST_SHARE_SCHEMA = "user_name STRING, list_name STRING, hours DOUBLE, share DOUBLE, run INT, request_id INT"

#: Requests that are computed together and recorded as finished together.
REQUESTS_PER_RUN = 500


def request_selections(requests: DataFrame, teams: DataFrame, today: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """(request_id, user_id, start_ms, end_ms) for valid requests, and each request's validity.

    The team is the request's team_id, or the first team when null (an unknown
    team selects nobody); members are everyone or the member numbered
    member_no. A member_no below 1 or an unreadable date makes the request
    invalid.
    """
    bounds = period_bounds(requests, today)
    first = teams.where(F.col("team_pos") == 0).select("team_id").first()
    first_id = F.lit(first["team_id"] if first else None).cast("string")
    req = requests.join(bounds, "request_id").withColumn("_team", F.coalesce(F.col("team_id"), first_id))
    invalid = (F.coalesce(F.col("member_no") < 1, F.lit(False))) | F.col("start_ms").isNull() | F.col("end_ms").isNull()
    validity = req.select("request_id", invalid.alias("invalid"))
    roster = R.number_members(teams).where(F.col("user_id").isNotNull()).select(
        F.col("team_id").alias("_roster_team"), F.col("member_no").alias("_no"), "user_id"
    )
    chosen = req.where(~invalid).join(
        F.broadcast(roster),
        (F.col("_team") == F.col("_roster_team")) & (F.col("member_no").isNull() | (F.col("member_no") == F.col("_no"))),
    )
    selections = chosen.select("request_id", "user_id", "start_ms", "end_ms").distinct()
    return selections, validity


def run_report_requests(
    time_entries: DataFrame, teams: DataFrame, tasks: DataFrame, requests: DataFrame, today: dt.date | str, out_dir: str,
    again: Sequence[int] = (), per_run: int = REQUESTS_PER_RUN,
) -> DataFrame:
    """Run the project-share report of every pending request; return every request's rows.

    Requests are taken in runs of ``per_run``. A run writes its rows by
    request_id and records each request as done, empty or invalid, and one
    marker commits both, so a stopped batch goes on with the first run that
    isn't finished. Recorded requests are not run again unless named in
    ``again``; their new rows, or none, then stand in place of the earlier ones.
    """
    spark = time_entries.sparkSession
    recorded = _latest_outcomes(spark, out_dir).where(~F.col("request_id").isin(list(again)))
    # One id per report that someone asked for: this list doesn't grow with the entries.
    named = requests.where(F.col("request_id").isNotNull())
    pending = sorted(r["request_id"] for r in named.join(recorded, "request_id", "left_anti").select("request_id").distinct().collect())
    if pending:
        times = report_times(time_entries, tasks, request_selections(requests.where(F.col("request_id").isin(pending)), teams, today)[0])
    for start in range(0, len(pending), per_run):
        chosen = requests.where(F.col("request_id").isin(pending[start : start + per_run]))
        _finish_requests(times, teams, chosen, today, out_dir)
    latest = _shares_of_runs(spark, out_dir, committed_parts(spark, out_dir, "run")).join(_latest_outcomes(spark, out_dir).select("request_id", "run"), ["request_id", "run"], "left_semi")
    return latest.select("request_id", "user_name", "list_name", "hours", "share")


def _finish_requests(times: ReportTimes, teams: DataFrame, requests: DataFrame, today: dt.date | str, out_dir: str) -> None:
    """Compute some requests together and commit their rows with their outcomes."""
    spark = requests.sparkSession
    run = max((int(r) for r in committed_parts(spark, out_dir, "run")), default=0) + 1
    selections, validity = request_selections(requests, teams, today)
    shares = project_share_by(times, selections, "request_id").select("user_name", "list_name", "hours", "share", "request_id")
    shares.repartition("request_id").write.mode("overwrite").partitionBy("request_id").parquet(part_path(out_dir, "run", str(run)))
    written = _shares_of_runs(spark, out_dir, [str(run)]).select("request_id").distinct()
    outcome = F.when(F.col("invalid"), F.lit("invalid")).when(F.col("_has_rows"), F.lit("done")).otherwise(F.lit("empty"))
    status = validity.join(written.withColumn("_has_rows", F.lit(True)), "request_id", "left").select("request_id", outcome.alias("status"), F.lit(run).alias("run"))
    status.write.mode("overwrite").parquet(part_path(out_dir, "outcomes", str(run)))
    commit_part(spark, out_dir, "run", str(run))


def _shares_of_runs(spark: SparkSession, out_dir: str, runs: Sequence[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], REQUEST_SHARE_SCHEMA)
    reader = spark.read.schema(REQUEST_SHARE_SCHEMA).option("basePath", f"{out_dir.rstrip('/')}/data")
    return reader.parquet(*[part_path(out_dir, "run", run) for run in runs])


def _latest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """request_id, status and run of every request's last finished run."""
    rows = read_named_parts(spark, out_dir, "outcomes", committed_parts(spark, out_dir, "run"), REQUEST_STATUS_SCHEMA)
    return rows.groupBy("request_id").agg(F.max_by("status", "run").alias("status"), F.max("run").alias("run"))


def read_request_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The recorded outcome of every report request run under ``out_dir``."""
    return _latest_outcomes(spark, out_dir).select("request_id", "status")


def team_selections(teams: DataFrame, spec: ReportSpec) -> DataFrame:
    """Every team's members over the same period, keyed by team_id."""
    members = R.number_members(teams).where(F.col("user_id").isNotNull()).select("team_id", "user_id").distinct()
    return members.select(
        "team_id", "user_id", F.lit(spec.start_ms).alias("start_ms"), F.lit(spec.end_ms).alias("end_ms")
    )


def project_share_all_teams(time_entries: DataFrame, teams: DataFrame, tasks: DataFrame, spec: ReportSpec) -> DataFrame:
    """The project-share report of every team at once, each from its own members' entries."""
    selections = team_selections(teams, spec)
    shares = project_share_by(report_times(time_entries, tasks, selections), selections, "team_id")
    return shares.select("team_id", "user_name", "list_name", "hours", "share")


# -- validation of saved entries ------------------------------------------------------
QUARANTINED_ENTRY_SCHEMA = "response_id BIGINT, entry_pos INT, id STRING, team_id STRING, reasons ARRAY<STRING>"


def quarantine_entries(time_entries: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write the saved rows that break a field rule, with every reason, as a new version of
    the quarantine table; return the other rows unchanged for the next step."""
    good, bad = Q.split_entries(time_entries)
    failing = bad.select("response_id", "entry_pos", "id", "team_id", "reasons").dropDuplicates(
        ["response_id", "entry_pos"]
    )
    write_new_version(failing, quarantine_dir)
    return good


def read_quarantined_entries(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The latest version of the quarantined entry rows (empty when none was written)."""
    table = read_latest(spark, quarantine_dir, QUARANTINED_ENTRY_SCHEMA)
    return table if table is not None else spark.createDataFrame([], QUARANTINED_ENTRY_SCHEMA)
