"""The weekly dashboard refresh: new responses in, and only the figures they change out.

The feed of weekly project hours is a stored table. Each refresh compares the
stored entries with what they were at the last refresh, takes the old
contributions off the feed's figures and adds the new ones. Entries that did
not change are neither joined to their tasks nor summed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.functions.timeutil import local_date_of_ms, week_start
from timeledger.operators.entries import hours_of
from timeledger.operators.history import latest_task_by_id
from timeledger.operators.responses import response_candidates
from timeledger.plans.jobs import LANDED_SCHEMA, MERGED_SCHEMA, land_responses, merge_candidates
from timeledger.session import reliable_checkpoint
from timeledger.sources.merged_table import changes_between, latest_version, read_version
from timeledger.sources.versioned import commit_part, committed_parts, committed_versions, part_path, read_named_parts

FIGURE = ["week_start", "user_name", "list_name"]
FEED_SCHEMA = "week_start DATE, user_name STRING, list_name STRING, ms BIGINT, n BIGINT"
CHANGES_SCHEMA = "week_start DATE, user_name STRING, list_name STRING, ms_before BIGINT, ms_after BIGINT, n_before BIGINT, n_after BIGINT"
PROJECTS_SCHEMA = "task_id STRING, list_name STRING"


def refresh_dashboard(responses: DataFrame, tasks: DataFrame, tz: str, landed_dir: str, quarantine_dir: str, table_dir: str, feed_dir: str) -> DataFrame:
    """Load responses not seen before, merge them into the stored entries and refresh the feed; return the changed figures.

    Each step takes up what the one before has finished, so a run that was
    stopped anywhere is completed by the next one.
    """
    spark = responses.sparkSession
    land_responses(responses, landed_dir, quarantine_dir)
    merge_landed(spark, landed_dir, table_dir)
    return refresh_feed(spark, table_dir, tasks, tz, feed_dir)


def merge_landed(spark: SparkSession, landed_dir: str, table_dir: str) -> None:
    """Merge the landed parts that the stored entries don't have yet."""
    merged = set(committed_parts(spark, table_dir, "landed"))
    waiting = [part for part in committed_parts(spark, landed_dir, "run") if part not in merged]
    merge_candidates(response_candidates(read_named_parts(spark, landed_dir, "run", waiting, LANDED_SCHEMA)), table_dir)
    for part in waiting:
        commit_part(spark, table_dir, "landed", part)


def refresh_feed(spark: SparkSession, table_dir: str, tasks: DataFrame, tz: str, feed_dir: str) -> DataFrame:
    """Bring the feed up to the stored entries' last version and return every figure that changed.

    The first refresh builds the feed. The projects that tasks had at a refresh
    are kept with it, so a task that has moved since takes its entries along.
    The feed, these projects and the changes become visible together.
    """
    now, before = latest_version(spark, table_dir), (committed_versions(spark, feed_dir) or [0])[-1]
    if now > before:
        had = read_named_parts(spark, feed_dir, "projects", [str(before)] if before else [], PROJECTS_SCHEMA)
        latest = latest_task_by_id(tasks).select(F.col("_doc_id").alias("task_id"), "list_name").where("list_name IS NOT NULL")
        latest.write.mode("overwrite").parquet(part_path(feed_dir, "projects", str(now)))
        has = read_named_parts(spark, feed_dir, "projects", [str(now)], PROJECTS_SCHEMA)

        changed = reliable_checkpoint(changes_between(spark, table_dir, MERGED_SCHEMA, before, now))
        gone, new = changed.where("sign < 0"), changed.where("sign > 0")
        moves = _moved_entries(spark, table_dir, before, gone, had, has) if before else []
        signed = [_contributions(gone, had, tz, -1), _contributions(new, has, tz, 1)]
        for entries in moves:
            signed += [_contributions(entries, had, tz, -1), _contributions(entries, has, tz, 1)]
        _write_feed(spark, signed, feed_dir, before, now)
        return _shown(read_named_parts(spark, feed_dir, "changes", [str(now)], CHANGES_SCHEMA))
    return _shown(spark.createDataFrame([], CHANGES_SCHEMA))


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The feed as of its last refresh: hours and entries per week, user and project."""
    versions = committed_versions(spark, feed_dir)
    feed = read_named_parts(spark, feed_dir, "v", [str(v) for v in versions[-1:]], FEED_SCHEMA)
    return feed.select(*FIGURE, hours_of("ms").alias("hours"), F.col("n").alias("n_entries"))


def _moved_entries(spark: SparkSession, table_dir: str, before: int, gone: DataFrame, had: DataFrame, has: DataFrame) -> list[DataFrame]:
    """Unchanged entries of tasks whose project is another one now; the entries are read only if there are such tasks."""
    was = had.withColumnRenamed("list_name", "was")
    moved = reliable_checkpoint(was.join(has, "task_id", "full").where(~F.col("was").eqNullSafe(F.col("list_name"))).select("task_id"))
    if moved.limit(1).count() == 0:
        return []
    return [read_version(spark, table_dir, MERGED_SCHEMA, before).join(moved, "task_id", "left_semi").join(gone, "id", "left_anti")]


def _contributions(entries: DataFrame, projects: DataFrame, tz: str, sign: int) -> DataFrame:
    """What ``entries`` add to each figure, or take from it; summed per task before projects are looked up, so no task is too frequent."""
    counted = entries.where("task_id IS NOT NULL AND start_ms IS NOT NULL AND user_name IS NOT NULL")
    by_task = counted.groupBy(week_start(local_date_of_ms("start_ms", tz)).alias("week_start"), "user_name", "task_id").agg(
        (F.coalesce(F.sum("duration_ms"), F.lit(0)) * sign).alias("ms"), (F.count("*") * sign).alias("n")
    )
    return by_task.join(projects, "task_id").select(*FIGURE, "ms", "n")


def _write_feed(spark: SparkSession, signed: list[DataFrame], feed_dir: str, before: int, now: int) -> None:
    total = signed[0]
    for more in signed[1:]:
        total = total.unionByName(more)
    delta = total.groupBy(*FIGURE).agg(F.sum("ms").alias("_ms"), F.sum("n").alias("_n")).where("_ms <> 0 OR _n <> 0")
    feed = read_named_parts(spark, feed_dir, "v", [str(before)] if before else [], FEED_SCHEMA)
    same = _same_figure(delta, feed)
    ms, n = (F.coalesce(feed[c], F.lit(0)) for c in ("ms", "n"))
    changes = delta.join(feed, same, "left").select(*[delta[c] for c in FIGURE], ms.alias("ms_before"), (ms + F.col("_ms")).alias("ms_after"), n.alias("n_before"), (n + F.col("_n")).alias("n_after"))
    changes.write.mode("overwrite").parquet(part_path(feed_dir, "changes", str(now)))
    changed = read_named_parts(spark, feed_dir, "changes", [str(now)], CHANGES_SCHEMA)
    kept = feed.join(changed, _same_figure(feed, changed), "left_anti")
    after = changed.where("n_after > 0").select(*FIGURE, F.col("ms_after").alias("ms"), F.col("n_after").alias("n"))
    kept.unionByName(after).write.mode("overwrite").parquet(part_path(feed_dir, "v", str(now)))
    commit_part(spark, feed_dir, "v", str(now))


def _same_figure(a: DataFrame, b: DataFrame):
    # A start too far off for a date has no week, which is a week of its own here.
    return a["week_start"].eqNullSafe(b["week_start"]) & (a["user_name"] == b["user_name"]) & (a["list_name"] == b["list_name"])


def _shown(changes: DataFrame) -> DataFrame:
    return changes.select(*FIGURE, hours_of("ms_before").alias("hours_before"), hours_of("ms_after").alias("hours_after"), "n_before", "n_after")
