"""Whole-history views for the BI dashboard and client measurement.

``publish_enriched_entries`` joins every current, unblocked entry to its task's
latest document; the dashboard aggregates read from it. Weekly restatements
compare what each week's report saw with what the data says now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text, is_task_object, task_doc
from timeledger.functions.timeutil import days_literal, local_date_of_ms, local_instant, week_start
from timeledger.operators.entries import hours_of
from timeledger.operators.joins import skew_safe_join
from timeledger.operators.versions import ENTRY_VERSION_ORDER, current_entries_where, latest_per_key

PUBLISHED_COLUMNS = [
    "time_id", "team_id", "user_id", "user_name", "task_id", "task_name", "list_id", "list_name",
    "folder_id", "space_id", "start_ms", "local_date", "time_duration", "hours",
]


def latest_task_by_id(tasks: DataFrame) -> DataFrame:
    """The latest successful document of every task id, ties to the smaller lookup_id."""
    docs = tasks.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_doc_id"),
        "lookup_id",
        "fetched_at",
        F.col("list.id").alias("list_id"),
        F.col("list.name").alias("list_name"),
        F.col("folder.id").alias("folder_id"),
        F.col("space.id").alias("space_id"),
    )
    latest = latest_per_key(docs, ["_doc_id"], [F.col("fetched_at").desc(), F.col("lookup_id").asc()])
    return latest.select("_doc_id", "list_id", "list_name", "folder_id", "space_id")


def publish_enriched_entries(current: DataFrame, tasks: DataFrame, tz: str) -> DataFrame:
    """Every current unblocked entry with an integer start, joined to its task's latest document."""
    doc = task_doc("task")
    entries = current.where(is_task_object("task") & int_text("start").isNotNull()).select(
        F.col("id").alias("time_id"),
        "team_id",
        F.col("user.id").alias("user_id"),
        F.col("user.username").alias("user_name"),
        doc.getField("id").alias("task_id"),
        doc.getField("name").alias("task_name"),
        int_text("start").alias("start_ms"),
        int_text("duration").alias("time_duration"),
    )
    joined = skew_safe_join(entries, latest_task_by_id(tasks), "task_id", "_doc_id", "left")
    return joined.select(
        "time_id", "team_id", "user_id", "user_name", "task_id", "task_name", "list_id", "list_name",
        "folder_id", "space_id", "start_ms", local_date_of_ms("start_ms", tz).alias("local_date"),
        "time_duration", hours_of("time_duration").alias("hours"),
    )


def weekly_project_hours(published: DataFrame) -> DataFrame:
    """Hours and entry counts per week (Monday start), user and project."""
    named = published.where(F.col("user_name").isNotNull() & F.col("list_name").isNotNull())
    grouped = named.groupBy(week_start("local_date").alias("week_start"), "user_name", "list_name").agg(
        F.sum("time_duration").alias("_ms"), F.count(F.lit(1)).alias("n_entries")
    )
    return grouped.select("week_start", "user_name", "list_name", hours_of("_ms").alias("hours"), "n_entries")


def team_project_totals(published: DataFrame) -> DataFrame:
    """Hours, distinct people and entries per team and project over the whole history."""
    named = published.where(F.col("list_name").isNotNull())
    grouped = named.groupBy("team_id", "list_name").agg(
        F.sum("time_duration").alias("_ms"),
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    return grouped.select("team_id", "list_name", hours_of("_ms").alias("hours"), "n_users", "n_entries")


def unmatched_entry_hours(published: DataFrame) -> DataFrame:
    """Per user id, time logged on tasks without a usable document."""
    unmatched = published.where(F.col("list_name").isNull())
    grouped = unmatched.groupBy("user_id").agg(
        F.min("user_name").alias("user_name"),
        F.count(F.lit(1)).alias("n_entries"),
        F.sum("time_duration").alias("_ms"),
        F.count_distinct("task_id").alias("n_tasks"),
    )
    return grouped.select("user_id", "user_name", "n_entries", hours_of("_ms").alias("hours"), "n_tasks")


def weekly_restatements(time_entries: DataFrame, tz: str, report_lag_days: int = 14) -> DataFrame:
    """Per user and week, the milliseconds the weekly report saw versus the current data.

    The report of the week starting Monday m ran at m + ``report_lag_days`` days,
    00:00 UTC, and saw each entry's latest version fetched before then. Each
    version is valid from its own fetch until the next version's fetch, so it is
    the reported one for its week exactly when that week's cut falls after its
    fetch and no later than the next fetch. Versions count in the week of their
    own start, so every version belongs to at most one week and no entry is
    paired with every week.
    """
    # One group per entry id holding its distinct versions: collect_set merges map-side,
    # so exact copies (one saved row stored many times) never travel or gather whole.
    version = F.struct(
        F.col("fetched_at").alias("f"),
        F.col("response_id").alias("r"),
        F.col("entry_pos").alias("p"),
        F.col("user.id").alias("user_id"),
        int_text("start").alias("start_ms"),
        int_text("duration").alias("duration_ms"),
    )
    grouped = time_entries.groupBy("id").agg(F.array_sort(F.collect_set(version)).alias("_v"))
    # Each version with the fetch time of the next one in (fetched_at, response_id, entry_pos) order.
    chained = grouped.select(
        F.inline(
            F.transform(
                "_v",
                lambda v, i: F.struct(
                    v["f"].alias("fetched_at"),
                    v["user_id"].alias("user_id"),
                    v["start_ms"].alias("start_ms"),
                    v["duration_ms"].alias("duration_ms"),
                    F.get(F.col("_v"), i + 1)["f"].alias("_next_fetch"),
                    (i == F.size("_v") - 1).alias("_newest"),
                ),
            )
        )
    )
    versions = chained.withColumn("week_start", week_start(local_date_of_ms("start_ms", tz)))
    cut = local_instant(F.date_add("week_start", report_lag_days), "UTC")
    seen_by_report = (F.col("fetched_at") < cut) & (F.col("_next_fetch").isNull() | (cut <= F.col("_next_fetch")))
    # Both sides in one aggregation: the reported version of its week, and the
    # newest version (the one without a successor).
    counted = versions.where(F.col("start_ms").isNotNull() & F.col("user_id").isNotNull())
    both = counted.groupBy("user_id", "week_start").agg(
        F.coalesce(F.sum(F.when(seen_by_report, F.col("duration_ms"))), F.lit(0)).cast("bigint").alias("reported_ms"),
        F.coalesce(F.sum(F.when(F.col("_newest"), F.col("duration_ms"))), F.lit(0)).cast("bigint").alias("final_ms"),
    )
    return both.where(F.col("reported_ms") != F.col("final_ms"))


def missing_timesheet_days(
    time_entries: DataFrame, members: DataFrame, days: list[dt.date], tz: str, lo_ms: int, hi_ms: int
) -> DataFrame:
    """Members and weekdays of the period on which the member logged no time at all.

    ``members`` has user_id and username; [lo_ms, hi_ms) covers the period's
    days. Any current entry with an integer start on that local day counts.
    """
    weekdays = [d for d in days if d.weekday() < 5]
    in_window = int_text("start").between(F.lit(lo_ms), F.lit(hi_ms - 1))
    logged = current_entries_where(time_entries, in_window).select(
        F.col("user.id").alias("user_id"), local_date_of_ms(int_text("start"), tz).alias("day")
    ).distinct()
    expected = members.select("user_id", "username", F.explode(days_literal(weekdays)).alias("day"))
    return expected.join(logged, ["user_id", "day"], "left_anti").select("user_id", "username", "day")


def billable_project_hours(current: DataFrame, tasks: DataFrame, tz: str) -> DataFrame:
    """Billable, non-billable and unflagged hours per week (Monday start) and project.

    Rows are current unblocked entries with an integer start, joined to their
    task's latest document like the published entries; entries without a
    project are left out.
    """
    doc = task_doc("task")
    entries = current.where(is_task_object("task") & int_text("start").isNotNull()).select(
        doc.getField("id").alias("task_id"),
        int_text("start").alias("start_ms"),
        int_text("duration").alias("ms"),
        "billable",
    )
    joined = skew_safe_join(entries, latest_task_by_id(tasks), "task_id", "_doc_id", "left")
    named = joined.where(F.col("list_name").isNotNull()).select(
        week_start(local_date_of_ms("start_ms", tz)).alias("week_start"), "list_name", "ms", "billable"
    )
    grouped = named.groupBy("week_start", "list_name").agg(
        F.sum(F.when(F.col("billable"), F.col("ms"))).alias("_b"),
        F.sum(F.when(~F.col("billable"), F.col("ms"))).alias("_n"),
        F.sum(F.when(F.col("billable").isNull(), F.col("ms"))).alias("_u"),
    )
    return grouped.select(
        "week_start",
        "list_name",
        hours_of(F.coalesce("_b", F.lit(0))).alias("billable_hours"),
        hours_of(F.coalesce("_n", F.lit(0))).alias("non_billable_hours"),
        hours_of(F.coalesce("_u", F.lit(0))).alias("unflagged_hours"),
    )
