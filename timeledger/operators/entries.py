"""Report entries: blocked tasks, flattening, task lookups and the enriched rows.

The chain mirrors the weekly report. Entries of the period and of the selected
members are the *selected* entries; dropping blocked or missing tasks gives the
*report entries*; flattening and a left join to the task dimension gives the
*report rows* every report is built from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text, is_blocked, is_task_object, millis_to_instant, task_doc
from timeledger.functions.timeutil import local_date, local_time
from timeledger.operators.versions import latest_per_key

MS_PER_HOUR = 3_600_000.0


def hours_of(ms: Column | str) -> Column:
    """Milliseconds to hours as a double, unrounded; null stays null."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms / F.lit(MS_PER_HOUR)


def drop_blocked(entries: DataFrame) -> DataFrame:
    """Drop entries whose task is null, the hidden-task marker "0", or not an object with an id."""
    return entries.where(~is_blocked("task") & is_task_object("task"))


def flatten_entries(report_entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nine flat, typed columns per report entry (plus any ``keep`` columns)."""
    doc = task_doc("task")
    return report_entries.select(
        *keep,
        doc.getField("id").alias("task_id"),
        doc.getField("name").alias("task_name"),
        F.col("id").alias("time_id"),
        F.col("description").alias("time_description"),
        millis_to_instant(int_text("start")).alias("time_start"),
        millis_to_instant(int_text("end")).alias("time_end"),
        int_text("duration").alias("time_duration"),
        F.col("user.id").alias("user_id"),
        F.col("user.username").alias("user_name"),
    )


def localize_times(flat: DataFrame, tz: str) -> DataFrame:
    """Local wall-clock start and end, and the local start date, in zone ``tz``."""
    return flat.select(
        "time_id",
        local_time("time_start", tz).alias("start_local"),
        local_time("time_end", tz).alias("end_local"),
        local_date("time_start", tz).alias("local_date"),
    )


def with_hours(flat: DataFrame) -> DataFrame:
    """Add ``hours``, the duration in hours (unrounded, negatives kept)."""
    return flat.withColumn("hours", hours_of("time_duration"))


def referenced_tasks(report_entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct task ids in document order (response_id, entry_pos), with the last non-null name."""
    doc = task_doc("task")
    refs = report_entries.select(
        *by,
        doc.getField("id").alias("task_id"),
        doc.getField("name").alias("task_name"),
        "response_id",
        "entry_pos",
    )
    named = F.when(F.col("task_name").isNotNull(), F.struct("response_id", "entry_pos", "task_name"))
    grouped = refs.groupBy(*by, "task_id").agg(
        F.min(F.struct("response_id", "entry_pos")).alias("_first"),
        F.max(named).alias("_last_named"),
    )
    return grouped.select(
        *by,
        "task_id",
        F.col("_last_named.task_name").alias("task_name"),
        F.col("_first.response_id").alias("first_response_id"),
        F.col("_first.entry_pos").alias("first_entry_pos"),
    )


def task_documents(tasks: DataFrame) -> DataFrame:
    """Successful task lookups flattened to their document columns."""
    return tasks.where(F.col("id").isNotNull()).select(
        "lookup_id",
        "id",
        "name",
        F.col("list.id").alias("list_id"),
        F.col("list.name").alias("list_name"),
        F.col("folder.id").alias("folder_id"),
        F.col("space.id").alias("space_id"),
        "fetched_at",
    )


def latest_documents(tasks: DataFrame, wanted_ids: DataFrame | None = None) -> DataFrame:
    """The latest successful document per requested id, optionally only for ``wanted_ids``."""
    docs = task_documents(tasks)
    if wanted_ids is not None:
        docs = docs.join(wanted_ids.select("lookup_id").distinct(), "lookup_id", "left_semi")
    return latest_per_key(docs, ["lookup_id"], [F.col("fetched_at").desc()])


def lookup_tasks(tasks: DataFrame, referenced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One document per referenced task id: the latest successful lookup of that id.

    Ids never looked up, or only looked up with errors, give no row.
    """
    wanted = referenced.select(*by, F.col("task_id").alias("lookup_id")).distinct()
    return latest_documents(tasks, wanted).join(wanted, "lookup_id").select(
        *by, "lookup_id", "id", "name", "list_id", "list_name", "folder_id", "space_id", "fetched_at"
    )


def flatten_tasks(lookups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The task dimension; its task_id is the document's own id, not the requested one."""
    return lookups.select(
        *by, "lookup_id", "space_id", "folder_id", "list_id", "list_name", F.col("id").alias("task_id")
    )


def enrich_entries(flat: DataFrame, task_dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flat entries left-joined to the task dimension on task_id, with hours.

    An entry matching k dimension rows appears k times; an unmatched entry keeps
    null project columns and still counts in its user's total.
    """
    dim = task_dim.select(*by, "task_id", "lookup_id", "space_id", "folder_id", "list_id", "list_name")
    joined = flat.join(dim, [*by, "task_id"], "left")
    return joined.select(
        *by,
        "time_id", "lookup_id", "task_id", "task_name", "time_description", "time_start", "time_end",
        "time_duration", "user_id", "user_name", "space_id", "folder_id", "list_id", "list_name",
        hours_of("time_duration").alias("hours"),
    )


def count_entries(selected: DataFrame) -> DataFrame:
    """One row: the number of entries (blocked ones included when given the selected entries)."""
    return selected.agg(F.count(F.lit(1)).alias("n_entries"))


def count_tasks(flat: DataFrame) -> DataFrame:
    """One row: the exact number of distinct task ids."""
    return flat.agg(F.count_distinct("task_id").alias("n_tasks"))
