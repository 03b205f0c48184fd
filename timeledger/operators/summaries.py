"""Per-user summaries of the report rows: totals, project hours and shares, task hours.

Groups use names, not ids: two users or lists that share a name are one group,
as in the printed report. Durations are summed as integer milliseconds and
divided once, so results never depend on how rows are partitioned. Every
operator takes optional ``by`` columns so that many reports (one per request
or team) are computed in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.operators.entries import hours_of
from timeledger.operators.ordering import with_global_position


def user_totals(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each user's summed duration, counting rows whose task has no project."""
    totals = enriched.where(F.col("user_name").isNotNull()).groupBy(*by, "user_name").agg(
        F.sum("time_duration").alias("total_ms")
    )
    return totals.select(*by, "user_name", "total_ms", hours_of("total_ms").alias("total_hours"))


def project_hours(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hours per user and project name."""
    named = enriched.where(F.col("user_name").isNotNull() & F.col("list_name").isNotNull())
    grouped = named.groupBy(*by, "user_name", "list_name").agg(F.sum("time_duration").alias("_ms"))
    return grouped.select(*by, "user_name", "list_name", hours_of("_ms").alias("hours"))


def project_share(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hours per user and project, and the project's share of the user's total time.

    The total includes the user's rows without a project, so shares can add up
    to less than 1; a zero or null total gives a null share.
    """
    per_pair = enriched.where(F.col("user_name").isNotNull()).groupBy(*by, "user_name", "list_name").agg(
        F.sum("time_duration").alias("_ms")
    )
    user_total = F.sum("_ms").over(Window.partitionBy(*by, "user_name"))
    shared = per_pair.withColumn("_total", user_total).where(F.col("list_name").isNotNull())
    return shared.select(
        *by,
        "user_name",
        "list_name",
        hours_of("_ms").alias("hours"),
        F.try_divide(F.col("_ms"), F.col("_total")).cast("double").alias("share"),
    )


def task_hours(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hours per user, project name and task name, keys renamed as the task CSV names them."""
    named = enriched.where(
        F.col("user_name").isNotNull() & F.col("list_name").isNotNull() & F.col("task_name").isNotNull()
    )
    grouped = named.groupBy(*by, "user_name", "list_name", "task_name").agg(F.sum("time_duration").alias("_ms"))
    return grouped.select(
        *by,
        "user_name",
        F.col("list_name").alias("Project"),
        F.col("task_name").alias("Task"),
        hours_of("_ms").alias("hours"),
    )


def task_report_rows(task_hours_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number each user's task-report lines from 0, by project then task (code-point order)."""
    w = Window.partitionBy(*by, "user_name").orderBy("Project", "Task")
    return task_hours_df.select(
        *by,
        "user_name",
        (F.row_number().over(w) - 1).cast("int").alias("row_no"),
        "Project",
        "Task",
        "hours",
    )


def order_report(project_hours_df: DataFrame) -> DataFrame:
    """Project-hours rows in report order (user, then project), numbered from 1 as ``pos``."""
    ranked = with_global_position(project_hours_df, ["user_name", "list_name"], "pos")
    return ranked.select("pos", "user_name", "list_name", "hours")
