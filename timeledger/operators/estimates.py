"""Cheap estimates over the whole history: distinct tasks and duration quantiles.

Both aggregate with mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so
map-side partial aggregation keeps a heavy team or user from landing whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text, is_task_object, task_id_of


def approx_distinct_tasks(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct task ids per team (relative standard deviation ``rsd``)."""
    with_task = current.where(is_task_object("task")).select("team_id", task_id_of("task").alias("task_id"))
    return with_task.groupBy("team_id").agg(
        F.approx_count_distinct("task_id", rsd).cast("double").alias("n_tasks_est")
    )


def approx_duration_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per user, approximate median and 90th-percentile duration of non-negative durations.

    The rank error is at most n / ``accuracy``, and both values are durations
    that occur in the user's data.
    """
    rows = current.select(F.col("user.id").alias("user_id"), int_text("duration").alias("d")).where(
        F.col("user_id").isNotNull() & (F.col("d") >= 0)
    )
    grouped = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        "user_id", "n_entries", F.col("_q")[0].cast("bigint").alias("p50_ms"), F.col("_q")[1].cast("bigint").alias("p90_ms")
    )
