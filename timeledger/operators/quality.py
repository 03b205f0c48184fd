"""Validation of saved entry rows, repeated ids and running timers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text, is_task_object

# Names of the field rules a saved entry row can break.
REASONS = (
    "bad_start", "bad_duration", "bad_end", "running", "negative_duration",
    "duration_mismatch", "no_task", "bad_task", "no_user",
)


def entry_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``, the sorted names of the rules the row breaks (empty when valid)."""
    start, end, duration = int_text("start"), int_text("end"), int_text("duration")
    checks = {
        "bad_start": start.isNull(),
        "bad_duration": duration.isNull(),
        "bad_end": F.col("end").isNotNull() & end.isNull(),
        "running": F.col("end").isNull(),
        "negative_duration": duration < 0,
        "duration_mismatch": (end.cast("decimal(20,0)") - start.cast("decimal(20,0)")) != duration,
        "no_task": F.col("task").isNull(),
        "bad_task": F.col("task").isNotNull() & (F.col("task") != "0") & ~is_task_object("task"),
        "no_user": F.col("user").isNull() | F.col("user.id").isNull(),
    }
    flags = [F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in REASONS]
    return df.withColumn("reasons", F.array_sort(F.array_compact(F.array(*flags))))


def split_entries(time_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, failing rows with their reasons)."""
    checked = entry_reasons(time_entries)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0)
    return good, bad


def quarantine_bad_entries(time_entries: DataFrame) -> DataFrame:
    """One row per failing saved row (copies counted once) with every reason it fails."""
    _, bad = split_entries(time_entries)
    return bad.select("response_id", "entry_pos", "id", "reasons").dropDuplicates(["response_id", "entry_pos"])


def entry_quality_summary(time_entries: DataFrame) -> DataFrame:
    """Quarantined rows per team and reason; a row with two reasons counts under both."""
    _, bad = split_entries(time_entries)
    rows = bad.select("team_id", "response_id", "entry_pos", F.explode("reasons").alias("reason"))
    return rows.groupBy("team_id", "reason").agg(
        F.count_distinct("response_id", "entry_pos").alias("n_rows")
    )


def repeated_entry_ids(time_entries: DataFrame) -> DataFrame:
    """Entry ids saved more than once, telling exact repeats from real edits."""
    content = F.struct("task", "description", "start", "end", "duration")
    grouped = time_entries.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("response_id", "entry_pos")).alias("n_versions"),
        (F.count_distinct(content) > 1).alias("edited"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return grouped.where(F.col("n_rows") > 1)


def running_timers(current: DataFrame) -> DataFrame:
    """Current entries still running (no end), whose negative durations distort totals."""
    return current.where(F.col("end").isNull()).select(
        F.col("id").alias("time_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.username").alias("user_name"),
        int_text("start").alias("start_ms"),
        int_text("duration").alias("duration_ms"),
        "fetched_at",
    )
