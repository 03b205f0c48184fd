"""The timesheet grid: projects by time slot, with project, slot and grand totals.

The grid is kept in long form, one row per cell, with two flags marking totals
(``all_projects`` for the total row, ``all_slots``/``all_days`` for the total
column), so a real project named 'Total' never collides with the total row.
Every user gets a zero-hour padding row per day of the period, so every day
has a column even when nothing was logged on it. Totals come from one grouping
-sets aggregation; rows without a project are left out of the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.timeutil import days_literal, local_date, local_instant
from timeledger.operators.entries import hours_of
from timeledger.operators.ordering import with_global_position
from timeledger.settings import ReportSpec


def padded_rows(enriched: DataFrame, spec: ReportSpec) -> DataFrame:
    """Report rows with a project, plus a zero-hour padding row per user and period day.

    Padding rows carry a null project, zero milliseconds and the day's local
    midnight as their start. Users without report rows get no padding.
    """
    days = _users(enriched).select("user_name", F.explode(days_literal(spec.days)).alias("_day"))
    return _with_padding(enriched, days.withColumn("time_start", local_instant("_day", spec.tz)))


def padded_rows_by(enriched: DataFrame, midnights: DataFrame, by: Sequence[str]) -> DataFrame:
    """``padded_rows`` of many reports, told apart by ``by``; ``midnights`` has each report's days as ``midnight``."""
    days = _users(enriched, by).join(midnights, [*by])
    return _with_padding(enriched, days.withColumn("time_start", F.col("midnight")), by)


def _users(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return enriched.where(F.col("user_name").isNotNull()).select(*by, "user_name").distinct()


def _with_padding(enriched: DataFrame, days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    real = enriched.where(F.col("user_name").isNotNull() & F.col("list_name").isNotNull()).select(
        *by, "user_name", "list_name", "time_start", "time_duration", F.lit(False).alias("is_padding")
    )
    padding = days.select(
        *by,
        "user_name",
        F.lit(None).cast("string").alias("list_name"),
        "time_start",
        F.lit(0).cast("bigint").alias("time_duration"),
        F.lit(True).alias("is_padding"),
    )
    return real.unionByName(padding)


def pad_entries(enriched: DataFrame, spec: ReportSpec) -> DataFrame:
    """Padded report rows with hours instead of milliseconds."""
    padded = padded_rows(enriched, spec)
    return padded.select("user_name", "list_name", "time_start", hours_of("time_duration").alias("hours"), "is_padding")


def _grid(padded: DataFrame, slot: str, slot_flag: str, keep_padding_row: bool = False, by: Sequence[str] = ()) -> DataFrame:
    user = [*by, "user_name"]
    sets = [[*user, "list_name", slot], [*user, "list_name"], [*user, slot], user]
    agg = padded.groupingSets(sets, *user, "list_name", slot).agg(
        F.sum("time_duration").alias("_ms"),
        (F.grouping("list_name") == 1).alias("all_projects"),
        (F.grouping(slot) == 1).alias(slot_flag),
    )
    # Padding rows form a null-project group. It is hidden unless asked for, in
    # which case it is a row of zeros with a null project and all_projects false.
    if keep_padding_row:
        kept = agg
    else:
        kept = agg.where(F.col("all_projects") | F.col("list_name").isNotNull())
    return kept.select(
        *user, "list_name", slot, hours_of("_ms").alias("hours"), "all_projects", slot_flag
    )


def timesheet_by_instant(padded: DataFrame, keep_padding_row: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """The grid at the exact start-instant grain; padding midnights show as 0.0 slot totals.

    ``keep_padding_row`` also returns the padding row itself (null project,
    zeros at every midnight), which the weekly file then shows first as '0'.
    """
    slotted = padded.select(*by, "user_name", "list_name", F.col("time_start").alias("slot"), "time_duration")
    return _grid(slotted, "slot", "all_slots", keep_padding_row, by)


def daily_timesheet(padded: DataFrame, tz: str, keep_padding_row: bool = False) -> DataFrame:
    """The grid by local calendar day; an entry counts wholly on its start day."""
    daily = padded.select("user_name", "list_name", local_date("time_start", tz).alias("day"), "time_duration")
    return _grid(daily, "day", "all_days", keep_padding_row)


def order_timesheet(daily: DataFrame) -> DataFrame:
    """Display order: per user, projects then the total row; days in order then the total column."""
    keys = ["user_name", "all_projects", "list_name", "all_days", "day"]
    ranked = with_global_position(daily, keys, "pos")
    return ranked.select("pos", "user_name", "list_name", "day", "hours", "all_projects", "all_days")


def blank_cells(daily: DataFrame, spec: ReportSpec) -> DataFrame:
    """The full daily grid per user with every cell as text: '' where nothing was logged.

    Rows are the user's projects plus the total row; columns are every day of
    the period plus the total column. Filled cells show the hours as decimal
    text that reads back to the same double.
    """
    project_rows = daily.where(~F.col("all_projects")).select("user_name", "list_name").distinct().select(
        "user_name", "list_name", F.lit(False).alias("all_projects")
    )
    total_rows = daily.where(F.col("all_projects") & F.col("all_days")).select(
        "user_name", F.lit(None).cast("string").alias("list_name"), F.lit(True).alias("all_projects")
    )
    columns = F.array(
        *[F.struct(F.lit(d).alias("day"), F.lit(False).alias("all_days")) for d in spec.days],
        F.struct(F.lit(None).cast("date").alias("day"), F.lit(True).alias("all_days")),
    )
    grid = project_rows.unionByName(total_rows).select(
        "user_name", "list_name", "all_projects", F.inline(columns)
    )
    keys = ["user_name", "list_name", "all_projects", "day", "all_days"]
    filled = daily.select(
        *[F.col(k).alias(f"_f_{k}") for k in keys], F.col("hours").cast("string").alias("_text")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in keys]
    joined = grid.join(filled, cond, "left")
    return joined.select(
        *keys,
        F.when(F.col("_f_all_projects").isNull(), F.lit("")).otherwise(F.coalesce("_text", F.lit(""))).alias("cell"),
    )
