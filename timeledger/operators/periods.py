"""Report periods: bounds, labels, the daily spine and the period filter.

A period is read from 'yyyy-M-d' text in a zone. It starts at local midnight
of the first day and ends at 23:59:59.000 on the last day. These operators work
on a table of report requests, one period and zone per row, so many reports can
be planned at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text
from timeledger.functions.timeutil import day_label, day_text, local_date_of_ms, local_instant


def period_bounds(requests: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Each request's start and end day and epoch-millisecond bounds in its own zone.

    An empty end date means ``today``; unreadable dates give null days and bounds.
    A start after the end is kept as it is.
    """
    today_day = _as_date(today)
    empty_end = F.regexp_replace(F.col("end_date"), r"^\s+|\s+$", "") == ""
    end_day = F.when(empty_end, F.lit(today_day)).otherwise(day_text("end_date"))
    days = requests.select(
        "*", day_text("start_date").alias("start_day"), end_day.alias("end_day")
    )
    return days.select(
        "request_id",
        "start_day",
        "end_day",
        F.unix_millis(local_instant("start_day", F.col("tz"))).alias("start_ms"),
        F.unix_millis(local_instant("end_day", F.col("tz"), 23, 59, 59)).alias("end_ms"),
    )


def period_labels(requests: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Short start and end labels ('Mar 02') and the end date text that name report files."""
    bounds = period_bounds(requests, today).join(requests.select("request_id", "tz"), "request_id")
    bounds = bounds.where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull())
    start = local_date_of_ms("start_ms", F.col("tz"))
    end = local_date_of_ms("end_ms", F.col("tz"))
    return bounds.select(
        "request_id",
        day_label(start).alias("start_label"),
        day_label(end).alias("end_label"),
        F.date_format(end, "yyyy-MM-dd").alias("end_text"),
    )


def date_spine(requests: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """One row per local day of each request's period with that day's midnight instant.

    A start after the end, or an unreadable date, gives no days.
    """
    bounds = period_bounds(requests, today).join(requests.select("request_id", "tz"), "request_id")
    days = F.when(
        F.col("start_day") <= F.col("end_day"), F.sequence("start_day", "end_day")
    ).otherwise(F.array().cast("array<date>"))
    spine = bounds.select("request_id", "tz", F.explode(days).alias("day"))
    return spine.select("request_id", "day", local_instant("day", F.col("tz")).alias("midnight"))


def filter_period(entries: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Entries whose start, read as integer epoch ms, lies within the bounds (both included)."""
    return entries.where(in_period(start_ms, end_ms))


def in_period(start_ms: int, end_ms: int):
    """Condition on the entry's text start; rows whose start is not an integer never match."""
    return int_text("start").between(F.lit(start_ms), F.lit(end_ms))


def _as_date(today: dt.date | str | None) -> dt.date:
    if today is None:
        return dt.date.today()
    if isinstance(today, dt.date):
        return today
    return dt.date.fromisoformat(today)
