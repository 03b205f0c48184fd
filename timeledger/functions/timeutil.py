"""Zone-aware time expressions.

Instants stay TIMESTAMP values and are never shifted; local wall-clock values
are TIMESTAMP_NTZ or DATE. Every expression names its zone explicitly, so the
result never depends on the session or machine zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from timeledger.functions.parsing import millis_to_instant


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone(tz: Column | str) -> Column:
    return tz if isinstance(tz, Column) else F.lit(tz)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_wall_clock(instant: Column | str) -> Column:
    """The instant's UTC wall-clock time as TIMESTAMP_NTZ, by arithmetic on epoch microseconds.

    Casting a TIMESTAMP to TIMESTAMP_NTZ would go through the session zone,
    whose repeated local hours would make the result ambiguous.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def local_time(instant: Column | str, tz: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of an instant in zone ``tz``, whatever the session zone."""
    return F.convert_timezone(F.lit("UTC"), _zone(tz), utc_wall_clock(instant))


def local_date(instant: Column | str, tz: Column | str) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(local_time(instant, tz))


def local_date_of_ms(ms: Column | str, tz: Column | str) -> Column:
    """Calendar date in zone ``tz`` of epoch milliseconds."""
    return local_date(millis_to_instant(ms), tz)


def day_text(c: Column | str) -> Column:
    """'yyyy-M-d' text (white space around it allowed) to DATE; null when unreadable."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.to_date(F.try_to_timestamp(trimmed, F.lit("yyyy-M-d")))


def local_instant(day: Column | str, tz: Column | str, hour: int = 0, minute: int = 0, second: int = 0) -> Column:
    """Instant of a local wall-clock time on ``day`` in zone ``tz``.

    A time in a daylight-saving gap moves forward by the gap; a repeated time
    takes the earlier instant. An unknown zone gives null rather than failing
    the query, so one bad request cannot stop a batch of them.
    """
    day = _col(day)
    return F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.lit(hour), F.lit(minute), F.lit(second), _zone(tz),
    )


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    day = _col(day)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def days_literal(days: list[dt.date]) -> Column:
    """An ARRAY<DATE> literal of the given days."""
    if not days:
        return F.array().cast("array<date>")
    return F.array(*[F.lit(d) for d in days])


def day_label(day: Column | str) -> Column:
    """Short English label such as 'Mar 02' (no year), as report file names use."""
    return F.date_format(_col(day), "MMM dd")


def local_label(instant: Column | str, tz: Column | str) -> Column:
    """Local wall-clock time with its UTC offset, e.g. '2024-01-01 09:00:00-03:00'.

    The offset keeps two instants apart when the local clock repeats an hour.
    """
    instant = _col(instant)
    local = local_time(instant, tz)
    offset = F.timestamp_diff("MINUTE", utc_wall_clock(instant), local)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hours = F.lpad((F.abs(offset) / 60).cast("int").cast("string"), 2, "0")
    minutes = F.lpad((F.abs(offset) % 60).cast("string"), 2, "0")
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), sign, hours, F.lit(":"), minutes)
