"""Parsing of the loosely typed fields of saved API responses.

The service returns epoch values, durations and ids as text, sometimes as JSON
numbers, and the task as either a JSON object or the string "0" for a task the
caller may not see. These expressions read such fields without ever failing a
query: anything unreadable becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Task field of an entry, parsed from its JSON text.
TASK_JSON_FIELDS = "id: STRING, name: STRING"

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# Epoch milliseconds outside this range cannot be held as a Spark timestamp.
_MAX_EPOCH_MS = 9_000_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """Base-10 integer text (surrounding white space allowed) as BIGINT, else null."""
    digits = F.regexp_extract(_col(c), _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def millis_to_instant(ms: Column | str) -> Column:
    """Epoch milliseconds to a TIMESTAMP; null when out of the representable range."""
    ms = _col(ms)
    return F.when(F.abs(ms) < F.lit(_MAX_EPOCH_MS), F.timestamp_millis(ms))


def task_doc(c: Column | str) -> Column:
    """The task JSON text parsed to a struct (id, name); ids given as numbers become text.

    The text is read as the only element of an array, so anything after the
    object makes it unreadable, as do single quotes.
    """
    alone = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), f"ARRAY<STRUCT<{TASK_JSON_FIELDS}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(alone) == 1, F.get(alone, F.lit(0)))


def task_id_of(c: Column | str) -> Column:
    """The task's id, or null for "0", null, non-object or id-less task text."""
    return task_doc(c).getField("id")


def is_task_object(c: Column | str) -> Column:
    """True when the task text is a JSON object with a non-null id; never null."""
    return F.coalesce(task_id_of(c).isNotNull(), F.lit(False))


def is_blocked(c: Column | str) -> Column:
    """The service's marker for a task hidden from the caller."""
    return F.coalesce(_col(c) == F.lit("0"), F.lit(False))
