"""Text rendering: summary lines, report file names and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_right(c: Column | str, width: int) -> Column:
    """Pad with spaces on the right to ``width`` characters, never cutting longer text."""
    c = _col(c)
    return F.when(F.length(c) < width, F.rpad(c, width, " ")).otherwise(c)


def pad_left(c: Column | str, width: int) -> Column:
    """Right-align in ``width`` characters, never cutting longer text."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, " ")).otherwise(c)


def fixed(c: Column | str, decimals: int) -> Column:
    """A double with ``decimals`` digits, correctly rounded half-to-even; 'nan' for null."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.coalesce(F.call_function("format_number", _col(c), F.lit(pattern)), F.lit("nan"))


def summary_line(list_name: Column | str, hours: Column | str, share: Column | str) -> Column:
    """'### <project padded to 20> | <hours 4.1> hrs | <percent 6.2>%' as the report prints it."""
    pct = F.concat(fixed(_col(share) * F.lit(100.0), 2), F.lit("%"))
    return F.concat(
        F.lit("### "),
        pad_right(list_name, 20),
        F.lit(" | "),
        pad_left(fixed(hours, 1), 4),
        F.lit(" hrs | "),
        pad_left(pct, 6),
    )


def report_file_name(user_name: Column | str, kind: Column, start_label: Column | str, end_label: Column | str) -> Column:
    """'<user> - <kind> <start> - <end>.csv', the user name inserted unchanged; labels given as text are taken as they are."""
    return F.concat(_col(user_name), F.lit(" - "), kind, F.lit(" "), F.lit(start_label), F.lit(" - "), F.lit(end_label), F.lit(".csv"))


def task_file_kind(lang: Column | str) -> Column:
    """The task report's word in the file name: 'tarefas' in Portuguese, 'tasks' in English."""
    return F.when(_col(lang) == "en", F.lit("tasks")).otherwise(F.lit("tarefas"))


def csv_field(c: Column | str) -> Column:
    """A CSV field: quoted with '"' and inner quotes doubled when it holds a comma,
    quote, tab or line break; otherwise written unchanged. Null is the empty field."""
    c = _col(c)
    needs_quotes = c.rlike('[,"\t\n\r]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))


def csv_line(*fields: Column) -> Column:
    """One CSV line from fields, each quoted only when needed."""
    return F.concat_ws(",", *[csv_field(f) for f in fields])
