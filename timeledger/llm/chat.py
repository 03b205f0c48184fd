r"""Chat formatting that is certain to read back.

A conversation becomes one text, each turn as ``### role: text </turn>`` on its
own lines. The same rules that a reader follows are applied to every rendered
turn. A turn that doesn't read back as it was, or that holds a turn's mark, gets
its conflicting content escaped with backslashes, and then does: ``\``, ``/`` and
``#`` after a backslash stand for themselves, and so does ``:`` in a role. So no
mark stands in a text where one reads on, or stops, at the first mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "### ", ": ", " </turn>\n"
MARKS = "</turn>|### "
#: A rendered turn: its role without a bare colon, then its text.
TURN = r"\A### ((?:[^\\:]|\\[\s\S])*): ([\s\S]*)\z"


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\/:#])", "$1")


def _escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit(OPEN), F.lit("\\" + OPEN))


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, r" </turn>\n")
    return F.transform(
        F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda turn: F.struct(
            _unescaped(F.regexp_extract(turn, TURN, 1)).alias("role"), _unescaped(F.regexp_extract(turn, TURN, 2)).alias("text")
        ),
    )


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``formatted``, its text, and ``loss_spans``, where the ``learned`` role's texts lie in it.

    Spans are (start, length) in code points, from 0, and hold the texts as
    formatted, with their escapes. Null texts and roles are empty ones. Turns
    go by ``turn``, equal ones by role and text; repeated rows are kept. Rows
    without a conversation id form one conversation.
    """
    role_text, own_text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(conversation), F.col(turn).alias("_turn"), role_text.alias("_role"), own_text.alias("_text"))
    plain = rows.withColumn("_plain", _rendered(F.col("_role"), F.col("_text")))
    same = parse_turns(F.col("_plain")) == F.array(F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    same = same & ~F.col("_text").rlike(MARKS) & ~F.col("_role").rlike(MARKS)
    safe_role = F.when(same, F.col("_role")).otherwise(F.replace(_escaped(F.col("_role")), F.lit(":"), F.lit("\\:")))
    safe = plain.select(conversation, "_turn", "_role", "_text", safe_role.alias("_as_role"), F.when(same, F.col("_text")).otherwise(_escaped(F.col("_text"))).alias("_as_text"))
    shown = safe.withColumn("_shown", _rendered(F.col("_as_role"), F.col("_as_text")))

    order = Window.partitionBy(conversation).orderBy("_turn", "_role", "_text")
    earlier = F.coalesce(F.sum(F.char_length("_shown")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = earlier + F.char_length("_as_role") + len(OPEN) + len(MIDDLE)
    placed = shown.select(
        conversation,
        F.row_number().over(order).alias("_at"),
        "_shown",
        F.when(F.col("_role") == learned, F.struct(start.cast("bigint").alias("start"), F.char_length("_as_text").cast("bigint").alias("length"))).alias("_span"),
    )
    joined = placed.groupBy(conversation).agg(F.array_sort(F.collect_list(F.struct("_at", "_shown", "_span"))).alias("_turns"))
    return joined.select(
        conversation,
        F.array_join(F.transform("_turns", lambda t: t["_shown"]), "").alias("formatted"),
        F.filter(F.transform("_turns", lambda t: t["_span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, in order and without its escapes."""
    return F.array_join(F.transform(spans, lambda s: _unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")
