"""Readers for responses saved from the service's JSON API.

The time-entry and roster responses are documents with a top-level array
(``{"data": [...]}`` and ``{"teams": [...]}``); task lookups are one document
each, or a snapshot mapping requested id to document. Schemas are explicit and
every leaf id or epoch value is read as text, so "5" and 5 are both accepted.
One multi-line document is parsed by one task; JSON Lines input (one document
per line, as the snapshots are written) parallelises by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.sources.snapshots import TASK_DOC_SCHEMA

ENTRY_ELEMENT = (
    "STRUCT<id: STRING, task: STRING, description: STRING, start: STRING, `end`: STRING, duration: STRING, "
    "user: STRUCT<id: STRING, username: STRING>, billable: BOOLEAN, at: STRING>"
)
ENTRIES_DOCUMENT_SCHEMA = f"data ARRAY<{ENTRY_ELEMENT}>"
TEAMS_DOCUMENT_SCHEMA = (
    "teams ARRAY<STRUCT<id: STRING, name: STRING, members: ARRAY<STRUCT<user: STRUCT<id: STRING, "
    "username: STRING, email: STRING, role: INT>>>>>"
)
TASK_DOCUMENT_SCHEMA = (
    "id STRING, name STRING, list STRUCT<id: STRING, name: STRING>, folder STRUCT<id: STRING, name: STRING>, "
    "space STRUCT<id: STRING>, err STRING, ECODE STRING"
)


def _reader(spark: SparkSession, schema: str, multi_line: bool):
    return spark.read.schema(schema).option("multiLine", multi_line).option("mode", "PERMISSIVE")


def scan_time_entries(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """One row per element of every document's ``data`` array, with its file and position.

    The task is kept as raw JSON text (an object, or "0" for a hidden task).
    """
    docs = _reader(spark, ENTRIES_DOCUMENT_SCHEMA, multi_line).json(path)
    docs = docs.select(F.input_file_name().alias("source_file"), "data")
    rows = docs.select("source_file", F.posexplode("data").alias("entry_pos", "e"))
    return rows.select(
        "source_file",
        F.col("entry_pos").cast("int"),
        *[F.col(f"e.{c}").alias(c) for c in ("id", "task", "description", "start", "end", "duration", "user", "billable", "at")],
    )


def scan_teams(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """One row per team of the roster response, with its position (team_pos) from 0."""
    docs = _reader(spark, TEAMS_DOCUMENT_SCHEMA, multi_line).json(path)
    teams = docs.select(F.posexplode("teams").alias("team_pos", "t"))
    return teams.select(
        F.col("t.id").alias("team_id"),
        F.col("team_pos").cast("int"),
        F.col("t.name").alias("team_name"),
        F.coalesce(F.col("t.members"), F.array().cast(teams.schema["t"].dataType["members"].dataType)).alias("members"),
    )


def scan_tasks(spark: SparkSession, path: str, layout: str = "documents", multi_line: bool = True) -> DataFrame:
    """Task lookups as rows (lookup_id, id, name, list, folder, space, err, ecode).

    ``layout='documents'``: one task document per file or line, requested by its own id.
    ``layout='snapshot'``: documents mapping requested id to task document.
    With ``multi_line`` each file is one document; otherwise each line is one.
    """
    if layout == "snapshot":
        text = spark.read.text(path, wholetext=multi_line)
        entries = text.select(F.explode(F.from_json("value", f"MAP<STRING, {TASK_DOC_SCHEMA}>")).alias("lookup_id", "d"))
        return entries.select(
            "lookup_id", F.col("d.id").alias("id"), F.col("d.name").alias("name"),
            F.col("d.list").alias("list"), F.struct(F.col("d.folder.id").alias("id"), F.lit(None).cast("string").alias("name")).alias("folder"),
            F.col("d.space").alias("space"), F.lit(None).cast("string").alias("err"), F.lit(None).cast("string").alias("ecode"),
        )
    docs = _reader(spark, TASK_DOCUMENT_SCHEMA, multi_line).json(path)
    return docs.select(
        F.col("id").alias("lookup_id"), "id", "name", "list", "folder", "space", "err", F.col("ECODE").alias("ecode")
    )
