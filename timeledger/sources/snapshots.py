"""JSON snapshots of a report run's roster, selected entries and looked-up task documents.

The entries snapshot holds documents of the response's own form,
``{"data": [entry, ...]}``; the tasks snapshot holds JSON maps from requested id
to task document. Each is written as JSON Lines, one document per bucket of at
most ``rows_per_document`` rows, so no document (and no task writing it) grows
with the data. Writing replaces the previous snapshot; an empty selection
writes an empty snapshot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeledger.session import reliable_checkpoint

ENTRY_FIELDS = ["id", "task", "description", "start", "end", "duration", "user"]

ENTRIES_SNAPSHOT_SCHEMA = (
    "data ARRAY<STRUCT<id: STRING, task: STRING, description: STRING, start: STRING, `end`: STRING, "
    "duration: STRING, user: STRUCT<id: STRING, username: STRING>>>"
)

TASK_DOC_SCHEMA = (
    "STRUCT<id: STRING, name: STRING, list: STRUCT<id: STRING, name: STRING>, folder: STRUCT<id: STRING>, space: STRUCT<id: STRING>>"
)

DEFAULT_ROWS_PER_DOCUMENT = 50_000


def _buckets(df: DataFrame, key: str, rows_per_document: int) -> tuple[DataFrame, int]:
    """Tag rows with a document key: a hash bucket of about ``rows_per_document`` rows,
    split further by row number within the bucket so no document exceeds the bound.
    The rows are materialised first, as counting them would otherwise compute them twice."""
    df = reliable_checkpoint(df)
    n = df.count()
    n_buckets = max(1, math.ceil(n / rows_per_document))
    hashed = df.withColumn("_hash_bucket", F.pmod(F.xxhash64(key), F.lit(n_buckets)))
    within = F.row_number().over(Window.partitionBy("_hash_bucket").orderBy(key)) - 1
    tagged = hashed.withColumn(
        "_bucket", F.struct("_hash_bucket", F.floor(within / F.lit(rows_per_document)).alias("_part"))
    )
    return tagged.drop("_hash_bucket"), n_buckets


def write_entries_snapshot(selected: DataFrame, path: str, rows_per_document: int = DEFAULT_ROWS_PER_DOCUMENT) -> None:
    """Save entries (blocked ones included) as ``{"data": [...]}`` documents, replacing ``path``."""
    rows = selected.select(*ENTRY_FIELDS)
    bucketed, n_buckets = _buckets(rows, "id", rows_per_document)
    docs = bucketed.groupBy("_bucket").agg(
        F.sort_array(F.collect_list(F.struct(*ENTRY_FIELDS))).alias("data")
    )
    lines = docs.select(F.to_json(F.struct("data")).alias("value"))
    lines.repartition(n_buckets).write.mode("overwrite").text(path)


def read_entries_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot read back, one row per entry, task kept as its raw text."""
    docs = spark.read.schema(ENTRIES_SNAPSHOT_SCHEMA).json(path)
    return docs.select(F.explode("data").alias("e")).select(
        *[F.col(f"e.{c}").alias(c) for c in ENTRY_FIELDS]
    )


def write_roster_snapshot(teams: DataFrame, path: str) -> None:
    """Save all teams, in their order and with their members, as one ``{"teams": [...]}`` document, replacing ``path``.

    A roster doesn't grow with the entries, so it stays the single document that the service returns.
    """
    team = F.struct("team_pos", F.col("team_id").alias("id"), F.col("team_name").alias("name"), "members")
    ordered = F.transform(F.array_sort(F.collect_list(team)), lambda t: t.dropFields("team_pos"))
    teams.agg(ordered.alias("teams")).select(F.to_json(F.struct("teams")).alias("value")).coalesce(1).write.mode("overwrite").text(path)


def write_tasks_snapshot(lookups: DataFrame, path: str, rows_per_document: int = DEFAULT_ROWS_PER_DOCUMENT) -> None:
    """Save looked-up documents as JSON maps from requested id to document, replacing ``path``."""
    docs = lookups.select(
        "lookup_id",
        F.struct(
            F.col("id"),
            F.col("name"),
            F.struct(F.col("list_id").alias("id"), F.col("list_name").alias("name")).alias("list"),
            F.struct(F.col("folder_id").alias("id")).alias("folder"),
            F.struct(F.col("space_id").alias("id")).alias("space"),
        ).alias("doc"),
    )
    bucketed, n_buckets = _buckets(docs, "lookup_id", rows_per_document)
    maps = bucketed.groupBy("_bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("lookup_id", "doc"))).alias("m")
    )
    maps.select(F.to_json("m").alias("value")).repartition(n_buckets).write.mode("overwrite").text(path)


def read_tasks_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The tasks snapshot read back, one row per requested id."""
    lines = spark.read.text(path)
    parsed = lines.select(F.explode(F.from_json("value", f"MAP<STRING, {TASK_DOC_SCHEMA}>")).alias("lookup_id", "d"))
    return parsed.select(
        "lookup_id",
        F.col("d.id").alias("id"),
        F.col("d.list.id").alias("list_id"),
        F.col("d.list.name").alias("list_name"),
        F.col("d.folder.id").alias("folder_id"),
        F.col("d.space.id").alias("space_id"),
    )
