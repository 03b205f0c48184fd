"""Each user's hours per local day, kept current while saved entries stream in.

A later version of an entry must replace the earlier one, not add to it, so
the running total cannot be a plain streaming sum. The newest version of every
entry is kept in a stored table under the checkpoint folder. Each micro-batch
merges its rows into that table, which tells what became of the entries it
holds, and adds one small part of differences: old contributions taken off,
new ones added. The daily totals are the sum of these parts. Nothing is dropped
as late: an entry fetched weeks after its start still moves its contribution.

Parts carry the number of the table's version that they lead to. A batch that
was stopped anywhere is merged again, without effect, and the next part makes
up for what was not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timeledger.functions.parsing import int_text
from timeledger.functions.timeutil import local_date_of_ms
from timeledger.operators.versions import ENTRY_VERSION_ORDER
from timeledger.sources.merged_table import changes_between, merge_rows
from timeledger.sources.versioned import committed_versions, read_parts, write_part

TIME_ENTRIES_SCHEMA = (
    "id STRING, task STRING, description STRING, start STRING, `end` STRING, duration STRING, "
    "user STRUCT<id: STRING, username: STRING>, billable BOOLEAN, at STRING, team_id STRING, "
    "fetched_at TIMESTAMP, response_id BIGINT, entry_pos INT"
)
STATE_SCHEMA = "id STRING, fetched_at TIMESTAMP, response_id BIGINT, entry_pos INT, user_id STRING, local_date DATE, duration_ms BIGINT"
DELTA_SCHEMA = "user_id STRING, local_date DATE, delta_ms BIGINT, delta_n BIGINT"


def entry_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved entry rows under ``path`` as a stream, with an explicit schema."""
    reader = spark.readStream.schema(TIME_ENTRIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_daily_user_hours(
    entries: DataFrame, tz: str, deltas_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining per-user daily totals from an entry stream.

    ``checkpoint_dir`` holds the stream's progress and the entries' newest
    versions; ``deltas_dir`` receives the differences.
    """
    state_dir = f"{checkpoint_dir.rstrip('/')}/entries"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = int_text("start")
        versions = batch.select(
            "id", *ENTRY_VERSION_ORDER, F.col("user.id").alias("user_id"), local_date_of_ms(start, tz).alias("local_date"), int_text("duration").alias("duration_ms")
        )
        now = merge_rows(versions, state_dir, STATE_SCHEMA, "id", ENTRY_VERSION_ORDER)
        before = (committed_versions(spark, deltas_dir) or [0])[-1]
        counted = changes_between(spark, state_dir, STATE_SCHEMA, before, now).dropna(subset=["user_id", "local_date", "duration_ms"])
        deltas = counted.groupBy("user_id", "local_date").agg(F.sum(F.col("sign") * F.col("duration_ms")).alias("delta_ms"), F.sum("sign").alias("delta_n"))
        write_part(deltas, deltas_dir, "v", str(now))

    writer = entries.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_user_hours(spark: SparkSession, deltas_dir: str) -> DataFrame:
    """The current totals: differences summed per user and local day; emptied days disappear."""
    totals = read_parts(spark, deltas_dir, "v", DELTA_SCHEMA).groupBy("user_id", "local_date").agg(
        F.sum("delta_ms").alias("total_ms"), F.sum("delta_n").alias("n_entries")
    )
    return totals.where(F.col("n_entries") > 0).select("user_id", "local_date", "total_ms", "n_entries")
