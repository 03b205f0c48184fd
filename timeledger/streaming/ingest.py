"""Continuous ingestion of saved time-entry responses, and merging them into entries.

Responses are read as a file stream; the checkpoint folder holds the progress.
Landing lists every processed response in a ledger, so one that is delivered
twice, or again after a failure, loads once, without state that grows for ever.
Merging needs no ledger: an entry version that is not newer than the stored one
changes nothing, so a batch that is run again has no effect.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from timeledger.operators.responses import parse_responses, response_candidates
from timeledger.plans.jobs import land_responses, merge_candidates
from timeledger.sources.versioned import write_part

RESPONSES_SCHEMA = (
    "response_id BIGINT, team_id STRING, query STRING, fetched_at TIMESTAMP, status INT, body STRING"
)


def response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved responses under ``path`` as a stream, with an explicit schema."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _started(stream: DataFrame, each_batch, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_response_ingest(
    responses: DataFrame, landed_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start landing a response stream; with ``available_now`` it stops once caught up."""

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        land_responses(batch, landed_dir, quarantine_dir, name="batch")

    return _started(responses, land_batch, checkpoint_dir, available_now)


def start_entry_merge(
    responses: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start merging a response stream into the stored entries, batch by batch.

    Each batch rewrites only the buckets that its entries change, and is visible
    to readers as soon as it is merged. Bad responses go to the quarantine.
    """
    # The checkpoint folder tells queries apart that share a quarantine, and stays the same after a restart.
    query = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_responses(batch)
        write_part(bad, quarantine_dir, "batch", f"{query}-{batch_id}")
        merge_candidates(response_candidates(good), table_dir)

    return _started(responses, merge_batch, checkpoint_dir, available_now)
