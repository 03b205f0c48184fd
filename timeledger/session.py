"""Shared storage for checkpoints and job outputs.

Lineage is cut with reliable checkpoints, and jobs write their tables, under
the folder the cluster names in ``spark.checkpoint.dir``. Only when that is
unset and Spark runs in local mode (tests, a laptop) is a fresh folder made
for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs when unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) must name the folder in their settings.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from None
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="timeledger-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared folder for one job run's outputs."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, "runs", *parts, uuid.uuid4().hex])


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

