"""The saved tables, one Parquet dataset each under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(base_dir: str, name: str) -> str:
    """Path of the saved table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The saved table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
