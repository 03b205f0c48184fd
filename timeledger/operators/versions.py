"""Latest-version selection.

Weekly fetches overlap, so one entry id is saved many times, sometimes edited,
and whole responses were saved twice. The current version of an entry is its
row with the latest fetched_at, ties going to the larger response_id and then
the larger entry_pos.

The selection is a ``row_number() = 1`` filter over a window partitioned by the
key. Spark plans it with a partial group limit before the shuffle, so each map
task already drops superseded versions and the exchange carries roughly one row
per key and map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Newest first: the order that decides which saved version of an entry wins.
ENTRY_VERSION_ORDER = ("fetched_at", "response_id", "entry_pos")


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``newest_first`` order."""
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def entry_version_order() -> list[Column]:
    """Sort expressions putting an entry's newest saved version first."""
    return [F.col(c).desc() for c in ENTRY_VERSION_ORDER]


def current_time_entries(time_entries: DataFrame) -> DataFrame:
    """The latest saved version of every entry id; all columns unchanged."""
    return latest_per_key(time_entries, ["id"], entry_version_order())


def current_entries_where(time_entries: DataFrame, condition: Column) -> DataFrame:
    """Current entries whose current version satisfies ``condition``.

    The other rows take part only to outdate older versions, so of them just the
    id and the version are shuffled. A weekly report therefore shuffles the
    whole rows of its own period alone, not of the history; the result is the
    same as filtering ``current_time_entries``. Rows without an id are left out.
    """
    always = {"id", *ENTRY_VERSION_ORDER}
    marked = time_entries.where(F.col("id").isNotNull()).withColumn("_meets", F.coalesce(condition, F.lit(False)))
    slim = marked.select("_meets", *[F.col(c) if c in always else F.when(F.col("_meets"), F.col(c)).alias(c) for c in time_entries.columns])
    return current_time_entries(slim).where("_meets").drop("_meets")
