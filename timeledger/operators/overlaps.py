"""Overlapping time entries of one user, a sign of double-logged time.

A self-join on the user alone would compare every two entries of a heavy user.
Instead intervals are cut into time buckets and entry B is joined to entry A
on (user, level, bucket of B's start) for the buckets A's interval covers. Two
intervals overlap exactly when the later-starting one starts inside the other,
so every overlapping pair is found once, from the entry that starts first
(ties broken by id), and entries far apart in time are never compared.

Bucket widths adapt twice:

* per user, the finest width is chosen so that a bucket holds about
  ``TARGET_PER_BUCKET`` of that user's entries on average (between one second
  and one hour), so a user logging a large share of all entries is spread over
  many more buckets than a light user;
* per entry, widths grow geometrically by level (x32), and each interval uses
  the finest level at which it spans at most ``MAX_SPAN`` buckets, so no entry
  is copied more than ``MAX_SPAN`` times however long it is. Starts are copied
  once per level in use (usually one or two).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.functions.parsing import int_text
from timeledger.operators.joins import bounded_broadcast
from timeledger.session import reliable_checkpoint

MIN_BUCKET_MS = 1_000
MAX_BUCKET_MS = 3_600_000
TARGET_PER_BUCKET = 16
LEVEL_FACTOR = 32
MAX_SPAN = 64
MAX_LEVEL = 10


def _width(level):
    """Bucket width in ms at ``level``, as a double so coarse levels never overflow."""
    return F.col("_base_ms") * F.pow(F.lit(LEVEL_FACTOR), level)


def _span(level):
    """Number of buckets of ``level`` that the interval [s, e) touches."""
    return F.floor((F.col("e") - 1) / _width(level)) - F.floor(F.col("s") / _width(level)) + 1


def overlapping_user_entries(current: DataFrame) -> DataFrame:
    """Every unordered pair of one user's current entries whose intervals overlap, with the overlap length."""
    intervals = current.select(
        F.col("id").alias("time_id"),
        F.col("user.id").alias("user_id"),
        int_text("start").alias("s"),
        int_text("duration").alias("d"),
    ).where(F.col("user_id").isNotNull() & F.col("s").isNotNull() & (F.col("d") > 0))
    intervals = intervals.withColumn("e", F.try_add(F.col("s"), F.col("d"))).where(F.col("e").isNotNull())
    # Read several times below (per-user density, levels in use, both join sides): materialise once.
    intervals = reliable_checkpoint(intervals)

    # Per-user base width from the user's own density; one row per user, so it is broadcast.
    per_user = intervals.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("s").alias("_first"), F.max("e").alias("_last")
    )
    density_width = F.floor((F.col("_last").cast("double") - F.col("_first")) * TARGET_PER_BUCKET / F.col("_n"))
    per_user = per_user.select(
        F.col("user_id").alias("_uid"),
        F.least(F.lit(MAX_BUCKET_MS), F.greatest(F.lit(MIN_BUCKET_MS), density_width)).cast("bigint").alias("_base_ms"),
    )
    per_user = bounded_broadcast(per_user)
    intervals = intervals.join(per_user, F.col("user_id") == F.col("_uid")).drop("_uid")

    levels = F.filter(F.sequence(F.lit(0), F.lit(MAX_LEVEL)), lambda k: _span(k) <= MAX_SPAN)
    first = intervals.withColumn("level", F.array_min(levels))
    width = _width(F.col("level"))
    first = first.select(
        "user_id",
        "level",
        F.col("time_id").alias("a_id"),
        F.col("s").alias("a_s"),
        F.col("e").alias("a_e"),
        F.explode(F.sequence(F.floor(F.col("s") / width), F.floor((F.col("e") - 1) / width))).alias("bucket"),
    )
    used = [r["level"] for r in first.select("level").distinct().collect()]
    second = intervals.select(
        F.col("user_id").alias("_user"),
        F.col("time_id").alias("b_id"),
        F.col("s").alias("b_s"),
        F.col("e").alias("b_e"),
        "_base_ms",
        F.explode(F.array(*[F.lit(k) for k in used] or [F.lit(0)])).alias("_level"),
    ).withColumn("_bucket", F.floor(F.col("b_s") / _width(F.col("_level")))).drop("_base_ms")
    cond = (
        (F.col("user_id") == F.col("_user"))
        & (F.col("level") == F.col("_level"))
        & (F.col("bucket") == F.col("_bucket"))
        & (F.col("b_s") < F.col("a_e"))
        & ((F.col("b_s") > F.col("a_s")) | ((F.col("b_s") == F.col("a_s")) & (F.col("b_id") > F.col("a_id"))))
    )
    pairs = first.join(second, cond)
    overlap = F.least("a_e", "b_e") - F.col("b_s")
    return pairs.select(
        "user_id",
        F.least("a_id", "b_id").alias("time_id_a"),
        F.greatest("a_id", "b_id").alias("time_id_b"),
        overlap.cast("bigint").alias("overlap_ms"),
    )
