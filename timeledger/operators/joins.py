"""Join helpers: checked broadcasts and skew-safe joins on a possibly hot key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from timeledger.session import reliable_checkpoint

# Largest side, in rows and in bytes of its values, that is broadcast by an explicit hint.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 << 20

# A key is never hot below this many rows of the large side.
HOT_KEY_ROWS = 1_000_000

# Number of salts a hot key's rows are spread over.
SALTS = 64


def _is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` stays within both limits; no more than ``max_rows`` + 1 rows are measured."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{name}`") for name in df.columns])))
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return found["rows"] <= max_rows and found["bytes"] <= BROADCAST_BYTE_LIMIT


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven small by measuring it.

    Beyond the limits the side is returned as is, and the planner picks a
    shuffle join (adaptive execution may still convert it at run time).
    """
    return F.broadcast(df) if _is_small(df, max_rows) else df


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    extra: Column | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    hot_key_rows: int = HOT_KEY_ROWS,
    salts: int = SALTS,
) -> DataFrame:
    """Join ``big`` to ``small`` on big_key = small_key (plus an optional ``extra`` condition).

    A small side proven small by measuring is broadcast, which no key skew can
    hurt. Otherwise ``big`` is counted per key (one narrow, checkpointed row per
    key). A key is hot when it holds more than half of one shuffle partition's
    fair share of the rows, and at least ``hot_key_rows`` rows; there are at most
    2 x partitions such keys. Rows of hot keys are spread over ``salts`` salts on
    the big side and the matching small rows are copied once per salt, so no hot
    key lands in a single task. Other keys join as usual (salt 0). Rows of ``big``
    without a key match nothing, so they are spread too where they are many.
    """
    cond = F.col(big_key) == F.col(small_key)
    if extra is not None:
        cond = cond & extra
    if _is_small(small, max_broadcast_rows):
        return big.join(F.broadcast(small), cond, how)
    per_key = reliable_checkpoint(big.groupBy(big_key).count())
    total = per_key.agg(F.sum("count").alias("n")).first()["n"] or 0
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(hot_key_rows, total // (2 * partitions))
    hot = [r[big_key] for r in per_key.where(F.col("count") > threshold).select(big_key).collect()]
    if not hot:
        return big.join(small, cond, how)
    keys = [key for key in hot if key is not None]
    is_hot_big = F.col(big_key).isin(keys) | F.col(big_key).isNull()
    is_hot_small = F.col(small_key).isin(keys)
    # The salt is a hash of the row's own values, so a retried task rebuilds the same salts.
    hashable = [f.name for f in big.schema.fields if not isinstance(f.dataType, MapType)]
    salted_big = big.withColumn(
        "_salt", F.when(is_hot_big, F.pmod(F.xxhash64(*hashable), F.lit(salts))).otherwise(F.lit(0))
    )
    copies = F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_small_salt", F.explode(copies))
    joined = salted_big.join(salted_small, cond & (F.col("_salt") == F.col("_small_salt")), how)
    return joined.drop("_salt", "_small_salt")
