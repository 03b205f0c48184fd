"""Contiguous shards of nearly equal byte size.

Rows are put in a global order, and every partition reports one total, so a
row's place in the byte stream is its partition's offset plus the running sum
within the partition. The stream is then cut at equal targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.session import reliable_checkpoint


def balanced_shards(df: DataFrame, size: str, order_by: Sequence[str], n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to n_shards-1) and ``slot`` (gapless from 0 in each shard).

    Shards follow ``order_by`` and hold consecutive rows. A row goes to the
    shard in whose share of all bytes its middle byte falls, so each shard is
    within one row's size of the target. Null and negative sizes count as 0.
    If all sizes are 0, every row goes to shard 0. Rows equal in ``order_by``
    keep one order for the whole run; pass columns that tell them apart to
    make it repeatable. Columns named ``shard`` and ``slot`` are replaced.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.drop("shard", "slot").withColumn("_size", F.greatest(F.coalesce(F.col(size).cast("bigint"), F.lit(0)), F.lit(0)))
    ordered = rows.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    placed = reliable_checkpoint(
        ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"))
    )
    totals = placed.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.sum("_bytes").over(everything).alias("_all_bytes"),
    )
    running = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_bytes_before") + F.coalesce(F.sum("_size").over(running), F.lit(0)) + F.col("_size") / 2
    share = F.when(F.col("_all_bytes") > 0, F.floor(middle * n_shards / F.col("_all_bytes"))).otherwise(0)
    cut = placed.join(F.broadcast(offsets), "_part").withColumn("shard", F.least(share, F.lit(n_shards - 1)).cast("int"))

    # A shard's rows are consecutive, so a row's slot follows from the counts of its shard in earlier partitions.
    counts = cut.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    within = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part", "shard").orderBy("_at"))
    return (
        cut.withColumn("_place", place)
        .join(F.broadcast(starts), ["shard", "_part"])
        .withColumn("slot", F.col("_before") + F.col("_place") - 1)
        .select(*[c for c in rows.columns if c != "_size"], "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``, rows in slot order."""
    shards = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    shards.write.partitionBy("shard").parquet(path)
