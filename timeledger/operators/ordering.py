"""A global, gap-free row position in sort order, without a single-partition window.

Rows are range-partitioned on the sort keys and sorted within partitions; the
row's index within its partition comes from ``monotonically_increasing_id``
(whose low 33 bits count rows within a partition), and each partition's offset
is the running sum of the partition sizes, a table with one row per partition.
The partitioned rows are checkpointed first so that both uses see the same
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.session import reliable_checkpoint


def with_global_position(df: DataFrame, order_by: Sequence[str], name: str = "pos") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order_by`` order, over all partitions."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    tagged = reliable_checkpoint(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(name, (F.col("_offset") + in_part + 1).cast("bigint")).drop(
        "_part", "_row_id", "_offset"
    )
