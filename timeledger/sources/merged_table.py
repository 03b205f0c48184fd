"""A stored table with one row per id, kept current by merges that rewrite only what they touch.

Rows lie in buckets by the hash of their id. A merge writes new files for the
buckets in which a row really changes, and commits them as the next version;
all other buckets stay where an earlier version put them. Every version can
still be read afterwards, which tells what changed since any of them. Folding
writes all buckets anew as one version, under the number it had, so merges that
finish in the meantime stay on top of it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.operators.versions import latest_per_key
from timeledger.session import reliable_checkpoint
from timeledger.sources.versioned import commit_part, markers, part_path

BUCKETS = 16

_FOLDED = "-folded"


def bucket_of(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def latest_version(spark: SparkSession, base: str) -> int:
    """The number of the last committed version; 0 when there is none."""
    return max((_number(m["part"]) for m in markers(spark, base, "v")), default=0)


def _number(part: str) -> int:
    return int(part.removesuffix(_FOLDED))


def read_version(spark: SparkSession, base: str, schema: str, version: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
    """The table as it was at ``version`` (by default the last one), or only some of its buckets."""
    newest: dict[int, tuple[int, str]] = {}
    for marker in markers(spark, base, "v"):
        at = (_number(marker["part"]), marker["part"])
        if version is None or at[0] <= version:
            newest |= {b: max(at, newest.get(b, at)) for b in marker["buckets"]}
    paths = [f"{part_path(base, 'v', part)}/bucket={b}" for b, (_, part) in sorted(newest.items()) if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def buckets_changed_since(spark: SparkSession, base: str, version: int) -> set[int]:
    """Buckets that a merge after ``version`` has rewritten."""
    return {b for m in markers(spark, base, "v") if m["part"].isdigit() and int(m["part"]) > version for b in m["buckets"]}


def changes_between(spark: SparkSession, base: str, schema: str, before: int, now: int) -> DataFrame:
    """Rows that version ``before`` had and ``now`` hasn't, with ``sign`` -1, and new ones with 1; only rewritten buckets are read."""
    buckets = buckets_changed_since(spark, base, before)
    old, new = (read_version(spark, base, schema, version, buckets) for version in (before, now))
    counted = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    return counted.groupBy(*old.columns).agg(F.sum("sign").alias("sign")).where("sign <> 0")


def merge_rows(incoming: DataFrame, base: str, schema: str, key: str, order: Sequence[str], n_buckets: int = BUCKETS) -> int:
    """Merge ``incoming`` into the table and return the new version's number.

    For each ``key`` the row that is greatest in ``order`` stays. Rows that are
    not newer than the stored ones change nothing, so merging the same rows
    again, or in another order, is harmless; the new version then holds no
    bucket. The number of buckets is fixed by the first merge.
    """
    spark = incoming.sparkSession
    known = markers(spark, base, "v")
    version = max((_number(m["part"]) for m in known), default=0) + 1
    n_buckets = next((m["n_buckets"] for m in known if m["n_buckets"]), n_buckets)
    newest_first = [F.col(c).desc() for c in order]
    if not known:
        newest = latest_per_key(incoming, [key], newest_first).withColumn("bucket", bucket_of(key, n_buckets))
    else:
        # Stored rows compete by their order alone, and win against equal ones.
        stored = read_version(spark, base, schema).select(key, *order, F.lit(True).alias("_stored"))
        rivals = incoming.withColumn("_stored", F.lit(False)).unionByName(stored, allowMissingColumns=True)
        winners = latest_per_key(rivals, [key], [*newest_first, F.col("_stored").desc()]).where(~F.col("_stored")).drop("_stored")
        newest = reliable_checkpoint(winners.withColumn("bucket", bucket_of(key, n_buckets)))
        touched = _distinct_buckets(newest)
        if not touched:
            commit_part(spark, base, "v", str(version), n_buckets=n_buckets)
            return version
        replaced = newest.select(F.col(key).alias("_key"))
        kept = read_version(spark, base, schema, buckets=touched).join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
        newest = newest.unionByName(kept.withColumn("bucket", bucket_of(key, n_buckets)))
    _write(newest, base, str(version), n_buckets)
    return version


def fold_versions(spark: SparkSession, base: str, schema: str, key: str) -> int:
    """Write the whole table as one version in place of all earlier ones; return its number."""
    known = markers(spark, base, "v")
    version = max((_number(m["part"]) for m in known), default=0)
    if known and not any(m["part"] == f"{version}{_FOLDED}" for m in known):
        n_buckets = next(m["n_buckets"] for m in known if m["n_buckets"])
        whole = read_version(spark, base, schema, version).withColumn("bucket", bucket_of(key, n_buckets))
        # The files that are read hold one bucket each, so no row has to move to another task.
        _write_buckets(whole, base, f"{version}{_FOLDED}", n_buckets)
    return version


def _distinct_buckets(rows: DataFrame) -> list[int]:
    return [r["bucket"] for r in rows.select("bucket").distinct().collect()]


def _write(rows: DataFrame, base: str, part: str, n_buckets: int) -> None:
    _write_buckets(rows.repartition(n_buckets, "bucket"), base, part, n_buckets)


def _write_buckets(rows: DataFrame, base: str, part: str, n_buckets: int) -> None:
    path = part_path(base, "v", part)
    rows.write.mode("overwrite").partitionBy("bucket").parquet(path)
    spark = rows.sparkSession
    written = _distinct_buckets(spark.read.schema("bucket INT").parquet(path))
    commit_part(spark, base, "v", part, buckets=written, n_buckets=n_buckets)
