"""A Merkle manifest of a table: digests that prove single rows against one root.

The rows of each group are the leaves of a tree in which every 16 consecutive
nodes have one parent; the roots of all groups are the leaves of a last tree.
An aligned builder takes 256 consecutive leaves and appends its nodes in the
order in which they are complete: 16 leaves, their parent, the next 16 leaves,
and so on, its own root last. That root is a leaf of the builder one storey up.
Since the size of every finished subtree is known, a node's place in the log
follows from its number alone, and a proof reads its siblings from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.llm.columns import stored

#: Nodes with one parent, and leaves of one builder (two levels of parents).
ARITY = 16
SPAN = ARITY * ARITY

NO_LEVELS = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hexadecimal text."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its number of bytes, a colon and its text, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to, given the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, level by level from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def merkle_proofs(rows: DataFrame, by: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, an array of (before, after) siblings for each level.

    ``leaf`` names the column with each row's digest. The rows of a group in
    ``by`` (null is a group of its own) are leaves in the order of ``order``,
    nulls first; equal rows stand in the order of their digests. Groups are
    ordered by their text in bytes, null first. A group of one row has the leaf
    itself as its subroot. Columns with the names of new ones are replaced. An
    empty table gives no rows. The columns go through several shuffles, so pass
    only those that are needed.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    group = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    leaves = rows.select(
        group.alias("tree"), F.col(leaf).alias("digest"), F.struct(*[F.col(c).alias(f"order{i}") for i, c in enumerate([*order, leaf])]).alias("key"),
        F.struct(*kept).alias("row"),
    )
    groups = _grown(_numbered(leaves))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.element_at("nodes", -1).alias("digest"), F.struct("tree").alias("key"), F.struct("tree").alias("row"))
    whole = _grown(_numbered(subroots))

    no_levels = F.array().cast(NO_LEVELS)
    top = whole[-1].select("tree", F.lit(0).cast("bigint").alias("at"), no_levels.alias("proof"), F.struct(F.element_at("nodes", -1).alias("root")).alias("ends"))
    tops = _climbed(whole, top).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("bigint").alias("at"), "proof", F.struct(F.col("digest").alias("subroot"), F.col("ends.root").alias("root")).alias("ends")
    )
    return _climbed(groups, tops).select("row.*", "ends.*", "proof")


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place ``at`` in their tree, from 0, and the tree's ``size``.

    The rows are put in order over all partitions, so a tree of any size is
    spread out; only one count per tree and partition is summed up.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = leaves.repartitionByRange(parts, "tree", "key").sortWithinPartitions("tree", "key")
    placed = stored(ordered.select("tree", "digest", "row", F.monotonically_increasing_id().alias("at")), "manifest-leaves")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(shifts, ["tree", "part"]).select("tree", "size", (F.col("at") + F.col("shift")).alias("at"), "digest", "row")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all storeys over numbered leaves, up to the one in which every tree has one builder."""
    logs = [_log(leaves)]
    widest = logs[0].agg(F.max("size")).first()[0] or 0
    while widest > SPAN:
        above = logs[-1].select("tree", F.ceil(F.col("size") / SPAN).alias("size"), "at", F.element_at("nodes", -1).alias("digest"), F.lit(None).cast("string").alias("row"))
        logs.append(_log(above))
        widest = -(-widest // SPAN)
    return logs


def _log(leaves: DataFrame) -> DataFrame:
    """One row per builder: its leaves in order, and its ``nodes`` in the order in which they are complete.

    A tree stops growing when one node is left, but a builder that has others
    beside it always adds two levels, also over a single leaf.
    """
    in_order = F.array_sort(F.collect_list(F.struct("at", "digest", "row")), lambda a, b: (a["at"] - b["at"]).cast("int"))
    built = leaves.groupBy("tree", "size", F.floor(F.col("at") / SPAN).alias("builder")).agg(in_order.alias("leaves"))
    digests = F.transform("leaves", lambda x: x["digest"])
    built = built.select("tree", "size", F.col("builder").alias("at"), "leaves", digests.alias("digests"))

    def run(i: Column) -> Column:
        nodes = F.slice("digests", i * ARITY + 1, ARITY)
        return F.concat(nodes, F.array(digest(F.array_join(nodes, ""))))

    runs = F.flatten(F.transform(F.sequence(F.lit(0), _runs() - 1), run))
    built = built.withColumn("nodes", F.when(F.col("size") == 1, F.col("digests")).otherwise(runs))
    top = F.array(digest(F.array_join(_parents(), "")))
    return stored(built.select("tree", "size", "at", "leaves", F.when(F.col("size") > ARITY, F.concat("nodes", top)).otherwise(F.col("nodes")).alias("nodes")), "manifest-log")


def _runs() -> Column:
    """How many parents a builder's leaves have."""
    return F.ceil(F.size("leaves") / ARITY).cast("int")


def _parents() -> Column:
    """The parents of a builder's leaves: each follows its own leaves and those of all earlier runs with their parents."""
    n = F.size("leaves")
    return F.transform(F.sequence(F.lit(1), _runs()), lambda i: F.element_at("nodes", F.least(i * (ARITY + 1), n + i)))


def _climbed(logs: list[DataFrame], top: DataFrame) -> DataFrame:
    """The leaves of the lowest storey with their proofs, from the top storey down.

    ``top`` has the proof of each tree's root, and ``ends``, which goes to all leaves.
    """
    for log in reversed(logs):
        above = top.select("tree", "at", F.col("proof").alias("above"), "ends")
        found = log.withColumn("parents", F.when(F.col("size") > ARITY, _parents())).join(above, ["tree", "at"])

        def climb(x: Column, i: Column) -> Column:
            run, place = F.floor(i / ARITY).cast("int"), i % ARITY
            own = F.least(F.lit(ARITY), F.size("leaves") - run * ARITY)
            start = run * (ARITY + 1) + 1
            first = _level("nodes", start, place, own)
            second = _level("parents", F.lit(1), run, F.size("parents"))
            levels = F.when(F.col("size") == 1, F.array().cast(NO_LEVELS)).when(F.col("size") <= ARITY, F.array(first)).otherwise(F.array(first, second))
            return F.struct(x["at"].alias("at"), x["digest"].alias("digest"), x["row"].alias("row"), F.concat(levels, F.col("above")).alias("proof"))

        top = found.select("tree", "ends", F.inline(F.transform("leaves", climb)))
    return top


def _level(nodes: str, start: Column, place: Column, count: Column) -> Column:
    """The siblings before and after the node at ``place`` among ``count`` nodes from ``start`` on."""
    return F.struct(
        F.array_join(F.slice(nodes, start, place), "").alias("before"),
        F.array_join(F.slice(nodes, start + place + 1, count - place - 1), "").alias("after"),
    )
