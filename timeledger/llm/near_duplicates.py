"""Near-duplicate documents by tensored MinHash tables and exact confirmation.

A document is its set of five-word shingles. Two small collections of MinHash
keys are worked out for each set, and every pair of one key from each
collection is the key of a table: 14 keys from 28 MinHash values make 49 tables
of four values each.

Documents with equal sets are one node. In each bucket, every node is first
compared with the bucket's hub, the node that shares most buckets with others
and, of equals, the one whose shingles are most common.
Edited copies of one text are closest to that text, so this joins them without
pairing them all. Nodes that are still apart from others in a bucket are then
looked up by the rarest shingles of their sets: two sets that are alike enough
have one of these in common, however many nodes a bucket holds. All comparisons
use the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.llm.columns import column_of, steps_of, stored, with_arrow_columns
from timeledger.llm.components import components
from timeledger.llm.shingles import mixed, shingle_sets

SHINGLE = 5
#: Keys in each of the two collections, and MinHash values in a key.
KEYS, VALUES = 7, 2
#: Counters for how often shingles occur. Shingles that share one only look more frequent, which costs time but no links.
COUNTERS = 1 << 20
#: Equal MinHash values of 28 below which a node isn't compared with its hub; sets that are alike in 0.8 have fewer once in 10^5 pairs.
LEAST_EQUAL = 13
FACTORS = np.random.default_rng(7).integers(0, 2**63, 2 * KEYS * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _described(docs: DataFrame, text: str) -> DataFrame:
    """Each row's set size, two numbers that stand for its whole set, and its MinHash values."""
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_sum", T.LongType()), T.StructField("set_xor", T.LongType()), T.StructField("minima", T.ArrayType(T.LongType()))]

    def make():
        def step(batch: pa.RecordBatch):
            sizes, sums, xors, minima = [], [], [], []
            for run in steps_of(column_of(batch, text)):
                sets = shingle_sets(run, SHINGLE)
                count = np.array([len(s) for s in sets])
                filled = count > 0
                values = np.full((len(sets), len(FACTORS)), 2**64 - 1, dtype=np.uint64)
                ends = np.zeros((2, len(sets)), dtype=np.uint64)
                if filled.any():
                    every = np.concatenate(sets)
                    starts = (np.cumsum(count) - count)[filled]
                    for i, factor in enumerate(FACTORS):
                        values[filled, i] = np.minimum.reduceat(every * factor, starts)
                    ends[0, filled] = np.add.reduceat(every, starts)
                    ends[1, filled] = np.bitwise_xor.reduceat(mixed(every), starts)
                sizes.append(count)
                sums.append(ends[0].view(np.int64))
                xors.append(ends[1].view(np.int64))
                minima.append(values.view(np.int64).ravel())
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(FACTORS)
            return [
                pa.array(np.concatenate(sizes), type=pa.int64()), pa.array(np.concatenate(sums)), pa.array(np.concatenate(xors)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(minima))),
            ]
        return step

    return with_arrow_columns(docs, make, fields, drop=(text,))


def _node(docs: DataFrame, doc: str, text: str) -> Column:
    """The document's id where it is an integer, or else a number made of the id, or of the text where it has none."""
    whole = isinstance(docs.schema[doc].dataType, T.IntegralType)
    own = F.col(doc).cast("bigint") if whole else F.when(F.col(doc).isNotNull(), F.xxhash64(doc))
    return F.coalesce(own, F.xxhash64(F.lit("no id"), text))


def _entries(nodes: DataFrame) -> DataFrame:
    """(key, node) for every table."""
    def key(collection: int, i: int) -> Column:
        first = (collection * KEYS + i) * VALUES
        return F.xxhash64(F.lit(collection * KEYS + i), *[F.get("minima", F.lit(first + j)) for j in range(VALUES)])

    keyed = nodes.select("node", *[key(c, i).alias(f"k{c}_{i}") for c in range(2) for i in range(KEYS)])
    pairs = F.array(*[F.xxhash64(f"k0_{i}", f"k1_{j}") for i in range(KEYS) for j in range(KEYS)])
    return keyed.select("node", F.explode(pairs).alias("key"))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can be alike enough by their sizes and MinHash values."""
    about = nodes.select("node", "n_shingles", "minima")
    one = about.toDF("a", "size_a", "minima_a")
    two = about.toDF("b", "size_b", "minima_b")
    equal = F.size(F.filter(F.zip_with("minima_a", "minima_b", lambda x, y: x == y), lambda same: same))
    sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return pairs.join(one, "a").join(two, "b").filter(sizes).filter(equal >= LEAST_EQUAL).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")

    def make():
        def step(batch: pa.RecordBatch):
            found = []
            for run in steps_of(column_of(batch, "text_a")):
                at = len(found)
                for x, y in zip(shingle_sets(run, SHINGLE), shingle_sets(column_of(batch, "text_b").slice(at, len(run)), SHINGLE), strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    found.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            return [pa.array(found, type=pa.bool_())]
        return step

    compared = with_arrow_columns(both, make, [T.StructField("alike", T.BooleanType())], drop=("text_a", "text_b"))
    return stored(compared.filter("alike").select("a", "b").distinct(), "near-duplicate-links")


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How many sets hold the shingles of each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for run in steps_of(column_of(batch, "text")):
                every = np.concatenate(shingle_sets(run, SHINGLE))
                total += np.bincount((every % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter BIGINT, n BIGINT").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(COUNTERS, dtype=np.int64)
    frequencies[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return frequencies


def _commonness(texts: DataFrame) -> DataFrame:
    """(node, ``common``): how many sets hold one of the node's shingles, on average over its set.

    That is how much of it the others have, too, so a text that others were
    edited from comes before its copies.
    """
    frequencies = _frequencies(texts)

    def make():
        def step(batch: pa.RecordBatch):
            sets = (s for run in steps_of(column_of(batch, "text")) for s in shingle_sets(run, SHINGLE))
            return [pa.array([float(frequencies[(s % np.uint64(COUNTERS)).astype(np.int64)].mean()) for s in sets], type=pa.float64())]
        return step

    return with_arrow_columns(texts.select(F.col("own").alias("node"), "text"), make, [T.StructField("common", T.DoubleType())], drop=("text",))


def _sharing_rare(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of members (node, root) with different roots that can be alike enough by their rarest shingles.

    With every set in the same order, rarest shingles first, the first shingle
    that two sets share leaves only those after it to be shared as well. So it
    stands near the front of both, and in the smaller set even nearer.
    """
    sought = stored(texts.withColumnRenamed("own", "node").join(members, "node"), "texts-apart")
    frequencies = _frequencies(sought)

    def make():
        def step(batch: pa.RecordBatch):
            sizes, fronts = [], []
            for run in steps_of(column_of(batch, "text")):
                for s in shingle_sets(run, SHINGLE):
                    order = np.lexsort((s, frequencies[(s % np.uint64(COUNTERS)).astype(np.int64)]))
                    sizes.append(len(s))
                    fronts.append(s[order[: len(s) - (percent * len(s) + 99) // 100 + 1]].view(np.int64))
            offsets = np.cumsum([0, *map(len, fronts)]).astype(np.int32)
            return [pa.array(sizes, type=pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(fronts)))]
        return step

    fields = [T.StructField("size", T.LongType()), T.StructField("front", T.ArrayType(T.LongType()))]
    fronts = with_arrow_columns(sought, make, fields, drop=("text",))
    placed = stored(fronts.select("node", "root", "size", F.posexplode("front").alias("place", "shingle")), "rare-shingles")
    smaller = placed.filter(100 * (F.col("size") - F.col("place")) >= percent * (F.col("size") + F.col("place")))
    larger = placed.toDF("node_2", "root_2", "size_2", "place_2", "shingle")
    left = F.least(F.col("size") - F.col("place"), F.col("size_2") - F.col("place_2"))
    fits = (F.col("size") <= F.col("size_2")) & (F.col("root") != F.col("root_2")) & (100 * left >= percent * (F.col("size") + F.col("size_2") - left))
    met = smaller.join(larger, (smaller["shingle"] == larger["shingle"]) & fits)
    return met.select(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, ``n_shingles``, ``component_id``, ``kept``, ``node``) for every row of ``docs``.

    Documents whose shingle sets are alike in ``percent`` hundredths (80 at
    least) are linked. ``component_id`` is the smallest id that a document is
    connected to, and ``kept`` marks the documents of that id. Texts with fewer
    than five words are one shingle; those without words, null ones included,
    have none and are linked with nothing. Rows that share an id are one
    document. Rows without an id are told apart by their text; a group of only
    such rows has a null ``component_id`` and is kept for one of the texts.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be 80 to 100")
    named = docs.select(F.col(doc), _node(docs, doc, text).alias("own"), F.col(text).alias("text"))
    rows = stored(_described(named, "text"), "shingle-sets")
    worded = rows.filter("n_shingles > 0")
    nodes = stored(
        worded.groupBy("set_sum", "set_xor").agg(
            F.min("own").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima"),
        ),
        "distinct-sets",
    )
    entries = _entries(nodes)
    crowds = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(entries.join(crowds, "key"), "buckets")
    company = stored(shared.groupBy("node").agg(F.sum("n").alias("company")), "company")
    texts = stored(named.select("own", "text").join(company.select(F.col("node").alias("own")), "own", "left_semi"), "candidate-texts")
    # Copies whose edits change none of the MinHash values keep the same company as their source; in a bucket of two either may be the hub.
    crowded = shared.filter("n > 2").select(F.col("node").alias("own")).distinct()
    common = stored(_commonness(texts.join(crowded, "own", "left_semi")).groupBy("node").agg(F.max("common").alias("common")), "commonness")
    ranked = shared.join(company, "node").join(common, "node", "left")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("company", "common", -F.col("node"))).alias("hub")).select("key", (-F.col("hub.col3")).alias("hub"))
    first = stored(
        shared.join(hubs, "key").filter("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(),
        "hub-pairs",
    )
    links = _confirmed(_likely(first, nodes, percent), texts, percent)

    # Who shares a bucket but isn't connected yet? Buckets of two have been compared.
    roots = components(links)
    apart = shared.filter("n > 2").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    unsettled = apart.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
    still_open = stored(apart.join(unsettled, "key").select("node", "root").distinct(), "nodes-apart")
    more = _confirmed(_sharing_rare(still_open, texts, percent), texts, percent)

    # Documents of one set, and the sets of one document, belong together.
    sets = worded.join(nodes.select("set_sum", "set_xor", "node"), ["set_sum", "set_xor"])
    same = sets.filter("own != node").select(F.col("node").alias("a"), F.col("own").alias("b")).distinct()
    groups = components(links.union(more).union(same))
    ids = rows.select(F.col("own").alias("node"), F.col(doc).alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "node")).alias("first")
    chosen = groups.join(ids, "node").groupBy("root").agg(first)
    labels = groups.join(chosen, "root").select(F.col("node").alias("own"), F.col("first.id").alias("smallest"), F.col("first.node").alias("chosen"))
    grouped = rows.join(labels, "own", "left")
    return grouped.select(
        doc, F.col("own").alias("node"), "n_shingles",
        F.when(F.col("chosen").isNotNull(), F.col("smallest")).otherwise(F.col(doc)).alias("component_id"),
        (F.col("own") == F.coalesce("chosen", "own")).alias("kept"),
    )
