"""SimHash fingerprints and the search for all that differ in few bits.

The terms of a text are its pairs of neighbouring words, weighted by how often
they occur. Every term's 64-bit hash votes on each bit, and the fingerprint has
the bits that most votes set. Votes on four bits at a time are added up in one
number, 16 bits for each, over runs of 2^14 terms.

Two fingerprints within a radius of r bits agree on at least b - r of b blocks.
One table for each choice of b - r blocks, keyed by these blocks, therefore
brings every such pair together.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeledger.llm.columns import fold_case, stored

BITS = 64
LANES = 4
ROUNDS = BITS // LANES
#: A lane's bits; a run of 2^14 terms can't overflow them.
LANE = (1 << 16) - 1
#: The lowest bit of each lane.
MASK = sum(1 << (16 * lane) for lane in range(LANES))


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``df`` with the text columns named in ``texts`` replaced by their 64-bit fingerprints (bigint), under the names given.

    Every row keeps its own fingerprints and its other columns, of any type
    that can be grouped. Votes are counted where the row is, so a ``df`` that
    is partitioned by one of its columns isn't shuffled. Texts of any length
    count whole; equal texts have equal fingerprints; null counts as empty.
    """
    others = [c for c in df.columns if c not in texts]
    keys = [*others, "_row", "_text"]
    each = F.array(*[
        F.struct(F.lit(i).alias("_text"), F.split(fold_case(F.coalesce(F.col(text), F.lit(""))), r"\s+").alias("_words"))
        for i, text in enumerate(texts)
    ])
    worded = df.withColumn("_row", F.monotonically_increasing_id()).select(*others, "_row", F.inline(each))
    # The last word is paired with nothing, so a text of one word has a term, too.
    pairs = F.arrays_zip(F.col("_words").alias("one"), F.slice("_words", 2, 2**31 - 1).alias("two"))
    terms = worded.select(*keys, F.posexplode(pairs).alias("_at", "_pair")).withColumn("_term", F.xxhash64("_pair.one", "_pair.two"))
    packed = terms.groupBy(*keys, F.shiftright("_at", 14).alias("_run")).agg(
        F.count("*").alias("_n"),
        *[F.sum(F.shiftrightunsigned("_term", i).bitwiseAND(F.lit(MASK))).alias(f"_votes{i}") for i in range(ROUNDS)],
    )
    votes = [F.shiftrightunsigned(f"_votes{at % ROUNDS}", 16 * (at // ROUNDS)).bitwiseAND(F.lit(LANE)) for at in range(BITS)]
    counted = packed.groupBy(*keys).agg(F.sum("_n").alias("_n"), *[F.sum(vote).alias(f"_bit{at}") for at, vote in enumerate(votes)])
    value = F.lit(0).cast("bigint")
    for at in range(BITS):
        bit = F.lit(1 << at if at < BITS - 1 else -(1 << at)).cast("bigint")
        value = value.bitwiseOR(F.when(F.col(f"_bit{at}") * 2 > F.col("_n"), bit).otherwise(F.lit(0).cast("bigint")))
    marked = counted.select(*keys, value.alias("_value"))
    return (
        marked.groupBy(*others, "_row")
        .agg(*[F.max(F.when(F.col("_text") == i, F.col("_value"))).alias(name) for i, name in enumerate(texts.values())])
        .drop("_row")
    )


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def near_fingerprints(prints: DataFrame, column: str = "fingerprint", radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (``a`` < ``b``) of different fingerprints that differ in at most ``radius`` bits, once each.

    Equal fingerprints are one, so copies don't multiply the pairs; nulls have none.
    """
    if not 0 < radius < blocks <= BITS:
        raise ValueError("radius must be positive and smaller than the number of blocks")
    distinct = stored(prints.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct(), "fingerprints")
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:], strict=False)]
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in (sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), blocks - radius))]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("value").bitwiseAND(F.lit(m)).alias("blocks")) for i, m in enumerate(signed)])
    entries = distinct.select("value", F.explode(keys).alias("key")).select("value", "key.table", "key.blocks")
    left, right = entries.withColumnRenamed("value", "a"), entries.withColumnRenamed("value", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    return left.join(right, ["table", "blocks"]).filter(close).select("a", "b").distinct()
