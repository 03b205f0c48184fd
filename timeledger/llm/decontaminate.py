r"""Benchmark passages inside documents.

An item's windows are its runs of 13 words; a shorter item is one window. A
document contains a window if all its words stand there in order, so it also
contains the window's rarest word. Words are ranked by how often they occur in
the documents, each window is looked up by its rarest word alone, and the
positions before and after it must lie inside the document. Then the whole
window is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeledger.llm.columns import fold_case, stored

WINDOW = 13
#: Everything between words: ASCII other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows broadcast at a time; a window has WINDOW words at most.
BLOCK = 50_000


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    return F.array_remove(F.split(fold_case(F.coalesce(text, F.lit(""))), BETWEEN), "")


def _windows(items: DataFrame, item: str, text: str) -> DataFrame:
    """Every window of every item: (item, words)."""
    worded = items.select(F.col(item).alias("item"), words_of(F.col(text)).alias("all")).filter(F.size("all") > 0)
    starts = worded.withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1)))))
    return starts.select("item", F.slice("all", F.col("start"), WINDOW).alias("words")).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside any window's occurrence) and ``items`` found.

    ``items`` holds the ids as sorted strings. Documents keep a row each, also
    those that share an id; null and empty texts have no words and no hits.
    Items without words are never found. Rows of ``items`` without an id count
    as hits but name no item.
    """
    documents = docs.select(F.col(doc).alias("doc"), words_of(F.col(text)).alias("words"))
    windows = stored(_windows(items, item, item_text), "benchmark-windows")
    distinct = windows.select("words").distinct()
    sought = distinct.select(F.explode("words").alias("word")).distinct().select("word", F.xxhash64("word").alias("key"))

    counts = _joined(documents.select(F.explode("words").alias("text_word")).select(F.xxhash64("text_word").alias("key")), sought.select("key").distinct())
    frequency = counts.groupBy("key").agg(F.count("*").alias("n"))
    placed = distinct.select("words", F.posexplode("words").alias("offset", "word")).withColumn("key", F.xxhash64("word"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "key")).alias("rarest")
    anchored = placed.join(frequency, "key", "left").groupBy("words").agg(rarest)
    anchors = stored(
        anchored.select(F.col("words").alias("window"), F.xxhash64("words").alias("window_key"), "rarest.offset", "rarest.key", F.size("words").alias("length")),
        "benchmark-anchors",
    )

    # Each document also sends an empty last word, which finds an entry of its own: so it keeps its row and word count.
    marker = anchors.sparkSession.range(1).select(
        F.lit(None).cast("array<string>").alias("window"), F.lit(None).cast("bigint").alias("window_key"),
        F.lit(0).alias("offset"), F.xxhash64(F.lit("")).alias("key"), F.lit(0).alias("length"),
    )
    numbered = documents.select("doc", F.monotonically_increasing_id().alias("row"), "words")
    sent = numbered.select("doc", "row", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word"))
    sent = sent.withColumn("key", F.xxhash64("word"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    found = F.col("window").isNull() | (fits & (F.slice("words", F.greatest(start + 1, F.lit(1)), F.col("length")) == F.col("window")))
    hits = _joined(sent, marker.unionByName(anchors)).filter(found).select("doc", "row", "at", start.alias("start"), "length", "window_key")

    spans = F.array_sort(F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length"))))
    per_document = stored(
        hits.groupBy("row", "doc").agg(
            F.max(F.when(F.col("length") == 0, F.col("at"))).alias("n_words"), spans.alias("spans"), F.collect_set("window_key").alias("windows")
        ),
        "window-hits",
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda state, span: F.struct(
            F.greatest(state["end"], span["start"] + span["length"]).alias("end"),
            (state["n"] + F.greatest(span["start"] + span["length"] - F.greatest(state["end"], span["start"]), F.lit(0))).alias("n"),
        ),
        lambda state: state["n"],
    )
    named = windows.select(F.xxhash64("words").alias("window_key"), F.col("item").cast("string").alias("item"))
    items_found = (
        per_document.filter(F.size("windows") > 0).select("row", F.explode("windows").alias("window_key"))
        .join(named, "window_key").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return per_document.join(items_found, "row", "left").select(
        F.col("doc").alias(doc), F.col("n_words").cast("bigint").alias("n_words"), covered.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _joined(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """``rows`` with the entries of their ``key``; entries are broadcast in blocks of a bounded number."""
    blocks = -(-entries.count() // BLOCK)
    if blocks <= 1:
        return rows.join(F.broadcast(entries), "key")
    parts = [rows.join(F.broadcast(entries.filter(F.pmod(F.hash("key"), F.lit(blocks)) == b)), "key") for b in range(blocks)]
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.unionByName(part)
    return joined
