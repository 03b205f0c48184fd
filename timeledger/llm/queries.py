"""Named text jobs over a folder of saved tables: ``name(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.llm.byte_pairs import encode_texts, read_ranks
from timeledger.llm.decontaminate import find_contamination
from timeledger.llm.infill import infill_digests, infill_pieces
from timeledger.llm.language import LanguageModels, fit_language_models, identify_language
from timeledger.llm.likelihood import score_texts
from timeledger.llm.main_text import extract_main_text
from timeledger.llm.near_duplicates import near_duplicates
from timeledger.llm.shards import balanced_shards
from timeledger.llm.top_matches import build_index, top_matches
from timeledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from timeledger.sources.tables import read_table


def remainder(key: str, folds: int) -> Column:
    """The fold of a row by the CRC-32 of its key as text; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % folds


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training; a null key is not."""
    return F.coalesce(remainder(key, folds) == fold, F.lit(False))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes, in order of ``doc_id``; a row counts one byte more than its text."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    sharded = balanced_shards(rows, "size", ["doc_id", "text_crc32"], 8)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_models(spark: SparkSession, folder: str) -> LanguageModels:
    """Models of the languages of ``documents``, without the fold kept for tests."""
    docs = read_table(spark, folder, "documents")
    return fit_language_models(docs.filter(remainder("doc_id", 4) != 2), "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from its text alone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = identify_language(docs, language_models(spark, folder), drop=("text",))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The toxicity grammar's weights from ``labels``, without the fold kept for tests.

    A bounded sample of the labels is drawn before their texts are looked up.
    """
    labels = read_table(spark, folder, "labels").filter(F.col("toxic").isNotNull() & (remainder("doc_id", 5) != 0))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fit_toxicity(labels, docs, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, from its text alone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, folder), drop=("text",))
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def tokenizer_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, read_ranks(tokenizer_file()), decoded="decoded", drop=("text",))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"), drop=("html",))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in each document, and whether they make up a twentieth of its words."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    """At least one word in 20 stands in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned without the fold kept for tests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out("doc_id", 7, 2)).alias("trained"))
    scored = score_texts(docs, read_ranks(tokenizer_file()))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle output, and of the text restored from it."""
    return infill_digests(infill_pieces(read_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all other vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), 10)
