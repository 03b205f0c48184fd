"""Cleans a corpus and encodes it for training, in stages that each write their result.

``run(spark, folder)`` reads ``documents`` under ``folder`` and passes it from
stage to stage. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.llm.byte_pairs import encode_texts, read_ranks
from timeledger.llm.columns import stored
from timeledger.llm.decontaminate import find_contamination
from timeledger.llm.language import identify_language
from timeledger.llm.near_duplicates import near_duplicates
from timeledger.llm.queries import is_contaminated, language_models, tokenizer_file, toxicity_model
from timeledger.llm.toxicity import score_toxicity
from timeledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    return score_toxicity(docs, toxicity_model(spark, folder)).filter("score < 0.5").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the learned languages; null texts and texts without letters go."""
    return identify_language(docs, language_models(spark, folder)).filter("accepted").select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` from id and text, for rows without an id and different texts that share one."""
    return docs.withColumn("row_key", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts alike in 80 hundredths or more, the one with the smallest id; repeated rows go, too."""
    keyed = with_row_keys(docs)
    groups = near_duplicates(keyed, percent=80, doc="row_key").select("row_key", "component_id").distinct()
    ids = keyed.select("row_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = stored(groups.join(ids, "row_key").groupBy("component_id").agg(first).select("first.row_key"), "kept-documents")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    keyed = with_row_keys(docs)
    found = find_contamination(keyed, read_table(spark, folder, "benchmark"), doc="row_key")
    leaked = found.filter(is_contaminated()).select("row_key").distinct()
    return keyed.join(leaked, "row_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, read_ranks(tokenizer_file()), drop=("text",))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
