"""Turns a table of documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.llm import digest_merge, language_id, packing, pseudonyms, queries, simhash
from carestar.session import new_run_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without a single letter.

    Also without any labelled document, which leaves languages unnamed, all others stay.
    """
    model = language_id.fit(docs)
    found = language_id.identify(docs, model)
    return found.where(~found["lang_pred"].eqNullSafe(language_id.UNKNOWN)).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each set of equal texts."""
    return digest_merge.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with close SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return packing.pack(docs, queries.tokenizer_path(queries.JSON_VOCABULARY))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored before the next one reads it."""
    docs = queries.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        folder = new_run_root(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
