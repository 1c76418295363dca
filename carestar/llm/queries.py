"""Jobs of the text operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import (alignment, byte_bpe, digest_merge, language_id, merkle, packing, passages, pseudonyms, quality_rules,
                          secrets, shards, simhash, suffix_tree)
from carestar.session import new_run_root

JSON_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# Setting that holds the secret key of the pseudonyms.
PSEUDONYM_KEY = "carestar.pseudonyms.key"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The key that keeps pseudonyms stable between runs; set it to a secret of your own."""
    return spark.conf.get(PSEUDONYM_KEY, "carestar")


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed split of documents by their id, for learning and holding out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def _listed(spans: Column) -> Column:
    """Spans written as kind:start:end and joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents; each distinct text is scanned once."""
    found = secrets.scan(documents(spark, folder).select("doc_id", "text"), new_run_root(spark, "secret-ledger"))
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, edits allowed."""
    found = passages.repeated_passages(documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "start", "end", F.col("sources").alias("source_doc_ids"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a suffix tree learned from four fifths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = _fold(F.col("doc_id"), 5) == 1
    model = suffix_tree.fit(docs.where(~held_out))
    return suffix_tree.score(docs, model).select(
        F.col("id").alias("doc_id"), (_fold(F.col("id"), 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by the multilingual ranks and decoded again, as digests."""
    ranks = tokenizer_path(MULTILINGUAL_RANKS)
    encoded = byte_bpe.encode(documents(spark, folder).select("doc_id", "text"), ranks)
    digested = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                              F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode(digested, ranks).select("doc_id", "n_tokens", "ids_sha256",
                                                   F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_path(JSON_VOCABULARY), with_ids=False)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts, regardless of the case of A-Z; the newest document, by id, stays."""
    found = digest_merge.exact_duplicates(documents(spark, folder), keep="largest")
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol, repetition and stop-word rules applied to all documents."""
    judged = quality_rules.assess(documents(spark, folder).select("doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    docs = documents(spark, folder).select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="n_matches")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    held_out = _fold(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", (_fold(F.col("row.doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in at most 4 bits."""
    groups = simhash.near_duplicates(documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, tried on texts of which a fifth lost their capitals."""
    docs = documents(spark, folder)
    fields = ["doc_id", "source", "lang", "n_chars"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = merkle.record_digest(*fields, F.translate("text", capitals, capitals.lower()))
    rows = docs.select(F.col("source").alias("part"), F.col("doc_id").alias("id"), merkle.record_digest(*fields, "text").alias("leaf"),
                       F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed).alias("claim"))
    return merkle.verify(merkle.build(rows)).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), "verified")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal size; equal texts stay together."""
    found = shards.shard(documents(spark, folder), 16)
    return found.select(F.col("id").alias("doc_id"), "size", F.col("crc32").alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of a byte-level and a sentence-piece tokenizer, aligned in all documents."""
    found = alignment.align(documents(spark, folder), tokenizer_path(JSON_VOCABULARY), tokenizer_path(PIECE_MODEL))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
