"""The corpus operators over the ``documents`` table of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.llm import (
    exact_duplicates, language_profiles, line_frequency, merkle, mixing, near_duplicates, packing, quality_rules, sharding, token_counts,
)
from runlake.llm.common import checkpointed, documents


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.duplicate_classes(documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold the same text but for white space, and the one of each group that stays."""
    return exact_duplicates.exact_duplicates(documents(spark, folder))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that stand on many pages of their source."""
    return line_frequency.drop_boilerplate(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, learnt from the documents that are not held out."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language_profiles.learn(docs.where(~held_out))
    return language_profiles.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 4096 tokens."""
    return packing.pack(packing.pieces(documents(spark, folder), tokenizer_file("word_bpe_49k.json")))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard of each document and its place there; all shards hold nearly the same bytes."""
    docs = documents(spark, folder)
    plan = sharding.plan_shards(docs, ["lang", "n_chars"], shards=shards)
    rows = plan.assign(docs).select(
        "doc_id",
        sharding.size_in_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    numbered = sharding.numbered(checkpointed(rows), ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of each document and of an edited copy, and their likeness."""
    return merkle.edit_report(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens under a public 32,000-piece vocabulary."""
    return token_counts.token_counts(documents(spark, folder), token_counts.vocabulary(tokenizer_file("piece_bpe_32k.model")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of each document, the rules it fails and whether it is kept."""
    return quality_rules.judge(documents(spark, folder))


def calibrated_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability in the mixture by source, language and topic, and its fate."""
    docs = documents(spark, folder).select(
        "doc_id", "source", "lang", mixing.topic(F.col("text")).alias("topic"), mixing.n_tokens(F.col("text")).alias("n_tokens")
    )
    docs = checkpointed(docs)
    return mixing.fit_mixture(docs, ["source", "lang", "topic"], "n_tokens").apply(docs)
