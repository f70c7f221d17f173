"""The training-data jobs by name: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm import (
    decontamination,
    fill_in_middle,
    fingerprints,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    repetition,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, with the verdict of the quality rules."""
    return repetition.measure_repetition(_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and random place of every document, and where it would go with one more shard."""
    shards = 8
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(["doc_id"], shards + 1).alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a bigram model learned from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    apart = language_model.held_out("doc_id", folds=7, fold=2)
    scores = language_model.train(docs.where(~apart)).score(docs)
    return scores.withColumn("held_out", apart)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85% the same; one of each is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark passage found in a document, with the words that agree."""
    found = decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("text_hash")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out to measure it."""
    docs = _table(spark, folder, "documents")
    apart = language_model.held_out("doc_id", folds=5, fold=0)
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~apart))
    return toxicity.score_toxicity(docs, model).select("doc_id", apart.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The exact number of tokens of every document under a public vocabulary."""
    vocabulary = token_counts.ranked_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card numbers and phone numbers."""
    docs = _table(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def _tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that the environment names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("set TOKENIZER_DIR to the folder that holds the tokenizers' files")
    return os.path.join(folder, name)


def gaps_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for learning to fill gaps, with digests of the result and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def near_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most two bits."""
    return fingerprints.near_fingerprints(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies go together in every document."""
    models = [Path(_tokenizer_file(name)).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokens(_table(spark, folder, "documents"), *models)
