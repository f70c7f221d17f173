"""Turns raw documents into shuffled training shards, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and
the folder that holds the other tables. All but the last return documents with
their own columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from hrlens.llm.storage import stored
from hrlens.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% the same: that with the smallest id.

    Every row counts as a document of its own, also where ids are null or
    repeated. A null id comes after all others.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed-documents")
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = keyed.select("row", F.col("doc.doc_id").alias("id"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    kept = members.groupBy("component_id").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("row"))
    return keyed.join(kept.select("row"), "row", "left_semi").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more."""
    return mixing.mix_sources(docs).select(*docs.columns)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The final order: a shard and a place in it for every document."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixture", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each result is written and read again, the last in a folder for each shard."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        if stage is shuffle_into_shards:
            sharding.write_shards(result, f"{root}/{number}")
        else:
            result.write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}").select(*result.columns)
    return docs
