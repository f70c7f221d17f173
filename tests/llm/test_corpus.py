"""The mixture, the shards and the whole pipeline: no document is lost, and copies end far apart."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from statistics import mean

from conftest import folder
from pyspark.sql import functions as F

import corpus_pipeline
from hrlens.llm import jobs, mixing, sharding

ROWS = "doc_id bigint, text string, source string"


def test_sources_without_ids_keep_their_share(spark):
    texts = [(None, "same text" if i % 2 else f"text {i}", "without ids") for i in range(3000)] + [(i, "x", "with ids") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(texts, ROWS).repartition(7), {"without ids": 1, "with ids": 3})
    counts = dict(mixed.groupBy("source").count().collect())
    for source, wanted in (("without ids", 1500), ("with ids", 4500)):
        assert abs(counts[source] - wanted) < 5 * math.sqrt(wanted)


def test_copies_invert_the_poisson_distribution(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("s").alias("source"))
    found = dict(mixing.mix_sources(docs, size=900).groupBy("doc_id").count().collect())
    for key, drawn in docs.select("doc_id", mixing.uniform(F.col("doc_id"), F.lit(0))).collect():
        copies, term = 0, math.exp(-1.8)
        most = term
        while most <= drawn:
            copies += 1
            term *= 1.8 / copies
            most += term
        assert found.get(key, 0) == copies


def test_copies_end_as_far_apart_as_in_a_random_order(spark):
    docs = spark.range(200).select("id", F.explode(F.sequence(F.lit(1), F.lit(20)))).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    rows = sharding.shuffle_into_shards(docs, shards=1, bucket_bytes=10_000).collect()
    assert sorted(r.slot for r in rows) == list(range(4000))
    slots = defaultdict(list)
    for row in rows:
        slots[row.doc_id].append(row.slot)
    gaps = [b - a for own in map(sorted, slots.values()) for a, b in zip(own[:-1], own[1:], strict=True)]
    assert abs(mean(gaps) - 4000 / 21) < 10


def test_shard_report_describes_every_document(spark):
    where = folder("odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{where}/documents.parquet").collect()}
    for row in jobs.shard_assignment(spark, where).collect():
        raw = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert row.grown_shard in (row.shard, 8)


def test_pipeline_writes_shards_of_clean_documents(spark):
    where = folder("sf0.01")
    rows = corpus_pipeline.run(spark, where).select("doc_id", "source", "shard", "slot").collect()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    docs = spark.read.parquet(f"{where}/documents.parquet")
    assert {r.source for r in rows} == {r.source for r in docs.select("source").distinct().collect()}
    toxic = {r.doc_id for r in spark.read.parquet(f"{where}/labels.parquet").where("toxic = 1").collect()}
    # So few labels teach the classifier only the plainest of them.
    assert len(toxic & {r.doc_id for r in rows}) < len(toxic) / 2
    root = corpus_pipeline.checkpoint_dir(spark)
    written = [name for name in os.listdir(root) if name.startswith("corpus-")]
    assert any(os.path.isdir(os.path.join(root, name, "4", "shard=0")) for name in written)
