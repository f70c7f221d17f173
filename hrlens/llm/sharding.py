"""Random shards for training, written by a two-pass external shuffle.

Pass one scatters the records with seeded hashes: each goes to a shard and,
within it, to one of several buckets that fit in a task's memory. The hash takes in the
record's number, so equal records spread over all buckets. Pass two
shuffles each bucket as an array (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and numbers its records. Every record crosses the network once, no
global sort is needed, and no task ever holds more than one bucket.

Shards follow rendezvous hashing: a record goes to the shard whose hash with
the record's key is the highest. When a shard is added, records move only into
the new one, so the other shards' files stay valid but for the rows they lose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlens.llm.storage import stored

BUCKET_BYTES = 32 << 20
# The table of bucket sizes is broadcast. Above this number, enough for 128 TB, buckets grow beyond BUCKET_BYTES.
MAX_BUCKETS = 4_000_000


def shard_of(keys: Sequence[str | Column], shards: int, seed: int = 0) -> Column:
    """The shard, from 0 to ``shards`` - 1, whose hash with the key columns is the highest."""
    columns = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.array_max(
        F.array(*[F.struct(F.xxhash64(*columns, F.lit(seed), F.lit(i)), F.lit(i).alias("shard")) for i in range(shards)])
    )["shard"]


def shuffle_into_shards(
    docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's random place in its shard, from 0 without gaps.

    All rows and columns are kept, repeated rows and null keys or texts
    included. Rows with the same key share a shard. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 100)).first()[0] or 0
    buckets = max(1, min(-(-total // (bucket_bytes * shards)), MAX_BUCKETS // shards))
    place = F.xxhash64(F.col(key), F.monotonically_increasing_id(), F.lit(seed + 1))
    placed = docs.select(
        shard_of([key], shards, seed).alias("shard"), place.alias("order"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    )
    # Written once: sizes and records must see the same numbers.
    placed = stored(placed, "scattered-records").select(
        "shard", F.pmod("order", F.lit(buckets)).alias("bucket"), F.struct("order", "row").alias("record")
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("size"))
        .select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    )
    # Records arrive in any order; sorting them first makes the shuffle start from the same array each time.
    def by_order(a: Column, b: Column) -> Column:
        return F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)

    shuffled = placed.groupBy("shard", "bucket").agg(F.collect_list("record").alias("records"))
    shuffled = shuffled.select("shard", "bucket", F.shuffle(F.array_sort("records", by_order), seed).alias("records"))
    numbered = shuffled.join(F.broadcast(offsets), ["shard", "bucket"]).select(
        "shard", "offset", F.posexplode("records").alias("place", "record")
    )
    kept = [F.col(f"record.row.`{c}`").alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return numbered.select(*kept, "shard", (F.col("offset") + F.col("place")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder of Parquet files per shard, each file in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
