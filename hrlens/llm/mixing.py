"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times that follows a Poisson
distribution whose mean is its source's repetition rate: the number of
documents the source should have over the number it has. Expected totals match
the targets exactly, each document decides alone, and a rate of 0.4 or 2.7 needs
no rounding.

The count comes from inverting the distribution at a uniform number hashed
from the document's key and a seed, so a lost task makes the same copies again.
Documents without a key draw a seeded random number of their own, or all of them would be kept or lost together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.llm.storage import stored

# Without given weights, a source of n documents weighs n to this power, which lifts small sources.
TEMPERATURE = 0.7
# Rates are broadcast for at most this many sources; beyond it they are joined by a shuffle.
MAX_BROADCAST_SOURCES = 50_000


def uniform(*parts: Column) -> Column:
    """A number from 0 up to 1, fixed by the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def poisson_steps(rate: Column) -> Column:
    """The chances of at most 0, 1, 2, ... copies at mean ``rate``, as an array.

    It ends far in the tail, where the chance of more copies is below what a
    double can tell from 0. Terms are carried as logarithms, so large rates
    don't underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def step(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(rate / k)
        return F.struct(log.alias("log"), F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + F.exp(log))).alias("sums"))

    sums = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["sums"])
    return F.when(rate > 0, sums).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source", size: int | None = None) -> DataFrame:
    """Per source: ``documents``, ``rate`` and ``steps``, the distribution to invert.

    ``weights`` gives each source's share of the mixture; they need not add up
    to 1, and a source that isn't named gets none. ``size`` is the expected
    number of documents in the mixture, by default as many as there are.
    """
    counts = stored(docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("documents")), "source-counts")
    if weights is None:
        weight = F.pow("documents", F.lit(TEMPERATURE))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(given[F.col("source")].cast("double"), F.lit(0.0))
    counts = counts.withColumn("weight", weight)
    totals = counts.agg(F.sum("weight"), F.sum("documents")).first()
    all_weight, all_docs = float(totals[0] or 0), totals[1] or 0
    wanted = float(all_docs if size is None else size)
    rate = F.col("weight") / F.lit(all_weight or 1.0) * F.lit(wanted) / F.col("documents")
    return counts.withColumn("rate", rate).select("source", "documents", "rate", poisson_steps(F.col("rate")).alias("steps"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, key: str = "doc_id", source: str = "source", size: int | None = None, seed: int = 0
) -> DataFrame:
    """Repeats documents so that sources meet their target weights, in random order.

    The result has the columns of ``docs`` and ``copy``, numbered from 1; an
    input column of that name is replaced. Documents with a null source form a
    source of their own, which weighs nothing when ``weights`` are given. Rows
    that share a key get the same number of copies; rows without one each draw their own.
    """
    rates = stored(repetition_rates(docs, weights, source, size).select(F.struct("source").alias("source"), "steps"), "source-rates")
    few = rates.count() <= MAX_BROADCAST_SOURCES
    # Whole rows travel as one column, so no name in them can clash. A struct
    # equals another when both hold null, so a null source finds its rate.
    draw = F.when(F.col(key).isNull(), F.rand(seed)).otherwise(uniform(F.col(key), F.lit(seed)))
    packed = docs.select(
        F.struct(F.col(source).alias("source")).alias("source"),
        draw.alias("draw"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"]).alias("row"),
    )
    counted = packed.join(F.broadcast(rates) if few else rates, "source").select(
        "draw", "row", F.size(F.filter("steps", lambda most: most <= F.col("draw"))).alias("copies")
    )
    repeated = counted.where("copies > 0").select(
        "draw", "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    placed = repeated.select("row", "copy", F.xxhash64("draw", "copy", F.lit(seed + 1)).alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", "copy")
