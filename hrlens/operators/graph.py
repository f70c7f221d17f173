"""Hierarchies over parent links, by pointer doubling.

Every node keeps a pointer to an ancestor. Each round replaces it with that
ancestor's own pointer, which doubles the distance, so the rounds grow with the
logarithm of the longest chain. A round holds one row per node; pairs of a node
and its ancestors are never listed. Each round is written to the shared
checkpoint folder, so a lost executor costs a part of one round. The joins merge
sorted rows: both sides hold a row per node, so neither may pass through the driver
as a broadcast would, however small its files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.session import settle


def hierarchy(links: DataFrame) -> DataFrame:
    """Where each node stands: ``top``, ``depth``, ``below`` and ``looped``.

    ``links`` has one row per ``node`` with its ``parent``: another node of the
    table, or NULL at the top. ``top`` is the last node of the chain, ``depth``
    the number of links up to it and ``below`` the number of other nodes whose
    chains lead here. A chain that runs into a loop is ``looped`` and has
    neither top nor depth; the members of a loop lead to each other.
    """
    # ``up`` is the ancestor ``steps`` links away: ``reach``, or fewer where the chain ends.
    # ``below`` counts the nodes less than ``reach`` links under this one, and
    # ``lowest`` is the smallest of the ``reach`` nodes from this one upwards.
    reach = 1
    nodes = settle(
        links.select(
            "node",
            F.coalesce("parent", "node").alias("up"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("steps"),
            F.lit(0).cast("long").alias("below"),
            F.col("node").alias("lowest"),
        )
    )
    linked = nodes.where("steps = 1").count()
    while True:
        climbing = nodes.where(F.col("steps") == reach)
        if climbing.isEmpty():
            return nodes.select("node", F.col("up").alias("top"), F.col("steps").alias("depth"), "below", F.lit(False).alias("looped"))
        if reach > linked:
            # No chain that ends has so many links.
            return _with_loops(nodes, reach)
        further = nodes.select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("lowest").alias("other")
        )
        moved = climbing.join(further.hint("merge"), "up").select(
            "node", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), "below", F.least("lowest", "other").alias("lowest")
        )
        gained = climbing.groupBy(F.col("up").alias("node")).agg(F.sum(F.col("below") + 1).alias("gained"))
        nodes = moved.unionByName(nodes.where(F.col("steps") < reach)).join(gained.hint("merge"), "node", "left")
        nodes = settle(nodes.select("node", "up", "steps", (F.col("below") + F.coalesce("gained", F.lit(0))).alias("below"), "lowest"))
        reach *= 2


def _with_loops(nodes: DataFrame, reach: int) -> DataFrame:
    """The result when some chains never end; after ``reach`` links their pointers stand on the loops."""
    looped = F.col("steps") == reach
    endless = nodes.where(looped)
    members = endless.select(F.col("up").alias("node")).distinct().join(nodes.select("node", F.col("lowest").alias("loop")).hint("merge"), "node")
    sizes = endless.join(members.withColumnRenamed("node", "up").hint("merge"), "up").groupBy("loop").agg((F.count(F.lit(1)) - 1).alias("around"))
    around = members.join(sizes.hint("merge"), "loop").select("node", "around")
    return nodes.join(around.hint("merge"), "node", "left").select(
        "node",
        F.when(~looped, F.col("up")).alias("top"),
        F.when(~looped, F.col("steps")).alias("depth"),
        F.coalesce("around", "below").alias("below"),
        looped.alias("looped"),
    )
