"""Near-duplicate documents by min-max hashing.

A document's set holds a hash of every distinct run of ``words`` words. Each
hash function orders the shingles, and both the first and the last of them are
kept: both agree between two sets with a chance equal to their similarity, so
half the hash evaluations give as many signature values as plain min-hashing.
Four values form a band. Documents that share a band are candidates, and a pair at the wanted
similarity is missed with a chance below one in a million.

Groups may hold millions of copies, so pairs are never listed group by group:

1. Documents with the same set are one class from the start; only its smallest
   id goes on.
2. Shingles found in one candidate only put an exact upper limit on a
   document's similarity to anything else. Documents whose limit is too low
   leave their bands here.
3. In each band the rest are compared, on their full sets, with the member that
   has the fewest such shingles, which is as a rule the original of the copies.
4. Members that this left in another component than the band's centre are
   compared with those members of other components that share one of their
   rarest shingles, as any similar set must. So no link is lost.

Components come from links that were confirmed on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.llm.components import connected_components
from hrlens.llm.storage import stored
from hrlens.llm.words import Words, find_words, mix, slices, windows

BAND_VALUES = 4
MISS_CHANCE = 1e-6
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(percent: int) -> int:
    """Bands needed to miss a pair of this similarity with a chance of at most ``MISS_CHANCE``."""
    agree = (percent / 100) ** BAND_VALUES
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - agree)) if agree < 1 else 1


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, ordered within it, and the bounds of the texts.

    A text with fewer words than ``length`` has its whole sequence as its only
    shingle; one without words has none.
    """
    hashes = words.hashes()
    at, keys = windows(words, hashes, length)
    row = words.row[at]
    count = np.diff(words.first)
    for size in range(1, length):
        short = np.flatnonzero(count == size)
        first = words.first[short]
        total = np.full(len(short), size, dtype=np.uint64)
        for i in range(size):
            total = mix(total + hashes[first + i])
        row, keys = np.concatenate([row, short]), np.concatenate([keys, total])
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    if len(keys):
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))
        row, keys = row[fresh], keys[fresh]
    return keys, np.searchsorted(row, np.arange(len(count) + 1))


def _signatures(keys: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """Band hashes of every non-empty set, one row each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), bands), dtype=np.uint64)
    for band in range(bands):
        total = np.full(len(starts), band, dtype=np.uint64)
        for factor in _FACTORS[band * BAND_VALUES // 2 : (band + 1) * BAND_VALUES // 2]:
            order = keys * factor
            order ^= order >> np.uint64(32)
            order *= factor
            total = mix(total + np.minimum.reduceat(order, starts))
            total = mix(total + np.maximum.reduceat(order, starts))
        out[:, band] = total
    return out


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))


def _signed(docs: DataFrame, length: int, bands: int) -> DataFrame:
    """Per document: the size of its set, a 128-bit name of the set, and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, bounds = shingle_sets(find_words(part.column("text"), lower=True), length)
                sizes = np.diff(bounds)
                names = []
                for salt in (1, 2):
                    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(keys + np.uint64(salt)))])
                    names.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                found = _signatures(keys, bounds, bands)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), "n_shingles": sizes, "name_a": names[0], "name_b": names[1], "bands": _lists(found.reshape(-1), ends)}
                )

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, name_a bigint, name_b bigint, bands array<bigint>")


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """The full shingle set of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, bounds = shingle_sets(find_words(part.column("text"), lower=True), length)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "shingles": _lists(keys, bounds)})

    return docs.mapInArrow(run, "doc_id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are at least ``percent`` similar."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(right, "b").join(left, "a")
    return joined.where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def _limit(shared: Column, size: Column, other: Column) -> Column:
    """The highest similarity, in percent, to a set of at least ``other`` that holds at most ``shared`` of ``size`` shingles."""
    return 100 * shared / (size + F.greatest(shared, other) - shared)


def _possible_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a stray and a member of another component that may be similar enough.

    Shingles are ordered from the rarest to the most frequent among ``members``.
    If i shingles of a set come before the first one that it shares with another,
    the two share no more than the rest. Similar pairs therefore meet within a
    short beginning of both lists, where copies with many changes of their own
    hold little but these changes.
    """
    held = sets.join(members, "doc_id").select("doc_id", "n_shingles", "component", "stray", F.explode("shingles").alias("shingle"))
    held = stored(held, "open-shingles")
    held = held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")), "shingle")
    ordered = held.groupBy("doc_id", "n_shingles", "component", "stray").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ordered"))
    first = F.expr(f"slice(ordered, 1, cast(n_shingles - ceil({percent} * n_shingles / 100) + 1 as int))")
    begins = ordered.select("doc_id", "n_shingles", "component", "stray", F.posexplode(first).alias("place", "entry"))
    begins = stored(begins.select("doc_id", "n_shingles", "component", "stray", "place", F.col("entry.shingle").alias("shingle")), "rarest-shingles")
    strays = begins.where("stray").select(
        "shingle", F.col("doc_id").alias("a"), F.col("component").alias("of_a"), F.col("n_shingles").alias("size_a"), F.col("place").alias("place_a")
    )
    met = begins.join(strays, "shingle").where("component <> of_a")
    most = F.least(F.col("n_shingles") - F.col("place"), F.col("size_a") - F.col("place_a"))
    met = met.where(most * (100 + percent) >= percent * (F.col("n_shingles") + F.col("size_a")))
    return met.select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups the documents of ``docs`` (``doc_id``, ``text``) that are linked by similar texts.

    Two documents are linked when their sets of ``words``-word shingles, with
    A-Z in lower case, have a Jaccard similarity of at least ``percent``. One row
    per document: ``n_shingles``, the size of its set; ``component_id``, the
    smallest id that links lead to; ``kept``, true for that document. Null
    texts and texts without words have an empty set and are linked with nothing.
    Ids should be unique; rows that repeat one are all returned. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = stored(_signed(docs, words, bands_for(percent)), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("name_a", "name_b", "n_shingles")
    classes = stored(classes.agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")), "set-classes")

    entries = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared_bands = entries.groupBy("band", "value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = stored(entries.join(shared_bands.drop("members"), ["band", "value"]), "band-members")
    sizes = entries.select("doc_id", "n_shingles").distinct()
    sets = stored(_sets(docs.join(sizes, "doc_id", "left_semi").dropDuplicates(["doc_id"]), words), "shingle-sets")

    alone = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = alone.agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("holders")).where("holders = 1")
    alone = alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))
    shared = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    smallest = entries.groupBy("band", "value").agg(F.min("n_shingles").alias("smallest"))
    entries = entries.join(sizes.join(alone, "doc_id", "left").select("doc_id", shared.alias("shared")), "doc_id")
    entries = entries.join(smallest, ["band", "value"])
    entries = entries.where(_limit(F.col("shared"), F.col("n_shingles"), F.col("smallest")) >= percent)
    entries = stored(entries.drop("smallest"), "band-members")

    fewest_alone = F.struct(F.col("n_shingles") - F.col("shared"), "doc_id")
    centres = entries.groupBy("band", "value").agg(F.min_by("doc_id", fewest_alone).alias("centre"))
    around = entries.join(centres, ["band", "value"])
    pairs = around.where("doc_id <> centre").select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "links")
    found = connected_components(links, "a", "b")

    labelled = around.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    middle = found.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    labelled = labelled.join(middle, "centre", "left").withColumn("stray", F.col("component") != F.coalesce("main", "centre"))
    labelled = stored(labelled.select("band", "value", "doc_id", "n_shingles", "component", "stray"), "labelled-members")
    open_bands = labelled.where("stray").select("band", "value").distinct()
    open_members = labelled.join(open_bands, ["band", "value"]).groupBy("doc_id", "n_shingles", "component").agg(F.max("stray").alias("stray"))
    rest = _possible_pairs(open_members, sets, percent)
    more = stored(_confirmed(rest, sets, percent), "links")
    found = connected_components(links.unionByName(more), "a", "b")

    labels = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
    labels = labels.select("name_a", "name_b", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.drop("bands").join(labels, ["name_a", "name_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
