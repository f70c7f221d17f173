"""Finds benchmark passages in training texts, substituted words included.

A spaced seed is a fixed mask over a run of words: words at 1 count, those at 0
are ignored. Two passages that differ in a word still share every
seed whose mask skips it, so a few masks find passages that plain n-grams
miss. Hits are then verified on the words around them.

The hashes of the benchmark's seeds fill a small bit table, which lets each
task drop almost every seed of the training texts at once. Its size is fixed:
a larger benchmark lets more through, and the join that follows is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.storage import stored
from hrlens.llm.words import BASE, PUNCTUATION, Words, find_words, mix, slices

# Wherever one word in five of a passage of eight words or more is substituted, one of these masks still fits between them.
MASKS = ("111111", "1111011", "11001111", "110101011", "110110011")
# Shorter items are too short to tell from chance.
MIN_ITEM = 8
TABLE_BITS = 1 << 25
PROBES = 3
# Words kept on either side of a hit for its verification.
REACH = 64
# An overlap counts from so many equal words on, or from this share of a shorter item.
MIN_EQUAL = 12
MIN_SHARE = 0.8

HITS = "key struct<doc_id:bigint,text:bigint>, region_start bigint, words array<bigint>, seeds array<bigint>, places array<bigint>"


def _words(part: pa.RecordBatch) -> Words:
    return find_words(part.column("text"), lower=True, separators=PUNCTUATION)


def spaced_seeds(words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the first word of every run that it fits on and the hash of the words it reads."""
    for number, mask in enumerate(MASKS):
        count = len(hashes) - len(mask) + 1
        if count <= 0:
            continue
        total = np.full(count, number, dtype=np.uint64)
        for i, read in enumerate(mask):
            if read == "1":
                total = total * BASE + hashes[i : count + i]
        at = np.flatnonzero(words.row[:count] == words.row[len(mask) - 1 :])
        yield at, mix(total[at])


def _bits(seeds: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        yield (mix(seeds + np.uint64(probe)) & np.uint64(TABLE_BITS - 1)).astype(np.int64)


def _benchmark_seeds(items: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = _words(part)
                for at, seeds in spaced_seeds(words, words.hashes()):
                    at, seeds = (x[np.diff(words.first)[words.row[at]] >= MIN_ITEM] for x in (at, seeds))
                    row = words.row[at]
                    yield pa.RecordBatch.from_pydict(
                        {"item_id": part.column("item_id").take(pa.array(row)), "seed": seeds.view(np.int64), "item_place": at - words.first[row]}
                    )

    return items.mapInArrow(run, "item_id bigint, seed bigint, item_place bigint")


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """A table with the bits of all seeds set, in which the others are mostly clear."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits in _bits(batch.column("seed").to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_pydict({"byte": bits >> 3, "mask": np.left_shift(1, bits & 7)})

    # No more rows than the table has bytes.
    rows = seeds.mapInArrow(run, "byte bigint, mask bigint").groupBy("byte").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(TABLE_BITS >> 3, dtype=np.uint8)
    table[rows.column("byte").to_numpy()] = rows.column("mask").to_numpy()
    return table


def _find_hits(part: pa.RecordBatch, table: np.ndarray) -> pa.RecordBatch:
    """Regions of the texts with seeds that the benchmark may hold, with their words."""
    words = _words(part)
    hashes = words.hashes()
    places, seeds = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for at, keys in spaced_seeds(words, hashes):
        for probe in range(PROBES):
            bit = (mix(keys + np.uint64(probe)) & np.uint64(TABLE_BITS - 1)).astype(np.int64)
            found = (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            at, keys = at[found], keys[found]
        places.append(at)
        seeds.append(keys)
    place, seed = np.concatenate(places), np.concatenate(seeds)
    order = np.argsort(place, kind="stable")
    place, seed, row = place[order], seed[order], words.row[place[order]]
    # Hits that stand close together share a region.
    fresh = np.append(True, (np.diff(place) > REACH) | (np.diff(row) > 0))[: len(place)]
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(place))[: len(begin)]
    row = row[begin]
    low = np.maximum(place[begin] - REACH, words.first[row])
    high = np.minimum(place[end - 1] + REACH + max(map(len, MASKS)), words.first[row + 1])
    return pa.RecordBatch.from_pydict(
        {
            "key": part.column("key").take(pa.array(row)),
            "region_start": low - words.first[row],
            "words": pa.array([hashes[a:b].view(np.int64) for a, b in zip(low, high, strict=True)], pa.list_(pa.int64())),
            "seeds": pa.array([seed[a:b].view(np.int64) for a, b in zip(begin, end, strict=True)], pa.list_(pa.int64())),
            "places": pa.array([place[a:b] - x for a, b, x in zip(begin, end, low, strict=True)], pa.list_(pa.int64())),
        }
    )


def best_overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Where the item, laid over the text from word ``shift`` on, agrees best.

    Of all stretches with at most one different word for every four equal ones,
    this is the one with the most equal words, and among those the shortest.
    Returns the equal words in it, its first word in the text and the word after it.
    """
    low, high = max(0, shift), min(len(text), shift + len(item))
    equal = text[low:high] == item[low - shift : high - shift]
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -4))])
    begins = np.flatnonzero(equal)
    if not len(begins):
        return 0, low, low
    # From each equal word on, the stretch may reach as far as the sum is no lower than before that word; it ends with an equal one.
    highest = np.maximum.accumulate(sums[::-1])
    last = len(equal) - np.searchsorted(highest, sums[begins])
    count = np.searchsorted(begins, last) - np.arange(len(begins))
    ends = begins[np.arange(len(begins)) + count - 1] + 1
    best = int(np.lexsort((ends - begins, -count))[0])
    return int(count[best]), low + int(begins[best]), low + int(ends[best])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = ("words", "item_words", "shift", "region_start")
        found = []
        for text, item, shift, start in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
            equal, begin, end = best_overlap(np.array(text), np.array(item), shift)
            found.append((equal, start + begin, start + end, len(item)))
        equal, begin, end, length = np.array(found, dtype=np.int64).reshape(-1, 4).T
        columns = {"key": batch.column("key"), "item_id": batch.column("item_id"), "equal_words": equal, "first_word": begin, "end_word": end}
        yield pa.RecordBatch.from_pydict(columns | {"item_length": length})


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items found in each document.

    One row per document of ``docs`` (``doc_id``, ``text``) and item of
    ``benchmark`` (``item_id``, ``text``) that share a passage: ``equal_words``
    in the longest one, and its range of words in the text, counted without
    punctuation. A passage has at least 12 equal words, or four fifths of a
    shorter item, and at most one different word for every four equal ones.
    Case and punctuation don't matter. Items of fewer than eight words
    are too short to tell from chance and never match; null texts have no
    words. Repeated rows give one result. ``text_hash`` tells apart texts that share an id.
    """
    spark = docs.sparkSession
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text")).alias("key")
    docs = docs.select(key, "text")
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null")
    seeds = stored(_benchmark_seeds(items), "benchmark-seeds")
    shared = spark.sparkContext.broadcast(_bit_table(seeds))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _find_hits(part, shared.value)

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch)
            yield pa.RecordBatch.from_pydict(
                {"item_id": batch.column("item_id"), "item_words": pa.ListArray.from_arrays(words.first.astype(np.int32), words.hashes().view(np.int64))}
            )

    regions = stored(docs.mapInArrow(hits, HITS), "benchmark-hits")
    places = regions.select("key", "region_start", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    matches = places.select("key", "region_start", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place")).join(seeds, "seed")
    matches = matches.select("key", "region_start", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    laid = matches.join(regions.select("key", "region_start", "words").dropDuplicates(["key", "region_start"]), ["key", "region_start"])
    laid = laid.join(items.mapInArrow(item_words, "item_id bigint, item_words array<bigint>"), "item_id")
    schema = "key struct<doc_id:bigint,text:bigint>, item_id bigint, equal_words bigint, first_word bigint, end_word bigint, item_length bigint"
    found = laid.mapInArrow(_verify, schema)
    found = found.where(F.col("equal_words") >= F.least(F.lit(MIN_EQUAL), F.ceil(MIN_SHARE * F.col("item_length"))))
    best = F.max(F.struct("equal_words", -F.col("first_word"), "end_word", "item_length")).alias("best")
    found = found.groupBy("key", "item_id").agg(best)
    return found.select(
        "key.doc_id", "item_id", "best.equal_words", (-F.col("best.col2")).alias("first_word"), "best.end_word", "best.item_length", F.col("key.text").alias("text_hash")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns and repeated rows kept."""
    found = benchmark_overlaps(docs, benchmark).select(F.struct("doc_id", "text_hash").alias("found")).distinct()
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    return docs.join(found, key == F.col("found"), "left_anti")
