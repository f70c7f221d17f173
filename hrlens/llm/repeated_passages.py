"""Removes passages that occur more than once in the whole collection.

A window is a run of ``WINDOW`` words. Listing every window of every text would
multiply the data by the window's length, so windows travel in stretches:

1. The minimiser of a window is the run of ``SEED`` words in it with the lowest
   hash. Equal windows have equal minimisers, at the same place. Neighbouring
   windows mostly share theirs, and such a stretch is one row here.
2. A window can only occur twice if its minimiser does. Minimisers are counted
   first, as numbers, and only stretches with a repeated one go further.
3. Those stretches travel as packed strings, one for each, to the bucket of
   their minimiser. Equal strings are added up on the way. A bucket is sorted,
   and its windows are counted.
4. A minimiser with very many stretches, such as one inside a licence text that
   a third of all documents carry, would fill one bucket. Its windows are
   counted one by one instead, each under its own 128-bit name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.storage import stored
from hrlens.llm.words import find_words, mix, slices, windows

WINDOW = 35
SEED = 8
# A minimiser with more stretches than this is counted window by window.
BUCKET_STRETCHES = 5_000

STRETCHES = "key struct<doc_id:bigint,text:bigint>, n_words bigint, all_sha256 string, seeds array<bigint>, starts array<int>, sizes array<int>"
PACKED = "key struct<doc_id:bigint,text:bigint>, start int, seed bigint, name bigint, packed string"


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each position, where the lowest of the next ``reach`` values stands; the first one if several do."""
    place = np.arange(len(values))
    done = 1
    while done < reach:
        step = min(done, reach - done)
        ahead = place[step:]
        here = place[: len(ahead)]
        place[: len(ahead)] = np.where(values[ahead] < values[here], ahead, here)
        done += step
    return place


def _digest(tokens: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(tokens)).hexdigest()


def _texts(part: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in part.column("text").cast(pa.large_binary()).to_pylist()]


def find_stretches(part: pa.RecordBatch) -> pa.RecordBatch:
    """The stretches of every text: the hash of their minimiser, first window and number of windows."""
    words = find_words(part.column("text"))
    hashes = words.hashes()
    at, keys = windows(words, hashes, SEED)
    seeds = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    seeds[at] = keys
    place = lowest_in_reach(seeds, WINDOW - SEED + 1)
    start, _ = windows(words, hashes, WINDOW)
    place, row = place[start], words.row[start]
    fresh = np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])) if len(start) else np.zeros(0, dtype=bool)
    begin = np.flatnonzero(fresh)
    size = np.diff(np.append(begin, len(start))).astype(np.int32)
    row, place, start = row[begin], place[begin], start[begin]
    bounds = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
    return pa.RecordBatch.from_pydict(
        {
            "key": part.column("key"),
            "n_words": np.diff(words.first),
            "all_sha256": [_digest(text.split()) for text in _texts(part)],
            "seeds": pa.ListArray.from_arrays(bounds, seeds[place].view(np.int64)),
            "starts": pa.ListArray.from_arrays(bounds, (start - words.first[row]).astype(np.int32)),
            "sizes": pa.ListArray.from_arrays(bounds, size),
        }
    )


def pack_stretches(part: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each listed stretch with its words as one string; for crowded minimisers, one for each window."""
    words = find_words(part.column("text"))
    hashes = words.hashes()
    keys = part.column("key")
    rows, starts, seeds, names, packed = [], [], [], [], []
    for row, (text, stretches) in enumerate(zip(_texts(part), part.column("stretches").to_pylist(), strict=True)):
        tokens = text.split()
        for s in stretches:
            first = s["start"]
            if s["crowded"]:
                whole = hashes[words.first[row] + first :][: s["size"] + WINDOW - 1]
                one = _window_names(whole, np.uint64(0)).view(np.int64).tolist()
                other = _window_names(whole, np.uint64(1)).view(np.int64).tolist()
                rows += [row] * len(one)
                starts += range(first, first + len(one))
                seeds += one
                names += other
                packed += [None] * len(one)
            else:
                string = b" ".join(tokens[first : first + s["size"] + WINDOW - 1])
                rows.append(row)
                starts.append(first)
                seeds.append(s["seed"])
                names.append(int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little", signed=True))
                packed.append(string)
    return pa.RecordBatch.from_pydict(
        {
            "key": keys.take(pa.array(rows, pa.int64())),
            "start": pa.array(starts, pa.int32()),
            "seed": pa.array(seeds, pa.int64()),
            "name": pa.array(names, pa.int64()),
            "packed": pa.array(packed, pa.binary()).cast(pa.string()),
        }
    )


def _window_names(hashes: np.ndarray, salt: np.uint64) -> np.ndarray:
    views = np.lib.stride_tricks.sliding_window_view(mix(hashes + salt), WINDOW)
    factors = mix(np.arange(WINDOW, dtype=np.uint64) + salt * np.uint64(WINDOW)) | np.uint64(1)
    return mix((views * factors).sum(axis=1, dtype=np.uint64))


def count_windows(bucket: pa.Table) -> pa.RecordBatch:
    """The runs of words, in the strings of whole buckets, that repeated windows cover."""
    words = find_words(bucket.column("packed").combine_chunks())
    at, keys = windows(words, words.hashes(), WINDOW)
    row = words.row[at]
    seeds = bucket.column("seed").to_numpy().view(np.uint64)
    copies = bucket.column("copies").to_numpy()
    names, which = np.unique(mix(keys + mix(seeds)[row]), return_inverse=True)
    repeated = at[np.bincount(which, weights=copies[row], minlength=len(names))[which] > 1]
    steps = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + WINDOW, -1)
    covered = np.cumsum(steps[:-1]) > 0
    # Neighbouring words belong to one run if both are covered and in the same string.
    label = np.concatenate([[0], np.where(covered, words.row + 1, 0), [0]])
    begin = np.flatnonzero((label[1:] != label[:-1]) & (label[1:] > 0))
    end = np.flatnonzero((label[1:] != label[:-1]) & (label[:-1] > 0))
    row = words.row[begin]
    taken = bucket.select(["seed", "name"]).take(pa.array(row))
    return pa.RecordBatch.from_pydict(
        {
            "seed": taken.column("seed").combine_chunks(),
            "name": taken.column("name").combine_chunks(),
            "low": (begin - words.first[row]).astype(np.int32),
            "high": (end - words.first[row]).astype(np.int32),
        }
    )


def _each_slice(function, part_column: str = "text"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, part_column):
                yield function(part)

    return run


def _each_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by bucket; the last bucket of a batch waits for the rest of it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        seeds = batch.column("seed").to_numpy()
        if not len(seeds):
            continue
        if waiting and waiting[-1].column("seed")[-1].as_py() != seeds[0]:
            yield count_windows(pa.Table.from_batches(waiting))
            waiting = []
        last = int(np.flatnonzero(seeds == seeds[-1])[0])
        if last:
            yield count_windows(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield count_windows(pa.Table.from_batches(waiting))


def _remove(part: pa.RecordBatch) -> pa.RecordBatch:
    removed, digests, texts = [], [], []
    for text, runs in zip(_texts(part), part.column("runs").to_pylist(), strict=True):
        tokens = text.split()
        drop = np.zeros(len(tokens), dtype=bool)
        for run in runs:
            drop[run["low"] : run["high"]] = True
        left = [tokens[i] for i in np.flatnonzero(~drop)]
        removed.append(int(drop.sum()))
        digests.append(_digest(left))
        texts.append(b" ".join(left))
    columns = {"key": part.column("key"), "n_removed": removed, "kept_sha256": digests, "kept_text": pa.array(texts).cast(pa.string())}
    return pa.RecordBatch.from_pydict(columns)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes from each text every word that a repeated window covers.

    A window is repeated if its words also start anywhere else, in the same
    text or another. One row per row of ``docs`` (``doc_id``, ``text``):
    ``n_words``, ``n_removed``, ``kept_sha256``, the digest of the kept words
    with one space between them, and ``kept_text``, those words, or null where
    nothing was removed. Null texts have no words. A repeated row counts as
    another text, so its long passages go from every copy. Other columns are ignored.
    """
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text")).alias("key")
    docs = docs.select(key, "text")
    measured = stored(docs.mapInArrow(_each_slice(find_stretches), STRETCHES), "stretches")
    stretches = measured.select("key", F.explode(F.arrays_zip("seeds", "starts", "sizes")).alias("s"))
    stretches = stretches.select("key", F.col("s.seeds").alias("seed"), F.col("s.starts").alias("start"), F.col("s.sizes").alias("size"))
    repeated = stretches.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(repeated.select("seed", (F.col("n") > BUCKET_STRETCHES).alias("crowded")), "repeated-seeds")
    wanted = stretches.join(repeated, "seed").groupBy("key").agg(
        F.collect_set(F.struct("seed", "start", "size", "crowded")).alias("stretches")
    )
    suspects = stored(docs.join(wanted, "key"), "suspect-texts")

    packed = stored(suspects.mapInArrow(_each_slice(pack_stretches), PACKED), "packed-stretches")
    distinct = packed.groupBy("seed", "name", "packed").agg(F.count(F.lit(1)).alias("copies"))
    strings = distinct.where("packed is not null").repartition("seed").sortWithinPartitions("seed")
    runs = strings.mapInArrow(_each_bucket, "seed bigint, name bigint, low int, high int")
    single = distinct.where("packed is null and copies > 1").select("seed", "name", F.lit(0).alias("low"), F.lit(WINDOW).alias("high"))
    runs = packed.select("key", "start", "seed", "name").join(runs.unionByName(single), ["seed", "name"])
    runs = runs.select("key", F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")).alias("run"))
    runs = runs.groupBy("key").agg(F.collect_set("run").alias("runs"))
    changed = suspects.select("key", "text").dropDuplicates(["key"]).join(runs, "key")
    changed = changed.mapInArrow(_each_slice(_remove), "key struct<doc_id:bigint,text:bigint>, n_removed bigint, kept_sha256 string, kept_text string")
    return measured.select("key", "n_words", "all_sha256").join(changed, "key", "left").select(
        "key.doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"), "kept_text"
    )
