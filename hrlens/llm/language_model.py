"""A bigram language model in a log-frequency Bloom filter.

Counts of words and word pairs are gathered over the whole training part,
quantised to powers of ``LEVEL_BASE`` and stored in a Bloom filter: an n-gram at level
q is entered as q events (n-gram, 1) to (n-gram, q). A reader probes level
after level until one is missing, which gives the level back, too high with a
small probability and never too low. N-grams seen once are at level 1, which
tells them from those never seen.

The filter consists of blocks, more of them for a larger corpus. Each is filled
by one task from the counts of its own n-grams, so the counts never meet in one
place, and has room for all their levels at the same rate of false positives.
While all blocks fit into a broadcast, every worker holds them. Beyond that, the
n-grams of the texts to score are sent to the blocks, and the counts found there
back to the texts.

The exact counts of single words, which the baseline score needs, are looked up
in two ways. At most a million words can each make up a millionth of the
corpus, and these are broadcast; the others are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.llm.words import BASE, Words, find_words, mix, slices
from hrlens.llm.storage import stored

# Neighbouring levels differ by this factor.
LEVEL_BASE = 2**0.5
MAX_LEVEL = 100
PROBES = 4
# The chance that a level which was not entered reads as present, and the bits that each entered level needs for it.
FALSE_POSITIVES = 0.01
BITS_PER_LEVEL = -PROBES / np.log(1 - FALSE_POSITIVES ** (1 / PROBES))
# Blocks are a power of two: at least so many, and enough that each has about so many tokens of the corpus at most.
LEAST_BLOCKS = 512
BLOCK_TOKENS = 1 << 19
# A larger filter is not sent to every worker.
BROADCAST_BYTES = 1 << 27
# Weight of a word's own frequency against the pairs seen after the word before it.
PRIOR_WEIGHT = 300.0
FREQUENT_SHARE = 1e-6
# A task sends its counts on when it holds this many n-grams.
HELD_COUNTS = 1_500_000

# The end of a text counts as a word. No word has this hash but by chance.
END = np.uint64(0x5851F42D4C957F2D)

SCORED = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, logs double, score double, rare array<bigint>, times array<bigint>"


def tokens_with_end(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and the bounds of the texts among them."""
    texts = len(words.first) - 1
    out = np.full(len(words.start) + texts, END, dtype=np.uint64)
    out[np.arange(len(words.start)) + words.row] = words.hashes()
    return out, words.first + np.arange(texts + 1)


def pair_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the first follows an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return mix(before * BASE + tokens)


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([c for _, c in parts])[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[begins], np.add.reduceat(counts, begins) if len(keys) else counts


def count_ngrams(docs: DataFrame, pairs: bool) -> DataFrame:
    """Partial counts (``gram``, ``n``) of the words, or word pairs, of ``text``, added up within tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in slices(batch):
                tokens, bounds = tokens_with_end(find_words(part.column("text"), lower=True))
                keys, counts = np.unique(pair_hashes(tokens, bounds) if pairs else tokens, return_counts=True)
                parts.append((keys, counts))
                held += len(keys)
                if held > HELD_COUNTS:
                    parts = [_tally(parts)]
                    held = len(parts[0][0])
                    if held > HELD_COUNTS // 2:
                        yield _counts_batch(*parts[0])
                        parts, held = [], 0
        if parts:
            yield _counts_batch(*_tally(parts))

    return docs.select("text").mapInArrow(run, "gram bigint, n bigint")


def _counts_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"gram": keys.view(np.int64), "n": counts.astype(np.int64)})


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The quantised level of each count. A count of 1 has level 1 to itself, as 2 is at level 2."""
    return np.clip(np.round(np.log(counts) / np.log(LEVEL_BASE)), 1, MAX_LEVEL).astype(np.int64)


def _bits(keys: np.ndarray, level: np.ndarray | int, probe: int, size: np.ndarray | int) -> np.ndarray:
    """The bit, among the ``size`` ones of its n-gram's block, that stands for one probe of one level."""
    salt = np.atleast_1d(np.asarray(level, dtype=np.uint64)) * np.uint64(PROBES) + np.uint64(probe)
    half = np.uint64(32)
    return ((mix(keys + salt * BASE) >> half) * np.asarray(size, dtype=np.uint64) >> half).astype(np.int64)


def blocks_for(tokens: int) -> int:
    """The number of filter blocks for a corpus of so many tokens."""
    return max(LEAST_BLOCKS, 1 << (tokens // BLOCK_TOKENS).bit_length())


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    return (keys >> np.uint64(64 - blocks.bit_length() + 1)).astype(np.int64)


def build_filter(grams: DataFrame, blocks: int) -> DataFrame:
    """Fills the filter from partial counts: the ``bits`` of each ``block`` that has any n-grams."""

    def fill(rows: pa.Table) -> pa.Table:
        keys, counts = _tally([(rows.column("gram").to_numpy().view(np.uint64), rows.column("n").to_numpy())])
        levels = levels_of(counts)
        keys = np.repeat(keys, levels)
        level = np.arange(len(keys)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        bits = np.zeros(8 * int(np.ceil((len(keys) + 1) * BITS_PER_LEVEL / 8)), dtype=bool)
        for probe in range(PROBES):
            bits[_bits(keys, level, probe, len(bits))] = True
        return pa.table({"block": rows.column("block")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    block = F.shiftrightunsigned("gram", 64 - blocks.bit_length() + 1).alias("block")
    return grams.select(block, "gram", "n").groupBy("block").applyInArrow(fill, "block bigint, bits binary")


def stored_counts(table: np.ndarray, begin: np.ndarray, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The counts that the filter holds for ``keys``: probes levels upwards until one is missing.

    The block of each key has ``size`` bits in ``table``, from bit ``begin`` on.
    """
    levels = np.zeros(len(keys), dtype=np.int64)
    left = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        for probe in range(PROBES):
            bit = begin[left] + _bits(keys[left], level, probe, size[left])
            left = left[(table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
        if not len(left):
            break
        levels[left] = level
    return np.where(levels > 1, LEVEL_BASE**levels, levels)


@dataclass
class WholeFilter:
    """All blocks in one table, for every worker to hold; ``begin`` has the first bit of each and the end of the last."""

    table: np.ndarray
    begin: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        block = _block(keys, len(self.begin) - 1)
        begin = self.begin[block]
        return stored_counts(self.table, begin, self.begin[block + 1] - begin, keys)


def whole_filter(parts: DataFrame, blocks: int) -> WholeFilter:
    """Gathers the blocks; one without n-grams gets a byte of clear bits."""
    bits = [b"\0"] * blocks
    for row in parts.toLocalIterator():
        bits[row.block] = bytes(row.bits)
    begin = 8 * np.concatenate([[0], np.cumsum([len(b) for b in bits])])
    return WholeFilter(np.frombuffer(b"".join(bits), dtype=np.uint8), begin)


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cuts a batch wherever the value of ``column`` changes."""
    values = batch.column(column).to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def counts_by_slice(texts: DataFrame, parts: DataFrame, blocks: int) -> DataFrame:
    """The filter's count ``n`` of every ``gram`` in each ``slice`` of ``texts``, looked up where its block is.

    A slice asks once for each n-gram, so that frequent ones don't crowd a block.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch, "slice"):
                tokens, bounds = tokens_with_end(find_words(part.column("text"), lower=True))
                keys = np.unique(np.concatenate([tokens, pair_hashes(tokens, bounds)]))
                own = np.full(len(keys), part.column("slice")[0].as_py())
                yield pa.RecordBatch.from_pydict({"block": _block(keys, blocks), "slice": own, "gram": keys.view(np.int64)})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, table = None, np.zeros(1, dtype=np.uint8)
        for batch in batches:
            for part in _runs(batch, "block"):
                block, bits = part.column("block")[0].as_py(), part.column("bits")[0].as_py()
                if block != held:
                    held, table = block, np.frombuffer(bits or b"\0", dtype=np.uint8)
                asked = part.slice(1 if bits else 0)
                keys = asked.column("gram").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                counts = stored_counts(table, np.zeros(len(keys), dtype=np.int64), np.full(len(keys), 8 * len(table)), keys)
                yield pa.RecordBatch.from_pydict({"slice": asked.column("slice"), "gram": keys.view(np.int64), "n": counts})

    asked = texts.select("slice", "text").mapInArrow(ask, "block bigint, slice bigint, gram bigint")
    # The bits of a block come before the n-grams that are looked up in it.
    both = parts.unionByName(asked, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("bits").isNull())
    return both.mapInArrow(answer, "slice bigint, gram bigint, n double")


@dataclass
class LanguageModel:
    """``total`` tokens and ``distinct`` ones were learned from; ``counts`` holds the exact counts of the rarer ones.

    ``frequent`` has the hashes and exact counts of the others. The filter is in
    ``whole`` or, where it is too large for that, in the rows of ``parts`` alone.
    """

    total: int
    distinct: int
    counts: DataFrame
    frequent: Broadcast
    whole: Broadcast | None
    parts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """One row per row of ``docs`` (``doc_id``, ``text``), with its scores in log10.

        ``score`` is the bigram model's probability of the text and its end,
        ``base_score`` that of single words with one added to each count, and
        ``n_known`` the tokens seen in training. A null text is scored as an
        empty one, which has the end token alone. Rows that repeat an id are
        scored apart. Other columns are ignored.
        """
        total, distinct = self.total, self.distinct
        floor = np.log10(float(total + distinct + 1))
        keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
        scored = stored(self._with_whole_filter(keyed) if self.whole else self._block_by_block(keyed), "scored-texts")
        rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
            "row", F.col("r.rare").alias("gram"), F.col("r.times").alias("times")
        )
        found = rare.join(self.counts, "gram").groupBy("row")
        found = found.agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
        logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
        return scored.join(found, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (logs - F.col("n_tokens") * F.lit(float(floor))).alias("base_score"),
            "score",
        )

    def _with_whole_filter(self, keyed: DataFrame) -> DataFrame:
        frequent, whole, total, distinct = self.frequent, self.whole, self.total, self.distinct

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    yield _score_slice(part, whole.value.counts, *frequent.value, total, distinct)

        return keyed.mapInArrow(run, SCORED)

    def _block_by_block(self, keyed: DataFrame) -> DataFrame:
        frequent, total, distinct = self.frequent, self.total, self.distinct

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    yield part.append_column("slice", pa.array(np.full(part.num_rows, part.column("row")[0].as_py())))

        def run(texts: pa.Table, found: pa.Table) -> pa.Table:
            grams, counts = found.column("gram").to_numpy().view(np.uint64), found.column("n").to_numpy()
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order]
            parts = texts.combine_chunks().to_batches()
            return pa.Table.from_batches([_score_slice(p, lambda keys: counts[np.searchsorted(grams, keys)], *frequent.value, total, distinct) for p in parts])

        texts = stored(keyed.mapInArrow(cut, "row bigint, doc_id bigint, text string, slice bigint"), "sliced-texts")
        found = counts_by_slice(texts, self.parts, blocks_for(total))
        return texts.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(run, SCORED)


def _score_slice(
    part: pa.RecordBatch, counts_of: Callable[[np.ndarray], np.ndarray], grams: np.ndarray, known: np.ndarray, total: int, distinct: int
) -> pa.RecordBatch:
    tokens, bounds = tokens_with_end(find_words(part.column("text"), lower=True))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    texts = len(bounds) - 1
    words, which = np.unique(tokens, return_inverse=True)
    # Exact counts of frequent words; the rest are listed for the join.
    at = np.minimum(np.searchsorted(grams, words), max(len(grams) - 1, 0))
    frequent = grams[at] == words if len(grams) else np.zeros(len(words), dtype=bool)
    exact = np.where(frequent, known[at] if len(grams) else 0, 0)
    is_frequent = frequent[which]
    logs = np.bincount(row, weights=np.log10(exact + 1.0)[which], minlength=texts)
    rest = np.flatnonzero(~is_frequent)
    keys, times = np.unique(row[rest] * len(words) + which[rest], return_counts=True)
    ends = np.concatenate([[0], np.cumsum(np.bincount(keys // max(len(words), 1), minlength=texts))]).astype(np.int32)
    # The model: pairs as the filter has them, smoothed with the frequency of the word.
    own_counts = counts_of(words)
    pairs, pair_of = np.unique(pair_hashes(tokens, bounds), return_inverse=True)
    seen = counts_of(pairs)[pair_of]
    own = (own_counts + 1.0) / (total + distinct + 1.0)
    before = np.empty(len(tokens))
    before[1:] = own_counts[which[:-1]]
    before[bounds[:-1]] = own_counts[np.searchsorted(words, END)] if len(words) else 0.0
    # A pair can't be more frequent than its first word, whatever the rounding to levels.
    chance = (np.minimum(seen, before) + PRIOR_WEIGHT * own[which]) / (before + PRIOR_WEIGHT)
    return pa.RecordBatch.from_pydict(
        {
            "row": part.column("row"),
            "doc_id": part.column("doc_id"),
            "n_tokens": np.diff(bounds),
            "n_known": np.bincount(row, weights=is_frequent, minlength=texts).astype(np.int64),
            "logs": logs,
            "score": np.bincount(row, weights=np.log10(chance), minlength=texts),
            "rare": pa.ListArray.from_arrays(ends, words[keys % max(len(words), 1)].view(np.int64)),
            "times": pa.ListArray.from_arrays(ends, times.astype(np.int64)),
        }
    )


def train(docs: DataFrame) -> LanguageModel:
    """Learns from every text of ``docs``; a null text counts as an empty one."""
    spark = docs.sparkSession
    counts = stored(count_ngrams(docs, pairs=False).groupBy("gram").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # At most 1 / FREQUENT_SHARE words can reach this count.
    least = max(1, int(total * FREQUENT_SHARE))
    frequent = counts.where(F.col("n") >= least).toArrow()
    grams = frequent.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    known = frequent.column("n").to_numpy()[order]
    blocks = blocks_for(total)
    parts = stored(build_filter(count_ngrams(docs, pairs=True).unionByName(counts), blocks), "ngram-filter")
    size = parts.agg(F.coalesce(F.sum(F.octet_length("bits")), F.lit(0))).first()[0]
    whole = spark.sparkContext.broadcast(whole_filter(parts, blocks)) if size <= BROADCAST_BYTES else None
    return LanguageModel(total, distinct, counts.where(F.col("n") < least), spark.sparkContext.broadcast((grams[order], known)), whole, parts)


def held_out(key: str | Column, folds: int, fold: int) -> Column:
    """True for the rows whose key falls into one of ``folds`` equal parts by its checksum."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))
