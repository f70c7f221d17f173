"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by joining a binary trie with
itself: pairs of nodes go down together, add up the bits in which they differ,
and are dropped once there are too many.

To spread the work, the bits are cut into one part more than may differ. Two close
fingerprints agree on a whole part, so each part leads its own trie, whose branches are
handled apart. A branch too large for a task is cut again by its remaining bits. Tasks
return only as many links as connect what they found, never all pairs of a
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.components import connected_components
from hrlens.llm.storage import stored
from hrlens.llm.words import Words, find_words, slices

SEED = 42
# Branches with more fingerprints are cut again.
MAX_BRANCH = 20_000
# Pairs of nodes that are followed at once.
MAX_PAIRS = 500_000
# For each byte, a number whose eight bytes are its bits, lowest first.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``length`` words, joined by spaces, and the text of each.

    A text with fewer words gives its whole sequence as one run.
    """
    raw = words.data.tobytes()
    joined = b" ".join([raw[a:b] for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)])
    stop = np.cumsum(words.end - words.start + 1) - 1
    start = stop - (words.end - words.start)
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), np.where(count, np.maximum(count - length + 1, 1), 0))
    fresh = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
    place = np.arange(len(row)) - np.repeat(fresh, np.diff(np.append(fresh, len(row))))
    first = words.first[row] + place
    last = np.minimum(first + length, words.first[row + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(start[first].tolist(), stop[last].tolist(), strict=True)]
    return np.array(hashes, dtype=np.uint64), row


def majority_bits(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each of ``rows`` texts, the bits set in over half of its hashes; 0 without any."""
    found = np.zeros(rows, dtype=np.uint64)
    if not len(hashes):
        return found
    # Eight counters share a number, so it is emptied after 255 additions at most.
    begins = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    blocks = np.union1d(begins, np.arange(0, len(row), 255))
    parts = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.add.reduceat(_SPREAD[parts[:, i]], blocks).view(np.uint8).reshape(-1, 8) for i in range(8)], axis=1)
    counts = np.add.reduceat(counts.astype(np.int64), np.searchsorted(blocks, begins), axis=0)
    most = counts * 2 > np.diff(np.append(begins, len(row)))[:, None]
    found[row[begins]] = np.packbits(most, axis=1, bitorder="little").view("<u8")[:, 0]
    return found


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """The 64-bit ``fingerprint`` of every row of ``docs`` (``doc_id``, ``text``), as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, row = shingle_hashes(find_words(part.column("text"), lower=True), words)
                found = majority_bits(hashes, row, part.num_rows)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


class _Groups:
    """Which of some numbered items are connected; each is led by the lowest number of its group."""

    def __init__(self, size: int):
        self.leader = np.arange(size)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            left, right = self.leader[a], self.leader[b]
            apart = left != right
            if not apart.any():
                return
            a, b, left, right = a[apart], b[apart], left[apart], right[apart]
            np.minimum.at(self.leader, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(further := self.leader[self.leader], self.leader):
                self.leader = further


def join_trie(values: np.ndarray, branch: np.ndarray, distance: int, max_pairs: int = MAX_PAIRS) -> np.ndarray:
    """Groups values of the same branch that differ in at most ``distance`` bits, directly or through others.

    ``branch`` and, within a branch, ``values`` must be in ascending order, without
    repeats. Returns the number of the first member of each value's group. A node
    of the trie is a range of values that agree on all bits looked at so far.
    """
    groups = _Groups(len(values))
    begins = np.flatnonzero(np.append(True, branch[1:] != branch[:-1])) if len(values) else np.zeros(0, dtype=np.int64)
    ends = np.append(begins[1:], len(values))
    none = np.zeros(len(begins), dtype=np.int64)
    # Both nodes of each pair as ranges, and the bits in which they differ so far.
    waiting = [(63, np.column_stack([begins, ends, begins, ends, none]))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        bit, pairs = waiting.pop()
        while len(pairs):
            own = (pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] - pairs[:, 0] == 1)
            pairs = pairs[~own]
            single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
            a, b = pairs[single, 0], pairs[single, 2]
            close = np.bitwise_count(values[a] ^ values[b]) <= distance
            groups.unite(a[close], b[close])
            pairs = pairs[~single]
            if len(pairs) > max_pairs:
                half = len(pairs) // 2
                waiting.append((bit, pairs[half:]))
                pairs = pairs[:half]
                continue
            if not len(pairs):
                break
            if bit not in ones:
                ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            pairs = _children(pairs, ones[bit], distance)
            bit -= 1
    return groups.leader


def _children(pairs: np.ndarray, ones: np.ndarray, distance: int) -> np.ndarray:
    """The pairs of child nodes below each pair of nodes, without those that differ in too many bits."""
    a, a_end, b, b_end, differ = pairs.T
    a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
    both = a != b
    found = [
        np.column_stack([a, a_mid, b, b_mid, differ]),
        np.column_stack([a_mid, a_end, b_mid, b_end, differ]),
        np.column_stack([a, a_mid, b_mid, b_end, differ + 1]),
        # A node paired with itself has only one pair of different children.
        np.column_stack([a_mid, a_end, b, b_mid, differ + 1])[both],
    ]
    below = np.concatenate(found)
    return below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= distance)]


def _parts(mask: int, count: int) -> list[int]:
    """Cuts the bits outside ``mask`` into ``count`` parts and adds each to ``mask``."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * i // count for i in range(count + 1)]
    return sorted({mask | sum(1 << bit for bit in free[low:high]) for low, high in zip(cuts[:-1], cuts[1:], strict=True)})


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of ``batches`` as columns, cut only between branches; the last branch of a batch may go on in the next."""
    held = np.zeros((3, 0), dtype=np.int64)
    for batch in batches:
        rows = np.stack([batch.column(name).to_numpy() for name in ("mask", "shared", "fingerprint")])
        held = np.concatenate([held, rows], axis=1)
        earlier = np.flatnonzero((held[:2] != held[:2, -1:]).any(axis=0))
        if len(earlier):
            yield held[:, : earlier[-1] + 1]
            held = held[:, earlier[-1] + 1 :]
    yield held


def _links(branches: DataFrame, distance: int) -> DataFrame:
    """Links that connect the close fingerprints of each branch (``mask``, ``shared``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, shared, values in _whole_branches(batches):
            order = np.lexsort((values.view(np.uint64), shared, mask))
            mask, shared, values = mask[order], shared[order], values[order]
            other = np.append(True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1]))[: len(mask)]
            # Branches cut in two ways may meet again in the same bits.
            fresh = other | np.append(True, values[1:] != values[:-1])[: len(mask)]
            branch, values = np.cumsum(other)[fresh], values[fresh]
            leader = join_trie(values.view(np.uint64), branch, distance)
            linked = np.flatnonzero(leader != np.arange(len(leader)))
            yield pa.RecordBatch.from_pydict({"a": values[linked], "b": values[leader[linked]]})

    spread = branches.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return spread.mapInArrow(run, "a bigint, b bigint")


def close_fingerprints(found: DataFrame, distance: int, max_branch: int = MAX_BRANCH) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``fingerprint`` values that differ in at most ``distance`` bits.

    ``max_branch`` must be 8 or more.
    """
    links, masks = [], [0]
    left = found.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    while True:
        parts = {mask: _parts(mask, distance + 1) for mask in masks}
        below = F.create_map(*[x for mask, longer in parts.items() for x in (F.lit(_signed(mask)).cast("bigint"), F.array(*[F.lit(_signed(m)).cast("bigint") for m in longer]))])
        branches = left.select("fingerprint", F.explode(below[F.col("mask")]).alias("mask"))
        branches = branches.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint")
        sizes = branches.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("size"))
        large = stored(sizes.where(F.col("size") > max_branch).select("mask", "shared"), "large-branches")
        if large.isEmpty():
            links.append(stored(_links(branches, distance), "links"))
            return reduce(DataFrame.unionByName, links)
        links.append(stored(_links(branches.join(large, ["mask", "shared"], "left_anti"), distance), "links"))
        left = stored(branches.join(large, ["mask", "shared"], "left_semi").select("fingerprint", "mask").distinct(), "large-branches")
        masks = sorted({mask for longer in parts.values() for mask in longer})


def near_fingerprints(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Groups the documents of ``docs`` (``doc_id``, ``text``) whose fingerprints differ in at most ``distance`` bits.

    A fingerprint has the bits set in over half of the hashes of the text's
    ``words``-word shingles, repeats included, with A-Z in lower case. One row per
    row: ``fingerprint``, as 16 hexadecimal digits, and ``component_id``, the smallest id that links lead
    to. Null texts and texts without words have the fingerprint 0, which is
    linked like any other. Repeated rows are each returned; a null id is never
    a ``component_id`` unless its whole group has none. Other columns are ignored.
    """
    signed = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    found = connected_components(close_fingerprints(classes, distance), "a", "b")
    grouped = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return signed.join(labels, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
