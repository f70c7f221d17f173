"""Fill-in-the-middle training texts.

A text is cut at two of its token boundaries, and its middle moves to the end, so
that a model learns to fill gaps. The boundaries of many texts form one set,
kept like a Roaring bitmap: 65,536 positions to a container, each in the smallest
of three forms. Counts of the members before each container lead straight to the one
that holds the k-th boundary, so no list of tokens is made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
_LETTER = np.array([chr(i).isascii() and chr(i).isalpha() for i in range(256)])


class _Array:
    """The members themselves, for containers with few."""

    def __init__(self, members: np.ndarray):
        self.values = np.flatnonzero(members).astype(np.uint16)

    @staticmethod
    def bytes_for(count: int, runs: int) -> int:
        return 2 * count

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.values[ranks]

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.values, places)


class _Bitmap:
    """One bit for each position, with the number of members before each 64 of them."""

    def __init__(self, members: np.ndarray):
        padded = np.zeros(CONTAINER, dtype=bool)
        padded[: len(members)] = members
        self.bits = np.packbits(padded, bitorder="little").reshape(-1, 8)
        sizes = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.before = np.concatenate([[0], np.cumsum(sizes)])

    @staticmethod
    def bytes_for(count: int, runs: int) -> int:
        return CONTAINER // 8

    def _members(self, words: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[words], axis=1, bitorder="little")

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, side="right") - 1
        reached = np.cumsum(self._members(word), axis=1, dtype=np.int64) > (ranks - self.before[word])[:, None]
        return word * 64 + reached.argmax(axis=1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places // 64
        earlier = np.arange(64) < (places % 64)[:, None]
        return self.before[word] + (self._members(word) * earlier).sum(axis=1, dtype=np.int64)


class _Runs:
    """The first member and length of each run, for containers with long runs."""

    def __init__(self, members: np.ndarray):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], members, [False]]).astype(np.int8)))
        self.start = edges[::2]
        self.before = np.concatenate([[0], np.cumsum(edges[1::2] - self.start)])

    @staticmethod
    def bytes_for(count: int, runs: int) -> int:
        return 4 * runs

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.start[run] + ranks - self.before[run]

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.start, places, side="right") - 1
        inside = np.minimum(places - self.start[run], np.diff(self.before)[run])
        return np.where(run < 0, 0, self.before[run] + inside)


class PositionSet:
    """A set of positions that finds its k-th member, and how many members lie before a position."""

    def __init__(self, members: np.ndarray):
        """``members`` says for every position whether it belongs to the set."""
        self.containers, before = [], [0]
        for low in range(0, len(members), CONTAINER):
            part = members[low : low + CONTAINER]
            count = int(np.count_nonzero(part))
            runs = int(part[:1].sum() + np.count_nonzero(part[1:] & ~part[:-1]))
            form = min((_Array, _Bitmap, _Runs), key=lambda kind: kind.bytes_for(count, runs))
            self.containers.append(form(part) if count else None)
            before.append(before[-1] + count)
        self.before = np.array(before)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The position of the member with each rank, counted from 0."""
        holder = np.searchsorted(self.before, ranks, side="right") - 1
        found = np.empty(len(ranks), dtype=np.int64)
        for number in np.unique(holder):
            here = holder == number
            found[here] = number * CONTAINER + self.containers[number].select(ranks[here] - self.before[number]).astype(np.int64)
        return found

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members lie before each position."""
        holder = positions // CONTAINER
        found = self.before[holder]
        for number in np.unique(holder):
            here = holder == number
            if self.containers[number] is not None:
                found[here] += self.containers[number].rank(positions[here] % CONTAINER)
        return found


def draws(key: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers fixed by the key and the seed; a null key counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _rearranged(part: pa.RecordBatch, seed: int, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    texts = [(text or "").encode() for text in part.column("text").to_pylist()]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    first_bytes = (data & 0xC0) != 0x80
    letters = _LETTER[data]
    edges = np.append(first_bytes, True)
    edges[1:-1] &= ~(letters[1:] & letters[:-1])
    edges[bounds] = True
    boundaries = PositionSet(edges)
    origin = boundaries.rank(bounds)
    tokens = np.diff(origin)

    numbers = np.array([draws(key, seed) for key in part.column("doc_id").to_pylist()], dtype=np.int64)
    cuts = np.sort(numbers[:, :2] % (tokens[:, None] + 1), axis=1) + origin[:-1, None]
    cuts = boundaries.select(cuts.reshape(-1)).reshape(-1, 2)
    chars = np.concatenate([[0], np.cumsum(first_bytes)])
    sizes = np.diff(chars[np.column_stack([bounds[:-1], cuts])], axis=1)

    forms, outputs = [], []
    prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for text, start, (low, high), (_, _, third, fourth) in zip(texts, bounds.tolist(), cuts.tolist(), numbers.tolist(), strict=False):
        prefix, middle, suffix = text[: low - start], text[low - start : high - start], text[high - start :]
        if not text or third % 100 >= 100 - plain_percent or any(mark in text for mark in (prefix_mark, suffix_mark, middle_mark)):
            forms.append("plain")
            outputs.append(text)
        elif fourth % 100 < suffix_first_percent:
            forms.append("spm")
            outputs.append(b"".join([suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle]))
        else:
            forms.append("psm")
            outputs.append(b"".join([prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle]))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": part.column("doc_id"),
            "n": tokens,
            "form": pa.array(forms, pa.string()),
            "prefix_chars": pa.array(sizes[:, 0], pa.int64(), mask=plain),
            "middle_chars": pa.array(sizes[:, 1], pa.int64(), mask=plain),
            "output": pa.array(outputs, pa.binary()).view(pa.string()),
        }
    )


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearranges each text of ``docs`` (``doc_id``, ``text``) around a middle that is left out.

    Tokens are runs of the letters A-Z and a-z, and all other characters one by one. One
    row per row: ``n`` tokens; ``form``; ``prefix_chars`` and ``middle_chars``, in
    characters; ``output``, in the order that ``form`` names: prefix, suffix and middle
    (``psm``), suffix, prefix and middle (``spm``), or the text as it was
    (``plain``), whose two lengths are null. ``plain_percent`` of the texts stay plain, and so do empty or
    null ones, which give an empty ``output``, and any that contain a marker. The id and ``seed`` alone decide the cuts. Other
    columns are ignored, and repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _rearranged(part, seed, plain_percent, suffix_first_percent)

    kept = docs.select(F.col("doc_id").cast("bigint"), "text")
    return kept.mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    before_middle = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    after_prefix_mark = F.substring_index(before_middle, PREFIX, -1)
    after_suffix_mark = F.substring_index(before_middle, SUFFIX, -1)
    prefix_first = F.concat(F.substring_index(after_prefix_mark, SUFFIX, 1), middle, after_suffix_mark)
    suffix_first = F.concat(after_prefix_mark, middle, F.substring_index(after_suffix_mark, PREFIX, 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
