"""Words of many texts at once, as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These six are single bytes in UTF-8 and never
part of another character, so words are found on the bytes of a whole Arrow
column without a Python loop over rows.

Every word gets a 64-bit hash: a polynomial over its bytes with an odd base,
taken from prefix sums, then mixed. Hashes depend only on the word's bytes and
the constants below, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# One random value for each byte, so that words that differ in a few bits of one letter end far apart.
BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(0, 1 << 64, 256, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Every ASCII character but letters and digits, for jobs in which punctuation doesn't matter.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20


@dataclass
class Words:
    """The words of ``n`` texts, in order.

    ``data`` holds the bytes of all texts. Word ``i`` is
    ``data[start[i]:end[i]]`` and belongs to text ``row[i]``. The words of text
    ``r`` are those from ``first[r]`` up to ``first[r + 1]``, and its bytes begin at
    ``text_start[r]`` and end where those of the next text begin.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    text_start: np.ndarray

    def joined(self, low: int, high: int) -> bytes:
        """The words from ``low`` up to ``high`` with one space between them."""
        raw, start, end = self.data, self.start, self.end
        return b" ".join([raw[start[i] : end[i]].tobytes() for i in range(low, high)])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return range_hashes(self.data, self.start, self.end)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every range ``data[start[i]:end[i]]``."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(INVERSE, len(data) + 1)[start])


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1; the usual lengths are kept."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, 1), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if count <= 2 * SLICE_BYTES:
            _POWERS[int(base)] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def find_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Finds the words of every text; a null text has none. ``lower`` turns A-Z into a-z.

    ``separators`` marks the bytes that part words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(0, dtype=np.uint8)
    if buffers[2] is not None and len(texts):
        data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, dtype=np.int64)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    # A word starts at a letter after a separator or at the start of a text, and ends likewise.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, row, first, offsets)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``SLICE_BYTES`` of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of ``length`` words within one text, and a hash of the run."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for i in range(1, length):
        total *= BASE
        total += hashes[i : count + i]
    at = np.flatnonzero(words.row[:count] == words.row[length - 1 :])
    return at, mix(total[at])
