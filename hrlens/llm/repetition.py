"""Quality rules for texts: length, symbols and how much of a text repeats itself.

``measure_repetition`` hashes every run of 5 to 10 words of a text with a
rolling hash and measures which share of the text's characters lies inside
runs that occur more than once, and inside lines that repeat an earlier line.
Templates, navigation menus and looping generators score high; prose doesn't.

Each text is judged alone, so the work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.words import Words, find_words, mix, range_hashes, slices, windows

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# The largest share of characters allowed inside repeated runs of so many words.
MAX_SHARE_IN_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# The largest share of characters allowed inside lines equal to an earlier line.
MAX_SHARE_IN_LINES = 0.20

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "share_in_lines double, " + ", ".join(f"share_in_runs_{n} double" for n in MAX_SHARE_IN_RUNS)
)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums ``flags`` between successive ``bounds``."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    marks = np.empty(len(keys), dtype=bool)
    marks[order] = same[1:] | same[:-1]
    return marks


def _covered(at: np.ndarray, length: int, count: int) -> np.ndarray:
    """Marks every word inside a run of ``length`` words that begins at one of ``at``."""
    steps = np.zeros(count + 1, dtype=np.int64)
    steps[at] += 1
    steps[at + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _line_measures(words: Words, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier line of the text, and the word characters in them."""
    texts = len(words.text_start) - 1
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.unique(np.concatenate([words.text_start[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    # A line ends at its line feed, or where the next text begins.
    end = np.append(start[1:], len(words.data))
    end = end - (words.data[end - 1] == 0x0A) if len(end) else end
    first = np.searchsorted(words.start, start)
    last = np.searchsorted(words.start, end)
    full = last > first
    start, end, first, last = start[full], end[full], first[full], last[full]
    row = words.row[first]
    keys = mix(range_hashes(words.data, start, end) + row.astype(np.uint64))
    _, earliest = np.unique(keys, return_index=True)
    again = np.ones(len(keys), dtype=bool)
    again[earliest] = False
    sums = np.concatenate([[0], np.cumsum(chars)])
    inside = (sums[last] - sums[first])[again]
    return np.bincount(row[again], minlength=texts), np.bincount(row[again], weights=inside, minlength=texts)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text, by name; a null text counts as empty."""
    words = find_words(texts)
    hashes = words.hashes()
    count = len(hashes)
    letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    chars = letters[words.end] - letters[words.start]
    word_chars = _per_text(chars, words.first)
    out = {"n_words": np.diff(words.first), "word_chars": word_chars}
    out["n_symbols"] = _per_text(np.isin(words.data, np.frombuffer(SYMBOLS, dtype=np.uint8)), words.text_start)
    out["n_dup_lines"], in_lines = _line_measures(words, chars)
    shares = {"share_in_lines": in_lines}
    candidates = None
    for length in MAX_SHARE_IN_RUNS:
        at, keys = windows(words, hashes, length)
        if candidates is not None:
            # A longer run can only repeat where the shorter one does.
            keep = candidates[at]
            at, keys = at[keep], keys[keep]
        at = at[_repeated(mix(keys + words.row[at].astype(np.uint64)))]
        candidates = np.zeros(count, dtype=bool)
        candidates[at] = True
        covered = _covered(at, length, count)
        if length == REPEAT_WINDOW:
            out["n_repeat_words"] = _per_text(covered, words.first)
        shares[f"share_in_runs_{length}"] = _per_text(np.where(covered, chars, 0), words.first)
    return out | {name: value / np.maximum(word_chars, 1) for name, value in shares.items()}


def measure_repetition(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with its measures and two verdicts.

    ``base_failed`` is true for texts under ten words and for those where more
    than a fifth of the words lie in repeated five-word runs. ``kept`` is true
    for the others whose shares stay within the limits above. Null and empty
    texts have no words, so they fail. Repeated rows are each judged; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = measure(part.column("text"))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **columns})

    measured = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    clean = F.col("share_in_lines") <= MAX_SHARE_IN_LINES
    for length, most in MAX_SHARE_IN_RUNS.items():
        clean &= F.col(f"share_in_runs_{length}") <= most
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & clean)
