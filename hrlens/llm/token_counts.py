"""Exact token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts a text into the pieces whose scores add up to the
highest total. An Aho-Corasick automaton lists every piece that occurs in a
word; dynamic programming then carries two numbers along the word, the best
total so far and how many pieces it took. Words are independent of each other,
so each distinct one is worked out once, many at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.words import slices

SPACE = "▁"
# What a character outside the vocabulary costs below the lowest score.
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 400_000
# Joins words for the search; no piece holds it.
_BREAK = "\x00"


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file, scored by Zipf's law from their rank.

    Byte pieces come last in no order of frequency, so they get the lowest
    score. They are only used for characters that no piece covers.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(plain))))
    pieces = [(model.id_to_piece(i), -math.log(rank + 1) - total) for rank, i in enumerate(plain)]
    lowest = min(score for _, score in pieces)
    return pieces + [(model.id_to_piece(i), lowest) for i in range(len(model)) if model.is_byte(i)]


class PieceCounter:
    """Counts the pieces of words under a vocabulary of pieces and scores.

    Ties go to the path whose last piece began earlier. A character that no
    piece covers alone may be skipped at a penalty: it counts as its bytes if
    the vocabulary has pieces for all bytes, else each run of such characters
    counts as one.
    """

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for number, (piece, _) in enumerate(vocabulary):
            if piece and _BREAK not in piece:
                self.automaton.add_word(piece, number)
        self.automaton.make_automaton()
        self.length = np.array([len(piece) for piece, _ in vocabulary])
        self.score = np.array([score for _, score in vocabulary])
        self.unknown = self.score.min() - UNKNOWN_PENALTY
        names = {piece for piece, _ in vocabulary}
        self.by_bytes = all(f"<0x{i:02X}>" in names for i in range(256))
        self.known: dict[str, tuple[int, float]] = {}

    def count(self, text: str) -> tuple[int, float]:
        """The number of pieces of ``text`` and their total score."""
        return self.count_all([text])[0]

    def count_all(self, texts: list[str]) -> list[tuple[int, float]]:
        words = [split_words(text) for text in texts]
        fresh = list({word for own in words for word in own if word not in self.known})
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.known = {}
            fresh = list({word for own in words for word in own})
        self.known.update(zip(fresh, self._solve(fresh), strict=True))
        out = []
        for own in words:
            found = [self.known[word] for word in own]
            out.append((sum(n for n, _ in found), math.fsum(score for _, score in found)))
        return out

    def _solve(self, words: list[str]) -> list[tuple[int, float]]:
        if not words:
            return []
        joined = _BREAK.join(words) + _BREAK
        sizes = np.array([len(word) for word in words])
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        word_of = np.repeat(np.arange(len(words)), sizes + 1)
        # At each end, longer pieces come first: they begin earlier.
        count = len(self.length)
        found = np.fromiter((end * count + piece for end, piece in self.automaton.iter(joined)), dtype=np.int64)
        end, piece = found // count + 1, found % count
        start = end - self.length[piece]
        # Characters without a piece of their own can be skipped.
        alone = np.zeros(len(joined), dtype=bool)
        alone[start[end - start == 1]] = True
        alone[first + sizes] = True
        skipped = np.flatnonzero(~alone)
        width = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        width = 1 + (width > 0x7F).astype(np.int64) + (width > 0x7FF) + (width > 0xFFFF)
        start = np.concatenate([start, skipped])
        score = np.concatenate([self.score[piece], np.full(len(skipped), self.unknown)])
        unknown = np.arange(len(start)) >= len(piece)
        end = np.concatenate([end, skipped + 1])
        depth = end - first[word_of[start]]
        order = np.argsort(depth * (len(joined) + 1) + end, kind="stable")
        start, end, score, unknown, depth = start[order], end[order], score[order], unknown[order], depth[order]

        best = np.zeros(len(joined) + 1)
        pieces = np.zeros(len(joined) + 1, dtype=np.int64)
        after_unknown = np.zeros(len(joined) + 1, dtype=bool)
        bounds = np.searchsorted(depth, np.arange(1, (depth[-1] if len(depth) else 0) + 2))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own_start, own_end = start[low:high], end[low:high]
            total = best[own_start] + score[low:high]
            group = np.flatnonzero(np.append(True, own_end[1:] != own_end[:-1]))
            top = np.repeat(np.maximum.reduceat(total, group), np.diff(np.append(group, high - low)))
            # The first of the best in each group has the earliest start.
            tied = np.flatnonzero(total == top)
            tied = tied[np.append(True, own_end[tied[1:]] != own_end[tied[:-1]])]
            at, origin, lost = own_end[tied], own_start[tied], unknown[low:high][tied]
            best[at] = total[tied]
            after_unknown[at] = lost
            more = width[origin] if self.by_bytes else np.where(after_unknown[origin], 0, 1)
            pieces[at] = pieces[origin] + np.where(lost, more, 1)
        last = first + sizes
        return list(zip(pieces[last].tolist(), best[last].tolist(), strict=True))


def split_words(text: str) -> list[str]:
    """Cuts before every space, which becomes part of the word after it."""
    if not text:
        return []
    marked = text.replace(" ", SPACE)
    parts = (marked if marked[0] == SPACE else SPACE + marked).split(SPACE)
    return [SPACE + part for part in parts[1:]]


def count_tokens(docs: DataFrame, vocabulary: Sequence[tuple[str, float]]) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with ``n_tokens`` and ``score``, their total score.

    Null and empty texts have no tokens. Repeated rows are each counted; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            for part in slices(batch):
                found = counter.count_all([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), "n_tokens": pa.array([n for n, _ in found], pa.int64()), "score": pa.array([s for _, s in found], pa.float64())}
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, score double")
