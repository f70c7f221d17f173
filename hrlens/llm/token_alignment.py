"""Which tokens of two tokenizers go together.

Both tokenizers encode every whole text. Where tokens of both begin with a space at
the same byte, the text is cut into windows, mostly words. A window's
alignment depends only on its token ids, so each combination of ids is aligned once
and then remembered.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.llm.storage import stored
from hrlens.llm.words import slices

# How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WINDOWS = 500_000
# Separates the two ids of a pair in one number.
_PAIR = 1 << 32
# Ends the ids of the first tokenizer in a window.
_END = -1


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves. The other bytes follow in
    order from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in JSON form, whose ids follow the order of its merges."""

    def __init__(self, content: bytes):
        model = json.loads(content)["model"]
        merged = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        if [model["vocab"]["".join(pair)] for pair in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the vocabulary's ids don't follow its merges")
        byte_of = byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in model["vocab"].items() if i < 256 + len(merged)}
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self._encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)


class PieceTokenizer:
    """A sentencepiece model, which puts a space before every text."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.tokens = []
        for i in range(len(self._model)):
            piece = self._model.id_to_piece(i)
            self.tokens.append(bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), dtype=np.int32)


@dataclass
class Alignment:
    """A text's tokens and groups; ``links`` holds the last ids of each group as one number."""

    n_a: int
    n_b: int
    groups: str
    links: np.ndarray


class Aligner:
    """Aligns the tokens of a byte-level and a sentencepiece tokenizer."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a, self.b = ByteTokenizer(byte_model), PieceTokenizer(piece_model)
        self._sizes = [np.array([len(token) for token in own.tokens]) for own in (self.a, self.b)]
        self._spaced = [np.array([token.startswith(b" ") for token in own.tokens]) for own in (self.a, self.b)]
        # Every id with what may follow it: in A another token or those of B, in B
        # another token, group or window.
        self._written = [f"{i}{mark}" for i in range(len(self.a.tokens)) for mark in ",|"]
        self._written += [f"{i}{mark}" for i in range(len(self.b.tokens)) for mark in ",;\n"]
        self._known: dict[bytes, tuple[str, tuple[int, ...]] | None] = {}

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """The groups of each text; none if it is empty or a tokenizer changes it."""
        cut = [self._windows(text) for text in texts]
        wanted = set(chain.from_iterable(windows for _, _, windows in cut))
        fresh = wanted.difference(self._known)
        if len(self._known) + len(fresh) > KNOWN_WINDOWS:
            self._known, fresh = {}, wanted
        self._learn(list(fresh))
        out = []
        for n_a, n_b, windows in cut:
            found = list(map(self._known.__getitem__, windows))
            # Byte-level tokens always spell the text, so those of B do if every window agrees.
            if not found or None in found:
                out.append(Alignment(0, 0, "", np.zeros(0, dtype=np.int64)))
                continue
            groups, links = zip(*found, strict=True)
            out.append(Alignment(n_a, n_b, ";".join(groups), np.fromiter(chain.from_iterable(links), dtype=np.int64)))
        return out

    def _windows(self, text: str | None) -> tuple[int, int, list[bytes]]:
        """Encodes a text and cuts it where tokens of both that begin with a space start at the same byte."""
        if not text:
            return 0, 0, []
        a, b = self.a.encode(" " + text), self.b.encode(text)
        starts, anchors = [], []
        for ids, sizes, spaced in zip((a, b), self._sizes, self._spaced, strict=True):
            own = np.cumsum(sizes[ids]) - sizes[ids]
            starts.append(own)
            anchors.append(own[spaced[ids]])
        shared = np.intersect1d(*anchors, assume_unique=True)
        if not len(shared) or shared[0]:
            return 0, 0, []
        return len(a), len(b), id_tuples(a, b, *(np.searchsorted(own, shared) for own in starts))

    def _learn(self, windows: list[bytes]) -> None:
        """Aligns new windows, all at once, and remembers the result; None where the tokens don't spell the same."""
        split = [np.frombuffer(b"".join(windows), dtype=np.int32)]
        window = np.repeat(np.arange(len(windows)), [len(ids) // 4 for ids in windows])
        end = split[0] == _END
        second = np.cumsum(end) > window
        split = [split[0][~second], split[0][second & ~end]]
        window_a, window_b = window[~second], window[second & ~end]
        spelled = [b"".join(map(own.tokens.__getitem__, ids.tolist())) for own, ids in zip((self.a, self.b), split, strict=True)]
        sizes_a, sizes_b = (sizes[ids] for sizes, ids in zip(self._sizes, split, strict=True))
        sums = [np.bincount(of, weights=sizes, minlength=len(windows)) for of, sizes in ((window_a, sizes_a), (window_b, sizes_b))]
        if spelled[0] != spelled[1] or not np.array_equal(*sums):
            if len(windows) == 1:
                self._known[windows[0]] = None
                return
            # Halves lead to the few windows at fault.
            self._learn(windows[: len(windows) // 2])
            self._learn(windows[len(windows) // 2 :])
            return

        (a, b), end_a, end_b = split, np.cumsum(sizes_a), np.cumsum(sizes_b)
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        # The tokens of A in each group, then those of B, in one row.
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, stop_b[:-1]), np.diff(stop_a, prepend=0))] = a * 2 + last_a
        closes = last_b.astype(np.int64) + (np.diff(window_b, append=len(windows)) > 0)
        order[np.arange(len(b)) + np.repeat(stop_a, np.diff(stop_b, prepend=0))] = 2 * len(self.a.tokens) + b * 3 + closes
        groups = "".join(map(self._written.__getitem__, order.tolist())).split("\n")
        links = (a[last_a].astype(np.int64) * _PAIR + b[last_b]).tolist()
        stops = np.cumsum(np.bincount(window_a[last_a], minlength=len(windows))).tolist()
        for ids, group, low, high in zip(windows, groups, [0, *stops], stops, strict=False):
            self._known[ids] = group, tuple(links[low:high])


def id_tuples(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> list[bytes]:
    """The ids of every window, those of A, an end mark and those of B, packed as 32-bit numbers.

    Window ``i`` begins at token ``cuts_a[i]`` of A and ``cuts_b[i]`` of B.
    """
    ends_a, ends_b = np.append(cuts_a[1:], len(a)), np.append(cuts_b[1:], len(b))
    number = np.arange(len(cuts_a))
    packed = np.full(len(a) + len(b) + len(number), _END, dtype=np.int32)
    packed[np.arange(len(a)) + np.repeat(cuts_b + number, ends_a - cuts_a)] = a
    packed[np.arange(len(b)) + np.repeat(ends_a + number + 1, ends_b - cuts_b)] = b
    stops = ((ends_a + ends_b + number + 1) * packed.itemsize).tolist()
    raw = packed.tobytes()
    return [raw[low:high] for low, high in zip([0, *stops[:-1]], stops, strict=True)]


# One aligner for each Python worker, with the models it was made from.
_OWN: list[tuple[tuple[bytes, bytes], Aligner]] = []


def _aligner(models: tuple[bytes, bytes]) -> Aligner:
    if not _OWN or _OWN[0][0] != models:
        _OWN[:] = [(models, Aligner(*models))]
    return _OWN[0][1]


def _aligned(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """Every row's tokens, groups and distinct links, the latter with their number."""
    models = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(models.value)
        for batch in batches:
            for part in slices(batch):
                columns = {name: [] for name in ("n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times")}
                for found in aligner.align(part.column("text").to_pylist()):
                    pairs, times = np.unique(found.links, return_counts=True)
                    digest = hashlib.sha256(found.groups.encode()).hexdigest() if found.n_a else ""
                    row = (found.n_a, found.n_b, len(found.links), digest, pairs, times)
                    for column, value in zip(columns.values(), row, strict=True):
                        column.append(value)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                arrays = {name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), kinds, strict=True)}
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **arrays})

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def align_tokens(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """Aligns the tokens of two tokenizers in every text of ``docs`` (``doc_id``, ``text``).

    ``byte_model`` is the content of a byte-level BPE file in JSON form, A, and ``piece_model``
    that of a sentencepiece file, B. Both encode the text after one space, and strings of
    special tokens are plain text. Bytes at which tokens of both end cut the text into groups, and
    the two tokens that end there are linked.

    One row per row: ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``, links whose pair of ids is the most frequent
    one in all texts for its B id, ties included; ``count_sum``, the sum over links of how often
    their pair is linked in all texts; ``groups_sha256``, the hash of all groups as ``a1,a2|b1;a3|b2``. Null and empty texts, and those that a tokenizer changes, have zeros
    and an empty hash. Repeated rows each count and give a row. Other columns are ignored.
    """
    aligned = _aligned(docs, byte_model, piece_model).withColumn("row", F.monotonically_increasing_id())
    aligned = stored(aligned, "aligned-tokens")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    counts = links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair") % _PAIR))
    counts = stored(counts.select("pair", "total", (F.col("total") == most).alias("best")), "pair-counts")
    # Of two tokens that end together, one is the end of the other. So there are
    # no more pairs than the two vocabularies have bytes, however many texts there are.
    scored = links.join(F.broadcast(counts), F.col("pairs") == F.col("pair"))
    sums = scored.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("total")).alias("count_sum"),
    )
    measures = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return aligned.drop("pairs", "times").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *measures, "groups_sha256")
