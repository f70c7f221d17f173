"""Finds personal data: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
that are written in full. The field finds mentions that the patterns miss, for instance
a phone number repeated later without its country code. Its nodes are the
tokens that hold a digit or an @. Each has a label: one of the four kinds, or none.

* Node potentials come from the token's shape and those of its neighbours.
* Chain potentials join neighbouring nodes.
* Skip potentials join a token to the last one before it that holds the same or
  similar characters, however far apart, so that a document labels an entity the
  same way throughout.

Loopy message passing settles the labels. All potentials are learned from what the
patterns find in a bounded sample of texts; every text is then labelled.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LABELS = len(KINDS) + 1

# The local part of an address is found from its @ backwards, which keeps the search linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does; the look-behind skips the other starts.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")

SAMPLE_TEXTS = 20_000
ROUNDS = 12
# How sure the field must be of a kind before it adds a span.
MIN_BELIEF = 0.9

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    """The check sum that payment card numbers satisfy."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """The spans that the four patterns find, ordered by start, then kind."""
    spans, last = [], 0
    if not _MARKED.search(text):
        return spans
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            spans.append((start, 0, last))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _shape(token: str) -> str:
    """The token with digits as 9 and letters as a, where runs of letters shrink to one."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", token))[:24]


@dataclass
class Graph:
    """The nodes of some texts: ``label`` is what the patterns say, ``features`` what the field sees."""

    text: list[int] = field(default_factory=list)
    start: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)

    def add(self, number: int, text: str, spans: list[Span]) -> None:
        """Adds the nodes of one text, found around its digits and @ signs."""
        seen: dict[str, int] = {}
        before, position, at = "", 0, 0
        while mark := _MARKED.search(text, position):
            start = mark.start()
            while start > position and not text[start - 1] in " \t\n\v\f\r":
                start -= 1
            token = _TOKEN.match(text, start)
            position = token.end()
            core = token[0].strip(".,;:!?\"'<>[]{}|#$&*%")
            if not core:
                continue
            begin = start + token[0].index(core)
            end = begin + len(core)
            while at < len(spans) and spans[at][2] <= begin:
                at += 1
            # A later span can't begin before this one ends unless kinds overlap; the first then decides.
            label = spans[at][1] if at < len(spans) and spans[at][0] < end else NONE
            node = len(self.text)
            follower = _TOKEN.search(text, position, position + 40)
            near = bool(self.text) and self.text[-1] == number and start - self.end[-1] <= 2
            if near:
                self.chain.append((node - 1, node))
            shape = _shape(core)
            digits = _digits(core)
            after = _shape(follower[0]) if follower and _MARKED.search(follower[0]) else ""
            check = passes_luhn(digits) if 12 <= len(digits) <= 19 else ""
            self.features.append((f"own {shape}", f"before {before if near else ''}", f"after {after}", f"check {check}"))
            self.text.append(number)
            self.start.append(begin)
            self.end.append(end)
            self.label.append(label)
            before = shape
            # The same characters, or the same part before an @, or the same long number however it is written.
            names = {core.lower(), core.lower().partition("@")[0]} | ({digits} if len(digits) >= 7 else set())
            for name in names - {""}:
                if len(name) >= 5:
                    if name in seen:
                        self.skip.append((seen[name], node))
                    seen[name] = node


@dataclass
class Potentials:
    """Logarithms of the field's factors."""

    prior: np.ndarray
    features: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray


def learn(rows: list[tuple[tuple[str, ...], int]], chain: np.ndarray, skip: np.ndarray) -> Potentials:
    """Fits each factor to its own counts; a rare feature says little."""
    prior = np.ones(LABELS)
    counts: dict[str, np.ndarray] = {}
    for features, label in rows:
        prior[label] += 1
        for name in features:
            counts.setdefault(name, np.zeros(LABELS))[label] += 1
    prior /= prior.sum()
    # How much likelier a label is with the feature than without.
    weights = {name: np.log((n + 4 * prior) / (n.sum() + 4) / prior) for name, n in counts.items()}

    def pull(table: np.ndarray) -> np.ndarray:
        table = table + table.T + np.outer(prior, prior) * 4 + 0.01
        share = table / table.sum()
        return np.log(share / np.outer(share.sum(1), share.sum(0)))

    return Potentials(np.log(prior), weights, pull(chain), pull(skip))


def beliefs(graph: Graph, model: Potentials) -> np.ndarray:
    """The chance of each label at each node after ``ROUNDS`` rounds of message passing."""
    node = np.tile(model.prior, (len(graph.text), 1))
    for i, features in enumerate(graph.features):
        for name in features:
            if name in model.features:
                node[i] += model.features[name]
    known = np.array(graph.label)
    sure = known != NONE
    # What a pattern found is certain.
    node[sure] = -50.0
    node[np.flatnonzero(sure), known[sure]] = 0.0
    edges = np.array(graph.chain + graph.skip, dtype=np.int64).reshape(-1, 2)
    if len(edges):
        factor = np.concatenate([np.tile(model.chain, (len(graph.chain), 1, 1)), np.tile(model.skip, (len(graph.skip), 1, 1))])
        source = np.concatenate([edges[:, 0], edges[:, 1]])
        target = np.concatenate([edges[:, 1], edges[:, 0]])
        factor = np.concatenate([factor, factor.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS):
            total = node.copy()
            np.add.at(total, target, messages)
            sent = (total[source] - messages[back])[:, :, None] + factor
            top = sent.max(axis=1, keepdims=True)
            fresh = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            # Half the old message keeps loops from swinging.
            messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
        np.add.at(node, target, messages)
    node = np.exp(node - node.max(axis=1, keepdims=True))
    return node / node.sum(axis=1, keepdims=True)


def added_spans(graph: Graph, model: Potentials, texts: int) -> list[list[Span]]:
    """The spans that the field adds to each text; neighbours with one label form one span."""
    out: list[list[Span]] = [[] for _ in range(texts)]
    if not graph.text:
        return out
    chance = beliefs(graph, model)
    joined = {b: a for a, b in graph.chain}
    last = -1
    for i, (label, best) in enumerate(zip(chance.argmax(axis=1).tolist(), chance.max(axis=1).tolist(), strict=True)):
        if label == NONE or best < MIN_BELIEF or graph.label[i] != NONE:
            continue
        own = out[graph.text[i]]
        if own and joined.get(i) == last and own[-1][1] == label:
            own[-1] = (own[-1][0], label, graph.end[i])
        else:
            own.append((graph.start[i], label, graph.end[i]))
        last = i
    return out


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Potentials:
    """Learns the potentials from about ``sample_texts`` texts, picked by the hash of their content."""
    share = sample_texts / max(docs.count(), 1)
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0**-53)
    sample = docs.select("text").where("text is not null").where(place < share)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graph = Graph()
            for number, text in enumerate(batch.column("text").to_pylist()):
                graph.add(number, text, pattern_spans(text))
            label = graph.label
            rows = Counter(("\t".join(f), label[i], -1, 0) for i, f in enumerate(graph.features))
            for kind, edges in ((1, graph.chain), (2, graph.skip)):
                rows.update(("", label[a], label[b], kind) for a, b in edges)
            names, ones, others, kinds = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array(x, pa.int64()) for x in (ones, others, kinds, rows.values()))], ["names", "one", "other", "kind", "n"]
            )

    found = sample.mapInArrow(counted, "names string, one bigint, other bigint, kind bigint, n bigint")
    tables = np.zeros((3, LABELS, LABELS))
    rows = []
    for row in found.groupBy("names", "one", "other", "kind").agg(F.sum("n").alias("n")).collect():
        if row.kind:
            tables[row.kind, row.one, row.other] += row.n
        else:
            rows += [(tuple(row.names.split("\t")), row.one)] * row.n
    return learn(rows, tables[1], tables[2])


def find_personal_data(docs: DataFrame, model: Potentials) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the personal data in its text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what the patterns
    find and ``base_sha256`` is the digest of those spans. ``spans`` lists them with
    those that the field adds, as kind:start:end in characters, ordered by start, then
    kind. Null and empty texts have none. Repeated rows are each searched; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                graph, base = Graph(), []
                for number, text in enumerate(texts):
                    base.append(pattern_spans(text))
                    graph.add(number, text, base[-1])
                added = added_spans(graph, shared.value, len(texts))
                counts = {f"n_{name}": pa.array([sum(s[1] == kind for s in own) for own in base], pa.int64()) for kind, name in enumerate(KINDS)}
                digests = [hashlib.sha256(_named(own).encode()).hexdigest() for own in base]
                spans = [_named(sorted(own + more)) for own, more in zip(base, added, strict=True)]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **counts, "base_sha256": digests, "spans": spans})

    schema = "doc_id bigint, " + ", ".join(f"n_{name} bigint" for name in KINDS) + ", base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
