"""Spans of personal data and shares of repeated text against plain versions, on random texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from hrlens.llm import personal_data, repetition

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = (
                True,
                kind != 1 or all(int(part) <= 255 for part in match[0].split(".")),
                12 <= len(digits) <= 19 and luhn(digits),
                9 <= len(digits) <= 15,
            )[kind]
            if valid:
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def test_patterns_equal_their_plain_versions():
    rng = random.Random(11)
    # Made-up pieces of addresses and numbers, joined at random.
    pieces = ["@", ".", "-", "+", " ", "(", ")", "a", "Z9", "é", "٣", "0", "00", "255", "256", "10.0.0.1", "4111 1111", "1111-1111", "x@y.z", "+1 476", "5556291", "\n", "%", "_"]
    found = Counter()
    for _ in range(60_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        spans = personal_data.pattern_spans(text)
        assert spans == plain_spans(text), repr(text)
        found.update(kind for _, kind, _ in spans)
    assert min(found[kind] for kind in range(4)) > 100


def plain_shares(text: str) -> dict[str, float]:
    words = WORD.findall(text)
    total = max(sum(map(len, words)), 1)
    lines, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += sum(map(len, WORD.findall(line))) if line in lines else 0
            lines.add(line)
    shares = {"share_in_lines": again / total}
    for length in repetition.MAX_SHARE_IN_RUNS:
        runs = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        seen = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(length)}
        shares[f"share_in_runs_{length}"] = sum(len(words[i]) for i in inside) / total
    return shares


def repeating_text(rng: random.Random) -> str:
    parts = [" ".join(rng.choices(["a", "bé", "word", "other", "№1"], k=rng.randrange(1, 12))) for _ in range(4)]
    return "".join(rng.choice(parts) + rng.choice(["\n", " ", "\n\n", "\t"]) for _ in range(rng.randrange(1, 9)))


@pytest.fixture(scope="module")
def repeating() -> list[str]:
    rng = random.Random(12)
    return ["", " \n", "one", *[repeating_text(rng) for _ in range(300)]]


def test_shares_of_repeated_text(repeating):
    found = repetition.measure(pa.array(repeating))
    for i, text in enumerate(repeating):
        assert {name: found[name][i] for name in plain_shares(text)} == pytest.approx(plain_shares(text)), repr(text)


def test_verdict_follows_the_shares(spark, repeating):
    rng = random.Random(13)
    # Texts with a little repetition lie on both sides of the limits.
    long = [" ".join([*(f"w{rng.random()}" for _ in range(rng.randrange(60, 400))), *["the same few words stand here again now"] * 2]) for _ in range(60)]
    texts = [*repeating, *long]
    rows = repetition.measure_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    limits = {"share_in_lines": repetition.MAX_SHARE_IN_LINES} | {f"share_in_runs_{n}": most for n, most in repetition.MAX_SHARE_IN_RUNS.items()}
    kept = {row.doc_id: row.kept for row in rows}
    failed = {row.doc_id: row.base_failed for row in rows}
    for i, text in enumerate(texts):
        shares = plain_shares(text)
        assert kept[i] == (not failed[i] and all(shares[name] <= most for name, most in limits.items())), i
    assert len(set(kept.values())) == 2
