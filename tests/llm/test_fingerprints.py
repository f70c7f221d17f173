"""Fingerprints and their groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hrlens.llm import fingerprints

SCHEMA = "doc_id bigint, text string, fingerprint string, component string, row string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_linked(values: list[int], distance: int) -> list[int]:
    """The first member of each value's group, by comparing all pairs."""
    leader = list(range(len(values)))

    def top(i: int) -> int:
        while leader[i] != i:
            i = leader[i]
        return i

    for i, j in combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= distance:
            a, b = sorted((top(i), top(j)))
            leader[b] = a
    return [top(i) for i in range(len(values))]


def test_documents_are_grouped_by_close_fingerprints(spark):
    rng = random.Random(8)
    words = [f"{rng.choice(('Ab', 'é', 'x'))}{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two\tThree", "y" * 100_000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randrange(3, 600))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base = [*base]
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append("\n ".join(base))
    rows = [(i + 100, text, "f", "c", "r") for i, text in enumerate(texts)]
    found = {row.doc_id: row for row in fingerprints.near_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    values = [plain_fingerprint(text) for text in texts]
    leaders = smallest_linked(values, 2)
    assert len(set(leaders)) < len(set(values)) < len(texts)
    assert {i: (row.fingerprint, row.component_id) for i, row in found.items()} == {
        i + 100: (f"{value:016x}", leader + 100) for i, (value, leader) in enumerate(zip(values, leaders, strict=True))
    }


def clustered(rng: np.random.Generator, count: int) -> np.ndarray:
    """Values of which many lie within a few bits of each other."""
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64) * np.uint64(2)
    made = rng.choice(centres, count)
    for _ in range(4):
        made ^= np.where(rng.random(count) < 0.6, np.uint64(1) << rng.integers(0, 64, count, dtype=np.uint64), np.uint64(0))
    return np.unique(np.append(made, np.uint64(0)))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_trie_join_equals_all_pairs(distance):
    values = clustered(np.random.default_rng(distance), 600)
    found = fingerprints.join_trie(values, np.zeros(len(values), dtype=np.int64), distance, max_pairs=100)
    assert found.tolist() == smallest_linked(values.tolist(), distance)


def test_large_branches_are_cut_without_losing_links(spark):
    values = clustered(np.random.default_rng(9), 500)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    links = fingerprints.close_fingerprints(rows, 2, max_branch=8).collect()
    groups = fingerprints._Groups(len(values))
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    groups.unite(np.array([place[row.a] for row in links]), np.array([place[row.b] for row in links]))
    assert groups.leader.tolist() == smallest_linked(values.tolist(), 2)


def test_rows_without_ids_or_rows_at_all(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "quite another text")], "doc_id bigint, text string")
    found = fingerprints.near_fingerprints(rows).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in found) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert fingerprints.near_fingerprints(rows.limit(0)).count() == 0
