"""Texts cut for gap filling, and tokens aligned between vocabularies, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hrlens.llm import fill_in_middle, jobs, token_alignment

SCHEMA = "doc_id bigint, text string, n long, output string, pairs string, row string"
# Made-up texts with letters, markers and special tokens of several kinds.
ODD = [
    None, "", " ", "a", "ab", "é", "é\U0001f600b", "plain words\n\nhere", "x" * 200_000, "- " * 70_000, "has <S> inside", "ends in <", "<<P<M", "<|endoftext|> </s> <unk>",
    "two  spaces", "\ttab", "▁marked", "don't we'll 1234", "ü ß 漢字 かな", "    wide", "\x00 null", "Same text", "Same text",
]


def random_text(rng: random.Random) -> str:
    return "".join(rng.choice(["the ", "word", "é", "漢", "1", " ", "\n", "<", "S>", "Ab", ". "]) for _ in range(rng.randrange(1, 120)))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    return [*ODD, *(random_text(rng) for _ in range(200))]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    """Documents whose other columns have the names that the operators use."""
    where = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, text, 1, "o", "p", "r") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{where}/documents.parquet")
    return where


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_gaps_are_cut_at_token_boundaries_and_texts_restored(spark, folder, texts):
    found = {row.doc_id: row for row in jobs.gaps_to_fill(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = sha(f"1:{i}")
        first, second, third, fourth = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        low, high = sorted((first % (len(tokens) + 1), second % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
        if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
            expected = ("plain", None, None, sha(text))
        elif fourth % 100 < 20:
            expected = ("spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            expected = ("psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"))
        assert tuple(found[i]) == (i, len(tokens), *expected, sha(text)), text[:50]


def test_gaps_of_rows_without_id_or_rows_at_all(spark):
    rows = spark.createDataFrame([(None, "some words"), (None, "some words"), (3, None)], "doc_id bigint, text string")
    assert fill_in_middle.fill_in_middle(rows).count() == 3
    assert fill_in_middle.fill_in_middle(rows.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.001, 0.5, 0.9999, 1.0])
def test_position_sets_find_every_member(share):
    rng = np.random.default_rng(5)
    members = rng.random(200_001) < share
    members[70_000:140_000] = share > 0.4
    made = fill_in_middle.PositionSet(members)
    where = np.flatnonzero(members)
    assert np.array_equal(made.select(np.arange(len(where))), where)
    places = np.arange(0, 200_001, 7)
    assert np.array_equal(made.rank(places), np.concatenate([[0], np.cumsum(members)])[places])


def token_bytes(entry: str) -> bytes:
    return bytes(map(token_alignment.byte_characters().__getitem__, entry))


def test_alignment_equals_a_plain_search_for_common_ends(spark, folder, texts):
    import sentencepiece

    where = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(where, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(where, "piece_bpe_32k.model"))
    groups, links = {}, {}
    for i, text in enumerate(texts):
        groups[i], links[i] = [], []
        if not text:
            continue
        a = [(k, token_bytes(left.id_to_token(k))) for k in left.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for k in right.encode(text):
            piece = right.id_to_piece(k)
            b.append((k, bytes([int(piece[1:-1], 16)]) if right.is_byte(k) else piece.replace("▁", " ").encode()))
        if b"".join(x for _, x in a) != b"".join(x for _, x in b) or b"".join(x for _, x in a) != f" {text}".encode():
            continue
        ends = []
        for own in (a, b):
            at, by_end = 0, {}
            for k, token in own:
                at += len(token)
                by_end[at] = k
            ends.append(by_end)
        links[i] = [(ends[0][at], ends[1][at]) for at in ends[0] if at in ends[1]]
        before = 0
        for at in (at for at in ends[0] if at in ends[1]):
            groups[i].append("|".join(",".join(str(k) for end, k in own.items() if before < end <= at) for own in ends) if len(text) < 1000 else "")
            before = at
        groups[i] = (len(a), len(b), groups[i])
    counts = Counter(link for own in links.values() for link in own)
    best = {}
    for (_, k), n in counts.items():
        best[k] = max(best.get(k, 0), n)
    found = {row.doc_id: row for row in jobs.aligned_tokens(spark, folder).collect()}
    assert len(found) == len(texts)
    assert not links[texts.index("▁marked")]
    for i, text in enumerate(texts):
        row = found[i]
        n_a, n_b, own = groups[i] or (0, 0, [])
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(own), len(own))
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links[i])
        assert row.count_sum == sum(counts[link] for link in links[i])
        if not text or len(text) < 1000:
            assert row.groups_sha256 == (sha(";".join(own)) if own else "")


def test_alignment_of_no_rows(spark, folder):
    aligner = jobs.aligned_tokens
    empty = f"{folder}/none"
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{empty}/documents.parquet")
    assert aligner(spark, empty).count() == 0
