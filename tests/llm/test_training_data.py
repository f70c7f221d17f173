"""The training-data operators against brute force on small, made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hrlens.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    repetition,
    sharding,
    token_counts,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns whose names clash with those that the operators make.
SCHEMA = "doc_id bigint, text string, source string, shard string, copy string, steps string, row string, key string"
PASSAGE = " ".join(f"shared{i}" for i in range(50))


def random_text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(("Ab", "cé", "x#", "the", "of")) + str(rng.randrange(60)) + rng.choice((" ", " ", "\n", "\t ")) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [random_text(rng, rng.randrange(1, 150)) for _ in range(40)]
    edited = [plain[0].replace("the", "a", k) for k in range(1, 5)]
    odd = [None, "", " \n ", "one", "one two", "One two", "word " * 3000, "x" * 100_000, " a b", PASSAGE]
    inside = [f"{random_text(rng, 20)} {PASSAGE} {random_text(rng, 20)}" for _ in range(5)]
    return [*plain, *plain[:6], *edited, *odd, *inside]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "big" if i % 3 else None, "s", "c", "p", "r", "k") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    out = {row["doc_id"]: row for row in rows}
    assert len(out) == len(rows)
    return out


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repetition(docs, none, texts):
    found = by_id(repetition.measure_repetition(docs))
    for i, text in enumerate(texts):
        own = words(text)
        runs = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        inside = {k + j for k in range(len(own) - 4) if runs[tuple(own[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))
        assert tuple(found[i])[1:6] == expected, i
        assert not (found[i].kept and found[i].base_failed)
    assert repetition.measure_repetition(none).count() == 0


def test_shards_hold_every_row_once_without_gaps(docs, none, texts):
    repeated = docs.unionByName(docs.where("doc_id < 3"))
    rows = sharding.shuffle_into_shards(repeated, shards=4, bucket_bytes=2000).collect()
    assert Counter((r.doc_id, r.text, r.key) for r in rows) == Counter((r.doc_id, r.text, r.key) for r in repeated.collect())
    for shard in range(4):
        slots = [r.slot for r in rows if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shuffle_into_shards(none).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    placed = spark.range(2000).select(sharding.shard_of(["id"], 5).alias("old"), sharding.shard_of(["id"], 6).alias("new")).collect()
    moved = [row for row in placed if row.old != row.new]
    assert {row.new for row in moved} == {5} and 200 < len(moved) < 470


def test_mixture_meets_its_weights(spark, docs, none):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"))
    counts = dict(mixing.mix_sources(many, {"big": 1, "small": 3}).groupBy("source").count().collect())
    assert abs(counts["small"] - 15000) < 600 and abs(counts["big"] - 5000) < 400
    # Copies follow a Poisson distribution: the share without any is e to the minus rate.
    left = mixing.mix_sources(many, {"big": 1}, size=18000).select("doc_id").distinct().count()
    assert abs(left / 18000 - (1 - 2.718281828**-1)) < 0.02
    mixed = mixing.mix_sources(docs)
    assert mixed.where("source is null").count() > 0 and mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert mixing.mix_sources(none).count() == 0


def test_near_duplicates(docs, none, texts):
    sets = {}
    for i, text in enumerate(texts):
        own = words(lowered(text))
        sets[i] = {tuple(own[k : k + 3]) for k in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} if own else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = by_id(near_duplicates.near_duplicates(docs, words=3, percent=85))
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(texts) - 6
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicate_stage_with_null_and_repeated_ids(spark):
    rng = random.Random(8)
    a, b, c, d, e = (random_text(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (5, c), (5, c), (6, d), (6, e), (None, d), (4, c), (None, None), (None, None)]
    given = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, row string")
    left = corpus_pipeline.drop_near_duplicates(spark, given, "")
    assert left.columns == given.columns
    kept = [(None, a), (None, b), (4, c), (6, d), (6, e), (None, None), (None, None)]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(kept)


@pytest.mark.parametrize("crowded", [5000, 1])
def test_repeated_passages(docs, none, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "BUCKET_STRETCHES", crowded)
    runs = Counter(tuple(own[k : k + 35]) for own in map(words, texts) for k in range(len(own) - 34))
    found = by_id(repeated_passages.remove_repeated_passages(docs))
    for i, own in enumerate(map(words, texts)):
        gone = {k + j for k in range(len(own) - 34) if runs[tuple(own[k : k + 35])] > 1 for j in range(35)}
        left = " ".join(word for k, word in enumerate(own) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()), i
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_language_model(docs, none, texts):
    model = language_model.train(docs.where("doc_id % 4 > 0"))
    counts = Counter(word for i, text in enumerate(texts) if i % 4 for word in [*words(lowered(text)), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    found = by_id(model.score(docs))
    for i, text in enumerate(texts):
        own = [*words(lowered(text)), "\n"]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(word in counts for word in own), total)
        assert found[i].base_score == pytest.approx(sum(log10((counts[word] + 1) / (total + distinct + 1)) for word in own))
        assert found[i].score < 0
    empty = language_model.train(none)
    assert empty.score(none).count() == 0 and empty.score(docs).count() == len(texts)


def test_language_model_filter_grows_with_the_corpus(spark):
    sizes = []
    for grams in (20_000, 400_000):
        counts = spark.range(grams).select(F.xxhash64("id").alias("gram"), F.lit(4).cast("bigint").alias("n"))
        whole = language_model.whole_filter(language_model.build_filter(counts, 512), 512)
        sizes.append(len(whole.table))
        unseen = language_model.mix(np.arange(1, 100_001, dtype=np.uint64))
        assert (whole.counts(unseen) > 0).mean() < 0.015
        assert (whole.counts(counts.toArrow().column("gram").to_numpy().view(np.uint64)) >= 4).all()
    assert sizes[1] > 15 * sizes[0]
    assert language_model.blocks_for(10**12) > 1000 * language_model.blocks_for(10**6)


def test_language_model_knows_pairs_seen_once(spark):
    counts = spark.createDataFrame([(n << 40, n) for n in range(1, 5)], "gram bigint, n bigint")
    whole = language_model.whole_filter(language_model.build_filter(counts, 512), 512)
    assert whole.counts(np.arange(1, 5, dtype=np.uint64) << np.uint64(40)) == pytest.approx([1, 2, 2**1.5, 4])
    seen = [f"w{i}" for i in range(40)]
    given = spark.createDataFrame([(1, " ".join(seen)), (2, " ".join(reversed(seen)))], "doc_id bigint, text string")
    found = by_id(language_model.train(given.where("doc_id = 1")).score(given))
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 0.01


def test_language_model_scores_the_same_block_by_block(docs, monkeypatch):
    part = docs.where("doc_id % 4 > 0")
    whole = language_model.train(part)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    parted = language_model.train(part)
    assert whole.whole and not parted.whole
    assert by_id(parted.score(docs)) == by_id(whole.score(docs))


def test_benchmark_passages_with_substituted_words(spark, docs, none):
    item = "Which of these seven old rivers, named in the third book, flows north past both walled towns before it meets the sea?"
    changed = item.upper().replace("RIVERS", "streams").replace("TOWNS", "cities").replace(",", "")
    rows = [(1, f"Intro words. {item} More."), (2, f"{PASSAGE} {changed}"), (3, "Which of these seven old rivers is long?"), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id bigint, text string")
    given = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontamination.benchmark_overlaps(given, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.without_benchmark(given, bench).collect()} == {3, 4, 5}
    assert decontamination.benchmark_overlaps(none, bench).count() == 0
    assert decontamination.without_benchmark(docs, bench.limit(0)).count() == docs.count()


def test_benchmark_passages_with_words_substituted_anywhere(spark):
    items, rows = [], []
    for length in range(15, 21):
        item = [f"word{length}x{i}" for i in range(length)]
        items.append((length, " ".join(item)))
        for changes in range(1, length // 5 + 1):
            for places in combinations(range(length), changes):
                text = " ".join("other" if i in places else word for i, word in enumerate(item))
                rows.append((len(rows), f"before it {text} after it", length, length - changes))
    given = spark.createDataFrame(rows, "doc_id bigint, text string, item bigint, equal bigint")
    found = decontamination.benchmark_overlaps(given, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.equal_words) for r in found.collect()} == {(doc, item, equal) for doc, _, item, equal in rows}


def test_the_overlap_with_the_most_equal_words():
    rng = np.random.default_rng(5)
    for _ in range(300):
        equal = rng.random(rng.integers(1, 30)) < 0.75
        ranges = [(int(equal[a:b].sum()), a - b) for a, b in combinations(range(len(equal) + 1), 2) if 5 * equal[a:b].sum() >= 4 * (b - a)]
        count, begin, end = decontamination.best_overlap(np.where(equal, 1, 2), np.ones(len(equal)), 0)
        assert (count, begin - end) == max(ranges, default=(0, 0))
        assert count == equal[begin:end].sum()


def test_token_counts_match_a_public_tokenizer(docs, none, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = [("<unk>", min(score for _, score in vocabulary)), *vocabulary]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    found = by_id(token_counts.count_tokens(docs, vocabulary))
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids), i
    assert token_counts.count_tokens(none, vocabulary).count() == 0


def test_ties_go_to_the_earlier_start():
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("<unk>", -3.0), ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("▁a", -2.0), ("aba", -3.0)]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = token_counts.PieceCounter(pieces)
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice("aabb zé") for _ in range(rng.randrange(30)))
        assert counter.count(text)[0] == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_personal_data(spark, none):
    # Made-up personal data.
    number = "+1 (476) 555-6291"
    rows = [
        (1, f"Mail jo.doe+x@mail.example.com or {number}; card 4111 1111 1111 1111, host 10.0.0.255."),
        (2, "Not these: 1.2.3.999, 4111 1111 1111 1112, a@b, +12 34"),
        (3, f"Ring {number} today. " + "Many words stand between. " * 50 + "Then (476) 555-6291 again."),
        (4, None),
        (5, ""),
        (6, "9" * 50_000 + "@" * 1000),
    ]
    train = spark.createDataFrame([(i, f"Call +1 ({i % 900 + 100}) 555-{1000 + i} for é more") for i in range(400)], "doc_id bigint, text string")
    model = personal_data.train(train)
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), model))
    assert tuple(found[1])[1:5] == (1, 1, 1, 1)
    for i in (2, 4, 5, 6):
        assert tuple(found[i])[1:5] == (0, 0, 0, 0) and found[i].base_sha256 == hashlib.sha256(b"").hexdigest()
    # The later mention lacks its country code, so only the field can find it.
    assert found[3].n_phone == 1 and found[3].spans.count("phone:") == 2
    assert personal_data.find_personal_data(none, model).count() == 0


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(1)
    clean = [f"w{i}" for i in range(300)]
    # "zorgle" stands for abuse in a language that no list covers.
    abuse = ["idiot", "scum", "worthless", "disgusting", "zorglepa", "zorglemi", "zorglexu"]
    rows = []
    for i in range(1500):
        toxic = i % 6 == 0
        own = rng.choices(clean, k=60) + (rng.choices(abuse, k=4) if toxic else [])
        rng.shuffle(own)
        rows.append((i, " ".join(own), int(toxic)))
    given = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(given, given.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    found = by_id(toxicity.score_toxicity(given, model))
    held = [(found[i].predicted, toxic) for i, _, toxic in rows if i % 5 == 0]
    assert sum(p == t for p, t in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id bigint, text string")
    assert {row.predicted for row in toxicity.score_toxicity(odd, model).collect()} == {0}
    assert toxicity.without_toxic(odd, model).count() == 3
    assert toxicity.score_toxicity(none, toxicity.train(none, none.selectExpr("doc_id", "1 as toxic"))).count() == 0
