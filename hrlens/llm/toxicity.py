"""A toxicity score by weak supervision.

Several voters look at each text: short lists of abusive words, by theme;
patterns such as shouting; and lists of words and word stems that the known labels
single out, which cover languages and slang that no list foresees. None is
right all the time, and some tend to fire together. A generative label model explains how often each combination of votes
occurs by a hidden label, each voter's accuracy and the correlation of pairs of
voters. It is fitted exactly, over all combinations, by expectation
maximisation; texts whose label is known take part with that label. Its
posterior labels then train a linear classifier on the words of a bounded
sample, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.storage import stored
from hrlens.llm.words import PUNCTUATION, Words, find_words, range_hashes, slices

# Abusive words by theme, in English, German, French and Spanish.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool fools retard retarded clown clowns dumm dummkopf trottel imbécile crétin débile estúpido estúpida tonto",
    "contempt": "loser losers pathetic worthless useless nobody coward cowards freak freaks versager wertlos minable nul inútil perdedor patético",
    "filth": "trash garbage scum filth filthy vermin parasite parasites pig pigs abschaum dreck schwein ordure racaille basura escoria cerdo",
    "disgust": "disgusting disgust revolting repulsive sickening hideous ugly ekelhaft widerlich dégoûtant répugnant asqueroso repugnante",
    "obscenity": "fuck fucking fucked shit shitty bullshit bitch bitches bastard asshole arschloch scheiße merde connard salope mierda puta cabrón",
    "threat": "kill murder strangle shoot burn destroy hurt töte verrecke crève muérete",
}
PATTERNS = ("shouting", "exclamations")
# Words, and stems of so many bytes, that occur in toxic texts far more often than chance allows.
MINED = {"marked_words": (0,), "marked_stems": (4, 5, 6, 8)}
VOTERS = (*LEXICONS, *PATTERNS, *MINED)

HASHED_WORDS = 1 << 18
SAMPLE_TEXTS = 10_000
EM_ROUNDS = 60
WORD_STEP = 0.004


def _hashes(words: list[str]) -> np.ndarray:
    found = find_words(pa.array(words), lower=True, separators=PUNCTUATION)
    return range_hashes(found.data, found.start, found.end)


def stem_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the first ``size`` bytes of each longer word, or of all words for size 0, and its text."""
    fits = words.end - words.start > size
    start = words.start[fits]
    end = start + size if size else words.end[fits]
    return range_hashes(words.data, start, end) + np.uint64(size), words.row[fits]


def votes_and_words(part: pa.RecordBatch, marked: dict[str, np.ndarray]) -> tuple[np.ndarray, Words, np.ndarray]:
    """For each text, its votes as the bits of a number; and the hash of every word.

    ``marked`` holds the sorted hashes of the mined voters.
    """
    words = find_words(part.column("text"), lower=True, separators=PUNCTUATION)
    hashes = words.hashes()
    texts = part.num_rows
    votes = np.zeros(texts, dtype=np.int64)

    def add(name: str, fires: np.ndarray) -> None:
        np.bitwise_or(votes, fires.astype(np.int64) << VOTERS.index(name), out=votes)

    for name, listed in LEXICONS.items():
        add(name, np.bincount(words.row[np.isin(hashes, _hashes(listed.split()))], minlength=texts) > 0)
    for name, sizes in MINED.items():
        for size in sizes if len(marked[name]) else ():
            stems, row = stem_hashes(words, size)
            at = np.minimum(np.searchsorted(marked[name], stems), len(marked[name]) - 1)
            add(name, np.bincount(row[marked[name][at] == stems], minlength=texts) > 0)
    raw = find_words(part.column("text"))
    counts = np.zeros((3, texts))
    for i, flags in enumerate(((raw.data >= 65) & (raw.data <= 90), (raw.data >= 97) & (raw.data <= 122), raw.data == 33)):
        sums = np.concatenate([[0], np.cumsum(flags)])
        counts[i] = sums[raw.text_start[1:]] - sums[raw.text_start[:-1]]
    add("shouting", counts[0] > 0.5 * (counts[0] + counts[1] + 1))
    add("exclamations", counts[2] > 0.1 * (np.diff(raw.first) + 10))
    return votes, words, hashes


@dataclass
class LabelModel:
    """``posterior[v]`` is the chance that a text with the votes ``v`` is toxic."""

    posterior: np.ndarray
    accuracy: dict[str, float]


def fit_label_model(counts: np.ndarray) -> LabelModel:
    """Fits the label model to ``counts[v, k]``: texts with votes ``v`` whose label is 0, 1 or unknown.

    The joint chance of votes and label is log-linear: a weight for the label,
    one for each voter, one for each voter's agreement with the label and one
    for each pair of voters. With few voters all combinations can be listed, so
    no sampling is needed.
    """
    size, voters = len(counts), len(VOTERS)
    bits = (np.arange(size)[:, None] >> np.arange(voters)) & 1
    pairs = np.array([(i, j) for i in range(voters) for j in range(i)])
    both = bits[:, pairs[:, 0]] * bits[:, pairs[:, 1]]
    # Rows: all combinations with label 0, then with label 1.
    shared = np.hstack([bits, both])
    features = np.vstack([np.hstack([shared, np.zeros((size, voters + 1))]), np.hstack([shared, np.ones((size, 1)), bits])]).astype(float)
    weights = np.zeros(features.shape[1])
    weights[-voters - 1] = -2.0
    weights[-voters:] = 1.0
    total = counts.sum()
    ridge = 1.0 / max(total, 1) * np.ones(len(weights))
    for _ in range(EM_ROUNDS):
        log = features @ weights
        joint = np.exp(log - log.max()).reshape(2, size)
        toxic = joint[1] / joint.sum(axis=0)
        filled = np.concatenate([counts[:, 0] + counts[:, 2] * (1 - toxic), counts[:, 1] + counts[:, 2] * toxic]) / max(total, 1)
        for _ in range(3):
            log = features @ weights
            chance = np.exp(log - log.max())
            chance /= chance.sum()
            mean = chance @ features
            slope = filled @ features - mean - ridge * weights
            curve = (features * chance[:, None]).T @ features - np.outer(mean, mean) + np.diag(ridge + 1e-6)
            step = np.linalg.solve(curve, slope)
            weights += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
    log = features @ weights
    joint = np.exp(log - log.max()).reshape(2, size)
    agree = {name: float((joint[1] @ bits[:, i] + joint[0] @ (1 - bits[:, i])) / joint.sum()) for i, name in enumerate(VOTERS)}
    return LabelModel(joint[1] / joint.sum(axis=0), agree)


@dataclass
class Classifier:
    """Weights of the votes and of hashed words; a word counts once per text."""

    bias: float
    votes: np.ndarray
    words: np.ndarray
    marked: dict[str, np.ndarray]

    def score(self, votes: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        bits = (votes[:, None] >> np.arange(len(VOTERS))) & 1
        total = self.bias + bits @ self.votes + np.bincount(row, weights=self.words[column], minlength=len(votes))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _distinct(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each text."""
    cells = np.unique(words.row * HASHED_WORDS + (hashes & np.uint64(HASHED_WORDS - 1)).astype(np.int64))
    return cells // HASHED_WORDS, cells % HASHED_WORDS


def fit_classifier(
    votes: np.ndarray, row: np.ndarray, column: np.ndarray, target: np.ndarray, marked: dict[str, np.ndarray], rounds: int = 40
) -> Classifier:
    """Logistic regression on soft labels.

    The few weights of the votes are solved for exactly. Words then learn from what
    is left, slowly, since thousands of rare ones could fit single texts.
    """
    bits = np.hstack([np.ones((len(votes), 1)), (votes[:, None] >> np.arange(len(VOTERS))) & 1])
    count = max(len(votes), 1)
    solved = np.zeros(bits.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-bits @ solved))
        curve = (bits * (chance * (1 - chance))[:, None]).T @ bits / count + 1e-4 * np.eye(len(solved))
        step = np.linalg.solve(curve, bits.T @ (target - chance) / count - 1e-4 * solved)
        solved += step * min(1.0, 3.0 / max(np.abs(step).max(), 1e-9))
    model = Classifier(float(solved[0]), solved[1:], np.zeros(HASHED_WORDS), marked)
    size = np.zeros(HASHED_WORDS)
    for _ in range(rounds):
        off = (model.score(votes, row, column) - target) / count
        slope = np.bincount(column, weights=off[row], minlength=HASHED_WORDS) + 2e-5 * model.words
        size += slope**2
        model.words -= WORD_STEP * slope / np.sqrt(size + 1e-10)
    return model


def _share(docs: DataFrame, share: float) -> DataFrame:
    """About this share of the rows, picked by the hash of their id."""
    return docs.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53) < share) if share < 1 else docs


def mine_words(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Words and stems that toxic texts hold more often than chance explains, as sorted hashes.

    ``labelled`` has ``text`` and ``toxic``. Equal texts count once. A
    likelihood-ratio test compares each stem's share of toxic texts with the
    overall one, at a level that allows for the number of stems tested.
    """
    sizes = {size: name for name, own in MINED.items() for size in own}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True, separators=PUNCTUATION)
                toxic = part.column("toxic").to_numpy()
                for size in sizes:
                    stems, row = stem_hashes(words, size)
                    order = np.lexsort((row, stems))
                    stems, row = stems[order], row[order]
                    fresh = np.append(True, (stems[1:] != stems[:-1]) | (row[1:] != row[:-1]))[: len(stems)]
                    stems, row = stems[fresh], row[fresh]
                    begin = np.flatnonzero(np.append(True, stems[1:] != stems[:-1]))[: len(stems)]
                    if len(stems):
                        n = np.diff(np.append(begin, len(stems)))
                        hits = np.add.reduceat(toxic[row], begin)
                        yield pa.RecordBatch.from_pydict({"size": np.full(len(n), size), "stem": stems[begin].view(np.int64), "n": n, "hits": hits})

    labelled = stored(labelled.groupBy("text").agg(F.max("toxic").cast("bigint").alias("toxic")), "labelled-texts")
    base = min(max(labelled.agg(F.avg("toxic")).first()[0] or 0.0, 1e-6), 0.5)
    stems = labelled.mapInArrow(run, "size bigint, stem bigint, n bigint, hits bigint")
    stems = stored(stems.groupBy("size", "stem").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")), "stem-counts")
    tested = stems.count()
    share = F.col("hits") / F.col("n")
    evidence = F.col("hits") * F.log(share / base)
    evidence += F.when(F.col("hits") < F.col("n"), (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    # The sample bounds the number of stems.
    found = stems.where((share > 0.8) & (evidence > float(np.log(20.0 * max(tested, 1))))).toArrow()
    size, stem = found.column("size").to_numpy(), found.column("stem").to_numpy().view(np.uint64)
    return {name: np.sort(stem[np.isin(size, own)]) for name, own in MINED.items()}


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Classifier:
    """Learns from the texts of ``docs`` and the labels (``doc_id``, ``toxic``) known for some of them.

    The label model uses the votes of all texts. Words are mined from about
    ``sample_texts`` labelled texts, and the classifier is fitted on about as many
    of all texts, both picked by a hash.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    known = stored(known, "known-labels")
    part_of_known = _share(docs, sample_texts / max(known.count(), 1)).where("text is not null").join(known, "doc_id")
    marked = mine_words(part_of_known.select("text", (F.col("toxic") > 0).cast("int").alias("toxic")))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "votes": votes_and_words(part, marked)[0]})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                votes, words, hashes = votes_and_words(part, marked)
                row, column = _distinct(words, hashes)
                bounds = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"votes": votes, "words": pa.ListArray.from_arrays(bounds, column.astype(np.int32))})

    voted = stored(docs.mapInArrow(vote, "doc_id bigint, votes bigint"), "toxicity-votes")
    counts = np.zeros((1 << len(VOTERS), 3))
    label = F.when(F.col("toxic").isNull(), 2).when(F.col("toxic") > 0, 1).otherwise(0).alias("label")
    for row in voted.join(known, "doc_id", "left").groupBy("votes", label).count().collect():
        counts[row["votes"], row["label"]] += row["count"]
    model = fit_label_model(counts)

    sample = _share(docs, sample_texts / max(counts.sum(), 1)).mapInArrow(features, "votes bigint, words array<int>").toArrow()
    votes = sample.column("votes").to_numpy()
    words = sample.column("words").combine_chunks()
    row = np.repeat(np.arange(len(votes)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    column = pc.list_flatten(words).to_numpy(zero_copy_only=False)
    return fit_classifier(votes, row.astype(np.int64), column.astype(np.int64), model.posterior[votes], marked)


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with ``score``, from 0 to 1, and ``predicted``.

    ``predicted`` is 1 from a score of one half on. Null texts are scored as
    empty ones. Repeated rows are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                votes, words, hashes = votes_and_words(part, shared.value.marked)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": shared.value.score(votes, *_distinct(words, hashes))})

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents whose score is below one half, all columns and repeated rows kept; null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                votes, words, hashes = votes_and_words(part, shared.value.marked)
                yield part.filter(pa.array(shared.value.score(votes, *_distinct(words, hashes)) < 0.5))

    return docs.mapInArrow(run, docs.schema)
