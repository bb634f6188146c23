"""Toxicity scores from a classifier regularised by counterfactuals.

Every sentence gets the sum of its words' learned weights, and a document the
score of its worst sentence.  While learning, each sentence that names a group
of people is also read with the other groups' names in its place and without
the name, and any change of score is penalised.  The mere mention of a group then adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.labelled import fold, labelled_sample
from tablewright.llm.words import blocks, hash_spans, lower_ascii, row_of, spans
from tablewright.sources.tables import read_table

# Words that name groups of people.  The words of one tuple can stand for each
# other in a sentence without changing whether it is toxic.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "old", "young"),
    ("femmes", "hommes"), ("frauen", "männer"), ("mujeres", "hombres"),
)

# Documents of either label to learn from, and their greatest length.
ROWS_PER_CLASS = 2500
MAX_SAMPLE_BYTES = 30_000

THRESHOLD = 0.7

# Standard deviations above chance from which a feature is learned, and the
# pull of the weights toward 0.
MIN_DEVIATIONS = 5.0
DECAY = 1e-5

BLOCK_BYTES = 2 << 20
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
_SENTENCE_ENDS = b".!?\n"


@dataclass(frozen=True)
class Words:
    """The words of some texts: feature buckets, sentence of each word, row of each sentence."""
    features: np.ndarray
    sentence: np.ndarray
    row: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Look at each word whole and at its first letters, which inflections share."""
    data = lower_ascii(data)
    table = np.zeros(256, bool)
    table[48:58] = table[97:123] = table[128:] = True
    starts, ends, bounds = spans(data, offsets, table[data])
    features = [hash_spans(data, starts, ends)]
    for length in PREFIXES:
        features.append(hash_spans(data, starts, np.minimum(starts + length, ends)) + np.uint64(length))
    row = row_of(bounds)
    breaks = np.zeros(256, bool)
    breaks[list(_SENTENCE_ENDS)] = True
    before = np.cumsum(breaks[data])[starts] if len(data) else starts
    new = np.ones(len(starts), bool)
    new[1:] = (before[1:] != before[:-1]) | (row[1:] != row[:-1])
    return Words((np.stack(features, axis=1) % np.uint64(BUCKETS)).astype(np.int32), np.cumsum(new) - 1, row[new])


def counterfactuals(words: Words, terms: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Every swap of an identity term in the sentences: its features and those put in their place."""
    own, other = [np.empty((0, 1 + len(PREFIXES)), np.int32)], [np.empty((0, 1 + len(PREFIXES)), np.int32)]
    for group in terms:
        listed = np.frombuffer("\n".join(group).encode(), np.uint8)
        features = read_words(listed, np.array([0, len(listed)])).features
        for i, feature in enumerate(features):
            at = np.flatnonzero(words.features[:, 0] == feature[0])
            for j in range(len(features)):
                if i != j:
                    own.append(np.repeat(feature[None], len(at), axis=0))
                    other.append(np.repeat(features[j][None], len(at), axis=0))
    return np.concatenate(own), np.concatenate(other)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, words: Words, rows: int) -> np.ndarray:
        """From 0 to 1 for each row; a row without words gets that of no evidence."""
        worst = np.full(rows, -np.inf)
        np.maximum.at(worst, words.row, _sentence_scores(self.weights, words))
        worst[np.isinf(worst)] = 0.0
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30)))


def _sentence_scores(weights: np.ndarray, words: Words) -> np.ndarray:
    return np.bincount(words.sentence, weights[words.features].sum(axis=1), minlength=len(words.row))


def _telling(portions: Sequence[Words], target: np.ndarray) -> np.ndarray:
    """Features that toxic documents hold more often than chance explains.

    Without this choice the model would learn its documents by heart from
    their rare words.
    """
    toxic, all_rows = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for words in portions:
        held = np.unique(words.row[words.sentence][:, None] * np.int64(BUCKETS) + words.features)
        toxic += np.bincount(held % BUCKETS, target[held // BUCKETS], BUCKETS)
        all_rows += np.bincount(held % BUCKETS, minlength=BUCKETS)
    share = all_rows / len(target)
    expected = share * target.sum()
    spread = np.sqrt(expected * (1 - share) * (1 - target.mean())) + 1e-9
    return (toxic > 2) & ((toxic - expected) / spread > MIN_DEVIATIONS)


def train(texts: Sequence[str], labels: Sequence[int], terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
          swap_penalty: float = 10.0, rounds: int = 300, rate: float = 0.1) -> ToxicityModel:
    """Fit the word weights to document labels.

    A document's label is that of its worst sentence, which is chosen anew in
    every round.  ``swap_penalty`` weighs the squared change of score under a
    swap of identity terms, and when the term is left out, against the logistic
    loss.
    """
    target = np.asarray(labels, float)
    if not len(target) or target.min() == target.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 if len(target) and target[0] else -30.0)
    portions = []
    for row, _, data, offsets in blocks(pa.array(texts, pa.string()), BLOCK_BYTES):
        words = read_words(data, offsets)
        portions.append(Words(words.features, words.sentence, words.row + row))
    kept = _telling(portions, target)
    swaps = [counterfactuals(words, terms) for words in portions]
    own, other = (np.concatenate([swap[i] for swap in swaps]) for i in (0, 1))
    kept[own.ravel()] = kept[other.ravel()] = True
    chosen = np.flatnonzero(kept)
    place = np.zeros(BUCKETS, np.int64)
    place[chosen] = np.arange(len(chosen))
    features, sentences, rows, known = [], [], [], 0
    for words in portions:
        word, column = np.nonzero(kept[words.features])
        # Of the sentences without such features, all alike, one per document is enough.
        candidates = np.union1d(words.sentence[word], np.unique(words.row, return_index=True)[1])
        features.append(place[words.features[word, column]])
        sentences.append(np.searchsorted(candidates, words.sentence[word]) + known)
        rows.append(words.row[candidates])
        known += len(candidates)
    feature, sentence, rows = np.concatenate(features), np.concatenate(sentences), np.concatenate(rows)

    weights, bias = np.full(len(chosen), 0.5), -2.0
    balance = np.where(target > 0, 0.5 / target.sum(), 0.5 / (len(target) - target.sum()))
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, rounds + 1):
        scores = np.bincount(sentence, weights[feature], len(rows))
        order = np.lexsort((scores, rows))
        worst = order[np.append(np.diff(rows[order]) > 0, True)[:len(order)]]
        row = rows[worst]
        blame = np.zeros(len(rows))
        blame[worst] = (1 / (1 + np.exp(-np.clip(scores[worst] + bias, -30, 30))) - target[row]) * balance[row]
        gradient = np.bincount(feature, blame[sentence], len(chosen)) + DECAY * weights
        if len(own):
            mine, theirs = place[own], place[other]
            named, renamed = weights[mine].sum(axis=1), weights[theirs].sum(axis=1)
            scale = 2 * swap_penalty / len(own)
            for features, change in ((mine, 2 * named - renamed), (theirs, renamed - named)):
                gradient += np.bincount(features.ravel(), np.repeat(change * scale, own.shape[1]), len(chosen))
        gradient = np.append(gradient, blame.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    learned = np.zeros(BUCKETS, np.float32)
    learned[chosen] = weights
    return ToxicityModel(learned, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row.

    Only the text counts.  NULL and empty texts get the score of no evidence.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = ToxicityModel(*sent.value)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                scores = learned.score(read_words(data, offsets), end - row)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(scores)],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learned from two thirds of the labels.

    ``held_out`` marks the documents whose labels were not used.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    model = train(*labelled_sample(docs, labels, "toxic", ROWS_PER_CLASS, MAX_SAMPLE_BYTES))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
