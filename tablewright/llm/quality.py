"""Quality scores by attention over a document's passages.

A text is cut into passages of equal size.  Each is encoded by how its
characters follow each other (by kind, not by letter, so that all languages
look alike) and by how often its words repeat.  Learned gates weigh the
passages, and the weighted sum is scored.  Only whole documents have labels;
the gates learn from those which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.labelled import fold, labelled_sample
from tablewright.llm.words import blocks, hash_spans, lower_ascii, row_of, split_on_space
from tablewright.sources.tables import read_table

# Documents of either label to learn from, and their greatest length.
ROWS_PER_CLASS = 2000
MAX_SAMPLE_BYTES = 30_000

THRESHOLD = 0.3

PASSAGE_BYTES = 600
BLOCK_BYTES = 2 << 20
HIDDEN = 16

# Kinds of bytes: letters by case, digits, white space, marks by use, the rest.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n",
          b".,", b"!?", b"'\"-:;()", bytes(range(128, 256)))
_N_KINDS = len(_KINDS) + 1
REPEAT_DISTANCES = (1, 2, 4, 8, 16)
N_FEATURES = _N_KINDS ** 2 + len(REPEAT_DISTANCES) + 2


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages and the text each belongs to.

    An empty text has one passage whose features are all 0.
    """
    size = np.diff(offsets)
    passages = np.maximum(1, -(-size // PASSAGE_BYTES))
    first = np.cumsum(passages) - passages
    owner = np.repeat(np.arange(len(size)), passages)
    byte_row = np.repeat(np.arange(len(size)), size)
    passage = first[byte_row] + (np.arange(len(data)) - offsets[byte_row]) // PASSAGE_BYTES

    table = np.full(256, _N_KINDS - 1, np.int64)
    for kind, members in enumerate(_KINDS):
        table[list(members)] = kind
    kinds = table[data]
    same = passage[1:] == passage[:-1]
    pairs = (passage[:-1] * _N_KINDS ** 2 + kinds[:-1] * _N_KINDS + kinds[1:])[same]
    follow = np.bincount(pairs, minlength=len(owner) * _N_KINDS ** 2).reshape(len(owner), -1)
    follow = np.sqrt(follow / np.maximum(1, follow.sum(axis=1, keepdims=True)))

    starts, ends, bounds = split_on_space(data, offsets)
    words, at = hash_spans(lower_ascii(data), starts, ends), passage[starts]
    count = np.bincount(at, minlength=len(owner))
    word_row = row_of(bounds)
    repeats = []
    for distance in REPEAT_DISTANCES:
        again = (words[distance:] == words[:-distance]) & (word_row[distance:] == word_row[:-distance])
        repeats.append(np.bincount(at[distance:][again], minlength=len(owner)) / np.maximum(1, count))
    length = np.bincount(at, ends - starts, minlength=len(owner)) / np.maximum(1, count)
    extent = np.log1p(np.bincount(passage, minlength=len(owner)))
    return np.column_stack([follow, *repeats, np.log1p(length), extent]), owner


@dataclass
class QualityModel:
    """Standardisation, gates (``tanh`` and sigmoid halves, attention) and scorer."""
    mean: np.ndarray
    scale: np.ndarray
    view: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    def forward(self, passages: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
        x = np.clip((passages - self.mean) / self.scale, -6, 6)
        view, gate = np.tanh(x @ self.view), 1 / (1 + np.exp(-x @ self.gate))
        weight = np.exp(np.clip((view * gate) @ self.attend, -20, 20))
        weight /= np.bincount(owner, weight)[owner]
        part = x @ self.score
        logit = np.bincount(owner, weight * part) + self.bias
        return x, view, gate, weight, part, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(texts: Sequence[str], labels: Sequence[int], rounds: int = 250, rate: float = 0.02,
          decay: float = 1e-3) -> QualityModel:
    """Fit gates and scorer together by gradient descent on document labels."""
    target = np.asarray(labels, float)
    rng = np.random.default_rng(7)
    model = QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), rng.normal(0, 0.1, (N_FEATURES, HIDDEN)),
                         rng.normal(0, 0.1, (N_FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(N_FEATURES), np.zeros(1))
    if not len(target) or target.min() == target.max():
        model.bias = np.array([30.0 if len(target) and target[0] else -30.0])
        return model
    portions = []
    for row, _, data, offsets in blocks(pa.array(texts, pa.string()), BLOCK_BYTES):
        features, owner = encode_passages(data, offsets)
        portions.append((features, owner + row))
    passages, owner = (np.concatenate([p[i] for p in portions]) for i in (0, 1))
    model.mean, model.scale = passages.mean(axis=0), passages.std(axis=0) + 1e-2

    names = ("view", "gate", "attend", "score", "bias")
    first, second = ({n: np.zeros_like(getattr(model, n)) for n in names} for _ in range(2))
    balance = np.where(target > 0, 0.5 / target.sum(), 0.5 / (len(target) - target.sum()))
    for step in range(1, rounds + 1):
        x, view, gate, weight, part, score = model.forward(passages, owner)
        error = (score - target) * balance
        by_passage = error[owner] * weight
        pooled = np.bincount(owner, weight * part)
        pull = by_passage * (part - pooled[owner])
        inner = pull[:, None] * model.attend
        gradient = {"score": x.T @ by_passage, "bias": np.array([error.sum()]), "attend": (view * gate).T @ pull,
                    "view": x.T @ (inner * gate * (1 - view ** 2)), "gate": x.T @ (inner * view * gate * (1 - gate))}
        for name in names:
            value = getattr(model, name)
            change = gradient[name] + (decay * value if name != "bias" else 0)
            first[name] = 0.9 * first[name] + 0.1 * change
            second[name] = 0.99 * second[name] + 0.01 * change ** 2
            setattr(model, name, value - rate * first[name] / (1 - 0.9 ** step)
                    / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every row.

    Only the text counts.  NULL and empty texts are scored as one empty
    passage.
    """
    sent = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = QualityModel(*sent.value)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                scores = learned.forward(*encode_passages(data, offsets))[-1]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(scores)],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels were not used.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    model = train(*labelled_sample(docs, labels, "quality", ROWS_PER_CLASS, MAX_SAMPLE_BYTES))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
