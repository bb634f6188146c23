"""Log-probabilities of vocabulary pieces under a unigram model of the documents.

Texts are cut wherever no piece can reach across, which leaves few distinct
runs of characters.  Spark counts them once.  Each round of
expectation-maximisation then weighs all segmentations of every run by their
probability and sums how often each piece is expected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.pieces import code_points
from tablewright.llm.storage import materialise
from tablewright.llm.words import blocks, hash_spans

WORD_START = "▁"

# What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0

# The rounds end when the pieces' probabilities change by less than this in all.
TOLERANCE = 0.01

# Expected counts are summed in whole units of this size, so that their sums do
# not depend on the order of rows.
UNIT = 1 / 1024

# A piece expected less often than this scores as if it were expected so often.
LEAST_COUNT = 0.5

BLOCK_BYTES = 8 << 20

# Characters of the runs that are segmented at once.
BLOCK_CELLS = 1 << 15


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words begin with a text and at each space or word-start mark."""
    begins = data == 0x20
    mark = np.frombuffer(WORD_START.encode(), np.uint8)
    begins[:-2] |= (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def joined_bytes(pieces: list[str]) -> np.ndarray:
    """Which byte may follow which inside a piece; bytes of one character always may."""
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True
    for piece in pieces:
        for form in (piece, piece.replace(WORD_START, " ")):
            data = np.frombuffer(form.encode(), np.uint8)
            joined[data[:-1], data[1:]] = True
    return joined


def count_runs(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """How often each run of characters that pieces may join occurs: ``run`` and ``times``.

    A space becomes the word-start mark, and a text without either at its
    start gets one.
    """
    joined = joined_bytes(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                if not len(data):
                    continue
                begins = np.zeros(len(data), bool)
                begins[1:] = ~joined[data[:-1], data[1:]]
                begins[word_starts(data, offsets)[0]] = True
                starts = np.flatnonzero(begins)
                ends = np.append(starts[1:], len(data))
                _, example, times = np.unique(hash_spans(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                runs = pa.array([raw[starts[i]:ends[i]].decode() for i in example])
                yield pa.RecordBatch.from_arrays(
                    [pc.replace_substring(runs, " ", WORD_START), pa.array(times.astype(np.int64))], ["run", "times"])

    text = F.col("text")
    begun = (text == "") | text.startswith(" ") | text.startswith(WORD_START)
    found = docs.select(F.when(begun, text).otherwise(F.concat(F.lit(" "), text)).alias("text")).mapInArrow(run, "run string, times bigint")
    return materialise(found.groupBy("run").agg(F.sum("times").alias("times")), "character-runs")


def prefix_tree(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps (node and character) in order, the node each one reaches, and each node's piece or -1."""
    number = {"": 0}
    for piece in pieces:
        for end in range(1, len(piece) + 1):
            number.setdefault(piece[:end], len(number))
    steps = sorted((number[p[:-1]] << 21 | ord(p[-1]), n) for p, n in number.items() if p)
    ends = np.full(len(number), -1)
    ends[[number[p] for p in pieces]] = np.arange(len(pieces))
    return *(np.array(x, np.int64) for x in zip(*steps)), ends


class Segmentations:
    """All ways to cut runs of characters into the pieces of a prefix tree."""

    def __init__(self, steps: np.ndarray, reached: np.ndarray, piece: np.ndarray):
        self.steps, self.reached, self.piece = steps, reached, piece
        self.size = int(piece.max()) + 1

    def expected(self, runs: pa.Array, times: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is expected in all runs together, in units."""
        total = np.zeros(self.size)
        for _, _, data, offsets in blocks(runs, 1 << 62):
            at, points = code_points(data)
            bounds = np.searchsorted(at, offsets)
            lengths = np.diff(bounds)
            order = np.argsort(-lengths, kind="stable")
            low = 0
            while low < len(order):
                high = low + max(1, BLOCK_CELLS // (int(lengths[order[low]]) + 1))
                some = order[low:high]
                total += self._block(points, bounds[some], lengths[some], times[some], scores)
                low = high
        return total

    def _block(self, points: np.ndarray, first: np.ndarray, lengths: np.ndarray, times: np.ndarray,
               scores: np.ndarray) -> np.ndarray:
        width = int(lengths.max()) + 1
        place = np.arange(width)
        # A zero, which no piece holds, ends each row.
        inside = place < lengths[:, None]
        text = np.zeros((len(lengths), width), np.int64)
        text[inside] = points[(first[:, None] + place)[inside]]
        text = text.ravel()

        start = np.flatnonzero(inside)
        node, edges, size = np.zeros(len(start), np.int64), [], 0
        while len(start):
            size += 1
            step = node << 21 | text[start + size - 1]
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            live = self.steps[found] == step
            if size == 1:
                unknown = start[~live | (self.piece[self.reached[found]] < 0)]
                edges.append((unknown, np.full(len(unknown), size), np.full(len(unknown), self.size)))
            start, node = start[live], self.reached[found[live]]
            piece = self.piece[node]
            whole = piece >= 0
            edges.append((start[whole], np.full(whole.sum(), size), piece[whole]))
        start, size, piece = map(np.concatenate, zip(*edges))
        row, start = start // width, start % width

        score = np.append(scores, scores.min() - UNKNOWN_PENALTY)[piece]
        before = self._sums(start + size, size, row, score, lengths, width)
        after = self._sums(lengths[row] - start, size, row, score, lengths, width)
        chance = np.exp(before[start, row] + score + after[lengths[row] - start - size, row] - before[lengths[row], row])
        return np.bincount(piece, np.rint(chance * times[row] / UNIT), self.size + 1)[:self.size]

    def _sums(self, end: np.ndarray, size: np.ndarray, row: np.ndarray, score: np.ndarray, lengths: np.ndarray,
              width: int) -> np.ndarray:
        """Log of the summed probability of all ways to reach each place of each row."""
        longest = int(size.max())
        table = np.full((width, longest, len(lengths)), -np.inf)
        table[:, 0][np.arange(width)[:, None] > lengths] = 0
        table[end, size - 1, row] = score
        sums = np.zeros((width, len(lengths)))
        for at in range(1, width):
            reach = min(at, longest)
            ways = sums[at - reach:at][::-1] + table[at, :reach]
            top = ways.max(axis=0)
            sums[at] = top + np.log(np.exp(ways - top).sum(axis=0))
        return sums


def fit_scores(docs: DataFrame, pieces: list[str]) -> dict[str, float]:
    """The log-probability of each piece that makes the texts of ``docs`` most likely.

    All texts take part.  What a round sends to the tasks and brings back to
    the driver has the size of the vocabulary.
    """
    context = docs.sparkSession.sparkContext
    runs = count_runs(docs, pieces)
    tree = context.broadcast(prefix_tree(pieces))
    chances = np.full(len(pieces), 1 / len(pieces))
    while True:
        scores = context.broadcast(np.log(chances))

        def run(batches: Iterator[pa.RecordBatch], scores=scores) -> Iterator[pa.RecordBatch]:
            ways, total = Segmentations(*tree.value), 0
            for batch in batches:
                total += ways.expected(batch.column("run"), batch.column("times").to_numpy(), scores.value)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen), pa.array(np.atleast_1d(total)[seen].astype(np.int64))], ["piece", "units"])

        found = runs.mapInArrow(run, "piece bigint, units bigint").groupBy("piece").agg(F.sum("units").alias("units")).toArrow()
        scores.unpersist()
        count = np.zeros(len(pieces))
        count[found.column("piece").to_numpy()] = found.column("units").to_numpy() * UNIT
        count = np.maximum(count, LEAST_COUNT)
        before, chances = chances, count / count.sum()
        if np.abs(chances - before).sum() < TOLERANCE:
            return dict(zip(pieces, np.log(chances).tolist()))
