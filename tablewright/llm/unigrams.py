"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word.  Dynamic
programming over their ends carries only the best score and its number of
pieces.  Ties go to the piece that starts first, as in the tokenizers library.
The scores are log-probabilities estimated from the documents themselves.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.piece_scores import UNKNOWN_PENALTY, WORD_START, fit_scores, word_starts
from tablewright.llm.pieces import PieceCodes
from tablewright.llm.words import blocks
from tablewright.llm.workers import kept
from tablewright.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

BLOCK_BYTES = 2 << 20


def read_vocabulary(path: str) -> tuple[list[str], bool]:
    """Pieces of a sentencepiece model, and whether bytes stand for unknown characters.

    The model's own scores are left out: in a BPE model they are merge ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    ordinary = [model.id_to_piece(i) for i in ids
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return ordinary, any(model.is_byte(i) for i in ids)


class UnigramCounter:
    """Counts the pieces of the best-scoring segmentation of a word."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def count(self, word: str) -> int:
        """Unknown characters count once per byte, or once per run of them without byte fallback."""
        size = len(word)
        best, pieces, open_run = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        done = 0

        def unknown_up_to(end: int) -> None:
            for at in range(done + 1, end + 1):
                step(at, None)

        def step(at: int, matches: list | None) -> None:
            top, single = None, False
            for length, score in matches or ():
                single |= length == 1
                total = score + best[at - length]
                if top is None or total > top:
                    top, pieces[at], open_run[at] = total, pieces[at - length] + 1, False
            if not single:
                total = self.unknown + best[at - 1]
                if top is None or total > top:
                    top = total
                    more = len(word[at - 1].encode()) if self.byte_fallback else not open_run[at - 1]
                    pieces[at], open_run[at] = pieces[at - 1] + more, True
            best[at] = top

        end, found = 0, []
        for last, match in self.automaton.iter(word):
            if last + 1 != end:
                if end:
                    unknown_up_to(end - 1)
                    step(end, found)
                    done = end
                end, found = last + 1, []
            found.append(match)
        if end:
            unknown_up_to(end - 1)
            step(end, found)
            done = end
        unknown_up_to(size)
        return pieces[size]


def cache_for(scores: dict[str, float], byte_fallback: bool) -> PieceCodes:
    """Token counts of words, worked out once per distinct word."""
    counter = UnigramCounter(scores, byte_fallback)

    def counts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = (w.decode() for w in words)
        found = [counter.count(WORD_START + (t[1:] if t[0] in (" ", WORD_START) else t)) for t in texts]
        return np.array(found, np.int32), np.ones(len(found), np.int64)

    return PieceCodes(counts)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row.

    Each space begins a new word, and so does the text.  NULL and empty texts
    have no tokens.  ``model_file`` is read on the driver and names the pieces;
    their scores are fitted to ``docs``.  What is sent to the tasks has the
    size of the vocabulary.
    """
    pieces, byte_fallback = read_vocabulary(model_file)
    sent = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, fit_scores(docs, pieces), byte_fallback))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, scores, byte_fallback = sent.value
        # A worker holds the counter of one fit at a time.
        held = kept("unigrams", dict)
        if name not in held:
            held.clear()
            held[name] = cache_for(scores, byte_fallback)
        cached = held[name]
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                starts, ends, bounds = word_starts(data, offsets)
                found, _ = cached.look_up(data, starts, ends)
                total = np.concatenate([[0], np.cumsum(found, dtype=np.int64)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(np.diff(total))], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan mixtures and budgets before tokenizing."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path)
