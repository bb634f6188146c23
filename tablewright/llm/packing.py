"""Packing tokenized documents into training sequences of one length.

Each task packs its own documents by best fit in decreasing order, in
portions of bounded size.  Longer documents are first cut into full sequences
and a rest, and nothing is lost: every segment names its document and its
place there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_pairs import parse_ranks, rank_path
from tablewright.llm.pieces import PieceCodes, character_classes, split_pieces
from tablewright.llm.words import blocks
from tablewright.llm.workers import kept
from tablewright.sources.tables import read_table

SEQUENCE_TOKENS = 2048

# The first id after the vocabulary fills the ends of sequences.
PADDING = 50_256

# Tokens packed together, and sequences in one matrix.
PORTION_TOKENS = 4 << 20
MATRIX_ROWS = 256

BLOCK_BYTES = 2 << 20

SCHEMA = ("matrix bigint, n_sequences int, ids binary, positions binary, "
          "segment_ends array<array<int>>, segments array<array<struct<doc_id: bigint, first_token: bigint>>>")
_SEGMENT = pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64())])


class RoomTree:
    """Open sequences by the room they have left.

    A leaf of the segment tree lists the sequences with exactly that much
    room; an inner node counts those below it.
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room that is enough: it and its room."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(sizes: np.ndarray, most: int) -> tuple[np.ndarray, int]:
    """The sequence for each size, largest sizes first, and how many there are."""
    rooms, sequences = RoomTree(most), 0
    placed = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = rooms.take(size)
        if found is None:
            found, sequences = (sequences, most), sequences + 1
        placed[i] = found[0]
        if found[1] > size:
            rooms.add(found[0], found[1] - size)
    return placed, sequences


def pack(doc_ids: list, tokens: list[np.ndarray], length: int, padding: int) -> Iterator[tuple]:
    """Matrices of packed ids and positions with their segments."""
    doc, first, size = [], [], []
    for i, ids in enumerate(tokens):
        for start in range(0, len(ids), length):
            doc.append(i)
            first.append(start)
            size.append(min(length, len(ids) - start))
    sizes = np.array(size, np.int64)
    placed, sequences = best_fit(sizes, length)
    order = np.argsort(placed, kind="stable")
    cuts = np.searchsorted(placed[order], np.arange(sequences + 1))
    for low in range(0, sequences, MATRIX_ROWS):
        rows = min(MATRIX_ROWS, sequences - low)
        ids, positions = np.full((rows, length), padding, "<u2"), np.zeros((rows, length), "<u2")
        ends, segments = [], []
        for row in range(rows):
            at, own_ends, own = 0, [0], []
            for i in order[cuts[low + row]:cuts[low + row + 1]].tolist():
                ids[row, at:at + size[i]] = tokens[doc[i]][first[i]:first[i] + size[i]]
                positions[row, at:at + size[i]] = np.arange(size[i])
                at += size[i]
                own_ends.append(at)
                own.append({"doc_id": doc_ids[doc[i]], "first_token": first[i]})
            ends.append(own_ends)
            segments.append(own)
        yield rows, ids.tobytes(), positions.tobytes(), ends, segments


def piece_encoder(rank_lines: bytes) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """A function that encodes pre-tokens and tells how many ids each has.

    Texts are split before, on whole arrays.  The library's own split fails on
    very long white space; here it takes each piece as it is.
    """
    encoding = tiktoken.Encoding("ranks", pat_str="(?s).+", mergeable_ranks=parse_ranks(rank_lines), special_tokens={})

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoding.encode_ordinary(piece.decode()) for piece in pieces]
        return np.array([i for own in ids for i in own], np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    return encode


def pack_documents(docs: DataFrame, rank_file: str, length: int = SEQUENCE_TOKENS, padding: int = PADDING) -> DataFrame:
    """Tokenize ``text`` and pack the ids into sequences of ``length`` tokens.

    Returns a row per matrix: its number ``matrix``, ``n_sequences``, ``ids``
    and ``positions`` (row after row, as unsigned 16-bit little-endian
    integers), and for each sequence ``segment_ends`` (cumulative lengths from
    0) and ``segments`` (the document and the place in it of each segment's
    first token).  Positions begin at 0 again with each segment.  NULL and
    empty texts have no segment.  Repeated rows are packed each.
    """
    if not 0 < length <= 1 << 16 or not 0 <= padding < 1 << 16:
        raise ValueError("length and padding must fit 16 bits")
    with open(rank_file, "rb") as lines:
        ranks = lines.read()
    if max(parse_ranks(ranks).values(), default=0) >= 1 << 16:
        raise ValueError("the ids of this vocabulary don't fit 16 bits")
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = kept(("packed pieces", content.value), lambda: PieceCodes(piece_encoder(content.value), 1 << 20))
        classes = kept("character classes", character_classes)
        number = TaskContext.get().partitionId() << 32

        def matrices(ids: list, tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            for rows, packed, positions, ends, segments in pack(ids, tokens, length, padding):
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.array([rows], pa.int32()), pa.array([packed]), pa.array([positions]),
                    pa.array([ends], pa.list_(pa.list_(pa.int32()))), pa.array([segments], pa.list_(pa.list_(_SEGMENT)))],
                    ["matrix", "n_sequences", "ids", "positions", "segment_ends", "segments"])
                number += 1

        ids, tokens, waiting = [], [], 0
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                starts, ends, bounds = split_pieces(data, offsets, classes)
                found, count = codes.look_up(data, starts, ends)
                cuts = np.concatenate([[0], np.cumsum(count)])[bounds]
                ids += batch.column("doc_id").slice(row, end - row).to_pylist()
                tokens += np.split(found.astype("<u2"), cuts[1:-1])
                waiting += len(found)
                if waiting >= PORTION_TOKENS:
                    yield from matrices(ids, tokens)
                    ids, tokens, waiting = [], [], 0
        yield from matrices(ids, tokens)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into matrices ready for a training loop."""
    return pack_documents(read_table(spark, data_dir, "documents"), rank_path())
