"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

Spark deals out the documents.  In each task a recursive query merges tokens:
its rows are tokens with their positions, and every step joins neighbours to
the merge table and contracts, in each piece, the leftmost pair of the lowest
rank until no pair is left.  An ordered aggregation turns ids back into bytes.

The result equals that of the tiktoken library for the same rank file and
split pattern, without special tokens.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.pieces import PieceCodes, character_classes, split_pieces
from tablewright.llm.words import blocks
from tablewright.llm.workers import kept
from tablewright.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# Text handled at once, and pieces merged by one query.
BLOCK_BYTES = 2 << 20
PIECES_PER_QUERY = 20_000

# A recursive step visits every token of a piece, so the steps of one piece
# cost the square of its length.  Longer pieces are merged with a heap.
LONG_PIECE = 400

# Tokens are keyed by (piece, first byte); 24 bits hold the byte position.
MERGE_PIECES = """
WITH RECURSIVE merging(start, finish, token, step) AS (
    SELECT start, start + 1, token, 0 FROM single_bytes
    UNION ALL
    (WITH lowest AS MATERIALIZED (
        SELECT a.start >> 24 AS piece,
               min((m.merged::BIGINT << 24) + (a.start & 16777215)) AS pair,
               arg_min(b.start, (m.merged::BIGINT << 24) + (a.start & 16777215)) AS absorbed,
               arg_min(b.finish, (m.merged::BIGINT << 24) + (a.start & 16777215)) AS finish
        FROM merging a
        JOIN merging b ON b.start = a.finish
        JOIN merges m ON m.neighbours = a.token::BIGINT * 65536 + b.token
        GROUP BY 1)
    SELECT t.start,
           CASE WHEN t.start & 16777215 = pair & 16777215 THEN l.finish ELSE t.finish END,
           CASE WHEN t.start & 16777215 = pair & 16777215 THEN (pair >> 24)::INTEGER ELSE t.token END,
           t.step + 1
    FROM merging t JOIN lowest l ON l.piece = t.start >> 24
    WHERE t.start <> l.absorbed)
)
SELECT (start >> 24)::INTEGER AS piece, token
FROM merging JOIN (SELECT start >> 24 AS piece, max(step) AS step FROM merging GROUP BY 1) last
  ON last.piece = start >> 24 AND last.step = merging.step
ORDER BY start
"""

JOIN_TOKENS = """
SELECT i.text, unhex(string_agg(v.hex, '' ORDER BY i.position)) AS bytes
FROM ids i JOIN vocabulary v ON v.token = i.token
GROUP BY 1 ORDER BY 1
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line per token with its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return parse_ranks(lines.read())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Merger:
    """One worker's DuckDB connection with the merge table and the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values()) >= 1 << 16:
            raise ValueError("the merge table packs two ranks of at most 65,535")
        self.ranks = ranks
        self.byte_token = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        pairs = np.array(list(merges), np.int64).reshape(-1, 2)
        self.merges = merges
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._table("merges", neighbours=pairs[:, 0] * 65536 + pairs[:, 1],
                    merged=np.array(list(merges.values()), np.int32))
        self._table("vocabulary", token=np.array(list(ranks.values()), np.int32),
                    hex=np.array([t.hex() for t in ranks], object))

    def _table(self, name: str, **columns: np.ndarray) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the pieces and the number of ids of each."""
        found: list[np.ndarray | None] = [None] * len(pieces)
        merge = []
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                found[i] = np.array([self.ranks[piece]], np.int32)
            elif len(piece) > LONG_PIECE:
                found[i] = self._merge_long(piece)
            else:
                merge.append(i)
        for low in range(0, len(merge), PIECES_PER_QUERY):
            part = merge[low:low + PIECES_PER_QUERY]
            for i, ids in zip(part, self._merge([pieces[i] for i in part])):
                found[i] = ids
        count = np.fromiter(map(len, found), np.int64, len(found))
        return (np.concatenate(found) if found else np.empty(0, np.int32)), count

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece = np.repeat(np.arange(len(pieces)), length)
        position = np.arange(len(piece)) - np.repeat(np.cumsum(length) - length, length)
        self.db.register("single_bytes", pa.table({
            "start": (piece << 24) + position,
            "token": self.byte_token[np.frombuffer(b"".join(pieces), np.uint8)]}))
        merged = self.db.sql(MERGE_PIECES).to_arrow_table()
        self.db.unregister("single_bytes")
        cuts = np.searchsorted(merged["piece"].to_numpy(), np.arange(1, len(pieces)))
        return np.split(merged["token"].to_numpy(), cuts)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same contraction with a heap of pairs over a linked list."""
        token = self.byte_token[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        heap = [(self.merges[pair], i, *pair) for i, pair in enumerate(zip(token, token[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if token[i] != left or j >= len(token) or token[j] != right:
                continue
            token[i], token[j], after[i] = merged, -1, after[j]
            if after[j] < len(token):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(token) and (token[a], token[b]) in self.merges:
                    heapq.heappush(heap, (self.merges[token[a], token[b]], a, token[a], token[b]))
        return np.array([t for t in token if t >= 0], np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each row of ids; row ``i`` ends at ``offsets[i + 1]``."""
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
            "position": np.arange(len(ids)), "token": ids}))
        joined = self.db.sql(JOIN_TOKENS).to_arrow_table()
        self.db.unregister("ids")
        out = [b""] * (len(offsets) - 1)
        for row, content in zip(joined["text"].to_pylist(), joined["bytes"].to_pylist()):
            out[row] = content
        return out


def _add(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids array<int>``, the token ids of ``text``, and drop ``text``.

    A NULL or empty text has no ids.  Repeated rows stay repeated.  A column
    already named ``ids`` is replaced.  ``rank_file`` is read on the driver
    and sent to the tasks; its size is that of the vocabulary.
    """
    with open(rank_file, "rb") as lines:
        content = docs.sparkSession.sparkContext.broadcast(lines.read())
    others = [f for f in docs.schema.fields if f.name.lower() not in ("text", "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = kept(("merger", content.value), lambda: Merger(parse_ranks(content.value)))
        codes = kept(("piece ids", content.value), lambda: PieceCodes(merger.encode, 1 << 20))
        classes = kept("character classes", character_classes)
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                starts, ends, bounds = split_pieces(data, offsets, classes)
                ids, count = codes.look_up(data, starts, ends)
                cuts = np.concatenate([[0], np.cumsum(count)])[bounds].astype(np.int32)
                yield _add(rest.slice(row, end - row), "ids", pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids)))

    schema = docs.select(*[f"`{f.name}`" for f in others]).withColumn("ids", F.lit(None).cast("array<int>")).schema
    return docs.select(*[f"`{f.name}`" for f in others], "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``bytes binary``, the UTF-8 bytes that ``ids`` stand for.

    NULL or empty ids give no bytes.  A column already named ``bytes`` is
    replaced.
    """
    with open(rank_file, "rb") as lines:
        content = encoded.sparkSession.sparkContext.broadcast(lines.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = kept(("merger", content.value), lambda: Merger(parse_ranks(content.value)))
        for batch in batches:
            column = batch.column("ids")
            size = np.asarray(column.value_lengths().fill_null(0))
            ends = np.cumsum(size)
            row = 0
            while row < len(size):
                done = ends[row] - size[row]
                end = max(row + 1, int(np.searchsorted(ends, done + BLOCK_BYTES // 4, "right")))
                part = column.slice(row, end - row)
                offsets = np.concatenate([[0], ends[row:end] - done])
                joined = merger.decode(part.flatten().to_numpy(zero_copy_only=False), offsets)
                yield _add(batch.slice(row, end - row), "bytes", pa.array(joined, pa.binary()))
                row = end

    encoded = encoded.drop("bytes")
    return encoded.mapInArrow(run, encoded.withColumn("bytes", F.lit(None).cast("binary")).schema)


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of its bytes.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256``, to compare tokenizer runs without
    storing the ids.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, rank_path()), rank_path())
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
