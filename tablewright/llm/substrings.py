"""Removing word sequences that occur more than once, in any document.

Any repeated run of ``2 * block - 1`` words holds a whole block of ``block``
words at a position divisible by ``block``.  The documents' non-overlapping
blocks are therefore the reference, every rolling window of that many words
probes it, and only text around a hit is examined further: there, each full
window is compared exactly with those around all other hits.

Word sequences are compared by 62-bit hashes.  Probes are packed by hash range
and sent once per portion of text and value, so a passage in a third of all
documents weighs no more than a rare one.  A portion is cut into a bounded number
of ranges; where the documents need more, merged portions are cut again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import materialise
from tablewright.llm.words import blocks, hash_spans, hash_windows, row_of, split_on_space
from tablewright.sources.tables import read_table

WINDOW_WORDS = 35

# Text hashed at once, and text whose probes one group compares.
BLOCK_BYTES = 4 << 20
BYTES_PER_GROUP = 8 << 20

# Most hash ranges that one row of probes is cut into, and text whose probes are merged before they are cut again.
FAN_OUT = 4096
BYTES_PER_MERGE = 32 << 20

# The two low bits of a packed probe.
REFERENCE, REPEATED = np.uint64(2), np.uint64(1)
_FLAGS = np.uint64(3)


def _runs(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``length`` words, and the word each begins at."""
    hashes = hash_windows(words, length)
    row = row_of(bounds)
    start = np.flatnonzero(row[:len(hashes)] == row[length - 1:]) if len(hashes) else np.empty(0, np.int64)
    return hashes[start] & ~_FLAGS, start


def _aligned(start: np.ndarray, bounds: np.ndarray, block: int) -> np.ndarray:
    """Which runs begin at a multiple of ``block`` words within their row."""
    return (start - bounds[row_of(bounds)[start]]) % block == 0


_PROBES = pa.schema([("part", pa.int64()), ("probes", pa.binary())])


def _cut(packed: np.ndarray, low: int, high: int, parts: int) -> pa.Table:
    """Sorted probes by range, numbered ``low`` to ``high`` - 1 of ``parts`` equal ranges of all hashes."""
    edges = (np.arange(low + 1, high, dtype=object) * (1 << 64) // parts).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(packed, edges), [len(packed)]])
    filled = np.flatnonzero(np.diff(cuts))
    return pa.table([low + filled, [packed[cuts[i]:cuts[i + 1]].tobytes() for i in filled]], schema=_PROBES)


def _merged(packed: np.ndarray) -> np.ndarray:
    """Probes in order and each once, with a mark on those that recur."""
    packed = np.sort(packed)
    first, many, flags = _grouped(packed)
    return (packed[first] & ~_FLAGS) | flags | many.astype(np.uint64)


def _unpacked(probes: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(p.as_buffer(), "<u8") for p in probes])


def _probes(docs: DataFrame, block: int, parts: int) -> DataFrame:
    """Pack the distinct rolling windows of each portion of text by hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                starts, ends, bounds = split_on_space(data, offsets)
                hashes, start = _runs(hash_spans(data, starts, ends), bounds, block)
                if not len(hashes):
                    continue
                packed = _merged(hashes | np.where(_aligned(start, bounds, block), REFERENCE, np.uint64(0)))
                yield from _cut(packed, 0, parts, parts).to_batches()

    return docs.select("text").mapInArrow(run, "part bigint, probes binary")


def _finer(probes: DataFrame, parts: int, fan_out: int, merges: int) -> DataFrame:
    """Cut each of ``parts`` ranges into ``fan_out``, after merging its probes in ``merges`` shares.

    A merged row holds many portions of text, so its pieces stay large and
    their number grows no faster than the text.
    """

    def cut(key: tuple, table: pa.Table) -> pa.Table:
        low = key[0].as_py() * fan_out
        return _cut(_merged(_unpacked(table["probes"])), low, low + fan_out, parts * fan_out)

    shares = probes.withColumn("share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(merges)))
    return shares.groupBy("part", "share").applyInArrow(cut, "part bigint, probes binary")


def _by_hash_range(docs: DataFrame, block: int, size: int) -> DataFrame:
    """Probes in ranges so narrow that each holds those of about ``BYTES_PER_GROUP`` of text."""
    wanted = size // BYTES_PER_GROUP + 1
    parts = min(wanted, FAN_OUT)
    probes = _probes(docs, block, parts)
    while parts < wanted:
        fan_out = min(-(-wanted // parts), FAN_OUT)
        probes = _finer(materialise(probes, "probes"), parts, fan_out, size // parts // BYTES_PER_MERGE + 1)
        parts *= fan_out
    return probes


def _grouped(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First of each equal hash in sorted probes, whether it recurs, and its flags."""
    plain = packed & ~_FLAGS
    first = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]]))
    size = np.diff(np.append(first, len(packed)))
    return first, size > 1, np.bitwise_or.reduceat(packed & _FLAGS, first)


def _shared_blocks(probes: DataFrame) -> DataFrame:
    """Hashes of reference blocks that some other window equals."""

    def compare(table: pa.Table) -> pa.Table:
        packed = np.sort(_unpacked(table["probes"]))
        first, many, flags = _grouped(packed)
        shared = ((flags & REFERENCE) > 0) & (many | ((flags & REPEATED) > 0))
        return pa.table({"hash": (packed[first[shared]] & ~_FLAGS).view(np.int64)})

    return probes.groupBy("part").applyInArrow(compare, "hash bigint")


def _distinct_by_row(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and their distinct hashes, with how often each occurs there."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])[:len(row)])
    return row[first], hashes[first], np.diff(np.append(first, len(row)))


def _blocks_of(docs: DataFrame, block: int) -> DataFrame:
    """Each row's own reference blocks: ``row_key`` and ``hash``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for low, _, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                starts, ends, bounds = split_on_space(data, offsets)
                hashes, start = _runs(hash_spans(data, starts, ends), bounds, block)
                own = _aligned(start, bounds, block)
                row, hashes, _ = _distinct_by_row(row_of(bounds)[start[own]], hashes[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[low + row]), pa.array(hashes.view(np.int64))], ["row_key", "hash"])

    return docs.select("row_key", "text").mapInArrow(run, "row_key bigint, hash bigint")


def _listed(hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which hashes the rows list; a hash that any row lists counts for all."""
    return np.isin(hashes, lists.flatten().to_numpy().view(np.uint64))


def _candidates(docs: DataFrame, block: int, window: int) -> DataFrame:
    """Full windows around shared blocks: ``row_key``, ``hash`` and ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for low, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                starts, ends, bounds = split_on_space(data, offsets)
                words = hash_spans(data, starts, ends)
                hashes, start = _runs(words, bounds, block)
                own = np.flatnonzero(_aligned(start, bounds, block))
                hit = start[own][_listed(hashes[own], batch.column("hashes").slice(low, end - low))]
                near = np.zeros(len(words) + 1, np.int32)
                np.add.at(near, np.maximum(hit - (window - block), 0), 1)
                np.add.at(near, hit + 1, -1)
                hashes, start = _runs(words, bounds, window)
                around = np.cumsum(near)[start] > 0
                row, hashes, times = _distinct_by_row(row_of(bounds)[start[around]], hashes[around])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[low + row]), pa.array(hashes.view(np.int64)), pa.array(times.astype(np.int32))],
                    ["row_key", "hash", "times"])

    return docs.select("row_key", "text", "hashes").mapInArrow(run, "row_key bigint, hash bigint, times int")


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Take out the words that the listed windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                starts, ends, bounds = split_on_space(data, offsets)
                hashes, start = _runs(hash_spans(data, starts, ends), bounds, window)
                hit = start[_listed(hashes, batch.column("hashes").slice(low, end - low))]
                covered = np.zeros(len(starts) + 1, np.int32)
                np.add.at(covered, hit, 1)
                np.add.at(covered, hit + window, -1)
                keep = np.cumsum(covered)[:-1] == 0
                counts = np.diff(bounds)
                kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, end - low), _joined(data, starts[keep], ends[keep], kept),
                    pa.array(counts), pa.array(counts - np.diff(kept))], ["doc_id", "text", "n_words", "n_removed"])

    return docs.select("doc_id", "text", "hashes").mapInArrow(
        run, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The words of each row, joined by single spaces."""
    raw = data.tobytes()
    words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    return pa.array([b" ".join(words[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a window that also starts anywhere else.

    A window is ``window_words`` consecutive words (split at ASCII white
    space, otherwise unchanged) of one row; the same row counts as elsewhere.
    All windows are judged on the input.  Returns for each row ``doc_id``,
    ``text`` (the words left, joined by spaces), ``n_words`` and
    ``n_removed``.  A NULL text has no words.  Repeated rows repeat each
    other and so lose all windows.
    """
    block = (window_words + 1) // 2
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shared = materialise(_shared_blocks(_by_hash_range(docs, block, size)), "shared-blocks")

    def listed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("row_key").alias("listed_key")).agg(F.collect_list("hash").alias("hashes"))

    near = materialise(listed(_blocks_of(docs, block).join(shared, "hash")), "shared-blocks")
    windows = materialise(_candidates(
        docs.join(near.hint("shuffle_hash"), F.col("row_key") == F.col("listed_key")), block, window_words), "windows")
    repeated = windows.groupBy("hash").agg(F.sum("times").alias("times")).where("times > 1").select("hash")
    covered = materialise(listed(windows.select("row_key", "hash").join(repeated, "hash")), "repeated-windows")
    return _without_repeats(
        docs.join(covered.hint("shuffle_hash"), F.col("row_key") == F.col("listed_key"), "left"), window_words)


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many went as repeats, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
