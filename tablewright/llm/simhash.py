"""Near-duplicate documents by SimHash, compared exactly tile by tile.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles.  Distinct fingerprints are packed into tiles of
equal bit count.  A pair of tiles is compared whole, by exclusive-or and bit
counts, unless their bit counts already differ by more than the radius, since
then no fingerprints in them can be near.

Comparing tiles is exact but grows with the square of the number of distinct
fingerprints; it takes about a nanosecond a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import forest, smallest_linked
from tablewright.llm.storage import materialise
from tablewright.llm.words import blocks
from tablewright.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Fingerprints in one tile: two arrays of one megabyte.
TILE = 1 << 17

BLOCK_BYTES = 1 << 20


def fingerprint(text: bytes, shingle_words: int, seed: int = SEED) -> int:
    """The majority bits of the shingle hashes; 0 for a text without words.

    A-Z count as lower case and words end at ASCII white space.  Repeated
    shingles count each time; fewer words than a shingle make one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[low:low + (1 << 15)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print bigint``, the fingerprint's 64 bits, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = []
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                raw = data.tobytes()
                prints += [fingerprint(raw[a:b], shingle_words) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, print bigint")


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``radius`` bits, in bounded portions."""
    rows = max(1, (1 << 18) // max(1, len(b)))
    for low in range(0, len(a), rows):
        i, j = np.nonzero(np.bitwise_count(a[low:low + rows, None] ^ b[None, :]) <= radius)
        if len(i):
            yield i + low, j


def tile_links(left: np.ndarray, left_ids: np.ndarray, right: np.ndarray, right_ids: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is near across two tiles.

    They form a forest, so a group of near copies adds a link per member
    instead of one per pair.
    """
    size = len(left) + len(right)
    label, pending, waiting = np.arange(size), [], 0
    for i, j in _near(left, right, radius):
        pending.append((i, j + len(left)))
        waiting += len(i)
        if waiting > 1 << 20:
            label, pending, waiting = _merge(label, pending, size), [], 0
    label = _merge(label, pending, size)
    ids = np.concatenate([left_ids, right_ids])
    moved = np.flatnonzero(label != np.arange(size))
    return ids[moved], ids[label[moved]]


def _merge(label: np.ndarray, pending: list, size: int) -> np.ndarray:
    left = np.concatenate([np.arange(size), *(i for i, _ in pending)])
    return forest(left, np.concatenate([label, *(j for _, j in pending)]), size)


def _tiles(distinct: DataFrame) -> DataFrame:
    """Pack distinct fingerprints into tiles of equal bit count."""
    counts = {r.ones: r.n for r in distinct.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    parts = F.coalesce(*[F.when(F.col("ones") == ones, F.lit(-(-n // TILE))) for ones, n in counts.items()],
                       F.lit(1))
    placed = distinct.withColumn("part", F.pmod(F.xxhash64("print"), parts).cast("int"))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"ones": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()),
                         "prints": [table["print"].to_numpy().tobytes()], "ids": [table["doc_id"].to_numpy().tobytes()]})

    return placed.select("ones", "part", "print", "doc_id").groupBy("ones", "part").applyInArrow(
        pack, "ones int, part int, prints binary, ids binary")


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has each fingerprint once (``print``) with an id
    (``doc_id``).
    """
    tiles = materialise(_tiles(distinct.withColumn("ones", F.bit_count("print").cast("int"))), "tiles")
    names = tiles.select("ones", "part")
    other = names.select(F.explode(F.sequence(F.col("ones") - max_bits, F.col("ones"))).alias("ones"),
                         F.col("ones").alias("ones_b"), F.col("part").alias("part_b"))
    pairs = names.join(other, "ones").where("ones < ones_b OR part <= part_b")
    second = tiles.select(F.col("ones").alias("ones_b"), F.col("part").alias("part_b"),
                          F.col("prints").alias("prints_b"), F.col("ids").alias("ids_b"))
    cores = distinct.sparkSession.sparkContext.defaultParallelism
    dealt = pairs.join(tiles, ["ones", "part"]).join(second, ["ones_b", "part_b"]).repartition(
        max(4 * cores, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                prints, ids, prints_b, ids_b = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), kind)
                    for c, kind in (("prints", "<u8"), ("ids", "<i8"), ("prints_b", "<u8"), ("ids_b", "<i8")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in tile_links(prints, ids, prints_b, ids_b, max_bits)], ["a", "b"])

    return dealt.select("prints", "ids", "prints_b", "ids_b").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link up.

    Returns a row for each input row: ``doc_id``, ``print`` and
    ``component_id``, the smallest doc_id of the group.  Empty and NULL texts
    have fingerprint 0 and link like any other.  A row whose doc_id is NULL
    joins the group of its fingerprint, and has a NULL ``component_id`` if no
    row with an id has that fingerprint.
    """
    prints = materialise(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialise(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL"),
                           "fingerprints")
    joined = smallest_linked(materialise(near_links(distinct, max_bits), "near-links", batch_rows=4))
    groups = distinct.join(joined, F.col("doc_id") == F.col("id"), "left").select(
        F.col("print").alias("group_print"), F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, F.col("print") == F.col("group_print"), "left").drop("group_print")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hex."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
