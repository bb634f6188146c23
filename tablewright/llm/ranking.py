"""Ranked search: the documents that best match each item of a query set.

A document counts only as its bag, which says how often each term of the query
set occurs in it.  Documents with equal bags and equal lengths score alike for
every item.  They form one class, which is scored once, and the ranking then
lists its members by id.

A term weighs more the fewer documents hold it.  Further occurrences in the
same document add ever less, and less still if the document is long.  Scores
are integers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import materialise
from tablewright.llm.words import blocks, hash_spans, lower_ascii, row_of, spans
from tablewright.sources.tables import read_table

TOP = 20

# Query text that one pass over the documents can serve.  Larger query sets
# take several passes.
MAX_QUERY_BYTES = 16 << 20

BLOCK_BYTES = 2 << 20
ITEMS_PER_BLOCK = 256
CELLS = 1 << 22

_LAST_ID = (1 << 63) - 1


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms and the row bounds.

    Terms are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z lower-cased.
    """
    table = np.zeros(256, bool)
    table[48:58] = table[97:123] = table[128:] = True
    data = lower_ascii(data)
    starts, ends, bounds = spans(data, offsets, table[data])
    return hash_spans(data, starts, ends), bounds


def _counted(rows: np.ndarray, terms: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs in order, and how often each occurs."""
    keys, count = np.unique(rows * n_terms + terms, return_counts=True)
    return keys // n_terms, keys % n_terms, count


class ItemBlock(NamedTuple):
    """Some items as a matrix: how often each item holds each of their terms."""

    first: int
    terms: np.ndarray
    times: np.ndarray


def read_items(texts: Sequence[str | None]) -> tuple[np.ndarray, list[ItemBlock]]:
    """The sorted term hashes of the items, and the items in blocks."""
    parts = [(row, *terms_of(data, offsets)) for row, _, data, offsets in blocks(pa.array(texts, pa.string()), BLOCK_BYTES)]
    rows = np.concatenate([np.empty(0, np.int64), *(row + row_of(bounds) for row, _, bounds in parts)])
    hashes = np.concatenate([np.empty(0, np.uint64), *(terms for _, terms, _ in parts)])
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    rows, terms, count = _counted(rows, terms, max(1, len(vocabulary)))
    found = []
    for first in range(0, len(texts), ITEMS_PER_BLOCK):
        part = slice(*np.searchsorted(rows, (first, first + ITEMS_PER_BLOCK)))
        used, column = np.unique(terms[part], return_inverse=True)
        times = np.zeros((len(used), min(ITEMS_PER_BLOCK, len(texts) - first)), np.int64)
        times[column, rows[part] - first] = count[part]
        found.append(ItemBlock(first, used, times))
    return vocabulary, found


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_terms`` and ``bag`` of each document, stored.

    ``bag`` holds pairs of 32-bit numbers, a term's place in the vocabulary
    and its occurrences, in order of the terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), BLOCK_BYTES):
                hashes, bounds = terms_of(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
                known = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.empty(0, np.int64)
                rows, terms, count = _counted(row_of(bounds)[known], at[known], max(1, len(vocabulary)))
                ends = np.searchsorted(rows, np.arange(end - row + 1)).astype(np.int32) * 8
                pairs = np.stack([terms, count], axis=1).astype("<i4")
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, end - row), pa.array(np.diff(bounds)),
                    pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(ends), pa.py_buffer(pairs.tobytes())]),
                ], ["doc_id", "n_terms", "bag"])

    return materialise(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_terms bigint, bag binary"), "term-bags")


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of every pair in a column of bags."""
    if not len(column):
        return (np.empty(0, np.int64),) * 3
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    pairs = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view("<i4").reshape(-1, 2)
    return np.repeat(np.arange(len(column)), np.diff(offsets) // 8), pairs[:, 0], pairs[:, 1].astype(np.int64)


def _documents_with(bags: DataFrame, n_terms: int) -> np.ndarray:
    """For each term, how many documents hold it.  Tasks count first, so few rows travel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(_pairs(batch.column("bag"))[1], minlength=n_terms)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], ["term", "docs"])

    counts = bags.select("bag").mapInArrow(run, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    held = np.zeros(n_terms, np.int64)
    for row in counts.collect():
        held[row.term] = row.docs
    return held


def _classes(bags: DataFrame, documents: int, terms: int, top: int) -> DataFrame:
    """Documents that score alike: ``bag``, ``norm`` and the ``top`` smallest ids.

    ``norm`` is what a document's length adds below the fraction.  The hash
    comes first in the key, so whole bags are compared only where it agrees.
    Each task passes on at most ``top`` members of a class.
    """
    norm = F.lit(75) + F.expr(f"(25 * CAST(n_terms AS DECIMAL(18,0)) * {documents}) div {terms}")
    key = ["hash", "norm", "bag"]
    by_id = Window.partitionBy(*key).orderBy(F.col("doc_id").asc_nulls_last())
    members = bags.where(F.octet_length("bag") > 0).withColumn("norm", norm).withColumn("hash", F.xxhash64("bag", "norm"))
    first = members.select(*key, "doc_id").withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top)
    return first.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", "doc_id"))).alias("members")).select(
        "bag", "norm", F.coalesce(F.col("members")[0]["doc_id"], F.lit(_LAST_ID)).alias("first_id"),
        F.col("members.doc_id").alias("doc_ids"))


def score_bags(column: pa.Array, norm: np.ndarray, weights: np.ndarray, block: ItemBlock) -> np.ndarray:
    """The score of each bag (row) for each item of a block (column)."""
    row, term, count = _pairs(column)
    at = np.minimum(np.searchsorted(block.terms, term), len(block.terms) - 1)
    own = block.terms[at] == term
    row, term, count, at = row[own], term[own], count[own], at[own]
    value = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[row]))
    # Doubles hold these sums exactly, unless an item has hundreds of thousands of terms.
    exact = int(weights.max()) * 1_000_000 * int(block.times.sum(axis=0).max()) < 1 << 53
    table = np.zeros((len(column), len(block.terms)), np.float64 if exact else np.int64)
    table[row, at] = value
    return (table @ block.times.astype(table.dtype)).astype(np.int64)


def _best(item: np.ndarray, score: np.ndarray, first_id: np.ndarray, top: int) -> np.ndarray:
    """Indices of each item's ``top`` entries by falling score, then by rising id."""
    order = np.lexsort((first_id, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < top]


def _best_classes(classes: DataFrame, weights: np.ndarray, items: list[ItemBlock], top: int) -> DataFrame:
    """The ``top`` classes of each task for each item: ``item``, ``score``, ``first_id`` and ``doc_ids``.

    Classes of equal score are ranked by their smallest id.  A class behind
    ``top`` others has no member among the first ``top`` documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, first_id = (np.empty(0, np.int64) for _ in range(3))
        doc_ids = pa.array([], pa.list_(pa.int64()))
        bar = np.ones(max((b.first + b.times.shape[1] for b in items), default=0), np.int64)
        for batch in batches:
            low = 0
            while low < batch.num_rows:
                part = batch.slice(low, max(1, CELLS // max(len(b.terms) + 1 for b in items)))
                low += part.num_rows
                norm, ids = (np.asarray(part.column(c)) for c in ("norm", "first_id"))
                found = [(item, score, first_id, np.arange(len(item)))]
                for block in items:
                    if not len(block.terms):
                        continue
                    scores = score_bags(part.column("bag"), norm, weights, block)
                    own = slice(block.first, block.first + scores.shape[1])
                    if len(scores) > top:
                        bar[own] = np.maximum(bar[own], np.partition(scores, -top, axis=0)[-top])
                    row, column = np.nonzero(scores >= bar[own])
                    found.append((block.first + column, scores[row, column], ids[row], len(item) + row))
                item, score, first_id, source = (np.concatenate(x) for x in zip(*found))
                best = _best(item, score, first_id, top)
                item, score, first_id = item[best], score[best], first_id[best]
                doc_ids = pa.concat_arrays([doc_ids, part.column("doc_ids").cast(doc_ids.type)]).take(pa.array(source[best]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(score), pa.array(first_id), doc_ids], ["item", "score", "first_id", "doc_ids"])

    return classes.select("bag", "norm", "first_id", "doc_ids").mapInArrow(
        run, "item bigint, score bigint, first_id bigint, doc_ids array<bigint>")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Every row of ``items`` is a query of its own, and every row of ``docs`` a
    document, even if ids repeat.  Equal scores rank by ``doc_id``, NULL last.
    Only scores above 0 count, so an item without a term that some document
    holds has no row.  NULL texts have no terms.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // MAX_QUERY_BYTES
    ranked = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        found = _rank_for(docs, part.select("item_id", "text"), top)
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked


def _rank_for(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark, queries = docs.sparkSession, items.collect()
    vocabulary, item_blocks = read_items([q.text for q in queries])
    bags = _bags(docs, vocabulary)
    documents, terms = bags.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = _documents_with(bags, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    classes = _classes(bags, documents, max(1, terms), top)
    best = _best_classes(classes, weights, item_blocks, top) if len(vocabulary) else classes.limit(0).selectExpr(
        "0L AS item", "0L AS score", "first_id", "doc_ids")
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "first_id")
    by_document = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = (best.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= top)
              .select("item", "score", F.explode("doc_ids").alias("doc_id"))
              .withColumn("rank", F.row_number().over(by_document)).where(F.col("rank") <= top))
    kind = items.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], f"item bigint, item_id {kind}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
