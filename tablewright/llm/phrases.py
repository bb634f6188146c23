"""Finding benchmark passages in documents with a positional inverted index.

The index is a table of segments, each covering a few hundred documents: the
segment's distinct terms, and for each the positions at which it occurs.  A
search looks up the terms of every benchmark window, starts from the positions
of the window's rarest term in the segment, shifts them by the term's offset,
and keeps those where the other terms occur as well, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import materialise
from tablewright.llm.words import blocks, hash_spans, lower_ascii, row_of, spans
from tablewright.sources.tables import read_table

WINDOW_WORDS = 10

# Text of one index segment, and benchmark windows searched for at once.
SEGMENT_BYTES = 2 << 20
WINDOWS_PER_BLOCK = 1 << 16

# Positions of neighbouring documents lie this much further apart than their
# words, so that no match, however loose, reaches from one into the next.
DOCUMENT_GAP = 64

INDEX_SCHEMA = ("segment bigint, doc_ids array<bigint>, word_counts array<int>, "
                "terms binary, counts binary, positions binary")
MATCH_SCHEMA = "segment bigint, slot int, doc_id bigint, item_id {item}, first_word int, end_word int, exact boolean"


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the row bounds.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z lower-cased.
    """
    table = np.zeros(256, bool)
    table[48:58] = table[97:123] = table[128:] = True
    data = lower_ascii(data)
    starts, ends, bounds = spans(data, offsets, table[data])
    return hash_spans(data, starts, ends), bounds


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of ``docs`` and store the segments.

    A document lies in one segment; ``slot`` counts the documents there.  NULL
    and empty texts are indexed as documents without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column("text"), SEGMENT_BYTES):
                terms, bounds = terms_of(data, offsets)
                positions = np.arange(len(terms)) + row_of(bounds) * DOCUMENT_GAP
                order = np.argsort(terms, kind="stable")
                terms = terms[order]
                first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[:len(terms)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]),
                    pa.array([batch.column("doc_id").slice(row, end - row).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(bounds).astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([terms[first].tobytes()]),
                    pa.array([np.diff(np.append(first, len(terms))).astype("<i4").tobytes()]),
                    pa.array([positions[order].astype("<i4").tobytes()]),
                ], ["segment", "doc_ids", "word_counts", "terms", "counts", "positions"])
                number += 1

    return materialise(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, INDEX_SCHEMA), "word-index")


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Pack the windows of the items into blocks of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, found = [], [], []
            for row, _, data, offsets in blocks(batch.column("text"), SEGMENT_BYTES):
                terms, bounds = terms_of(data, offsets)
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    length = min(window_words, b - a)
                    if length:
                        # Short items leave the last columns at 0; the length tells them apart.
                        table = np.zeros((b - a - length + 1, window_words), np.uint64)
                        table[:, :length] = np.lib.stride_tricks.sliding_window_view(terms[a:b], length)
                        found.append(table)
                        rows.append(np.full(len(table), row + i))
                        lengths.append(np.full(len(table), length))
            if not found:
                continue
            rows, lengths, found = np.concatenate(rows), np.concatenate(lengths), np.concatenate(found)
            for low in range(0, len(rows), WINDOWS_PER_BLOCK):
                part = slice(low, low + WINDOWS_PER_BLOCK)
                own, which = np.unique(rows[part], return_inverse=True)
                ids = batch.column("item_id").take(pa.array(own))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([which.astype("<i4").tobytes()]), pa.array([lengths[part].astype("<i4").tobytes()]),
                    pa.array([found[part].tobytes()])], ["item_ids", "items", "lengths", "windows"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        run, f"item_ids array<{kind}>, items binary, lengths binary, windows binary")


def match_windows(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, windows: np.ndarray,
                  lengths: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows found in a segment, their first positions, and whether exact.

    With ``slop``, each term may stand up to that many positions from its
    place relative to the window's rarest term.
    """
    distinct, which = np.unique(windows, return_inverse=True)
    which = which.reshape(windows.shape)
    at = np.searchsorted(terms, distinct)
    at[at == len(terms)] = 0
    known = terms[at] == distinct if len(terms) else np.zeros(len(distinct), bool)
    used = np.arange(windows.shape[1]) < lengths[:, None]
    live = np.flatnonzero((known[which] | ~used).all(axis=1))
    term = at[which[live]]
    often = np.where(used[live], counts[term], np.iinfo(np.int32).max)
    rarest_first = np.argsort(often, axis=1, kind="stable")

    begins = np.cumsum(counts, dtype=np.int64) - counts
    postings = np.repeat(np.arange(len(terms)), counts) << 32 | positions
    anchor = rarest_first[:, 0]
    anchor_term = term[np.arange(len(live)), anchor]
    size = counts[anchor_term].astype(np.int64)
    row = np.repeat(np.arange(len(live)), size)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    start = positions[begins[anchor_term][row] + offset].astype(np.int64) - anchor[row]
    exact = np.ones(len(row), bool)
    for step in range(1, windows.shape[1]):
        column = rarest_first[row, step]
        needed = column < lengths[live[row]]
        wanted = start + column
        key = term[row, column] << 32
        near = np.searchsorted(postings, key | np.maximum(wanted - slop, 0))
        found = postings[np.minimum(near, len(postings) - 1)]
        ok = ~needed | ((near < len(postings)) & (found <= (key | np.maximum(wanted + slop, 0))) & (wanted + slop >= 0))
        if slop:
            place = np.searchsorted(postings, key | np.maximum(wanted, 0))
            exact &= ~needed | (postings[np.minimum(place, len(postings) - 1)] == (key | np.maximum(wanted, 0)))
        row, start, exact = row[ok], start[ok], exact[ok]
    return live[row], start, exact


def search(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where windows of the items occur in the indexed documents.

    A window is ``window_words`` consecutive words of an item; an item with
    fewer words, but not none, is one window.  Returns a row per run of
    overlapping matches: ``segment`` and ``slot`` (which name the document),
    ``doc_id``, ``item_id``, ``first_word``, ``end_word`` (exclusive) and
    ``exact``.  With ``slop`` 0 all matches are exact phrases; a larger value,
    up to a quarter of the gap between documents, also finds loose ones.

    The items are the query set: they are compared in blocks with every
    segment, so the work is that of one pass over the index per block.
    """
    if not 0 <= slop <= DOCUMENT_GAP // 4 or not 0 < window_words <= DOCUMENT_GAP // 2:
        raise ValueError("slop or window_words is too large for the gap between documents")
    kind = items.schema["item_id"].dataType
    queries = materialise(_windows(items, window_words), "search-windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                def array(name, dtype):
                    return np.frombuffer(batch.column(name)[r].as_buffer(), dtype)
                lengths = array("lengths", "<i4")
                window, start, exact = match_windows(
                    array("terms", "<u8"), array("counts", "<i4"), array("positions", "<i4"),
                    array("windows", "<u8").reshape(len(lengths), window_words), lengths, slop)
                if not len(window):
                    continue
                sizes = np.asarray(batch.column("word_counts")[r].values).astype(np.int64)
                firsts = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * DOCUMENT_GAP
                # A loose match may be placed a little before or after its document's words.
                slot = np.searchsorted(firsts, start + (slop + lengths[window]) // 2, "right") - 1
                low = np.maximum(start - firsts[slot] - slop, 0)
                high = np.minimum(start - firsts[slot] + lengths[window] + slop, sizes[slot])
                item = array("items", "<i4")[window]
                order = np.lexsort((low, exact, item, slot))
                slot, item, low, high, exact = (x[order] for x in (slot, item, low, high, exact))
                new = np.ones(len(order), bool)
                new[1:] = (slot[1:] != slot[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1])
                # The furthest end so far starts anew with each document, item and kind of match.
                base = np.cumsum(new) << 32
                new[1:] |= (low + base)[1:] > np.maximum.accumulate(high + base)[:-1]
                cut = np.flatnonzero(new)
                end = np.maximum.reduceat(high, cut)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(cut), batch.column("segment")[r].as_py())), pa.array(slot[cut].astype(np.int32)),
                    batch.column("doc_ids")[r].values.take(pa.array(slot[cut])),
                    batch.column("item_ids")[r].values.take(pa.array(item[cut])),
                    pa.array(low[cut].astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(exact[cut])],
                    ["segment", "slot", "doc_id", "item_id", "first_word", "end_word", "exact"])

    return index.crossJoin(queries).mapInArrow(run, MATCH_SCHEMA.format(item=kind.simpleString()))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    Returns for each input row ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a matching window) and ``item_ids`` (sorted as text; NULL ids are
    left out).
    """
    index = build_index(docs)
    found = materialise(search(index, items, window_words), "phrase-matches", batch_rows=8)
    earlier = Window.partitionBy("segment", "slot").orderBy("first_word", "end_word").rowsBetween(
        Window.unboundedPreceding, -1)
    new_words = F.greatest(F.lit(0), F.col("end_word") - F.greatest("first_word", F.coalesce(F.max("end_word").over(earlier), F.lit(0))))
    hits = (found.withColumn("new_words", new_words).groupBy("segment", "slot")
            .agg(F.sum("new_words").alias("n_hit"),
                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "word_counts")).alias("slot", "doc"))
    return listed.join(hits, ["segment", "slot"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.word_counts").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and of which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
