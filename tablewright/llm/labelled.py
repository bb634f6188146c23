"""Samples of labelled documents from which a classifier learns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A fold number from 0 for each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    max_bytes: int) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of a bounded sample of documents.

    Takes up to ``rows_per_class`` ids of either label in the order of a hash,
    so the choice does not depend on the order of rows.  Texts that are empty
    or longer than ``max_bytes`` are left out, which bounds what comes to the
    driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select(F.col("doc_id"), "text").where(F.octet_length("text").between(1, max_bytes))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect())
    rows = sorted({(r.doc_id, r.text, r.label) for r in rows})
    return [r[1] for r in rows], [r[2] for r in rows]
