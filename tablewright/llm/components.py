"""Connected components of a link table that no single machine needs to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import materialise


def smallest_linked(links: DataFrame) -> DataFrame:
    """The component of every linked id: columns ``id`` and ``component``.

    ``links`` has two bigint columns, ``a`` and ``b``, in any order and with
    repeats; links with a NULL end are ignored.  ``component`` is the smallest
    id that can be reached.  Ids without a link to another id have no row.

    Each round moves every id's larger neighbours, then its smaller ones, to
    the smallest id it sees, until each component is a star around its
    smallest id.  The number of rounds grows with the logarithm of the longest
    chain.  Minima are combined before each shuffle, so a much-linked id costs
    no more than others there.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialise(ordered.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        edges = materialise(_toward_smallest(_toward_smaller(edges)), "links")


def _toward_smaller(edges: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest of itself and all neighbours."""
    lowest = (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), "b"))
              .groupBy(F.col("a").alias("at")).agg(F.min("b").alias("lowest")))
    return edges.join(lowest, F.col("b") == F.col("at")).select("a", F.col("lowest").alias("b")).distinct()


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of these."""
    lowest = edges.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("lowest"))
    moved = (edges.join(lowest, F.col("a") == F.col("at")).where("b <> lowest")
             .select(F.col("b").alias("a"), F.col("lowest").alias("b")))
    return moved.unionByName(lowest.select(F.col("at").alias("a"), F.col("lowest").alias("b"))).distinct()


def forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest index linked to each of ``size`` indices, within one task."""
    label = np.arange(size)
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (up := label[label])).any():
            label = up
