"""Whitening embeddings: projection on principal axes, each scaled to unit variance.

Centred vectors are packed into blocks of a few thousand rows, which Spark
multiplies as distributed block matrices: with their own transpose for the
covariance, and with the whitening matrix for the projection.  Only matrices of
the vectors' width come to the driver.

Spark spreads a product over tasks by the rows and columns of its result.  The
blocks are therefore laid out so that the results form a square of blocks, and
no task gets more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import materialise
from tablewright.sources.tables import read_table

COMPONENTS = 16
BLOCK_ROWS = 4096

# Axes with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12

# Fixed point of the registered query: a step is 1/64, and values stay positive.
STEPS, SHIFT = 64, 1_000_000


class Moments(NamedTuple):
    """Number, sums and covariance of some vectors."""

    count: int
    sums: list
    covariance: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return np.array([float(s) for s in self.sums]) / max(1, self.count)


class Whitening(NamedTuple):
    """Unit axes as columns, by falling variance, and the share of the variance each explains."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


class Blocks(NamedTuple):
    """Rows packed into ``count`` blocks of ``width`` columns, stored as a table."""

    packed: DataFrame
    count: int
    width: int

    @property
    def side(self) -> int:
        """Side of the square that holds all blocks."""
        return max(1, math.isqrt(max(0, self.count - 1)) + 1)

    def laid_out(self, row: Callable[[int], int], column: Callable[[int], int], rows: int) -> BlockMatrix:
        """A matrix of ``rows`` by ``side`` blocks, with block ``b`` at ``(row(b), column(b))``."""
        width = self.width

        def place(entry: tuple) -> tuple:
            block, b = entry
            return (row(b), column(b)), DenseMatrix(block.rows, width, np.frombuffer(block.cells))

        matrix = BlockMatrix(self.packed.rdd.zipWithIndex().map(place), BLOCK_ROWS, width,
                             rows * BLOCK_ROWS, self.side * width)
        return matrix.persist(StorageLevel.DISK_ONLY)


def _pack(vectors: DataFrame, means: np.ndarray, numbered: bool = False) -> Blocks:
    """Centre the arrays in ``vector`` and pack them; ``numbered`` appends the column ``row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                cells = np.asarray(part.column("vector").flatten()).reshape(part.num_rows, -1) - means
                if numbered:
                    cells = np.column_stack([cells, np.asarray(part.column("row"), np.float64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(cells)], pa.int32()), pa.array([cells.tobytes("F")])], ["rows", "cells"])

    packed = materialise(vectors.select("vector", *["row"] * numbered).mapInArrow(run, "rows int, cells binary"), "vector-blocks")
    return Blocks(packed, packed.count(), len(means) + numbered)


def moments(vectors: DataFrame) -> Moments:
    """Number, sums and covariance (divisor: their number) of the arrays in ``vector``.

    Sums of integers are exact.  The vectors are centred before they are
    multiplied, so a large mean costs no precision.
    """
    sums = [r.total for r in vectors.select(F.posexplode("vector").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("total")).orderBy("at").collect()]
    found = Moments(vectors.count(), sums, np.zeros((len(sums), len(sums))))
    if not sums:
        return found
    blocks = _pack(vectors, found.means)
    side = blocks.side
    # The two layouts meet once for each block b: in cell (b / side, b % side) of the product.
    left = blocks.laid_out(lambda b: b, lambda b: b // side, blocks.count)
    right = blocks.laid_out(lambda b: b, lambda b: b % side, blocks.count)
    product = left.transpose().multiply(right)
    scatter = product.blocks.map(lambda block: block[1].toArray()).treeReduce(np.add)
    return found._replace(covariance=scatter / found.count)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The main axes of the arrays in ``vector``.

    There are at most ``components``, and fewer if the vectors span fewer
    dimensions: none for an empty table or equal vectors.
    """
    found = moments(vectors)
    variances, axes = np.linalg.eigh(found.covariance) if found.sums else (np.zeros(0), np.zeros((0, 0)))
    total = variances.sum()
    order = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * total]
    return Whitening(found, axes[:, order], variances[order], variances[order] / (total or 1.0))


def project(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """The whitened form of the arrays in ``vector``: ``row`` and ``whitened``.

    ``row`` is a number below 2^53 that the caller gives each row.  It travels
    through the product as a further column, which doubles hold exactly.
    """
    width, kept = whitening.axes.shape
    blocks = _pack(vectors, whitening.moments.means, numbered=True)
    side = blocks.side
    matrix = np.zeros((width + 1, kept + 1))
    matrix[:width, :kept] = whitening.axes / np.sqrt(whitening.variances)
    matrix[width, kept] = 1.0
    spark = vectors.sparkSession
    diagonal = BlockMatrix(
        spark.sparkContext.parallelize(range(side), min(side, 64)).map(
            lambda i: ((i, i), DenseMatrix(width + 1, kept + 1, matrix.ravel("F")))),
        width + 1, kept + 1, side * (width + 1), side * (kept + 1))
    rows = blocks.laid_out(lambda b: b // side, lambda b: b % side, side)

    def unpack(block: tuple) -> Iterator[tuple]:
        cells = block[1].toArray()
        return zip(cells[:, kept].astype(np.int64).tolist(), cells[:, :kept].tolist())

    whitened = spark.createDataFrame(rows.multiply(diagonal).blocks.flatMap(unpack), "row bigint, whitened array<double>")
    return materialise(whitened, "whitened-vectors")


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their main axes: a row for each vector and axis.

    Vectors are taken in fixed point, and the axes are fitted to each distinct
    one once, so copies carry no extra weight.  ``deviation`` is the squared
    distance from the mean times the square of ``n``, as an exact integer (NULL
    beyond 64 bits).  ``identity_error`` tells how far the covariance of the
    whitened vectors is from the identity.  Vectors of another length than
    most are left out.
    """
    embeddings = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    length = embeddings.agg(F.mode(F.size("embedding"), True)).first()[0]
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    rows = materialise(embeddings.where(F.size("embedding") == F.lit(length)).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", fixed.alias("vector")), "fixed-vectors")
    distinct = materialise(rows.groupBy("vector").agg(F.min("row").alias("row")), "distinct-vectors")
    model = fit(distinct)
    n, sums, _ = model.moments
    if not len(model.variances):
        projected = rows.select("row", F.array().cast("array<double>").alias("whitened"))
        error = 0.0
    else:
        projected = project(rows, model)
        fitted = projected.join(distinct.select("row"), "row", "left_semi").select(F.col("whitened").alias("vector"))
        error = float(np.abs(moments(fitted).covariance - np.eye(len(model.variances))).max())

    far = F.zip_with("vector", F.array(*map(F.lit, sums)).cast("array<bigint>"),
                     lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)"))
    squared = F.aggregate(far, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (rows.select("row", "vec_id", squared.try_cast("bigint").alias("deviation")).join(projected, "row")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
