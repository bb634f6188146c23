"""Near-duplicate vectors by product quantisation with exact reranking.

Vectors are scaled to length 1.  Each lies in the inverted list of its nearest
coarse centroid, as a code: the nearest entry, per group of dimensions, to its
difference from the centroid.  A query visits every list that a vector as near
as the threshold could have been assigned to, reads distances to the codes
from small tables, and computes the exact cosine for codes that may be near
enough given their own rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.components import forest, smallest_linked
from tablewright.llm.storage import materialise
from tablewright.sources.tables import read_table

MIN_COSINE = 0.98

# Vectors to fit the index on, fewest and most coarse lists, and groups of dimensions.
SAMPLE_ROWS = 20_000
LISTS = (16, SAMPLE_ROWS // 16)
SUBSPACES = 8

# Vectors of one list that are compared at once, and vectors placed at once.
TILE = 1 << 12
PORTION = 512


@dataclass
class Quantiser:
    """Coarse centroids and, per group of dimensions, the entries for codes."""
    centroids: np.ndarray
    entries: np.ndarray

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Cut vectors into the groups of dimensions, padded to equal width."""
        groups, _, width = self.entries.shape
        padded = np.zeros((len(vectors), groups * width))
        padded[:, :vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), groups, width).transpose(1, 0, 2)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and the distance that each loses."""
        codes, lost = [], 0.0
        for part, entries in zip(self.parts(residuals), self.entries):
            distance = _squares(part, entries)
            codes.append(distance.argmin(axis=1))
            lost = lost + np.maximum(distance.min(axis=1), 0)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(lost)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    portions = [points[low:low + PORTION] for low in range(0, len(points), PORTION)]
    return np.concatenate([_squares(portion, centres).argmin(axis=1) for portion in portions])


def _k_means(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    centres = points[np.random.default_rng(5).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def lists_for(rows: int) -> int:
    """How many lists an index of ``rows`` vectors gets.

    With more lists a vector is compared with a smaller share of the others, but
    is sent to more places.  The number grows with the square root of the table.
    """
    return min(max(math.isqrt(rows) // 8, LISTS[0]), LISTS[1])


def fit(sample: np.ndarray, lists: int = LISTS[0]) -> Quantiser:
    """Fit the lists and the code entries to a sample of vectors of length 1."""
    centroids = _k_means(sample, lists)
    residuals = sample - centroids[_nearest(sample, centroids)]
    width = -(-sample.shape[1] // SUBSPACES)
    cutter = Quantiser(centroids, np.zeros((SUBSPACES, 1, width)))
    return Quantiser(centroids, np.stack([_k_means(part, 256) for part in cutter.parts(residuals)]))


def distances(centroids: np.ndarray) -> np.ndarray:
    """The distance between each two centroids."""
    return np.sqrt(np.maximum(_squares(centroids, centroids), 0))


def lists_in_reach(vectors: np.ndarray, centroids: np.ndarray, apart: np.ndarray,
                   reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of vector and list that may hold a vector within ``reach`` of it.

    ``apart`` holds the distances between the centroids.

    A neighbour is in another list only if it lies beyond the plane halfway
    between the two centroids.
    """
    distance = _squares(vectors, centroids)
    home = distance.argmin(axis=1)
    return np.nonzero(distance - distance[np.arange(len(home)), home][:, None] <= 2 * reach * apart[home] + 1e-9)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _placed(distinct: DataFrame, quantiser: Quantiser, reach: float) -> DataFrame:
    """A row per vector and list: its home (``stored``) and each list it visits."""
    sent = distinct.sparkSession.sparkContext.broadcast(astuple(quantiser))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Quantiser(*sent.value)
        apart = distances(index.centroids)
        for batch in batches:
            for low in range(0, batch.num_rows, PORTION):
                part = batch.slice(low, PORTION)
                given = _rows(part.column("embedding"))
                vectors = _unit(given)
                home = _squares(vectors, index.centroids).argmin(axis=1)
                row, visited = lists_in_reach(vectors, index.centroids, apart, reach)
                row, place = np.append(np.arange(len(home)), row), np.append(home, visited)
                taken = part.select(["label", "vec_id", "copies"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([
                    taken.column("label"), pa.array(place.astype(np.int32)), pa.array(np.arange(len(row)) < len(home)),
                    taken.column("vec_id"), taken.column("copies"), pa.array([v.tobytes() for v in given[row]])],
                    ["label", "list", "stored", "vec_id", "copies", "vector"])

    kind = distinct.schema["label"].dataType.simpleString()
    return distinct.mapInArrow(
        run, f"label {kind}, list int, stored boolean, vec_id bigint, copies bigint, vector binary")


def _packed(placed: DataFrame) -> DataFrame:
    """Pack the vectors of a label and list into tiles of bounded size.

    Tiles are grouped by one column of their own, so that Spark deals out the
    tiles and not whole lists.
    """
    keys = ["label", "list", "stored"]
    parts = materialise(placed.groupBy(*keys).agg(F.ceil(F.count("*") / TILE).alias("parts")), "tile-counts")
    dealt = placed.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        own = {name: table[name].slice(0, 1) for name in [*keys, "part"]}
        return pa.table({**own, "ids": [table["vec_id"].to_numpy().tobytes()],
                         "copies": [table["copies"].to_numpy().tobytes()],
                         "vectors": [b"".join(table["vector"].to_pylist())]})

    kind = placed.schema["label"].dataType.simpleString()
    return dealt.drop("parts").withColumn("tile", F.struct(*keys, "part")).groupBy("tile").applyInArrow(
        pack, f"label {kind}, list int, stored boolean, part int, ids binary, copies binary, vectors binary")


def near_in_tile(queries: np.ndarray, stored: np.ndarray, centroid: np.ndarray, quantiser: Quantiser,
                 min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of queries and stored vectors with at least the given cosine."""
    codes, lost = quantiser.encode(stored - centroid)
    reach = np.sqrt(2 - 2 * min_cosine) + lost + 1e-6
    step = max(1, (1 << 20) // max(1, len(stored)))
    for low in range(0, len(queries), step):
        some = queries[low:low + step]
        distance = np.zeros((len(some), len(stored)), np.float32)
        for group, (part, entries) in enumerate(zip(quantiser.parts(some - centroid), quantiser.entries)):
            distance += _squares(part, entries).astype(np.float32)[:, codes[:, group]]
        i, j = np.nonzero(distance <= (reach ** 2 + 1e-4).astype(np.float32))
        for at in range(0, len(i), 1 << 16):
            a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
            near = np.einsum("nd,nd->n", some[a], stored[b]) >= min_cosine
            yield a[near] + low, b[near]


def _tile_links(tiles: DataFrame, quantiser: Quantiser, min_cosine: float, number: type) -> DataFrame:
    """Per tile pair: how many vectors each query links to, and links that join what is near.

    Pairs are dealt out evenly, so those of one large list are compared in many tasks.
    """
    stored = tiles.where("stored").select("label", "list", *[F.col(c).alias(f"s_{c}") for c in ("part", "ids", "copies", "vectors")])
    visits = tiles.where("NOT stored").select("label", "list", "part", "ids", "vectors")
    pairs = visits.select("label", "list", "part").join(stored.select("label", "list", "s_part"), ["label", "list"])
    cores = tiles.sparkSession.sparkContext.defaultParallelism
    dealt = pairs.join(visits, ["label", "list", "part"]).join(stored, ["label", "list", "s_part"]).repartition(
        max(4 * cores, int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    sent = tiles.sparkSession.sparkContext.broadcast(astuple(quantiser))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Quantiser(*sent.value)
        width = index.centroids.shape[1]
        for batch in batches:
            for r in range(batch.num_rows):
                ids, own, copies = (np.frombuffer(batch.column(c)[r].as_buffer(), "<i8") for c in ("ids", "s_ids", "s_copies"))
                queries, held = (_unit(np.frombuffer(batch.column(c)[r].as_buffer(), number).reshape(-1, width))
                                 for c in ("vectors", "s_vectors"))
                everyone, places = np.unique(np.concatenate([ids, own]), return_inverse=True)
                label, links = np.arange(len(everyone)), np.zeros(len(ids), np.int64)
                for i, j in near_in_tile(queries, held, index.centroids[batch.column("list")[r].as_py()], index, min_cosine):
                    other = ids[i] != own[j]
                    i, j = i[other], j[other]
                    np.add.at(links, i, copies[j])
                    nodes = np.arange(len(label))
                    label = forest(np.concatenate([nodes, places[i]]), np.concatenate([label, places[len(ids) + j]]), len(label))
                hit, moved = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(label)))
                none = pa.nulls(len(moved), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(ids[hit], everyone[moved])),
                    pa.concat_arrays([pa.nulls(len(hit), pa.int64()), pa.array(everyone[label[moved]])]),
                    pa.concat_arrays([pa.array(links[hit]), none])], ["a", "b", "links"])

    return dealt.select("list", "ids", "vectors", "s_ids", "s_copies", "s_vectors").mapInArrow(
        run, "a bigint, b bigint, links bigint")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of equal label with at least ``min_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (all of one length) and
    ``label``.  Returns for each row ``vec_id``, ``n_links`` (other vectors
    linked directly) and ``component_id`` (the smallest vec_id reachable,
    itself included).  A row links with nothing if its label or vector is
    NULL, if the vector is all zero, or if it holds a NULL, NaN or infinity.
    Equal vectors are compared once and counted each.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    number = np.float32 if vectors.schema["embedding"].dataType.elementType == T.FloatType() else np.float64
    if number == np.float64:
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda v: v != 0)
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    groups = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    groups = materialise(groups, "distinct-vectors")
    sample = groups.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    if not len(sample):
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    quantiser = fit(_unit(_rows(sample.combine_chunks())), lists_for(groups.count()))
    placed = materialise(_placed(groups, quantiser, np.sqrt(2 - 2 * min_cosine)), "vector-lists")
    tiles = materialise(_packed(placed), "vector-tiles")
    found = materialise(_tile_links(tiles, quantiser, min_cosine, number), "vector-links", batch_rows=4)
    counts = found.where("links IS NOT NULL").groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    joined = smallest_linked(found.where("b IS NOT NULL").select("a", "b"))
    known = (groups.join(counts, F.col("vec_id") == F.col("linked"), "left").join(joined, F.col("vec_id") == F.col("id"), "left")
             .select(F.col("label").alias("g_label"), F.col("embedding").alias("g_embedding"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    same = (F.col("label") == F.col("g_label")) & (F.col("embedding") == F.col("g_embedding")) & F.col("vec_id").isNotNull()
    return vectors.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings; ``kept`` marks one vector of each."""
    return near_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
