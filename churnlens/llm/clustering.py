"""Cluster vectors around centroids (k-means on whole numbers), with exact results.

Vectors become whole numbers, ``floor(256 * x)`` for each component, so distances, sums and
means are exact and a repeated run gives the same clusters. The first centroids
are the vectors whose ids have the smallest hashes. Each round assigns every
vector to its nearest centroid (the smaller number on ties) and moves each
centroid to the floor of its vectors' mean; a centroid without vectors stays.

Most distances are never computed. A few pivot pairs (s, t) are fixed at the start
and each vector's distances to them are stored with it. By Ptolemy's
inequality a centroid c is at least ``|vs * ct - vt * cs| / st`` away from a vector v.
The centroid with the smallest such bound is measured first; of the others, only
those whose bound doesn't exceed that distance are, in whole numbers. The bounds are
rounded down by more than their floating-point error, so no nearest centroid is lost.

Rows are kept when the vector has exactly ``size`` components, none NULL, infinite
or NaN, and all below 2**19 in size (so that squared distances fit 64 bits). Repeated rows and ids count each
time; a NULL id hashes as an empty one. With fewer vectors than centroids wanted, each is a
centroid of its own at first; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import settle

CLUSTERS = 40
ROUNDS = 5
SIZE = 64
PIVOT_PAIRS = 6
_SCALE = 256
_LARGEST = float(1 << 19)
_ROWS = 4096  # vectors compared at once
_SLACK = 1e-13  # far above the rounding error of a bound, relative to its terms


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, size: int = SIZE) -> DataFrame:
    """The usable rows as ``id`` and ``v``, an array of ``size`` whole numbers."""
    usable = (F.size(vector_col) == size) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LARGEST))
    return table.where(usable).select(F.col(id_col).alias("id"), F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * _SCALE).cast("int")).alias("v"))


def first_centroids(vectors: DataFrame, count: int, salt: str) -> np.ndarray:
    """The ``count`` vectors with the smallest SHA-256 of ``salt:id``, in that order."""
    place = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(place.alias("place"), "v").orderBy("place", "v").limit(count).collect()
    return np.array([r["v"] for r in rows], dtype=np.int64)


def choose_pivots(centroids: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Up to ``pairs`` pairs of vectors far from each other; no vector is in two pairs."""
    gaps = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    chosen = []
    while len(chosen) < pairs and gaps.max(initial=0) > 0:
        at = np.unravel_index(gaps.argmax(), gaps.shape)
        chosen.append(centroids[list(at)])
        gaps[list(at)] = gaps[:, list(at)] = 0
    return np.array(chosen, dtype=np.int64).reshape(len(chosen), 2, centroids.shape[1])


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _roots(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each vector to each point."""
    squares = np.empty((len(vectors), len(points)), dtype=np.int64)
    for i, point in enumerate(points):
        gap = vectors - point
        squares[:, i] = np.einsum("ij,ij->i", gap, gap)
    return np.sqrt(squares)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``near``: the distances to both ends of each pivot pair."""
    ends = pivots.reshape(-1, pivots.shape[2])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                near = _roots(_matrix(part.column("v"), np.int64), ends)
                lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * len(ends), near.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "v", "near"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"id {id_type}, v array<int>, near array<double>")


class Nearest:
    """Finds each vector's nearest centroid by bounds from the pivot pairs."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray) -> None:
        self.centroids, self.pivots = centroids, pivots
        self.gaps = np.sqrt(((pivots[:, 0] - pivots[:, 1]) ** 2).sum(axis=1))
        self.near = [_roots(centroids, pair) for pair in pivots]

    def bounds(self, near: np.ndarray) -> np.ndarray:
        """A number not above the distance of each vector to each centroid."""
        least = np.zeros((len(near), len(self.centroids)))
        for i, (gap, own) in enumerate(zip(self.gaps, self.near)):
            one = near[:, 2 * i, None] * own[None, :, 1]
            two = near[:, 2 * i + 1, None] * own[None, :, 0]
            np.maximum(least, (np.abs(one - two) - _SLACK * (one + two)) / gap, out=least)
        return least

    def _measure(self, vectors: np.ndarray, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        gap = vectors[rows] - self.centroids[to]
        return np.einsum("ij,ij->i", gap, gap)

    def assign(self, vectors: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest centroid and squared distance of each vector, and how many distances were measured."""
        least = self.bounds(near)
        rows = np.arange(len(vectors))
        first = least.argmin(axis=1)
        best = self._measure(vectors, rows, first)
        cluster = first.copy()
        left = least * (1 - _SLACK) <= np.sqrt(best)[:, None] * (1 + _SLACK)
        left[rows, first] = False
        measured = len(rows)
        for to in np.flatnonzero(left.any(axis=0)):
            # What was found since may rule out more.
            some = np.flatnonzero(left[:, to] & (least[:, to] * (1 - _SLACK) <= np.sqrt(best) * (1 + _SLACK)))
            found = self._measure(vectors, some, np.full(len(some), to))
            better = (found < best[some]) | ((found == best[some]) & (to < cluster[some]))
            best[some[better]], cluster[some[better]] = found[better], to
            measured += len(some)
        return cluster, best, measured


def _assigned(batches: Iterator[pa.RecordBatch], nearest: Nearest) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            vectors = _matrix(part.column("v"), np.int64)
            near = _matrix(part.column("near"), float) if len(nearest.pivots) else np.zeros((len(vectors), 0))
            yield part, vectors, *nearest.assign(vectors, near)


def move_centroids(vectors: DataFrame, nearest: Nearest) -> np.ndarray:
    """The centroids after one round. Each task sends one row of sums for each cluster it met."""
    shared = vectors.sparkSession.sparkContext.broadcast(nearest)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value.centroids
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, rows, cluster, _, _ in _assigned(batches, shared.value):
            np.add.at(sums, cluster, rows)
            counts += np.bincount(cluster, minlength=len(counts))
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met), pa.array(counts[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))],
            ["cluster", "vectors", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster long, vectors long, sums array<long>")
    # A row for each cluster and component, whatever the number of vectors; decimals can't overflow.
    totals = parts.select("cluster", "vectors", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors")).collect()
    moved = nearest.centroids.copy()
    for r in totals:
        moved[r["cluster"], r["at"]] = int(r["total"]) // r["vectors"]
    return moved


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, size: int = SIZE, salt: str = "2") -> tuple[DataFrame, np.ndarray]:
    """Per usable vector: id, ``cluster`` and squared ``distance``; and the final centroids."""
    whole = settle(whole_vectors(table, id_col, vector_col, size))
    centroids = first_centroids(whole, clusters, salt).reshape(-1, size)
    pivots = choose_pivots(centroids)
    vectors = settle(with_pivot_distances(whole, pivots))
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(vectors, Nearest(centroids, pivots))
    shared = table.sparkSession.sparkContext.broadcast(Nearest(centroids, pivots))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, best, measured in _assigned(batches, shared.value):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(best)], ["id", "cluster", "distance"])

    id_type = whole.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long").withColumnRenamed("id", id_col), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings; each with the spread of its cluster and of all, and its centroid's digest."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = settle(found)
    spreads = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}  # one row for each cluster
    rows = [F.struct(F.lit(i).alias("cluster"), F.lit(spread).cast("long").alias("cluster_inertia"),
                     F.lit(sum(spreads.values())).cast("long").alias("inertia"),
                     F.lit(hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
                     .alias("centroid_sha256")) for i, spread in sorted(spreads.items())]
    if not rows:
        return found.selectExpr("*", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    return found.join(F.broadcast(spark.range(1).select(F.inline(F.array(*rows)))), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
