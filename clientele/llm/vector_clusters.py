"""k-means on whole numbers, exact and repeatable on any cluster.

Distances of every vector to a few pivots are measured once.  They fix the apex
of a simplex over the pivots: its coordinates within the pivots' span, and its
height above it.  The distance of two apexes is a lower bound of the distance of
their vectors, and with one of them mirrored below the base an upper bound.  A
centroid whose lower bound exceeds the least upper bound of all can't be the
nearest; only the others are compared, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.store import keep
from clientele.llm.vectors import is_finite, matrix
from clientele.sources.tables import load_table

# Bounds are doubles; a centroid is only left out if it is farther by more than their rounding.
_SLACK = 1e-9


class Simplex:
    """Apex coordinates of vectors over fixed pivots, from distances alone."""

    def __init__(self, pivots: np.ndarray):
        chosen, basis = [0], np.zeros((0, pivots.shape[1]))
        for i in range(1, len(pivots)):
            edge = (pivots[i] - pivots[0]).astype(float)
            rest = edge - basis.T @ (basis @ edge)
            rest -= basis.T @ (basis @ rest)
            # A pivot within the span of earlier ones adds no coordinate.
            if np.linalg.norm(rest) > 1e-6 * max(np.linalg.norm(edge), 1.0):
                chosen.append(i)
                basis = np.vstack([basis, rest / np.linalg.norm(rest)])
        self.pivots = pivots[chosen]
        self.corners = (self.pivots[1:] - self.pivots[0]).astype(float) @ basis.T

    def apex(self, points: np.ndarray) -> np.ndarray:
        """Coordinates within the pivots' span, then the height above it."""
        squares = np.stack([squared_distance(points, p) for p in self.pivots], axis=1).astype(float)
        known = (squares[:, :1] - squares[:, 1:] + (self.corners ** 2).sum(axis=1)) / 2
        inside = np.linalg.solve(self.corners, known.T).T if len(self.corners) else known
        height = np.sqrt(np.maximum(squares[:, 0] - (inside ** 2).sum(axis=1), 0.0))
        return np.column_stack([inside, height])


def squared_distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.einsum("ij,ij->i", gap, gap)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; a tie goes to the smaller number."""
    low = np.stack([((apexes - a) ** 2).sum(axis=1) for a in centroid_apexes], axis=1)
    high = low + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    scale = (apexes ** 2).sum(axis=1) + (centroid_apexes ** 2).sum(axis=1).max() + 1
    possible = low <= (high.min(axis=1) + _SLACK * scale)[:, None]
    distances = np.full(possible.shape, np.iinfo(np.int64).max)
    for j, centre in enumerate(centroids):
        rows = np.flatnonzero(possible[:, j])
        distances[rows, j] = squared_distance(points[rows], centre)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(points)), chosen]


def whole_vectors(table: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, point): vectors of ``width`` finite entries, each turned into floor(scale * entry)."""
    # Squared distances of all entries together must fit into 64 bits.
    most = int((2 ** 62 / max(width, 1)) ** 0.5 / 2)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(scale * matrix(batch.column("embedding"), width))
            if values.size and np.abs(values).max() > most:
                raise ValueError(f"entries beyond {most / scale:.0f} can't be compared in 64 bits")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _lists(values.astype(np.int32))], ["vec_id", "point"])

    usable = table.where((F.size("embedding") == width) & is_finite("embedding"))
    return usable.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, point array<int>")


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def cluster(table: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, scale: int = 1024) -> DataFrame:
    """The cluster of every vector with exactly ``width`` finite entries.

    Entries become floor(scale * entry).  The first centroids are the ``k``
    vectors with the smallest SHA-256 of "seed:vec_id"; every round assigns all
    vectors to the nearest centroid and moves each centroid that has vectors to
    the floor of their mean.  Equal vectors share a cluster, ties go to the
    smaller number, repeated rows count each, and a row without vec_id can start
    no cluster unless too few others exist.  Fewer vectors than ``k`` give fewer
    clusters, an empty table no rows.  Entries too large for 64-bit distances
    (beyond 131,072 by default) raise an error.

    Only the centroids and their sums pass through the driver.
    """
    points = whole_vectors(table, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()
    spark = table.sparkSession
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r.point for r in first], np.int64)
    simplex = Simplex(centroids)
    points = keep(_with_apexes(points, simplex, width), "points")
    for _ in range(rounds):
        sums = _sums(points, simplex, centroids, width)
        moved = centroids.copy()
        for r in sums:
            moved[r.cluster] = [total // r.n for total in r.totals]
        if (moved == centroids).all():
            break
        centroids = moved
    inertia = {r.cluster: r.inertia for r in _sums(points, simplex, centroids, width)}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(j, i, sum(inertia.values()), names[j]) for j, i in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return _assigned(points, simplex, centroids, width).join(F.broadcast(facts), "cluster").select(*[c.split()[0] for c in schema.split(", ")])


def _with_apexes(points: DataFrame, simplex: Simplex, width: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apex(matrix(batch.column("point"), width).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(apexes)], ["vec_id", "point", "apex"])
    return points.mapInArrow(measure, "vec_id long, point array<int>, apex array<double>")


def _read(batch: pa.RecordBatch, simplex: Simplex, width: int) -> tuple[np.ndarray, np.ndarray]:
    return matrix(batch.column("point"), width).astype(np.int64), matrix(batch.column("apex"), len(simplex.pivots))


def _sums(points: DataFrame, simplex: Simplex, centroids: np.ndarray, width: int) -> list:
    """Per cluster with vectors: their number, summed distance and sum; added up within tasks first."""
    apexes = simplex.apex(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, inertia = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        totals = np.zeros((len(centroids), width), np.int64)
        for batch in batches:
            vectors, own = _read(batch, simplex, width)
            chosen, distances = nearest(vectors, own, centroids, apexes)
            for j in range(len(centroids)):
                rows = chosen == j
                counts[j] += rows.sum()
                inertia[j] += distances[rows].sum()
                totals[j] += vectors[rows].sum(axis=0)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some]), pa.array(inertia[some]), _lists(totals[some])],
                                         ["cluster", "n", "inertia", "totals"])

    parts = points.mapInArrow(add, "cluster int, n long, inertia long, totals array<long>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"),
                                        F.array(*[F.sum(F.col("totals")[i]) for i in range(width)]).alias("totals")).collect()


def _assigned(points: DataFrame, simplex: Simplex, centroids: np.ndarray, width: int) -> DataFrame:
    apexes = simplex.apex(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distances = nearest(*_read(batch, simplex, width), centroids, apexes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distances)],
                                             ["vec_id", "cluster", "distance"])
    return points.mapInArrow(assign, "vec_id long, cluster int, distance long")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the table of embeddings, with each vector's distance to its centroid."""
    return cluster(load_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
