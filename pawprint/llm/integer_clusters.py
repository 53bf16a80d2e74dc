"""K-means in whole numbers, with exact results on any cluster.

Components are scaled and cut to integers, and all sums, means and distances
stay integers, so a result never depends on how rows are dealt to tasks. The
nearest centroid is found by the equal-average equal-variance search:
centroids lie in order of their component sums, a vector starts at its own sum
and looks outward, and two inequalities reject most centroids unseen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawprint.sources.store import materialize, new_run_dir

CLUSTERS = 16
ROUNDS = 3
SCALE = 64


class CentroidSearch:
    """Finds the nearest of a few integer centroids for many integer vectors."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        sums = centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.sums = sums[self.order]
        self.spread = spread(centroids)[self.order]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every point, ties to the smaller number, and its squared distance.

        For d components, d |x - c|^2 is at least the squared difference of
        the sums, and at least that plus the squared difference of the
        spreads. Once the nearer neighbour in sum order fails the first test,
        all further ones do.
        """
        n, k, dims = len(points), len(self.order), points.shape[1]
        found, best = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        sums, wide = points.sum(axis=1), spread(points)
        right = np.searchsorted(self.sums, sums)
        left, active = right - 1, np.arange(n)
        while len(active):
            to_left = np.where(left[active] >= 0, sums[active] - self.sums[left[active]], np.inf)
            to_right = np.where(right[active] < k, self.sums[np.minimum(right[active], k - 1)] - sums[active], np.inf)
            gap = np.minimum(to_left, to_right)
            # The bounds are computed in floating point; a small allowance keeps every true candidate.
            limit = best[active] * float(dims) * (1 + 1e-9) + 1
            open_ = gap**2 <= limit
            active, gap, limit = active[open_], gap[open_], limit[open_]
            leftward = (to_left <= to_right)[open_]
            place = np.where(leftward, left[active], right[active])
            left[active] -= leftward
            right[active] += ~leftward
            close = gap**2 + (wide[active] - self.spread[place]) ** 2 <= limit
            rows, number = active[close], self.order[place[close]]
            distance = ((points[rows] - self.centroids[number]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            found[rows[better]], best[rows[better]] = number[better], distance[better]
            active = active[(left[active] >= 0) | (right[active] < k)]
        return found, best


def spread(vectors: np.ndarray) -> np.ndarray:
    """Distance of each vector from its own mean, times the root of its length."""
    sums = vectors.sum(axis=1)
    return np.sqrt((vectors.shape[1] * (vectors**2).sum(axis=1) - sums**2).astype(np.float64))


def whole_numbers(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values).astype(np.int64).reshape(-1, dims)


def fits(vector: Column, dims: int, scale: int) -> Column:
    """Whether a vector has ``dims`` finite components, none too large for exact distances."""
    limit = float(2**30 // dims // scale)
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < limit)), F.lit(False))


def cluster_vectors(
    vectors: DataFrame,
    key: str,
    vector: str,
    dims: int,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = 1,
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    The first centroids are the vectors whose ``seed:key`` has the smallest
    SHA-256, in that order. Each round assigns all vectors and moves every
    centroid that has some to their mean, rounded down; a last assignment
    gives the result. ``distance`` is squared, the inertias are its sums over
    the cluster and over all (null if they exceed a long integer), and the
    checksum is that of the centroid's components joined by commas.

    Vectors take no part, and have no row, if they are null, have another
    length than ``dims``, or have a null, non-finite or huge component (above
    2**30 / ``dims`` / ``scale``, where squares no longer fit). Repeated rows
    each count. A row without a key starts as a centroid only if others are
    too few; with fewer rows than ``clusters`` each is a centroid. Only the
    centroids and their sums pass through the driver.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(fits(F.col("vector"), dims, scale))
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(named.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    centroids = whole_numbers(first, dims, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            number, distance = search.nearest(whole_numbers(batch.column(1), dims, scale))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number), pa.array(distance)], names=["key", "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    placed = rows.mapInArrow(assign, f"key {kind}, cluster long, distance long")
    placed = materialize(placed, f"{new_run_dir(spark, 'clusters')}/assigned")
    marks = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    total = sums.agg(F.sum("sum").try_cast("long")).scalar()
    # One row per cluster.
    about = sums.join(spark.createDataFrame(marks, "cluster long, centroid_sha256 string"), "cluster").select(
        "cluster", F.col("sum").try_cast("long").alias("cluster_inertia"), total.alias("inertia"), "centroid_sha256"
    )
    return placed.join(F.broadcast(about), "cluster").select(
        F.col("key").alias(key), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def moved(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down.

    Every task sums its vectors by cluster before anything is shuffled.
    """
    k, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums, counts = CentroidSearch(centroids), np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            points = whole_numbers(batch.column(1), dims, scale)
            number, _ = search.nearest(points)
            np.add.at(sums, number, points)
            counts += np.bincount(number, minlength=k)
        some = np.flatnonzero(counts)
        columns = [np.repeat(some, dims), np.tile(np.arange(dims), len(some)), sums[some].ravel(), np.repeat(counts[some], dims)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "sum", "n"])

    parts = rows.mapInArrow(add_up, "cluster long, place long, sum long, n long")
    out = centroids.copy()
    for cluster, place, total, n in parts.groupBy("cluster", "place").agg(F.sum("sum"), F.sum("n")).collect():
        out[cluster, place] = total // n
    return out
