"""Cluster vectors around centroids, each vector compared with few of them.

Components become integers, so that distances, sums and ties are exact and a
rerun gives the same clusters. The nearest centroid is found by an
equal-average equal-variance search: centroids are sorted by the mean of their
components, and each vector scans outward from its own mean. With d components,
two vectors differ by at least (difference of component sums)**2 / d, and by
that plus the squared difference of their deviations. The first bound ends the
scan on one side, the second skips a centroid; what is left is measured in
integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.session import materialize, stage_scope

SCALE = 256
# Components beyond this size (after scaling) could overflow a 64-bit squared distance.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``v``, floor(256 * component), of the vectors that can be compared.

    Vectors of another width, null ones, and those with a null, non-finite or
    very large component (beyond ``LARGEST`` after scaling) are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    fits = (F.size("embedding") == width) & usable
    return vectors.where(fits).select("vec_id", scaled.cast("array<int>").alias("v"))


def first_centroids(whole: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 under ``seed``, in that order (repeated ids: smaller vector first)."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.select(drawn.alias("drawn"), "v").orderBy(F.col("drawn").asc_nulls_last(), "v").limit(count).collect()
    return np.array([r.v for r in rows], np.int64)


class SortedCentroids:
    """Centroids in order of their component sums, ready to be searched outward."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.rows, self.sums = centroids[self.number], sums[self.number]
        self.spread = deviations(self.rows, self.sums)

    def nearest(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each row (ties: the smaller number)."""
        count, width = self.rows.shape
        sums = v.sum(axis=1)
        spread = deviations(v, sums)
        found = np.full(len(v), count, np.int64)
        best = np.full(len(v), np.iinfo(np.int64).max)
        start = np.searchsorted(self.sums, sums)
        open_sides = {1: np.arange(len(v)), -1: np.arange(len(v))}
        for step in range(count):
            for side, rows in open_sides.items():
                at = start[rows] + step if side == 1 else start[rows] - 1 - step
                inside = (at >= 0) & (at < count)
                rows, at = rows[inside], at[inside]
                apart = (sums[rows] - self.sums[at]).astype(np.float64) ** 2 / width
                # Bounds are floats: a hair of slack keeps every centroid that might tie.
                limit = best[rows] * (1 + 1e-9) + 1
                near = apart <= limit
                open_sides[side] = rows = rows[near]
                at, apart, limit = at[near], apart[near], limit[near]
                alike = apart + (spread[rows] - self.spread[at]) ** 2 <= limit
                rows, at = rows[alike], at[alike]
                distance = ((v[rows] - self.rows[at]) ** 2).sum(axis=1)
                number = self.number[at]
                better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
                best[rows[better]], found[rows[better]] = distance[better], number[better]
            if not any(len(rows) for rows in open_sides.values()):
                break
        return found, best


def deviations(v: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The length of each row after its mean is taken off every component."""
    squares = np.einsum("ij,ij->i", v, v).astype(np.float64)
    return np.sqrt(np.maximum(squares - sums.astype(np.float64) ** 2 / v.shape[1], 0))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def moved_centroids(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the vectors nearest to it; empty ones stay.

    Tasks add up their own vectors and send one row per centroid, so the hottest
    cluster costs no more than the others. Sums are exact integers.
    """
    search, (count, width) = SortedCentroids(centroids), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            v = _matrix(batch, width)
            cluster, _ = search.nearest(v)
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(v[order], first, axis=0)
                sizes += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": sizes[used], "sums": sums[used].tolist()}, PARTS)

    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    parts = whole.select("v").mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
    moved = centroids.copy()
    for row in totals.agg(exact("part").alias("total"), exact("n").alias("n")).collect():
        moved[row.cluster, row.place] = int(row.total) // int(row.n)
    return moved


PARTS = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])
ASSIGNED = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])


def assigned(whole: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector to its nearest centroid."""
    search, width = SortedCentroids(centroids), centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = search.nearest(_matrix(batch, width))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], schema=ASSIGNED)

    return whole.select(F.col("vec_id").cast("bigint").alias("vec_id"), "v").mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def clustered_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> DataFrame:
    """Assign every vector of ``vectors`` (vec_id, embedding) to one of ``count`` clusters.

    Centroids start as ``count`` vectors drawn by the hash of their id (fewer if
    there are fewer vectors) and move ``rounds`` times to the mean of their
    vectors. Returns ``vec_id``, ``cluster``, ``distance`` (squared, in units of
    1/256), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), and ``centroid``, the components of the cluster's
    centroid. See ``whole_vectors`` for the vectors left out. A repeated row is
    assigned once per copy, a missing id stays missing, other columns are
    ignored, and an empty table gives no rows. Only centroids, ``count`` times
    ``width`` numbers, pass through Spark's driver.
    """
    spark = vectors.sparkSession
    with stage_scope(spark):
        whole = materialize(whole_vectors(vectors, width))
        centroids = first_centroids(whole, count, seed)
        if not len(centroids):
            nothing = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
            return spark.createDataFrame([], nothing)
        for _ in range(rounds):
            moved = moved_centroids(whole, centroids)
            if (moved == centroids).all():
                break
            centroids = moved
        found = materialize(assigned(whole, centroids), keep=True)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    places = spark.createDataFrame([(i, row) for i, row in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")
    # One row per centroid: small whatever the number of vectors.
    clusters = sums.join(places, "cluster").withColumn("inertia", found.agg(F.sum("distance")).scalar())
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
