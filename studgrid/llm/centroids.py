"""Clusters around centroids, with exact whole-number distances.

The nearest of k centroids is found by a tournament.  For each pair of
centroids, the points as far from one as from the other lie on a plane; its
normal and threshold are worked out once.  One product with the normal tells
on which side a vector lies, and so which of the two centroids is out.  After
k - 1 such tests one centroid is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.llm.store import stored, wider
from studgrid.llm.vectors import matrix, whole_vectors

_BLOCK = 2048


class Bisectors:
    """The planes between all pairs of centroids, given as rows of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        lengths = (centroids**2).sum(1)
        self.thresholds = lengths[None] - lengths[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller of equally near ones."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[numbers]) ** 2).sum(1)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(low, _BLOCK)
            yield part, matrix(part.column(1), size)


def _start(vectors: DataFrame, k: int, seed: int, size: int) -> np.ndarray:
    """The vectors of the ``k`` keys whose SHA-256 with the seed is smallest."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.where("id IS NOT NULL").select("id", order.alias("order")).distinct().orderBy("order").limit(k)
    found = vectors.join(F.broadcast(first), "id").groupBy("order").agg(F.min("parts").alias("parts")).orderBy("order").collect()
    return matrix(pa.array([bytes(r.parts) for r in found], pa.binary()), size)


def _means(vectors: DataFrame, planes: Bisectors, size: int) -> np.ndarray:
    """The centroids of the next round: the means of their vectors, rounded down; one without vectors stays."""
    k = len(planes.centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)
        for _, block in _blocks(batches, size):
            number = planes.nearest(block)
            for own in np.unique(number):
                mine = block[number == own]
                sums[own] += np.append(mine.sum(0), len(mine))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    totals = np.zeros(k * (size + 1), np.int64)
    for row in vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[row.place] = row.total
    sums, counts = np.split(totals.reshape(k, size + 1), [size], axis=1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), planes.centroids)


def cluster_vectors(rows: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, size: int = 64,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    Only vectors of exactly ``size`` components count (see ``whole_vectors``
    for other reasons to leave one out); each component becomes
    floor(scale * x).  The first centroids are vectors drawn by a hash of key
    and seed.  In each round every vector joins its nearest centroid, which
    then moves to the mean of its vectors.  Distances are squared; inertia is
    their sum.  The hash is that of the final centroid's components, joined by
    commas.

    Every row is a vector of its own, also if its key repeats or is null, but
    the first centroids have different keys.  With fewer keys than ``k`` there
    are fewer clusters; a table without usable keys gives no rows.

    The driver holds k * size numbers, and a task k * k * size.
    """
    kept = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(F.size("vector") == size)
    vectors = stored(whole_vectors(kept, "vector", scale), "vectors")
    centroids = _start(vectors, k, seed, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(vectors, Bisectors(centroids), size)
    planes = Bisectors(centroids)
    schema = wider(vectors.select("id").schema, cluster="int", distance="long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, size):
            number = planes.nearest(block)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(number, pa.int32()), pa.array(planes.distances(block, number))], names=schema.fieldNames())

    assigned = stored((vectors if len(centroids) else vectors.limit(0)).mapInArrow(assign, schema), "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = rows.sparkSession.createDataFrame(
        [(number, inertia[number], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
         for number in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
