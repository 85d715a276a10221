"""Clusters of vectors around centroids, found by Orchard's search.

Each centroid has a list of the others, nearest first. The search for a vector starts at some centroid and walks its
list; as soon as a closer centroid turns up, it goes on in that one's list, and no centroid is measured twice. It may
stop at the first one that lies further from the current centroid than twice the current distance, because everything
beyond must be further from the vector too. All arithmetic is in whole numbers, so results don't depend on how the
rows are divided into tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.session import saved

CENTROIDS, ROUNDS, SCALE = 8, 10, 1024
#: Greatest component in whole units; squared distances of 64 of them fit a long.
LIMIT = 1 << 27


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between rows."""
    step = a - b
    return np.einsum("...i,...i->...", step, step)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number at equal distances, and its squared distance."""
    between = squared(centroids[:, None], centroids[None])
    # Lists by distance; a centroid is first in its own list, also among copies of it.
    lists = np.argsort(between - np.eye(len(centroids), dtype=np.int64), axis=1, kind="stable")
    n, k = len(vectors), len(centroids)
    current, step = np.zeros(n, np.int64), np.ones(n, np.int64)
    distance = squared(vectors, centroids[0])
    seen = np.zeros((n, k), bool)
    seen[:, 0] = True
    walking = np.arange(n) if k > 1 else np.arange(0)
    while len(walking):
        other = lists[current[walking], step[walking]]
        # Twice the distance is four times its square.
        within = between[current[walking], other] <= 4 * distance[walking]
        walking, other = walking[within], other[within]
        step[walking] += 1
        new = ~seen[walking, other]
        at, to = walking[new], other[new]
        seen[at, to] = True
        far = squared(vectors[at], centroids[to])
        closer = (far < distance[at]) | ((far == distance[at]) & (to < current[at]))
        at = at[closer]
        current[at], distance[at], step[at] = to[closer], far[closer], 1
        walking = walking[step[walking] < k]
    return current, distance


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """For each centroid with vectors: their sum in every component, and last their number."""
    k, width = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch.column("vector"))
                np.add.at(totals, nearest(found, centroids)[0], np.pad(found, [(0, 0), (0, 1)], constant_values=1))
        cluster, place = np.indices(totals.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.ravel()) for x in (cluster, place, totals)], names=["cluster", "place", "total"])

    rows = vectors.select("vector").mapInArrow(run, "cluster long, place long, total long")
    table = np.zeros((k, width + 1), object)
    for row in rows.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        table[row.cluster, row.place] = int(row.total)
    return {cluster: line for cluster, line in enumerate(table) if line[-1]}


def whole_vectors(rows: DataFrame, id: str, vector: str, width: int, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` in whole units of 1 / ``scale``, rounded down.

    Rows are left out whose vector is null, has another width or holds a null, a non-finite number or one beyond
    ``LIMIT`` units.
    """
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    return rows.where((F.size(vector) == width) & sound).select(F.col(id).alias("id"), units.alias("vector"))


def clustered(
    rows: DataFrame, id: str = "vec_id", vector: str = "embedding", width: int = 64, k: int = CENTROIDS, rounds: int = ROUNDS
) -> DataFrame:
    """Each vector with its ``cluster``, the squared ``distance`` to its centroid, and figures of the cluster.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the cluster and over all vectors, and
    ``centroid_sha256`` is a digest of the centroid's components. The first centroids are the ``k`` vectors whose ids
    have the smallest digests, or all vectors where there are fewer; ids may be repeated, and a null id is never
    among them. Each round moves every centroid to the mean of its vectors, rounded down; one without vectors stays.
    The driver holds centroids and their sums, never vectors. Without any usable vector the result is empty.
    """
    vectors = saved(whole_vectors(rows, id, vector, width), "vectors")
    order = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    first = vectors.where("id IS NOT NULL").orderBy(order, "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        before = centroids.copy()
        for cluster, total in _sums(vectors, centroids).items():
            centroids[cluster] = [x // total[-1] for x in total[:-1]]
        if (before == centroids).all():
            break

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(centroids):
                cluster, distance = nearest(_matrix(batch.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    placed = saved(vectors.mapInArrow(run, f"id {kind}, cluster int, distance long"), "placed")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, line)).encode()).hexdigest() for line in centroids.tolist()]
    figures = placed.sparkSession.createDataFrame(
        [(cluster, own, sum(inertia.values()), digests[cluster]) for cluster, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(figures), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
