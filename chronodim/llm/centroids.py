"""Clustering vectors around centroids, with blocks of near vectors judged as one.

Vectors are ordered along a Hilbert curve and packed into blocks that know the
smallest and largest value of each component.  From this box follow the least and the
greatest distance that any vector of the block can have to a centroid.  A
centroid whose least distance is beyond another one's greatest cannot be nearest to
any of them, so only the others are compared with the vectors.  Components are whole
numbers, and so distances, sums and ties are exact.

The better the vectors separate, the fewer centroids are left for a block; where they
don't, all are compared.  The result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronodim.llm.hilbert import hilbert_index
from chronodim.llm.staging import stored

# Vectors in a block, and the components and bits of each that order them on the curve.
BLOCK = 256
CURVE_COMPONENTS, CURVE_BITS = 6, 4
# Larger components count as this, so that squared distances fit into a long.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int, scale: float, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``point``: components times ``scale``, rounded down.

    Leaves out vectors that are null, have another number of components, or hold one that is null or not finite.
    """
    usable = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is greater than infinity
    point = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)),
                                                       F.lit(-LARGEST)).cast("int"))
    return (vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
            .where((F.size("vector") == dimensions) & F.forall("vector", usable)).select("vec_id", point.alias("point")))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points of the ``count`` ids that come first by a hash; fewer if there are fewer points."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = points.orderBy(F.sha2(named, 256), "point").limit(count).collect()
    return np.array([r["point"] for r in rows], np.int64)


def blocks(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``points`` packed into rows of up to ``BLOCK`` vectors that are close to each other.

    The curve runs through the components in which the centroids differ most.
    """
    spread = np.argsort(-centroids.var(0), kind="stable")[:CURVE_COMPONENTS] if len(centroids) else []
    cells = []
    for i in spread:
        low, high = int(centroids[:, i].min()), int(centroids[:, i].max())
        cell = F.floor((F.col("point")[int(i)] - low) * float(1 << CURVE_BITS) / (high - low + 1))
        cells.append(F.greatest(F.lit(0), F.least(F.lit((1 << CURVE_BITS) - 1), cell)))
    place = hilbert_index(cells, CURVE_BITS) if cells else F.lit(0)
    in_order = (points.withColumn("_curve", place).repartitionByRange("_curve", F.xxhash64("vec_id"))
                .sortWithinPartitions("_curve").select("vec_id", "point"))
    ids = points.schema["vec_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                held = part["point"].flatten().to_numpy().astype(np.int32).reshape(part.num_rows, -1)
                one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
                yield pa.record_batch([one(part["vec_id"]), one(pa.array(held.min(0))), one(pa.array(held.max(0))),
                                       pa.array([held.tobytes()])], ["vec_ids", "low", "high", "points"])

    return stored(in_order.mapInArrow(pack, f"vec_ids array<{ids}>, low array<int>, high array<int>, points binary"),
                  "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector within the box."""
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    most = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((least * least).sum(1) <= (most * most).sum(1).min())


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first of equally near ones, and the squared distance."""
    left = candidates(low, high, centroids)
    near = centroids[left]
    apart = (points * points).sum(1)[:, None] - 2 * (points @ near.T) + (near * near).sum(1)
    choice = apart.argmin(1)
    return left[choice], apart[np.arange(len(points)), choice]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, points, nearest centroids and distances of each block."""
    for batch in batches:
        for ids, low, high, packed in zip(*batch.select(["vec_ids", "low", "high", "points"]).columns):
            low, high = (np.asarray(x.values, np.int64) for x in (low, high))
            points = np.frombuffer(packed.as_buffer(), np.int32).reshape(-1, len(low)).astype(np.int64)
            yield ids.values, points, *nearest(points, low, high, centroids)


def moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, points, cluster, _ in _assigned(batches, centroids):
            held += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += points[cluster == c].sum(0)
        cluster, component = np.nonzero(np.broadcast_to(held[:, None], total.shape))
        yield pa.record_batch([pa.array(cluster), pa.array(component), pa.array(held[cluster]),
                               pa.array(total[cluster, component])], ["cluster", "component", "held", "total"])

    parts = packed.mapInArrow(sums, "cluster long, component long, held long, total long")
    found = centroids.copy()
    # One row for each component of each centroid.
    for r in parts.groupBy("cluster", "component").agg(F.sum("held").alias("held"), F.sum("total").alias("total")).collect():
        found[r["cluster"], r["component"]] = r["total"] // r["held"]
    return found


def cluster(vectors: DataFrame, dimensions: int, count: int, rounds: int, scale: float = 64.0, seed: int = 1,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every usable vector to one of ``count`` centroids, moved ``rounds`` times.

    Returns ``vec_id``, ``cluster``, squared ``distance`` to its centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid_sha256`` (of the centroid's components in decimal, joined by commas).
    Unusable vectors (see ``whole_vectors``) have no row; rows without an id and
    repeated rows each have their own.  Other columns of ``vectors`` are not read.
    """
    points = whole_vectors(vectors, dimensions, scale, id_column, vector_column)
    centroids = first_centroids(points, count, seed)
    packed = blocks(points, centroids)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(packed, centroids)
    ids = points.schema["vec_id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  ["vec_id", "cluster", "distance"])

    placed = stored(packed.mapInArrow(assign, f"vec_id {ids}, cluster int, distance long"), "clusters")
    named = points.sparkSession.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # At most ``count`` rows.
    totals = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia"))).join(named, "cluster")
    return (placed.join(F.broadcast(totals), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
