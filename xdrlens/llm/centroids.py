"""Cluster vectors around centroids with exact integer arithmetic, so that every run agrees.

Assigning a vector means finding its nearest centroid.  Most centroids are ruled out
without computing a distance (equal-average equal-variance search): centroids are sorted
by component sum, and each vector scans outward from its own sum.  The squared distance
to a centroid is never below the squared difference of the sums over the number of
components, nor below that plus the squared difference of the deviations.  The first bound
ends the scan, the second skips a centroid.  What is left is compared by exact integer distance.

Vectors stay where they are.  A round sends the sums and counts of each task's clusters,
merged on the way, so a cluster that holds a third of all vectors costs no more than another.

Defined cases: vectors that are null, of another length, or with null, non-finite or huge
components (2**27 steps and more, whose distances could exceed 64 bits) are left out.
Repeated rows are assigned one by one, and start centroids at equal places if they are
chosen.  With fewer vectors than centroids there are fewer centroids.  An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import stored
from xdrlens.sources.tables import table_path

BLOCK_ROWS = 4096
MOST = 1 << 27


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each integer vector, lowest number on ties, and its squared distance.

    Also returns how many distances were computed.
    """
    width = vectors.shape[1]

    def traits(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums, squares = rows.sum(1), (rows.astype(float) ** 2).sum(1)
        return sums, np.sqrt(np.maximum(squares - sums.astype(float) ** 2 / width, 0))

    sums, spread = traits(vectors)
    own_sums, own_spread = traits(centroids)
    order = np.argsort(own_sums, kind="stable")
    sorted_sums = own_sums[order].astype(float)
    right = np.searchsorted(sorted_sums, sums)
    left = right - 1
    best, distance = np.full(len(vectors), len(centroids)), np.full(len(vectors), np.iinfo(np.int64).max)
    edges = np.r_[-np.inf, sorted_sums, np.inf]
    open_, computed = np.arange(len(vectors)), 0
    while len(open_):
        below, above = sums[open_] - edges[left[open_] + 1], edges[right[open_] + 1] - sums[open_]
        lower = below <= above
        # Rounding must never rule out the nearest, so limits are a little wider than the distance.
        limit = distance[open_] * (1 + 1e-9) + 1e-3 * (1 + spread[open_])
        by_sum = np.minimum(below, above) ** 2 / width
        alive = by_sum <= limit
        open_, lower, limit, by_sum = open_[alive], lower[alive], limit[alive], by_sum[alive]
        place = np.where(lower, left[open_], right[open_])
        left[open_] -= lower
        right[open_] += ~lower
        inside = (place >= 0) & (place < len(centroids))
        open_, limit, by_sum, number = open_[inside], limit[inside], by_sum[inside], order[place[inside]]
        near = by_sum + (spread[open_] - own_spread[number]) ** 2 <= limit
        rows, number = open_[near], number[near]
        exact = ((vectors[rows] - centroids[number]) ** 2).sum(1)
        computed += len(rows)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (number < best[rows]))
        best[rows[better]], distance[rows[better]] = number[better], exact[better]
    return best, distance, computed


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """Rows (vec_id, point): ``floor(scale * x)`` of each component, as little-endian 64-bit integers; others are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.floor(scale * batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
            kept = (np.abs(points) < MOST).all(1)
            packed = [row.tobytes() for row in points[kept].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), pa.array(packed, pa.binary())], ["vec_id", "point"])

    whole = F.col("embedding").isNotNull() & (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.where(whole).select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(run, f"vec_id {kind}, point binary")


def start_centroids(points: DataFrame, count: int, seed: int, width: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in this order."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.orderBy(place, "point").limit(count).select("point").collect()
    return np.array([np.frombuffer(r.point, np.int64) for r in rows], np.int64).reshape(-1, width)


def _read(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise floored mean of each centroid's vectors; one without vectors stays."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                own = _read(batch.column(0).slice(at, BLOCK_ROWS), width)
                best = nearest_centroids(own, centroids)[0]
                order = np.argsort(best, kind="stable")
                found, starts = np.unique(best[order], return_index=True)
                sums[found] += np.add.reduceat(own[order], starts)
                sizes += np.bincount(best, minlength=count)
        cluster, axis = np.divmod(np.arange(count * width), width)
        held = sizes[cluster] > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[held]) for c in (cluster, axis, sums.ravel(), sizes[cluster])], ["cluster", "axis", "total", "size"])

    sums = points.select("point").mapInArrow(run, "cluster bigint, axis bigint, total bigint, size bigint")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "axis").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        moved[r["cluster"], r["axis"]] = r["total"] // r["size"]
    return moved


def assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Rows (vec_id, cluster, distance) for rows (vec_id, point)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                best, distance, _ = nearest_centroids(_read(part.column(1), centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    return points.select("vec_id", "point").mapInArrow(run, f"vec_id {kind}, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, count: int, rounds: int, width: int, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Rows (vec_id, cluster, distance) for rows (vec_id, embedding), and the integer centroids after ``rounds`` moves."""
    points = stored(integer_vectors(vectors, width, scale))
    centroids = start_centroids(points, count, seed, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(points, centroids)
    return stored(assigned(points, centroids)), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters: each vector's cluster and squared distance, and how tight each cluster and all are."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    members, centroids = cluster_vectors(vectors, count=40, rounds=5, width=64)
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
