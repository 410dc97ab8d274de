"""Clusters of vectors around centroids, with exact whole-number arithmetic.

The squared distance of a vector v to a centroid c is v.v - 2 v.c + c.c. The dot products v.c of every vector are stored with
it. When a round moves a centroid, its product changes by v.(new - old), which only needs the components that
did change; in later rounds those are few. Then each vector takes the centroid with the least distance anew.

The centroids are few and known to every task. A round reads and writes the table once, and a task sums up the vectors of
each cluster before anything is shuffled, so a cluster may hold any share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.session import stored

#: Components must be smaller in size, so that distances fit in 64 bits.
LARGEST = 1 << 27


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.reshape(-1)))


def assign(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """``state`` (vec_id, vector, dots) after the centroids changed by ``change``, with each vector's ``cluster`` and ``distance``."""
    squares = (centroids * centroids).sum(axis=1)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, dots = (_matrix(batch.column(name), batch.num_rows) for name in ("vector", "dots"))
            if vectors.size and max(vectors.max(), -vectors.min()) >= LARGEST:
                raise OverflowError(f"vector components must be below {LARGEST}")
            dots = dots.copy()
            for number, step in enumerate(change):
                at = np.flatnonzero(step)
                dots[:, number] += vectors[:, at] @ step[at]
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + squares
            cluster = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), _lists(dots), pa.array(cluster.astype(np.int32)), pa.array(distances.min(axis=1))],
                ["vec_id", "vector", "dots", "cluster", "distance"],
            )

    return state.select("vec_id", "vector", "dots").mapInArrow(moved, "vec_id long, vector array<long>, dots array<long>, cluster int, distance long")


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to floor(sum / count) of their vectors; those without vectors stay."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                cluster = batch.column("cluster").to_numpy()
                np.add.at(sums, cluster, _matrix(batch.column("vector"), batch.num_rows))
                counts += np.bincount(cluster, minlength=len(counts))
        numbers = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts[numbers]), _lists(sums[numbers])], ["cluster", "n", "sums"])

    parts = state.select("cluster", "vector").mapInArrow(summed, "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for cluster, place, total, n in totals.collect():  # one row for each component of a centroid
        moved[cluster, place] = total // n
    return moved


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """The ``vectors`` (vec_id, vector: whole numbers, all of one length) with their ``cluster`` and squared ``distance``, and the centroids.

    Centroids start as the ``k`` vectors with the least SHA-256 of ``seed:vec_id``, in this order; equal ones go by vector, and rows
    without a vec_id come last. Each round gives every vector its nearest centroid, the first of equally near ones, and moves every centroid to the
    mean of its vectors, rounded down. Then vectors are assigned once more. With fewer than ``k`` vectors there are fewer
    centroids. A row that repeats counts each time.
    """
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(name.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), len(first[0].vector) if first else 0)
    state, change = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(first))), centroids
    for _ in range(rounds):
        state = stored(assign(state, centroids, change), "cluster-round")
        moved = means(state, centroids)
        centroids, change = moved, moved - centroids
    return stored(assign(state, centroids, change), "clusters").select("vec_id", "cluster", "distance"), centroids
