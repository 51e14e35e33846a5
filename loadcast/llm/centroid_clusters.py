"""Clusters of vectors around centroids, in exact whole numbers.

The nearest centroid is found by equal-average equal-variance search.  Centroids
are sorted by the mean of their components.  From a vector's own mean the search
goes outward, nearer means first.  With ``d`` components, a squared distance is at
least ``d`` times the squared difference of the means, plus the squared difference
of the deviations from them.  So the search ends when the means alone are further
apart than the best centroid so far, and skips centroids that the deviations rule
out.  All others are measured exactly.

Vectors stay where Spark reads them.  A task adds up its vectors per cluster, and
only these sums, one row per cluster and component in the end, reach the driver.

Vectors of another length, and those with a null or non-finite component, are left
out.  Components are cut at ``2**30 / size`` after scaling (65,536 for 64 components),
so that distances fit in 64 bits.  Fewer vectors than clusters give fewer clusters,
and an empty table gives no rows.  Repeated rows count as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import stored

SCALE = 256
#: Share by which computed bounds are lowered, so that rounding never rejects the nearest centroid.
SLACK = 1e-9


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == size) & ~odd


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """The column's vectors as rows of ``floor(256 * x)``."""
    limit = 2 ** 30 // size
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(scaled, -limit, limit).astype(np.int64).reshape(-1, size)


def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Length of each vector's deviation from its own mean."""
    size = vectors.shape[1]
    return np.sqrt((size * np.einsum("ij,ij->i", vectors, vectors) - sums * sums) / size)


class CentroidSearch:
    """Nearest of some whole-number centroids, the smaller number on ties."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums = self.centroids.sum(axis=1)
        self.spread = _spread(self.centroids, self.sums)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and the squared distance to it."""
        n, size = vectors.shape
        last, far = len(self.sums) - 1, np.iinfo(np.int64).max
        sums = vectors.sum(axis=1)
        spread = _spread(vectors, sums)
        best, found = np.full(n, 2 ** 62 // size), np.full(n, last + 1)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        going = np.arange(n)
        while len(going):
            low, high, own = below[going], above[going], sums[going]
            gap_low = np.where(low >= 0, own - self.sums[low], far)
            gap_high = np.where(high <= last, self.sums[np.minimum(high, last)] - own, far)
            down = gap_low <= gap_high
            at, gap = np.where(down, low, high), np.minimum(gap_low, gap_high)
            inside = gap < far
            inside[inside] = gap[inside] ** 2 <= size * best[going[inside]]
            going, at, gap, down = going[inside], at[inside], gap[inside], down[inside]
            below[going[down]] -= 1
            above[going[~down]] += 1
            bound = gap.astype(np.float64) ** 2 / size + (spread[going] - self.spread[at]) ** 2
            likely = bound * (1 - SLACK) - 1 <= best[going]
            rows, at = going[likely], at[likely]
            apart = vectors[rows] - self.centroids[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.number[at]
            closer = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[closer]], found[rows[closer]] = distance[closer], number[closer]
        return found, best


def cluster_sums(vectors: DataFrame, vector: str, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of their components for every cluster that has any."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, counts, sums = CentroidSearch(centroids), np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column(0), size)
            found, _ = search.nearest(rows)
            counts += np.bincount(found, minlength=k)
            np.add.at(sums, found, rows)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": counts[used],
                                          "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    partial = vectors.select(vector).mapInArrow(run, "cluster int, n long, sums array<long>")
    totals = partial.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total")).orderBy("cluster", "place").collect()
    out: dict = {}
    for row in totals:
        out.setdefault(row["cluster"], (row["n"], []))[1].append(row["total"])
    return out


def cluster_vectors(vectors: DataFrame, vector: str, order: Column, k: int = 40, size: int = 64,
                    rounds: int = 5) -> DataFrame:
    """Assign every usable vector to one of ``k`` clusters.

    The first centroids are the vectors that come first in ``order`` (ties: the
    smaller vector).  Each round assigns all vectors and moves every centroid with
    members to their mean, rounded down.  Returns the other columns of ``vectors`` as
    struct ``row`` with ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid``.
    """
    others = [c for c in vectors.columns if c != vector]
    kept = vectors.where(usable(vector, size)).select(
        F.struct(*others).alias("row"), F.col(vector).alias("vector"), order.alias("order"))
    first = kept.orderBy("order", "vector").limit(k).select("vector").toArrow()
    centroids = whole_numbers(first.column(0).combine_chunks(), size)
    for _ in range(rounds if len(centroids) else 0):
        for cluster, (n, totals) in cluster_sums(kept, "vector", centroids).items():
            centroids[cluster] = [total // n for total in totals]

    @arrow_udf("struct<cluster:int,distance:bigint>")
    def nearest(column: pa.Array) -> pa.Array:
        found, distance = CentroidSearch(centroids).nearest(whole_numbers(column, size))
        return pa.StructArray.from_arrays([pa.array(found, pa.int32()), pa.array(distance, pa.int64())],
                                          names=["cluster", "distance"])

    placed = stored(kept.select("row", nearest("vector").alias("near")).select("row", "near.*"), "vector-clusters")
    inertia = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(clusters), "cluster").select(
        "row", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
