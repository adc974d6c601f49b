"""Cluster vectors around centroids in exact integers, sparing distances with a pivot table.

Every vector's distances to a few fixed pivots are computed once and stored.
By the triangle inequality, |d(vector, pivot) - d(centroid, pivot)| is at most
d(vector, centroid); the largest such difference over the pivots bounds it from
below.  Each round, a vector is first compared with the centroid of the least
bound, then only with those whose bound does not exceed that distance.  All
compared distances are exact integers, so the result is that of comparing all.

Components become integers floor(scale * x).  Vectors of another length, or
with a null or non-finite component, are left out.  Components must stay below
2**27 after scaling, so that squared distances fit 64 bits; a larger one is
an error.  Repeated rows are vectors of their own.  Fewer vectors than
centroids give fewer centroids, an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_slices
from tillroll.session import fresh_folder

PIVOTS = 6
LARGEST = 1 << 27
#: Rounding of square roots and their differences stays far below this share.
SLACK = 1e-9


@dataclass(frozen=True)
class Clustering:
    """``vectors``: id, cluster and squared distance of each; ``centroids``: their integer components in order."""
    vectors: DataFrame
    centroids: np.ndarray


def whole_vectors(df: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and integer ``components`` of the usable vectors."""
    vector = F.col(vector_col)
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    within = lambda x: F.when(F.abs(x) < LARGEST, F.floor(x)).otherwise(F.raise_error(F.lit("a component is too large for exact distances")).cast("long"))
    return df.where((F.size(vector) == size) & fits).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(vector, lambda x: within(x.cast("double") * scale)).alias("components"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id; ``count`` rows reach the driver."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(key, "components").limit(count).select("components").collect()
    return np.array([x.components for x in rows], np.int64)


def far_pivots(centroids: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Pivots among the first centroids: each the one farthest from those before it."""
    picked = [0]
    least = squared(centroids, centroids[:1])[:, 0]
    while len(picked) < min(count, len(centroids)):
        picked.append(int(least.argmax()))
        least = np.minimum(least, squared(centroids, centroids[picked[-1:]])[:, 0])
    return centroids[picked]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to the few rows of ``b``."""
    return np.stack([((a - x) ** 2).sum(1) for x in b], 1)


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(dtype, copy=False).reshape(-1, width)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Write the vectors with their distances to the pivots once, and read them back."""
    def measure(batch: pa.RecordBatch) -> dict:
        found = np.sqrt(squared(_matrix(batch.column("components"), pivots.shape[1], np.int64), pivots).astype(float))
        return {"vec_id": batch.column("vec_id"), "components": batch.column("components"), "to_pivots": list(found)}

    schema = vectors.sparkSession.createDataFrame([], "vec_id long, components array<long>, to_pivots array<double>").schema
    at = fresh_folder(vectors.sparkSession, "pivot_table")
    map_slices(vectors, measure, schema).write.parquet(at)
    return vectors.sparkSession.read.schema(schema).parquet(at)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the smaller number), its squared distance, and how many distances that took."""
    between = np.sqrt(squared(centroids, pivots).astype(float))
    bounds = np.zeros((len(vectors), len(centroids)))
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - between[:, k]), out=bounds)
    rows = np.arange(len(vectors))
    cluster = bounds.argmin(1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(1)
    limit = np.sqrt(distance.astype(float)) + SLACK * (1 + to_pivots.max(1) + between.max())
    survives = bounds <= limit[:, None]
    survives[rows, cluster] = False
    for number in range(len(centroids)):
        some = np.flatnonzero(survives[:, number])
        other = ((vectors[some] - centroids[number]) ** 2).sum(1)
        closer = (other < distance[some]) | (other == distance[some]) & (number < cluster[some])
        cluster[some[closer]], distance[some[closer]] = number, other[closer]
    return cluster, distance, len(vectors) + int(survives.sum())


def assign(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector in the pivot table."""
    def find(batch: pa.RecordBatch) -> dict:
        cluster, distance, _ = nearest(_matrix(batch.column("components"), centroids.shape[1], np.int64),
                                       _matrix(batch.column("to_pivots"), len(pivots), float), centroids, pivots)
        return {"vec_id": batch.column("vec_id"), "cluster": cluster, "distance": distance}

    return map_slices(table, find, table.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long").schema)


def moved_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; empty clusters keep their centroid.

    Tasks add up their batches; one row per cluster reaches the driver.
    """
    size = centroids.shape[1]

    def add_up(batch: pa.RecordBatch) -> dict:
        vectors = _matrix(batch.column("components"), size, np.int64)
        cluster, _, _ = nearest(vectors, _matrix(batch.column("to_pivots"), len(pivots), float), centroids, pivots)
        used = np.unique(cluster)
        return {"cluster": used, "n": np.bincount(cluster)[used], "sums": [vectors[cluster == x].sum(0) for x in used]}

    parts = map_slices(table, add_up, table.sparkSession.createDataFrame([], "cluster int, n long, sums array<long>").schema)
    sums = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(size)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *sums).collect():
        moved[row.cluster] = [row[f"s{k}"] // row.n for k in range(size)]
    return moved


def cluster_vectors(df: DataFrame, count: int = 16, rounds: int = 3, seed: int = 1, size: int = 64, scale: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Move ``count`` centroids for some rounds, then assign every vector."""
    vectors = whole_vectors(df, size, scale, id_col, vector_col)
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return Clustering(df.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids)
    pivots = far_pivots(centroids)
    table = with_pivot_distances(vectors, pivots)
    for _ in range(rounds):
        centroids = moved_centroids(table, centroids, pivots)
    return Clustering(assign(table, centroids, pivots), centroids)


def cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's cluster and distance, with the clusters' inertia and their centroids' digests."""
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    at = fresh_folder(spark, "clusters")
    found.vectors.write.parquet(at)
    vectors = spark.read.schema(found.vectors.schema).parquet(at)
    inertia = {x.cluster: x.inertia for x in vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in found.centroids.tolist()]
    of_cluster = lambda values: reduce(lambda so_far, x: so_far.when(F.col("cluster") == x[0], F.lit(x[1])), values, F.when(F.lit(False), F.lit(None)))
    return vectors.select(
        "vec_id", "cluster", "distance", of_cluster(inertia.items()).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(enumerate(digests)).cast("string").alias("centroid_sha256"))
