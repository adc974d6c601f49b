"""Clustering against plain integer loops."""

import hashlib
import math

import numpy as np
import pytest

from tillroll.llm import centroids


def plain_clusters(vectors, count, rounds):
    """Cluster and distance of each vector, and the centroids."""
    kept = {k: [math.floor(64 * float(x)) for x in v] for k, v in vectors.items()
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    middle = [kept[k] for k in sorted(kept, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        members = [[] for _ in middle]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, middle, strict=True)]
    return {k: nearest(v) for k, v in kept.items()}, middle


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    around = rng.normal(size=(9, 64)) * 3
    made = {k: (around[k % 9] + rng.normal(size=64) * (k % 4)).astype(np.float32).tolist() for k in range(300)}
    made |= {300 + k: made[8] for k in range(20)}  # ties
    return made | {900: None, 901: [], 902: [1.0] * 63, 903: [1.0] * 63 + [None], 904: [1.0] * 63 + [float("nan")],
                   905: [1.0] * 63 + [float("-inf")], 906: [1.0] * 65}


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, 2) for k, v in vectors.items()], "vec_id long, embedding array<float>, cluster int, components int").repartition(3)


def test_report_matches_plain_loops(spark, vectors, tmp_path):
    table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    wanted, middle = plain_clusters(vectors, 16, 3)
    found = {x.vec_id: x for x in centroids.cluster_report(spark, str(tmp_path)).collect()}
    assert {k: (x.distance, x.cluster) for k, x in found.items()} == wanted
    for x in found.values():
        assert x.cluster_inertia == sum(d for d, c in wanted.values() if c == x.cluster)
        assert x.inertia == sum(d for d, _ in wanted.values())
        assert x.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[x.cluster])).encode()).hexdigest()


def test_pivots_spare_distances_and_change_nothing(vectors):
    found = np.array([np.floor(np.array(v) * 64) for k, v in vectors.items() if k < 900], np.int64)
    middle = found[:40:2]
    pivots = centroids.far_pivots(middle)
    every = centroids.squared(found, middle)
    cluster, distance, compared = centroids.nearest(found, np.sqrt(centroids.squared(found, pivots)), middle, pivots)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all() and compared < every.size


def test_few_odd_and_no_vectors(spark, vectors):
    few = {k: vectors[k] for k in (1, 2, 900, 903)}
    found = centroids.cluster_vectors(table(spark, few))
    assert {x.vec_id for x in found.vectors.collect()} == {1, 2} and len(found.centroids) == 2
    repeated = table(spark, few).unionAll(table(spark, few))
    assert centroids.cluster_vectors(repeated).vectors.count() == 4
    assert centroids.cluster_vectors(table(spark, few).limit(0)).vectors.collect() == []
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(table(spark, {1: [1e9] * 64})).vectors.collect()
