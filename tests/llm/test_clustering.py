"""Clusters of vectors equal those of a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ringwatch.llm import clustering

SCHEMA = "vec_id bigint, embedding array<float>, v int, cluster int, n string"


def nearest(v, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))


def test_outward_search_finds_the_nearest_with_ties():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-4, 5, (30, 3))
    centroids[7] = centroids[19]
    v = np.vstack([rng.integers(-9, 10, (500, 3)), centroids])
    found, distance = clustering.SortedCentroids(centroids).nearest(v)
    assert [(int(d), int(k)) for d, k in zip(distance, found, strict=True)] == [nearest(x, centroids.tolist()) for x in v.tolist()]


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(5)
    good = [(i, (rng.normal(size=4) + 3 * (i % 3)).astype(np.float32).tolist()) for i in range(200)] + [(7, [1.0, 2.0, 3.0, 4.0])] * 3
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [1e30] * 4), (906, [])]
    df = spark.createDataFrame([(k, v, 1, 2, None) for k, v in good + odd], SCHEMA).repartition(5)
    got = clustering.clustered_vectors(df, count=6, rounds=3, width=4).collect()

    rows = [(k, [math.floor(256 * x) for x in v]) for k, v in good]
    drawn = sorted((hashlib.sha256(f"2:{k}".encode()).hexdigest(), v) for k, v in rows)
    centroids = [v for _, v in drawn[:6]]
    for _ in range(3):
        owner = [nearest(v, centroids)[1] for _, v in rows]
        for c in range(6):
            mine = [v for (_, v), o in zip(rows, owner, strict=True) if o == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    want = [(k, *nearest(v, centroids)) for k, v in rows]
    inertia = {c: sum(d for _, d, o in want if o == c) for c in range(6)}
    full = [(k, c, d, inertia[c], sum(inertia.values()), tuple(centroids[c])) for k, d, c in want]
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in got) == sorted(full)


@pytest.mark.parametrize("rows", [[], [(1, None, 1, 1, "x")], [(None, [1.0, 2.0], 1, 1, "x")]])
def test_few_or_no_vectors(spark, rows):
    got = clustering.clustered_vectors(spark.createDataFrame(rows, SCHEMA), width=2).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in got] == [(None, 0, 0) for r in rows if r[1]]
