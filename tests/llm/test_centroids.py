"""Clusters of made-up vectors against a plain version in whole numbers."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import centroids


def plain_clusters(vectors, k, rounds, scale):
    points = [[math.floor(scale * x) for x in v] for v in vectors]
    centres = points[:k]

    def nearest(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        own = [nearest(p)[1] for p in points]
        centres = [[sum(column) // own.count(i) for column in zip(*(p for p, o in zip(points, own) if o == i))]
                   if i in own else c for i, c in enumerate(centres)]
    return [(*nearest(p), centres) for p in points]


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(4)
    tight = [[rng.gauss(c, 0.1) for _ in range(5)] for c in (0, 1, 1, 3) for _ in range(60)]
    huge = [[rng.choice([-1, 1]) * 1e30, *(rng.gauss(0, 1) for _ in range(4))] for _ in range(20)]
    for vectors in (tight, huge + tight, [[1.0] * 5] * 9, tight[:2]):
        # Unusable vectors are made up: null, short, with a null or without an end.
        odd = [None, [1.0], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, []]
        rows = list(enumerate(vectors)) + [(-i, v) for i, v in enumerate(odd, 1)]
        df = spark.createDataFrame(rows, "id long, embedding array<double>").withColumn("cluster", F.lit("old"))
        found = centroids.cluster_vectors(spark, df.repartition(3), F.col("id"), k=4, rounds=3, dimensions=5, scale=64)
        expected = plain_clusters(vectors, 4, 3, 64)
        whole = sum(d for d, *_ in expected)
        rows = sorted(found.collect(), key=lambda r: r.id)
        assert [r.id for r in rows] == list(range(len(vectors)))
        for row, (distance, cluster, centres) in zip(rows, expected):
            inertia = sum(d for d, c, _ in expected if c == cluster)
            assert row.cluster == cluster and row.centroid == [str(x) for x in centres[cluster]]
            assert (row.distance, row.cluster_inertia, row.inertia) == tuple(
                n if n < 1 << 63 else None for n in (distance, inertia, whole))
    assert centroids.cluster_vectors(spark, df.limit(0), F.col("id"), dimensions=5).count() == 0


def test_bounds_rule_out_only_centroids_that_are_not_nearest():
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (12, 20))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.integers(-90, 90, (3000, 20))
    simplex = centroids.Simplex(centres, 6)
    left = centroids.possible(simplex.apexes(vectors), simplex.apexes(centres))
    distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert left[np.arange(3000), distances.argmin(axis=1)].all() and left.mean() < 0.5
    # Repeated and collinear pivots are left out.
    assert len(centroids.Simplex(np.array([[0, 0], [0, 0], [1, 1], [2, 2], [3, 4]]), 5).pivots) == 3
