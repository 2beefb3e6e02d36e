"""Centroid clustering against a direct version with whole numbers."""

import hashlib
import math
import random

from postlens.llm.centroids import cluster_vectors, with_inertia


def direct(rows, clusters, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in order[:clusters]]

    def far(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    def assign():
        return [min(range(len(centres)), key=lambda c: (far(v, centres[c]), c)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centres)):
            own = [v for (_, v), x in zip(kept, found) if x == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    return [(i, c, far(v, centres[c])) for (i, v), c in zip(kept, found)], centres


def test_clusters_equal_direct_version(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 3, 0.7) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1])] * 40 + [(1_000 + i, [0.5] * 6) for i in range(200)]  # repeated rows and equal vectors
    rows += [(None, [1.0] * 6), (2_000, None), (2_001, [1.0] * 5), (2_002, [1.0] * 5 + [None]),
             (2_003, [math.nan] * 6), (2_004, [math.inf] * 6), (2_005, []), (2_006, [0.0] * 6)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<double>, cluster int")
    assigned, centres = cluster_vectors(vectors.repartition(4), clusters=5, rounds=3, size=6)
    want, want_centres = direct(rows, 5, 3, 6, 64)
    assert centres.tolist() == want_centres
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r) for r in assigned.collect()), key=key) == sorted(want, key=key)
    for r in with_inertia(assigned, centres).collect():
        assert r.inertia == sum(x[2] for x in want)
        assert r.cluster_inertia == sum(x[2] for x in want if x[1] == r.cluster)
        assert r.centroid == want_centres[r.cluster]


def test_fewer_vectors_than_clusters_and_none(spark):
    kind = "vec_id bigint, embedding array<float>"
    assigned, centres = cluster_vectors(spark.createDataFrame([(1, [0.5, -0.01]), (2, [2.0, 2.0])], kind), size=2)
    assert sorted((r.vec_id, r.distance) for r in assigned.collect()) == [(1, 0), (2, 0)] and len(centres) == 2
    assigned, centres = cluster_vectors(spark.createDataFrame([], kind), size=2)
    assert with_inertia(assigned, centres).collect() == []
