"""Nearest vectors against an exhaustive search."""

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import nearest


def exhaustive(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(1)
    others = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]]
    return [(int(ids[i]), float(scores[i])) for i in others[:k]]


def recall(spark, vectors, **options):
    ids = np.arange(len(vectors))
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(rows, F.col("vec_id") % 20 == 0, **options).collect()
    hits = total = 0
    for q in range(0, len(vectors), 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 21))
        expected = exhaustive(ids, vectors, q, 20)
        hits += len({i for i, _ in expected} & {i for _, i, _ in mine})
        total += 20
        assert np.allclose([s for _, _, s in mine], [vectors[q] @ vectors[i] for _, i, _ in mine])
    return hits / total


def test_recall_with_unequal_lengths(spark, monkeypatch):
    rnd = np.random.default_rng(1)
    vectors = rnd.normal(size=(3000, 40)) * rnd.uniform(0.5, 1.5, (3000, 1)) + 2 * rnd.normal(size=(12, 40))[rnd.integers(0, 12, 3000)]
    monkeypatch.setattr(nearest, "LIST_ROWS", 150)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    assert recall(spark, vectors) >= 0.9


def test_recall_without_clusters_over_many_lists(spark, monkeypatch):
    vectors = np.random.default_rng(7).normal(size=(3000, 64))
    monkeypatch.setattr(nearest, "LIST_ROWS", 60)
    assert recall(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) >= 0.9


def test_copies_and_ties_are_exact(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).round(1)
    vectors[50:250] = vectors[0]
    assert recall(spark, vectors) == 1


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (20, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]),
            (8, [1.0]), (None, [1.0, 1.0]), (9, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 20, 0.5), (0, 2, 9, -1.0), (20, 1, 0, 0.5), (20, 2, 9, -0.5)]
    assert nearest.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
