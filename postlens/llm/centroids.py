"""Centroid clustering of vectors over an incremental distance matrix.

Every vector carries its exact integer dot product with each centroid.  When the
centroids move, only the components that changed are multiplied out and added to the
stored products; the nearest centroid then follows from them and two squared lengths.
All arithmetic is in whole numbers, so results do not depend on the order of rows or
tasks.

Each round writes the vectors with their products and clusters to the shared folder; the
next one starts from there, and so does the repair of a lost task.  Only the centroids
and their sums, a few numbers for each cluster, pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import materialise

# Largest whole component: squared distances of up to 128 components then fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_column: str, vector: str) -> DataFrame:
    """Rows (id, point): vectors of ``size`` components, each turned into floor(scale * x)."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    # A condition on a null component counts as not met.
    rows = rows.where((F.size("v") == size) & F.coalesce(sound, F.lit(False)))
    return rows.select("id", F.transform("v", lambda x: F.floor(x * scale).cast("int")).alias("point"))


def moved(products: np.ndarray, points: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Dot products with the centroids after they changed by ``change``, one row a centroid."""
    products = products.copy()
    for cluster, by in enumerate(change):
        at = np.flatnonzero(by)
        if len(at):
            products[:, cluster] += points[:, at] @ by[at]
    return products


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: str = "1", id_column: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance to its centroid, and the centroids.

    Rows have ``id_column``, ``cluster`` and ``distance``.  The first centroids are the
    vectors whose id has the smallest SHA-256 of ``<seed>:<id>``; with fewer vectors there
    are fewer clusters.  Each of ``rounds`` rounds assigns every vector to its nearest
    centroid (ties to the smaller number) and moves each centroid that has vectors to
    their mean, rounded down.  At the end vectors are assigned once more.

    Left out are vectors of another length, null ones, and those with a component that is
    null, not finite, or ``LARGEST`` / ``scale`` or more in size.  Repeated rows count each
    time; a null id never names a first centroid.  An empty table gives no rows.
    """
    rows = whole_vectors(vectors, size, scale, id_column, vector)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").select(order.alias("hash"), "point").orderBy("hash", "point").limit(clusters).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, size)
    if not len(first):
        return rows.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0), centroids

    state = rows.select("id", "point", F.array().cast("array<bigint>").alias("products"))
    change = centroids
    for turn in range(rounds + 1):
        state = materialise(_assign(state, centroids, change), "clusters")
        if turn < rounds:
            sums = {r.cluster: r for r in state.groupBy("cluster").agg(
                F.count("*").alias("n"), *(F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(size))).collect()}
            new = np.array([[sums[c][f"s{i}"] // sums[c].n for i in range(size)] if c in sums else old.tolist()
                            for c, old in enumerate(centroids)], np.int64)
            centroids, change = new, new - centroids
    return state.select(F.col("id").alias(id_column), "cluster", "distance"), centroids


def _assign(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """``state`` with products brought up to date, and each vector's cluster and distance."""
    lengths = (centroids**2).sum(1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            known = batch["products"].flatten().to_numpy().reshape(batch.num_rows, -1)
            products = moved(known if known.size else np.zeros((batch.num_rows, len(centroids)), np.int64), points, change)
            far = lengths - 2 * products  # less the vector's own squared length, which is the same for all
            cluster = far.argmin(1)
            distance = far[np.arange(len(far)), cluster] + (points**2).sum(1)
            sizes = pa.array(np.arange(len(far) + 1, dtype=np.int32) * len(centroids))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["point"], pa.ListArray.from_arrays(sizes, pa.array(products.ravel())),
                 pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "point", "products", "cluster", "distance"])

    kind = state.schema["id"].dataType.simpleString()
    return state.mapInArrow(assign, f"id {kind}, point array<int>, products array<bigint>, cluster int, distance bigint")


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``, the distances summed over a vector's cluster
    and over all (null beyond 64 bits), and ``centroid``, the components of its centroid."""
    spark = assigned.sparkSession
    sums = assigned.groupBy("cluster").agg(F.expr("try_sum(distance)").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in sums) if all(r.cluster_inertia is not None for r in sums) else None
    total = total if total is not None and total < 2**63 else None
    # One row for each cluster.
    known = spark.createDataFrame([(r.cluster, r.cluster_inertia, total, centroids[r.cluster].tolist()) for r in sums],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(known), "cluster")
