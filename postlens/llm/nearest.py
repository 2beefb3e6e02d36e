"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors get one more component that makes all of them equally long; the largest inner
product is then the smallest distance.  A random rotation spreads every vector evenly
over the components, so that a distance over the first few of them estimates the whole.
K-means centres divide the vectors into lists.  A query looks into its nearest lists,
whose vectors are stored by columns: after each block of columns, candidates whose
partial distance shows, by a hypothesis test, that they will not be among the nearest
are given up.  The survivors are ranked by their exact inner product.

The nearest list of a query is searched first, then four times as many each turn.  What
has been found is the limit for the next turn, so that few candidates leave it.

Equal vectors are searched for and found once, with the smallest ids they have, so a
vector that many rows share costs little.  Long lists are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ranking import materialise

COLUMN_BLOCK = 16
ROW_BLOCK = 512
# Standard errors by which a partial distance must exceed the limit before a candidate is given up.
CONFIDENCE = 2.1
SAMPLE_ROWS = 20_000
LIST_ROWS = 1_000
MOST_LISTS = 2_000
BLOCK_ROWS = 4_096
QUERY_BLOCK = 256


def kmeans(points: np.ndarray, k: int, turns: int = 12, seed: int = 42) -> np.ndarray:
    """Centres of ``k`` groups; a group that empties keeps its centre."""
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)].copy()
    for _ in range(turns):
        group = nearest_centres(points, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, group, points)
        sizes = np.bincount(group, minlength=k)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each point, nearest first."""
    far = (centres**2).sum(1) - 2 * points @ centres.T
    return np.argsort(far, axis=1, kind="stable")[:, :n]


def adaptive_scan(columns: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, column) that may be among the ``k`` nearest columns (rotated vectors) to a query.

    ``limits`` are squared distances beyond which a query has no use for a column.
    """
    size = queries.shape[1]
    rounding = 1e-9 * (columns**2).sum(0).max(initial=0)
    best = np.repeat(limits[:, None], k, 1)
    found = []
    for at in range(0, columns.shape[1], ROW_BLOCK):
        block = columns[:, at:at + ROW_BLOCK]
        number, far, limit = np.arange(at, at + block.shape[1]), np.zeros((len(queries), block.shape[1])), best.max(1)[:, None]
        alive = np.ones(far.shape, bool)
        for done in range(0, size, COLUMN_BLOCK):
            part = slice(done, done + COLUMN_BLOCK)
            far += (block[part] ** 2).sum(0) + (queries[:, part] ** 2).sum(1)[:, None] - 2 * queries[:, part] @ block[part]
            seen = min(done + COLUMN_BLOCK, size)
            slack = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-5
            alive &= far * (size / seen) <= limit * slack + rounding
            wanted = alive.any(0)
            if not wanted.all():  # columns that every query has given up
                block, number, far, alive = block[:, wanted], number[wanted], far[:, wanted], alive[:, wanted]
        if len(number):
            query, column = alive.nonzero()
            found.append((query, number[column], far[query, column]))
            best = np.partition(np.concatenate((best, np.where(alive, far, np.inf)), 1), k - 1)[:, :k]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    query, column, far = map(np.concatenate, zip(*found))
    near = far <= best.max(1)[query] * (1 + 1e-5) + rounding
    return query[near], column[near]


def usable_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Distinct (id, key, v) of vectors that can be compared; ``key`` names equal vectors.

    Left out: null ids; vectors that are null, all zero, or hold a null, infinite or
    NaN component; and vectors not as long as most are (of equally common lengths,
    the longest counts).
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & sound & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("v") == (length.n if length else 0))
    return rows.withColumn("key", F.md5(F.array_join(F.transform("v", lambda x: x + 0.0), ","))).distinct()


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, probe_share: float = 0.7,
                    id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other rows: query_id, rank (from 1), vec_id and score.

    Queries are the rows for which ``is_query`` holds, candidates all rows with another
    id.  ``score`` is the inner product of the original vectors in double precision;
    ties go to the smaller id.  Queries without candidates have no rows.  See
    ``usable_vectors`` for vectors that take no part.

    A query looks into ``probe_share`` of the lists, nearest first.  The share, and not
    a number of lists, decides how many neighbours are found as a table grows: vectors
    without clusters need most lists, clustered ones far fewer.

    Centres come from a sample of about ``SAMPLE_ROWS`` vectors; all vectors are indexed.
    """
    asked = vectors.where(is_query).select(F.col(id_column).alias("id")).distinct()
    rows = materialise(usable_vectors(vectors, id_column, vector), "vectors")
    order = Window.partitionBy("key").orderBy("id")
    first_ids = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = first_ids.groupBy("key").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = materialise(distinct, "distinct-vectors")
    queries = rows.join(asked, "id", "left_semi").select(F.col("id").alias("query_id"), "key")

    n, longest = distinct.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not n:
        return distinct.select(F.lit(0).cast("bigint").alias("query_id"), F.lit(0).alias("rank"),
                               F.lit(0).cast("bigint").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    picked = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < 1_000_000 * SAMPLE_ROWS / n).select("v").toArrow()
    size = len(distinct.select("v").first().v) + 1
    rotation = np.linalg.qr(np.random.default_rng(42).normal(size=(size, size)))[0]

    def rotated(points: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(points)) if query else np.sqrt(np.maximum(longest - (points**2).sum(1), 0))
        return np.column_stack((points, rest)) @ rotation

    sample = picked["v"].combine_chunks().flatten().to_numpy().reshape(-1, size - 1)
    lists = max(1, min(round(n / LIST_ROWS), MOST_LISTS, len(sample) // 8))
    centres = kmeans(rotated(sample, False), lists) if len(sample) else np.zeros((1, size))

    def in_lists(query: bool, first: int, last: int):
        """Give each vector to its lists number ``first`` to ``last`` - 1, counted from the nearest."""
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                points = batch["v"].flatten().to_numpy().reshape(-1, size - 1)
                near = nearest_centres(rotated(points, query), centres, last)[:, first:]
                row = pa.array(np.repeat(np.arange(len(points)), near.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel().astype(np.int32)), *(c.take(row) for c in batch.columns)],
                                                 ["list", *batch.schema.names])
        return assign

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, asked in zip(batch["found"], batch["asked"]):
                points = found.values.field("v").flatten().to_numpy().reshape(-1, size - 1)
                ids = found.values.field("ids")
                targets = asked.values.field("v").flatten().to_numpy().reshape(-1, size - 1)
                least = asked.values.field("least").to_numpy(zero_copy_only=False)
                limits = np.maximum((targets**2).sum(1) + longest - 2 * least, 0)
                query, near = adaptive_scan(np.ascontiguousarray(rotated(points, False).T), rotated(targets, True), limits, k + 1)
                score = (points[near] * targets[query]).sum(1)
                first = ids.flatten().to_numpy()[ids.value_lengths().to_numpy().cumsum() - ids.value_lengths().to_numpy()]
                order = np.lexsort((first[near], -score, query))
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order = order[(place <= k) & (score[order] >= least[query[order]])]
                yield pa.RecordBatch.from_arrays(
                    [asked.values.field("key").take(pa.array(query[order])), ids.take(pa.array(near[order])), pa.array(score[order])],
                    ["key", "ids", "score"])

    stored = distinct.mapInArrow(in_lists(False, 0, 1), "list int, key string, v array<double>, ids array<bigint>")
    stored = materialise(_blocks(stored, BLOCK_ROWS, "found", ["v", "ids"]), "lists")
    wanted = materialise(distinct.select("key", "v").join(queries.select("key").distinct(), "key", "left_semi"), "asked")
    near, first, most = None, 0, ceil(probe_share * lists)
    while first < most:
        last = min(most, 4 * first + 1)
        # What the searched lists gave a query is the least that others must offer it.
        asked = wanted.withColumn("least", F.lit(float("-inf"))) if near is None else wanted.join(
            near.groupBy("key").agg(F.when(F.count("*") > k, F.min("score")).alias("least")), "key", "left").select(
            "key", "v", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
        asked = asked.mapInArrow(in_lists(True, first, last), "list int, key string, v array<double>, least double")
        work = stored.join(_blocks(asked, QUERY_BLOCK, "asked", ["v", "key", "least"]), "list").select("found", "asked")
        found = work.mapInArrow(search, "key string, ids array<bigint>, score double")
        found = found if near is None else found.union(near)
        best = Window.partitionBy("key").orderBy(F.desc("score"), F.get("ids", F.lit(0)))
        near = materialise(found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n"), "nearest")
        first = last

    pairs = queries.join(near.select("key", "score", F.explode("ids").alias("vec_id")), "key").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(rows: DataFrame, most: int, into: str, columns: list[str]) -> DataFrame:
    """Rows of a list gathered into arrays of about ``most``; long lists get several."""
    rows = materialise(rows, "lists")
    sizes = rows.groupBy("list").agg(F.count("*").alias("n"))  # at most MOST_LISTS rows
    dealt = rows.join(F.broadcast(sizes), "list").withColumn("block", F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / most)))
    return dealt.groupBy("list", "block").agg(F.collect_list(F.struct(*columns)).alias(into)).drop("block")
