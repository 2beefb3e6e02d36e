"""Seeded, partition-independent random order, splits, folds and samples.

The random order of a post is a hash of a salt and its key (feed, rec_no),
so it depends on nothing but the post: reruns, repartitioning and recomputed
tasks give the same order.  Ranks within a class come from the bucketed
running totals of ``postlens.operators.ranking``, never from a window over a
whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import running_totals

KEY = ["feed", "rec_no"]


def hash_order(salt: str, keys: list[str] = KEY) -> Column:
    """A 60-bit non-negative pseudo-random number from ``salt`` and the key.

    The first 15 hex digits of md5('<salt>:<k1>:<k2>...').
    """
    text = F.concat_ws(":", F.lit(salt), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def class_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Test rows per class: ceil(share n) in all, floor shares first, then the
    remaining rows one each to the largest fractional remainders (ties to the
    lower label)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(share * n)
    base = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(base.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(
    posts: DataFrame,
    label: str = "engagement_class",
    test_share: float = 0.2,
    seed: int = 42,
    keys: list[str] = KEY,
) -> DataFrame:
    """Add ``split`` ('train'/'test'): exact class quotas, seeded uniform choice."""
    counts = {r[label]: r["n"] for r in posts.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_share)
    h = posts.withColumn("_h", hash_order(f"split:{seed}", keys))
    ranked = running_totals(h, [label], "_h", tiebreak_cols=keys)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return ranked.withColumn(
        "split", F.when(F.col("position") <= quota, "test").otherwise("train")
    ).drop("_h", "position")


def stratified_folds(
    posts: DataFrame,
    k: int = 5,
    label: str = "engagement_class",
    seed: int = 42,
    keys: list[str] = KEY,
) -> DataFrame:
    """Add ``fold`` 0..k-1: each class dealt round-robin in seeded random order."""
    h = posts.withColumn("_h", hash_order(f"fold:{seed}", keys))
    ranked = running_totals(h, [label], "_h", tiebreak_cols=keys)
    return ranked.withColumn("fold", F.pmod(F.col("position") - 1, F.lit(k)).cast("int")).drop(
        "_h", "position"
    )


def sample_rows(posts: DataFrame, size: int, seed: int = 42, keys: list[str] = KEY) -> DataFrame:
    """Exactly min(size, n) rows, uniformly without replacement.

    The ``size`` rows with the smallest seeded hash: a top-k that Spark runs
    as a per-partition top-k and a merge of ``size`` rows.
    """
    h = hash_order(f"sample:{seed}", keys)
    return posts.withColumn("_h", h).orderBy("_h", *keys).limit(size).drop("_h")
