"""Exact running totals and quantiles without a one-task window.

A window ordered over a whole group (say, all posts of a class, or all
distinct scores of a platform) puts that group in a single task.  Instead,
rows are cut into order-preserving buckets at approximate quantile
boundaries, each bucket is summed, the bucket totals (a small table) give
each bucket its offset, and the exact running total inside a bucket comes
from a window over that bucket alone.  The approximation only decides the
bucket sizes; every result is exact.

Used for exact quantiles and medians, stratified ranks for splits and
folds, exact AUC and ROC curves, and run numbering.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fewest buckets; the default follows spark.sql.shuffle.partitions.
MIN_BUCKETS = 16


def default_buckets(spark) -> int:
    """A power of two near four buckets per shuffle partition."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    want = max(MIN_BUCKETS, 4 * parts)
    return 1 << (want - 1).bit_length()


def _assign_bucket(df: DataFrame, value: Column, bounds: list[float]) -> DataFrame:
    """Add ``_bucket``: the range between two of the ``bounds`` that ``value`` falls in.

    Equal values always land in the same bucket, and the bucket never decreases
    with the value.  The bounds stay out of the query plan, whose size and
    compile time would otherwise grow with the number of buckets.
    """
    # Adding 0.0 turns the negative zero, which Spark holds equal to zero, into it.
    inner = sorted({b + 0.0 for b in bounds if math.isfinite(b)}) or [0.0]
    ranges = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="_value", outputCol="_range", handleInvalid="keep")
    found = ranges.transform(df.withColumn("_value", value + F.lit(0.0)))
    return found.withColumn("_bucket", F.coalesce(F.col("_range").cast("int"), F.lit(0))).drop("_value", "_range")


def _with_buckets(
    df: DataFrame, group_cols: list[str], order_col: str, buckets: int
) -> DataFrame:
    """Attach ``_bucket``: an order-preserving bucket of ``order_col``.

    Boundaries are approximate quantiles from one partially aggregated pass,
    brought to the Spark driver once, so a row's bucket
    is a pure function of its value: reruns and recomputed tasks give the
    same buckets.  All groups share the boundaries, so no group's bucket holds
    more than the bucket's share of all rows, ties aside.
    """
    # One literal: a column for each probability would weigh on every plan.
    probs = F.lit(np.arange(1, buckets) / buckets)
    accuracy = max(10_000, 8 * buckets)
    value = F.col(order_col).cast("double")
    quantiles = F.percentile_approx(value, probs, accuracy).alias("_bounds")

    return _assign_bucket(df, value, df.agg(quantiles).first()["_bounds"] or [])


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    weight_cols: list[str] | None = None,
    tiebreak_cols: list[str] | None = None,
    buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums of ``weight_cols`` and a 1-based ``position``.

    Rows are ordered by ``order_col`` (then ``tiebreak_cols``) within each
    group of ``group_cols``.  ``order_col`` must be numeric and not null.
    Output columns: ``position`` (rows up to and including this one) and
    ``<prefix><w>`` for every weight column.

    ``buckets`` sets the bucket count, which otherwise follows the shuffle
    partitions.
    """
    weight_cols = list(weight_cols or [])
    tiebreak_cols = list(tiebreak_cols or [])
    buckets = buckets or default_buckets(df.sparkSession)
    order = [F.col(order_col)] + [F.col(c) for c in tiebreak_cols]
    if buckets <= 1:
        w = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = df.withColumn("position", F.row_number().over(w).cast("bigint"))
        for c in weight_cols:
            out = out.withColumn(f"{prefix}{c}", F.sum(c).over(w))
        return out
    bucketed = _with_buckets(df, group_cols, order_col, buckets)
    # Totals of each bucket; a small table of groups x buckets rows.
    sums = [F.count(F.lit(1)).alias("_b_rows")] + [
        F.sum(w).alias(f"_b_{w}") for w in weight_cols
    ]
    per_bucket = bucketed.groupBy(*group_cols, "_bucket").agg(*sums)
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *group_cols,
        "_bucket",
        F.coalesce(F.sum("_b_rows").over(before), F.lit(0)).alias("_o_rows"),
        *[
            F.coalesce(F.sum(f"_b_{w}").over(before), F.lit(0)).alias(f"_o_{w}")
            for w in weight_cols
        ],
    )
    inside = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = bucketed.join(offsets, group_cols + ["_bucket"], "left")
    out = out.withColumn("position", (F.col("_o_rows") + F.row_number().over(inside)).cast("bigint"))
    for w in weight_cols:
        out = out.withColumn(f"{prefix}{w}", F.col(f"_o_{w}") + F.sum(w).over(inside))
    return out.drop("_bucket", "_o_rows", *[f"_o_{w}" for w in weight_cols])


def _covers(p: Column, count_col: str, cum_col: str) -> Column:
    """The distinct-value row whose run of positions includes position ``p``."""
    return (F.col(cum_col) - F.col(count_col) < p) & (p <= F.col(cum_col))


def value_counts(df: DataFrame, group_cols: list[str], value_col: str, count_col: str = "_n") -> DataFrame:
    """Rows per distinct non-null value in each group (partially aggregated)."""
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Used for small intermediate tables that several jobs read: each job
    then starts from the written rows instead of recomputing the lineage,
    and a lost executor does not force a recomputation either.  One job.
    """
    from postlens.session import new_output_dir

    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def quantiles_from_counts(
    counts: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
    count_col: str = "_n",
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles from a table of (group..., value, count) rows.

    For each group with ``n`` values sorted ascending ``x[0..n-1]`` and each
    named probability ``q``: ``x[k] + f (x[k+1] - x[k])`` where
    ``q (n - 1) = k + f``.  Returns one row per group with ``n`` and one
    DOUBLE column per name.
    """
    cum_col = f"cum_{count_col}"
    keys = [*group_cols, "_bucket"]
    bucketed = _with_buckets(counts, group_cols, value_col, max(2, buckets or default_buckets(counts.sparkSession)))
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy(*keys).agg(F.sum(count_col).alias("_size")).select(
        *keys, "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), F.sum("_size").over(group).alias("n"))
    aggs, held = [], F.lit(False)
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        k = F.floor(pos)
        sizes = sizes.withColumn(f"_{name}_f", pos - k)
        for side, p in (("lo", k + 1), ("hi", F.least(k + 2, F.col("n")))):
            held = held | ((F.col("_before") < p) & (p <= F.col("_before") + F.col("_size")))
            aggs.append(F.max(F.when(_covers(p, count_col, cum_col), F.col(value_col))).alias(f"_{name}_{side}"))
        aggs.append(F.first(f"_{name}_f").alias(f"_{name}_frac"))
    # Only the buckets that hold a quantile are sorted: at most two for each group and quantile.
    chosen = sizes.where(held).withColumnsRenamed({key: f"_of_{key}" for key in keys})
    same = reduce(lambda x, y: x & y, [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys])
    inside = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = bucketed.join(F.broadcast(chosen), same).withColumn(cum_col, F.col("_before") + F.sum(count_col).over(inside))
    picked = located.groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)
    cols = [F.col(c) for c in group_cols] + [F.col("n").cast("bigint").alias("n")]
    for name in probs:
        lo, hi, frac = (F.col(f"_{name}_{s}").cast("double") for s in ("lo", "hi", "frac"))
        cols.append((lo + frac * (hi - lo)).alias(name))
    return picked.select(*cols)


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group (see ``quantiles_from_counts``).

    Values are first counted per distinct value (partial aggregation before
    the shuffle, so a hot value costs one row), and that count table is
    materialised once for the passes that follow.
    """
    counts = materialise(value_counts(df, group_cols, value_col))
    return quantiles_from_counts(counts, group_cols, value_col, probs, buckets=buckets)


def ranks_with_ties(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    tiebreak_cols: list[str],
) -> DataFrame:
    """1-based ``position`` by ``order_col`` then ``tiebreak_cols``, split for hot values.

    A single value may hold a large share of a group's rows, so rows are sorted into
    ranges of the group, the value and all tiebreak columns.  The sorted rows are written
    once with their place in their range; a row's position adds the group's rows in
    earlier ranges, from a small table of groups x ranges.
    """
    order = [*group_cols, order_col, *tiebreak_cols]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = materialise(placed, "sorted-rows").withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy(*group_cols, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(*group_cols, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    out = placed.join(F.broadcast(offsets), [*group_cols, "_range"])
    return out.withColumn("position", F.col("_place") + F.col("_offset")).drop("_place", "_range", "_offset")
