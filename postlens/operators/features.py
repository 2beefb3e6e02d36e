"""The 20 model features of a post and the statistics that prepare them.

Feature derivation is one projection.  The learned statistics (mode and
codes of each categorical, exact median, mean and population standard
deviation of each numeric) are aggregations over a long (feature, value)
form, so one job serves every feature and a hot value costs one row after
partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ranking import exact_quantiles

CATEGORICAL = ["platform", "post_type", "hour_bin"]
BASE_NUMERIC = [
    "post_hour", "post_weekday", "is_weekend", "is_peak_hour", "has_media", "is_video",
    "is_paid", "caption_length", "hashtag_count", "follower_count", "total_views",
]
DERIVED_NUMERIC = [
    "log_total_views", "log_follower_count", "log_caption_length",
    "video_x_peak", "paid_x_weekend", "media_x_hashtag",
]
NUMERIC = BASE_NUMERIC + DERIVED_NUMERIC
FEATURES = CATEGORICAL + NUMERIC
VIEW_FEATURES = ["total_views", "log_total_views"]
TARGET = "engagement_class"

FEATURE_TYPES = {
    "platform": "string", "post_type": "string", "hour_bin": "string",
    "post_hour": "int", "post_weekday": "int", "is_weekend": "int", "is_peak_hour": "int",
    "has_media": "int", "is_video": "int", "is_paid": "int",
    "caption_length": "bigint", "hashtag_count": "bigint", "follower_count": "bigint",
    "total_views": "bigint",
    "log_total_views": "double", "log_follower_count": "double", "log_caption_length": "double",
    "video_x_peak": "int", "paid_x_weekend": "int", "media_x_hashtag": "bigint",
}


def log1p_or_zero(x: Column) -> Column:
    """ln(1 + x), and 0 where x <= -1 (where the logarithm is undefined)."""
    return F.when(x > -1, F.log1p(x.cast("double"))).otherwise(F.lit(0.0))


def hour_bin(hour: Column) -> Column:
    """Right-closed bins: 0-5 night, 6-11 morning, 12-17 afternoon, 18-23 evening."""
    return (
        F.when((hour >= 0) & (hour <= 5), "night")
        .when((hour >= 6) & (hour <= 11), "morning")
        .when((hour >= 12) & (hour <= 17), "afternoon")
        .when((hour >= 18) & (hour <= 23), "evening")
        .otherwise("unknown")
    )


def derived_columns(df_cols: dict[str, Column]) -> dict[str, Column]:
    """Derived features from base columns (passed as Column expressions)."""
    c = df_cols
    return {
        "hour_bin": hour_bin(c["post_hour"]),
        "log_total_views": log1p_or_zero(c["total_views"]),
        "log_follower_count": log1p_or_zero(c["follower_count"]),
        "log_caption_length": log1p_or_zero(c["caption_length"]),
        "video_x_peak": c["is_video"] * c["is_peak_hour"],
        "paid_x_weekend": c["is_paid"] * c["is_weekend"],
        "media_x_hashtag": c["has_media"] * c["hashtag_count"],
    }


def engineer_features(posts: DataFrame, keep: tuple[str, ...] = ("feed", "rec_no")) -> DataFrame:
    """Post table -> key columns, the 20 features and the target.

    Missing text becomes 'unknown' and missing numbers 0 before deriving.
    Likes, comments and shares are not features.
    """
    base = {
        n: (F.coalesce(F.col(n), F.lit("unknown")) if n in ("platform", "post_type")
            else F.coalesce(F.col(n), F.lit(0)))
        for n in ["platform", "post_type"] + BASE_NUMERIC
    }
    derived = derived_columns(base)
    values = {**base, **derived}
    cols = [F.col(k) for k in keep if k in posts.columns]
    cols += [values[n].cast(FEATURE_TYPES[n]).alias(n) for n in FEATURES]
    if TARGET in posts.columns:
        cols.append(F.col(TARGET).cast("int").alias(TARGET))
    return posts.select(*cols)


def _long(df: DataFrame, names: list[str], cast: str) -> DataFrame:
    """(feature, value) rows for the given columns."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast(cast).alias("value")) for n in names])
        ).alias("kv")
    ).select("kv.feature", "kv.value")


def category_counts(features: DataFrame, names: list[str] = CATEGORICAL) -> DataFrame:
    """Count of each non-null value of each categorical feature."""
    return (
        _long(features, names, "string")
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def impute_mode(features: DataFrame, names: list[str] = CATEGORICAL) -> DataFrame:
    """Most frequent value per categorical feature; ties to the smallest value."""
    counts = category_counts(features, names)
    best = counts.groupBy("feature").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("m")
    )
    return best.select("feature", F.col("m.value").alias("mode"), F.col("m.n").cast("bigint").alias("n"))


def ordinal_codes(features: DataFrame, names: list[str] = CATEGORICAL) -> DataFrame:
    """Distinct values per categorical feature in code-point order, coded 0..k-1."""
    counts = category_counts(features, names)
    order = Window.partitionBy("feature").orderBy("value")
    return counts.select(
        "feature",
        F.col("value").alias("category"),
        (F.row_number().over(order) - 1).cast("int").alias("code"),
    )


def impute_median(features: DataFrame, names: list[str] = NUMERIC) -> DataFrame:
    """Exact median per numeric feature; null for a feature with no values."""
    long = _long(features, names, "double")
    med = exact_quantiles(long, ["feature"], "value", {"median": 0.5})
    all_features = features.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("feature"))
    return all_features.join(med.select("feature", "median"), "feature", "left")


def standard_scale(features: DataFrame, names: list[str] = NUMERIC) -> DataFrame:
    """Mean, population std and scale (std, or 1 when 0) per numeric feature."""
    stats = features.agg(
        *[F.avg(F.col(n).cast("double")).alias(f"m_{i}") for i, n in enumerate(names)],
        *[F.stddev_pop(F.col(n).cast("double")).alias(f"s_{i}") for i, n in enumerate(names)],
    )
    rows = [
        F.struct(F.lit(n).alias("feature"), F.col(f"m_{i}").alias("mean"), F.col(f"s_{i}").alias("std_pop"))
        for i, n in enumerate(names)
    ]
    long = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return long.withColumn(
        "scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop"))
    )


def to_long(df: DataFrame, keys: list[str], names: list[str], value_name: str = "value") -> DataFrame:
    """Wide feature columns -> one (keys..., feature, value) row per feature."""
    pairs = [F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias(value_name)) for n in names]
    return df.select(*keys, F.explode(F.array(*pairs)).alias("_kv")).select(
        *keys, "_kv.feature", f"_kv.{value_name}"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
