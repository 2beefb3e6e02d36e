"""Profiles of the feeds and the post table: counts, funnels, cell quality.

All are single partially aggregated passes (or a few of them unioned); the
outputs are small, one row per platform, feed, column or value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.parsing import cell_kind, trimmed

FEED_ORDER = ["facebook", "tiktok", "twitter", "youtube", "youtube_trending"]

# TikTok exports have no posting time, Twitter exports only business hours or not.
WITHOUT_POSTING_TIME = ["tiktok", "twitter"]

# Numeric text cells of each feed table, in export order.
NUMERIC_CELLS: dict[str, list[str]] = {
    "fb_posts": [
        "page_total_likes", "post_month", "post_weekday", "post_hour", "paid",
        "lifetime_post_total_reach", "comment", "like", "share",
    ],
    "tiktok_videos": [
        "video_duration_sec", "video_view_count", "video_like_count", "video_share_count",
        "video_download_count", "video_comment_count",
    ],
    "tweets": ["wc", "followers", "like_count", "reply_count", "retweet_count"],
    "yt_videos": ["view_count", "likes", "comment_count"],
    "yt_trending": ["views", "likes", "dislikes", "comment_count"],
}


def platform_label_summary(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per platform: the median used for labelling and the LOW and HIGH counts.

    ``counts`` is the table of ``feed_score_counts``; ``thresholds`` has one row
    per platform.
    """
    score, median = F.col("engagement_score"), F.col("platform_median")
    kept = counts.join(F.broadcast(thresholds), "platform").filter((score > 0) & (score <= F.col("platform_cap")))
    return (
        kept.groupBy("platform")
        .agg(
            F.first("platform_median").cast("double").alias("median_score"),
            _rows_where(score < median).alias("n_low"),
            _rows_where(score >= median).alias("n_high"),
        )
        .orderBy("platform")
    )


def _rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("_n")).otherwise(0)).cast("bigint")


def cleaning_funnel(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rows per feed at each stage (raw, after zero-drop, after trim) plus 'all'.

    ``counts`` is the table of ``feed_score_counts``; ``thresholds`` has one row
    per platform.  A feed without rows counts 0.
    """
    score = F.col("engagement_score")
    kept = (score > 0) & (score <= F.col("platform_cap"))
    capped = counts.join(F.broadcast(thresholds.select("platform", "platform_cap")), "platform", "left")
    counted = capped.groupBy("feed").agg(
        F.sum("_n").alias("n_raw"), _rows_where(score > 0).alias("n_nonzero"), _rows_where(kept).alias("n_trimmed")
    )
    zero = F.lit(0).cast("bigint")
    feeds = counts.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, FEED_ORDER))).alias("feed"),
        zero.alias("n_raw"), zero.alias("n_nonzero"), zero.alias("n_trimmed"))
    stages = ("n_raw", "n_nonzero", "n_trimmed")
    rolled = counted.unionByName(feeds).rollup("feed").agg(*[F.sum(c).cast("bigint").alias(c) for c in stages])
    return rolled.select(F.coalesce(F.col("feed"), F.lit("all")).alias("feed"), *stages)


def value_counts(posts: DataFrame, dimensions: tuple[str, ...] = ("platform", "engagement_class")) -> DataFrame:
    """Frequency and share of each value of each dimension, most frequent first."""
    long = posts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                    for d in dimensions
                ]
            )
        ).alias("dv")
    ).select("dv.*")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    total = posts.agg(F.lit(1).alias("_k"), F.count(F.lit(1)).alias("_total"))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select("dimension", "value", "n", (F.col("n") / F.col("_total")).alias("share"))
        .orderBy("dimension", F.desc("n"), "value")
    )


def class_crosstab(posts: DataFrame, classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Platform x class counts; an absent class counts 0."""
    return posts.groupBy("platform").agg(
        *[
            F.count_if(F.col("engagement_class") == c).cast("bigint").alias(f"class_{c}")
            for c in classes
        ]
    )


def feed_cell_quality(feeds: dict[str, DataFrame]) -> DataFrame:
    """Profile every numeric text cell of every feed in one pass per feed.

    A cell is missing (null, empty or a null token after trimming), numeric
    (a decimal number) or unparseable.  Numeric cells are further counted
    as fractional (non-zero fraction) and negative.  One row per feed and
    column.
    """
    frames = []
    for table, cols in NUMERIC_CELLS.items():
        if table not in feeds:
            continue
        df = feeds[table]
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("cell")) for c in cols])
            ).alias("kv")
        ).select("kv.source_column", "kv.cell")
        kind = cell_kind(F.col("cell"))
        value = trimmed(F.col("cell")).try_cast("double")
        numeric = kind == "numeric"
        frac_decimal = F.regexp_extract(trimmed(F.col("cell")), r"\.([0-9]*)", 1)
        plain = ~F.lower(trimmed(F.col("cell"))).contains("e")
        fractional = F.when(
            plain,
            frac_decimal.rlike("[1-9]"),
        ).otherwise((F.abs(value) < 2**53) & (value % 1 != 0))
        frames.append(
            long.groupBy("source_column").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(kind == "missing").alias("n_missing"),
                F.count_if(kind == "unparseable").alias("n_unparseable"),
                F.count_if(numeric & fractional).alias("n_fractional"),
                F.count_if(numeric & (value < 0)).alias("n_negative"),
            ).select(F.lit(table).alias("feed"), "*")
        )
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.select(
        "feed", "source_column",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_missing", "n_unparseable", "n_fractional", "n_negative")],
    )


APPROX_ACCURACY = 10_000


def approx_platform_medians(trimmed_rows: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One-pass approximate median score per platform, rank error <= n/accuracy."""
    return trimmed_rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("engagement_score", 0.5, accuracy).cast("bigint").alias("approx_median"),
    )


def approx_outlier_caps(nonzero: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One-pass approximate 0.999 score quantile per platform."""
    return nonzero.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("engagement_score", 0.999, accuracy).cast("bigint").alias("approx_cap"),
    )


def engagement_by_hour(posts: DataFrame) -> DataFrame:
    """Per platform and posting hour: posts, HIGH posts and the HIGH share.

    Platforms whose exports give no posting time are left out: their hours in
    the post table are stand-ins.  YouTube posts whose time could not be read
    count under hour 0.
    """
    return posts.where(~F.col("platform").isin(*WITHOUT_POSTING_TIME)).groupBy("platform", "post_hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("engagement_class") == 1).cast("bigint").alias("n_high"),
    ).withColumn("high_share", F.col("n_high") / F.col("n_posts"))


def channel_concentration(trending: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` channels of each trending source file by rows, with their share.

    Rows are counted per (file, channel) with partial aggregation, so a
    channel holding a large share of a file costs one row per task before the
    shuffle; ranking runs over the per-file channel counts only.  Ties in
    rows go to the channel name in code-point order.
    """
    from pyspark.sql import Window

    counts = trending.filter(F.col("channel_title").isNotNull()).groupBy("src_file", "channel_title").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    totals = trending.groupBy("src_file").agg(F.count(F.lit(1)).alias("_file_rows"))
    w = Window.partitionBy("src_file").orderBy(F.desc("n_rows"), F.asc("channel_title"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.join(totals, "src_file").select(
        "src_file", "rank", "channel_title", "n_rows", (F.col("n_rows") / F.col("_file_rows")).alias("share")
    )


def trending_video_lifetime(trending: DataFrame, suffix: str = "videos.csv") -> DataFrame:
    """Per trending video: rows, days and countries on the lists, and view growth.

    Only video-list files count (name ending with ``suffix``).  The trending
    date is written yy.dd.mm; first and last appearance are the earliest and
    latest dated rows.  Growth is the parsed view count of the last dated row
    that has one minus that of the first (ties by source file, then record
    number); lists exported without views do not count.  One partially
    aggregated pass keyed by video.
    """
    from postlens.functions.parsing import parse_int

    rows = trending.filter(F.col("src_file").endswith(suffix) & F.col("video_id").isNotNull()).select(
        "video_id", "src_file", "rec_no",
        F.to_date(F.try_to_timestamp(F.col("trending_date"), F.lit("yy.dd.MM"))).alias("day"),
        parse_int(F.col("views"), None).alias("views"),
    )
    order = F.when(F.col("views").isNotNull(), F.struct(F.col("day"), F.col("src_file"), F.col("rec_no")))
    dated = rows.filter(F.col("day").isNotNull())
    per_video = rows.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("day").alias("n_days"),
        F.countDistinct("src_file").alias("n_files"),
    )
    ends = dated.groupBy("video_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min_by("views", order).alias("first_views"),
        F.max_by("views", order).alias("last_views"),
    )
    return per_video.join(ends, "video_id", "left").select(
        "video_id", "n_rows", "n_days", "n_files", "first_day", "last_day", "first_views", "last_views",
        (F.col("last_views") - F.col("first_views")).alias("view_growth"),
    )
