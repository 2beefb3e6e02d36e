"""Clean the stacked feeds and label each post HIGH or LOW.

Order matters: zero-engagement rows go first, then each platform's extreme
scores above its 0.999 quantile, and only then is each platform's median
taken over the rows that remain.  Per-platform statistics come from exact
distributed quantiles (``postlens.operators.ranking``) and join back as a
table of one row per platform, which adaptive execution broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.normalise import POST_COLUMNS
from postlens.operators.ranking import materialise, quantiles_from_counts, value_counts

OUTLIER_QUANTILE = 0.999


def drop_zero_engagement(posts: DataFrame, score_col: str = "engagement_score") -> DataFrame:
    """Keep posts whose engagement score is above zero."""
    return posts.filter(F.col(score_col) > 0)


def feed_score_counts(mapped: DataFrame) -> DataFrame:
    """Rows per (feed, platform, score), zero scores included, materialised.

    Everything that cleaning needs to know about all rows: the thresholds and
    the reports come from this table, so the feeds are scanned once for them.
    """
    counts = mapped.groupBy("feed", "platform", "engagement_score").agg(F.count(F.lit(1)).alias("_n"))
    return materialise(counts, "score-counts")


def platform_score_counts(nonzero: DataFrame, group_col: str = "platform",
                          score_col: str = "engagement_score") -> DataFrame:
    """Rows per (platform, score), materialised: the input of both statistics."""
    return materialise(value_counts(nonzero, [group_col], score_col))


def platform_caps(
    counts: DataFrame,
    group_col: str = "platform",
    score_col: str = "engagement_score",
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Exact per-platform cap: the ``quantile`` of scores, linear interpolation."""
    caps = quantiles_from_counts(counts, [group_col], score_col, {"platform_cap": quantile})
    return caps.select(group_col, "platform_cap")


def platform_medians(
    counts: DataFrame, group_col: str = "platform", score_col: str = "engagement_score"
) -> DataFrame:
    """Exact median score per platform (mean of the middle two for even counts)."""
    med = quantiles_from_counts(counts, [group_col], score_col, {"platform_median": 0.5})
    return med.select(group_col, "platform_median")


def platform_thresholds(
    nonzero: DataFrame,
    group_col: str = "platform",
    score_col: str = "engagement_score",
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Per platform: the trim cap over non-zero rows and the median over kept rows.

    Both come from one table of score counts, so the raw rows are scanned once.
    One row per platform.
    """
    return thresholds_from_counts(platform_score_counts(nonzero, group_col, score_col), group_col, score_col, quantile)


def thresholds_from_counts(
    counts: DataFrame,
    group_col: str = "platform",
    score_col: str = "engagement_score",
    quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """The thresholds of ``platform_thresholds`` from counts (``_n``) of non-zero scores.

    The kept rows' counts are those at or below the cap.  The caps are written first, so
    that the medians read them instead of finding them again.
    """
    caps = materialise(platform_caps(counts, group_col, score_col, quantile), "caps")
    kept = counts.join(F.broadcast(caps), group_col).filter(F.col(score_col) <= F.col("platform_cap"))
    medians = platform_medians(kept.drop("platform_cap"), group_col, score_col)
    return materialise(caps.join(medians, group_col, "left"))


def trim_group_outliers(
    nonzero: DataFrame,
    group_col: str = "platform",
    score_col: str = "engagement_score",
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Drop (never clip) rows whose score is above their platform's cap.

    Equal scores are kept or dropped together; a platform with one row, or
    with all scores equal, keeps everything.  Adds ``platform_cap``.  The
    thresholds table has one row per platform and is broadcast.
    """
    thresholds = platform_thresholds(nonzero, group_col, score_col) if thresholds is None else thresholds
    caps = thresholds.select(group_col, "platform_cap")
    return nonzero.join(F.broadcast(caps), group_col, "inner").filter(
        F.col(score_col) <= F.col("platform_cap")
    )


def label_by_group_median(
    trimmed: DataFrame,
    group_col: str = "platform",
    score_col: str = "engagement_score",
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Add ``platform_median`` and ``engagement_class`` (1 when score >= median).

    Without ``thresholds`` the medians are computed from ``trimmed`` itself.
    """
    if thresholds is None:
        med = platform_medians(platform_score_counts(trimmed, group_col, score_col), group_col, score_col)
    else:
        med = thresholds.select(group_col, "platform_median")
    labelled = trimmed.join(F.broadcast(med), group_col, "inner")
    return labelled.withColumn(
        "engagement_class",
        F.when(F.col(score_col) >= F.col("platform_median"), 1).otherwise(0).cast("int"),
    )


POST_TABLE_COLUMNS = POST_COLUMNS + [("engagement_class", "int")]


def conform_post_table(labelled: DataFrame) -> DataFrame:
    """Project to the post-table columns in order, non-null and typed."""
    cols = []
    for name, typ in POST_TABLE_COLUMNS:
        c = F.col(name).cast(typ)
        if name not in ("feed", "rec_no", "platform", "post_type"):
            c = F.coalesce(c, F.lit(0).cast(typ))
        cols.append(c.alias(name))
    return labelled.select(*cols)


def clean_and_label(mapped: DataFrame) -> DataFrame:
    """Stacked mapped feeds -> labelled rows (score, cap and median kept)."""
    nonzero = drop_zero_engagement(mapped)
    thresholds = platform_thresholds(nonzero)
    trimmed = trim_group_outliers(nonzero, thresholds=thresholds)
    return label_by_group_median(trimmed, thresholds=thresholds)
