"""Jobs that turn the five raw feeds into the labelled post table, and report on it.

Every job takes the Spark session and the folder that holds the feed tables
(``<folder>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import labels as L
from postlens.operators import normalise as N
from postlens.operators import profile as A
from postlens.session import derived_path
from postlens.sources.feeds import FEED_TABLES, read_feed, read_feeds
from postlens.sources.posts import read_post_table, write_post_table


class CleaningStages:
    """The intermediate tables of the cleaning pipeline, built on first use.

    The score counts are taken in one scan of the feeds.  The per-platform
    thresholds (one row per platform) and the reports come from them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def mapped(self) -> DataFrame:
        return self._get(
            "mapped", lambda: N.union_feeds(N.normalise_all(read_feeds(self._spark, self._folder)))
        )

    @property
    def nonzero(self) -> DataFrame:
        return self._get("nonzero", lambda: L.drop_zero_engagement(self.mapped))

    @property
    def score_counts(self) -> DataFrame:
        return self._get("score_counts", lambda: L.feed_score_counts(self.mapped))

    @property
    def thresholds(self) -> DataFrame:
        def build() -> DataFrame:
            nonzero = L.drop_zero_engagement(self.score_counts)
            return L.thresholds_from_counts(nonzero.groupBy("platform", "engagement_score").agg(F.sum("_n").alias("_n")))

        return self._get("thresholds", build)

    @property
    def trimmed(self) -> DataFrame:
        return self._get(
            "trimmed", lambda: L.trim_group_outliers(self.nonzero, thresholds=self.thresholds)
        )

    @property
    def labelled(self) -> DataFrame:
        return self._get(
            "labelled", lambda: L.label_by_group_median(self.trimmed, thresholds=self.thresholds)
        )


def cleaning_stages(spark: SparkSession, folder: str) -> CleaningStages:
    """Map, stack, drop zeros, trim and label, keeping every stage."""
    return CleaningStages(spark, folder)


def _feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_feed(spark, f"{folder.rstrip('/')}/{table}.parquet", table)


def normalise_facebook(spark: SparkSession, folder: str) -> DataFrame:
    """Facebook page posts mapped to post columns with their engagement score."""
    return N.normalise_facebook(_feed(spark, folder, "fb_posts"))


def normalise_tiktok(spark: SparkSession, folder: str) -> DataFrame:
    """TikTok videos mapped to post columns with their engagement score."""
    return N.normalise_tiktok(_feed(spark, folder, "tiktok_videos"))


def normalise_twitter(spark: SparkSession, folder: str) -> DataFrame:
    """Twitter/X posts mapped to post columns with their engagement score."""
    return N.normalise_twitter(_feed(spark, folder, "tweets"))


def normalise_youtube(spark: SparkSession, folder: str) -> DataFrame:
    """General YouTube videos mapped to post columns with their engagement score."""
    return N.normalise_youtube(_feed(spark, folder, "yt_videos"))


def normalise_youtube_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of readable trending files mapped to post columns."""
    return N.normalise_youtube_trending(_feed(spark, folder, "yt_trending"))


def trending_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which trending source files are read, skipped or ignored.

    Fails when no file is readable, since the trending feed would be empty.
    """
    status = N.trending_file_status(_feed(spark, folder, "yt_trending"))
    if status.filter(F.col("status") == "read").limit(1).count() == 0:
        raise ValueError("no trending source file is readable (none is a video list with views)")
    return status


def feed_cell_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unparseable, fractional and negative numeric cells per feed column."""
    return A.feed_cell_quality(read_feeds(spark, folder))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All mapped feed rows stacked, duplicates kept."""
    return cleaning_stages(spark, folder).mapped


def drop_zero_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked rows with some engagement."""
    return cleaning_stages(spark, folder).nonzero.select(
        "feed", "rec_no", "platform", "engagement_score"
    )


def trim_group_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero rows at or below their platform's 0.999 score quantile."""
    return cleaning_stages(spark, folder).trimmed.select(
        "feed", "rec_no", "platform", "engagement_score", "platform_cap"
    )


def label_by_group_median(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows labelled against their platform's median score."""
    return cleaning_stages(spark, folder).labelled.select(
        "feed", "rec_no", "platform", "engagement_score", "platform_median", "engagement_class"
    )


def platform_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform: the HIGH threshold (median) and how many posts reach it."""
    st = cleaning_stages(spark, folder)
    return A.platform_label_summary(st.score_counts, st.thresholds)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed at each cleaning stage, plus an 'all' row."""
    st = cleaning_stages(spark, folder)
    return A.cleaning_funnel(st.score_counts, st.thresholds)


def approx_platform_medians(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass approximate per-platform medians of the kept rows."""
    return A.approx_platform_medians(cleaning_stages(spark, folder).trimmed)


def approx_outlier_caps(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass approximate per-platform 0.999 quantiles of the non-zero rows."""
    return A.approx_outlier_caps(cleaning_stages(spark, folder).nonzero)


def build_post_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The labelled post table, written partitioned by platform and read back.

    With ``output`` the table is written there.  Without it, it is written
    once per version of the input feeds under the session's shared folder
    (``spark.checkpoint.dir``) and later calls read that copy.  Reading the
    written table back cuts the lineage, so later jobs do not recompute the
    per-platform statistics.

    Three reports are written next to the table, under ``<table>-reports``:
    ``files`` (which trending files were read), ``funnel`` (rows per feed and
    stage) and ``labels`` (median and class counts per platform).
    """
    def build(path: str) -> None:
        stages = cleaning_stages(spark, folder)
        reports = {
            "files": N.trending_file_status(_feed(spark, folder, "yt_trending")),
            "funnel": A.cleaning_funnel(stages.score_counts, stages.thresholds),
            "labels": A.platform_label_summary(stages.score_counts, stages.thresholds),
        }
        for name, report in reports.items():
            report.coalesce(1).write.parquet(f"{path.rstrip('/')}-reports/{name}")
        write_post_table(L.conform_post_table(stages.labelled), path)

    if output is not None:
        build(output)
        return read_post_table(spark, output)
    inputs = [f"{folder.rstrip('/')}/{t}.parquet" for t in FEED_TABLES]
    return read_post_table(spark, derived_path(spark, "post_table", inputs, build))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of platform and engagement class in the post table."""
    return A.value_counts(build_post_table(spark, folder))


def class_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Platform x engagement class counts, empty cells 0."""
    return A.class_crosstab(build_post_table(spark, folder))


def engagement_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of HIGH posts per platform and posting hour, for a best-time-to-post view."""
    return A.engagement_by_hour(build_post_table(spark, folder))


def channel_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The three channels holding most rows of each trending source file, with shares."""
    return A.channel_concentration(_feed(spark, folder, "yt_trending"))


def trending_video_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per trending video: days and countries on the lists and view growth."""
    return A.trending_video_lifetime(_feed(spark, folder, "yt_trending"))
