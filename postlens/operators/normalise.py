"""Map each platform's raw export onto the common post columns.

One narrow projection per feed (no shuffle): the parsing rules of
``postlens.functions.parsing`` turn text cells into typed post columns and
an engagement score (likes + comments + shares).  The five mapped feeds are
stacked by column name; nothing is de-duplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import parsing as P

# The common post columns, in order, with their Spark SQL types.
POST_COLUMNS: list[tuple[str, str]] = [
    ("feed", "string"),
    ("rec_no", "bigint"),
    ("platform", "string"),
    ("post_type", "string"),
    ("post_hour", "int"),
    ("post_weekday", "int"),
    ("is_weekend", "int"),
    ("is_peak_hour", "int"),
    ("has_media", "int"),
    ("is_video", "int"),
    ("is_paid", "int"),
    ("caption_length", "bigint"),
    ("hashtag_count", "bigint"),
    ("follower_count", "bigint"),
    ("total_likes", "bigint"),
    ("total_comments", "bigint"),
    ("total_shares", "bigint"),
    ("total_views", "bigint"),
]

MAPPED_COLUMNS = POST_COLUMNS + [("engagement_score", "bigint")]

# Trending exports are video lists only when the file name ends like this.
TRENDING_FILE_SUFFIX = "videos.csv"
FILES_BY_NAME = 1_000


def _project(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Select the mapped columns in declared order and types, score last.

    A score beyond BIGINT is held at its largest or smallest value.
    """
    staged = df.select(*[values[n].cast(t).alias(n) for n, t in POST_COLUMNS])
    parts = [F.col(c) for c in ("total_likes", "total_comments", "total_shares")]
    size = sum((p.cast("double") for p in parts[1:]), parts[0].cast("double"))
    held = F.when(size > 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    score = F.try_add(F.try_add(parts[0], parts[1]), parts[2])
    return staged.withColumn("engagement_score", F.coalesce(score, held))


def _lit(v, t: str = "int") -> Column:
    return F.lit(v).cast(t)


def normalise_facebook(fb: DataFrame) -> DataFrame:
    """Facebook page posts -> post columns.

    Hour and weekday fall back to 12 and 1, but the weekend and peak flags
    test the parsed cell itself, so a missing hour gives hour 12 and peak 0.
    """
    ctype = P.content_type_exact(F.col("type"))
    raw_hour = P.parse_int(F.col("post_hour"), None)
    raw_day = P.parse_int(F.col("post_weekday"), None)
    return _project(
        fb,
        {
            "feed": F.lit("facebook"),
            "rec_no": F.col("rec_no"),
            "platform": F.lit("facebook"),
            "post_type": ctype["post_type"],
            "post_hour": P.parse_small_int(F.col("post_hour"), 12),
            "post_weekday": P.parse_small_int(F.col("post_weekday"), 1),
            "is_weekend": P.weekend_flag(raw_day),
            "is_peak_hour": P.peak_hour_flag(raw_hour),
            "has_media": ctype["has_media"],
            "is_video": ctype["is_video"],
            "is_paid": P.parse_small_int(F.col("paid"), 0),
            "caption_length": _lit(0, "bigint"),
            "hashtag_count": _lit(0, "bigint"),
            "follower_count": P.parse_int(F.col("page_total_likes")),
            "total_likes": P.parse_int(F.col("like")),
            "total_comments": P.parse_int(F.col("comment")),
            "total_shares": P.parse_int(F.col("share")),
            "total_views": P.parse_int(F.col("lifetime_post_total_reach")),
        },
    )


def normalise_tiktok(tt: DataFrame) -> DataFrame:
    """TikTok videos -> post columns.

    There is no posting time; duration stands in for caption length and the
    verification flag for the follower count.
    """
    return _project(
        tt,
        {
            "feed": F.lit("tiktok"),
            "rec_no": F.col("rec_no"),
            "platform": F.lit("tiktok"),
            "post_type": F.lit("Video"),
            "post_hour": _lit(0),
            "post_weekday": _lit(0),
            "is_weekend": _lit(0),
            "is_peak_hour": _lit(0),
            "has_media": _lit(1),
            "is_video": _lit(1),
            "is_paid": _lit(0),
            "caption_length": P.parse_int(F.col("video_duration_sec")),
            "hashtag_count": _lit(0, "bigint"),
            "follower_count": P.verified_flag(F.col("verified_status")),
            "total_likes": P.parse_int(F.col("video_like_count")),
            "total_comments": P.parse_int(F.col("video_comment_count")),
            "total_shares": P.parse_int(F.col("video_share_count")),
            "total_views": P.parse_int(F.col("video_view_count")),
        },
    )


def normalise_twitter(tw: DataFrame) -> DataFrame:
    """Twitter/X posts -> post columns.

    The export gives only categories: business hours stand for hour 10
    (peak), anything else for hour 20 (not peak); weekend for weekday 6,
    anything else for weekday 2.
    """
    ctype = P.content_type_keywords(F.col("content_type"))
    business = P.business_hours(F.col("time"))
    weekend = P.weekend_category(F.col("day"))
    return _project(
        tw,
        {
            "feed": F.lit("twitter"),
            "rec_no": F.col("rec_no"),
            "platform": F.lit("twitter"),
            "post_type": ctype["post_type"],
            "post_hour": F.when(business, 10).otherwise(20),
            "post_weekday": F.when(weekend, 6).otherwise(2),
            "is_weekend": F.when(weekend, 1).otherwise(0),
            "is_peak_hour": F.when(business, 1).otherwise(0),
            "has_media": ctype["has_media"],
            "is_video": ctype["is_video"],
            "is_paid": _lit(0),
            "caption_length": P.parse_int(F.col("wc")),
            "hashtag_count": _lit(0, "bigint"),
            "follower_count": P.parse_int(F.col("followers")),
            "total_likes": P.parse_int(F.col("like_count")),
            "total_comments": P.parse_int(F.col("reply_count")),
            "total_shares": P.parse_int(F.col("retweet_count")),
            "total_views": _lit(0, "bigint"),
        },
    )


def _youtube_values(feed: str, time_col: str, views_col: str, has_tags: bool) -> dict[str, Column]:
    parts = P.utc_time_parts(P.iso_instant(F.col(time_col)))
    # A missing tags column counts one tag a row; a missing cell counts 0.
    tags = P.tag_count(F.col("tags")) if has_tags else _lit(1, "bigint")
    return {
        "feed": F.lit(feed),
        "rec_no": F.col("rec_no"),
        "platform": F.lit("youtube"),
        "post_type": F.lit("Video"),
        "post_hour": parts["post_hour"],
        "post_weekday": parts["post_weekday"],
        "is_weekend": parts["is_weekend"],
        "is_peak_hour": parts["is_peak_hour"],
        "has_media": _lit(1),
        "is_video": _lit(1),
        "is_paid": _lit(0),
        "caption_length": _lit(0, "bigint"),
        "hashtag_count": tags,
        "follower_count": _lit(0, "bigint"),
        "total_likes": P.parse_int(F.col("likes")),
        "total_comments": P.parse_int(F.col("comment_count")),
        "total_shares": _lit(0, "bigint"),
        "total_views": P.parse_int(F.col(views_col)),
    }


def normalise_youtube(yt: DataFrame) -> DataFrame:
    """General YouTube videos -> post columns, with UTC publish-time parts."""
    return _project(
        yt, _youtube_values("youtube", "published_at", "view_count", "tags" in yt.columns)
    )


def trending_file_status(trending: DataFrame) -> DataFrame:
    """One row per trending source file: its row count and read status.

    'ignored' when the name does not end with ``videos.csv``; 'skipped' when
    every views cell of the file is null (the export had no views column);
    otherwise 'read'.  One partially aggregated pass; the result has one row
    per source file.
    """
    per_file = trending.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("views").alias("n_views"),
    )
    status = (
        F.when(~F.col("src_file").endswith(TRENDING_FILE_SUFFIX), F.lit("ignored"))
        .when(F.col("n_views") == 0, F.lit("skipped"))
        .otherwise(F.lit("read"))
    )
    return per_file.select("src_file", "n_rows", status.alias("status"))


def readable_trending_rows(trending: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Rows of trending files whose status is 'read'.

    The names of up to ``FILES_BY_NAME`` files become a filter of the scan, so that the
    feed is not shuffled by file, of which a few hold most rows.  Longer lists are joined.
    """
    status = trending_file_status(trending) if status is None else status
    read = status.filter(F.col("status") == "read").select("src_file")
    names = [r["src_file"] for r in read.limit(FILES_BY_NAME + 1).collect()]
    if len(names) > FILES_BY_NAME:
        return trending.join(read, "src_file", "left_semi")
    return trending.filter(F.col("src_file").isin(names))


def normalise_youtube_trending(trending: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Trending YouTube rows of readable files -> post columns.

    Repeats of a video (it trends on many days and in several countries)
    stay separate rows.
    """
    rows = readable_trending_rows(trending, status)
    return _project(
        rows,
        _youtube_values("youtube_trending", "publish_time", "views", "tags" in trending.columns),
    )


NORMALISERS = {
    "fb_posts": normalise_facebook,
    "tiktok_videos": normalise_tiktok,
    "tweets": normalise_twitter,
    "yt_videos": normalise_youtube,
    "yt_trending": normalise_youtube_trending,
}


def normalise_all(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Map every feed table present in ``feeds`` to post columns."""
    return {t: NORMALISERS[t](df) for t, df in feeds.items() if t in NORMALISERS}


def union_feeds(mapped: list[DataFrame] | dict[str, DataFrame]) -> DataFrame:
    """Bag union of mapped feeds by column name; duplicates are kept."""
    frames = list(mapped.values()) if isinstance(mapped, dict) else list(mapped)
    return reduce(lambda a, b: a.unionByName(b), frames)
