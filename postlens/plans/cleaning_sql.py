"""Plain SQL (DuckDB dialect) statements of what the cleaning jobs return.

They state each result independently of the Spark code, over the feed tables
registered as views under their table names, and serve as test oracles.
"""

from __future__ import annotations

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def whole_number(c: str, default: str | int | None = 0) -> str:
    t = _trim(c)
    whole = f"regexp_extract({t}, '^([+-]?[0-9]+)', 1)"
    dbl = f"TRY_CAST({t} AS DOUBLE)"
    value = (
        f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN "
        f"CASE WHEN regexp_full_match({t}, '{_PLAIN}') THEN "
        f"CASE WHEN {whole} = '' THEN 0::BIGINT ELSE TRY_CAST({whole} AS BIGINT) END "
        f"ELSE CASE WHEN {dbl} >= -9223372036854775808.0 AND {dbl} < 9223372036854775808.0 "
        f"THEN CAST(trunc({dbl}) AS BIGINT) END END END)"
    )
    if default is None:
        return value
    return f"coalesce({value}, {default}::BIGINT)"


def _peak(h: str) -> str:
    return f"(CASE WHEN {h} IN (8, 9, 10, 12, 13, 14, 18, 19, 20, 21, 22) THEN 1 ELSE 0 END)"


def _ts(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_ISO}') THEN TRY_CAST({c} AS TIMESTAMPTZ) END)"


def _time_parts(c: str) -> str:
    e = f"epoch({_ts(c)})"
    hour = f"CAST(((floor({e} / 3600) % 24) + 24) % 24 AS INTEGER)"
    wd = f"CAST(((((floor({e} / 86400) + 3) % 7) + 7) % 7) + 1 AS INTEGER)"
    return (
        f"coalesce({hour}, 0) AS post_hour, coalesce({wd}, 1) AS post_weekday, "
        f"coalesce(CASE WHEN {wd} >= 6 THEN 1 ELSE 0 END, 0) AS is_weekend, "
        f"coalesce({_peak(hour)}, 0) AS is_peak_hour"
    )


def _tags(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} = '[none]' THEN 0 "
        f"ELSE len(string_split({c}, '|')) END)::BIGINT"
    )


def _tail(likes: str, comments: str, shares: str, views: str) -> str:
    return (
        f"{likes} AS total_likes, {comments} AS total_comments, {shares} AS total_shares, "
        f"{views} AS total_views, ({likes} + {comments} + {shares}) AS engagement_score"
    )


FACEBOOK_SELECT = f"""
SELECT 'facebook' AS feed, rec_no, 'facebook' AS platform,
  CASE type WHEN 'Photo' THEN 'Photo' WHEN 'Video' THEN 'Video' WHEN 'Link' THEN 'Link' ELSE 'Text' END AS post_type,
  CAST({whole_number('post_hour', 12)} AS INTEGER) AS post_hour,
  CAST({whole_number('post_weekday', 1)} AS INTEGER) AS post_weekday,
  CASE WHEN {whole_number('post_weekday', None)} IN (0, 6, 7) THEN 1 ELSE 0 END AS is_weekend,
  {_peak(whole_number('post_hour', None))} AS is_peak_hour,
  CASE WHEN type IN ('Photo', 'Video') THEN 1 ELSE 0 END AS has_media,
  CASE WHEN type = 'Video' THEN 1 ELSE 0 END AS is_video,
  CAST({whole_number('paid')} AS INTEGER) AS is_paid,
  0::BIGINT AS caption_length, 0::BIGINT AS hashtag_count,
  {whole_number('page_total_likes')} AS follower_count,
  {_tail(whole_number('"like"'), whole_number('comment'), whole_number('share'), whole_number('lifetime_post_total_reach'))}
FROM fb_posts
"""

TIKTOK_SELECT = f"""
SELECT 'tiktok' AS feed, rec_no, 'tiktok' AS platform, 'Video' AS post_type,
  0 AS post_hour, 0 AS post_weekday, 0 AS is_weekend, 0 AS is_peak_hour,
  1 AS has_media, 1 AS is_video, 0 AS is_paid,
  {whole_number('video_duration_sec')} AS caption_length, 0::BIGINT AS hashtag_count,
  (CASE WHEN lower(verified_status) = 'verified' THEN 1 ELSE 0 END)::BIGINT AS follower_count,
  {_tail(whole_number('video_like_count'), whole_number('video_comment_count'), whole_number('video_share_count'), whole_number('video_view_count'))}
FROM tiktok_videos
"""

TWITTER_SELECT = f"""
SELECT 'twitter' AS feed, rec_no, 'twitter' AS platform,
  CASE WHEN lower(content_type) LIKE '%video%' THEN 'Video'
       WHEN lower(content_type) LIKE '%photo%' OR lower(content_type) LIKE '%image%' THEN 'Photo'
       ELSE 'Text' END AS post_type,
  CASE WHEN time IS NOT NULL AND lower(time) NOT LIKE '%non%' THEN 10 ELSE 20 END AS post_hour,
  CASE WHEN day IS NOT NULL AND lower(day) LIKE '%weekend%' THEN 6 ELSE 2 END AS post_weekday,
  CASE WHEN day IS NOT NULL AND lower(day) LIKE '%weekend%' THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN time IS NOT NULL AND lower(time) NOT LIKE '%non%' THEN 1 ELSE 0 END AS is_peak_hour,
  CASE WHEN lower(content_type) LIKE '%video%' OR lower(content_type) LIKE '%photo%'
         OR lower(content_type) LIKE '%image%' THEN 1 ELSE 0 END AS has_media,
  CASE WHEN lower(content_type) LIKE '%video%' THEN 1 ELSE 0 END AS is_video,
  0 AS is_paid, {whole_number('wc')} AS caption_length, 0::BIGINT AS hashtag_count,
  {whole_number('followers')} AS follower_count,
  {_tail(whole_number('like_count'), whole_number('reply_count'), whole_number('retweet_count'), '0::BIGINT')}
FROM tweets
"""

YOUTUBE_SELECT = f"""
SELECT 'youtube' AS feed, rec_no, 'youtube' AS platform, 'Video' AS post_type,
  {_time_parts('published_at')},
  1 AS has_media, 1 AS is_video, 0 AS is_paid, 0::BIGINT AS caption_length,
  {_tags('tags')} AS hashtag_count, 0::BIGINT AS follower_count,
  {_tail(whole_number('likes'), whole_number('comment_count'), '0::BIGINT', whole_number('view_count'))}
FROM yt_videos
"""

TRENDING_FILE_STATUS_SELECT = """
SELECT src_file, count(*)::BIGINT AS n_rows,
  CASE WHEN NOT suffix(src_file, 'videos.csv') THEN 'ignored'
       WHEN count(views) = 0 THEN 'skipped' ELSE 'read' END AS status
FROM yt_trending GROUP BY src_file
"""

TRENDING_SELECT = f"""
SELECT 'youtube_trending' AS feed, rec_no, 'youtube' AS platform, 'Video' AS post_type,
  {_time_parts('publish_time')},
  1 AS has_media, 1 AS is_video, 0 AS is_paid, 0::BIGINT AS caption_length,
  {_tags('tags')} AS hashtag_count, 0::BIGINT AS follower_count,
  {_tail(whole_number('likes'), whole_number('comment_count'), '0::BIGINT', whole_number('views'))}
FROM yt_trending
WHERE src_file IN (SELECT src_file FROM ({TRENDING_FILE_STATUS_SELECT}) WHERE status = 'read')
"""

STAGES_CTE = f"""
WITH mapped AS (
  {FACEBOOK_SELECT} UNION ALL {TIKTOK_SELECT} UNION ALL {TWITTER_SELECT}
  UNION ALL {YOUTUBE_SELECT} UNION ALL {TRENDING_SELECT}
),
nonzero AS (SELECT * FROM mapped WHERE engagement_score > 0),
caps AS (
  SELECT platform, quantile_cont(engagement_score, 0.999) AS platform_cap
  FROM nonzero GROUP BY platform
),
trimmed AS (
  SELECT nonzero.*, caps.platform_cap FROM nonzero JOIN caps USING (platform)
  WHERE engagement_score <= platform_cap
),
medians AS (
  SELECT platform, quantile_cont(engagement_score, 0.5) AS platform_median
  FROM trimmed GROUP BY platform
),
labelled AS (
  SELECT trimmed.*, medians.platform_median,
    CASE WHEN engagement_score >= platform_median THEN 1 ELSE 0 END AS engagement_class
  FROM trimmed JOIN medians USING (platform)
)
"""

_POST_COLUMNS = (
    "feed, rec_no, platform, post_type, post_hour, post_weekday, is_weekend, is_peak_hour, "
    "has_media, is_video, is_paid, caption_length, hashtag_count, follower_count, "
    "total_likes, total_comments, total_shares, total_views"
)

NORMALISE_FACEBOOK_SQL = FACEBOOK_SELECT
NORMALISE_TIKTOK_SQL = TIKTOK_SELECT
NORMALISE_TWITTER_SQL = TWITTER_SELECT
NORMALISE_YOUTUBE_SQL = YOUTUBE_SELECT
NORMALISE_YOUTUBE_TRENDING_SQL = TRENDING_SELECT
TRENDING_FILE_REPORT_SQL = TRENDING_FILE_STATUS_SELECT

UNION_FEEDS_SQL = STAGES_CTE + "SELECT * FROM mapped"
DROP_ZERO_ENGAGEMENT_SQL = STAGES_CTE + "SELECT feed, rec_no, platform, engagement_score FROM nonzero"
TRIM_GROUP_OUTLIERS_SQL = (
    STAGES_CTE + "SELECT feed, rec_no, platform, engagement_score, platform_cap FROM trimmed"
)
LABEL_BY_GROUP_MEDIAN_SQL = STAGES_CTE + (
    "SELECT feed, rec_no, platform, engagement_score, platform_median, engagement_class "
    "FROM labelled"
)
PLATFORM_LABEL_SUMMARY_SQL = STAGES_CTE + """
SELECT platform, any_value(platform_median)::DOUBLE AS median_score,
  count(*) FILTER (WHERE engagement_class = 0)::BIGINT AS n_low,
  count(*) FILTER (WHERE engagement_class = 1)::BIGINT AS n_high
FROM labelled GROUP BY platform ORDER BY platform
"""
CLEANING_FUNNEL_SQL = STAGES_CTE + """
, per_feed AS (
  SELECT m.feed, m.n_raw, coalesce(z.n, 0) AS n_nonzero, coalesce(t.n, 0) AS n_trimmed
  FROM (SELECT feed, count(*) AS n_raw FROM mapped GROUP BY feed) m
  LEFT JOIN (SELECT feed, count(*) AS n FROM nonzero GROUP BY feed) z USING (feed)
  LEFT JOIN (SELECT feed, count(*) AS n FROM trimmed GROUP BY feed) t USING (feed)
)
SELECT feed, n_raw::BIGINT AS n_raw, n_nonzero::BIGINT AS n_nonzero, n_trimmed::BIGINT AS n_trimmed
FROM per_feed
UNION ALL
SELECT 'all', sum(n_raw)::BIGINT, sum(n_nonzero)::BIGINT, sum(n_trimmed)::BIGINT FROM per_feed
"""
BUILD_POST_TABLE_SQL = STAGES_CTE + f"SELECT {_POST_COLUMNS}, engagement_class FROM labelled"
VALUE_COUNTS_SQL = STAGES_CTE + """
, dims AS (
  SELECT 'platform' AS dimension, platform AS value FROM labelled
  UNION ALL SELECT 'engagement_class', CAST(engagement_class AS VARCHAR) FROM labelled
)
SELECT dimension, value, count(*)::BIGINT AS n,
  count(*) / (SELECT count(*) FROM labelled)::DOUBLE AS share
FROM dims GROUP BY dimension, value
"""
CLASS_CROSSTAB_SQL = STAGES_CTE + """
SELECT platform,
  count(*) FILTER (WHERE engagement_class = 0)::BIGINT AS class_0,
  count(*) FILTER (WHERE engagement_class = 1)::BIGINT AS class_1
FROM labelled GROUP BY platform
"""


def _quality(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        q = f'"{c}"'
        t = _trim(q)
        missing = f"({q} IS NULL OR {t} IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'nan', 'NaN', 'None'))"
        numeric = f"(NOT {missing} AND regexp_full_match({t}, '{_DECIMAL}'))"
        dbl = f"TRY_CAST({t} AS DOUBLE)"
        frac = (
            f"(CASE WHEN NOT contains(lower({t}), 'e') "
            f"THEN regexp_matches(regexp_extract({t}, '\\.([0-9]*)', 1), '[1-9]') "
            f"ELSE {dbl} <> floor({dbl}) END)"
        )
        parts.append(
            f"SELECT '{table}' AS feed, '{c}' AS source_column, count(*)::BIGINT AS n_rows, "
            f"count(*) FILTER (WHERE {missing})::BIGINT AS n_missing, "
            f"count(*) FILTER (WHERE NOT {missing} AND NOT {numeric})::BIGINT AS n_unparseable, "
            f"count(*) FILTER (WHERE {numeric} AND {frac})::BIGINT AS n_fractional, "
            f"count(*) FILTER (WHERE {numeric} AND {dbl} < 0)::BIGINT AS n_negative FROM {table}"
        )
    return " UNION ALL ".join(parts)


FEED_CELL_QUALITY_SQL = " UNION ALL ".join(
    [
        _quality("fb_posts", ["page_total_likes", "post_month", "post_weekday", "post_hour", "paid",
                              "lifetime_post_total_reach", "comment", "like", "share"]),
        _quality("tiktok_videos", ["video_duration_sec", "video_view_count", "video_like_count",
                                   "video_share_count", "video_download_count", "video_comment_count"]),
        _quality("tweets", ["wc", "followers", "like_count", "reply_count", "retweet_count"]),
        _quality("yt_videos", ["view_count", "likes", "comment_count"]),
        _quality("yt_trending", ["views", "likes", "dislikes", "comment_count"]),
    ]
)

ENGAGEMENT_BY_HOUR_SQL = STAGES_CTE + """
SELECT platform, post_hour, count(*)::BIGINT AS n_posts,
  count(*) FILTER (WHERE engagement_class = 1)::BIGINT AS n_high,
  count(*) FILTER (WHERE engagement_class = 1) / count(*)::DOUBLE AS high_share
FROM labelled WHERE platform NOT IN ('tiktok', 'twitter') GROUP BY platform, post_hour
"""

CHANNEL_CONCENTRATION_SQL = """
WITH counts AS (
  SELECT src_file, channel_title, count(*) AS n_rows FROM yt_trending
  WHERE channel_title IS NOT NULL GROUP BY src_file, channel_title
),
totals AS (SELECT src_file, count(*) AS file_rows FROM yt_trending GROUP BY src_file),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY n_rows DESC, channel_title) AS rank
  FROM counts
)
SELECT r.src_file, CAST(r.rank AS INTEGER) AS rank, r.channel_title, r.n_rows::BIGINT AS n_rows,
  r.n_rows / t.file_rows::DOUBLE AS share
FROM ranked r JOIN totals t USING (src_file) WHERE r.rank <= 3
"""

TRENDING_VIDEO_LIFETIME_SQL = f"""
WITH rows AS (
  SELECT video_id, src_file, rec_no,
    CAST(try_strptime(trending_date, '%y.%d.%m') AS DATE) AS day,
    {whole_number('views', None)} AS views
  FROM yt_trending WHERE suffix(src_file, 'videos.csv') AND video_id IS NOT NULL
),
per_video AS (
  SELECT video_id, count(*)::BIGINT AS n_rows, count(DISTINCT day)::BIGINT AS n_days,
    count(DISTINCT src_file)::BIGINT AS n_files
  FROM rows GROUP BY video_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, views IS NULL ORDER BY day, src_file, rec_no) AS up,
    row_number() OVER (PARTITION BY video_id, views IS NULL ORDER BY day DESC, src_file DESC, rec_no DESC) AS down
  FROM rows WHERE day IS NOT NULL
),
ends AS (
  SELECT video_id, min(day) AS first_day, max(day) AS last_day,
    max(CASE WHEN up = 1 THEN views END) AS first_views,
    max(CASE WHEN down = 1 THEN views END) AS last_views
  FROM ranked GROUP BY video_id
)
SELECT p.video_id, p.n_rows, p.n_days, p.n_files, e.first_day, e.last_day, e.first_views, e.last_views,
  e.last_views - e.first_views AS view_growth
FROM per_video p LEFT JOIN ends e USING (video_id)
"""

# Statement per job name.
CLEANING_SQL = {
    "normalise_facebook": NORMALISE_FACEBOOK_SQL,
    "normalise_tiktok": NORMALISE_TIKTOK_SQL,
    "normalise_twitter": NORMALISE_TWITTER_SQL,
    "normalise_youtube": NORMALISE_YOUTUBE_SQL,
    "normalise_youtube_trending": NORMALISE_YOUTUBE_TRENDING_SQL,
    "trending_file_report": TRENDING_FILE_REPORT_SQL,
    "feed_cell_quality": FEED_CELL_QUALITY_SQL,
    "union_feeds": UNION_FEEDS_SQL,
    "drop_zero_engagement": DROP_ZERO_ENGAGEMENT_SQL,
    "trim_group_outliers": TRIM_GROUP_OUTLIERS_SQL,
    "label_by_group_median": LABEL_BY_GROUP_MEDIAN_SQL,
    "platform_label_summary": PLATFORM_LABEL_SUMMARY_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "build_post_table": BUILD_POST_TABLE_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "class_crosstab": CLASS_CROSSTAB_SQL,
    "engagement_by_hour": ENGAGEMENT_BY_HOUR_SQL,
    "channel_concentration": CHANNEL_CONCENTRATION_SQL,
    "trending_video_lifetime": TRENDING_VIDEO_LIFETIME_SQL,
}
