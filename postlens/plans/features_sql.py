"""Plain SQL (DuckDB dialect) statements of what the feature jobs return."""

from __future__ import annotations

from postlens.operators.features import CATEGORICAL, NUMERIC
from postlens.plans.cleaning_sql import STAGES_CTE

FEATURES_CTE = STAGES_CTE + """
, feats AS (
  SELECT feed, rec_no, platform, post_type,
    CASE WHEN post_hour BETWEEN 0 AND 5 THEN 'night' WHEN post_hour BETWEEN 6 AND 11 THEN 'morning'
         WHEN post_hour BETWEEN 12 AND 17 THEN 'afternoon' WHEN post_hour BETWEEN 18 AND 23 THEN 'evening'
         ELSE 'unknown' END AS hour_bin,
    post_hour, post_weekday, is_weekend, is_peak_hour, has_media, is_video, is_paid,
    caption_length, hashtag_count, follower_count, total_views,
    CASE WHEN total_views > -1 THEN ln(1 + total_views) ELSE 0 END AS log_total_views,
    CASE WHEN follower_count > -1 THEN ln(1 + follower_count) ELSE 0 END AS log_follower_count,
    CASE WHEN caption_length > -1 THEN ln(1 + caption_length) ELSE 0 END AS log_caption_length,
    is_video * is_peak_hour AS video_x_peak, is_paid * is_weekend AS paid_x_weekend,
    has_media * hashtag_count AS media_x_hashtag, engagement_class
  FROM labelled
)
"""

_CAT_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value FROM feats" for c in CATEGORICAL
)
_NUM_LONG = " UNION ALL ".join(
    f"SELECT feed, rec_no, '{n}' AS feature, CAST({n} AS DOUBLE) AS value FROM feats" for n in NUMERIC
)

ENGINEER_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM feats"

IMPUTE_MODE_SQL = FEATURES_CTE + f"""
, counts AS (SELECT feature, value, count(*) AS n FROM ({_CAT_LONG}) WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT feature, value AS mode, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS r FROM counts
) WHERE r = 1
"""

ORDINAL_ENCODE_SQL = FEATURES_CTE + f"""
SELECT feature, value AS category,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT feature, value FROM ({_CAT_LONG}) WHERE value IS NOT NULL)
"""

IMPUTE_MEDIAN_SQL = FEATURES_CTE + f"""
SELECT feature, quantile_cont(value, 0.5) AS median FROM ({_NUM_LONG}) GROUP BY feature
"""

STANDARD_SCALE_SQL = FEATURES_CTE + f"""
SELECT feature, avg(value) AS mean, stddev_pop(value) AS std_pop,
  CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM ({_NUM_LONG}) GROUP BY feature
"""

_CAT_KEYED = " UNION ALL ".join(
    f"SELECT feed, rec_no, '{c}' AS feature, {c} AS value FROM feats" for c in CATEGORICAL
)

PREPROCESS_FEATURES_SQL = FEATURES_CTE + f"""
, cat_long AS ({_CAT_KEYED}),
codes AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
  FROM (SELECT DISTINCT feature, value FROM cat_long WHERE value IS NOT NULL)
),
num_long AS ({_NUM_LONG}),
num_stats AS (
  SELECT feature, quantile_cont(value, 0.5) AS med, avg(value) AS mean,
    CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
  FROM num_long GROUP BY feature
)
SELECT c.feed, c.rec_no, c.feature, CAST(coalesce(k.code, -1) AS DOUBLE) AS value
FROM cat_long c LEFT JOIN codes k ON c.feature = k.feature AND c.value = k.value
UNION ALL
SELECT n.feed, n.rec_no, n.feature, (coalesce(n.value, s.med) - s.mean) / s.scale AS value
FROM num_long n JOIN num_stats s USING (feature)
"""


def _hash(salt: str) -> str:
    return (
        f"('0x' || substr(md5('{salt}:' || feed || ':' || CAST(rec_no AS VARCHAR)), 1, 15))::BIGINT"
    )


STRATIFIED_SPLIT_SQL = FEATURES_CTE + f"""
, ranked AS (
  SELECT feed, rec_no, engagement_class,
    row_number() OVER (PARTITION BY engagement_class ORDER BY {_hash('split:42')}, feed, rec_no) AS r
  FROM feats
),
cls AS (SELECT engagement_class, count(*) AS n_c FROM feats GROUP BY 1),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM cls),
base AS (
  SELECT engagement_class, (t * n_c) // n AS q, (t * n_c) % n AS rem, t FROM cls, tot
),
extra AS (
  SELECT engagement_class, q,
    row_number() OVER (ORDER BY rem DESC, engagement_class) AS o,
    t - sum(q) OVER () AS leftover
  FROM base
),
quota AS (SELECT engagement_class, q + CASE WHEN o <= leftover THEN 1 ELSE 0 END AS quota FROM extra)
SELECT feed, rec_no, engagement_class, CASE WHEN r <= quota THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (engagement_class)
"""

STRATIFIED_FOLDS_SQL = FEATURES_CTE + f"""
SELECT feed, rec_no, engagement_class, CAST((row_number() OVER (
  PARTITION BY engagement_class ORDER BY {_hash('fold:42')}, feed, rec_no) - 1) % 5 AS INTEGER) AS fold
FROM feats
"""

SAMPLE_POSTS_SQL = STAGES_CTE + f"""
SELECT feed, rec_no, platform, post_type, post_hour, post_weekday, is_weekend, is_peak_hour,
  has_media, is_video, is_paid, caption_length, hashtag_count, follower_count,
  total_likes, total_comments, total_shares, total_views, engagement_class
FROM labelled ORDER BY {_hash('sample:42')}, feed, rec_no LIMIT 3000
"""

EXPLORE_FEATURES_SQL = FEATURES_CTE + f"""
, long AS ({" UNION ALL ".join(f"SELECT platform, engagement_class AS c, '{n}' AS feature, CAST({n} AS DOUBLE) AS value FROM feats" for n in NUMERIC)})
, ranked AS (
  SELECT *, rank() OVER (PARTITION BY platform, feature ORDER BY value)
    + (count(*) OVER (PARTITION BY platform, feature, value) - 1) / 2.0 AS middle_rank
  FROM long
)
SELECT platform, feature, count(*)::BIGINT AS n_posts,
  avg(value) FILTER (WHERE c = 0) AS mean_low, avg(value) FILTER (WHERE c = 1) AS mean_high,
  median(value) FILTER (WHERE c = 0) AS median_low, median(value) FILTER (WHERE c = 1) AS median_high,
  CASE WHEN min(c) < max(c) THEN
    (sum(middle_rank) FILTER (WHERE c = 1) - sum(c) * (sum(c) + 1) / 2.0) / (sum(c) * sum(1 - c)) END AS separation
FROM ranked GROUP BY platform, feature
"""

SUGGEST_TAGS_SQL = STAGES_CTE + """
, raw AS (
  SELECT 'youtube' AS feed, rec_no, video_id, tags FROM yt_videos
  UNION ALL SELECT 'youtube_trending', rec_no, video_id, tags FROM yt_trending
), posts AS (
  SELECT video_id, tags, engagement_class FROM raw JOIN labelled USING (feed, rec_no) WHERE video_id IS NOT NULL
), classes AS (
  SELECT video_id, max(engagement_class) AS high FROM posts GROUP BY video_id
), video_tags AS (
  SELECT DISTINCT video_id, lower(regexp_replace(replace(piece, '"', ''), '^\\s+|\\s+$', '', 'g')) AS tag
  FROM (SELECT video_id, unnest(string_split(tags, '|')) AS piece FROM posts)
), pairs AS (
  SELECT a.tag, b.tag AS companion, sum(high)::BIGINT AS n_high, count(*)::BIGINT AS n_videos
  FROM video_tags a JOIN video_tags b ON a.video_id = b.video_id AND a.tag <> b.tag JOIN classes c ON c.video_id = a.video_id
  WHERE a.tag NOT IN ('', '[none]') AND b.tag NOT IN ('', '[none]') GROUP BY a.tag, b.tag
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY n_high DESC, companion) AS INTEGER) AS rank, companion, n_high, n_videos
FROM pairs WHERE n_high > 0 QUALIFY rank <= 5
"""

FEATURES_SQL = {
    "engineer_features": ENGINEER_FEATURES_SQL,
    "impute_mode": IMPUTE_MODE_SQL,
    "ordinal_encode": ORDINAL_ENCODE_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "preprocess_features": PREPROCESS_FEATURES_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "stratified_folds": STRATIFIED_FOLDS_SQL,
    "sample_posts": SAMPLE_POSTS_SQL,
    "explore_features": EXPLORE_FEATURES_SQL,
    "suggest_tags": SUGGEST_TAGS_SQL,
}
