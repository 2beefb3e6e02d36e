"""Plain SQL (DuckDB dialect) statements of what the streaming jobs return once caught up."""

from __future__ import annotations

from postlens.plans.cleaning_sql import whole_number

CURRENT_TRENDING_VIDEOS_SQL = f"""
WITH listed AS (
  SELECT video_id, src_file, CAST(try_strptime(trending_date, '%y.%d.%m') AS DATE) AS last_date,
    {whole_number('views', None)} AS views, {whole_number('likes')} AS likes, {whole_number('comment_count')} AS comments
  FROM yt_trending WHERE src_file LIKE '%videos.csv' AND video_id IS NOT NULL
), counted AS (
  SELECT * FROM listed WHERE last_date IS NOT NULL AND views IS NOT NULL
  QUALIFY last_date = max(last_date) OVER (PARTITION BY video_id)
)
SELECT video_id, last_date, count(DISTINCT src_file)::BIGINT AS n_files, max(views) AS views, max(likes) AS likes,
  max(comments) AS comments
FROM counted GROUP BY video_id, last_date
"""

STREAMING_SQL = {}
