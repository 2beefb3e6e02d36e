"""Trending videos as their first day on the lists shows them, and how they ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.parsing import iso_instant, parse_int, short_date, tag_count
from postlens.operators.features import TARGET, log1p_or_zero
from postlens.operators.ranking import exact_quantiles, materialise

COUNTS = ["views", "likes", "dislikes", "comments"]
FIRST_DAY_NUMERIC = [f"log_{c}" for c in COUNTS] + ["likes_per_view", "comments_per_view", "n_lists", "weekday", "log_age_hours", "n_tags"]
FIRST_DAY_CATEGORICAL = ["category_id"]


def video_outcomes(trending: DataFrame) -> DataFrame:
    """Each video listed on two dates or more: first-day features, final score and class.

    The features read no row after the first date.  HIGH means a final score (likes and
    comments on the last date) of at least the median over these videos.  Each figure is
    the largest of its date, so repeated rows change nothing.
    """
    published = F.unix_seconds(iso_instant(F.col("publish_time")))
    day = short_date(F.col("trending_date"))
    rows = trending.select(
        "video_id", day.alias("day"), "src_file", "category_id", tag_count(F.col("tags")).alias("n_tags"),
        (F.unix_date(day) * 24 - published / 3600).alias("age_hours"),
        parse_int(F.col("views")).alias("views"), parse_int(F.col("likes")).alias("likes"),
        parse_int(F.col("dislikes")).alias("dislikes"), parse_int(F.col("comment_count")).alias("comments"),
    ).where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
    by_day = rows.groupBy("video_id", "day").agg(
        F.size(F.collect_set("src_file")).alias("n_lists"), *[F.max(c).alias(c) for c in [*COUNTS, "category_id", "n_tags", "age_hours"]])
    day_row = F.struct(*by_day.columns[1:])
    videos = by_day.groupBy("video_id").agg(F.min_by(day_row, "day").alias("f"), F.max_by(day_row, "day").alias("l")).where("f.day < l.day")
    features = {f"log_{c}": log1p_or_zero(F.col(f"f.{c}")) for c in COUNTS} | {
        "likes_per_view": F.col("f.likes") / F.greatest(F.col("f.views"), F.lit(1)),
        "comments_per_view": F.col("f.comments") / F.greatest(F.col("f.views"), F.lit(1)),
        "n_lists": F.col("f.n_lists"), "weekday": F.weekday("f.day"), "log_age_hours": log1p_or_zero(F.greatest(F.col("f.age_hours"), F.lit(0))),
        "n_tags": F.col("f.n_tags"), "category_id": F.coalesce("f.category_id", F.lit("unknown"))}
    scored = materialise(videos.select(
        "video_id", F.col("f.day").alias("first_date"), F.col("l.day").alias("last_date"),
        (F.col("l.likes") + F.col("l.comments")).alias("final_score"), *[c.alias(n) for n, c in features.items()]), "first-listings")
    median = exact_quantiles(scored.withColumn("_g", F.lit(1)), ["_g"], "final_score", {"median": 0.5}).first()
    middle = median["median"] if median else 0.0
    return scored.withColumn(TARGET, (F.col("final_score") >= F.lit(middle)).cast("int"))
