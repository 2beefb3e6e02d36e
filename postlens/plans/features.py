"""Jobs that derive model features, learn preprocessing, and split the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import exploration as X
from postlens.operators import features as FE
from postlens.operators import sampling as S
from postlens.operators.preprocess import PREFIX, PostPreprocessor
from postlens.operators.features import union_all
from postlens.plans.cleaning import build_post_table
from postlens.session import table_path
from postlens.sources.feeds import FEED_OF_TABLE, read_feed

# Rows of the standard sample for explanations.
EXPLAIN_SAMPLE = 3000
SEED = 42


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Post table -> keys, the 20 features and the target."""
    return FE.engineer_features(build_post_table(spark, folder))


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 model features and the target for every post."""
    return feature_table(spark, folder)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value of each categorical feature: its most frequent value."""
    return FE.impute_mode(feature_table(spark, folder))


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Integer code of each categorical value, in code-point order."""
    return FE.ordinal_codes(feature_table(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value of each numeric feature: its exact median."""
    return FE.impute_median(feature_table(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and scale of each numeric feature."""
    return FE.standard_scale(feature_table(spark, folder))


def preprocess_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's 20 preprocessed values, with the preprocessor fitted on all posts."""
    feats = feature_table(spark, folder)
    model = PostPreprocessor().fit(feats)
    out = model.transform(feats)
    wide = out.select("feed", "rec_no", *[out[PREFIX + n].alias(n) for n in FE.FEATURES])
    return FE.to_long(wide, ["feed", "rec_no"], FE.FEATURES)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 train/test split keeping each class's share, seed 42."""
    posts = build_post_table(spark, folder)
    return S.stratified_split(posts, seed=SEED).select("feed", "rec_no", "engagement_class", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five class-balanced folds, seed 42."""
    posts = build_post_table(spark, folder)
    return S.stratified_folds(posts, k=5, seed=SEED).select("feed", "rec_no", "engagement_class", "fold")


def sample_posts(spark: SparkSession, folder: str, size: int = EXPLAIN_SAMPLE) -> DataFrame:
    """A uniform sample of ``size`` posts without replacement, seed 42."""
    return S.sample_rows(build_post_table(spark, folder), size, seed=SEED)


def explore_features(spark: SparkSession, folder: str) -> DataFrame:
    """What HIGH and LOW posts of each platform look like, and how well each feature tells them apart."""
    return X.class_profile(feature_table(spark, folder))


def suggest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """For each tag its five most frequent companions on HIGH videos."""
    videos = union_all([read_feed(spark, table_path(folder, t), t).where("video_id IS NOT NULL").select(
        F.lit(FEED_OF_TABLE[t]).alias("feed"), "rec_no", "video_id", "tags") for t in ("yt_videos", "yt_trending")])
    posts = build_post_table(spark, folder).where("platform = 'youtube'").select("feed", "rec_no", FE.TARGET)
    return X.tag_companions(X.tag_lists(videos.join(posts, ["feed", "rec_no"])))
