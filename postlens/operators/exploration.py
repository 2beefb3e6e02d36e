"""What posts of each class look like: averages by feature, and the tags that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.parsing import trimmed
from postlens.operators.features import NUMERIC, TARGET, to_long
from postlens.operators.metrics import auc_of_counts, score_counts
from postlens.operators.ranking import materialise, quantiles_from_counts

# First tags of a long list that one row pairs with the tags after them.
TAGS_AT_ONCE = 200


def class_profile(posts: DataFrame, names: list[str] = NUMERIC, group: str = "platform") -> DataFrame:
    """Mean and median of each feature by class, and how well it tells the classes apart.

    ``separation`` is the chance that a random HIGH post has the larger value, equal values
    counting half.  All figures come from one table of posts by group, feature and value.
    """
    keys = [group, "feature"]
    counts = materialise(score_counts(to_long(posts, [group, TARGET], names), keys, "value"), "values-by-class")
    means = counts.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n_posts"),
        F.try_divide(F.sum(F.col("value") * F.col("neg")), F.sum("neg")).alias("mean_low"),
        F.try_divide(F.sum(F.col("value") * F.col("pos")), F.sum("pos")).alias("mean_high"))
    by_class = F.explode(F.array(F.struct(F.lit("low").alias("side"), F.col("neg").alias("_n")), F.struct(F.lit("high").alias("side"), F.col("pos").alias("_n"))))
    sided = counts.select(*keys, "value", by_class.alias("c")).select(*keys, "value", "c.*").where("_n > 0")
    medians = quantiles_from_counts(sided, [*keys, "side"], "value", {"median": 0.5}).groupBy(*keys).agg(
        *[F.max(F.when(F.col("side") == side, F.col("median"))).alias(f"median_{side}") for side in ("low", "high")])
    separation = auc_of_counts(counts, keys, "value").select(*keys, F.col("auc").alias("separation"))
    return means.join(medians, keys).join(separation, keys).select(
        *keys, "n_posts", "mean_low", "mean_high", "median_low", "median_high", "separation")


def tag_lists(posts: DataFrame) -> DataFrame:
    """Distinct tag lists, with the number of videos and of HIGH videos that have each.

    ``posts`` has video_id, tags and the class; a video's list joins the tags of all its posts.
    """
    pieces = F.transform(F.split("tags", r"\|"), lambda t: F.lower(trimmed(F.replace(t, F.lit('"'), F.lit("")))))
    tags = F.filter(F.coalesce(pieces, F.array().cast("array<string>")), lambda t: ~t.isin("", "[none]"))
    videos = posts.groupBy("video_id").agg(F.max(TARGET).alias("high"), F.collect_set("tags").alias("cells"))
    # Cells are kept as written until here, so that repeated posts cost nothing.
    videos = videos.select("high", F.explode("cells").alias("tags"), "video_id").select("video_id", "high", tags.alias("tags"))
    videos = videos.groupBy("video_id", "high").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"))
    return videos.groupBy("tags").agg(F.count("*").alias("n_videos"), F.sum("high").alias("n_high"))


def tag_companions(lists: DataFrame, top: int = 5) -> DataFrame:
    """For each tag the ``top`` tags that most HIGH videos have beside it.

    Videos with equal lists are counted together, and each pair of tags once; the pairs of a
    long list are dealt over many tasks.
    """
    last = F.size("tags") - 2
    starts = lists.where(F.size("tags") > 1).withColumn("start", F.explode(F.sequence(F.lit(0), last, F.lit(TAGS_AT_ONCE))))
    dealt = starts.repartition(F.xxhash64("tags"), "start")
    firsts = dealt.withColumn("i", F.explode(F.sequence("start", F.least(F.col("start") + (TAGS_AT_ONCE - 1), last))))
    pairs = firsts.select("n_high", "n_videos", F.get("tags", F.col("i")).alias("a"),
                          F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.sum("n_high").alias("n_high"), F.sum("n_videos").alias("n_videos")).where("n_high > 0")
    both = F.explode(F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("companion")),
                             F.struct(F.col("b").alias("tag"), F.col("a").alias("companion"))))
    best = Window.partitionBy("tag").orderBy(F.desc("n_high"), "companion")
    return (counted.select(both.alias("p"), "n_high", "n_videos").select("p.*", "n_high", "n_videos")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("tag", "rank", "companion", "n_high", "n_videos"))
