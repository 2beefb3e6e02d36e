"""Jobs that score every post with the stored tree models and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import metrics as M
from postlens.operators.ranking import materialise
from postlens.operators.trees import MODEL_ORDER, read_ensembles, score_with_ensembles
from postlens.plans.features import feature_table
from postlens.session import path_exists, spread


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tree-ensemble node table of ``folder``; a clear error when absent."""
    path = f"{folder.rstrip('/')}/model_trees.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no stored model table at {path}")
    return spark.read.parquet(path)


def scored_posts(spark: SparkSession, folder: str, with_platform: bool = False) -> DataFrame:
    """Every post scored by every stored model."""
    feats = feature_table(spark, folder)
    ensembles = read_ensembles(model_table(spark, folder))
    keep = ["feed", "rec_no", "engagement_class"] + (["platform"] if with_platform else [])
    # Trees cost far more than reading a post.
    return score_with_ensembles(spread(feats), ensembles, keep)


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, P(HIGH) and predicted class of every post under every stored model."""
    return scored_posts(spark, folder).select(
        "feed", "rec_no", "model", "engagement_class", "margin", "p_high", "prediction"
    )


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_counts(scored_posts(spark, folder), ["model"])


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of HIGH and accuracy of each stored model over all posts."""
    return M.binary_metrics(_counts(spark, folder), ["model"])


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of each stored model's margin over all posts."""
    return M.roc_auc(scored_posts(spark, folder), ["model"], "margin")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of each stored model, collinear points dropped."""
    return M.roc_curve(scored_posts(spark, folder), ["model"], "margin")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per stored model."""
    return M.classification_report(_counts(spark, folder), ["model"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All four actual x predicted cells per stored model."""
    c = _counts(spark, folder)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
            for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return c.select("model", F.explode(cells).alias("c")).select(
        "model", F.col("c.actual").cast("int").alias("actual"),
        F.col("c.predicted").cast("int").alias("predicted"), F.col("c.n").cast("bigint").alias("n"),
    )


def f1_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of HIGH per platform (more than 10 posts) for each stored model."""
    return M.f1_by_group(scored_posts(spark, folder, with_platform=True), ["model", "platform"])


def _declared_order() -> F.Column:
    order = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        order = F.when(F.col("model") == name, F.lit(i)).otherwise(order)
    return order


def _best(df: DataFrame, metric: str) -> DataFrame:
    """Flag the row with the highest ``metric``; ties to the first declared model."""
    ranked = df.withColumn("_order", _declared_order())
    best = ranked.orderBy(F.desc(metric), "_order", "model").limit(1).select(
        F.col("model").alias("_best")
    )
    return ranked.join(F.broadcast(best), F.col("model") == F.col("_best"), "left").withColumn(
        "is_best", F.col("_best").isNotNull()
    ).drop("_best")


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model with the highest F1 of HIGH (ties to the first declared)."""
    flagged = _best(binary_metrics(spark, folder), "f1")
    return flagged.filter("is_best").select("model", "f1")


def compare_fixed_models(spark: SparkSession, folder: str) -> DataFrame:
    """Full model versus the one without views: metrics, changes, and the better one.

    Posts are scored once: all metrics come from the written counts per margin.
    """
    counts = materialise(M.score_counts(scored_posts(spark, folder), ["model"], "margin"), "score-counts")
    bm = M.binary_metrics(M.confusion_of_counts(counts, ["model"], F.col("margin") > 0), ["model"])
    auc = M.auc_of_counts(counts, ["model"], "margin")
    both = bm.join(auc, "model").select("model", "f1", "accuracy", "auc")
    ref = both.filter(F.col("model") == MODEL_ORDER[0]).select(
        F.lit(1).alias("_k"), F.col("f1").alias("_f1_ref"), F.col("auc").alias("_auc_ref")
    )
    out = both.withColumn("_k", F.lit(1)).join(F.broadcast(ref), "_k", "left").select(
        "model", "f1", "accuracy", "auc",
        (F.col("f1") - F.col("_f1_ref")).alias("f1_change"),
        (F.col("auc") - F.col("_auc_ref")).alias("auc_change"),
    )
    flagged = _best(out, "f1")
    return flagged.orderBy("_order").select(
        "model", "f1", "accuracy", "auc", "f1_change", "auc_change", "is_best"
    )
