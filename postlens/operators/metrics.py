"""Evaluation of scored rows: confusion counts, F1, exact AUC and ROC curves.

Every function takes a scored DataFrame and grouping columns (for example
``model``, or ``model`` and ``platform``), so cross-validation, test
evaluation and per-platform reports share them.  Counting is one partially
aggregated pass; AUC and the ROC curve work on per-score counts and exact
distributed running totals, never on a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import materialise, running_totals


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    den = 2 * tp + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise((2 * tp) / den)


def confusion_counts(
    scored: DataFrame,
    group_cols: list[str],
    actual: str = "engagement_class",
    predicted: str = "prediction",
) -> DataFrame:
    """tp, fp, fn, tn and n per group; HIGH (1) is the positive class."""
    a, p = F.col(actual), F.col(predicted)
    return scored.groupBy(*group_cols).agg(
        F.count_if((a == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((a == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((a == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((a == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )


def binary_metrics(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """F1 of class 1 (0 when undefined) and accuracy from confusion counts."""
    return counts.select(
        *group_cols, "tp", "fp", "fn", "tn",
        _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
        ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
    )


def score_counts(
    scored: DataFrame, group_cols: list[str], score: str, actual: str = "engagement_class"
) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return scored.groupBy(*group_cols, score).agg(
        F.count_if(F.col(actual) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(actual) == 0).cast("bigint").alias("neg"),
    )


def confusion_of_counts(counts: DataFrame, group_cols: list[str], high: Column) -> DataFrame:
    """``confusion_counts`` from a table of ``score_counts``; ``high`` tells which scores mean HIGH."""
    def rows(n: Column) -> Column:
        return F.sum(n).cast("bigint")

    return counts.groupBy(*group_cols).agg(
        rows(F.when(high, F.col("pos")).otherwise(0)).alias("tp"),
        rows(F.when(high, F.col("neg")).otherwise(0)).alias("fp"),
        rows(F.when(high, 0).otherwise(F.col("pos"))).alias("fn"),
        rows(F.when(high, 0).otherwise(F.col("neg"))).alias("tn"),
        rows(F.col("pos") + F.col("neg")).alias("n"),
    )


def roc_auc(
    scored: DataFrame, group_cols: list[str], score: str = "margin", actual: str = "engagement_class"
) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Sum over distinct scores of pos x (negatives below + neg / 2), divided
    by P x N.  Null when a class is absent.
    """
    return auc_of_counts(materialise(score_counts(scored, group_cols, score, actual), "score-counts"), group_cols, score)


def auc_of_counts(counts: DataFrame, group_cols: list[str], score: str) -> DataFrame:
    """``roc_auc`` from a written table of ``score_counts``."""
    cum = running_totals(counts, group_cols, score, ["neg"])
    per = cum.withColumn("_below", F.col("cum_neg") - F.col("neg"))
    agg = per.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / 2.0)).alias("_wins"),
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
    )
    return agg.select(
        *group_cols,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        "n_pos", "n_neg",
    )


def roc_curve(
    scored: DataFrame, group_cols: list[str], score: str = "margin", actual: str = "engagement_class"
) -> DataFrame:
    """ROC points per group, collinear intermediate points dropped.

    For each distinct score t, descending: FP(t), TP(t) = negatives and
    positives scoring >= t.  The first and last points are kept; any other
    point whose FP and TP second differences are both zero is dropped.  A
    point (threshold null, 0, 0) comes first.  Neighbours are found by an
    equi-join on the point index, so no window spans a whole group.
    """
    counts = materialise(score_counts(scored, group_cols, score, actual), "score-counts").withColumn("_desc", -F.col(score))
    cum = running_totals(counts, group_cols, "_desc", ["pos", "neg"]).select(
        *group_cols, F.col(score).alias("threshold"), F.col("position").alias("i"),
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.count(F.lit(1)).alias("m")
    )
    prev = cum.select(*group_cols, (F.col("i") + 1).alias("i"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = cum.select(*group_cols, (F.col("i") - 1).alias("i"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    joined = (
        cum.join(prev, group_cols + ["i"], "left")
        .join(nxt, group_cols + ["i"], "left")
        .join(totals, group_cols, "left")
    )
    d2_tp = F.col("tp_next") - 2 * F.col("tp") + F.col("tp_prev")
    d2_fp = F.col("fp_next") - 2 * F.col("fp") + F.col("fp_prev")
    keep = (F.col("i") == 1) | (F.col("i") == F.col("m")) | (d2_tp != 0) | (d2_fp != 0)
    kept = joined.filter(keep).select(*group_cols, "threshold", "i", "tp", "fp", "n_pos", "n_neg")
    origin = totals.select(
        *group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("i"),
        F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"), "n_pos", "n_neg",
    )
    points = materialise(kept.withColumn("threshold", F.col("threshold").cast("double")).unionByName(origin), "roc-points")
    numbered = running_totals(points, group_cols, "i")
    return numbered.select(
        *group_cols,
        (F.col("position") - 1).cast("int").alias("point"),
        "threshold",
        F.when(F.col("n_neg") > 0, F.col("fp") / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).alias("tpr"),
    )


def classification_report(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    def f1(p: Column, r: Column) -> Column:
        return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    base = counts.select(
        *group_cols, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), n.alias("n"), ((tp + tn) / n).alias("acc"),
    ).withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))

    def entry(name: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(name).alias("entry"), p.cast("double").alias("precision"),
            r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
            s.cast("bigint").alias("support"),
        )

    c = F.col

    def wavg(a: Column, b: Column) -> Column:
        return (a * c("s0") + b * c("s1")) / c("n")

    entries = F.array(
        entry("0", c("p0"), c("r0"), c("f0"), c("s0")),
        entry("1", c("p1"), c("r1"), c("f1"), c("s1")),
        entry("accuracy", F.lit(None), F.lit(None), c("acc"), c("n")),
        entry("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        entry("weighted avg", wavg(c("p0"), c("p1")), wavg(c("r0"), c("r1")), wavg(c("f0"), c("f1")), c("n")),
    )
    return base.select(*group_cols, F.explode(entries).alias("e")).select(*group_cols, "e.*")


def f1_by_group(
    scored: DataFrame, group_cols: list[str], min_rows_exclusive: int = 10
) -> DataFrame:
    """F1 of class 1 per group having more than ``min_rows_exclusive`` rows."""
    counts = confusion_counts(scored, group_cols)
    return counts.filter(F.col("n") > min_rows_exclusive).select(
        *group_cols, "n", _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1")
    )
