"""Classifier training, cross-validation and evaluation with Spark MLlib.

Five classifier presets predict HIGH engagement from the 20 post features.
Each fit is a Pipeline of the post preprocessor and an MLlib classifier,
so the preprocessing statistics are learned from the fitting rows only (in
every fold again).  Fits of different folds run concurrently from a small
pool of threads on the Spark driver; each fit itself is a series of
distributed Spark jobs, and only metrics come back.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import metrics as M
from postlens.operators.features import CATEGORICAL, NUMERIC, TARGET
from postlens.operators.preprocess import PostPreprocessor
from postlens.operators.ranking import materialise

# Classifier names in declared order (ties in comparisons go to the first).
MODEL_NAMES = ["logistic_regression", "random_forest", "gradient_boosting", "boosted_subsampled", "boosted_deep"]
SEED = 42
# Split candidates per feature for the tree learners (views are heavy-tailed).
MAX_BINS = 256


def classifier(name: str, n_train: int):
    """The MLlib estimator of a preset, reading ``features`` and the target."""
    common = {"featuresCol": "features", "labelCol": TARGET}
    if name == "logistic_regression":
        # L2 strength 1 on the summed log loss equals regParam 1/n on the mean.
        return LogisticRegression(
            maxIter=1000, regParam=1.0 / max(1, n_train), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, **common,
        )
    if name == "random_forest":
        return RandomForestClassifier(
            numTrees=200, maxDepth=12, minInstancesPerNode=4, featureSubsetStrategy="sqrt",
            bootstrap=True, seed=SEED, maxBins=MAX_BINS, **common,
        )
    if name == "gradient_boosting":
        return GBTClassifier(
            maxIter=150, maxDepth=5, stepSize=0.1, subsamplingRate=1.0, featureSubsetStrategy="all",
            lossType="logistic", maxBins=MAX_BINS, seed=SEED, cacheNodeIds=True, checkpointInterval=10, **common,
        )
    if name == "boosted_subsampled":
        return GBTClassifier(
            maxIter=200, maxDepth=6, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="0.8",
            lossType="logistic", maxBins=MAX_BINS, seed=SEED, cacheNodeIds=True, checkpointInterval=10, **common,
        )
    if name == "boosted_deep":
        return GBTClassifier(
            maxIter=200, maxDepth=8, stepSize=0.1, featureSubsetStrategy="0.8", minInstancesPerNode=20,
            lossType="logistic", maxBins=MAX_BINS, seed=SEED, cacheNodeIds=True, checkpointInterval=10, **common,
        )
    raise ValueError(f"unknown classifier '{name}'")


def pipeline(name: str, n_train: int, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL) -> Pipeline:
    return Pipeline(stages=[
        PostPreprocessor(categoricalCols=list(categorical), numericCols=list(numeric), outputCol="features"),
        classifier(name, n_train),
    ])


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``p_high`` = P(HIGH) and ``prediction`` (p_high > 0.5) for each row."""
    out = model.transform(rows)
    p_high = vector_to_array(F.col("probability"))[1]
    return out.select(
        *keep, p_high.alias("p_high"), F.when(p_high > 0.5, 1).otherwise(0).cast("int").alias("prediction")
    )


@dataclass
class Evaluation:
    n: int
    f1: float
    accuracy: float
    auc: float | None


def evaluate(scored: DataFrame, with_auc: bool = True) -> Evaluation:
    """F1 of HIGH, accuracy and exact AUC of ``p_high`` over scored rows.

    Rows are scored once: all three come from the written counts per score.
    """
    counts = materialise(M.score_counts(scored, [], "p_high"), "score-counts")
    high = F.col("p_high") > 0.5
    tp, fp, fn, tn = (int(x or 0) for x in counts.agg(
        F.sum(F.when(high, F.col("pos"))), F.sum(F.when(high, F.col("neg"))),
        F.sum(F.when(~high, F.col("pos"))), F.sum(F.when(~high, F.col("neg")))).first())
    n = tp + fp + fn + tn
    auc = M.auc_of_counts(counts, [], "p_high").first()["auc"] if with_auc else None
    return Evaluation(n, 2 * tp / max(1, 2 * tp + fp + fn), (tp + tn) / max(1, n), auc)


def cross_validate(tasks: list[tuple[str, int]], rows: DataFrame, keys: list[str], done: Callable[[dict], None],
                   parallelism: int = 10) -> None:
    """For each (classifier, fold), fit on the other folds and score the held-out one.

    Each fold's preprocessor is fitted once, on the other folds, and shared by
    the classifiers.  All fits are submitted to one pool, so small Spark jobs of
    different fits interleave and keep the executors busy.  ``done`` gets each
    result as soon as it is there, from the pool's threads.
    """
    def prepare(fold: int) -> tuple[PipelineModel, DataFrame, int]:
        train = rows.filter(F.col("fold") != fold)
        stage = PostPreprocessor(categoricalCols=list(CATEGORICAL), numericCols=list(NUMERIC), outputCol="features")
        return PipelineModel([stage.fit(train)]), train, train.count()

    def one(task: tuple[str, int]) -> None:
        name, fold = task
        start = time.time()
        prepared, train, n_train = folds[fold]
        model = PipelineModel([prepared, classifier(name, n_train).fit(prepared.transform(train))])
        held = evaluate(predict(model, rows.filter(F.col("fold") == fold), keys + [TARGET]))
        fitted = evaluate(predict(model, train, keys + [TARGET]), with_auc=False)
        done({"model": name, "fold": fold, "n_held_out": held.n, "f1": held.f1, "accuracy": held.accuracy,
              "auc": held.auc, "train_f1": fitted.f1, "seconds": time.time() - start})

    needed = sorted({fold for _, fold in tasks})
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        folds = dict(zip(needed, pool.map(prepare, needed)))
        list(pool.map(one, tasks))
