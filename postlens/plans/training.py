"""Jobs that train, compare, save, evaluate and explain the HIGH-engagement classifiers.

A training run keeps its artefacts in one folder under the session's shared
folder (``spark.checkpoint.dir``), keyed by a digest of the feeds: the prepared
rows (features with split and fold), the cross-validation rows, the refitted
models and the run results.  Jobs that need a step reuse it when it is
already there, so the comparison is trained once per run folder.
"""

from __future__ import annotations

import json
import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import metrics as M
from postlens.operators import sampling as S
from postlens.operators import training as TR
from postlens.operators.features import CATEGORICAL, FEATURES, NUMERIC, TARGET, VIEW_FEATURES
from postlens.operators.preprocess import PREFIX
from postlens.operators.ranking import materialise, running_totals
from postlens.plans.features import SEED, feature_table
from postlens.session import built_path, input_fingerprint, new_output_dir, path_exists, reuse_or_build, shared_dir, spread
from postlens.sources.feeds import FEED_TABLES

KEYS = ["feed", "rec_no"]
# The preset that jobs on one classifier use unless another is named.
DEFAULT_MODEL = "logistic_regression"
FOLDS = 5
TEST_SHARE = 0.2

CV_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("n_held_out", T.LongType()), T.StructField("f1", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("auc", T.DoubleType()),
    T.StructField("train_f1", T.DoubleType()), T.StructField("seconds", T.DoubleType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def run_folder(spark: SparkSession, folder: str) -> str:
    """The artefact folder of the training run over ``folder``."""
    inputs = [f"{folder.rstrip('/')}/{t}.parquet" for t in FEED_TABLES]
    return f"{shared_dir(spark)}/training-{input_fingerprint(spark, inputs)}"


def prepared_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every post with ``split`` (80/20) and, for training rows, ``fold``."""
    def build(path: str) -> None:
        feats = feature_table(spark, folder)
        split = S.stratified_split(feats, test_share=TEST_SHARE, seed=SEED)
        train = S.stratified_folds(split.filter(F.col("split") == "train"), k=FOLDS, seed=SEED)
        test = split.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
        # Even files: each fit scans the rows many times.
        spread(train.unionByName(test)).write.parquet(path)

    return spark.read.parquet(reuse_or_build(spark, f"{run_folder(spark, folder)}/rows", build))


def _train(spark, folder):
    return prepared_rows(spark, folder).filter(F.col("split") == "train")


def _test(spark, folder):
    return prepared_rows(spark, folder).filter(F.col("split") == "test")


def cross_validate_models(spark: SparkSession, folder: str, names: list[str] = TR.MODEL_NAMES) -> DataFrame:
    """Per classifier and fold: held-out F1, accuracy, AUC, training F1 and seconds.

    Each result is stored by itself as soon as it is there.  A comparison that was
    stopped goes on with the fits that are missing.
    """
    ledger = f"{run_folder(spark, folder)}/cv"
    tasks = [(name, fold) for name in names for fold in range(FOLDS)]

    def save(result: dict) -> None:
        reuse_or_build(spark, f"{ledger}/{result['model']}-{result['fold']}",
                       lambda path: spark.createDataFrame([result], CV_SCHEMA).coalesce(1).write.parquet(path))

    missing = [(name, fold) for name, fold in tasks if built_path(spark, f"{ledger}/{name}-{fold}") is None]
    if missing:
        TR.cross_validate(missing, _train(spark, folder), KEYS, save)
    return spark.read.schema(CV_SCHEMA).parquet(*[built_path(spark, f"{ledger}/{name}-{fold}") for name, fold in tasks])


def summarise_cv(cv: DataFrame) -> DataFrame:
    """Mean and population std of F1, mean accuracy, AUC and training F1, total seconds."""
    return cv.groupBy("model").agg(
        F.avg("f1").alias("cv_f1_mean"), F.stddev_pop("f1").alias("cv_f1_std"),
        F.avg("accuracy").alias("cv_acc_mean"), F.avg("auc").alias("cv_roc_mean"),
        F.avg("train_f1").alias("train_f1_mean"), F.sum("seconds").alias("elapsed_sec"),
    )


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validation summary per classifier."""
    return summarise_cv(cross_validate_models(spark, folder))


def _declared(col: str = "model") -> F.Column:
    order = F.lit(len(TR.MODEL_NAMES))
    for i, name in reversed(list(enumerate(TR.MODEL_NAMES))):
        order = F.when(F.col(col) == name, F.lit(i)).otherwise(order)
    return order


def best_model_name(spark: SparkSession, folder: str) -> str:
    """Highest mean cross-validated F1; ties to the first declared classifier."""
    summary = cv_summary(spark, folder).withColumn("_o", _declared())
    return summary.orderBy(F.desc("cv_f1_mean"), "_o").first()["model"]


MODEL_DONE = "metadata/_SUCCESS"


def refit_path(spark: SparkSession, folder: str, name: str, numeric: list[str] = NUMERIC,
               tag: str | None = None) -> str:
    """Saved pipeline of the classifier fitted on all training rows (fitted once)."""
    def build(path: str) -> None:
        train = _train(spark, folder)
        TR.pipeline(name, train.count(), numeric).fit(train).write().save(path)

    return reuse_or_build(spark, f"{run_folder(spark, folder)}/models/{tag or name}", build, MODEL_DONE)


def refit(spark: SparkSession, folder: str, name: str, numeric: list[str] = NUMERIC,
          tag: str | None = None) -> PipelineModel:
    """The classifier fitted on all training rows, saved once and reloaded after."""
    return PipelineModel.load(refit_path(spark, folder, name, numeric, tag))


def refit_without_views(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL) -> PipelineModel:
    """As ``refit``, without the view counts that nobody knows before publication."""
    return refit(spark, folder, name, [n for n in NUMERIC if n not in VIEW_FEATURES], f"{name}_no_views")


def _fit_job(name: str, job_name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        model = refit(spark, folder, name)
        test = _test(spark, folder)
        ev = TR.evaluate(TR.predict(model, test, KEYS + [TARGET]))
        n_train = _train(spark, folder).count()
        row = [(name, n_train, ev.n, ev.f1, ev.accuracy, ev.auc)]
        return spark.createDataFrame(
            row, "model string, n_train bigint, n_test bigint, f1 double, accuracy double, auc double"
        )

    job.__name__ = job_name
    job.__doc__ = f"Fit the {name.replace('_', ' ')} preset on the training split; held-out metrics."
    return job


fit_logistic = _fit_job("logistic_regression", "fit_logistic")
fit_random_forest = _fit_job("random_forest", "fit_random_forest")
fit_boosted = _fit_job("gradient_boosting", "fit_boosted")
fit_boosted_subsampled = _fit_job("boosted_subsampled", "fit_boosted_subsampled")
fit_boosted_deep = _fit_job("boosted_deep", "fit_boosted_deep")


def refit_and_predict(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Fit the named classifier on all training rows and save it; P(HIGH) for every test post."""
    model = refit(spark, folder, name)
    return TR.predict(model, _test(spark, folder), KEYS + [TARGET]).select(
        *KEYS, TARGET, "prediction", "p_high"
    )


def evaluate_test_split(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Class report of the named classifier on the test posts, with exact AUC on every row."""
    pred = materialise(refit_and_predict(spark, folder, name), "predictions").withColumn("_g", F.lit(1))
    report = M.classification_report(M.confusion_counts(pred, ["_g"]), ["_g"])
    auc = M.roc_auc(pred, ["_g"], "p_high").select("_g", "auc")
    return report.join(auc, "_g").select("entry", "precision", "recall", "f1_score", "support", "auc")


def train_compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate five classifiers, refit the best, evaluate and save the run.

    Writes the run results (best model, CV results, test metrics to four
    decimals, the class report) as JSON and saves the fitted pipeline.
    """
    summary = cv_summary(spark, folder).withColumn("_o", _declared())
    best = summary.orderBy(F.desc("cv_f1_mean"), "_o").first()["model"]
    flagged = summary.withColumn("is_best", F.col("model") == best).orderBy("_o").drop("_o")
    pred = refit_and_predict(spark, folder, best).withColumn("_g", F.lit(1))
    ev = TR.evaluate(pred)
    report = M.classification_report(M.confusion_counts(pred, ["_g"]), ["_g"]).collect()
    results = {
        "best_model": best,
        "cv_results": {
            r["model"]: {k: round(float(r[k]), 4) for k in
                         ("cv_f1_mean", "cv_f1_std", "cv_acc_mean", "cv_roc_mean", "train_f1_mean", "elapsed_sec")}
            for r in flagged.collect()
        },
        "test_metrics": {"f1": round(ev.f1, 4), "accuracy": round(ev.accuracy, 4),
                         "auc_roc": None if ev.auc is None else round(ev.auc, 4)},
        "classification_report": {
            r["entry"]: (round(r["f1_score"], 4) if r["entry"] == "accuracy" else
                         {"precision": round(r["precision"], 4), "recall": round(r["recall"], 4),
                          "f1-score": round(r["f1_score"], 4), "support": int(r["support"])})
            for r in report
        },
    }
    text = json.dumps(results, indent=2)
    run = run_folder(spark, folder)
    reuse_or_build(spark, f"{run}/results",
                   lambda p: spark.createDataFrame([(text,)], "results string").coalesce(1).write.text(p))
    reuse_or_build(spark, f"{run}/models/best", lambda p: refit(spark, folder, best).write().save(p), MODEL_DONE)
    return flagged


def saved_model_path(spark: SparkSession, folder: str) -> str | None:
    """The run's saved winner, or None when the comparison has not saved one."""
    return built_path(spark, f"{run_folder(spark, folder)}/models/best", MODEL_DONE)


def batch_score_saved_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Load a saved preprocessor and classifier and score every post.

    Without ``model_path`` this is the winner that the comparison saved, or else
    the default preset, which is fitted and saved if it has not been.  A path
    that holds no model is an error.
    """
    if model_path is not None and not _exists(spark, f"{model_path}/metadata"):
        raise FileNotFoundError(f"no saved model at {model_path}; run train_compare_models first")
    path = model_path or saved_model_path(spark, folder) or refit_path(spark, folder, DEFAULT_MODEL)
    model = PipelineModel.load(path)
    return TR.predict(model, feature_table(spark, folder), KEYS).select(*KEYS, "p_high", "prediction")


def leakage_ablation(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """The named classifier trained with and without view features, compared on the test posts."""
    rows = []
    for label, model, n_views in (("all", refit(spark, folder, name), 0),
                                  ("no_views", refit_without_views(spark, folder, name), len(VIEW_FEATURES))):
        ev = TR.evaluate(TR.predict(model, _test(spark, folder), KEYS + [TARGET]))
        rows.append((label, len(CATEGORICAL + NUMERIC) - n_views, ev.f1, ev.accuracy, ev.auc))
    return spark.createDataFrame(rows, "feature_set string, n_features int, f1 double, accuracy double, auc double")


def permutation_importance(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL, repeats: int = 10,
                           top: int = 15) -> DataFrame:
    """Mean and population std of the drop in held-out F1 when one raw feature is shuffled.

    Every test post takes part.  The posts are numbered in one seeded random
    order; in each copy of the table, a post takes the shuffled feature from the
    post a random, seeded number of places further on (an equi-join on the
    number).  All copies are scored in one transform and F1 is taken per copy.
    """
    model = refit(spark, folder, name)
    test = _test(spark, folder).select(*KEYS, TARGET, *FEATURES)
    order = F.xxhash64(F.lit(SEED), *KEYS).cast("double")
    numbered = running_totals(test.withColumn("_h", order), [], "_h", tiebreak_cols=KEYS).drop("_h")
    numbered = materialise(numbered, "numbered-posts")
    n = numbered.count()
    base = TR.evaluate(TR.predict(model, numbered, KEYS + [TARGET])).f1
    places = random.Random(SEED)
    copies = F.array(*[F.struct(F.lit(f).alias("pfeature"), F.lit(r).alias("rep"), F.lit(places.randrange(1, max(2, n))).alias("by"))
                       for f in FEATURES for r in range(repeats)])
    expanded = numbered.select("*", F.inline(copies)).withColumn("_donor", (F.col("position") - 1 + F.col("by")) % n + 1)
    donors = numbered.select(F.col("position").alias("_donor"), F.struct(*FEATURES).alias("_from"))
    permuted = expanded.join(donors, "_donor").select(
        *KEYS, TARGET, "pfeature", "rep",
        *[F.when(F.col("pfeature") == f, F.col("_from")[f]).otherwise(F.col(f)).alias(f) for f in FEATURES],
    )
    scored = TR.predict(model, permuted, KEYS + [TARGET, "pfeature", "rep"])
    f1s = M.binary_metrics(M.confusion_counts(scored, ["pfeature", "rep"]), ["pfeature", "rep"])
    drops = f1s.groupBy("pfeature").agg(
        (F.lit(base) - F.avg("f1")).alias("importance_mean"), F.stddev_pop("f1").alias("importance_std")
    )
    order = Window.orderBy(F.desc("importance_mean"), "pfeature")
    return drops.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "rank", F.col("pfeature").alias("feature"), "importance_mean", "importance_std"
    )


def explain_trained_model(spark: SparkSession, folder: str, output: str | None = None,
                          name: str | None = None) -> DataFrame:
    """Attribute a trained classifier's output for every post to its 20 preprocessed features.

    This is the named classifier, or else the winner that the comparison saved, or else the
    default preset.  Trees get exact path-dependent Shapley values (log-odds for
    boosted trees, P(HIGH) for a forest); a linear model gets
    coefficient x (value - training mean).  Writes mean |SHAP| per feature
    in declared order and the top-5 summary under ``output``.
    """
    from pyspark.ml.classification import LogisticRegressionModel

    from postlens.operators import explain as X
    from postlens.operators.mllib_trees import ensemble_from_saved
    from postlens.operators.treeshap import explode_shap, tree_shap_wide

    path = (None if name else saved_model_path(spark, folder)) or refit_path(spark, folder, name or DEFAULT_MODEL)
    model = PipelineModel.load(path)
    pre, clf = model.stages[0], model.stages[-1]
    names = pre.feature_names()
    posts = pre.transform(feature_table(spark, folder)).select(
        *KEYS, *[F.col(PREFIX + n).alias(n) for n in names]
    )
    if isinstance(clf, LogisticRegressionModel):
        coef = list(clf.coefficients.toArray())
        train = pre.transform(_train(spark, folder))
        means_row = train.agg(*[F.avg(PREFIX + n).alias(n) for n in names]).first()
        means = [float(means_row[n]) for n in names]
        base = float(clf.intercept) + sum(c * m for c, m in zip(coef, means))
        wide = posts.select(
            *KEYS, F.lit("trained").alias("model"),
            F.array(*[F.col(n).cast("double") for n in names]).alias("value"),
            F.array(*[(F.col(n) - F.lit(m)) * F.lit(c) for n, c, m in zip(names, coef, means)]).alias("shap"),
            F.lit(base).alias("base"),
        )
    else:
        ensemble = ensemble_from_saved(spark, path, clf, names)
        wide = tree_shap_wide(posts, [ensemble], names, KEYS)
    long = explode_shap(wide, names, KEYS)
    out = output or new_output_dir(spark, "explain_trained")
    importance = X.rank_features(X.shap_importance(wide, names))
    importance.orderBy("order").select("feature", "mean_abs_shap").coalesce(1).write.json(f"{out}/importance")
    importance.filter(F.col("rank") <= 5).select("rank", "feature", "mean_abs_shap").coalesce(1).write.json(
        f"{out}/top_features"
    )
    return long.select(*KEYS, "feature", "value", "shap", "base")
