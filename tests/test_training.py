"""Training jobs: split sizes, metric ranges, reload equality, attribution additivity."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postlens.plans import training as J


@pytest.fixture(scope="module")
def run(spark, sf001):
    summary = J.train_compare_models(spark, sf001)
    return summary.collect()


def test_compare_laws(run):
    assert sum(1 for r in run if r["is_best"]) == 1
    for r in run:
        for k in ("cv_f1_mean", "cv_acc_mean", "cv_roc_mean", "train_f1_mean"):
            assert 0.0 <= r[k] <= 1.0
        assert r["cv_roc_mean"] > 0.5


def test_fold_rows(spark, sf001, run):
    cv = J.cross_validate_models(spark, sf001)
    n_train = J.prepared_rows(spark, sf001).filter("split = 'train'").count()
    for model in J.TR.MODEL_NAMES:
        assert cv.filter(F.col("model") == model).agg(F.sum("n_held_out")).first()[0] == n_train


def test_fit_logistic_sizes(spark, sf001, run):
    row = J.fit_logistic(spark, sf001).first()
    n = row["n_train"] + row["n_test"]
    assert row["n_test"] == math.ceil(0.2 * n)
    assert 0.5 < row["auc"] <= 1.0


def test_saved_model_reloads_with_same_scores(spark, sf001, run):
    scored = J.batch_score_saved_model(spark, sf001)
    again = PipelineModel.load(J.saved_model_path(spark, sf001))
    direct = J.TR.predict(again, J.feature_table(spark, sf001), J.KEYS).select(*J.KEYS, "p_high")
    diff = scored.join(direct.withColumnRenamed("p_high", "q"), J.KEYS).filter(F.abs(F.col("p_high") - F.col("q")) > 1e-12)
    assert diff.count() == 0


def test_evaluation_and_ablation(spark, sf001, run):
    entries = {r["entry"]: r for r in J.evaluate_test_split(spark, sf001).collect()}
    assert set(entries) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    ab = {r["feature_set"]: r for r in J.leakage_ablation(spark, sf001).collect()}
    assert ab["all"]["n_features"] == 20 and ab["no_views"]["n_features"] == 18


def check_sums(spark, folder, totals, path):
    """Base and attributions add up to log-odds, or for a forest to P(HIGH)."""
    forest = "Forest" in type(PipelineModel.load(path).stages[-1]).__name__
    output = F.col("total") if forest else 1 / (1 + F.exp(-F.col("total")))
    scored = totals.join(J.batch_score_saved_model(spark, folder, path), J.KEYS)
    assert scored.count() == totals.count()
    assert scored.agg(F.max(F.abs(output - F.col("p_high")))).first()[0] < 1e-6


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting", "logistic_regression"])
def test_attributions_of_each_kind_of_model(spark, sf001, tmp_path, name):
    long = J.explain_trained_model(spark, sf001, str(tmp_path / "x"), name)
    check_sums(spark, sf001, long.groupBy(*J.KEYS).agg((F.first("base") + F.sum("shap")).alias("total")), J.refit_path(spark, sf001, name))


def test_a_stopped_comparison_goes_on_where_it_ended(spark, tmp_path, monkeypatch):
    asked = []

    def fits(tasks, rows, keys, done):
        asked.append(tasks)
        for name, fold in tasks[:3]:
            done({"model": name, "fold": fold, "n_held_out": 1, "f1": 0.5, "accuracy": 0.5, "auc": None, "train_f1": 0.5, "seconds": 1.0})
        if len(tasks) > 3:
            raise RuntimeError("stopped")

    monkeypatch.setattr(J.TR, "cross_validate", fits)
    monkeypatch.setattr(J, "run_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(J, "_train", lambda *_: None)
    with pytest.raises(RuntimeError):
        J.cross_validate_models(spark, "", ["logistic_regression"])
    found = J.cross_validate_models(spark, "", ["logistic_regression"]).collect()
    assert sorted(r.fold for r in found) == [0, 1, 2, 3, 4] and list(map(len, asked)) == [5, 2]
    J.cross_validate_models(spark, "", ["logistic_regression"])
    assert len(asked) == 2


def test_trained_attributions_add_up(spark, sf001, run, tmp_path):
    long = J.explain_trained_model(spark, sf001, str(tmp_path / "x"))
    per = long.groupBy(*J.KEYS).agg((F.first("base") + F.sum("shap")).alias("total"))
    assert per.count() == J.feature_table(spark, sf001).count()
    check_sums(spark, sf001, per, J.saved_model_path(spark, sf001))
    assert long.groupBy(*J.KEYS).count().filter("count != 20").count() == 0


def test_permutation_importance(spark, sf001, run):
    rows = J.permutation_importance(spark, sf001).collect()
    assert 1 <= len(rows) <= 15


def test_training_rows_are_dealt_evenly(spark, sf001):
    sizes = [r["count"] for r in J.prepared_rows(spark, sf001).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= 2 * sum(sizes) / len(sizes)
