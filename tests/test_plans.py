"""Physical-plan checks: Python only in the Shapley step, no unpartitioned windows on posts."""

from __future__ import annotations

import re

import pytest
from postlens.plans import cleaning, features, requests, stored_models

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [cleaning.build_post_table, cleaning.platform_label_summary, features.preprocess_features,
     features.stratified_split, stored_models.score_posts, stored_models.roc_auc, requests.validate_requests],
)
def test_no_python_outside_shapley(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [features.stratified_split, features.stratified_folds, stored_models.roc_curve])
def test_windows_are_partitioned(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert all("], [], [" not in line for line in windows), windows


@pytest.mark.parametrize("job", [cleaning.platform_label_summary, cleaning.cleaning_funnel])
def test_reports_read_counts_instead_of_feeds(spark, sf001, job):
    assert not any(path.startswith(f"file://{sf001}") for path in job(spark, sf001).inputFiles())
