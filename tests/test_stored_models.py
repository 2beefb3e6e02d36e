"""Stored tree models: scoring and evaluation against SQL, plus metric laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.operators import metrics as M
from postlens.plans import stored_models as J
from postlens.plans.stored_models_sql import STORED_MODELS_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", sorted(STORED_MODELS_SQL))
def test_job_matches_sql(spark, sf001, job):
    assert_same_rows(getattr(J, job)(spark, sf001), STORED_MODELS_SQL[job], sf001)


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "margin double, engagement_class int")
    row = M.roc_auc(df.withColumn("g", F.lit("m")), ["g"], "margin").first()
    assert abs(row["auc"] - 0.875) < 1e-12


def test_report_reproduces_published_counts(spark):
    counts = spark.createDataFrame(
        [("m", 71917, 13285, 8196, 66793, 71917 + 13285 + 8196 + 66793)],
        "model string, tp long, fp long, fn long, tn long, n long",
    )
    rows = {r["entry"]: r for r in M.classification_report(counts, ["model"]).collect()}
    assert round(rows["0"]["precision"], 4) == 0.8907 and round(rows["0"]["recall"], 4) == 0.8341
    assert round(rows["1"]["precision"], 4) == 0.8441 and round(rows["1"]["recall"], 4) == 0.8977


def test_bucketed_running_totals_match_direct(spark):
    from postlens.operators.ranking import running_totals

    rows = [(g, float(v % 97), 1 + v % 3) for g in ("a", "b") for v in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    counts = df.groupBy("g", "v").agg(F.sum("w").alias("w"))
    direct = running_totals(counts, ["g"], "v", ["w"], buckets=1).select("g", "v", "position", "cum_w")
    bucketed = running_totals(counts, ["g"], "v", ["w"], buckets=16).select("g", "v", "position", "cum_w")
    assert direct.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(direct).count() == 0


def test_bucketed_row_ranks_with_ties_match_direct(spark):
    from postlens.operators.ranking import running_totals

    rows = [(g, float(k % 5), f"f{k % 3}", k) for g in ("a", "b") for k in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, feed string, rec_no long")
    cols = ["g", "feed", "rec_no", "position"]
    direct = running_totals(df, ["g"], "v", tiebreak_cols=["feed", "rec_no"], buckets=1).select(*cols)
    bucketed = running_totals(df, ["g"], "v", tiebreak_cols=["feed", "rec_no"], buckets=32).select(*cols)
    assert direct.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(direct).count() == 0


def test_ranks_with_hot_values_match_direct(spark):
    from postlens.operators.ranking import ranks_with_ties, running_totals

    # One value holds about a third of the rows.
    rows = [("a", 0.0 if k % 3 == 0 else float(k % 7), f"f{k % 2}", k) for k in range(4000)]
    df = spark.createDataFrame(rows, "g string, v double, feed string, rec_no long")
    cols = ["g", "feed", "rec_no", "position"]
    direct = running_totals(df, ["g"], "v", tiebreak_cols=["feed", "rec_no"], buckets=1).select(*cols)
    split = ranks_with_ties(df, ["g"], "v", ["feed", "rec_no"]).select(*cols)
    assert sorted(direct.collect()) == sorted(split.collect())


def test_bucketed_ranks_with_many_groups_match_direct(spark):
    from postlens.operators.ranking import running_totals

    rows = [(f"g{k % 97}", float((k * 7919) % 1000), k) for k in range(6000)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    cols = ["g", "id", "position"]
    direct = running_totals(df, ["g"], "v", tiebreak_cols=["id"], buckets=1).select(*cols)
    bucketed = running_totals(df, ["g"], "v", tiebreak_cols=["id"], buckets=16).select(*cols)
    assert sorted(direct.collect()) == sorted(bucketed.collect())


def test_running_totals_plan_does_not_grow_with_buckets(spark):
    from postlens.operators.ranking import running_totals

    df = spark.range(5000).select((F.col("id") * 0.5).alias("v"))

    def plan_length(buckets: int) -> int:
        return len(running_totals(df, [], "v", buckets=buckets)._jdf.queryExecution().toString())

    assert plan_length(1024) < 1.1 * plan_length(16)


def test_running_totals_of_zeros_and_values_without_a_number(spark):
    from postlens.operators.ranking import running_totals

    values = [-0.0, 0.0, float("nan"), float("inf"), float("-inf"), 1.5, -2.0]
    df = spark.createDataFrame([(values[k % 7], k) for k in range(700)], "v double, id long")
    direct = running_totals(df, [], "v", tiebreak_cols=["id"], buckets=1).select("id", "position")
    bucketed = running_totals(df, [], "v", tiebreak_cols=["id"], buckets=16).select("id", "position")
    assert sorted(direct.collect()) == sorted(bucketed.collect())


def test_comparison_scores_each_post_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def margin(i):
        seen.add(1)
        return float(i % 7 - 3)

    posts = spark.range(60).select(F.when(F.col("id") < 30, "full").otherwise("no_views").alias("model"), margin("id").alias("margin"),
                                   (F.col("id") % 2).cast("int").alias("engagement_class"))
    scored = posts.withColumn("prediction", (F.col("margin") > 0).cast("int"))
    expected = {r["model"]: (r["f1"], r["accuracy"]) for r in M.binary_metrics(M.confusion_counts(scored, ["model"]), ["model"]).collect()}
    monkeypatch.setattr(J, "scored_posts", lambda *_: scored)
    before = seen.value
    rows = J.compare_fixed_models(spark, "").collect()
    assert {r["model"]: (r["f1"], r["accuracy"]) for r in rows} == expected
    assert seen.value - before == 60


def test_posts_are_dealt_over_all_cores_before_scoring(spark, sf001):
    from postlens.plans import evaluation

    for scored in (J.scored_posts(spark, sf001), evaluation.confidence_calibration(spark, sf001)):
        assert "Repartition " in scored._jdf.queryExecution().optimizedPlan().toString()


def test_ranks_need_no_window_over_rows(spark):
    from postlens.operators.ranking import ranks_with_ties

    rows = spark.createDataFrame([("a", 1.0, 2), ("a", 1.0, 1), ("b", 0.0, 3), ("a", 0.5, 9)], "g string, v double, rec_no int")
    ranked = ranks_with_ties(rows, ["g"], "v", ["rec_no"])
    assert sorted(map(tuple, ranked.select("g", "position", "rec_no").collect())) == [("a", 1, 9), ("a", 2, 1), ("a", 3, 2), ("b", 1, 3)]
    # The only window adds up the ranges' sizes.
    assert "row_number" not in ranked._jdf.queryExecution().optimizedPlan().toString()
