"""Feature, preprocessing and splitting jobs against SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.operators import features as FE
from postlens.operators.preprocess import PREFIX, PostPreprocessor
from postlens.operators.sampling import class_quotas, stratified_split
from postlens.plans import features as J
from postlens.plans.features_sql import FEATURES_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", sorted(FEATURES_SQL))
def test_job_matches_sql(spark, sf001, job):
    assert_same_rows(getattr(J, job)(spark, sf001), FEATURES_SQL[job], sf001)


def test_quotas():
    assert class_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    assert sum(class_quotas({0: 3, 1: 4}, 0.2).values()) == 2
    # 0.2 * 7 = 1.4 -> 2 test rows; remainders 0.6 and 0.8 of a row.
    assert class_quotas({0: 3, 1: 4}, 0.2) == {0: 1, 1: 1}
    assert class_quotas({0: 1, 1: 1}, 0.2) == {0: 1, 1: 0}


def test_split_is_stable_under_repartitioning(spark, sf001):
    posts = J.build_post_table(spark, sf001)
    a = stratified_split(posts).select("feed", "rec_no", "split")
    b = stratified_split(posts.repartition(7, "post_hour")).select("feed", "rec_no", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = posts.count()
    assert a.filter(F.col("split") == "test").count() == -(-n // 5)


def test_fold_sizes(spark, sf001):
    folds = J.stratified_folds(spark, sf001)
    per = folds.groupBy("engagement_class", "fold").count().collect()
    for c in {r["engagement_class"] for r in per}:
        sizes = [r["count"] for r in per if r["engagement_class"] == c]
        assert max(sizes) - min(sizes) <= 1


def test_preprocessor_unseen_category_and_save(spark, tmp_path):
    # Small invented rows: two known platforms, then an unseen one.
    rows = [("b", "Photo", "night", *[1.0] * 17), ("a", "Video", "night", *[3.0] * 17)]
    schema = ", ".join(
        ["platform string", "post_type string", "hour_bin string"] + [f"{n} double" for n in FE.NUMERIC]
    )
    train = spark.createDataFrame(rows, schema)
    model = PostPreprocessor().fit(train)
    test = spark.createDataFrame([("z", "Photo", None, *[2.0] * 17)], schema)
    out = model.transform(test).first()
    assert out[PREFIX + "platform"] == -1.0
    assert out[PREFIX + "post_hour"] == 0.0
    path = str(tmp_path / "pre")
    model.write().save(path)
    again = type(model).load(path).transform(test).first()
    assert again[PREFIX + "platform"] == -1.0 and again[PREFIX + "hour_bin"] == 0.0


def test_median_of_rows_without_a_group(spark):
    from postlens.operators.ranking import exact_quantiles

    rows = [(group, float(k % 7 * k)) for group in ("a", None) for k in range(101)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"median": 0.5}).collect()
    middle = sorted(v for group, v in rows if group is None)[50]
    assert {r["g"]: (r["n"], r["median"]) for r in found} == {"a": (101, middle), None: (101, middle)}
