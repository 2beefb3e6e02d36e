"""Scoring requests: validation against SQL, invented edge bodies, scoring laws."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from postlens.operators import requests as R
from postlens.operators.drift import monthly_drift
from postlens.plans import requests as J
from postlens.operators.trees import margin_expression
from postlens.plans.requests_sql import REQUESTS_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", sorted(REQUESTS_SQL))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_sql(spark, sf001, job, which):
    folder = sf001 if which == "sf0.001" else sf001.replace("sf0.001", "odd")
    assert_same_rows(getattr(J, job)(spark, folder), REQUESTS_SQL[job], folder)


def test_edge_bodies(spark):
    # Request bodies made up for the test, each with one kind of problem.
    full = '"platform": "tiktok", "post_type": "Video", "post_hour": 9, "post_weekday": 6, ' \
           '"has_media": 1, "is_video": 1, "is_paid": 0, "caption_length": 10, "hashtag_count": 2, ' \
           '"follower_count": 100'
    bodies = {
        1: "{" + full + "}",
        2: "{" + full.replace('"post_hour": 9', '"post_hour": "9"') + "}",
        3: "{" + full.replace('"caption_length": 10', '"caption_length": 12.5') + "}",
        4: "{" + full.replace('"is_paid": 0', '"is_paid": 2') + "}",
        5: "{" + full.replace('"follower_count": 100', '"follower_count": -4') + "}",
        6: "{" + full.replace('"platform": "tiktok", ', "") + "}",
        7: "[1, 2]",
        8: "not json",
        9: None,
        10: "{" + full.replace('"post_hour": 9', '"post_hour": 1.0') + ', "extra": true}',
        11: "{" + full.replace('"post_weekday": 6', '"post_weekday": null') + "}",
        12: "{" + full + "} x",
        13: "{" + full + "}{}",
        14: "{" + full + "}, 1",
        15: " \n{" + full + "} \t",
        16: "{" + full.replace('"follower_count": 100', '"follower_count": ' + "9" * 40) + "}",
        17: "{" + full.replace('"follower_count": 100', '"follower_count": 9223372036854775807') + "}",
        18: "{" + full + "}]",
        19: "",
    }
    df = spark.createDataFrame([(k, b) for k, b in bodies.items()], "request_id long, body string")
    got = {r["request_id"]: r for r in R.validate_requests(df).collect()}
    assert got[1]["valid"] and got[1]["is_weekend"] == 1 and got[1]["is_peak_hour"] == 1
    assert got[2]["errors"] == ["type:post_hour"] and got[2]["post_hour"] is None
    assert got[3]["errors"] == ["type:caption_length"]
    assert got[4]["errors"] == ["range:is_paid"]
    assert got[5]["errors"] == ["range:follower_count"]
    assert got[6]["errors"] == ["missing:platform"]
    assert got[7]["errors"] == ["malformed"] and got[8]["errors"] == ["malformed"]
    assert got[9]["errors"] == ["malformed"]
    assert got[10]["errors"] == ["type:post_hour"] and got[10]["is_peak_hour"] is None
    assert all(got[i]["errors"] == ["malformed"] for i in (12, 13, 14, 18, 19))
    assert got[15]["valid"] and got[16]["errors"] == ["range:follower_count"] and got[17]["follower_count"] == 2**63 - 1
    assert got[11]["errors"] == ["missing:post_weekday"] and got[11]["is_weekend"] is None


def test_batch_scoring_laws(spark, sf001, tmp_path):
    out = str(tmp_path / "req")
    resp = J.score_requests_batch(spark, sf001, out)
    n_valid = J.validate_requests(spark, sf001).filter("valid").count()
    assert resp.count() == n_valid
    assert resp.filter(F.col("confidence") < 0.5).count() == 0
    assert resp.filter((F.col("label") == "HIGH") != (F.col("engagement_class") == 1)).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == J.validate_requests(spark, sf001).filter(~F.col("valid")).count()
    words = J.explain_in_words(spark, sf001)
    assert words.filter(~F.col("reason").rlike(r"[+-][0-9]+\.[0-9]{2}")).count() == 0


def test_posting_times_equal_scoring_every_slot(spark, sf001):
    """Each request is copied into all 168 slots and scored as a request of its own."""
    valid = R.validate_requests(J.read_requests(spark, sf001)).filter("valid").select("request_id", "received_at", *[n for n, _ in R.REQUEST_FIELDS]).distinct()
    slots = [(d, h, int(d > 5), int(h in R.PEAK_HOURS)) for d in range(1, 8) for h in range(24)]
    slots = spark.createDataFrame(slots, "post_weekday int, post_hour int, is_weekend int, is_peak_hour int")
    copies = valid.drop("post_weekday", "post_hour").join(F.broadcast(slots))
    model = J.request_model(spark, sf001)
    margins = R.request_features(copies).select("request_id", "received_at", "post_weekday", "post_hour",
                                                margin_expression(model, lambda f: f"_f_{f}").alias("margin"))
    by_slot = {}
    for r in margins.distinct().collect():
        by_slot.setdefault((r.request_id, r.received_at), {})[r.post_weekday, r.post_hour] = r.margin
    got = J.plan_posting_times(spark, sf001).collect()
    assert len(got) == J.validate_requests(spark, sf001).filter("valid").count()
    for r in got:
        known = by_slot[r.request_id, r.received_at]
        good = [s for s in sorted(known) if known[s] > max(known.values()) - 1e-9]
        sent = (r.post_weekday, r.post_hour)
        assert (r.best_weekday, r.best_hour) == (sent if sent in good else good[0])
        assert abs(r.p_high - 1 / (1 + math.exp(-known[sent]))) < 1e-9 and r.best_p_high >= r.p_high


def test_drift_equals_direct_distances(spark):
    draw = random.Random(8)
    posts = [(draw.randrange(9), draw.choice("abc")) for _ in range(200)] + [(2**60, "a"), (2**60 + 1, "a")]
    asked = [(m, draw.randrange(m, 12), draw.choice("bcD")) for m in (1, 5) for _ in range(70)] + [(9, 2**60, "a")]
    got = monthly_drift(spark.createDataFrame(asked, "month int, size long, kind string"),
                        spark.createDataFrame(posts, "size long, kind string"), ["size"], ["kind"])
    for r in got.collect():
        mine = [x for x in asked if x[0] == r.month]
        if r.field == "size":
            want = max(abs(sum(x[1] <= v for x in mine) / len(mine) - sum(x[0] <= v for x in posts) / len(posts))
                       for v in {x[1] for x in mine} | {x[0] for x in posts})
        else:
            want = sum(abs(sum(x[2] == v for x in mine) / len(mine) - sum(x[1] == v for x in posts) / len(posts)) for v in "abcD") / 2
        assert r.n_requests == len(mine) and abs(r.distance - want) < 1e-12, r
    assert got.count() == 6


def test_drift_by_month_and_field(spark, sf001):
    got = J.request_drift(spark, sf001).collect()
    assert len({r.month for r in got}) * len(R.REQUEST_FIELDS) == len(got)
    assert all(0 <= r.distance <= 1 for r in got)


def test_trained_answers(spark, sf001, tmp_path):
    got = J.score_requests_with_trained_model(spark, sf001, output=str(tmp_path / "out")).collect()
    valid = J.validate_requests(spark, sf001).filter("valid").collect()
    assert sorted((r.request_id, r.received_at) for r in got) == sorted((r.request_id, r.received_at) for r in valid)
    assert all(r.confidence >= 0.5 and (r.label == "HIGH") == (r.p_high > 0.5) == (r.engagement_class == 1) for r in got)
    answers = {r.request_id: r.p_high for r in got}
    unseen = {}  # platforms that no post has get the same answer, other fields being equal
    for r in valid:
        if r.platform not in ("facebook", "tiktok", "twitter", "youtube"):
            unseen.setdefault(tuple(r[n] for n, _ in R.REQUEST_FIELDS if n != "platform"), set()).add(answers[r.request_id])
    assert unseen and all(len(x) == 1 for x in unseen.values())


def test_a_small_file_of_requests_is_many_tasks(spark):
    one_task = spark.range(200, numPartitions=1).select(F.col("id").alias("request_id"), F.lit("{}").alias("body"))
    rows = R.validate_requests(one_task).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 200 and max(r["count"] for r in rows) <= 100


def test_drift_works_out_each_request_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def hour(i):
        seen.add(1)
        return i % 24

    requests = spark.range(50).select(F.lit("2026-01-01").alias("month"), hour("id").alias("post_hour"), F.lit("tiktok").alias("platform"))
    posts = spark.range(24).select(F.col("id").alias("post_hour"), F.lit("tiktok").alias("platform"))
    rows = monthly_drift(requests, posts, ["post_hour"], ["platform"]).collect()
    assert {r["field"]: r["n_requests"] for r in rows} == {"post_hour": 50, "platform": 50}
    assert seen.value == 50
