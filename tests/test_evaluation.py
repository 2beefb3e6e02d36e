"""What the classifiers are worth: splits by units of repeats, platform models, calibration, ceilings."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest

from postlens.operators.features import CATEGORICAL, NUMERIC, TARGET, VIEW_FEATURES
from postlens.operators.exploration import tag_companions, tag_lists
from postlens.operators.first_listing import FIRST_DAY_CATEGORICAL, FIRST_DAY_NUMERIC, video_outcomes
from postlens.operators.repeats import post_units, split_units, count_seen_in_training
from postlens.plans import evaluation, stored_models, training
from postlens.plans.features import feature_table
from postlens.sources.feeds import FEED_SCHEMAS


def test_units_and_their_split(spark):
    feeds = {
        "fb_posts": spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", "null"), (4, None, "a")], "rec_no long, type string, paid string"),
        "yt_videos": spark.createDataFrame([(1, "v"), (2, None), (3, None), (4, "V")], "rec_no long, video_id string"),
        "yt_trending": spark.createDataFrame([(i, "v") for i in range(500)], "rec_no long, video_id string"),
        "tiktok_videos": spark.createDataFrame([(i, "v" if i < 2 else str(i)) for i in range(100)], "rec_no long, video_id string"),
    }
    units = post_units(feeds)
    members = defaultdict(set)
    for r in units.collect():
        members[r.unit].add((r.feed, r.rec_no))
    sizes = sorted(map(len, members.values()))
    assert sizes == [1] * 103 + [2, 2, 501]  # two equal Facebook posts, two TikTok rows of a video, one much repeated video
    posts, n = split_units(units.repartition(7))
    assert n == len(members) and count_seen_in_training(posts, "by_unit") == 0
    sides = {(r.unit, r.by_unit) for r in posts.collect()}
    assert len(sides) == n and sum(side == "test" for _, side in sides) == math.ceil(0.2 * n)
    assert sides == {(r.unit, r.by_unit) for r in split_units(units.repartition(2))[0].collect()}
    assert split_units(units.limit(0))[1] == 0


@pytest.fixture(scope="module")
def posts(spark, sf001):
    return feature_table(spark, sf001).collect()


def test_unseen_posts(spark, sf001, posts):
    by_post, by_unit = evaluation.evaluate_unseen_posts(spark, sf001).collect()
    assert by_post.n_test == math.ceil(0.2 * len(posts)) and by_post.n_test_seen > 0
    assert by_unit.n_test_seen == 0 and by_unit.n_units == by_post.n_units < len(posts)
    assert by_post.f1 == training.fit_logistic(spark, sf001).first().f1


def test_platform_models(spark, sf001, posts):
    got = evaluation.compare_platform_models(spark, sf001).collect()
    assert {r.platform: r.n_posts for r in got} == {p: sum(r.platform == p for r in posts) for p in {r.platform for r in posts}}
    assert sum(r.n_test for r in got) == math.ceil(0.2 * len(posts)) and all(r.n_train + r.n_test == r.n_posts for r in got)
    assert all(x is None or 0 <= x <= 1 for r in got for x in (r.pooled_f1, r.own_f1, r.pooled_auc, r.own_auc))
    assert any(r.own_f1 is not None and r.own_auc is not None for r in got)


def test_calibration_adds_up_to_accuracy(spark, sf001, posts):
    got = evaluation.confidence_calibration(spark, sf001).collect()
    accuracy = {r.model: r.accuracy for r in stored_models.binary_metrics(spark, sf001).collect()}
    for model, right in accuracy.items():
        mine = [r for r in got if r.model == model]
        assert sum(r.n_posts for r in mine) == len(posts)
        assert abs(sum(r.n_posts * r.hit_rate for r in mine) / len(posts) - right) < 1e-9
    assert all((10 + r.band) / 20 - 1e-12 <= r.mean_confidence <= (11 + r.band) / 20 + 1e-12 for r in got)


def test_ceiling_equals_direct_count(spark, sf001, posts):
    groups = defaultdict(lambda: [0, 0])
    for r in posts:
        groups[tuple(r[f] for f in CATEGORICAL + NUMERIC if f not in VIEW_FEATURES)][r[TARGET]] += 1
    for r in evaluation.accuracy_ceiling(spark, sf001).collect():
        mine = [n for key, n in groups.items() if key[0] == r.platform]
        total = sum(map(sum, mine))
        assert (r.n_posts, r.n_groups, r.n_mixed) == (total, len(mine), sum(sum(n) for n in mine if min(n)))
        assert abs(r.ceiling - sum(map(max, mine)) / total) < 1e-12


def test_unseen_platforms(spark, sf001, posts):
    got = evaluation.predict_unseen_platform(spark, sf001).collect()
    assert {r.platform: r.n_test for r in got} == {p: sum(r.platform == p for r in posts) for p in {r.platform for r in posts}}
    assert all(r.n_train + r.n_test == len(posts) for r in got)
    assert all(0 <= x <= 1 for r in got for x in (r.f1, r.accuracy, r.auc) if x is not None)


def test_quarters_train_on_all_before_them(spark, sf001):
    got = evaluation.backtest_over_time(spark, sf001).orderBy("quarter").collect()
    assert (got[0].f1, got[0].auc) == (got[0].aged_f1, got[0].aged_auc)
    assert all(later.n_train == r.n_train + r.n_test for r, later in zip(got, got[1:]))


def _listing(video: str, date: str, likes: int, views: int = 1000, file: str = "USvideos.csv") -> dict:
    return {"rec_no": 0, "src_file": file, "video_id": video, "trending_date": date, "views": str(views), "likes": str(likes),
            "comment_count": "1", "publish_time": "2024-01-01T00:00:00.000Z", "tags": "a|b"}


def test_first_listings_do_not_see_later_rows(spark):
    first = [_listing(v, "24.02.01", 10 * i) for i, v in enumerate("abcd")]
    last = [_listing(v, "24.05.01", 100 * i) for i, v in enumerate("abcd")]
    once = [_listing("once", "24.02.01", 5), _listing("undated", "24.40.01", 5), _listing("undated", "24.02.01", 5)]

    def outcomes(rows):
        return {r.video_id: r for r in video_outcomes(spark.createDataFrame(rows, FEED_SCHEMAS["yt_trending"])).collect()}

    got = outcomes(first + last + once)
    assert {v: (r.final_score, r[TARGET]) for v, r in got.items()} == {"a": (1, 0), "b": (101, 0), "c": (201, 1), "d": (301, 1)}
    assert got["a"].first_date == datetime.date(2024, 1, 2) and got["a"].last_date == datetime.date(2024, 1, 5)
    later = outcomes(first + last + last + [_listing("a", "24.06.01", 9999, 10**6, "GBvideos.csv")])
    known = FIRST_DAY_NUMERIC + FIRST_DAY_CATEGORICAL
    assert all([got[v][c] for c in known] == [later[v][c] for c in known] for v in got)
    assert later["a"].final_score == 10000 and outcomes([]) == {}


def test_forecasts_of_first_listings(spark, sf001, tmp_path):
    got = evaluation.forecast_from_first_listing(spark, sf001, str(tmp_path / "out"))
    rows = got.collect()
    assert len(rows) == len({r.video_id for r in rows}) and all(0 <= r.p_high <= 1 and r.first_date < r.last_date for r in rows)
    assert spark.read.parquet(str(tmp_path / "out" / "metrics")).first().n == len(rows)
    assert evaluation.PipelineModel.load(str(tmp_path / "out" / "model")).stages


def test_tag_lists_longer_than_a_block(spark):
    many = [f"t{i:03}" for i in range(450)]
    rows = [("v", "|".join(many), 1), ("v", None, 0), ("w", ' "T000" |t449||[none]|t449', 0), ("x", "alone", 1)]
    lists = tag_lists(spark.createDataFrame(rows, "video_id string, tags string, engagement_class int"))
    pairs = {(r.tag, r.companion): (r.n_high, r.n_videos) for r in tag_companions(lists, top=1000).collect()}
    assert len(pairs) == 450 * 449 and pairs["t000", "t449"] == pairs["t449", "t000"] == (1, 2) and pairs["t200", "t199"] == (1, 1)
