"""Values at the edge of their types, with the expected result written out."""

from __future__ import annotations

import json
from datetime import date

from postlens.operators import normalise as N
from postlens.operators import profile as A
from postlens.operators import requests as R
from postlens.operators.labels import feed_score_counts

HUGE = 99999999999999999999


def test_integers_too_large_are_out_of_range(spark):
    # Made-up requests.
    body = {"platform": "facebook", "post_type": "photo", "post_hour": 9, "post_weekday": 2, "has_media": 1, "is_video": 0,
            "is_paid": 0, "caption_length": 5, "hashtag_count": 0, "follower_count": 10}
    rows = [(name, json.dumps(body | {name: HUGE})) for name in list(body)[2:]]
    for r in R.validate_requests(spark.createDataFrame(rows, "field string, body string")).collect():
        assert (r.valid, r.errors) == (False, [f"range:{r.field}"])


def facebook_row(**cells):
    names = ["page_total_likes", "type", "category", "post_month", "post_weekday", "post_hour", "paid", "lifetime_post_total_reach",
             "comment", "like", "share"]
    return [1] + [cells.get(n, "1") for n in names], "rec_no long, " + ", ".join(f"`{n}` string" for n in names)


def test_cells_beyond_int_take_the_default(spark):
    row, schema = facebook_row(post_hour="99999999999", post_weekday="99999999999", paid="99999999999")
    got = N.normalise_facebook(spark.createDataFrame([row], schema)).first()
    assert (got.post_hour, got.post_weekday, got.is_paid) == (12, 1, 0)


def test_score_is_held_at_the_largest_number(spark):
    row, schema = facebook_row(like=str(2**63 - 1), comment="7")
    assert N.normalise_facebook(spark.createDataFrame([row], schema)).first().engagement_score == 2**63 - 1


def test_exponent_cells_without_fraction(spark):
    cells = spark.createDataFrame([("1e30",), ("1.5e0",), ("15e-1",), ("2.0",)], "wc string")
    for name in A.NUMERIC_CELLS["tweets"][1:]:
        cells = cells.withColumn(name, cells["wc"])
    assert {r.n_fractional for r in A.feed_cell_quality({"tweets": cells}).collect()} == {2}


def test_funnel_counts_feeds_without_rows(spark):
    mapped = spark.createDataFrame([("tiktok", "tiktok", s) for s in (0, 5, 50)], "feed string, platform string, engagement_score long")
    caps = spark.createDataFrame([("tiktok", 10.0)], "platform string, platform_cap double")
    got = {r.feed: tuple(r)[1:] for r in A.cleaning_funnel(feed_score_counts(mapped), caps).collect()}
    assert got == {f: (0, 0, 0) for f in A.FEED_ORDER} | {"tiktok": (3, 2, 1), "all": (3, 2, 1)}


def test_growth_skips_lists_without_views(spark):
    # The trending date is written year, day, month.
    rows = [("v", "ARvideos.csv", 1, "24.01.01", None), ("v", "USvideos.csv", 2, "24.02.01", "10"),
            ("v", "USvideos.csv", 3, "24.03.01", "25"), ("v", "ARvideos.csv", 4, "24.05.01", None)]
    table = spark.createDataFrame(rows, "video_id string, src_file string, rec_no long, trending_date string, views string")
    got = A.trending_video_lifetime(table).first()
    assert (got.first_views, got.last_views, got.view_growth) == (10, 25, 15)
    assert (got.first_day, got.last_day) == (date(2024, 1, 1), date(2024, 1, 5))
