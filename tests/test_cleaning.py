"""Cleaning jobs against their SQL statements, plus the cleaning laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.plans import cleaning as C
from postlens.plans.cleaning_sql import CLEANING_SQL
from tests.compare import assert_same_rows

JOBS = [
    "normalise_facebook",
    "normalise_tiktok",
    "normalise_twitter",
    "normalise_youtube",
    "normalise_youtube_trending",
    "trending_file_report",
    "feed_cell_quality",
    "union_feeds",
    "drop_zero_engagement",
    "trim_group_outliers",
    "label_by_group_median",
    "platform_label_summary",
    "cleaning_funnel",
    "build_post_table",
    "value_counts",
    "class_crosstab",
    "engagement_by_hour",
    "channel_concentration",
    "trending_video_lifetime",
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, sf001, job):
    assert_same_rows(getattr(C, job)(spark, sf001), CLEANING_SQL[job], sf001)


@pytest.mark.parametrize("job", ["platform_label_summary", "cleaning_funnel", "trim_group_outliers"])
def test_job_matches_sql_larger(spark, sf01, job):
    assert_same_rows(getattr(C, job)(spark, sf01), CLEANING_SQL[job], sf01)


def test_funnel_laws(spark, sf001):
    rows = {r["feed"]: r for r in C.cleaning_funnel(spark, sf001).collect()}
    for r in rows.values():
        assert r["n_raw"] >= r["n_nonzero"] >= r["n_trimmed"]
    for c in ("n_raw", "n_nonzero", "n_trimmed"):
        assert rows["all"][c] == sum(r[c] for f, r in rows.items() if f != "all")


def test_half_or_more_high(spark, sf001):
    for r in C.platform_label_summary(spark, sf001).collect():
        assert r["n_high"] >= r["n_low"]


def test_post_table_has_no_nulls(spark, sf001):
    pt = C.build_post_table(spark, sf001)
    nulls = pt.select([F.count_if(F.col(c).isNull()).alias(c) for c in pt.columns]).first()
    assert all(v == 0 for v in nulls.asDict().values())


@pytest.fixture(scope="session")
def odd(sf001) -> str:
    return sf001.replace("sf0.001", "odd")


@pytest.mark.parametrize(
    "job", ["feed_cell_quality", "trending_file_report", "union_feeds", "build_post_table", "cleaning_funnel"]
)
def test_job_matches_sql_on_odd_rows(spark, odd, job):
    assert_same_rows(getattr(C, job)(spark, odd), CLEANING_SQL[job], odd)


def test_reports_are_written_with_the_post_table(spark, sf001, tmp_path):
    output = str(tmp_path / "posts")
    posts = C.build_post_table(spark, sf001, output)
    reports = {name: spark.read.parquet(f"{output}-reports/{name}") for name in ("files", "funnel", "labels")}
    assert reports["funnel"].where("feed = 'all'").first().n_trimmed == posts.count()
    assert sum(r.n_low + r.n_high for r in reports["labels"].collect()) == posts.count()
    assert {"read", "skipped"} <= {r.status for r in reports["files"].collect()}
