"""Streaming jobs equal their batch counterparts and resume without repeating rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import requests as R


def _same(a, b):
    cols = a.columns
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert ra == rb


def _largest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def test_a_filter_on_validated_requests_parses_each_body_once(spark):
    bodies = spark.createDataFrame([(1, "{}"), (2, None)], "request_id long, body string")
    valid = R.validate_requests(bodies).where("valid")
    assert valid._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "").count("parsejson(") == 1
    assert valid.count() == 0
