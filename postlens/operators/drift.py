"""How far the requests of each month have moved from the posts that a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import materialise, running_totals


def utc_month(instant: Column) -> Column:
    """First day of an instant's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86400).cast("int")), "month")


def _counts(rows: DataFrame, keys: list[str], fields: list[str], kind: str) -> DataFrame:
    """Rows by keys, field and value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast(kind).alias("value")) for f in fields])
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "field", "value").agg(F.count("*").alias("n"))


def monthly_drift(requests: DataFrame, posts: DataFrame, numbers: list[str], texts: list[str], month: str = "month") -> DataFrame:
    """For each month and field: n_requests and ``distance``, from 0 (alike) to 1.

    For number fields it is the largest difference between the two running shares
    (Kolmogorov-Smirnov), for texts half the sum of the differences of each text's shares.
    Without posts it is null.

    The largest difference lies at a value that the month's requests have, or just below
    one.  So the posts' running totals, taken once over the merged values, are only looked
    up there, and no month gets a copy of them.
    """
    requests = materialise(requests.select(month, *numbers, *texts), "monthly-requests")
    sizes = materialise(requests.groupBy(month).agg(F.count("*").alias("n_requests")), "months")
    n_posts = posts.count()

    def share(n: Column) -> Column:
        return n / F.lit(n_posts or None).cast("double")

    asked = materialise(_counts(requests, [month], numbers, "bigint"), "request-values")
    merged = _counts(posts, [], numbers, "bigint").unionByName(asked.select("field", "value", F.lit(0).cast("bigint").alias("n")))
    merged = materialise(merged.groupBy("field", "value").agg(F.sum("n").alias("n_posts")), "merged-values")
    below = running_totals(merged, ["field"], "value", ["n_posts"]).select("field", "value", "n_posts", "cum_n_posts")
    reached = running_totals(asked, [month, "field"], "value", ["n"]).join(below, ["field", "value"]).join(F.broadcast(sizes), month)
    at = F.abs(F.col("cum_n") / F.col("n_requests") - share(F.col("cum_n_posts")))
    under = F.abs((F.col("cum_n") - F.col("n")) / F.col("n_requests") - share(F.col("cum_n_posts") - F.col("n_posts")))
    by_number = reached.groupBy(month, "field").agg(F.max(F.greatest(at, under)).alias("distance"))

    # Shares add up to one on both sides: what texts of the requests gained is half of all differences.
    known = _counts(posts, [], texts, "string").withColumnRenamed("n", "n_posts")
    named = _counts(requests, [month], texts, "string").join(known, ["field", "value"], "left").join(F.broadcast(sizes), month)
    gained = F.greatest(F.col("n") / F.col("n_requests") - share(F.coalesce("n_posts", F.lit(0))), F.lit(0.0))
    by_text = named.groupBy(month, "field").agg(F.sum(F.when(F.lit(n_posts > 0), gained)).alias("distance"))
    return (by_number.unionByName(by_text).join(F.broadcast(sizes), month)
            .select(month, "field", "n_requests", F.least("distance", F.lit(1.0)).alias("distance")))
