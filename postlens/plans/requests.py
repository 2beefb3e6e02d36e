"""Batch jobs over the scoring-request queue table: validate, report, score, explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import requests as R
from postlens.operators import training as TR
from postlens.operators.drift import monthly_drift, utc_month
from postlens.operators.features import engineer_features
from postlens.operators.posting_times import plan_times
from postlens.operators.trees import read_ensembles
from postlens.plans import training
from postlens.plans.cleaning import build_post_table
from postlens.plans.stored_models import model_table
from postlens.session import new_output_dir

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
# The stored model used for requests: it never reads view counts.
REQUEST_MODEL = "no_views"
RESPONSE_KEYS = ["request_id", "received_at"]
RESPONSE_COLUMNS = ["request_id", "received_at", "engagement_class", "label", "confidence", "margin", "reason"]
VALIDATED_COLUMNS = ["request_id", "received_at", "valid", "errors"] + [n for n, _ in R.REQUEST_FIELDS] + [
    "is_weekend", "is_peak_hour"
]


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request table of ``folder`` with its declared schema."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{folder.rstrip('/')}/score_requests.parquet")


def request_model(spark: SparkSession, folder: str, name: str = REQUEST_MODEL):
    """The stored ensemble that scores requests."""
    for e in read_ensembles(model_table(spark, folder)):
        if e.name == name:
            return e
    raise ValueError(f"stored model '{name}' not found")


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered request with its problems and its typed, passed fields."""
    return R.validate_requests(read_requests(spark, folder)).select(*VALIDATED_COLUMNS)


def error_counts(validated: DataFrame) -> DataFrame:
    """Delivered rows and distinct requests per error code, plus 'valid'."""
    codes = F.when(F.size("errors") == 0, F.array(F.lit("valid"))).otherwise(F.col("errors"))
    return (
        validated.select("request_id", F.explode(codes).alias("error"))
        .groupBy("error")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("request_id").alias("n_requests"))
    )


def request_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Problem counts by error code for the quarantine report."""
    return error_counts(R.validate_requests(read_requests(spark, folder)))


def explained_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delivered requests scored and explained with the no-views model."""
    validated = R.validate_requests(read_requests(spark, folder))
    valid = validated.filter("valid")
    return R.score_and_explain(valid, request_model(spark, folder), RESPONSE_KEYS)


def score_requests_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate, score and explain a batch of requests; quarantine the bad ones.

    Writes ``<output>/quarantine`` (invalid rows with their errors) and
    ``<output>/responses``, and returns the responses as written.
    """
    out = output or new_output_dir(spark, "requests")
    validated = R.validate_requests(read_requests(spark, folder))
    validated.filter(~F.col("valid")).select("request_id", "received_at", "sent_at", "errors").write.parquet(
        f"{out}/quarantine"
    )
    responses = R.score_and_explain(validated.filter("valid"), request_model(spark, folder), RESPONSE_KEYS)
    responses.select(*RESPONSE_COLUMNS).write.parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def explain_in_words(spark: SparkSession, folder: str) -> DataFrame:
    """One-sentence reason of each scored request: strength, two drivers, a suggestion."""
    return explained_requests(spark, folder).select(
        "request_id", "received_at", "strength", "driver_1", "driver_1_shap",
        "driver_2", "driver_2_shap", "suggest_feature", "reason",
    )


def score_requests_with_trained_model(spark: SparkSession, folder: str, name: str = training.DEFAULT_MODEL,
                                      output: str | None = None) -> DataFrame:
    """Answer every valid request with the classifier trained on the posts without view counts.

    The model is fitted once for each version of the posts, saved, and reloaded to answer.
    Platforms and post types are taken as sent; those that no post has share one code.
    Writes ``<output>/quarantine`` (invalid rows with their errors).
    """
    out = output or new_output_dir(spark, "trained-requests")
    validated = R.validate_requests(read_requests(spark, folder))
    validated.filter(~F.col("valid")).select("request_id", "received_at", "sent_at", "errors").write.parquet(f"{out}/quarantine")
    asked = engineer_features(validated.filter("valid").withColumn("total_views", F.lit(0)), tuple(RESPONSE_KEYS))
    scored = TR.predict(training.refit_without_views(spark, folder, name), asked, RESPONSE_KEYS)
    high = F.col("prediction") == 1
    return scored.select(*RESPONSE_KEYS, F.col("prediction").alias("engagement_class"), F.when(high, "HIGH").otherwise("LOW").alias("label"),
                         F.when(high, F.col("p_high")).otherwise(1 - F.col("p_high")).alias("confidence"), "p_high")


def plan_posting_times(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid request the weekday and hour with the highest predicted chance of HIGH engagement."""
    valid = R.validate_requests(read_requests(spark, folder)).filter("valid")
    return plan_times(valid, request_model(spark, folder), RESPONSE_KEYS)


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's requests have moved from the posts, field by field.

    Redelivered requests count once, those without a send time not at all.
    """
    once = read_requests(spark, folder).where("sent_at is not null").dropDuplicates(["request_id", "sent_at", "body"])
    valid = R.validate_requests(once).filter("valid").withColumn("month", utc_month(F.col("sent_at")))
    numbers = [n for n, _ in R.REQUEST_FIELDS if n not in R.TEXT_FIELDS]
    return monthly_drift(valid, build_post_table(spark, folder), numbers, sorted(R.TEXT_FIELDS))
