"""Prepare a training corpus: five steps from raw documents to piece ids.

Each step takes (spark, docs, folder), where ``docs`` has the columns of the table
``documents`` and ``folder`` holds the other tables, and returns what it keeps.  All
but the last return those same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontaminate, pieces, quality, secrets, simhash
from postlens.operators.ranking import materialise
from postlens.session import table_path

LEAST_CLEAN = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably poor or toxic, judged by a model of the rated ones."""
    ratings = quality.graded(spark.read.parquet(table_path(folder, "labels")))
    graded = quality.grade_quality(docs, quality.train_quality_model(docs, ratings), into="_grading")
    clean = F.element_at("_grading.tails", -1)
    return graded.where(clean >= LEAST_CLEAN).drop("_grading")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    # Row numbers are written with the rows, so later reads agree on them.
    rows = simhash.add_fingerprints(docs, into="_print").withColumn("_row", F.monotonically_increasing_id())
    rows = materialise(rows, "numbered-documents")
    groups = simhash.near_duplicates(rows.select("_row", "_print", "doc_id"), "_row", fingerprint="_print", into="_group")
    first = groups.groupBy("_group").agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    return rows.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents of which no word is left."""
    found = decontaminate.find_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")), into="_found")
    found = found.where("_found.n_hit = 0 or _found.n_hit < _found.n_words")
    text = decontaminate.without_spans(F.col("text"), F.col("_found.spans"))
    return _with_text(found, text).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask; all documents stay."""
    forest = secrets.train_secret_forest(secrets.label_known_forms(secrets.find_candidates(docs)))
    found = secrets.find_secrets(docs, forest, into="_findings")
    return _with_text(found, secrets.redact(F.col("text"), F.col("_findings"))).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, packed, with a digest of the text that they decode to."""
    found = pieces.round_trip_pieces(docs, pieces.read_model(), into="_pieces")
    return found.select("doc_id", "lang", "source", (F.octet_length("_pieces.ids") / 4).cast("bigint").alias("n_tokens"),
                        F.col("_pieces.ids").alias("piece_ids"), "_pieces.decoded_sha256")


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("piece ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, step in STAGES[:-1]:
        docs = materialise(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
