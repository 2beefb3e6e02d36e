"""Jobs over the corpus tables ``documents``, ``embeddings``, ``pages``, ``labels`` and ``benchmark``.

Each job takes the Spark session and the folder that holds the tables, applies one
operator of this package to the whole table, and returns a compact result: counts,
verdicts and digests rather than texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (centroids, decontaminate, language, licenses, nearest, phrases, pieces, quality, secrets, simhash,
                          token_budget, toxicity, url_rules)
from postlens.operators.ranking import materialise
from postlens.session import table_path

TOKEN_LIMIT = 4096
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and the chances that it is sound and not toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, quality.graded(read(spark, folder, "labels")))
    graded = quality.grade_quality(docs, model)
    return graded.select("doc_id", F.col("grading.expected").alias("expected_grade"),
                         F.get("grading.tails", F.lit(0)).alias("p_sound"), F.get("grading.tails", F.lit(1)).alias("p_clean"))


def text_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are marked as held out."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return nearest.nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text decoded from them."""
    found = pieces.round_trip_pieces(read(spark, folder, "documents").select("doc_id", "text"), pieces.read_model())
    return found.select("doc_id", (F.octet_length("pieces.ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("pieces.ids", 256).alias("ids_sha256"), "pieces.decoded_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES))))
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.scan_licenses(read(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "licenses.n_words", F.col("licenses.n_places").alias("n_base"), "licenses.first_word",
                        "licenses.last_word", F.array_join("licenses.phrase_labels", ",").alias("base_labels"),
                        F.array_join("licenses.labels", ",").alias("labels"), "licenses.score")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how many characters fit the token limit."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = token_budget.count_tokens(docs, pieces.read_model(), TOKEN_LIMIT)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        "tokens.n_tokens", (F.col("tokens.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "tokens.fit_chars")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its group of near copies."""
    prints = simhash.add_fingerprints(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "fingerprint")
    grouped = simhash.near_duplicates(materialise(prints, "document-fingerprints"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and in those of which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible credential in the documents with the chance that it is one; its text only as a digest."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    forest = secrets.train_secret_forest(secrets.label_known_forms(secrets.find_candidates(docs)))
    found = secrets.find_secrets(docs, forest).select("doc_id", F.posexplode("findings").alias("finding", "f"))
    return found.select("doc_id", "finding", F.length("f.value").alias("n_chars"),
                        F.sha2("f.value", 256).alias("value_sha256"), "f.probability", "f.secret")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    return phrases.mine_phrases(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, its squared distance to the centroid, and how tight the clusters are."""
    assigned, centres = centroids.cluster_vectors(read(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return centroids.with_inertia(assigned, centres).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from four fifths of them; the rest are marked as held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train_toxicity_model(docs.where(~held_out), read(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("toxicity.sentences").alias("n_offending"))
