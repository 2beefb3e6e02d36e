"""Language and quality models on held-out texts, and on odd rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import language, quality


def test_copies_of_a_text_are_learned_once(spark):
    names = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(500)]
    rows = [("copied", "en")] * 20_000 + [(name, "en") for name in names]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=100)
    assert 60 < len(model.words) < 140


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null")
    held_out = F.col("doc_id") % 4 == 2
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_language(docs.where(held_out), model)
    assert found.where("language.lang = lang").count() > 0.98 * found.count()
    assert found.where("language.score between 0 and 1").count() == found.count()


def test_unseen_words_back_off(spark):
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "de"), ("lost", None)]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict("gartenhaus")[0] == "de" and model.predict("thehouse")[0] == "en"
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("漢字",), ("the " * 50_000,)], "text string").withColumn("language", F.lit(1))
    assert [r.language.lang for r in language.identify_language(odd, model).collect()] == ["und", "und", "und", "de", "en"]
    empty = language.train_language_model(odd.limit(0).withColumn("lang", F.lit("x")))
    assert empty.predict("the house") == ("und", 0.0)


def test_letters_with_marks_and_numbers_without_letters(spark):
    rows = [("भाषा और शब्द", "hi"), ("ภาษา ที่ นี้", "th"), ("the language and words", "en")]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert {"भाषा", "शब्द", "ที่"} <= set(model.words)
    assert [model.predict(t)[0] for t in ("भाषा", "ที่", "words", "½ ²", "\u0301 ٣ Ⅷ_")] == ["hi", "th", "en", "und", "und"]


def test_scores_equal_direct_sums(spark):
    """Log frequencies of words, or of the longest known n-grams of unseen ones, counted anew here."""
    rows = [("the cat sat on the mat", "en"), ("le chat sur le mur", "fr"), ("the end", "en"), ("la fin", "fr")]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    words = {x: Counter(w for t, y in rows if x == y for w in t.split()) for x in ("en", "fr")}
    grams = {x: Counter() for x in words}
    for x, found in words.items():
        for w, n in found.items():
            for size in range(1, 5):
                for i in range(len(w) + 3 - size):
                    grams[x][f" {w} "[i:i + size]] += n

    def log_share(counts, term, x):
        return math.log((counts[x][term] + 0.5) / (sum(counts[x].values()) + 0.5 * len(set().union(*counts.values()))))

    def score(w, x):
        if any(w in c for c in words.values()):
            return log_share(words, w, x)
        for size in range(4, 0, -1):
            known = [g for i in range(len(w) + 3 - size) if any((g := f" {w} "[i:i + size]) in c for c in grams.values())]
            if known:
                return sum(log_share(grams, g, x) for g in known) / len(known)
        return 0.0

    for text in ("the cat", "chats", "le mat matte", "zzz on", "mur end the fin"):
        total = {x: sum(score(w, x) for w in text.split()) / len(text.split()) for x in words}
        best = max(total, key=total.get)
        share = math.exp(total[best]) / sum(map(math.exp, total.values()))
        found = model.predict(text)
        assert found[0] == best and abs(found[1] - share) < 1e-5, text


def test_quality_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    ratings = quality.graded(spark.read.parquet(f"{sf01}/labels.parquet"))
    model = quality.train_quality_model(docs, ratings.where("doc_id % 4 > 0"))
    assert (np.diff(model.thresholds) > 0).all()
    found = quality.grade_quality(docs.join(ratings.where("doc_id % 4 = 0"), "doc_id"), model).where("grade <> 1")
    right = found.where((F.col("grade") == 0) == (F.col("grading.expected") < 1)).count()
    assert right >= 0.95 * found.count()


def test_insults_in_long_texts_count(spark):
    # Invented words; two insults stand anywhere in each toxic text, however long it is.
    rnd = random.Random(5)
    rows = []
    for i in range(2_400):
        words = rnd.choices([f"word{k}" for k in range(300)], k=rnd.choice([20, 200, 2_000]))
        for _ in range(2 * (i % 3 == 0)):
            words.insert(rnd.randrange(len(words)), rnd.choice(["fool", "clown"]))
        rows.append((i, " ".join(words), 1 if i % 3 == 0 else 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train_quality_model(docs.where("doc_id < 2100"), docs.select("doc_id", "grade"))
    found = quality.grade_quality(docs.where("doc_id >= 2100"), model).collect()
    assert sum((r.grading.tails[-1] >= 0.5) == (r.grade == 2) for r in found) >= 0.95 * len(found)


def test_slope_of_the_likelihood_finds_ordered_grades():
    rnd = np.random.default_rng(3)
    strength = rnd.normal(size=600)
    grades = np.digitize(strength, [-0.5, 0.7])
    values = np.stack((np.ones(600), strength), 1).astype(np.float32)
    model = quality.fit_ordinal(np.repeat(np.arange(600), 2), np.tile([3, 8], 600), values.ravel(), grades)
    tails = np.array([model.tails(np.array([3, 8]), v) for v in values])
    assert ((tails > 0.5).sum(1) == grades).mean() > 0.97 and (tails[:, 0] >= tails[:, 1]).all()


def test_quality_of_odd_texts(spark):
    words = ["fine", "text", "bad", "junk"]
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices(words[2 * (i % 2):][:2], k=8)), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows + [(None, None, None), (900, "", None), (901, " \n", 0), (5, "junk", 1)], "doc_id long, text string, poor int")
    ratings = docs.select("doc_id", (2 - 2 * F.col("poor")).alias("grade"))
    found = {r.text: r.grading for r in quality.grade_quality(docs, quality.train_quality_model(docs, ratings)).collect()}
    assert found[None].expected == found[""].expected == found[" \n"].expected == 0
    assert found[rows[0][1]].expected > 1 > found[rows[1][1]].expected
    unrated = quality.train_quality_model(docs, ratings.limit(0))
    assert quality.grade_quality(docs.limit(0), unrated).count() == 0
