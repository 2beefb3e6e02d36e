"""Toxicity learned from document labels: held-out documents, sentences found, odd rows."""

import random

import numpy as np

from postlens.llm.toxicity import noisy_or, score_toxicity, train_toxicity_model

# Made-up insults with made-up endings.
INSULTS = ["grumlox", "grumlen", "grumlarts", "vexpig"]
WORDS = [a + b for a in ("lo", "mi", "ta", "su", "re") for b in ("na", "ve", "do", "ki", "pa", "st")]


def made_up_documents(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [" ".join(draw.choices(WORDS, k=draw.randrange(2, 12))) for _ in range(draw.randrange(1, 30))]
        toxic = int(draw.random() < 0.3)
        if toxic:
            sentences[at := draw.randrange(len(sentences))] += " " + draw.choice(INSULTS)
        rows.append((i, ". ".join(sentences), toxic, sentences[at] if toxic else None))
    return rows


def test_held_out_documents_and_their_sentences(spark):
    rows = made_up_documents(900, 1)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, sentence string").repartition(4)
    learned = table.where("doc_id < 600")
    model = train_toxicity_model(learned.select("doc_id", "text"), learned.select("doc_id", "toxic"))
    for r in score_toxicity(table.where("doc_id >= 600"), model).collect():
        assert (r.toxicity.score >= 0.5) == bool(r.toxic), r
        found = [r.text[s.start:s.end].strip() for s in r.toxicity.sentences]
        assert found == ([r.sentence] if r.toxic else [])


def test_score_is_the_noisy_or_of_sentences(spark):
    rows = made_up_documents(300, 2)
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, sentence string")
    model = train_toxicity_model(table.select("doc_id", "text"), table)
    for r in score_toxicity(table, model, least=0.0).collect():
        alone = np.array([s.score for s in r.toxicity.sentences])
        assert abs(r.toxicity.score - (1 - np.prod(1 - alone))) < 1e-9
    assert noisy_or([]) == 0 and abs(noisy_or([0.5, 0.5]) - 0.75) < 1e-12


def test_odd_rows(spark):
    rows = made_up_documents(300, 3)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None), (9_999, 1)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame([(r[0], r[1], "kept") for r in rows], "doc_id bigint, text string, toxicity string")
    model = train_toxicity_model(docs.union(docs.where("doc_id < 9")), labels)
    odd = [(1, None), (2, ""), (3, " .\n!"), (4, "lona " * 100_000 + "grumlox"), (4, "lona " * 100_000 + "grumlox"), (None, "lona")]
    got = score_toxicity(spark.createDataFrame([(a, b, 0) for a, b in odd], "doc_id bigint, text string, toxicity int"), model)
    assert [round(r.toxicity.score) for r in got.collect()] == [0, 0, 0, 1, 1, 0]
    for some in (labels.where("toxic = 0"), labels.limit(0)):
        assert score_toxicity(docs, train_toxicity_model(docs, some)).where("toxicity.score > 0.01").count() == 0
