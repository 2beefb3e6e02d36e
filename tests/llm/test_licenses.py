"""Licence phrases and notices against a plain search."""

import re

from postlens.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FILL = " ".join(f"w{i}" for i in range(70))
TEXTS = [None, "", "GNU General\nPublic, License. MIT license; mit LICENSE", "cc-by cc BY-NC", "license apache", FILL + " apache license " + FILL,
         " ".join(f"w{i}" for i in range(31)) + " gnu general public license " + FILL, "Licensed under the Apache License, Version 2.0.",
         "This work is licensed under the GNU General Public License, version 3.", "all rights are reserved", "mit license " * 100, "all rights"]


def plain(text):
    words = re.findall(WORD, (text or "").lower())
    places, labels = [], set()
    for t in licenses.PHRASES:
        w = t.text.split()
        at = [i for i in range(len(words)) if words[i:i + len(w)] == w]
        places += at
        labels |= {t.label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels)


def plain_notices(text, containment=0.8):
    words = re.findall(WORD, (text or "").lower())
    length = licenses.BLOCK_WORDS + max(len(t.text.split()) for t in licenses.PHRASES + licenses.NOTICES) - 1
    blocks = [set(words[i:i + length]) for i in range(0, len(words), licenses.BLOCK_WORDS)]
    return {t.label for t in licenses.NOTICES for b in blocks if len(b & set(t.text.split())) >= containment * len(set(t.text.split()))}


def test_phrases_and_notices(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, label int")
    found = licenses.scan_licenses(docs, ["doc_id", "text", "label"]).collect()
    assert len(found) == 2 * len(TEXTS)
    for r in found:
        x = r.licenses
        assert (x.n_words, x.n_places, x.first_word, x.last_word, x.phrase_labels) == plain(r.text), r.text
        assert set(x.labels) == plain_notices(r.text) | set(x.phrase_labels), r.text
        assert 0 <= x.score <= 1 and (x.score > 0) == bool(x.labels)
    assert licenses.scan_licenses(docs.limit(0), ["doc_id"]).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "mit license")], "doc_id long, text string")
    plan = licenses.scan_licenses(docs, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_a_kept_column_of_the_same_name_is_replaced(spark):
    docs = spark.createDataFrame([(1, "under the MIT license", "old")], "doc_id long, text string, licenses string")
    found = licenses.scan_licenses(docs, docs.columns)
    assert found.columns == ["doc_id", "text", "licenses"] and found.first().licenses.labels == ["mit"]
