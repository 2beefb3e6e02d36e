"""Benchmark passages against a plain search."""

import re

from pyspark.sql import functions as F

from postlens.llm import decontaminate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS = [(1, "One two three, four five six seven eight nine ten eleven"), (2, "tiny item"), (2, "tiny item"), (3, None), (4, "..."),
         (None, "nameless but matched"), (10, "a a a a a a a a a a a a")]
DOCS = ["so: ONE two three four five six seven eight nine TEN. end", "two three four five six seven eight nine ten eleven; one two",
        "tiny, Item and tiny item", None, "", "é tiny itemé", "a " * 30, "nameless but matched", "one two three four five", "clean words only"]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain(text, items, size=10):
    words, hit, ids = re.findall(WORD, lower(text)), set(), set()
    for item, item_text in items:
        w = re.findall(WORD, lower(item_text))
        n = min(size, len(w))
        for i in range(len(words) - n + 1 if n else 0):
            if any(words[i:i + n] == w[j:j + n] for j in range(len(w) - n + 1)):
                hit |= set(range(i, i + n))
                ids |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(ids)


def tables(spark):
    docs = spark.createDataFrame(list(enumerate(DOCS)), "doc_id long, text string").withColumn("item_id", F.lit("kept"))
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def test_hits_equal_a_plain_search(spark, monkeypatch):
    docs, items = tables(spark)
    for pass_bytes in (8_000_000, 40):  # one pass, and several
        monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
        for r in decontaminate.find_benchmark(docs, items).collect():
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == plain(r.text, ITEMS), r.text


def test_removal_leaves_the_rest(spark):
    docs, items = tables(spark)
    found = decontaminate.find_benchmark(docs, items)
    left = {r.doc_id: r.t for r in found.select("doc_id", decontaminate.without_spans(F.col("text"), F.col("found.spans")).alias("t")).collect()}
    assert left[0] == "so: . end" and left[2] == " and " and left[3] is None and left[4] == "" and left[9] == DOCS[9]
    assert left[1] == "; one two" and left[5] == DOCS[5]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert decontaminate.find_benchmark(docs.limit(0), items).count() == 0
    assert decontaminate.find_benchmark(docs, items.limit(0)).where("found.n_hit > 0").count() == 0
