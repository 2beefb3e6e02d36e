"""Find licence notices in documents by an exact set-similarity join.

Known notices are templates.  A document is cut into blocks of words, and a block
matches a template if it contains at least a given share of the template's distinct
words.  To find every such pair without comparing them all, the templates' words are
ordered from the rarest in the corpus to the most common.  If a block holds ``t`` of a
template's words, then it holds one of the template's rarest ``size - t + 1``.  Blocks
are joined with the templates on these words only.  Blocks with too few template words,
and pairs that lie too late in both orders to reach ``t``, are dropped before the
shared words are counted.

Templates marked ``exact`` are phrases: a matching block then counts the places where
the phrase's words stand one after the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII characters other than letters and digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_WORDS = 32


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    exact: bool = False


PHRASES = [
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
]
NOTICES = [
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("all-rights-reserved", "all rights reserved"),
]


def _array(values: list, kind: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def scan_licenses(docs: DataFrame, keep: list[str], templates: list[Template] = PHRASES + NOTICES,
                  containment: float = 0.8, text: str = "text", into: str = "licenses") -> DataFrame:
    """For each document its columns ``keep`` and the struct ``into``.

    Fields: n_words; n_places, first_word and last_word of the exact phrases (words from
    0, null without a place); phrase_labels and labels, sorted and distinct; score, the
    highest containment of any template found (0 to 1, 0 without one).

    Every input row gives one row, repeated rows too.  Null texts count as empty.  The
    text is lower-cased; words are runs of letters, digits and non-ASCII characters.
    A kept column named ``into`` is replaced.
    """
    keep = [name for name in keep if name.lower() != into.lower()]
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")
    texts = [t.text.split() for t in templates]
    vocabulary = sorted({w for t in texts for w in t})
    seen = docs.select(F.explode(F.array_intersect(words, _array(vocabulary, "string"))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in seen.collect()}  # one row for each template word at most
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    ranks = [sorted(order.index(w) + 1 for w in set(t)) for t in texts]
    needed = [len(r) if t.exact else ceil(containment * len(r)) for t, r in zip(templates, ranks)]

    prefixes = [F.struct(F.lit(rank).alias("rank"), F.lit(i).alias("place"), F.lit(need).alias("need"),
                         _array(r, "int").alias("ranks"), F.lit(t.label).alias("label"), F.lit(t.exact).alias("exact"),
                         _array(w, "string").alias("phrase"))
                for t, w, r, need in zip(templates, texts, ranks, needed) for i, rank in enumerate(r[:len(r) - need + 1])]
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    rarest = _array(sorted({order[rank - 1] for r, need in zip(ranks, needed) for rank in r[:len(r) - need + 1]}), "string")

    # Blocks overlap by the longest template, so that no notice is cut; each place belongs to the block it starts in.
    length = BLOCK_WORDS + max(map(len, texts)) - 1
    rows = docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*keep).alias("row"), words.alias("words"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_WORDS))
    blocks = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, F.lit(length)).alias("words")))
    blocks = F.filter(blocks, lambda b: F.arrays_overlap(b["words"], rarest))
    rows = rows.select("id", "row", F.size("words").cast("long").alias("n_words"),
                       F.explode_outer(F.when(F.arrays_overlap("words", rarest), blocks)).alias("block"))
    known = F.transform(F.col("block.words"), lambda w: F.array_position(_array(order, "string"), w).cast("int"))
    rows = rows.withColumn("known", F.array_sort(F.array_distinct(F.filter(known, lambda r: r > 0))))
    rows = rows.select("*", F.posexplode_outer("known").alias("at", "word"))

    shared = F.array_intersect("known", "ranks")
    reachable = 1 + F.least(F.size("ranks") - F.col("place"), F.size("known") - F.col("at")) - 1
    pairs = rows.join(F.broadcast(prefixes), (F.col("word") == F.col("rank")) & (F.size("known") >= F.col("need"))
                      & (reachable >= F.col("need")), "left")
    # A pair meets at every rare word it shares; the first one stands for it.
    found = (F.size(shared) >= F.col("need")) & (F.array_min(shared) == F.col("word"))
    places = F.filter(F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1)),
                      lambda i: F.slice("block.words", i + 1, F.size("phrase")) == F.col("phrase"))
    places = F.when(found & F.col("exact"), F.transform(places, lambda i: (i + F.col("block.start")).cast("long")))
    pairs = pairs.select("id", "row", "n_words", "label", "exact", places.alias("places"),
                         F.when(found, F.size(shared) / F.size("ranks")).alias("share"))
    hit = F.col("share").isNotNull() & (~F.col("exact") | (F.size("places") > 0))
    out = pairs.groupBy("id").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("exact"), F.greatest(F.size("places"), F.lit(0)))), F.lit(0)).alias("n_places"),
        F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        F.sort_array(F.collect_set(F.when(hit & F.col("exact"), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(hit, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(hit, F.col("share"))), F.lit(0.0)).alias("score"))
    return out.select("row.*", F.struct("n_words", "n_places", "first_word", "last_word", "phrase_labels", "labels", "score").alias(into))
