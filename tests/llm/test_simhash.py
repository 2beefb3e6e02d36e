"""Fingerprints and groups against plain definitions."""

import random

import xxhash

from postlens.llm import simhash
from postlens.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(prints, max_bits):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return [root(i) for i in range(len(prints))]


def test_fingerprints(spark):
    texts = [None, "", " \n", "one", "One TWO three", "a b c d", "a b c d e " * 50, "É é\u00a0x\x0by z", "same same same same same same"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.fingerprint % 2**64 for r in simhash.add_fingerprints(rows).collect()}
    assert found == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_groups_are_all_that_links_connect(spark):
    rnd = random.Random(5)
    prints = [rnd.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # chains and crowds of near copies
        prints.append(prints[rnd.choice([0, 0, rnd.randrange(len(prints))])] ^ sum(1 << b for b in rnd.sample(range(64), rnd.choice([0, 2, 4, 5]))))
    rows = [(i, (p ^ 1 << 63) - (1 << 63)) for i, p in enumerate(prints)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(plain_groups(prints, 4)))


def test_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(None, 1), (7, 1), (7, 1), (9, 3), (None, -1)], "doc_id long, fingerprint long")
    found = sorted((r.fingerprint, r.component_id) for r in simhash.near_duplicates(rows).collect() if r.fingerprint > 0)
    assert found == [(1, 7), (1, 7), (1, 7), (3, 7)]
    assert [r.component_id for r in simhash.near_duplicates(rows).where("fingerprint < 0").collect()] == [None]
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(101)} | {200: 200, 201: 200}


def test_columns_with_clashing_names_stay(spark):
    rows = spark.createDataFrame([(7, 1, 5, "a"), (9, 3, 6, "b")], "doc_id long, fingerprint long, print long, component_id string")
    rows = rows.selectExpr("*", "print as low", "print as node", "print as part", "print as `group`")
    found = simhash.near_duplicates(rows).orderBy("doc_id").collect()
    assert [(r.doc_id, r.print, r.low, r.node, r.part, r.group, r.component_id) for r in found] == [(7, 5, 5, 5, 5, 5, 7), (9, 6, 6, 6, 6, 6, 7)]
