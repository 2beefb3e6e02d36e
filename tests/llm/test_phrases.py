"""Phrase mining against direct counts over whole texts."""

import random
import re
from collections import Counter

from postlens.llm.phrases import mine_phrases, parse_text

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, longest, least, top, covered=50):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i:i + n] for p, b in common.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * b >= covered * found[p[i:i + n]]}
        scored = []
        for p, a in common.items():
            if p not in inside:
                score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts():
    draw = random.Random(3)
    words = ["Alpha", "beta", "gamma,", "delta", "épée", "x", "日本", "omega.", "it", "is", "of\x85"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(1, 40))), draw.choice(["en", "fr", None])) for _ in range(120)]
    rows += [("the same passage stands in many places\tand stays the same. always", "en")] * 60
    rows += [("go " * 3_000, "en"), ("..;  !", "en"), ("", "fr"), (None, "fr"), (None, None), ("\x0b one\x0ctwo ", "de")]
    return rows


def test_phrases_equal_direct_counts(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, x, 1) for t, x in rows], "text string, lang string, n int").repartition(5)
    for longest, top in ((3, 2_000), (4, 7)):
        got = sorted(tuple(r) for r in mine_phrases(docs, longest, top=top).collect())
        assert got == direct(rows, longest, 10, top)


def test_no_rows_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_chunks_cover_each_word_once():
    text = " ".join(f"word{i}" for i in range(500)).encode()
    chunks = parse_text(text, 3)
    assert len(chunks) > 5
    assert b" ".join(b" ".join(c.split()[:own]) for own, _, c in chunks) == text
    assert sum(n for _, n, _ in chunks) == 500
