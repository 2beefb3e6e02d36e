"""Every column of the corpus jobs against plain Python, on small tables made up for this test."""

import hashlib
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash

from postlens.llm import pieces, queries

LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
VOCABULARY = ["tree", "River", "STONE", "wind", "Öl", "naïve", "漢字", "cloud9", "it's", "a-b", "moss", "fern", "lake", "dune"]


def made_up_texts():
    rnd = random.Random(4)
    words = lambda n: " ".join(rnd.choice(VOCABULARY) + rnd.choice(["", "", "", ",", "."]) for _ in range(n))
    passage, item = words(60), words(25)
    texts = [words(rnd.randrange(1, 80)) for _ in range(60)]
    texts += [passage, passage, passage + " end", passage.upper(), words(9) + " " + item + " " + words(9), item[: len(item) // 2]]
    texts += ["Under the MIT License, or the GNU General\nPublic License.", "cc by cc by", "Apache  License apache", "short item here"]
    texts += [None, None, "", " \t\n", "½ ²", "\x00 odd \x7f", "  two  blanks ▁ mark ", "é \U0001f600", "<s> </s> <unk>", "x" * 5_000, words(4_000)]
    items = [("i2", item), ("i10", "Short ITEM"), ("i3", item), (None, words(12)), ("i4", None), ("i5", "?!"), ("i6", words(12))]
    return texts, items


@pytest.fixture(scope="module")
def made_up(tmp_path_factory):
    """The folder of the tables and the texts by document."""
    folder, rnd = tmp_path_factory.mktemp("corpus"), np.random.default_rng(4)
    texts, items = made_up_texts()
    docs = {i * 3 + 1: t for i, t in enumerate(texts)}
    pd.DataFrame({"doc_id": docs.keys(), "text": docs.values(), "lang": ["en", "de", None, "fr"] * (len(docs) // 4) + ["en"] * (len(docs) % 4),
                  "source": "made/up", "n_chars": [len(t or "") for t in docs.values()]}).to_parquet(f"{folder}/documents.parquet")
    pd.DataFrame(items, columns=["item_id", "text"]).to_parquet(f"{folder}/benchmark.parquet")
    pd.DataFrame({"doc_id": docs.keys(), "quality": rnd.integers(0, 2, len(docs)), "toxic": rnd.integers(0, 2, len(docs))}).to_parquet(
        f"{folder}/labels.parquet")
    return str(folder), docs


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rows(found):
    result = {r.doc_id: r.asDict() for r in found.collect()}
    return result, found.columns


def test_pieces_and_token_counts(spark, made_up):
    folder, docs = made_up
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    round_trip, names = rows(queries.piece_round_trip(spark, folder))
    counts, count_names = rows(queries.token_counts(spark, folder))
    assert names[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert count_names[:4] == ["doc_id", "n_bytes", "n_tokens", "over_limit"] and len(round_trip) == len(counts) == len(docs)
    for doc, text in docs.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(b).hexdigest() for b in (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode())]
        assert list(round_trip[doc].values())[:4] == [doc, len(ids), *digests], text
        assert list(counts[doc].values())[:4] == [doc, len((text or "").encode()), len(ids) - 2, len(ids) - 2 > 4096], text


def test_license_notices(spark, made_up):
    folder, docs = made_up
    found, names = rows(queries.license_notices(spark, folder))
    assert names[:8] == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for doc, text in docs.items():
        words = re.findall(LETTERS, lower(text))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        got = found[doc]
        assert list(got.values())[:6] == [doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels)]
        assert set(labels) <= set(got["labels"].split(",")) and 0 <= got["score"] <= 1


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    bits = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))


def test_near_duplicate_groups(spark, made_up):
    folder, docs = made_up
    prints, group = {doc: fingerprint(text) for doc, text in docs.items()}, {doc: doc for doc in docs}
    for _ in docs:
        smallest = {a: min(group[b] for b in docs if (prints[a] ^ prints[b]).bit_count() <= 4) for a in docs}
        if smallest == group:
            break
        group = smallest
    found, names = rows(queries.near_duplicate_groups(spark, folder))
    assert names[:3] == ["doc_id", "fingerprint", "component_id"] and len(set(group.values())) < len(docs)
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in found.items()} == {d: (f"{prints[d]:016x}", group[d]) for d in docs}


def test_benchmark_overlap(spark, made_up):
    folder, docs = made_up
    windows = {}
    for item, text in made_up_texts()[1]:
        words = re.findall(LETTERS, lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    found, names = rows(queries.benchmark_overlap(spark, folder))
    assert names[:6] == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    for doc, text in docs.items():
        words, hit, items = re.findall(LETTERS, lower(text)), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= owners
        items.discard(None)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert list(found[doc].values())[:6] == [doc, len(words), len(hit), len(items), digest, bool(hit)], text


def test_learned_scores(spark, made_up):
    folder, docs = made_up
    languages, names = rows(queries.text_language(spark, folder))
    toxic, toxic_names = rows(queries.text_toxicity(spark, folder))
    grades, _ = rows(queries.text_quality(spark, folder))
    assert names[:4] == ["doc_id", "held_out", "lang_pred", "score"] and toxic_names[:4] == ["doc_id", "held_out", "score", "predicted"]
    assert len(languages) == len(toxic) == len(grades) == len(docs)
    for doc, text in docs.items():
        remainder = zlib.crc32(str(doc).encode())
        found, judged, graded = languages[doc], toxic[doc], grades[doc]
        assert found["held_out"] == (remainder % 4 == 2) and judged["held_out"] == (remainder % 5 == 0)
        assert (found["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")), text
        assert 0 <= found["score"] <= 1 and 0 <= judged["score"] <= 1 and judged["predicted"] == (judged["score"] >= 0.5)
        # The expected grade is the sum of the chances to reach each grade above the lowest.
        assert graded["expected_grade"] == pytest.approx(graded["p_sound"] + graded["p_clean"], abs=1e-5)
        assert 0 <= graded["p_clean"] <= graded["p_sound"] <= 1
