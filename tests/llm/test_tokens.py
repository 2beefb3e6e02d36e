"""Piece ids, decoding and prefix counts against the library itself."""

from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from postlens.llm import pieces, token_budget

TEXTS = ["", None, " ", "   ", "a", " a  b ", "word.\nNext line\t tab", "▁marked▁ text ▁", "naïve café ﬁne Ａ 漢字 🙂", "<s> </s> <unk>",
         "x" * 3000, "the same words the same words " * 400, "\x00\x07 control", "end "]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece_ids string")


def test_ids_and_decoded_text_equal_the_librarys(docs, model, library):
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        expected = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.piece_ids, "<u4").tolist() == expected, r.text
        assert r.decoded == library.decode(expected), r.text


def test_round_trip_in_one_step(docs, model, library):
    for r in pieces.round_trip_pieces(docs, model, into="piece_ids").collect():
        expected = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.piece_ids.ids, "<u4").tolist() == expected
        assert r.piece_ids.decoded_sha256 == sha256(library.decode(expected).encode()).hexdigest()


def test_whole_corpus_equals_the_librarys(spark, sf001, model, library):
    for r in pieces.encode_pieces(spark.read.parquet(f"{sf001}/documents.parquet"), model, begin=False, end=False).collect():
        assert np.frombuffer(r.piece_ids, "<u4").tolist() == library.encode(r.text)


def test_table_starts_over_when_full(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_WORDS", 3)
    table = pieces.PieceTable(model)
    for text in ("one two three four five", "six one two", "two two"):
        assert np.frombuffer(table.encode(text), "<u4").tolist() == library.encode(text)


@pytest.mark.parametrize("text", [t for t in TEXTS if t and len(t) < 100] + ["some ordinary words, and a few more."])
def test_every_prefix_count_and_every_budget(model, library, text):
    counts = token_budget.PrefixCounts(pieces.piece_table(model), text)
    exact = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
    assert [counts.at(i) for i in range(len(text) + 1)] == exact
    for budget in range(exact[-1] + 2):
        assert counts.longest(budget) == max(i for i, n in enumerate(exact) if n <= budget)


def test_a_text_without_spaces_is_counted_in_one_pass(model, library):
    text = "".join(chr(0x4e00 + i * i % 20_000) for i in range(5000)) + "Zm9vYmFyYmF6" * 500
    table = pieces.PieceTable(model)
    for budget in (1, 700, 4096, 12_000):
        fit = token_budget.PrefixCounts(table, text).longest(budget)
        assert len(library.encode(text[:fit])) <= budget < min(len(library.encode(text[:fit + i])) for i in range(1, 20))
    assert len(table.ids) == 1


def test_counts_inside_words_without_merge_ranks(model, library, monkeypatch):
    table = pieces.PieceTable(model)
    monkeypatch.setattr(token_budget.piece_joins(table), "by_merges", False)
    text = "unbelievable 漢字かな"
    counts = token_budget.PrefixCounts(table, text)
    assert [counts.at(i) for i in range(len(text) + 1)] == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
    assert counts.longest(5) == max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 5)


def test_table_is_bounded_in_characters(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_CHARS", 1000)
    table = pieces.PieceTable(model)
    for i in range(10):
        text = chr(0x4e00 + i) * 400
        assert np.frombuffer(table.encode(text), "<u4").tolist() == library.encode(text)
        assert sum(map(len, table.ids)) <= 1000


def test_counts_of_a_table(docs, model, library):
    for r in token_budget.count_tokens(docs, model, budget=50).collect():
        assert r.tokens.n_tokens == len(library.encode(r.text or ""))
        assert len(library.encode((r.text or "")[:r.tokens.fit_chars])) <= 50
    assert token_budget.count_tokens(docs.limit(0), model).count() == 0
    last = {r.doc_id: r.prefixes for r in token_budget.prefix_counts(docs, model).collect()}
    assert last[0].counts == [0] and last[4].ends == [0, 1]
