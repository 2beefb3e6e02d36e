"""SentencePiece encoding and decoding over a table of distinct marked words.

A SentencePiece model turns every space into a marker and, when no piece of its
vocabulary runs from a letter into a marker, no piece ever joins two marked
words.  Each distinct marked word (its markers and the characters up to the next
one) then has one segmentation wherever it stands.  Every worker keeps a table of
the marked words seen so far, segments each new one once with the library, and
joins the ids back by position.  The ids equal those of encoding the whole text.

The table is emptied when it reaches ``MAX_WORDS`` entries or ``MAX_CHARS``
characters, which costs repeated work but changes no result.  A model that rewrites text before segmenting it, or
whose pieces cross markers, is applied to whole texts instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
MAX_WORDS = 250_000
# In scripts without spaces a whole text is one word; a character takes up to 16 bytes with its ids.
MAX_CHARS = 4_000_000
# Characters that a rewriting model would change: spaces in a row, a tab, a ligature, a wide letter, an accent.
PROBE = "a  b\tc ﬁ Ａ é "


def read_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The bytes of a model file; by default ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceTable:
    """Packed ids (little-endian unsigned 32-bit) of each distinct marked word."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.vocab_size()))
        crossing = any(MARK in p.lstrip(MARK) for p in pieces)
        rewrites = self.library.normalize(PROBE) != MARK + PROBE.replace(" ", MARK)
        self.by_word = not crossing and not rewrites
        self.one_mark = self._pack([self.library.piece_to_id(MARK)])
        self.ids: dict[str, bytes] = {}
        self.n_chars = 0

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.asarray(ids, dtype="<u4").tobytes()

    def words(self, text: str) -> list[str]:
        """The marked words of a text, which the library starts with a marker of its own."""
        return re.findall(" +[^ ]*", " " + text.replace(MARK, " ")) if text else []

    def learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks; afterwards it holds all of ``words``."""
        new = {w for w in words if w not in self.ids}
        self.n_chars += sum(map(len, new))
        if len(self.ids) + len(new) > MAX_WORDS or self.n_chars > MAX_CHARS:
            self.ids.clear()
            new = words
            self.n_chars = sum(map(len, new))
        new = list(new)
        # The library adds the first marker again, except to an empty text.
        for word, ids in zip(new, self.library.encode([w[1:] for w in new], num_threads=1)):
            self.ids[word] = self._pack(ids) if len(word) > 1 else self.one_mark

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._pack(self.library.encode(text))
        words = self.words(text)
        self.learn(set(words))
        return b"".join(map(self.ids.__getitem__, words))

    def decode(self, packed: bytes) -> str:
        return self.library.decode(np.frombuffer(packed, dtype="<u4").tolist())


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """One table per worker process, kept from task to task."""
    return PieceTable(model)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids",
                  begin: bool = True, end: bool = True) -> DataFrame:
    """Add ``ids``: the whole text's piece ids, packed as little-endian unsigned 32-bit integers.

    Rows and other columns stay as they are; an existing column named ``ids`` is
    replaced.  A null text counts as empty and has only the begin and end ids.
    """

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model)
        first = table._pack([table.library.bos_id()]) if begin else b""
        last = table._pack([table.library.eos_id()]) if end else b""
        for batch in texts:
            yield pa.array((first + table.encode(t.as_py() or "") + last for t in batch), pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def decode_pieces(rows: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: what the library decodes from packed ids; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def decode(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model)
        for batch in packed:
            yield pa.array((table.decode(x.as_py() or b"") for x in batch), pa.string())

    return rows.withColumn(text, decode(F.col(ids)))


def round_trip_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces",
                      begin: bool = True, end: bool = True) -> DataFrame:
    """Add the struct ``into``: ``ids`` as from ``encode_pieces``, and ``decoded_sha256``, the
    digest (lower-case hex) of the UTF-8 text that the library decodes from them.

    Encoding and decoding share one worker and its table, and decoded texts stay there.
    Rows and other columns stay as they are; an existing column named ``into`` is replaced.
    """

    @F.arrow_udf("struct<ids:binary,decoded_sha256:string>")
    def round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model)
        first = table._pack([table.library.bos_id()]) if begin else b""
        last = table._pack([table.library.eos_id()]) if end else b""
        for batch in texts:
            ids = [first + table.encode(t.as_py() or "") + last for t in batch]
            digests = [sha256(table.decode(x).encode()).hexdigest() for x in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(digests, pa.string())], ["ids", "decoded_sha256"])

    return docs.withColumn(into, round_trip.asNondeterministic()(F.col(text)))
