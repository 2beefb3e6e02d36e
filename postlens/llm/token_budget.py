"""Token counts of every prefix of a text, for budgets and truncation.

The count of a prefix follows from a shorter one: it is the count up to the last
marked word that the prefix holds in full, plus the tokens of the rest of the word
it cuts.  ``PrefixCounts`` stores the running counts of a text once; the count of
any prefix, and the longest prefix within a budget, are then read off it without
encoding the text again.  Inside a cut word, ``WordCounts`` goes on in the same way
from piece to piece, so a text without spaces takes one pass too.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.pieces import MARK, PieceTable, piece_table


# A character that no piece holds, so that nothing joins across it.
BARRIER = "\x00"


class PieceJoins:
    """Which pieces of a model can follow each other.

    ``by_merges`` tells whether the model merges pieces by rank and writes unknown
    characters as bytes.  Only then do neighbours decide a segmentation.
    """

    def __init__(self, table: PieceTable):
        self.library = library = table.library
        ids = [i for i in range(library.vocab_size())
               if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.pieces = {library.id_to_piece(i): i for i in ids}
        self.longest = max(map(len, self.pieces), default=1)
        # Merge ranks are whole numbers, and only the first is 0; pieces that are matched before any merge have 0 too.
        ranks = [library.get_score(i) for p, i in self.pieces.items() if len(p) > 1]
        self.before = library.encode(BARRIER)
        self.by_merges = (all(r == int(r) for r in ranks) and ranks.count(0) <= 1 and library.is_byte(self.before[-1])
                          and not any(BARRIER in p for p in self.pieces))
        self.follows = lru_cache(maxsize=100_000)(self._follows)

    def ids(self, piece: str) -> list[int]:
        """The ids of a piece, or of the bytes of a character that is none."""
        if piece in self.pieces:
            return [self.pieces[piece]]
        return [self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def _follows(self, left: str, right: str) -> bool:
        """Whether the joined text of two pieces is segmented into just these; ``left`` is empty at a word's start."""
        return self.library.encode(BARRIER + left + right) == self.before + (self.ids(left) if left else []) + self.ids(right)


@lru_cache(maxsize=1)
def piece_joins(table: PieceTable) -> PieceJoins:
    return PieceJoins(table)


class WordCounts:
    """Exact token counts of the prefixes of one marked word, counted as far as they are asked for.

    Merging by rank gives the only segmentation in which any two neighbours are also
    the segmentation of their joined text.  So the last piece of a prefix is the one
    that can follow the last piece of the rest, and the count is the rest's plus its
    own.  Under other models each prefix is encoded.
    """

    def __init__(self, joins: PieceJoins, word: str):
        self.joins, self.word = joins, word.replace(" ", MARK)
        self.counts, self.last = array("q", [0]), array("q", [0])

    def _count_next(self) -> None:
        end, joins = len(self.counts), self.joins
        if not joins.by_merges:
            # The library adds the first marker again, except to an empty text.
            self.counts.append(len(joins.library.encode(self.word[1:end])) if end > 1 else 1)
            return
        for start in range(end - 1, max(end - joins.longest, 0) - 1, -1):
            piece = self.word[start:end]
            if (len(piece) == 1 or piece in joins.pieces) and joins.follows(self.word[start - self.last[start]:start], piece):
                self.counts.append(self.counts[start] + len(joins.ids(piece)))
                self.last.append(end - start)
                return
        raise ValueError(f"no piece of the model ends the first {end} characters of a word")

    def at(self, n_chars: int) -> int:
        """Tokens of the first ``n_chars`` characters, the marker included."""
        while len(self.counts) <= n_chars:
            self._count_next()
        return self.counts[n_chars]

    def longest(self, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        found = 0
        for n in range(1, len(self.word) + 1):
            if self.at(n) <= budget:
                found = n
            elif self.joins.by_merges and n - found > self.joins.longest:
                break  # Every later prefix adds a piece to one that is over the budget.
        return found


class PrefixCounts:
    """Exact token counts of all prefixes of ``text``, without begin and end tokens.

    ``ends[k]`` is the number of characters in the first k marked words and
    ``counts[k]`` their tokens.  The marker that the library puts before a text is
    part of the first word and no character of the text.
    """

    def __init__(self, table: PieceTable, text: str):
        if not table.by_word:
            raise ValueError("this model's pieces cross word markers, so its prefix counts do not add up by word")
        self.table, self.text, self.cut = table, text, None
        words = table.words(text)
        table.learn(set(words))
        n = len(words)
        sizes = np.fromiter(map(len, map(table.ids.__getitem__, words)), np.int64, n) // 4
        self.counts = np.concatenate(([0], np.cumsum(sizes)))
        self.ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, n)) - 1))

    @property
    def total(self) -> int:
        return int(self.counts[-1])

    def _cut_word(self, k: int) -> WordCounts:
        """The counts inside marked word k (from 0), kept until another word is cut."""
        if self.cut is None or self.cut[0] != k:
            word = self.text[int(self.ends[k]):int(self.ends[k + 1])].replace(MARK, " ")
            self.cut = k, WordCounts(piece_joins(self.table), word if k else " " + word)
        return self.cut[1]

    def at(self, n_chars: int) -> int:
        """Tokens of the first ``n_chars`` characters."""
        n_chars = min(n_chars, len(self.text))
        if n_chars <= 0:
            return 0
        k = int(np.searchsorted(self.ends, n_chars, side="right")) - 1
        start = int(self.ends[k])
        return int(self.counts[k]) + (self._cut_word(k).at(n_chars - start + (k == 0)) if start < n_chars else 0)

    def longest(self, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        k = bisect_right(self.counts, budget) - 1
        if k < 0 or k == len(self.counts) - 1:
            return len(self.text) if k >= 0 else 0
        return int(self.ends[k]) + max(self._cut_word(k).longest(budget - int(self.counts[k])) - (k == 0), 0)


def count_tokens(docs: DataFrame, model: bytes, budget: int = 4096, text: str = "text",
                 into: str = "tokens") -> DataFrame:
    """Add the struct ``into``: n_tokens, and fit_chars of the longest prefix within ``budget``.

    Counts leave out begin and end tokens.  Rows and other columns stay as they
    are; an existing column named ``into`` is replaced.  A null text counts as
    empty: no tokens, no characters.
    """

    @F.arrow_udf("n_tokens bigint, fit_chars bigint")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model)
        for batch in texts:
            totals, fits = [], []
            for t in batch:
                counts = PrefixCounts(table, t.as_py() or "")
                totals.append(counts.total)
                fits.append(counts.longest(budget))
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fits, pa.int64())],
                                             ["n_tokens", "fit_chars"])

    return docs.withColumn(into, count(F.col(text)))


def prefix_counts(docs: DataFrame, model: bytes, text: str = "text", into: str = "prefixes") -> DataFrame:
    """Add the struct ``into``: arrays ``ends`` and ``counts`` of each text's running token counts.

    Element k tells how many characters and tokens the first k marked words have;
    a null text counts as empty and has the single element 0.
    """

    @F.arrow_udf("ends array<bigint>, counts array<bigint>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = piece_table(model)
        for batch in texts:
            found = [PrefixCounts(table, t.as_py() or "") for t in batch]
            kind = pa.list_(pa.int64())
            yield pa.StructArray.from_arrays([pa.array([c.ends for c in found], kind),
                                              pa.array([c.counts for c in found], kind)], ["ends", "counts"])

    return docs.withColumn(into, count(F.col(text)))
