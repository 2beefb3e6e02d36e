"""Frequent phrases of a corpus and how strongly their words belong together.

Texts are cut into chunks by prefix-free parsing: a word whose letters meet a condition
starts a new chunk, so the same passage is cut alike wherever it stands.  Each chunk also
holds the first words of the next one, and a phrase is counted only in the chunk where it
starts.  The distinct chunks with their frequencies form a dictionary; phrases are counted
inside it, weighted, so a passage with thousands of copies is read once.

Rare phrases are most of a corpus.  Pairs of words are therefore counted by hash first.  A
filter of fixed size remembers the pairs that may be frequent enough, and only phrases made
of those are counted by their text.  The filter only ever lets too many phrases through,
so the counts are exact; a corpus that fills it costs more work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.operators.ranking import materialise

# ASCII letters in lower case; what ends a piece of text becomes a byte that UTF-8 never has.
STOP = b"\xff"
FOLD = bytes(255 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else 32 if c == 9 else c for c in range(256))
CHUNK_WORDS = 16  # a chunk's mean length: one of so many different words starts a new one
WINDOW_TOKENS = 1_000_000
FILTER_BITS = 1 << 26
PARTS = 64  # parts that the rows asking for one phrase's count are dealt into
UNKNOWN_LANGUAGE = "und"


def parse_text(text: bytes, longest: int) -> list[tuple[int, int, bytes]]:
    """A text's chunks, each with its number of own tokens and of words among them.

    Tokens are words and stops, joined by single spaces; those after a chunk's own ones
    overlap the next chunk.
    """
    words = text.translate(FOLD).replace(STOP, b" \xff ").split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    letters = np.frombuffer(joined, np.uint8)
    stops = np.concatenate(([0], np.cumsum(letters[starts] == STOP[0])))
    sums = np.concatenate(([0], np.cumsum(letters, dtype=np.int64)))
    first = np.flatnonzero(((sums[ends] - sums[starts]) * 2_654_435_761 >> 16) % CHUNK_WORDS == 0)
    first = first if len(first) and first[0] == 0 else np.concatenate(([0], first))
    own = np.diff(np.append(first, len(words)))
    last = np.minimum(first + own + longest - 1, len(words)) - 1
    n_words = own - (stops[first + own] - stops[first])
    return [(n, w, joined[a:b]) for n, w, a, b in zip(own.tolist(), n_words.tolist(), starts[first].tolist(), ends[last].tolist())]


def parse_corpus(docs: DataFrame, longest: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """The distinct chunks of each language: lang, own (tokens), words, chunk, and n, how often it occurs."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse_text(t.as_py() or b"", longest) for t in batch["text"]]
            lang_of = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(lang_of), *(pa.array([c[i] for x in found for c in x], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.binary())))],
                ["lang", "own", "words", "chunk"])

    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                       F.col(text).cast("binary").alias("text"))
    chunks = rows.mapInArrow(parse, "lang string, own int, words int, chunk binary")
    return chunks.groupBy("lang", "own", "words", "chunk").agg(F.count("*").alias("n"))


class _Tokens:
    """The words of many chunks in a row, a stop between chunks.

    ``ids`` numbers the distinct words from 1, and stops are 0; ``own`` tells which
    tokens belong to their chunk, and ``n`` how often it occurs.
    """

    def __init__(self, batch: pa.RecordBatch):
        chunks = batch["chunk"].to_pylist()
        tokens = b" \xff ".join(chunks).split(b" ")
        numbers = {STOP: 0}
        self.ids = np.fromiter((numbers.setdefault(t, len(numbers)) for t in tokens), np.int64, len(tokens))
        self.words = list(numbers)
        sizes = np.array([c.count(b" ") + 2 for c in chunks])  # with the stop that follows
        chunk = np.repeat(np.arange(len(chunks)), sizes)[:len(tokens)]
        place = np.arange(len(tokens)) - (np.cumsum(sizes) - sizes)[chunk]
        self.own = (place < batch["own"].to_numpy()[chunk]) & (self.ids > 0)
        self.n = batch["n"].to_numpy()[chunk]
        self.languages = batch["lang"].dictionary_encode()
        self.lang = self.languages.indices.to_numpy().astype(np.int64)[chunk]

    def pair_hashes(self) -> np.ndarray:
        """A hash of each word with the next one and the language; 0 beside stops."""
        words = np.fromiter(map(xxh64_intdigest, self.words), np.uint64, len(self.words))[self.ids]
        langs = np.fromiter((xxh64_intdigest(x, 1) for x in self.languages.dictionary.to_pylist()), np.uint64)
        mixed = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + (words[1:] ^ langs[self.lang[:-1]])
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = np.append(mixed ^ mixed >> np.uint64(32) | np.uint64(1), np.uint64(0))
        return np.where((self.ids > 0) & (np.append(self.ids[1:], 0) > 0), mixed, np.uint64(0))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    """Chunks by about ``WINDOW_TOKENS`` words."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 2_000):
            part = batch.slice(at, 2_000)
            held.append(part)
            size += part["own"].to_numpy().sum()
            if size >= WINDOW_TOKENS:
                yield _Tokens(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held, size = [], 0
    if size:
        yield _Tokens(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def frequent_pairs(chunks: DataFrame, least: int) -> np.ndarray:
    """``FILTER_BITS`` bits, lowest first in each byte: those at the hash of a pair that may occur ``least`` times are set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _windows(batches):
            pairs = tokens.pair_hashes()
            counted = tokens.own & (pairs > 0)
            found, at = np.unique(pairs[counted], return_inverse=True)
            n = np.bincount(at, tokens.n[counted], minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["pair", "n"])

    counts = chunks.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.pmod("pair", F.lit(FILTER_BITS))
    bits = (counts.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pair, {FILTER_BITS}) % 64 as int))")).alias("bits")).toArrow())
    known = np.zeros(FILTER_BITS // 64, np.int64)
    known[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return known.astype("<i8").view(np.uint8)


def count_phrases(chunks: DataFrame, longest: int, least: int) -> DataFrame:
    """Phrases of up to ``longest`` words with ``least`` occurrences or more: lang, phrase, size and n."""
    shared = chunks.sparkSession.sparkContext.broadcast(frequent_pairs(chunks, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _windows(batches):
            place = tokens.pair_hashes().view(np.int64) % FILTER_BITS
            frequent = (shared.value[place >> 3] >> (place & 7) & 1).astype(bool)
            frequent &= (tokens.ids > 0) & (np.append(tokens.ids[1:], 0) > 0)
            names = np.unique(tokens.lang * len(tokens.words) + tokens.ids, return_inverse=True)[1]
            key, whole = names, tokens.ids > 0
            for size in range(1, longest + 1):
                if size > 1:  # a phrase goes on where all its pairs may be frequent
                    whole = whole & np.append(frequent[size - 2:], np.zeros(size - 2, bool))
                    key = key * (names.max() + 1) + np.append(names[size - 1:], np.zeros(size - 1, np.int64))
                    key = np.unique(np.where(whole, key, -1), return_inverse=True)[1]
                at = np.flatnonzero(whole & tokens.own)
                _, first, of = np.unique(key[at], return_index=True, return_inverse=True)
                n = np.bincount(of, tokens.n[at], minlength=len(first)).astype(np.int64)
                first = at[first]
                texts = [b" ".join([tokens.words[i] for i in ids]) for ids in
                         np.stack([tokens.ids[first + i] for i in range(size)], 1).tolist()] if len(first) else []
                yield pa.RecordBatch.from_arrays(
                    [tokens.languages.dictionary.take(pa.array(tokens.lang[first])), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(first), size, np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"])

    counts = chunks.mapInArrow(count, "lang string, phrase string, size int, n bigint")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2_000, covered: int = 50,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words within a piece between stops, in lower case (A-Z
    only), and occurs ``a`` >= ``least`` times.  Cut after its first k words, its parts
    occur ``l`` and ``r`` times and it scores floor(1000000 a a / (l r)); the cut with the
    lowest score counts, ties to the smallest k.  Phrases that stand inside a longer one
    with at least ``covered`` percent of their occurrences are left out.  Ranks go by score,
    occurrences and text; each language has its first ``top``.  ``n`` counts all its words.

    A null text is empty, a null language is 'und'; repeated rows count each time.  Other
    columns are not read.
    """
    chunks = materialise(parse_corpus(docs, longest, text, lang), "chunks")
    counts = materialise(count_phrases(chunks, longest, least), "phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1")

    def part(first, size):
        return F.array_join(F.slice(words, first, size), " ")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(
        F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: part(i, s))))
    covering = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
                .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (phrases.join(covering, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True))))

    # Common words are asked for by a great many phrases: those are dealt into parts, and the count goes to each.
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part"),
                       F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
                           k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")))).alias("cut")
                       ).select("lang", "phrase", "a", "part", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        asked = cuts.select("lang", F.col(side).alias("phrase"), "part").distinct()
        known = asked.join(counts.select("lang", "phrase", F.col("n").alias(name)), ["lang", "phrase"])
        cuts = cuts.join(known.withColumnRenamed("phrase", side), ["lang", side, "part"])
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * cast(1000000 as decimal(7,0)))"
                                           " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
