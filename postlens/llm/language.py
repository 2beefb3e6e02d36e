"""Language identification from words, falling back to character n-grams.

A word seen in training scores by its log frequency in each language.  An unseen
word is scored by its longest known character n-grams: those of four characters if
any is known, else of three, two or one.  A text's scores are the sums over its
words.  Words and n-grams are counted with Spark over a bounded training sample,
which bounds the model too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_GRAM = 4
UNDETERMINED = "und"
# Letters with their marks, as vowels are written in many scripts; Spark and Python read it alike.
WORD = r"\p{L}[\p{L}\p{M}]*"
WORDS = regex.compile(WORD)
MAX_REMEMBERED = 200_000


@dataclass
class LanguageModel:
    """Log frequencies: ``table[row]`` has one for each of ``languages``; words and n-grams name rows."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    unseen: dict[str, np.ndarray] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"unseen": {}}

    def backed_off(self, word: str) -> np.ndarray:
        """Scores of an unseen word: the mean over its longest known n-grams, zero without any."""
        marked = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            rows = [r for i in range(len(marked) - n + 1) if (r := self.grams.get(marked[i:i + n])) is not None]
            if rows:
                return self.table[rows].mean(0)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the likelihood per word, from 0 to 1.

        A text that is null or has no letter is ``und`` with score 0, and so is
        every text if nothing was learned.  Ties go to the first language by name.
        """
        words = WORDS.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows = [r for w in words if (r := self.words.get(w)) is not None]
        total = self.table[rows].sum(0, dtype=np.float64)
        for w in words if len(rows) < len(words) else ():
            if w not in self.words:
                scores = self.unseen.get(w)
                if scores is None:
                    if len(self.unseen) >= MAX_REMEMBERED:
                        self.unseen.clear()
                    scores = self.unseen[w] = self.backed_off(w)
                total += scores
        share = np.exp((total - total.max()) / len(words))
        best = int(total.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _log_frequencies(counts: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The terms of (term, lang, n) rows, and a row of log frequencies by language for each."""
    rows = counts.select("term", "lang", "n").orderBy("term").toArrow().combine_chunks()
    terms = rows["term"].combine_chunks().dictionary_encode()
    table = np.full((len(terms.dictionary), len(languages)), 0.5)
    table[terms.indices.to_numpy(), pc.index_in(rows["lang"], pa.array(languages)).to_numpy()] += rows["n"].to_numpy()
    return terms.dictionary.to_pylist(), np.log(table / table.sum(0)).astype(np.float32)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 3_000) -> LanguageModel:
    """Learn from about ``docs_per_language`` different texts of each language, picked by their hash.

    Copies of a text count once.  Rows without text or language are left out.  An empty table gives a model
    that calls every text ``und``.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    texts = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
             .groupBy("lang", "term").agg(F.count("*").alias("n")).cache())
    marked = F.concat(F.lit(" "), "term", F.lit(" "))
    sizes_of_grams = F.array(*(F.lit(n) for n in range(1, LONGEST_GRAM + 1)))
    grams = F.flatten(F.transform(sizes_of_grams, lambda n: F.when(
        F.length(marked) >= n, F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: F.substring(marked, i, n)))
        .otherwise(F.array().cast("array<string>"))))
    counted = words.select("lang", "n", F.explode(grams).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n"))
    names, table = _log_frequencies(words, languages)
    gram_names, gram_table = _log_frequencies(counted, languages)
    words.unpersist()
    return LanguageModel(languages, {w: i for i, w in enumerate(names)}, {g: len(names) + i for i, g in enumerate(gram_names)},
                         np.concatenate((table, gram_table)))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct ``into``: ``lang`` and ``score`` of each whole text, from its text alone.

    Rows, repeated ones too, and other columns stay; an existing column named ``into`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [shared.value.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return docs.withColumn(into, identify(F.col(text)))
