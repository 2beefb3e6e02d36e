"""Toxicity of documents and the sentences that cause it, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, and nobody has said which
of them are toxic.  Each sentence gets a probability from its words; the document's is
the noisy-or of them, 1 - (1 - p1)(1 - p2)..., so one bad sentence is enough however
long the text.  Fitting that to document labels also teaches which sentences offend.

A word counts by itself and by its first letters, which stand for its stem: one insult
has many endings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6)
# Standard errors by which a feature's share of toxic documents must differ from the usual one.
LEAST_EVIDENCE = 4.0
MAX_REMEMBERED = 200_000
KIND = "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"


def word_features(word: str) -> list[str]:
    """A lower-case word and its first letters, the latter marked by a star."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


class ToxicityModel(dict):
    """The weight of every word met so far, from the weights of its features."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return weight

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that has a word."""
        found = []
        for m in SENTENCE.finditer(text or ""):
            words = set(WORD.findall(m.group().lower()))
            if words:
                z = self.bias + sum(map(self.__getitem__, words))
                found.append((m.start(), m.end(), 1 / (1 + np.exp(-min(max(z, -30.0), 30.0)))))
        return found


def noisy_or(scores: list[float]) -> float:
    """The probability that at least one of independent events happens; 0 without any."""
    return float(1 - np.prod(1 - np.array(scores, np.float64)))


def fit_noisy_or(texts: list[str | None], toxic: np.ndarray, turns: int = 300, rate: float = 0.2,
                 penalty: float = 1e-5) -> ToxicityModel:
    """Maximum likelihood of the document labels by Adam.

    Features whose documents are toxic about as often as others are left out first.
    """
    ids: dict[str, int] = {}
    word, sentence, document = [], [], []
    for d, text in enumerate(texts):
        for m in SENTENCE.finditer(text or ""):
            found = set(WORD.findall(m.group().lower()))
            if found:
                word += [ids.setdefault(w, len(ids)) for w in found]
                sentence += [len(document)] * len(found)
                document.append(d)
    rate_toxic = float(toxic.mean()) if len(toxic) else 0.0
    if not document or rate_toxic in (0.0, 1.0):
        return ToxicityModel({}, 30.0 if rate_toxic == 1.0 else -30.0)
    word, sentence, document = np.array(word), np.array(sentence), np.array(document)

    # Which features each word has, and in how many documents of each kind a feature stands.
    names: dict[str, int] = {}
    of_word = [[names.setdefault(f, len(names)) for f in word_features(w)] for w in ids]
    owner, feature = np.repeat(np.arange(len(ids)), [len(x) for x in of_word]), np.concatenate(of_word)
    first = np.concatenate(([0], np.cumsum([len(x) for x in of_word])))
    in_document = np.unique(document[sentence] * len(ids) + word)
    doc, w = np.divmod(in_document, len(ids))
    sizes = np.diff(first)[w]
    entry = np.repeat(first[w] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    doc, seen = np.divmod(np.unique(np.repeat(doc, sizes) * len(names) + feature[entry]), len(names))
    total = np.bincount(seen, minlength=len(names))
    bad = np.bincount(seen, toxic[doc], minlength=len(names))
    telling = np.abs(bad - total * rate_toxic) > LEAST_EVIDENCE * np.sqrt(total * rate_toxic * (1 - rate_toxic) + 1)

    column = np.cumsum(telling) - 1
    owner, feature = owner[telling[feature]], column[feature[telling[feature]]]
    used = np.isin(word, owner)
    word, sentence = word[used], sentence[used]
    x = np.append(np.zeros(telling.sum()), -4.0)  # feature weights, then the bias
    mean, square = np.zeros_like(x), np.zeros_like(x)
    label = toxic.astype(np.float64)
    for turn in range(1, turns + 1):
        weight = np.bincount(owner, x[feature], minlength=len(ids))
        z = np.clip(np.bincount(sentence, weight[word], minlength=len(document)) + x[-1], -30, 30)
        none = np.bincount(document, -np.logaddexp(0, z), minlength=len(texts))  # log P(no sentence is toxic)
        some = np.maximum(-np.expm1(none), 1e-9)
        pull = np.where(label == 1, np.exp(none) / some, -1.0)[document] / (1 + np.exp(-z))
        by_word = np.bincount(word, pull[sentence], minlength=len(ids))
        slope = np.append(np.bincount(feature, by_word[owner], minlength=len(x) - 1), pull.sum()) / len(texts)
        slope[:-1] -= penalty * x[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    kept = [name for name, i in names.items() if telling[i]]
    return ToxicityModel(dict(zip(kept, x[:-1].tolist())), float(x[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
                         text: str = "text", max_labelled: int = 6_000) -> ToxicityModel:
    """Fit to about ``max_labelled`` labelled documents, picked by a hash of their key.

    Labels without key or value are left out; a document labelled both ways counts as
    toxic.  Of rows that repeat a key, the smallest text counts.  Without labels of both
    kinds every text with words gets the only label there is, or 0.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("toxic")).where("key is not null and toxic is not null")
    share = max_labelled / max(1, known.count())
    picked = (known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
              .groupBy("key").agg(F.max("toxic").cast("int").alias("toxic")))
    # The picked labels are bounded by max_labelled, whatever the number of documents.
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
    sample = found.groupBy("key").agg(F.first("toxic").alias("toxic"), F.min("text").alias("text")).orderBy("key").toArrow()
    return fit_noisy_or(sample["text"].to_pylist(), sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.5, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the struct ``into``: the document's ``score`` and its offending ``sentences``.

    Sentences are listed from probability ``least`` on, by character, end excluded.
    Null texts and texts without words score 0.  Rows, repeated ones too, and other
    columns stay; an existing column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(KIND)
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])
        for batch in texts:
            rows = []
            for t in batch:
                found = shared.value.sentences(t.as_py())
                rows.append({"score": noisy_or([p for *_, p in found]),
                             "sentences": [{"start": a, "end": b, "score": p} for a, b, p in found if p >= least]})
            yield pa.array(rows, kind)

    return docs.withColumn(into, score.asNondeterministic()(F.col(text)))
