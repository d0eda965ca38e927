"""Toxicity learned from document labels and located in sentences.

A document is a bag of sentences of which at least one must be toxic for the
document to be.  Each sentence gets a probability from its words; the document's
is their noisy-or.  Training sees labels of documents only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.tables import read_table

TOXIC_FROM = 0.7
#: At most about so many labelled documents of each class train the model.
SAMPLE = 5_000
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6)


def features(word: str) -> tuple[str, ...]:
    """A lower-case word and its first letters, so that unseen endings of a known stem count as well."""
    return word, *(f"{word[:n]}*" for n in _PREFIXES if len(word) >= n)


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct features.

    All sentences without such features count as one, so that long texts aren't suspect for their length.
    """

    bias: float
    weights: dict[str, float]

    def __post_init__(self) -> None:
        self._words: dict[str, tuple[str, ...]] = {}

    def _known(self, word: str) -> tuple[str, ...]:
        """Those features of ``word`` that have a weight; remembered for a bounded number of words."""
        if (found := self._words.get(word)) is None:
            if len(self._words) >= 200_000:
                self._words.clear()
            found = self._words[word] = tuple(f for f in features(word) if f in self.weights)
        return found

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """The probability that ``text`` is toxic, and the spans of its sentences that more likely are than not."""
        clean, spans = -math.log1p(math.exp(self.bias)), []
        for sentence in _SENTENCE.finditer(text or ""):
            # Lower case can change a text's length, so spans come from the text as it is.
            found = {f for word in _WORD.findall(sentence[0].lower()) for f in self._known(word)}
            if not found:
                continue
            odds = self.bias + sum(self.weights[f] for f in found)
            clean -= math.log1p(math.exp(min(odds, 500.0)))
            if odds > 0:
                spans.append(sentence.span())
        return -math.expm1(clean), spans


def _sentences(text: str | None) -> Iterator[set[str]]:
    """The distinct features of each sentence."""
    for sentence in _SENTENCE.finditer(text or ""):
        yield {f for word in _WORD.findall(sentence[0].lower()) for f in features(word)}


def train(texts: list[str | None], labels: list[int], least: int = 3, steps: int = 300) -> ToxicityModel:
    """Fit the noisy-or of sentence probabilities to document ``labels`` by gradient descent.

    Only features that occur in ``least`` toxic documents, and there at least
    three times as often as in others, get a weight.  Without documents of both
    classes the model gives every text a score near 0.
    """
    toxic = np.array(labels, bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(-12.0, {})
    # Features are drawn from the texts anew in each pass; together they would take many times the texts' memory.
    seen = Counter(f for t, label in zip(texts, toxic) if label for f in set().union(*_sentences(t)))
    seen = {f: n for f, n in seen.items() if n >= least}
    other = Counter(f for t, label in zip(texts, toxic) if not label for f in set().union(*_sentences(t)) if f in seen)
    ratio = toxic.sum() / (~toxic).sum()
    telling = [f for f, n in seen.items() if n >= 3 * ratio * (other[f] + 1)]
    number = {f: k for k, f in enumerate(sorted(telling))}
    # One row per sentence with such features; all other sentences of a document count as one with the bias alone.
    entries, owner = [], []
    for doc, text in enumerate(texts):
        for sentence in _sentences(text):
            if found := [number[f] for f in sentence if f in number]:
                entries += [(len(owner), f) for f in found]
                owner.append(doc)
    if not entries:
        return ToxicityModel(-12.0, {})
    row, column = np.array(entries).T
    owner = np.array(owner)
    balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    values = np.zeros(len(number) + 1)  # the last is the bias
    values[-1] = -6.0
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        odds = values[-1] + np.bincount(row, values[column], len(owner))
        clean = -np.bincount(owner, np.logaddexp(0, odds), len(texts)) - np.logaddexp(0, values[-1])
        clean = np.minimum(clean, -1e-9)
        # How the loss changes with the log-probability that a document is clean.
        pull = balance * np.where(toxic, np.exp(clean) / -np.expm1(clean), -1.0)
        sentence = -pull[owner] / (1 + np.exp(-odds))
        slope = np.append(np.bincount(column, sentence[row], len(number)), sentence.sum() - pull.sum() / (1 + np.exp(-values[-1])))
        slope[:-1] += 1e-5 * values[:-1]
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values -= 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(float(values[-1]), {f: float(values[k]) for f, k in number.items()})


def is_held_out() -> Column:
    """Whether a document is kept for testing: the checksum of its id leaves remainder 1 by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on labelled documents that aren't held out, on about ``sample`` of each class at most.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Null labels and null ids take no part.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out()).select("doc_id", "toxic").distinct()
    sizes = {toxic: n for toxic, n in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for toxic, n in sizes.items():
        share = F.when(F.col("toxic") == toxic, min(1.0, sample / n)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # The drawn ids number about two samples at most, so they go to the texts, which stay where they are.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toPandas()
    rows = rows.sort_values(["toxic", "text"])  # rows arrive in any order
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def score_column(spark: SparkSession, model: ToxicityModel):
    """A column function from text to ``score`` and ``spans`` (start and end of offending sentences)."""
    shared = spark.sparkContext.broadcast((model.bias, model.weights))  # as many features as the sample can hold

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(*shared.value)
        for texts in batches:
            found = [own.score(text) for text in texts]
            yield pd.DataFrame({
                "score": [s for s, _ in found],
                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found],
            })

    return score


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all their columns; null texts are kept."""
    score = score_column(docs.sparkSession, fit(docs, labels))
    rows = docs.select(F.struct("*").alias("row"), score("text").alias("found"))
    return rows.where(F.col("found.score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, whether it is predicted toxic, and where."""
    docs = read_table(spark, folder, "documents")
    score = score_column(spark, fit(docs, read_table(spark, folder, "labels")))
    rows = docs.select("doc_id", is_held_out().alias("held_out"), score("text").alias("found"))
    return rows.select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), F.col("found.spans").alias("offending"),
    )
