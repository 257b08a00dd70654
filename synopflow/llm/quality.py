"""Text quality scored with supervised subword embeddings.

A text is the average of learned vectors of its hashed word and character n-grams,
and a softmax layer turns the average into class probabilities. Vectors and layer are
trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
DIMENSIONS = 8
CHAR_NGRAM = 3
STEPS = 400
BATCH = 32
LEARNING_RATE = 0.3
# Labelled documents that training reads at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 3_000
# Longer words seldom repeat, so the cache doesn't keep them.
CACHED_WORDS, CACHED_WORD_CHARS = 500_000, 40
# Written for a word that repeats the one before it, so repetition is one n-gram.
DITTO = '"'


def word_features(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams, with its ends marked."""
    marked = f"<{word}>"
    grams = [marked, *(marked[k:k + CHAR_NGRAM] for k in range(len(marked) - CHAR_NGRAM + 1))]
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams]


def words_of(text: str | None) -> list[str]:
    """Words between white space, a word equal to the one before it as a ditto mark."""
    words = (text or "").split()
    return [DITTO if a == b else a for a, b in zip(words, [None, *words])]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of its n-grams that each has."""
    words, counts = np.unique(np.array(words_of(text), dtype=object).astype(str), return_counts=True) if text else ([], [])
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0)
    features = [word_features(w) for w in words]
    weights = np.repeat(counts, [len(f) for f in features])
    buckets, place = np.unique(np.concatenate(features), return_inverse=True)
    shares = np.bincount(place, weights)
    return buckets, shares / shares.sum()


class SubwordClassifier:
    """Embeddings of n-gram buckets and a softmax layer for the labels 0 and 1."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
        self.layer = np.zeros((DIMENSIONS, 2))
        self.bias = np.zeros(2)
        self.rng = rng

    def fit(self, features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> SubwordClassifier:
        """Train on texts' features; with no text or one class alone, scores stay at its share."""
        if not len(labels):
            return self
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = np.log([1 - share, share])
        order = np.concatenate([self.rng.permutation(len(labels)) for _ in range(-(-STEPS * BATCH // len(labels)))])
        for step in range(STEPS):
            chosen = order[step * BATCH:(step + 1) * BATCH]
            rate = LEARNING_RATE * (1 - step / STEPS)
            buckets = np.concatenate([features[k][0] for k in chosen])
            shares = np.concatenate([features[k][1] for k in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(features[k][0]) for k in chosen])
            weighted = self.vectors[buckets] * shares[:, None]
            means = np.stack([np.bincount(owner, column, len(chosen)) for column in weighted.T], 1)
            logits = means @ self.layer + self.bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            error = chances - np.eye(2)[labels[chosen]]
            to_vectors = error @ self.layer.T
            self.layer -= rate * means.T @ error
            self.bias -= rate * error.mean(0)
            # Averages spread a step over all n-grams of a text; the factor keeps their vectors moving.
            np.add.at(self.vectors, buckets, -rate * 10 * shares[:, None] * to_vectors[owner])
        return self

    def margins(self) -> np.ndarray:
        """What each bucket adds to the logit of label 1; a text's logit is their average."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0])


def scorer(classifier: SubwordClassifier) -> Callable[[str | None], float]:
    """A function from a text to the probability of label 1, with a bounded cache of words."""
    margins, bias = classifier.margins().tolist(), float(classifier.bias[1] - classifier.bias[0])
    known: dict[str, tuple[float, int]] = {}

    def learned(word: str) -> tuple[float, int]:
        buckets = word_features(word)
        found = (sum([margins[b] for b in buckets]), len(buckets))
        if len(word) <= CACHED_WORD_CHARS:
            known[word] = found
        return found

    def score(text: str | None) -> float:
        if len(known) > CACHED_WORDS:
            known.clear()
        total = count = 0
        for word in words_of(text):
            margin, n = known.get(word) or learned(word)
            total += margin
            count += n
        return float(1 / (1 + np.exp(-(bias + total / max(1, count)))))

    return score


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, limit: int) -> DataFrame:
    """Texts and labels of at most ``limit`` labelled documents, chosen by a hash of the id.

    Ids are chosen among the labels first, so only the chosen documents' texts move.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("_label")).orderBy(F.xxhash64(id_col), id_col).limit(limit)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return texts.join(F.broadcast(chosen), id_col).select("_text", "_label")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = TRAINING_DOCUMENTS,
) -> SubwordClassifier:
    """Fit on the whole texts of at most ``max_documents`` documents of ``labels``.

    Only texts and labels are read; null labels and ids are left out, an id labelled
    twice takes its higher label, and null texts count as empty. Executors turn texts
    into n-gram shares, so what reaches the driver is bounded by the buckets.
    """

    @F.pandas_udf("buckets binary, shares binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [text_features(text) for text in texts]
        return pd.DataFrame([(b.astype("<u4").tobytes(), s.astype("<f4").tobytes()) for b, s in found], columns=["buckets", "shares"])

    sample = labelled_sample(docs, labels, label_col, id_col, text_col, max_documents)
    rows = sample.select(features("_text").alias("f"), "_label").select("f.buckets", "f.shares", "_label").collect()
    rows.sort(key=lambda r: (zlib.crc32(r.buckets), r.shares, r._label))
    sparse = [(np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.shares, "<f4")) for r in rows]
    return SubwordClassifier().fit(sparse, np.array([r._label for r in rows], int))


def quality_score(docs: DataFrame, classifier: SubwordClassifier, text_col: str = "text") -> Column:
    """Column with the probability, 0 to 1, that each whole text of ``docs`` has label 1.

    Null and empty texts get the probability the labels have on average.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    scorers: list[Callable] = []

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if not scorers:
            scorers.append(scorer(shared.value))
        return pd.Series([scorers[0](text) for text in texts], dtype=float)

    return scores(F.col(text_col))
