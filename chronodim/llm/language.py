"""Language identification: a sparse linear model on TF-IDF weighted character n-grams.

Texts are put in lower case with single spaces between words, and their n-grams
of two and three characters are hashed into a table.  Document
frequencies come from every training document; the multinomial logistic
regression is fitted on a bounded sample with the follow-the-regularised-leader
rule, whose elastic-net penalty leaves most weights at zero.  A temperature
found on a part of the sample that took no part in the fit makes the reported
score an honest probability.

A text that is null or has no letter gets the language ``und`` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.labels import collected, even_sample

BITS = 15
SIZE = 1 << BITS
# Most training documents the fit reads (shared evenly between the languages).
TRAINING_DOCUMENTS = 6000
UNKNOWN = "und"
# Characters a text is cut into for counting, so that memory stays bounded.
PIECE = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the whole text; None without letters."""
    counts = None
    if not any(map(str.isalpha, text or "")):
        return None
    for at in range(0, len(text), PIECE):
        words = " ".join(text[at:at + PIECE].lower().split())
        data = f" {words} ".encode("utf-16-le", "replace")
        # Overlapping runs of four 16-bit characters, of which the first two or three are used.
        runs = np.ndarray(len(data) // 2 - 3, "<u8", data, strides=(2,)) if len(data) > 6 else np.zeros(0, np.uint64)
        for unused in (32, 16):
            hashed = (runs << np.uint64(unused)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
            found = np.bincount(hashed.astype(np.int64), minlength=SIZE)
            counts = found if counts is None else counts + found
    return counts


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``text`` each n-gram occurs, and the number of rows with letters.

    Every task adds up its own documents, so at most ``SIZE`` sums per task are shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(SIZE + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts = ngram_counts(text)
                if counts is not None:
                    seen[:SIZE] += counts > 0
                    seen[SIZE] += 1
        rows = np.flatnonzero(seen)
        yield pd.DataFrame({"ngram": rows, "documents": seen[rows]})

    sums = (texts.select("text").mapInPandas(count, "ngram long, documents long")
            .groupBy("ngram").agg(F.sum("documents").alias("documents")).toArrow().to_pandas())
    out = np.zeros(SIZE + 1, np.int64)
    out[sums["ngram"].to_numpy(np.int64)] = sums["documents"].to_numpy(np.int64)
    return out[:SIZE], int(out[SIZE])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    importance: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and values of the TF-IDF vector, of length one, and of the intercept."""
        at = np.flatnonzero(counts)
        x = counts[at] * self.importance[at]
        return np.append(at, SIZE), np.append(x / max(np.sqrt(x @ x), 1e-12), 1.0)

    def logits(self, counts: np.ndarray) -> np.ndarray:
        at, values = self.features(counts)
        return values @ self.weights[at]

    def predict(self, texts) -> pd.DataFrame:
        languages, scores = [], []
        for text in texts:
            counts = ngram_counts(text) if self.languages else None
            if counts is None:
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            chance = softmax(self.logits(counts) / self.temperature)
            best = int(np.argmax(chance))
            languages.append(self.languages[best])
            scores.append(float(chance[best]))
        return pd.DataFrame({"language": languages, "score": np.array(scores, float)})


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
                      rate: float = 0.5, l1: float = 0.05, l2: float = 0.01, epochs: int = 3, seed: int = 3) -> np.ndarray:
    """Multinomial logistic regression by the follow-the-regularised-leader rule.

    ``rows`` hold the positions and values of each example's features.  Returns
    weights by feature and class; the last feature is the intercept.
    """
    pull = np.zeros((SIZE + 1, classes))
    energy = np.zeros((SIZE + 1, classes))

    def weights(at) -> np.ndarray:
        p, n = pull[at], energy[at]
        return np.where(np.abs(p) <= l1, 0.0, -(p - np.sign(p) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            at, values = rows[i]
            now = weights(at)
            error = softmax(values @ now)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            before = energy[at]
            energy[at] = before + slope * slope
            pull[at] += slope - (np.sqrt(energy[at]) - np.sqrt(before)) / rate * now
    return weights(slice(None))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the smallest log loss, by golden-section search on its logarithm."""
    def loss(log_t: float) -> float:
        chance = softmax(logits / np.exp(log_t))
        return -np.log(np.maximum(chance[np.arange(len(labels)), labels], 1e-12)).mean()

    low, high, ratio = -3.0, 3.0, (5 ** 0.5 - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def fit(texts: list[str], labels: list[str], frequencies: np.ndarray, documents: int) -> LanguageModel:
    """Fit on four fifths of the texts and calibrate on the rest."""
    languages = sorted(set(labels))
    importance = np.log((1 + documents) / (1 + frequencies)) + 1.0
    model = LanguageModel(languages, importance, np.zeros((SIZE + 1, max(1, len(languages)))))
    rows, truth = [], []
    for text, label in zip(texts, labels):
        counts = ngram_counts(text)
        if counts is not None:
            at, values = model.features(counts)
            rows.append((at.astype(np.int32), values.astype(np.float32)))
            truth.append(languages.index(label))
    if not rows:
        return LanguageModel([], importance, model.weights)
    truth = np.array(truth)
    aside = np.arange(len(rows)) % 5 == 4
    fitted = np.flatnonzero(~aside)
    model.weights = follow_the_leader([rows[i] for i in fitted], truth[fitted], len(languages))
    if aside.any():
        logits = np.stack([rows[i][1] @ model.weights[rows[i][0]] for i in np.flatnonzero(aside)])
        model.temperature = best_temperature(logits, truth[aside])
    return model


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``label``); rows without a text or label are ignored.

    About ``documents`` rows are drawn by their id, so copies of one text are not drawn all together.
    """
    rated = labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull())
    frequencies, rows = document_frequencies(rated)
    sample = collected(even_sample(rated, documents, "doc_id")[0])
    return fit(sample["text"].tolist(), sample["label"].tolist(), frequencies, rows)


def language(model: LanguageModel, text: Column) -> Column:
    """The language of ``text`` and the chance that it is right, as a struct."""

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict(text)
