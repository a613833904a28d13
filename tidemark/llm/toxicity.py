"""Toxicity of texts by a linear classifier of character n-grams.

The features are the n-grams (runs of adjacent bytes, A-Z as lower case) that a
text holds, each scaled by its naive Bayes log-count ratio: how much more often
toxic texts hold it than others. A logistic regression on the scaled features is
trained with numpy on a bounded sample of labelled texts. N-grams that tell the
classes hardly apart are left out, so that long texts don't gather noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import crc32_of_id, labelled_texts, text_scorer
from tidemark.sources.tables import read_table

GRAM = 5
SLOT_BITS = 22


def gram_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash slot of every n-gram of the texts, and the text it stands in.

    Texts are padded, so a word at the edge looks as within; no n-gram spans two texts.
    """
    pad = b" " + b"\0" * (GRAM - 1)
    joined = b"".join(b" " + t.lower().replace(b"\n", b" ") + pad for t in texts)
    codes = np.frombuffer(joined, dtype=np.uint8).astype(np.uint64)
    n = max(0, len(codes) - GRAM + 1)
    code = codes[:n].copy()
    for j in range(1, GRAM):
        code = (code << np.uint64(8)) | codes[j : j + n]
    slots = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)
    ends = np.cumsum([len(t) + 1 + len(pad) for t in texts])
    return slots.astype(np.int64), ends


@dataclass
class GramClassifier:
    """``feature`` maps a slot to its feature's number, or -1."""

    feature: np.ndarray
    weights: np.ndarray
    bias: float

    def held(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text, feature) pairs."""
        slots, ends = gram_slots(texts)
        found = self.feature[slots]
        at = np.flatnonzero(found >= 0)
        pairs = np.unique(np.searchsorted(ends, at, side="right") * len(self.weights) + found[at])
        return np.divmod(pairs, max(1, len(self.weights)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, feature = self.held(texts)
        total = self.bias + np.bincount(text, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train(
    texts: list[bytes], toxic: np.ndarray, least_texts: int = 8, least_ratio: float = 1.5, steps: int = 400
) -> GramClassifier:
    """Fit the classifier to texts and their 0/1 labels."""
    counts = np.zeros((2, 1 << SLOT_BITS))
    for lo in range(0, len(texts), 200):
        part = texts[lo : lo + 200]
        slots, ends = gram_slots(part)
        pairs = np.unique(np.searchsorted(ends, np.arange(len(slots)), side="right") << SLOT_BITS | slots)
        label = toxic[lo : lo + 200][pairs >> SLOT_BITS]
        np.add.at(counts, (label, pairs & ((1 << SLOT_BITS) - 1)), 1)
    sizes = np.bincount(toxic, minlength=2)
    ratio = np.log((counts[1] + 1) / (sizes[1] + 2)) - np.log((counts[0] + 1) / (sizes[0] + 2))
    chosen = np.flatnonzero((counts.sum(axis=0) >= least_texts) & (np.abs(ratio) >= least_ratio))
    feature = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
    feature[chosen] = np.arange(len(chosen))
    scale = ratio[chosen]
    model = GramClassifier(feature, np.zeros(len(chosen)), 0.0)
    parts = [model.held(texts[lo : lo + 200]) for lo in range(0, len(texts), 200)]
    text = np.concatenate([t + 200 * k for k, (t, _) in enumerate(parts)]) if parts else np.zeros(0, int)
    held = np.concatenate([f for _, f in parts]) if parts else np.zeros(0, int)
    beta, bias = np.zeros(len(chosen)), 0.0
    first, second = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        total = bias + np.bincount(text, (beta * scale)[held], minlength=len(texts))
        error = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - toxic) / max(1, len(texts))
        slope = scale * np.bincount(held, error[text], minlength=len(chosen)) + 1e-5 * beta
        slope = np.append(slope, error.sum())
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        move = 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        beta -= move[:-1]
        bias -= move[-1]
    return GramClassifier(feature, beta * scale, float(bias))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> GramClassifier:
    """Train on about ``per_class`` documents of either class of ``labels`` (doc_id, toxic).

    Without any label every text scores 0.5, with labels of one class only near to it.
    """
    return train(*labelled_texts(docs, labels, "toxic", per_class))


def with_toxicity(docs: DataFrame, model: GramClassifier, name: str = "toxicity") -> DataFrame:
    """Add the probability ``name`` that a text is toxic to every row of ``docs``.

    Whole texts are scored; a null text counts as empty and gets what speaks
    for a text without any of the features. Repeated rows are scored alike.
    """
    scorer = text_scorer(lambda texts: {"score": model.score(texts)}, "score double")
    return docs.withColumn(name, scorer(F.col("text"))["score"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document.

    A fifth of the documents, chosen by the CRC-32 of the id, is held out of the
    training and marked, so that the classifier can be judged on it.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = crc32_of_id() % 5 == 0
    scored = with_toxicity(docs.select("doc_id", "text"), fit(docs, labels.where(~held_out)), "score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
