"""Quality of texts by attention-based multiple-instance learning.

Only whole documents have labels, but what makes one bad may fill a part of it.
So a document is a bag of passages. Every passage is encoded; a gated attention
network weighs the passages, and the document's score comes from the weighted
mean of their codes. Encoder, attention and classifier learn together, from
document labels alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import crc32_of_id, labelled_texts, text_scorer
from tidemark.sources.tables import read_table

PASSAGE = 512
CODE = 12
#: Kinds of bytes whose shares describe a passage.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",", b"!?",
    b"|", b"#*$%&<>", b"\"'()-:;/@_=+[]{}\\~^`", bytes(range(128, 256)),
)
FEATURES = len(KINDS) + 3


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(KINDS), dtype=np.int64)
    for k, members in enumerate(KINDS):
        kinds[list(members)] = k
    return kinds


def describe_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages (runs of 512 bytes) and the text each belongs to.

    Shares of the kinds of bytes, the share of eight-byte runs that repeat in
    the passage, and the logarithm of its length. An empty text has one empty
    passage.
    """
    counts = np.array([max(1, -(-len(t) // PASSAGE)) for t in texts], dtype=np.int64)
    joined = b"".join(t.ljust(n * PASSAGE, b"\0") for t, n in zip(texts, counts, strict=True))
    data = np.frombuffer(joined, dtype=np.uint8).reshape(-1, PASSAGE)
    used = np.maximum(1, (data > 0).sum(axis=1))
    cells = _kind_of_byte()[data] + (len(KINDS) + 1) * np.arange(len(data))[:, None]
    shares = np.bincount(cells.ravel(), minlength=len(data) * (len(KINDS) + 1)).reshape(len(data), -1)
    shares[:, -1] -= PASSAGE - (data > 0).sum(axis=1)  # the padding
    runs = np.lib.stride_tricks.sliding_window_view(data, 8, axis=1)
    runs = np.sort(np.ascontiguousarray(runs).view(np.uint64)[..., 0], axis=1)
    repeated = ((runs[:, 1:] == runs[:, :-1]) & (runs[:, 1:] > 0)).sum(axis=1)
    features = np.column_stack([shares / used[:, None], repeated / used, np.log(used) / np.log(PASSAGE)])
    return features.astype(np.float64), np.repeat(np.arange(len(texts)), counts)


@dataclass
class PassageNetwork:
    """Weights of the encoder, the two halves of the gate, the attention and the classifier."""

    center: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, text_of: np.ndarray, texts: int) -> dict[str, np.ndarray]:
        w, x = self.weights, (features - self.center) / self.spread
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(code @ w["signal"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        attention = (signal * gate) @ w["attend"]
        top = np.full(texts, -np.inf)
        np.maximum.at(top, text_of, attention)
        share = np.exp(attention - top[text_of])
        share /= np.bincount(text_of, share, minlength=texts)[text_of]
        bag = np.zeros((texts, code.shape[1]))
        np.add.at(bag, text_of, share[:, None] * code)
        total = bag @ w["classify"] + w["bias"]
        good = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
        return {"x": x, "code": code, "signal": signal, "gate": gate, "share": share, "bag": bag, "good": good}

    def slopes(self, run: dict[str, np.ndarray], text_of: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean cross-entropy for a forward run."""
        w, code, share = self.weights, run["code"], run["share"]
        error = (run["good"] - good) / len(good)
        to_bag = (error[:, None] * w["classify"])[text_of]
        back = share * ((code - run["bag"][text_of]) * to_bag).sum(axis=1)  # to the attention
        to_signal = back[:, None] * w["attend"] * run["gate"] * (1 - run["signal"] ** 2)
        to_gate = back[:, None] * w["attend"] * run["signal"] * run["gate"] * (1 - run["gate"])
        to_code = share[:, None] * to_bag + to_signal @ w["signal"].T + to_gate @ w["gate"].T
        to_code *= 1 - code**2
        return {
            "encode": run["x"].T @ to_code,
            "encode_bias": to_code.sum(axis=0),
            "signal": code.T @ to_signal,
            "gate": code.T @ to_gate,
            "attend": (run["signal"] * run["gate"]).T @ back,
            "classify": run["bag"].T @ error,
            "bias": error.sum(keepdims=True),
        }

    def score(self, texts: list[bytes]) -> np.ndarray:
        features, text_of = describe_passages(texts)
        return self.forward(features, text_of, len(texts))["good"]


def train(texts: list[bytes], good: np.ndarray, epochs: int = 40, seed: int = 3) -> PassageNetwork:
    """Fit the network to texts and their 0/1 labels with Adam."""
    rng = np.random.default_rng(seed)
    weights = {
        "encode": rng.normal(0, 0.3, (FEATURES, CODE)), "encode_bias": np.zeros(CODE),
        "signal": rng.normal(0, 0.3, (CODE, CODE)), "gate": rng.normal(0, 0.3, (CODE, CODE)),
        "attend": rng.normal(0, 0.3, CODE), "classify": rng.normal(0, 0.3, CODE), "bias": np.zeros(1),
    }
    bags = [describe_passages([t])[0] for t in texts]
    if not bags:
        return PassageNetwork(np.zeros(FEATURES), np.ones(FEATURES), weights | {"classify": np.zeros(CODE)})
    every = np.concatenate(bags)
    net = PassageNetwork(every.mean(axis=0), every.std(axis=0) + 0.01, weights)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for lo in range(0, len(order), 64):
            batch = order[lo : lo + 64]
            features = np.concatenate([bags[i] for i in batch])
            text_of = np.repeat(np.arange(len(batch)), [len(bags[i]) for i in batch])
            slopes = net.slopes(net.forward(features, text_of, len(batch)), text_of, good[batch])
            step += 1
            for k, w in weights.items():
                first, second = moments[k]
                first += 0.1 * (slopes[k] - first)
                second += 0.001 * (slopes[k] ** 2 - second)
                w -= 0.005 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> PassageNetwork:
    """Train on about ``per_class`` documents of either class of ``labels`` (doc_id, quality).

    Without any label every text scores 0.5.
    """
    return train(*labelled_texts(docs, labels, "quality", per_class))


def with_quality(docs: DataFrame, net: PassageNetwork, name: str = "quality") -> DataFrame:
    """Add the probability ``name`` that a text is good to every row of ``docs``.

    All passages count, whatever the text's length; a null text counts as empty.
    """
    scorer = text_scorer(lambda texts: {"score": net.score(texts)}, "score double", limit=1 << 18)
    return docs.withColumn(name, scorer(F.col("text"))["score"])


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; good from a probability of 0.7.

    A quarter of the documents, chosen by the CRC-32 of the id, is held out of
    the training and marked, so that the classifier can be judged on it.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = crc32_of_id() % 4 == 2
    scored = with_quality(docs.select("doc_id", "text"), fit(docs, labels.where(~held_out)), "score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
