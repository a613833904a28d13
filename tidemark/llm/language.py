"""Language identification with a byte-level convolutional network.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows;
the maximum of each filter over a window feeds a softmax over the languages.
The network is trained with numpy on a bounded sample of labelled texts. Every
window of a text is scored, and a text takes the language with the highest
geometric mean of the windows' probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import crc32_of_id, free_name, labelled_sample, text_scorer
from tidemark.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``taps[k][j]`` holds, per byte value, the k-th width's filter weights at offset j."""

    languages: list[str]
    taps: list[list[np.ndarray]]
    out: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width, the filters' responses: position x window x filter."""
        at = windows.T.astype(np.intp)
        found = []
        for taps in self.taps:
            n = len(at) - len(taps) + 1
            response = np.take(taps[0], at[:n], axis=0, mode="clip")
            for j, tap in enumerate(taps[1:], 1):
                response += np.take(tap, at[j : j + n], axis=0, mode="clip")
            found.append(response)
        return found

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each window, a few windows at a time."""
        parts = [
            np.concatenate([r.max(axis=0) for r in self.responses(windows[lo : lo + 32])], axis=1)
            for lo in range(0, len(windows), 32)
        ]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.out)), dtype=np.float32)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each padded with zeros, and each window's text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts])
    joined = b"".join(t.lower().ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return (
        np.frombuffer(joined, dtype=np.uint8).reshape(-1, WINDOW),
        np.repeat(np.arange(len(texts)), counts),
    )


def train(texts: list[bytes], labels: list[str], epochs: int = 5, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts with Adam on the cross-entropy of single windows."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, text_of = to_windows(texts)
    target = np.searchsorted(languages, np.array(labels))[text_of]
    taps = [[rng.normal(0, 0.1, (256, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS]
    out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    net = ByteNetwork(languages, taps, out, np.zeros(len(languages), dtype=np.float32))
    params = [*(t for taps in net.taps for t in taps), net.out, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for lo in range(0, len(order), 128):
            rows = order[lo : lo + 128]
            x = windows[rows]
            responses = net.responses(x)
            pooled = np.concatenate([r.max(axis=0) for r in responses], axis=1)
            where = np.concatenate([r.argmax(axis=0) for r in responses], axis=1)
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (pooled > 0)
            grads = []
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    grad = np.zeros((256, FILTERS), dtype=np.float32)
                    seen = np.take_along_axis(x, where[:, own] + j, axis=1)
                    np.add.at(grad, (seen, np.arange(FILTERS)[None, :]), back[:, own])
                    grads.append(grad)
            grads += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit(training: DataFrame, per_language: int = 1500, sample_chars: int = 1024) -> ByteNetwork | None:
    """Train on about ``per_language`` rows (doc_id, text, lang) of each language.

    Of a sampled text a run of ``sample_chars`` characters from its middle is
    used, which bounds what reaches the driver. None if there is no labelled text.
    """
    start = F.greatest(F.lit(1), F.length("text") / 2 - sample_chars / 2).cast("int")
    rows = (
        labelled_sample(training.where(F.col("text").rlike(r"\p{L}")), "lang", per_language)
        .select(F.col("text").substr(start, F.lit(sample_chars)).alias("text"), "lang")
        .collect()
    )
    if not rows:
        return None
    return train([r.text.encode() for r in rows], [r.lang for r in rows])


def with_language(docs: DataFrame, net: ByteNetwork | None, name: str = "language") -> DataFrame:
    """Add the struct ``name`` (pred, score) to every row of ``docs``, from its ``text``.

    A text that is null or has no letter, or any text when there is no network,
    gets ``und`` with score 0. Repeated rows are scored alike, each on its own;
    a column of ``docs`` that is already called ``name`` is replaced.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("pred"), F.lit(0.0).alias("score"))
    if net is None:
        return docs.withColumn(name, unknown)

    def score(texts: list[bytes]) -> dict[str, np.ndarray]:
        windows, text_of = to_windows(texts)
        logs = np.log(net.probabilities(net.pooled(windows)) + 1e-4)
        mean = np.zeros((len(texts), len(net.languages)))
        np.add.at(mean, text_of, logs)
        mean /= np.maximum(1, np.bincount(text_of, minlength=len(texts)))[:, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return {
            "pred": np.array(net.languages, dtype=object)[share.argmax(axis=1)],
            "score": share.max(axis=1),
        }

    predicted = text_scorer(score, "pred string, score double")(F.col("text"))
    return docs.withColumn(name, F.when(F.col("text").rlike(r"\p{L}"), predicted).otherwise(unknown))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, chosen by the CRC-32 of the id, is held out of
    the training and marked, so that accuracy can be measured on it.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = crc32_of_id() % 3 == 1
    found = with_language(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.pred").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def keep_identified(
    spark: SparkSession, docs: DataFrame, folder: str, least_score: float = 0.3
) -> DataFrame:
    """Keep the documents whose language the network recognises.

    Dropped are texts without a letter and those for which no language reaches
    a score of ``least_score``, such as binary junk. All columns stay
    as they are, but a null ``lang`` takes the predicted language. If no text is
    labelled, there is nothing to recognise: every text with a letter stays, as ``und``.
    """
    net = fit(docs)
    name = free_name(docs, "language")
    found = with_language(docs, net, name)
    if net is None:
        kept = found.where(F.col("text").rlike(r"\p{L}"))
    else:
        kept = found.where((F.col(name)["pred"] != UNKNOWN) & (F.col(name)["score"] >= least_score))
    return kept.withColumn("lang", F.coalesce("lang", F.col(name)["pred"])).select(docs.columns)
