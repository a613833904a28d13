"""Language-model scores of texts by masked pseudo-likelihood.

Each token is hidden in turn and predicted from its four neighbours on either
side; the sum of the logarithms of its probabilities scores the text. Tokens are
words or parts of words in lower case, down to single bytes, so every language
of the corpus is covered and nothing is unknown.

A small network is trained on every token of the corpus. The texts are dealt
over the tasks at random; in each round every task trains a copy of the network
on its share, and the changes are averaged. Only the network, whose size depends
on the vocabulary, reaches the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import chunks, shorten_batches, stored, text_scorer
from tidemark.llm.packing import VOCABULARY, _word_tokenizer
from tidemark.sources.tables import read_table

SIDE = 4
HIDDEN = 16
#: Tokens are stored as 16-bit numbers; the last of these stands beyond the ends of a text.
EDGE = (1 << 16) - 1
#: So many tokens are learned from at once.
BATCH = 8192
#: So many are scored at once, with the same result for any number.
SCORED = 32768
ROUNDS = 4
BLOCK = 1024
KNOWN_WORDS = 200_000


def tokenized(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, row, tokens) for every row of ``docs``, dealt over the tasks at random and stored.

    ``tokens`` holds little-endian 16-bit numbers and is empty for a null text.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        specification = f.read()

    def score(texts: list[bytes]) -> dict[str, list]:
        encoded = _word_tokenizer(specification, KNOWN_WORDS).encode(texts)
        if max(ids.max() for ids in encoded) >= EDGE:
            raise ValueError(f"the vocabulary has more than {EDGE} tokens")
        return {"tokens": [ids[:-1].astype("<u2").tobytes() for ids in encoded]}

    tokens = text_scorer(score, "tokens binary")(F.col("text"))["tokens"]
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), tokens.alias("tokens"))
    return stored(found.repartition("row"), "tokens")


def joined(texts: list[bytes]) -> np.ndarray:
    """The tokens of all texts in turn, with edges around each text."""
    edge = b"\xff\xff" * SIDE
    return np.frombuffer(edge + b"".join(t + edge for t in texts), dtype="<u2")


def count_tokens(tokens: DataFrame) -> np.ndarray:
    """How often each token occurs in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(EDGE + 1, dtype=np.int64)
        for batch in batches:
            total += np.bincount(joined(batch.column(0).to_pylist()), minlength=EDGE + 1)
        seen = np.flatnonzero(total[:EDGE])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    counts = np.zeros(EDGE, dtype=np.int64)
    for token, n in tokens.select("tokens").mapInArrow(run, "token long, n long").groupBy("token").sum("n").collect():
        counts[token] = n
    return counts


def outcomes(hidden: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The logarithms of all outcomes' odds, of which the greatest is 0.

    ``hidden`` and ``rows`` have a column per token and per outcome.
    """
    z = rows.T @ hidden
    z -= z.max(axis=0)
    return z


def predict(hidden: np.ndarray, rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The target's log-probability in a softmax over ``rows``."""
    z = outcomes(hidden, rows)
    own = z[target, np.arange(len(target))]
    np.exp(z, out=z)
    return own - np.log(np.ones(len(z), dtype=z.dtype) @ z)


def errors(hidden: np.ndarray, rows: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gradients of the cross-entropy of ``predict`` for ``hidden`` and for ``rows``."""
    error = outcomes(hidden, rows)
    np.exp(error, out=error)
    error *= 1 / (np.ones(len(error), dtype=error.dtype) @ error)
    error[target, np.arange(len(target))] -= 1
    return rows[:HIDDEN] @ error, hidden @ error.T


@dataclass
class TokenNetwork:
    """Predicts a token's class, then the token within its class.

    ``symbol`` ranks the tokens by frequency; one more rank stands for all that
    the corpus lacks, and one for the edge of a text. ``group`` gives each rank's
    class: neighbours in rank share one, the more of them the rarer they are, so
    that a prediction weighs few outcomes. ``table`` has all weights: a row for
    every rank as a neighbour, every position of a neighbour, every class and
    every rank as a prediction. A row's last two columns are its bias and the sum
    of its squared gradients. Columns are contiguous: the work runs along tokens.
    """

    symbol: np.ndarray
    group: np.ndarray
    table: np.ndarray
    size: int

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 5) -> TokenNetwork:
        """A network that predicts every token by its frequency alone."""
        seen = np.flatnonzero(counts)
        ranked = seen[np.argsort(-counts[seen], kind="stable")]
        size = len(ranked) + 1
        symbol = np.full(EDGE + 1, size - 1, dtype=np.uint16)
        symbol[ranked] = np.arange(size - 1)
        symbol[EDGE] = size
        share = np.append(counts[ranked], 1) / (counts.sum() + 1)
        # classes of 1 / sqrt(share) tokens make classes and members fewest, weighted by use
        group = np.cumsum(np.sqrt(share)).astype(np.int64)
        group -= group[0]
        classes = np.bincount(group, share)
        rng = np.random.default_rng(seed)
        table = np.zeros((2 * size + 1 + 2 * SIDE + len(classes), HIDDEN + 2), dtype=np.float32, order="F")
        net = cls(symbol, group, table, size)
        near, mix, heads, members = net.parts()
        near[:, :HIDDEN] = rng.normal(0, 0.3, (len(near), HIDDEN))
        mix[:, :HIDDEN] = rng.normal(0, 0.5, (len(mix), HIDDEN))
        heads[:, HIDDEN], members[:, HIDDEN] = np.log(classes), np.log(share)
        return net

    def copy(self) -> TokenNetwork:
        return replace(self, table=self.table.copy(order="F"))

    def parts(self, table: np.ndarray | None = None) -> list[np.ndarray]:
        """Views of the rows for neighbours, positions, classes and members."""
        table = self.table if table is None else table
        return np.split(table, [self.size + 1, self.size + 1 + 2 * SIDE, len(table) - self.size])

    def weights(self) -> np.ndarray:
        """What each position around a token counts for each hidden value; the token itself counts nothing."""
        return np.insert(self.parts()[1][:, :HIDDEN].T, SIDE, 0, axis=1)

    def hidden(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours' weights, and what they tell about each symbol but the outer ``SIDE``.

        A last row of ones stands for the bias.
        """
        near, weights = self.parts()[0], self.weights()
        seen, symbols = np.empty((HIDDEN, len(symbols)), dtype=np.float32), symbols.astype(np.int64)
        found = np.ones((HIDDEN + 1, len(symbols) - 2 * SIDE), dtype=np.float32)
        for c in range(HIDDEN):
            np.take(near[:, c], symbols, out=seen[c], mode="clip")
            found[c] = np.correlate(seen[c], weights[c], "valid")
        np.tanh(found[:HIDDEN], out=found[:HIDDEN])
        return seen, found

    def sorted_targets(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the inner symbols lie, in the order of their ranks, and these; edges are left out."""
        target = symbols[SIDE:-SIDE]
        order = np.argsort(target, kind="stable")[: np.count_nonzero(target < self.size)]
        return order, target[order].astype(np.int64)

    def shared(self, ranks: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """For each class of several tokens among the sorted ``ranks``: where it occurs, and its ranks."""
        groups = self.group[ranks]
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        firsts = np.searchsorted(self.group, groups[starts]).tolist()
        ends = np.searchsorted(self.group, groups[starts], side="right").tolist()
        starts = [*starts.tolist(), len(ranks)]
        for lo, hi, first, end in zip(starts, starts[1:], firsts, ends, strict=False):
            if end > first + 1:
                yield slice(lo, hi), slice(first, end)

    def log_probability(self, tokens: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of every token but the outer ``SIDE``; 0 for edges."""
        found = np.zeros(len(tokens) - 2 * SIDE)
        _, _, heads, members = (part[:, : HIDDEN + 1].T for part in self.parts())
        for lo in range(0, len(found), SCORED):
            symbols = self.symbol[tokens[lo : lo + SCORED + 2 * SIDE]]
            order, target = self.sorted_targets(symbols)
            if len(order):
                hidden = np.take(self.hidden(symbols)[1], order, axis=1)
                each = predict(hidden, heads, self.group[target])
                for at, own in self.shared(target):
                    each[at] += predict(hidden[:, at], members[:, own], target[at] - own.start)
                found[lo + order] = each
        return found

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        sizes = np.array([len(t) // 2 for t in texts])
        each = np.append(self.log_probability(joined(texts)), np.zeros(SIDE))
        text_of = np.repeat(np.arange(len(texts)), sizes + SIDE)
        return {"n_tokens": sizes, "log_likelihood": np.bincount(text_of, each[: len(text_of)], minlength=len(texts))}

    def learn(self, tokens: np.ndarray, steps: np.ndarray, rate: float = 0.2) -> None:
        """Train on every token with Adagrad; ``steps`` counts the changes of every row.

        Few tokens are taken in smaller batches, so that they too make many steps.
        """
        near, mix, heads, members = (part.T for part in self.parts())
        n_near, n_mix, n_heads, n_members = self.parts(steps)
        results = self.table[-len(n_heads) - self.size :].T

        def change(rows: np.ndarray, at: np.ndarray | slice, gradient: np.ndarray) -> None:
            own = rows[:, at]
            own[-1] += np.square(gradient).mean(axis=0)
            own[: len(gradient)] -= gradient * (rate / np.sqrt(own[-1] + 1e-8))
            if not isinstance(at, slice):
                rows[:, at] = own

        batch = min(BATCH, max(32, len(tokens) // 128))
        for lo in range(0, len(tokens) - 2 * SIDE, batch):
            symbols = self.symbol[tokens[lo : lo + batch + 2 * SIDE]]
            order, target = self.sorted_targets(symbols)
            if not len(order):
                continue
            seen, every = self.hidden(symbols)
            hidden = np.take(every, order, axis=1)
            gradient = np.zeros((HIDDEN + 1, results.shape[1]), dtype=np.float32)
            to_heads, to_members = np.split(gradient, [len(n_heads)], axis=1)
            back, to_heads[:] = errors(hidden, heads[: HIDDEN + 1], self.group[target])
            n_heads += 1
            for at, own in self.shared(target):
                inward, to_members[:, own] = errors(hidden[:, at], members[: HIDDEN + 1, own], target[at] - own.start)
                back[:, at] += inward
                n_members[own] += 1
            change(results, slice(None), gradient)
            back *= 1 - np.square(hidden[:HIDDEN])
            inner, outer = np.zeros((HIDDEN, every.shape[1]), dtype=np.float32), np.empty_like(seen)
            moved = np.empty((HIDDEN, 2 * SIDE + 1), dtype=np.float32)
            for c, weights in enumerate(self.weights()):
                inner[c, order] = back[c]
                outer[c] = np.convolve(inner[c], weights)
                moved[c] = np.correlate(seen[c], inner[c], "valid")
            change(mix, slice(None), np.delete(moved, SIDE, axis=1))
            n_mix += 1
            order = np.argsort(symbols, kind="stable")
            ranks = symbols[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
            change(near, ranks[starts], np.add.reduceat(np.take(outer, order, axis=1), starts, axis=1))
            n_near[ranks[starts]] += 1


def train_round(tokens: DataFrame, net: TokenNetwork) -> None:
    """Train ``net`` on all of ``tokens``, a copy in each task, and average the changes.

    A row of the table moves by the mean over the tasks that changed it, weighted
    by how often they did. Blocks of rows are summed in Spark.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = net.copy()
        steps = np.zeros(len(own.table), dtype=np.float32)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for lo, hi in chunks([len(t) for t in texts], 1 << 22):
                own.learn(joined(texts[lo:hi]), steps)
        changes = np.column_stack([(own.table - net.table) * steps[:, None], steps])
        for lo in range(0, len(steps), BLOCK):
            if steps[lo : lo + BLOCK].any():
                values = [changes[lo : lo + BLOCK].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([lo]), pa.array(values)], names=["first", "changes"])

    changed = tokens.select("tokens").mapInArrow(run, "first long, changes binary").rdd
    summed = changed.map(lambda r: (r[0], np.frombuffer(r[1], dtype=np.float32))).reduceByKey(np.add)
    for first, values in summed.collect():
        values = values.reshape(-1, HIDDEN + 3)
        net.table[first : first + len(values)] += values[:, :-1] / np.maximum(values[:, -1:], 1)


def fit(tokens: DataFrame) -> TokenNetwork:
    """Train on every token of ``tokens``, as ``tokenized`` gives them.

    Each round takes another part of the texts.
    """
    shorten_batches()
    net = TokenNetwork.start(count_tokens(tokens))
    for k in range(ROUNDS):
        train_round(tokens.where(F.pmod("row", F.lit(ROUNDS)) == k), net)
    return net


def score_likelihood(tokens: DataFrame, net: TokenNetwork) -> DataFrame:
    """(doc_id, n_tokens, log_likelihood, mean_log_likelihood) for every row of ``tokens``.

    A null or empty text has no tokens, log-likelihood 0 and no mean. Repeated
    rows are scored alike.
    """
    scorer = text_scorer(net.score, "n_tokens long, log_likelihood double")
    scored = tokens.select("doc_id", scorer(F.col("tokens")).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document fits the language of the whole collection."""
    tokens = tokenized(read_table(spark, folder, "documents").select("doc_id", "text"))
    return score_likelihood(tokens, fit(tokens))
