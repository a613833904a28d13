"""Packing documents into training sequences of a fixed number of tokens.

Documents become token ids; only those longer than a sequence are cut. How
pieces share sequences depends on their lengths alone, so the problem is small
at any scale: the histogram of lengths has one bin per length. A configuration
is a set of lengths that fits a sequence, and a linear program asks how often
to use each configuration so that all pieces are covered by the fewest
sequences. It is solved by multiplicative weights: every length has a price,
which falls as its pieces are covered, and each round a knapsack dynamic program
finds the dearest configuration. What the whole-numbered part leaves over is
packed exactly: the longest piece first, with the best filling beside it.

The pieces then take their places in parallel, by their rank in their length.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import stored, text_scorer
from tidemark.operators.ordinal import number_rows
from tidemark.sources.tables import read_table

SEQUENCE = 2048
SEPARATOR = 0
VOCABULARY = "word_bpe_49k.json"
#: Distinct words whose ids a Python worker remembers, at about half a kilobyte each.
KNOWN_WORDS = 800_000
#: Steps before the word model that lower-case a text and split it into runs of letters, digits, and other marks.
LETTER_STEPS = [
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
]
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
#: The letters by which word models write the bytes that are no visible Latin-1 characters.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: A sequence's content as {length: pieces}, and how many sequences have it.
Configuration = tuple[dict[int, int], int]


class WordTokenizer:
    """Token ids of texts, encoding each distinct word only once.

    Valid for tokenizers that drop white space, so that a text's ids are those
    of its words in turn. At most ``most_words`` words, and those of the texts
    at hand, are remembered. Where the tokenizer keeps runs of letters whole,
    plain words go straight to its word model, which gives the same ids sooner.
    """

    def __init__(self, specification: str, most_words: int = KNOWN_WORDS):
        self.tokenizer = Tokenizer.from_str(specification)
        self.model, steps = self.tokenizer.model, json.loads(specification)
        self.keeps_letters = [steps["normalizer"], steps["pre_tokenizer"]] == LETTER_STEPS and all(
            token["content"].startswith("<") for token in steps["added_tokens"]
        )
        self.most_words = most_words
        marks = ".,;:!?" if self.keeps_letters else ""
        self.marks = {mark: [token.id for token in self.model.tokenize(mark)] for mark in marks}
        self.forget()

    def forget(self) -> None:
        """Start anew with the end of a text, the empty word, as the only one known."""
        self.number = defaultdict(count(1).__next__, {b"": 0})
        self.learned = 1
        self.ids, self.ends = np.full(1 << 16, SEPARATOR, dtype="<u4"), np.ones(1 << 14, dtype=np.int64)

    def plain_ids(self, word: str) -> list[int] | None:
        """The ids of a word of Latin letters with at most one punctuation mark behind; None for others."""
        parts = PLAIN_WORD.fullmatch(word) if self.keeps_letters else None
        if parts is None:
            return None
        letters, mark = parts.groups()
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [token.id for token in self.model.tokenize(letters)]
        return ids + self.marks[mark] if mark else ids

    def learn(self, words: list[bytes]) -> None:
        """Store the ids of ``words``, whose numbers follow those learned so far."""
        for lo in range(0, len(words), 500):
            decoded = [w.decode("utf-8", "replace") for w in words[lo : lo + 500]]
            found = [self.plain_ids(w) for w in decoded]
            others = [i for i, ids in enumerate(found) if ids is None]
            encoding = self.tokenizer.encode(" ".join(decoded[i] for i in others), add_special_tokens=False)
            starts = np.cumsum([0, *(len(decoded[i]) + 1 for i in others)])
            cuts = np.searchsorted([a for a, _ in encoding.offsets], starts).tolist()
            ids = encoding.ids
            for i, a, b in zip(others, cuts, cuts[1:], strict=False):
                found[i] = ids[a:b]
            first, n = self.learned, self.ends[self.learned - 1]
            ends = n + np.cumsum([len(ids) for ids in found])
            if first + len(decoded) > len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ends[first : first + len(decoded)] = ends
            self.ids[n : ends[-1]] = [*chain.from_iterable(found)]
            self.learned += len(decoded)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Each text's ids, followed by the separator."""
        flat: list[bytes] = []
        text_ends = []
        for text in texts:
            # "<" may begin one of the tokenizer's special tokens, which heed case
            flat += (text.lower() if self.keeps_letters and b"<" not in text else text).split()
            flat.append(b"")
            text_ends.append(len(flat) - 1)
        # words with a number but no ids are left over from a call that failed
        if len(self.number) > self.most_words or len(self.number) > self.learned:
            self.forget()
        at = np.fromiter(map(self.number.__getitem__, flat), dtype=np.int64, count=len(flat))
        self.learn([*islice(reversed(self.number), len(self.number) - self.learned)][::-1])
        starts = np.where(at > 0, self.ends[at - 1], 0)
        counts = self.ends[at] - starts
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])]
        return np.split(ids, ends[text_ends][:-1])


@lru_cache(maxsize=1)
def _word_tokenizer(specification: str, most_words: int) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the words it knows."""
    return WordTokenizer(specification, most_words)


def token_pieces(
    text: Column, vocabulary: str, length: int = SEQUENCE, known_words: int = KNOWN_WORDS
) -> Column:
    """The text's token ids and a separator, cut into pieces of ``length`` ids.

    An array with a binary value per piece: unsigned little-endian 32-bit ids.
    ``vocabulary`` is the path of a tokenizer file, read here, not on executors.
    A null text has the separator alone. Remembering fewer than ``known_words``
    words takes less memory and more time, with the same result.
    """
    with open(vocabulary, encoding="utf-8") as f:
        specification = f.read()

    def score(texts: list[bytes]) -> dict[str, list]:
        encoded = [ids.tobytes() for ids in _word_tokenizer(specification, known_words).encode(texts)]
        return {"pieces": [[b[i : i + 4 * length] for i in range(0, len(b), 4 * length)] for b in encoded]}

    return text_scorer(score, "pieces array<binary>")(text)["pieces"]


def dearest_filling(lengths: np.ndarray, prices: np.ndarray, room: int) -> dict[int, int]:
    """The multiset of ``lengths`` (ascending) that fits ``room`` at the highest price.

    The dynamic program takes as many amounts at once as the least length allows.
    """
    block, pad = int(lengths[0]), int(lengths[-1])
    best = np.concatenate([np.full(pad, -np.inf), np.zeros(room + 1)])
    choice = np.full(room + 1, -1)
    for lo in range(block, room + 1, block):
        amount = np.arange(lo, min(lo + block, room + 1))
        value = best[pad + amount[:, None] - lengths] + prices
        choice[amount] = value.argmax(axis=1)
        best[pad + amount] = value.max(axis=1)
        choice[amount[best[pad + amount] <= 0]] = -1
        best[pad + amount] = np.maximum(best[pad + amount], 0)
    left, filling = int(best[pad:].argmax()), {}
    while choice[left] >= 0:
        piece = int(lengths[choice[left]])
        filling[piece] = filling.get(piece, 0) + 1
        left -= piece
    return filling


def solve_program(
    counts: np.ndarray, rounds: int = 1500, least: int = 64, active: int = 192, rate: float = 0.003
) -> tuple[list[Configuration], np.ndarray]:
    """Cover most pieces by full configurations; also returns what is left per length.

    Only lengths with enough pieces for any configuration take part, so that
    every step is a whole number of sequences. A round prices ``active``
    lengths: those covered least so far, and others spread over all sizes.
    """
    length, left = len(counts) - 1, counts.copy()
    enough = length // np.maximum(np.arange(length + 1), 1)
    plan: list[Configuration] = []
    for _ in range(rounds):
        lengths = np.flatnonzero(left[least:length] >= enough[least:length]) + least
        if not len(lengths):
            break
        open_share = left[lengths] / counts[lengths]
        # a piece is worth its tokens, slightly more if it is long or hardly covered
        prices = lengths * (1 + 0.005 * lengths / length) * np.exp(rate * open_share)
        ranked = np.argsort(-open_share, kind="stable")[:: max(1, len(lengths) // (4 * active))]
        spread = np.linspace(0, len(lengths) - 1, active // 2).astype(int)
        picked = np.unique(np.concatenate([ranked[: active // 2], spread]))
        for some in (picked, np.arange(len(lengths))):
            filling = dearest_filling(lengths[some], prices[some], length)
            if sum(n * k for n, k in filling.items()) == length:
                break
        else:
            break  # no full configuration is left
        times = min(int(left[n]) // k for n, k in filling.items())
        plan.append((filling, times))
        for n, k in filling.items():
            left[n] -= k * times
    return plan, left


def round_off(left: np.ndarray) -> Iterator[Configuration]:
    """Pack the remaining pieces: the longest, and beside it the fullest set of others."""
    length, left = len(left) - 1, left.copy()
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        room = length - longest
        reached, pieces, mask = [1], [], (1 << (room + 1)) - 1  # bit n: n tokens can be filled
        for n in np.flatnonzero(left[: room + 1])[::-1].tolist():
            for _ in range(min(int(left[n]), room // n)):
                more = (reached[-1] | (reached[-1] << n)) & mask
                if more == reached[-1]:
                    break
                reached.append(more)
                pieces.append(n)
            if reached[-1] >> room & 1:
                break
        filled, filling = reached[-1].bit_length() - 1, {longest: 1}
        for k in reversed(range(len(pieces))):
            if not reached[k] >> filled & 1:
                filling[pieces[k]] = filling.get(pieces[k], 0) + 1
                filled -= pieces[k]
        left[longest] += 1
        times = min(int(left[n]) // k for n, k in filling.items())
        yield filling, times
        for n, k in filling.items():
            left[n] -= k * times


def plan_sequences(counts: np.ndarray) -> list[Configuration]:
    """Configurations that hold exactly ``counts[n]`` pieces of every length n."""
    full = [({len(counts) - 1: 1}, int(counts[-1]))] if counts[-1] else []
    rest = counts.copy()
    rest[-1] = 0
    plan, left = solve_program(rest)
    return [*full, *plan, *round_off(left)]


def pack_pieces(pieces: DataFrame, order: list[str], length: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, by its ``length``.

    Lengths run from 1 to ``length``. The pieces of a sequence follow each other
    from 0 without a gap. Pieces of one length are dealt in the order of the
    columns ``order``. The plan's size depends on ``length``, not on the number
    of pieces: it is the one thing that the driver and every task hold.
    """
    spark = pieces.sparkSession
    counts = np.zeros(length + 1, dtype=np.int64)
    for n, k in pieces.groupBy("length").count().collect():
        counts[n] = k
    before = np.cumsum(counts) - counts
    slots, sequences = [], 0
    for filling, times in plan_sequences(counts):
        offset = 0
        for n, k in sorted(filling.items(), reverse=True):
            slots.append((n, int(before[n]), int(before[n]) + k * times, k, sequences, offset))
            before[n] += k * times
            offset += n * k
        sequences += times
    columns = "_n long, _first long, _end long, _each long, _sequence long, _offset long"
    numbered = number_rows(pieces, [F.col("length"), *map(F.col, order)], name="_rank")
    placed = numbered.join(
        F.broadcast(spark.createDataFrame(slots, columns)),
        (F.col("length") == F.col("_n")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")),
    )
    rank = F.col("_rank") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(rank / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + rank % F.col("_each") * F.col("length")).alias("offset"),
    )


def _pieces(docs: DataFrame, vocabulary: str | None, known_words: int = KNOWN_WORDS) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ids = token_pieces(F.col("text"), path, known_words=known_words)
    cut = docs.select("doc_id", F.posexplode(ids).alias("piece", "ids"))
    return cut.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * SEQUENCE).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    pieces = _pieces(read_table(spark, folder, "documents"), vocabulary)
    light = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "packing")
    return pack_pieces(light, ["doc_id", "piece"])


def pack_into_sequences(
    spark: SparkSession,
    docs: DataFrame,
    folder: str,
    vocabulary: str | None = None,
    known_words: int = KNOWN_WORDS // 16,
) -> DataFrame:
    """The pieces of ``docs`` with their token ids and their places in the sequences.

    A row that repeats another is packed as often as it occurs. Few words are
    remembered: executors that ran other stages before have less memory left.
    """
    pieces = stored(_pieces(docs, vocabulary, known_words).withColumn("row", F.monotonically_increasing_id()), "packing")
    placed = pack_pieces(pieces.drop("ids"), ["doc_id", "piece", "row"])
    return placed.join(pieces.select("row", "ids"), "row").drop("row")
