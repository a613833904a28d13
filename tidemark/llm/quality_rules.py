"""Quality of texts by weak supervision.

Rules look at counts of a text (length, symbols, capitals, repeated lines and
passages) and vote for good or bad, or abstain. How far each rule can be trusted
is unknown; expectation-maximisation estimates it, and the share of good texts,
from how the rules agree over all texts. A text is kept if, given all votes, it
is more probably good than bad.

Texts only meet DataFrame expressions. The votes of R rules have at most 3^R
patterns; their counts are what the estimation works on.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, stored
from tidemark.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Rule:
    """Votes bad above ``bad`` and good up to ``good`` of part / whole; abstains between."""

    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = _ratio(self.part, self.whole)
        return F.when(value > self.bad, -1).when(value <= self.good, 1).otherwise(0)


RULES = (
    Rule("n_symbols", "word_chars", good=0.005, bad=0.03),
    Rule("n_capitals", "word_chars", good=0.15, bad=0.3),
    Rule("n_exclamations", "n_words", good=0.05, bad=0.2),
    Rule("n_dup_lines", "n_lines", good=0.1, bad=0.3),
    Rule("n_repeat_words", "n_words", good=0.05, bad=0.2),
    Rule("n_same_neighbours", "n_words", good=0.05, bad=0.2),
)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows that occur twice or more, from the windows' hashes."""

    def covered(at: Column) -> Column:
        """Every window adds the words that the one before did not reach."""
        added = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), p - F.coalesce(F.get(at, k - 1), F.lit(-WINDOW))))
        return F.aggregate(added, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        def again(x: Column, k: Column) -> Column:
            before, after = F.get(ordered, k - 1)["h"], F.get(ordered, k + 1)["h"]
            return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["i"]))

    once = lambda value, use: F.transform(F.array(value), use)[0]
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = once(once(ordered, repeats), covered)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(0)


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of every text of ``docs`` (doc_id, text); all 0 for a null or empty one.

    Words are runs of other characters than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in windows of eight words that occur twice or more in the text.
    """
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + (k - 1)) for k in range(WINDOW)]))
    parts = words.select("*", lines.alias("lines"), F.coalesce(windows, F.array().cast("array<long>")).alias("windows"))
    same = F.filter("words", lambda w, i: F.coalesce(w == F.get("words", i - 1), F.lit(False)))
    left = lambda dropped: F.length("text") - F.length(F.regexp_replace("text", dropped, ""))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": left(r"\p{Lu}+"),
        "n_exclamations": F.length("text") - F.length(F.translate("text", "!", "")),
        "n_same_neighbours": F.size(same),
    }
    return parts.select("doc_id", *(c.cast("long").alias(name) for name, c in counts.items()))


@dataclass
class VoteModel:
    """The share of good texts, and how often each rule calls a bad and a good text bad.

    Only texts on which a rule votes count; that it abstains says nothing.
    """

    good: float
    called_bad: list[tuple[float, float]]

    def weights(self) -> list[tuple[float, float]]:
        """What a vote for bad, and one for good, of each rule adds to the evidence."""
        return [(math.log(g / b), math.log((1 - g) / (1 - b))) for b, g in self.called_bad]

    def prior(self) -> float:
        return math.log(self.good / (1 - self.good))

    def evidence(self, votes: tuple[int, ...]) -> float:
        """The logarithm of the odds that a text with these votes is good."""
        return self.prior() + sum(w[v > 0] for w, v in zip(self.weights(), votes, strict=True) if v)


def estimate_votes(
    patterns: list[tuple[tuple[int, ...], int]], passes: int = 100, false_alarms: float = 0.0005
) -> VoteModel:
    """Fit the model to vote patterns and their counts by expectation-maximisation.

    Rules are to be strict: the share of good texts that one calls bad is at most
    ``false_alarms``. Without this bound a defect that only one rule sees would
    pass for a habit of good texts, as nothing else speaks against them.
    """
    rules = len(patterns[0][0]) if patterns else 0
    model = VoteModel(0.8, [(0.3, false_alarms)] * rules)
    for _ in range(passes):
        good = [n / (1 + math.exp(-max(-700.0, min(700.0, model.evidence(votes))))) for votes, n in patterns]
        bad = [n - g for g, (_, n) in zip(good, patterns, strict=True)]
        found = VoteModel((sum(good) + 1) / (sum(good) + sum(bad) + 2), [])
        for j in range(rules):
            rates = []
            for weight in (bad, good):
                voted = sum(w for w, (votes, _) in zip(weight, patterns, strict=True) if votes[j])
                called = sum(w for w, (votes, _) in zip(weight, patterns, strict=True) if votes[j] < 0)
                rates.append((called + 0.5) / (voted + 1))
            found.called_bad.append((max(rates[0], 2 * false_alarms), min(rates[1], false_alarms)))
        settled, model = abs(found.good - model.good) < 1e-9, found
        if settled:
            break
    return model


def judge_texts(counts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``good_probability`` to every row of ``counts``, as ``text_counts`` gives them."""
    votes = [r.vote().alias(f"v{k}") for k, r in enumerate(rules)]
    patterns = counts.select(*votes).groupBy([f"v{k}" for k in range(len(rules))]).count().collect()
    model = estimate_votes([(tuple(r)[:-1], r[-1]) for r in patterns])
    odds = F.lit(model.prior())
    for rule, (bad, good) in zip(rules, model.weights(), strict=False):
        odds = odds + F.when(rule.vote() == -1, bad).when(rule.vote() == 1, good).otherwise(0.0)
    return counts.withColumn("good_probability", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is kept.

    Texts of under 20 words and those of which over 30% of the words repeat fail
    outright; the others are kept if they are more probably good than bad.
    """
    counts = stored(text_counts(read_table(spark, folder, "documents")), "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge_texts(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("good_probability") >= 0.5)).alias("kept"),
        "good_probability",
    )
