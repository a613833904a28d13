"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. From its syntax tree follows which trigrams
(three adjacent bytes) a match must hold, as a Boolean query: every string of
one of several alternatives, for instance. Each batch of texts gets an inverted
index from trigrams to texts; intersecting and uniting its postings gives the
candidates of a rule, and only these are searched with the expression itself.
A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as syntax
from re import _parser as parser

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, text_scorer
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII


#: General rules: assigned passwords and tokens, access key ids, long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
)
#: A PEM key from its first line to its END line. Where that is missing, to the end of the
#: base64 lines, of which the last may be short. Line breaks may be escaped, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:[^\n\\]*+)*+"
    r"(?:(?:[\s>\"',]|\\[nr])*+[A-Za-z0-9+/]{16,}+={0,2}+)++"
    r"(?:(?:\r?\n|\\n)[\x20\t>]*+[A-Za-z0-9+/]{1,15}+={0,2}+(?=\s*?(?:\n|\Z)|[\\\"']))?+"
    r")?+"
)
#: Published formats of single services' credentials.
SERVICE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("git_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + SERVICE_RULES
MOST_STRINGS = 64
MASK = "[secret]"

#: A query is a conjunction of disjunctions of conjunctions: every element of the
#: outer set must hold for a text, by all trigrams of at least one of its strings.
Query = frozenset[frozenset[frozenset[bytes]]]


def _strings(node: tuple) -> set[str] | None:
    """All strings that an element matches, or None if they are too many or unbounded."""
    kind, value = node
    if kind is syntax.LITERAL:
        return {chr(value)}
    if kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is syntax.SUBPATTERN:
        return _exact(value[-1])
    if kind is syntax.BRANCH:
        options = [_exact(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] == 1:
        once = _exact(value[2])
        return once if value[0] or once is None else once | {""}
    return None


def _exact(sequence: parser.SubPattern) -> set[str] | None:
    found = {""}
    for node in sequence:
        strings = _strings(node)
        if strings is None or len(found) * len(strings) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in strings}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams that a text must hold to match; empty if there are none."""
    needed: set[frozenset[frozenset[bytes]]] = set()

    def require(strings: set[str]) -> None:
        options = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in (s.lower().encode() for s in strings)}
        if all(options):
            needed.add(frozenset(options))

    def walk(sequence: parser.SubPattern) -> None:
        run = {""}
        for node in sequence:
            strings = _strings(node)
            if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
                run = {a + b for a in run for b in strings}
                continue
            require(run)
            run = strings or {""}
            kind, value = node
            if kind is syntax.SUBPATTERN and strings is None:
                walk(value[-1])
            elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and strings is None and value[0]:
                walk(value[2])
        require(run)

    walk(parser.parse(pattern))
    return frozenset(needed)


class TrigramIndex:
    """Which texts of a batch hold which of the trigrams that ``queries`` ask for."""

    def __init__(self, queries: tuple[Query, ...]):
        self.number = {t: k for k, t in enumerate(sorted({t for q in queries for s in q for o in s for t in o}), 1)}
        self.table = np.zeros(1 << 24, dtype=np.uint16)
        for trigram, k in self.number.items():
            self.table[int.from_bytes(trigram, "big")] = k

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """A row for each trigram's number, with True for the texts that hold it."""
        found = np.zeros((len(self.number) + 1, len(texts)), dtype=bool)
        ends = np.cumsum([len(t) + 2 for t in texts])
        joined = np.frombuffer(b"\0\0".join(texts).lower(), dtype=np.uint8).astype(np.uint32)
        if len(joined) > 2:
            number = self.table[(joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]]
            at = np.flatnonzero(number)
            found[number[at], np.searchsorted(ends, at, side="right")] = True
        return found

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """The texts for which the query holds; all of them for an empty query."""
        held = np.ones(postings.shape[1], dtype=bool)
        for options in query:
            held &= np.any([postings[[self.number[t] for t in option]].all(axis=0) for option in options], axis=0)
        return np.flatnonzero(held)


@lru_cache(maxsize=4)
def _prepared(rules: tuple[Rule, ...]) -> tuple[TrigramIndex, tuple[Query, ...], list[re.Pattern]]:
    queries = tuple(trigram_query(r.pattern) for r in rules)
    return TrigramIndex(queries), queries, [re.compile(r.pattern, r.flags) for r in rules]


def find_spans(texts: list[bytes], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """Per text its secrets as (start, rule's number, end), in code points, in order."""
    index, queries, patterns = _prepared(rules)
    postings = index.postings(texts)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    decoded: dict[int, str] = {}
    for k, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
        for i in index.candidates(query, postings):
            if i not in decoded:
                decoded[i] = texts[i].decode("utf-8", "replace")
            for m in pattern.finditer(decoded[i]):
                start, end = m.span(rule.group)
                if end - start >= rule.least:
                    spans[i].append((m.start(), k, m.end()))
    return [sorted(s) for s in spans]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text column: parallel arrays ``kind``, ``start`` and ``end``.

    Positions count code points from 0, the end is exclusive. Matches of one
    rule don't overlap; those of different rules may. A null text has none.
    """

    def score(texts: list[bytes]) -> dict[str, list]:
        spans = find_spans(texts, rules)
        return {
            "kind": [[rules[k].kind for _, k, _ in s] for s in spans],
            "start": [[a for a, _, _ in s] for s in spans],
            "end": [[b for _, _, b in s] for s in spans],
        }

    return text_scorer(score, "kind array<string>, start array<long>, end array<long>")(text)


def masked(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by a mask; null where it has none."""

    def mask(text: bytes, spans: list[tuple[int, int, int]]) -> str | None:
        if not spans:
            return None
        chars, parts, done = text.decode("utf-8", "replace"), [], 0
        for start, _, end in spans:
            if start >= done:
                parts += [chars[done:start], MASK]
            done = max(done, end)
        return "".join([*parts, chars[done:]])

    def score(texts: list[bytes]) -> dict[str, list]:
        return {"text": [mask(t, s) for t, s in zip(texts, find_spans(texts, rules), strict=True)]}

    return text_scorer(score, "text string")(text)["text"]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the general kinds, a digest of their
    positions, and all spans as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("s"))
    found = found.select("*", F.arrays_zip("s.kind", "s.start", "s.end").alias("spans"))
    base = [r.kind for r in BASE_RULES]
    counts = [(F.size("s.kind") - F.size(F.array_remove("s.kind", k))).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets masked and ``n_chars`` brought up to date."""
    name = free_name(docs, "masked")
    found = docs.withColumn(name, masked(F.col("text")))
    return found.withColumns({
        "text": F.coalesce(name, "text"),
        "n_chars": F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length(name)),
    }).select(docs.columns)
