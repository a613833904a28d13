"""Phrases whose words occur together far more often than chance would have it.

A phrase can only be frequent if both phrases that lack its last or its first
word are. So candidates are found length by length. For each length, every task
counts the phrases it meets whose two shorter parts may be frequent, and sends
Misra-Gries summaries, one per range of phrase hashes. The summaries of a range
are merged, with more counters than the range's occurrences divided by the
threshold; no phrase that reaches the threshold can drop out. What is left
becomes a bitmap of fixed size, which the next length is held against.

A last pass over the texts counts the surviving phrases themselves, not their
hashes, so a phrase let through by mistake costs a little work and no error.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import shorten_batches, stored
from tidemark.llm.summaries import frequent_keys, in_bitmap
from tidemark.sources.tables import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
BEST_PER_LANGUAGE = 2000
#: Summaries have so many times the counters that are needed to keep every frequent phrase; then few others stay.
SPARE = 16
#: Bytes of text looked at together, and sorted by language before.
SLICE = 8 << 20
GATHERED = 32 << 20

#: Stands between pieces; no UTF-8 text has this byte.
BORDER = b"\xff"
_PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BORDER * 10)


def _slices(texts: list[bytes], size: int, overlap: int) -> Iterator[tuple[list[bytes], int]]:
    """The words of all texts, about ``size`` bytes at a time, with borders between pieces.

    A longer text is cut between words; the next slice then begins with its last
    ``overlap`` words again, whose number comes with the slice.
    """
    gathered: list[bytes] = []
    room = size
    for text in texts:
        start, again = 0, []
        while len(text) - start > size:
            if gathered:
                yield _words(b" \xff ".join(gathered)), 0
                gathered, room = [], size
            cut = re.compile(rb"[\x20\x09-\x0D]").search(text, start + size)
            end = cut.start() if cut else len(text)
            words = again + _words(text[start:end])
            yield words, len(again)
            again, start = words[-overlap:] if overlap else [], end
        if again:
            yield again + _words(text[start:]), len(again)
            continue
        gathered.append(text[start:])
        room -= len(text) - start
        if room <= 0:
            yield _words(b" \xff ".join(gathered)), 0
            gathered, room = [], size
    if gathered:
        yield _words(b" \xff ".join(gathered)), 0


def _words(text: bytes) -> list[bytes]:
    return text.lower().translate(_PIECE_ENDS).replace(BORDER, b" \xff ").split()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _phrases(
    words: list[bytes], lang: str, longest: int, bitmaps: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: where phrases begin, their hashes, and the words' numbers.

    Left out are phrases across pieces, and those with a shorter part that ``bitmaps``, by
    length, lacks.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    ids = coded.indices.to_numpy()
    seed = xxhash.xxh64_intdigest(lang.encode())
    own = coded.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(word, seed) for word in own], np.uint64)[ids]
    found, at = hashes, np.flatnonzero(ids != own.index(BORDER)) if BORDER in own else np.arange(len(ids))
    for n in range(1, longest + 1):
        if n > 1:
            held = np.zeros(len(ids) + 1, bool)
            held[at[in_bitmap(bitmaps[n - 2], found[at])]] = True
            at = at[held[at] & held[at + 1]]
            longer = np.zeros_like(found)
            longer[at] = _mix(found[at] * np.uint64(0x9E3779B97F4A7C15) + hashes[at + n - 1])
            found = longer
        yield at, found[at], ids


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of one language at a time, from as many batches as ``GATHERED`` bytes allow."""
    texts: dict[str, list[bytes]] = {}
    gathered = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
            gathered += len(text)
        if gathered > GATHERED:
            yield from texts.items()
            texts, gathered = {}, 0
    yield from texts.items()


def _survivors(docs: DataFrame, n: int, bitmaps: list[np.ndarray], least: int, size: int) -> np.ndarray:
    """The bitmap of phrases of ``n`` words that may occur ``least`` times."""
    known = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for lang, texts in _by_language(batches):
            for words, again in _slices(texts, size, n - 1):
                *_, (at, found, _) = _phrases(words, lang, n, known.value)
                yield found[at + n > again]

    return frequent_keys(docs, hashes, least, SPARE)


def _counter(known: Broadcast, longest: int, size: int, ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the phrases that the bitmaps hold, in lists by range of their hashes.

    The phrase null counts all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            for words, again in _slices(texts, size, longest - 1):
                phrases: list[str | None] = [None]
                counts, keys = [np.array([sum(w != BORDER for w in words[again:])])], [np.zeros(1, np.uint64)]
                for n, (at, found, ids) in enumerate(_phrases(words, lang, longest, known.value), 1):
                    new = (at + n > again) & in_bitmap(known.value[n - 1], found)
                    at, found = at[new], found[new]
                    while len(at):
                        own, first, which = np.unique(found, return_index=True, return_inverse=True)
                        same = np.ones(len(at), bool)
                        for k in range(n):
                            same &= ids[at + k] == ids[at[first][which] + k]
                        keys.append(own)
                        counts.append(np.bincount(which[same], minlength=len(first)))
                        phrases += [b" ".join(words[i : i + n]).decode() for i in at[first].tolist()]
                        at, found = at[~same], found[~same]  # other phrases with the same hash
                part = (np.concatenate(keys) >> np.uint64(32)).astype(np.int64) * ranges >> 32
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.r_[True, np.diff(part[order]) > 0, True]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * (len(edges) - 1), pa.string()),
                    "range": pa.array(part[order][edges[:-1]], pa.int32()),
                    "phrases": pa.ListArray.from_arrays(edges, pa.array(phrases, pa.string()).take(pa.array(order))),
                    "counts": pa.ListArray.from_arrays(edges, pa.array(np.concatenate(counts)[order], pa.int64())),
                })

    return count


def _adder(least: int) -> Callable[[pa.Table], pa.Table]:
    """Sums of the counts of a range, without phrases below ``least``."""

    def add(sent: pa.Table) -> pa.Table:
        columns = [sent[c].combine_chunks().flatten() for c in ("phrases", "counts")]
        sums = pa.table(columns, ["phrase", "count"]).group_by("phrase").aggregate([("count", "sum")]).rename_columns(["phrase", "count"])
        sums = sums.filter(pc.or_(pc.is_null(sums["phrase"]), pc.greater_equal(sums["count"], least)))
        return pa.table({"lang": pa.array([sent["lang"][0].as_py()] * len(sums), pa.string())} | dict(zip(sums.column_names, sums.columns, strict=True)))

    return add


def frequent_phrases(docs: DataFrame, longest: int = MOST_WORDS, least: int = LEAST_COUNT, size: int = SLICE) -> DataFrame:
    """(lang, phrase, count) of all phrases of 1 to ``longest`` words that occur ``least`` times in a language.

    A row with a null phrase counts all words of the language.
    """
    shorten_batches()
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    bitmaps: list[np.ndarray] = []
    for n in range(1, longest + 1):
        bitmaps.append(_survivors(docs, n, bitmaps, least, size))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = _counter(docs.sparkSession.sparkContext.broadcast(bitmaps), longest, size, ranges)
    counts = docs.mapInArrow(count, "lang string, range int, phrases array<string>, counts array<long>")
    return stored(counts.groupBy("lang", "range").applyInArrow(_adder(least), "lang string, phrase string, count long"), "collocations")


def collocations(docs: DataFrame, longest: int = MOST_WORDS, least: int = LEAST_COUNT,
                 best: int = BEST_PER_LANGUAGE, size: int = SLICE) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words per language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times among ``n`` words. Cut in two, its parts occur
    ``l`` and ``r`` times; the score is 1000 a n / (l r) rounded down, at the cut
    where it is lowest. A phrase that always stands inside the same longer
    phrase is left out. A null language counts as ``und``, a null text as empty;
    repeated rows count each, further columns play no part, and an empty table
    gives no rows.
    """
    frequent = frequent_phrases(docs, longest, least, size)
    totals = frequent.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    parts = frequent.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    whole = parts.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size_ = F.size("words")
    inside = whole.where(size_ > 2).select(
        "lang", "a", F.explode(F.array(part(1, size_ - 1), part(2, size_ - 1))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), size_ - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, size_ - F.col("k")).alias("rest")
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", 1000 * exact["a"] * exact["n"], exact["l"] * exact["r"])
    lowest = cuts.join(totals, "lang").groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut")
    ).select("lang", "phrase", "cut.*")
    kept = lowest.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
