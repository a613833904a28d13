"""Removing long passages that occur more than once, to the byte.

Every string of ``length`` bytes (a window) is given to one of its own 8-byte
pieces, the one with the least hash among those at its first ``SPREAD``
positions. Neighbouring windows mostly share that anchor and form a run. Equal
windows have equal anchors, and all windows of a run hold the same long middle
from the anchor on. So equal windows meet where runs are grouped by their middle,
and a run whose middle occurs once holds nothing repeated.

Runs that are equal as a whole are settled by counting them. The others differ
near their ends only. They are written as short strings with one symbol for the
middle, and a suffix array over many such strings puts equal windows side by
side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import shorten_batches, stored
from tidemark.llm.suffixes import suffix_array
from tidemark.llm.summaries import frequent_keys, hash_test, in_bitmap
from tidemark.sources.tables import read_table

LENGTH = 400
#: Positions at a window's start where its anchor can be; windows are at least three times as long.
SPREAD = 64
GRAM = 8
#: Bytes of text looked at together; small enough for the processor's cache.
SLICE = 1 << 17
#: Runs that a task remembers having sent in full.
MOST_SENT = 1 << 19
#: Symbols in one suffix array.
ARRAY_SYMBOLS = 1 << 19
_MOST = SLICE * 2
_FACTOR = 0x9E3779B97F4A7C15


def _powers() -> np.ndarray:
    powers = np.full(_MOST + 1, _FACTOR, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _slices(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in a row, or a slice of a long one: the bytes, and per text its number, start and offset."""
    gathered: list[tuple[int, int, bytes]] = []
    room = SLICE
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), SLICE):
            part = text[start : start + SLICE + length - 1]
            if len(part) < length:
                continue
            if gathered and len(part) > room:
                yield _joined(gathered)
                gathered, room = [], SLICE
            gathered.append((i, start, part))
            room -= len(part)
    if gathered:
        yield _joined(gathered)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for _, _, p in parts])
    return b"".join(p for _, _, p in parts), np.array([i for i, _, _ in parts]), np.cumsum(sizes) - sizes, np.array([s for _, s, _ in parts])


def _runs(data: bytes, starts: np.ndarray, length: int, powers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first and last start, anchor, and a hash of the middle."""
    size = len(data)
    gram = np.frombuffer(data, np.uint8).astype(np.uint64)
    for shift in (1, 2, 4):
        gram[:-shift] |= gram[shift:] << np.uint64(8 * shift)
    gram *= np.uint64(_FACTOR)
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    gram ^= gram >> np.uint64(29)
    bits = np.uint64(size.bit_length())
    least = (gram >> bits << bits) | np.arange(size, dtype=np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        np.minimum(least[:-shift], least[shift:], out=least[:-shift])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = np.append(starts[1:], size)
    whole = np.zeros(size + 1, np.int8)
    whole[starts] += 1
    whole[ends - length + 1] -= 1
    at = np.flatnonzero(np.cumsum(whole[:-1]))
    new = np.flatnonzero(np.r_[True, (anchor[at[1:]] != anchor[at[:-1]]) | (at[1:] != at[:-1] + 1)])
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    anchor = anchor[first]
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(gram * powers[:size], out=sums[1:])
    middle = (sums[anchor + length - SPREAD + 1 - GRAM + 1] - sums[anchor]) * powers[_MOST - anchor]
    middle = (middle ^ (middle >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return first, last, anchor, middle ^ (middle >> np.uint64(32))


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs whose middle may occur more than once.

    (text_id, start, windows, run, middle, lead, ends): where the run begins in
    its text, its number of windows, hashes of all its bytes and of its middle,
    and the bytes before (``lead`` of them) and after the middle. What follows
    from ``run`` is null where the same task has just sent it.
    """
    middles = length - SPREAD + 1

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        powers = _powers()
        for batch in batches:
            for data, _, starts, _ in _slices(batch["text"].to_pylist(), length):
                yield _runs(data, starts, length, powers)[3]

    known = docs.sparkSession.sparkContext.broadcast(frequent_keys(docs, keys, 2, spare=2))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, sent = _powers(), set()
        for batch in batches:
            ids = batch["text_id"].to_pylist()
            for data, texts, starts, offsets in _slices(batch["text"].to_pylist(), length):
                first, last, anchor, middle = _runs(data, starts, length, powers)
                held = in_bitmap(known.value, middle)
                first, last, anchor = first[held], last[held], anchor[held]
                part = np.searchsorted(starts, first, "right") - 1
                spans = list(zip(first.tolist(), last.tolist(), anchor.tolist(), strict=True))
                hashes = [xxhash.xxh3_128_digest(data[a : b + length]) for a, b, _ in spans]
                if len(sent) > MOST_SENT:
                    sent.clear()
                new = [not (h in sent or sent.add(h)) for h in hashes]
                yield pa.RecordBatch.from_pydict({
                    "text_id": pa.array([ids[i] for i in texts[part].tolist()], pa.binary()),
                    "start": pa.array(first - starts[part] + offsets[part], pa.int64()),
                    "windows": pa.array(last - first + 1, pa.int32()),
                    "run": pa.array(hashes, pa.binary()),
                    "middle": pa.array([xxhash.xxh3_128_digest(data[m : m + middles]) if n else None
                                        for n, (_, _, m) in zip(new, spans, strict=True)], pa.binary()),
                    "lead": pa.array(anchor - first, pa.int32()),
                    "ends": pa.array([data[a:m] + data[m + middles : b + length] if n else None
                                      for n, (a, b, m) in zip(new, spans, strict=True)], pa.binary()),
                })

    return docs.mapInArrow(
        runs, "text_id binary, start long, windows int, run binary, middle binary, lead int, ends binary"
    )


def equal_windows(middles: list[bytes], leads: list[int], ends: list[bytes]) -> list[np.ndarray]:
    """Per run, which of its windows occur elsewhere among the given runs."""
    numbers = {m: i for i, m in enumerate(dict.fromkeys(middles))}
    parts, first = [], []
    for middle, lead, both in zip(middles, leads, ends, strict=True):
        symbols = np.frombuffer(both, np.uint8).astype(np.int64) + 2
        parts += [symbols[:lead], [len(numbers) and numbers[middle] + 258], symbols[lead:], [1]]
    text = np.concatenate([*parts, [0]]).astype(np.int64)
    sizes = np.array([len(b) + 2 for b in ends])
    first = np.cumsum(sizes) - sizes
    counts = sizes - 1 - SPREAD + 1
    window = np.zeros(len(text), bool)
    for start, count in zip(first.tolist(), counts.tolist(), strict=True):
        window[start : start + count] = True
    order = np.array(suffix_array(text.tolist()))
    order = order[window[order]]
    one, two = order[:-1], order[1:]
    for k in range(SPREAD):
        same = text[one + k] == text[two + k]
        one, two = one[same], two[same]
    repeated = np.zeros(len(text), bool)
    repeated[one] = repeated[two] = True
    return [repeated[start : start + count] for start, count in zip(first.tolist(), counts.tolist(), strict=True)]


def _spans_by_suffixes(rows: pa.Table) -> pa.Table:
    """(run, first, last) of the repeated windows of runs that occur once."""
    found: dict[str, list] = {"run": [], "first": [], "last": []}
    columns = [rows[c].to_pylist() for c in ("middle", "lead", "ends")]
    for run, times, repeated in zip(rows["run"].to_pylist(), rows["times"].to_pylist(), equal_windows(*columns), strict=True):
        if times == 1 and repeated.any():
            edges = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
            found["run"] += [run] * (len(edges) // 2)
            found["first"] += edges[::2].tolist()
            found["last"] += (edges[1::2] - 1).tolist()
    return pa.table({"run": pa.array(found["run"], pa.binary()), "first": pa.array(found["first"], pa.int32()),
                     "last": pa.array(found["last"], pa.int32())})


def repeated_spans(docs: DataFrame, length: int = LENGTH, array_symbols: int = ARRAY_SYMBOLS) -> DataFrame:
    """(text_id, spans): the byte ranges of each text that a repeated string of ``length`` bytes covers.

    ``docs`` has ``text`` and ``text_id``, equal for equal texts. Ranges may overlap.
    """
    if length < 3 * SPREAD:
        raise ValueError(f"strings of fewer than {3 * SPREAD} bytes are not supported")
    runs = stored(_repeated_runs(docs, length), "repeats")
    kinds = stored(
        runs.groupBy("run").agg(F.count("*").alias("times"), *[F.first(c, ignorenulls=True).alias(c) for c in ("middle", "windows")]),
        "repeats",
    )
    several = kinds.groupBy("middle").agg(
        F.count("*").alias("kinds"), F.min("times").alias("rarest"), F.sum(F.col("windows") + SPREAD).alias("symbols")
    )
    several = stored(several.where("kinds > 1 AND rarest = 1").select("middle", "symbols"), "repeats")
    # Few runs are open; only their ends are shuffled.
    maybe_open = hash_test(several.select("middle"))
    ends = runs.where("middle IS NOT NULL").where(maybe_open("middle")).groupBy("run").agg(
        *[F.first(c).alias(c) for c in ("lead", "ends")]
    )
    open_runs = stored(kinds.where(maybe_open("middle")).join(several, "middle").join(ends, "run"), "repeats")
    together = F.col("symbols") <= array_symbols
    total = open_runs.where(together).agg(F.sum(F.length("ends") + 2)).first()[0] or 0
    bucket = F.pmod(F.xxhash64("middle"), F.lit(total // array_symbols + 1))
    by_suffixes = open_runs.where(together).select("run", "times", "middle", "lead", "ends", bucket.alias("bucket")).groupBy(
        "bucket"
    ).applyInArrow(_spans_by_suffixes, "run binary, first int, last int")

    # A middle with more runs than one array holds: its windows are told apart by their bytes.
    at = F.posexplode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("first", "same")
    windows = open_runs.where(~together).select("run", "times", "middle", "lead", "ends", at).select(
        "run", "times", "first", "middle", (F.col("lead") - F.col("first")).alias("lead"),
        F.substring("ends", F.col("first") + 1, F.lit(SPREAD - 1)).alias("ends"),
    )
    window = ["middle", "lead", "ends"]
    often = windows.groupBy(*window).agg(F.count("*").alias("n")).where("n > 1")
    by_bytes = windows.where("times = 1").join(often, window).select("run", "first", F.col("first").alias("last"))

    alike = kinds.where("times > 1").select("run", F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))
    found = alike.unionByName(by_suffixes).unionByName(by_bytes)
    spans = runs.select("text_id", "start", "run").join(found, "run").select(
        "text_id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end")
    )
    return spans.distinct().groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _cutter() -> Column:
    """A function of (text, spans): the text without the bytes in the spans, their number, and that of maximal spans."""

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            kept, done, n_spans, removed = [], -1, 0, 0
            for span in own if own is not None else ():
                start, end = span["start"], span["end"]
                if start > done:
                    kept.append(text[max(done, 0) : start])
                    n_spans += 1
                    removed += end - start
                elif end > done:
                    removed += end - done
                done = max(done, end)
            kept.append(text[max(done, 0) :])
            rows.append((b"".join(kept), removed, n_spans))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut


def without_repeats(docs: DataFrame, length: int = LENGTH, array_symbols: int = ARRAY_SYMBOLS) -> DataFrame:
    """Remove every byte that is covered by a string of ``length`` bytes which also starts elsewhere.

    Returned are doc_id, ``kept`` (the remaining bytes), n_bytes, n_removed and
    n_spans (removed ranges). All copies of a string go, the first included,
    and strings count as they stand in the input. Matches do not cross
    documents. A null text is empty, repeated rows are copies of each other,
    further columns play no part, and an empty table gives no rows. ``docs`` is
    read several times and must give the same rows each time.
    """
    shorten_batches()
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select("doc_id", text.alias("text")).withColumn("text_id", F.unhex(F.md5("text")))
    spans = repeated_spans(docs.select("text_id", "text").where(F.length("text") >= length), length, array_symbols)
    spans = stored(spans, "repeats")
    # Texts without repeats stay where they are read; only the others are shuffled.
    maybe_repeats = hash_test(spans.select("text_id"))("text_id")
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    cut = _cutter()("text", "spans").alias("cut")
    shortened = docs.where(maybe_repeats).join(spans, "text_id", "left").select("doc_id", n_bytes, cut).select("doc_id", "n_bytes", "cut.*")
    none = F.lit(0).cast("long")
    whole = docs.where(~maybe_repeats).select(
        "doc_id", n_bytes, F.col("text").alias("kept"), none.alias("n_removed"), none.alias("n_spans")
    )
    return shortened.unionByName(whole)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur twice."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
