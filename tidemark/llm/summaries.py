"""Frequent 64-bit keys of a whole corpus as a bitmap of fixed size.

Tasks send sorted keys with counts, cut into ranges of the key space. Each range
is merged on its own into a Misra-Gries summary whose capacity exceeds the
range's mass divided by the threshold, so no frequent key is lost. The bitmap may
hold a few keys too many; its user must check what passes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has two to this number of bits: 8 MB, for any input.
BITMAP_BITS = 26
#: Counters that a task gathers before it sends its summaries.
TASK_COUNTERS = 1 << 21


def add_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    every, amounts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, amounts = every[order], amounts[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.zeros(0, np.int64)
    return every[first], np.add.reduceat(amounts, first) if len(first) else amounts


def merged_summary(
    summaries: list[tuple[np.ndarray, np.ndarray]], capacity: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge Misra-Gries summaries into one of ``capacity`` counters: keys, counts, largest error.

    Every count is too low by the error at most, which is below the summed counts / capacity.
    """
    keys, counts, error = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for more_keys, more_counts in summaries:
        keys, counts = add_counts([keys, more_keys], [counts, more_counts])
        if len(keys) > capacity:
            less = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            error += less
            keys, counts = keys[counts > less], counts[counts > less] - less
    return keys, counts, error


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be frequent."""
    place = keys >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _by_range(keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    own = [(i, lo, hi) for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if lo < hi]
    return pa.RecordBatch.from_pydict({
        "range": pa.array([i for i, _, _ in own], pa.int32()),
        "keys": pa.array([keys[lo:hi].tobytes() for _, lo, hi in own], pa.binary()),
        "counts": pa.array([counts[lo:hi].astype(np.uint32).tobytes() for _, lo, hi in own], pa.binary()),
    })


def frequent_keys(
    rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int, spare: int = 1
) -> np.ndarray:
    """The bitmap of the keys that ``keys_of`` yields at least ``least`` times over all ``rows``.

    Summaries have ``spare`` times the capacity that is needed to lose no such
    key; with ``least`` times they count exactly, which pays if most keys occur once.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(max(3, (4 * partitions - 1).bit_length()), BITMAP_BITS - 3)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [], [], 0
        for found in keys_of(batches):
            new, times = np.unique(found, return_counts=True)
            keys.append(new)
            counts.append(times)
            waiting += len(new)
            if waiting > TASK_COUNTERS:
                one, total = add_counts(keys, counts)
                keys, counts, waiting = [one], [total], len(one)
                if waiting > TASK_COUNTERS // 2:
                    yield _by_range(one, total, bits)
                    keys, counts, waiting = [], [], 0
        if waiting:
            yield _by_range(*add_counts(keys, counts), bits)

    def merge(sent: pa.Table) -> pa.Table:
        parts = [(np.frombuffer(k, np.uint64), np.frombuffer(c, np.uint32).astype(np.int64))
                 for k, c in zip(sent["keys"].to_pylist(), sent["counts"].to_pylist(), strict=True)]
        capacity = sum(int(c.sum()) for _, c in parts) * spare // least + 1
        keys, counts, error = merged_summary(parts, capacity)
        held = np.zeros(1 << (BITMAP_BITS - bits), np.uint8)
        held[(keys[counts + error >= least] >> np.uint64(64 - BITMAP_BITS)) & np.uint64(len(held) - 1)] = 1
        packed = np.packbits(held, bitorder="little").tobytes()
        return pa.table({"range": sent["range"][:1], "bits": pa.array([packed], pa.binary())})

    sent = rows.mapInArrow(summaries, "range int, keys binary, counts binary")
    bitmap = np.zeros((1 << bits, 1 << (BITMAP_BITS - bits - 3)), np.uint8)
    for row in sent.groupBy("range").applyInArrow(merge, "range int, bits binary").collect():
        bitmap[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def hash_test(hashes: DataFrame) -> Callable[[str], Column]:
    """A condition on a column of 16-byte hashes: true for every hash in ``hashes`` and for few others.

    ``hashes`` has one column. Neither side may hold nulls.
    """

    def numbers(values: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(values), np.uint64)[::2]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield numbers(batch.column(0).to_pylist())

    known = hashes.sparkSession.sparkContext.broadcast(frequent_keys(hashes, keys, 1))

    @F.pandas_udf("boolean")
    def held(values: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(known.value, numbers(values.tolist())))

    return held
