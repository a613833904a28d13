"""Document fingerprints by one-permutation MinHash.

Each word shingle of a text is hashed once. The hash's first bits choose a bin,
and every bin keeps its least hash. An empty bin copies that of another bin:
every bin has its own random order of the others and takes the first that is not
empty, so two texts with much in common choose alike. Of every bin the last
eight bits are stored. The share of equal bins estimates how many of their
shingles two texts have in common, after a correction for bins that agree by
chance. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WORD

BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BIN_BITS)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is evaluated once."""
    return F.transform(F.array(value), use)[0]


def _donor(k: Column, bins: str) -> Column:
    """The place in ``bins`` of the filled bin that comes first in the order of bin k.

    The order is a random permutation: multiply by an odd number, then shift.
    """
    mask = F.lit(BINS - 1)
    stride, shift = F.xxhash64(k).bitwiseOR(F.lit(1)).bitwiseAND(mask), F.xxhash64(k, F.lit(1)).bitwiseAND(mask)
    ranks = _let(
        F.struct(stride.alias("stride"), shift.alias("shift")),
        lambda o: F.transform(bins, lambda b: (b * o["stride"] + o["shift"]).bitwiseAND(mask)),
    )
    return _let(ranks, lambda r: F.array_position(r, F.array_min(r)))


def add_fingerprint(docs: DataFrame, text: str, name: str, shingle_words: int = 5) -> DataFrame:
    """Add the fingerprint of the column ``text`` as the hexadecimal string ``name``.

    Two digits for each of the bins. Equal texts have equal fingerprints. A text
    with fewer words than a shingle has one shingle, all its words; null counts
    as empty, and all texts without words are alike. A column that is already
    called ``name`` is replaced, the others stay.
    """
    least, bins, places = f"_{name}_least", f"_{name}_bins", f"_{name}_places"
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size(least) - (shingle_words - 1), F.lit(1)))
    word = lambda i, k: F.get(least, i + (k - 1))  # null beyond the end, which a hash passes over
    hashes = F.sort_array(
        F.transform(starts, lambda i: F.xxhash64(*[word(i, k) for k in range(shingle_words)]))
    )
    first = F.filter(least, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(least, i - 1))))
    for step in (words, hashes, first):
        docs = docs.withColumn(least, step)
    every = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    place = F.transform(
        every, lambda k: _let(F.array_position(bins, k), lambda p: F.when(p > 0, p).otherwise(_donor(k, bins)))
    )
    digits = F.transform(least, lambda h: F.substring(F.hex(h.bitwiseAND(F.lit(255)) + 256), 2, 2))
    docs = docs.withColumn(bins, F.transform(least, _bin)).withColumn(places, place)
    # bound by _let: the optimizer would else compute all digits anew for every place
    packed = _let(digits, lambda d: F.transform(places, lambda p: F.get(d, (p - 1).cast("int"))))
    return docs.withColumn(name, F.lower(F.array_join(packed, ""))).drop(least, bins, places)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles, from 0 to 1, that two fingerprinted texts have in common."""

    def equal_bins(both: Column) -> Column:
        own = lambda side, i: F.substring(both[side], i, F.lit(1))
        return F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: own("a", i) == own("b", i)))

    equal = _let(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")), equal_bins)
    by_chance = 2.0**-STORED_BITS
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), (equal / BINS - by_chance) / (1 - by_chance)))
