"""Type 2 slowly changing dimension: every change of tracked attributes closes
the current version of a key and opens a new one.

Per key, the initial version and the accepted changes form a time-ordered
sequence.  A change is ignored when it is not later than the initial
version's effective time, or when its attributes equal those of the version
before it (null equal to null); since an ignored change always equals the
last accepted version, comparing with the immediate predecessor is enough.
End times come from the next accepted version.

"Previous" and "next" are found without a window per key: the sequence is
numbered globally by (key, time) with the range-partitioned ``number_rows``,
and each row is joined to the row numbered one before (or after) it.  The
joins are on unique numbers, so a key with a very long history is spread
over many tasks instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordinal import number_rows


def history(
    initial: DataFrame,
    changes: DataFrame,
    key: str,
    attrs: Sequence[str],
    initial_time: str,
    change_time: str,
) -> tuple[DataFrame, DataFrame]:
    """(versions, ignored changes).

    ``initial`` holds one current row per key with ``initial_time``;
    ``changes`` one row per (key, change_time).  Versions have the key, the
    attributes, ``is_current``, ``effective_time`` and ``end_time``.
    """
    start = initial.select(key, *attrs, F.col(initial_time).alias("effective_time"),
                           F.lit(0).alias("_src"))
    first_time = start.select(key, F.col("effective_time").alias("_t0"))
    late = changes.join(first_time, key, "left").where(
        F.col("_t0").isNull() | (F.col(change_time) > F.col("_t0")))
    too_early = changes.join(first_time, key, "left_semi").join(
        late.select(key, change_time), [key, change_time], "left_anti")
    seq = start.unionByName(
        late.select(key, *attrs, F.col(change_time).alias("effective_time"), F.lit(1).alias("_src")))
    order = [F.col(key), F.col("effective_time"), F.col("_src")]
    numbered = number_rows(seq, order, name="_n")
    prev = numbered.select(
        (F.col("_n") + 1).alias("_n"), F.col(key).alias("_pkey"),
        *[F.col(a).alias(f"_p_{a}") for a in attrs])
    paired = numbered.join(prev, "_n", "left")
    same = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"_p_{a}")) for a in attrs])
    first = F.col("_pkey").isNull() | ~F.col("_pkey").eqNullSafe(F.col(key))
    marked = paired.withColumn("_keep", first | ~same).drop(
        "_pkey", *[f"_p_{a}" for a in attrs])
    kept = marked.where("_keep").select(key, *attrs, "effective_time")
    ignored = marked.where(~F.col("_keep") & (F.col("_src") == 1)).select(
        key, *attrs, F.col("effective_time").alias(change_time)).unionByName(
        too_early.select(key, *attrs, change_time))
    renum = number_rows(kept, [F.col(key), F.col("effective_time")], name="_n")
    nxt = renum.select((F.col("_n") - 1).alias("_n"), F.col(key).alias("_nkey"),
                       F.col("effective_time").alias("_nt"))
    joined = renum.join(nxt, "_n", "left")
    end = F.when(F.col("_nkey").eqNullSafe(F.col(key)), F.col("_nt"))
    versions = joined.select(
        key, *attrs, end.isNull().alias("is_current"), "effective_time", end.alias("end_time"))
    return versions, ignored
