"""Duplicate handling and key discovery.

Every grouping here is an aggregate, not a window: Spark combines rows inside
each scan task before the shuffle, so a group holding a third of the table
still arrives at its reducer as one partial row per task.  Grouping treats
null as equal to null, and text is compared exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame, first: Sequence[str] = ()) -> Column:
    """The whole row as a struct, with ``first`` leading the comparison order."""
    rest = [c for c in df.columns if c not in first]
    return F.struct(*[F.col(c) for c in [*first, *rest]])


def kill_duplicates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep only rows whose ``cols`` values occur in exactly one row.

    An exact repeated row makes its group hold two rows, so it removes itself.
    """
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(_row(df)).alias("_r"))
        .where(F.col("_n") == 1)
        .select(*[F.col(f"_r.{c}").alias(c) for c in df.columns])
    )


def remove_duplicates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per group of ``cols``: the smallest whole row, so reruns agree."""
    return (
        df.groupBy(*cols)
        .agg(F.min(_row(df)).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in df.columns])
    )


def remove_duplicates_by_key(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Per group of ``cols`` the row with the smallest ``key``, output once."""
    return (
        df.groupBy(*cols)
        .agg(F.min(_row(df, [key])).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in df.columns])
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``cols`` tuple (null equal to null) is absent from ``right``.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge equi-join.
    """
    r = right.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_k_{c}"]) for c in cols])
    return left.join(r, cond, "left_anti")


def first_per_key(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Per group of ``cols`` the row with the smallest ``order`` value."""
    return remove_duplicates_by_key(df, cols, order)


def md5_key(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the MD5 hex digest of a length-prefixed encoding of ``cols``.

    Each value is written as ``N`` for null or ``V<length>:<text>``, so a null
    differs from an empty string and ('ab', 'c') differs from ('a', 'bc').
    """
    parts = []
    for c in cols:
        text = F.col(c).cast("string")
        parts.append(
            F.when(text.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return df.withColumn(name, F.md5(F.concat(*parts)))


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; null equals null."""
    return df.distinct()


def find_composite_key(
    df: DataFrame, exclude: Sequence[str] = (), max_width: int = 3, sampled: int = 20_000
) -> list[str] | None:
    """The first column set, smallest first, whose value tuples identify every row.

    Sets are tried by size and, within a size, in order of the columns'
    positions; null equals null. Two rows with equal values prove that a set is no
    key, so a sample of about ``sampled`` rows rules out most sets. Only those
    that it can't refute are looked for repeats in all rows.
    """
    cols = [c for c in df.columns if c not in set(exclude)]
    rows = df.count()
    if not cols or not rows:
        return None
    some = df.select(*cols).sample(min(1.0, sampled / rows), seed=1).toPandas()
    refuted: list[set[str]] = []
    for width in range(1, min(max_width, len(cols)) + 1):
        for names in map(list, combinations(cols, width)):
            if any(known.issuperset(names) for known in refuted) or some.duplicated(names).any():
                continue
            if not df.groupBy(*names).count().where("count > 1").limit(1).count():
                return names
            refuted.append(set(names))
    return None
