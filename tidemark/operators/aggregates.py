"""Grouped and whole-table aggregates, top-k reports and lookups.

All of these are single declarative plans: Spark runs a partial aggregate in
every scan task and a final aggregate after one shuffle on the grouping key,
so a hot key costs one partial row per task, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Sum ``value`` per group of ``keys``; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or value))


def filtered_sum_by(
    df: DataFrame, predicate: Column, keys: Sequence[str], value: str
) -> DataFrame:
    """Filter first (pushed to the scan), then sum ``value`` per group."""
    return sum_by(df.where(predicate), keys, value)


def count_rows_and_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows and non-null ``value`` count per ``key``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias(f"{value}_count")
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows, so only k rows per task cross the network.  The rank is
    numbered over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    ranked = best.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.select(rank_col, *[c for c in best.columns])


def top_groups(
    grouped: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` best groups of an aggregated frame."""
    return top_k(grouped, k, order, rank_col)


def values_seen_once(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur in exactly one row."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 1)
        .select(col)
    )


def distinct_values(df: DataFrame, col: str, predicate: Column | None = None) -> DataFrame:
    """Distinct values of ``col`` (null once), optionally under a pushed-down filter."""
    if predicate is not None:
        df = df.where(predicate)
    return df.select(col).distinct()
