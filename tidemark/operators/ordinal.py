"""Distributed row numbering and repeatable hash-based shuffles.

``number_rows`` gives every row its 0-based position under an ordering
without a global window: rows are range-partitioned on the ordering, sorted
inside each partition, numbered locally, and shifted by the row counts of the
partitions before them.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.storage import work_root

_LOCAL_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "ordinal", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the row's position (0..n-1) under ``order``.

    ``order`` should be total (end with a unique column) for the numbering to
    be repeatable.  The range-partitioned frame is checkpointed to the shared
    checkpoint folder, so counting and numbering see the same rows in the same
    partitions even if an executor is lost in between.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_m"), _LOCAL_BITS)
    local = F.col("_m").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted(
        (r["_p"], r["_n"])
        for r in ranged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, total = {}, 0
    for p, c in counts:
        offsets[p] = total
        total += c
    offset = F.lit(0).cast("bigint")
    if offsets:
        mapping = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
        offset = F.coalesce(mapping[part], F.lit(0)).cast("bigint")
    return ranged.withColumn(name, offset + local).drop("_m")


def hash_unit(seed_parts: Sequence[Column]) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns."""
    h = F.xxhash64(*seed_parts)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
