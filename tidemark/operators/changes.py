"""Change rows: validation and picking the latest change per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Operations a change row may carry, compared exactly (case matters).
CHANGE_OPS = ("INSERT", "UPDATE", "DELETE")


def split_valid_ops(
    changes: DataFrame, ops: Sequence[str] = CHANGE_OPS
) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows): an op that is null or not in ``ops`` is quarantined."""
    ok = F.coalesce(F.col("op").isin(list(ops)), F.lit(False))
    return changes.where(ok), changes.where(~ok).withColumn(
        "reason", F.when(F.col("op").isNull(), "null op").otherwise("unknown op")
    )


def latest_per_key(
    changes: DataFrame,
    key: str = "id",
    order: Sequence[str] = ("change_ts", "change_id"),
) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple.

    A ``max`` over a struct led by the order columns is an ordinary aggregate
    with a partial step in each scan task, so a key with very many changes
    never gathers them into one task.  Exact repeats collapse by themselves.
    """
    rest = [c for c in changes.columns if c not in (key, *order)]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_r")
    return changes.groupBy(key).agg(best).select(
        *[(F.col(key) if c == key else F.col(f"_r.{c}")).alias(c) for c in changes.columns]
    )


def latest_change_per_id(
    changes: DataFrame, ops: Sequence[str], batch_id: int | None = None
) -> DataFrame:
    """Latest change per person among rows whose op is exactly one of ``ops``."""
    rows = changes.where(F.col("op").isin(list(ops)))
    if batch_id is not None:
        rows = rows.where(F.col("batch_id") == batch_id)
    return latest_per_key(rows)


def folded(rows: DataFrame, changes: DataFrame, values: Sequence[str], key: str = "id") -> DataFrame:
    """``rows`` after all changes, by following each key's changes from its first row to its last.

    ``changes`` has one row per key and ``batch_id``, with ``op`` and the columns
    ``values``. INSERT adds an absent key, UPDATE replaces the values of a
    present one, DELETE removes it; anything else has no effect.
    """
    kind = rows.select(F.struct("*").alias("row")).schema["row"].dataType
    steps = changes.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("batch_id", "op", *values))).alias("steps"))
    both = rows.select(key, F.struct("*").alias("row")).join(steps, key, "full_outer")

    def step(row: Column, change: Column) -> Column:
        def changed(before: Column | None) -> Column:
            kept = {c: F.lit(None) if before is None else before[c] for c in rows.columns}
            new = kept | {key: F.col(key)} | {c: change[c] for c in values}
            return F.struct(*[new[c].alias(c) for c in rows.columns]).cast(kind)

        return (F.when((change["op"] == "INSERT") & row.isNull(), changed(None))
                .when((change["op"] == "UPDATE") & row.isNotNull(), changed(row))
                .when(change["op"] != "DELETE", row))

    last = F.when(F.col("steps").isNull(), F.col("row")).otherwise(F.aggregate("steps", F.col("row").cast(kind), step))
    return both.select(last.alias("row")).where("row IS NOT NULL").select("row.*")
