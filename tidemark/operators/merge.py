"""Merge of a source into a target, as one join and one projection.

Clauses follow the usual MERGE rules: for each row the first clause whose
condition is true wins (a null condition counts as false); with no winning
clause a target row stays as it is and a source row is dropped.  Match
detection uses presence flags, so null keys never match and null values in
matched rows are handled correctly.

Column expressions refer to the target with :func:`t` and the source with
:func:`s`.  The result has the target's columns plus ``_merge_action``
(``update``, ``delete``, ``insert`` or ``keep``), which callers use for
metrics and to find the partitions a write touched; :func:`apply` drops the
deleted rows and the action column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_merge_action"


def t(c: str) -> Column:
    """A target column inside merge expressions."""
    return F.col(f"t__{c}")


def s(c: str) -> Column:
    """A source column inside merge expressions."""
    return F.col(f"s__{c}")


@dataclass
class Clause:
    """One WHEN clause: ``update`` (set), ``delete`` or ``insert`` (values)."""

    kind: str
    condition: Column | None = None
    values: Mapping[str, Column] = field(default_factory=dict)


def update(values: Mapping[str, Column], condition: Column | None = None) -> Clause:
    return Clause("update", condition, values)


def delete(condition: Column | None = None) -> Clause:
    return Clause("delete", condition)


def insert(values: Mapping[str, Column], condition: Column | None = None) -> Clause:
    return Clause("insert", condition, values)


class AmbiguousMergeError(ValueError):
    """Several source rows would change the same target row."""


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    matched: Sequence[Clause] = (),
    not_matched: Sequence[Clause] = (),
    not_matched_by_source: Sequence[Clause] = (),
    check_unique_source: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target`` on equal ``on`` keys.

    ``carry`` names target columns whose old values are kept as ``_old_<c>``,
    for change detection and for finding the partitions rows leave.

    The target is joined by a left outer join, so a small source is broadcast
    and the target stays where it is. If unmatched source rows can be inserted,
    they are found by a second look at the target's keys, again without moving
    it, and added.

    ``check_unique_source`` runs one aggregate that fails when a key of the
    source occurs more than once among matched rows; callers whose source is
    unique per key by construction may switch it off.
    """
    tcols = target.columns
    tt = target.select(*[F.col(c).alias(f"t__{c}") for c in tcols], F.lit(True).alias("__t"))
    ss = source.select(
        *[F.col(c).alias(f"s__{c}") for c in source.columns], F.lit(True).alias("__s")
    )
    cond = reduce(lambda a, b: a & b, [t(k) == s(k) for k in on])
    if matched and check_unique_source:
        dup = (
            ss.groupBy(*[s(k) for k in on]).count().where(F.col("count") > 1)
            .join(tt, cond, "left_semi").limit(1).count()
        )
        if dup:
            raise AmbiguousMergeError("several source rows match one target row")
    joined = tt.join(ss, cond, "left_outer")
    if not_matched:
        met = tt.select(*[t(k) for k in on]).join(ss.select(*[s(k) for k in on]), cond, "left_semi").distinct()
        joined = joined.unionByName(ss.join(met, cond, "left_anti"), allowMissingColumns=True)

    in_t = F.col("__t").isNotNull()
    in_s = F.col("__s").isNotNull()
    branches: list[tuple[Column, str, Clause]] = []
    for prefix, group, state in (
        ("m", matched, in_t & in_s),
        ("n", not_matched, ~in_t & in_s),
        ("b", not_matched_by_source, in_t & ~in_s),
    ):
        for i, clause in enumerate(group):
            test = state if clause.condition is None else state & F.coalesce(
                clause.condition, F.lit(False)
            )
            branches.append((test, f"{prefix}{i}", clause))

    choice = F.lit(None).cast("string")
    if branches:
        expr = F.when(branches[0][0], branches[0][1])
        for test, label, _ in branches[1:]:
            expr = expr.when(test, label)
        choice = expr
    joined = joined.withColumn("__c", choice)
    # Rows with no winning clause: target rows stay, source-only rows go.
    joined = joined.where(F.col("__c").isNotNull() | in_t)

    out = []
    for c in tcols:
        value = None
        for _, label, clause in branches:
            if clause.kind == "update" and c in clause.values:
                e = clause.values[c]
            elif clause.kind == "insert":
                e = clause.values.get(c, F.lit(None))
            else:
                continue
            value = (F.when(F.col("__c") == label, e) if value is None
                     else value.when(F.col("__c") == label, e))
        col = t(c) if value is None else value.otherwise(t(c))
        out.append(col.cast(target.schema[c].dataType).alias(c))
    kinds = {label: clause.kind for _, label, clause in branches}
    action = F.lit("keep")
    for label, kind in kinds.items():
        action = F.when(F.col("__c") == label, kind).otherwise(action)
    old = [t(c).alias(f"_old_{c}") for c in carry]
    return joined.select(*out, *old, action.alias(ACTION))


def apply(merged: DataFrame) -> DataFrame:
    """The merged rows without deletes, the action column and carried values."""
    extra = [c for c in merged.columns if c.startswith("_old_")]
    return merged.where(F.col(ACTION) != "delete").drop(ACTION, *extra)


def metrics(merged: DataFrame) -> dict[str, int]:
    """Rows per action, from one aggregate."""
    counts = {r[ACTION]: r["n"] for r in merged.groupBy(ACTION).agg(F.count(F.lit(1)).alias("n")).collect()}
    return {
        "num_inserted": counts.get("insert", 0),
        "num_updated": counts.get("update", 0),
        "num_deleted": counts.get("delete", 0),
    }


def upsert_all(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Update every column the source shares with the target, else insert.

    Columns are matched by name without regard to case; source columns the
    target lacks are ignored, and target columns the source lacks keep their
    value on update and are null on insert.  Source nulls overwrite.
    """
    by_lower = {c.lower(): c for c in source.columns}
    shared = {c: by_lower[c.lower()] for c in target.columns if c.lower() in by_lower}
    src = source.select(*[F.col(sc).alias(tc) for tc, sc in shared.items()])
    keys = [shared.get(k, k) for k in on]
    keys = [tc for tc in shared if shared[tc] in keys or tc in on]
    values = {c: s(c) for c in shared if c not in keys}
    return merge(
        target, src, keys,
        matched=[update(values)],
        not_matched=[insert({c: s(c) for c in shared})],
        check_unique_source=False,
    )
