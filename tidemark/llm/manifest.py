"""Merkle manifest of a dataset: a hash per row, a root for all, a proof for each.

The rows of every group (documents of one language) are the leaves of a hash
tree, and the roots of the groups are the leaves of a tree above. A row's proof
names the hashes beside its path to the root, so a received copy of one row can
be checked against the root alone.

A group's leaves are cut into aligned blocks, one task each, which know only
the tree below them. Then the blocks swap: in every round ``fanout`` blocks
that differ in one digit of their number tell each other the root of the
subtree they stand for. Each of them hashes the common parent itself and notes
the others' roots as the next piece of its proofs. After as many rounds as the
blocks' numbers have digits, every block knows the root and the upper part of
all its proofs; nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import stored
from tidemark.operators.ordinal import number_rows

FANOUT = 2
#: Levels of the tree inside one block: 2 ** 12 leaves.
BLOCK_LEVELS = 12
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_hash(columns: Sequence[Column]) -> Column:
    """The hash of a row: SHA-256 of each value's length in bytes, a colon and the value; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(
        F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
        lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256),
    )


def _with_group(rows: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the columns of the row's group, as ``group_...``; null keys match each other."""
    groups = groups.select(*[F.col(c).alias(f"group_{c}") for c in groups.columns])
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in by])
    return rows.join(groups, same)


def _block_tree(fanout: int, levels: int) -> Callable[[pa.Table], pa.Table]:
    """For one block: its root, and of every leaf the hashes beside its path to it."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        nodes, whole = block["leaf"].to_pylist(), block["_size"][0].as_py()
        before: list[list[str]] = [[] for _ in nodes]
        after: list[list[str]] = [[] for _ in nodes]
        width = 1
        while len(nodes) > 1 or (whole > fanout**levels and width < fanout**levels):
            runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
            beside = [("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))]
            for leaf in range(len(before)):
                left, right = beside[leaf // width]
                before[leaf].append(left)
                after[leaf].append(right)
            nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
            width *= fanout
        kind = pa.list_(pa.string())
        return (block.append_column("root", pa.array(nodes * len(before), pa.string()))
                .append_column("before", pa.array(before, kind)).append_column("after", pa.array(after, kind)))

    return grow


def _swap_roots(blocks: DataFrame, by: Sequence[str], fanout: int) -> DataFrame:
    """Let the blocks of every group swap subtree roots until each knows the group's root.

    ``blocks`` has the group's columns, ``_block``, ``_blocks`` (their number)
    and ``root``. Numbers are filled up to a power of ``fanout`` by blocks
    without leaves, so that all swaps are among ``fanout`` blocks exactly.
    """
    most = blocks.agg(F.max("_blocks")).first()[0] or 1
    powers = [1]
    while powers[-1] < most:
        powers.append(powers[-1] * fanout)
    full = reduce(lambda rest, p: F.when(F.col("_blocks") <= p, p).otherwise(rest), reversed(powers), F.lit(powers[-1]))
    none = F.array().cast("array<string>")
    state = blocks.withColumns({"_full": full.cast("long"), "before": none, "after": none})
    step = F.greatest(F.lit(1), F.floor(F.col("_full") / fanout))
    own = F.when(F.col("_block") < step, F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda i: F.col("_block") + i * step))
    numbers = F.filter(F.coalesce(own, F.array("_block")), lambda n: (n == F.col("_block")) | ((n >= F.col("_blocks")) & (n < F.col("_full"))))
    state = state.withColumn("_number", F.explode(F.array_distinct(numbers)))
    state = state.withColumn("root", F.when(F.col("_number") == F.col("_block"), F.col("root"))).drop("_block")
    for stride in powers[:-1]:
        digit = F.floor(F.col("_number") / stride) % fanout
        partners = Window.partitionBy(*by, F.col("_number") - digit * stride)
        told = F.sort_array(F.collect_list(F.struct(digit.alias("digit"), "root")).over(partners))
        state = state.withColumns({"_digit": digit, "_told": told})

        def roots(chosen: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter("_told", lambda t: chosen(t["digit"])), lambda t: t["root"]), "")

        everyone, swaps = roots(lambda d: d >= 0), F.col("_full") > stride
        state = state.select(
            *by, "_number", "_blocks", "_full",
            F.when(~swaps, F.col("root")).when(everyone != "", F.sha2(everyone, 256)).alias("root"),
            *[F.when(swaps, F.concat(side, F.array(roots(chosen)))).otherwise(F.col(side)).alias(side)
              for side, chosen in (("before", lambda d: d < F.col("_digit")), ("after", lambda d: d > F.col("_digit")))],
        )
    return state.where("_number < _blocks").select(*by, F.col("_number").alias("_block"), "root", "before", "after")


def hash_trees(leaves: DataFrame, by: Sequence[str], order: Sequence[str],
               fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add each leaf's proof, in the hash tree of its group.

    ``leaves`` holds hashes in ``leaf``; the leaves of a group, the rows equal
    in ``by``, stand in ascending ``order`` (nulls first, ties by hash).
    Every ``fanout`` consecutive nodes are hashed to their parent, the last run
    of a level may be shorter, and a group's single leaf is its root. Added are
    ``root`` and, level by level, the hashes left (``before``) and right
    (``after``) of the path.
    """
    numbered = number_rows(leaves, [F.col(c) for c in (*by, *order, "leaf")], name="_ordinal")
    groups = numbered.groupBy(*by).agg(F.min("_ordinal").alias("first"), F.count("*").alias("size"))
    size = fanout**levels
    placed = _with_group(numbered, groups, by).select(
        *leaves.columns, (F.col("_ordinal") - F.col("group_first")).alias("_place"), F.col("group_size").alias("_size")
    ).withColumn("_block", F.floor(F.col("_place") / size))
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    trees = stored(placed.groupBy(*by, "_block").applyInArrow(
        _block_tree(fanout, levels), f"{kind}, root string, before array<string>, after array<string>"
    ), "manifest")
    blocks = trees.where(F.col("_place") % size == 0).select(*by, "_block", F.ceil(F.col("_size") / size).alias("_blocks"), "root")
    upper = _swap_roots(blocks, by, fanout)
    return _with_group(trees, upper, [*by, "_block"]).select(
        *leaves.columns, F.col("group_root").alias("root"),
        *[F.concat(side, f"group_{side}").alias(side) for side in ("before", "after")],
    )


def verified_documents(docs: DataFrame, received: Mapping[str, Column] | None = None) -> DataFrame:
    """Prove every document against the root of all documents.

    One tree per language, in order of ``doc_id``, and one over the languages.
    ``received`` gives, by column name, what a copy of the documents holds
    there; the root is recomputed from the copy's rows and the proofs.
    Returned are doc_id, leaf, subroot (of the language), root, proof_sha256,
    folded_root and ``verified``, false for rows that differ in the copy.

    Nulls have a hash of their own, repeated rows are leaves each, and further
    columns of ``docs`` play no part. An empty table gives no rows.
    """
    copy = [(received or {}).get(c, F.col(c)) for c in COLUMNS]
    leaves = docs.select("doc_id", "lang", row_hash([F.col(c) for c in COLUMNS]).alias("leaf"), row_hash(copy).alias("copy"))
    lower = stored(hash_trees(leaves, ["lang"], ["doc_id"]), "manifest")
    subroots = lower.groupBy("lang").agg(F.min("root").alias("leaf")).withColumn("all", F.lit(0))
    upper = hash_trees(subroots, ["all"], ["lang"])
    before, after = (F.concat(side, f"group_{side}") for side in ("before", "after"))
    proofs = _with_group(lower, upper, ["lang"]).select(
        "doc_id", "leaf", F.col("root").alias("subroot"), F.col("group_root").alias("root"),
        F.sha2(F.array_join(F.flatten(F.zip_with(before, after, lambda x, y: F.array(x, y))), ""), 256).alias("proof_sha256"),
        fold(F.col("copy"), before, after).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
