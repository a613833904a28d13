"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint sums the hashes of a text's word shingles bit by bit, so similar
texts get fingerprints that differ in few bits. All pairs within a number of
differing bits are found by walking pairs of nodes of the binary trie of
fingerprints together: each step adds the bits in which the two paths differ,
and a pair is dropped as soon as it exceeds the error budget of its depth.

The budget grows with the depth. With at most d errors and the bits cut into
d + 1 parts on a ring, one can always start at a part from which the first k
parts hold at most k * d / (d + 1) errors. So d + 1 tries, each reading the bits
from another part on, find every pair, and every trie starts with a part
without errors, which spreads the join over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import free_name, stored, text_scorer
from tidemark.llm.components import connected_components
from tidemark.sources.tables import read_table

BITS = 64
HASH_SEED = 42
#: Node pairs with more rows are split into pairs of their children.
BLOCK_ROWS = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint as an unsigned number; 0 for a text without words.

    Letters A-Z count as lower case. Shingles repeat as often as they occur; a
    text with fewer words than a shingle has one shingle, all its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[lo : lo + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprints of a text column as signed 64-bit numbers (null text: 0)."""

    def score(texts: list[bytes]) -> dict[str, np.ndarray]:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return {"value": found.view(np.int64)}

    return text_scorer(score, "value long")(text)["value"]


def part_ends(distance: int, start: int = 0) -> list[int]:
    """Where the parts end if the bits are read from part ``start`` on."""
    parts = distance + 1
    cuts = [BITS * k // parts for k in range(parts + 1)]
    sizes = [cuts[k + 1] - cuts[k] for k in range(parts)]
    return np.cumsum(sizes[start:] + sizes[:start]).tolist()


def budget(distance: int, ends: list[int], depth: int) -> int:
    """The errors allowed among the first ``depth`` bits."""
    part = next(k for k, end in enumerate(ends, 1) if depth <= end)
    return distance * part // (distance + 1)


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of rows i and j; ``label`` holds the least row of each group."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (further := label[label]).tobytes() != label.tobytes():
            label[:] = further


def walk_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, distance: int, ends: list[int], most: int = 1 << 18
) -> np.ndarray:
    """Group the rows of ``keys`` that are linked by at most ``distance`` differing bits.

    ``pairs`` has a column for each pair of trie nodes at ``depth``: the first
    and last-but-one row of either node (twice the same rows: a node with
    itself) and the bits in which their paths differ. Keys are sorted in each
    node. Returns the least row linked to each row, directly or not.
    """
    label = np.arange(len(keys))
    todo = [(depth, pairs)]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > most:  # bounds memory: one half waits
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a_lo, a_hi, b_lo, b_hi, _ = pairs
        single = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        i, j = a_lo[single], b_lo[single]
        near = np.bitwise_count(keys[i] ^ keys[j]) <= distance
        _merge(label, i[near], j[near])
        a_lo, a_hi, b_lo, b_hi, errors = pairs = pairs[:, ~single]
        if not pairs.shape[1] or depth == BITS:
            continue
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        itself = a_lo == b_lo
        children = [
            np.stack([a_lo, a_mid, b_lo, b_mid, errors]),
            np.stack([a_mid, a_hi, b_mid, b_hi, errors]),
            np.stack([a_lo, a_mid, b_mid, b_hi, errors + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, errors + 1])[:, ~itself],
        ]
        pairs = np.concatenate(children, axis=1)
        a_lo, a_hi, b_lo, b_hi, errors = pairs
        alone = (a_lo == b_lo) & (a_hi - a_lo == 1)
        kept = (a_hi > a_lo) & (b_hi > b_lo) & ~alone & (errors <= budget(distance, ends, depth + 1))
        todo.append((depth + 1, pairs[:, kept]))
    return label


def _deeper(path: Column, bits: int, step: Column) -> Column:
    return F.shiftleft(path, bits).bitwiseOR(step)


def _split(rows: DataFrame, depth: int, bits: int, distance: int) -> DataFrame:
    """Send the rows of node pairs at ``depth`` on to the pairs of nodes ``bits`` deeper."""
    allowed = [budget(distance, part_ends(distance, turn), depth + bits) for turn in range(distance + 1)]
    flips = [F.lit(m).cast("long") for m in range(1 << bits) if m.bit_count() <= max(allowed)]
    own = F.shiftrightunsigned(F.shiftleft("key", depth), BITS - bits)
    rows = rows.select("*", own.alias("own"), F.explode(F.array(*flips)).alias("flip")).where(
        F.bit_count("flip") + F.col("errors") <= F.array(*map(F.lit, allowed))[F.col("turn")]
    )
    other = F.col("own").bitwiseXOR(F.col("flip"))
    second = F.when(F.col("a") == F.col("b"), F.col("own") > other).otherwise(F.col("second"))
    return rows.select(
        "turn",
        _deeper(F.col("a"), bits, F.when(second, other).otherwise(F.col("own"))).alias("a"),
        _deeper(F.col("b"), bits, F.when(second, F.col("own")).otherwise(other)).alias("b"),
        (F.col("errors") + F.bit_count("flip")).cast("int").alias("errors"),
        second.alias("second"),
        "key",
    )


def _block_links(rows: DataFrame, depth: int, distance: int) -> DataFrame:
    """Walk the trie below each node pair at ``depth``: (a, b), a link from each
    fingerprint to the least one of its group in the block."""
    cuts = [BITS * k // (distance + 1) for k in range(distance + 1)]

    def groups(block: np.ndarray) -> Iterator[pa.RecordBatch]:
        for turn in np.unique(block[0]):
            _, a, b, errors, second, key = block[:, block[0] == turn]
            new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            order = np.lexsort((key.view(np.uint64), second, np.cumsum(new)))
            keys, starts = key[order].view(np.uint64), np.flatnonzero(new)
            stops = np.append(starts[1:], len(keys))
            middle = stops - np.add.reduceat(second, starts)
            itself = a[starts] == b[starts]
            pairs = np.stack([
                starts, np.where(itself, stops, middle), np.where(itself, starts, middle), stops, errors[starts],
            ])
            pairs = pairs[:, np.where(itself, stops - starts > 1, (middle > starts) & (stops > middle))]
            label = walk_pairs(keys, pairs, depth, distance, part_ends(distance, int(turn)))
            cut = np.uint64(cuts[turn])
            if cut:
                keys = (keys >> cut) | (keys << (np.uint64(BITS) - cut))
            linked = np.flatnonzero(label != np.arange(len(keys)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[linked].view(np.int64)), pa.array(keys[label[linked]].view(np.int64))], names=["a", "b"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((6, 0), dtype=np.int64)
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, new], axis=1)
            last = (held[:3] != held[:3, -1:]).any(axis=0).nonzero()[0]  # the last node pair may go on
            if len(last):
                yield from groups(held[:, : last[-1] + 1])
                held = held[:, last[-1] + 1 :]
        if held.shape[1]:
            yield from groups(held)

    columns = ["turn", "a", "b", "errors", "second", "key"]
    dealt = rows.select(columns).repartition("turn", "a", "b").sortWithinPartitions("turn", "a", "b")
    return dealt.mapInArrow(run, "a long, b long")


def near_fingerprints(prints: DataFrame, distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct numbers in ``fingerprint``. Any two that are that
    near are joined by a path of links; not every near pair is a link itself,
    so a dense group gives no more links than it has members.
    """
    parts = distance + 1
    cuts = [BITS * k // parts for k in range(parts)]
    depth = BITS // parts
    own = F.col("fingerprint")
    keys = [F.shiftleft(own, c).bitwiseOR(F.shiftrightunsigned(own, BITS - c)) for c in cuts]
    rows = prints.select(F.posexplode(F.array(*keys)).alias("turn", "key"))
    node = F.shiftrightunsigned("key", BITS - depth)
    rows = rows.select(
        "turn", node.alias("a"), node.alias("b"), F.lit(0).alias("errors"), F.lit(False).alias("second"), "key"
    )
    links, pair = [], ["turn", "a", "b"]
    while True:
        large = rows.groupBy(pair).count().where(F.col("count") > block_rows).select(pair)
        bits = min(6, BITS - depth)
        if not bits or large.isEmpty():
            return reduce(DataFrame.unionByName, [*links, _block_links(rows, depth, distance)])
        large = stored(large, "simhash")
        links.append(_block_links(rows.join(large, pair, "left_anti"), depth, distance))
        rows = stored(_split(rows.join(large, pair, "left_semi"), depth, bits, distance), "simhash")
        depth += bits


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Texts are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the least doc_id reachable over links, itself included.
    Texts without words (null, empty) have fingerprint 0 and are linked like
    any other. Repeated rows keep one result row each; a row with a null id
    belongs to a group but never names it.
    """
    prints = stored(
        docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash"
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    roots = connected_components(near_fingerprints(distinct, distance))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: four-word shingles, four differing bits."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the least id.

    Ids that are null or occur in several rows don't tell rows apart. Such rows are
    looked up by their texts instead, and one of them stays if its group has no
    other row to keep. Groups without any id count as one per fingerprint.
    """
    found = stored(near_duplicate_groups(docs), "simhash")
    copies = stored(found.where("doc_id != component_id").select("doc_id"), "simhash")
    unclear = stored(found.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"), "simhash")
    if unclear.isEmpty():
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    clear = docs.where("doc_id IS NOT NULL").join(unclear, "doc_id", "left_anti")
    row, group, fingerprint, place = (free_name(docs, name) for name in ("row", "group", "fingerprint", "place"))
    rest = docs.join(unclear.select(F.col("doc_id").alias(row)), F.col("doc_id").eqNullSafe(F.col(row)), "left_semi")
    settled = found.where("doc_id = component_id").join(unclear, "doc_id", "left_anti").select("component_id")
    groups = found.join(settled, "component_id", "left_anti").select(
        F.col("fingerprint").alias(row), F.coalesce(F.col("component_id").cast("string"), F.hex("fingerprint")).alias(group)
    ).distinct()
    rest = rest.withColumn(fingerprint, fingerprint_column(F.col("text"), 4)).join(groups, F.col(fingerprint) == F.col(row))
    first = Window.partitionBy(group).orderBy(F.col("doc_id").asc_nulls_last(), "text")
    one = rest.withColumn(place, F.row_number().over(first)).where(F.col(place) == 1)
    return clear.join(copies, "doc_id", "left_anti").select(docs.columns).unionByName(one.select(docs.columns))
