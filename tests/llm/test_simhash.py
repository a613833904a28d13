import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash
from tidemark.llm.components import connected_components


def slow_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    """The least index reachable from each fingerprint, by comparing all pairs."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near_prints(rng, n):
    """Fingerprints in chains and clusters of a few flipped bits, and lone ones."""
    found = {0, 3}
    while len(found) < n:
        p = rng.choice(sorted(found)) if rng.random() < 0.6 else rng.getrandbits(64)
        for b in rng.sample(range(64), rng.randint(0, 7)):
            p ^= 1 << b
        found.add(p)
    return sorted(found)


@pytest.mark.parametrize("block_rows,distance", [(50_000, 4), (12, 4), (3, 2)])
def test_trie_join_finds_every_link(spark, block_rows, distance):
    prints = near_prints(random.Random(block_rows), 500)
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    links = simhash.near_fingerprints(frame, distance, block_rows)
    root = {r.node: r.root for r in connected_components(links).collect()}
    signed = [r.fingerprint for r in frame.collect()]
    got = [root.get(p, p) for p in signed]
    want = slow_groups(prints, distance)
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


def test_groups_of_texts(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    base = " ".join(rng.choices(words, k=400))
    texts = [None, "", " \n\t", base, base.upper(), base + " tail", "one two", "One  two\n", "é x y z v",
             *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40))]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, base, 0), (None, base, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = [slow_fingerprint(t, 4) for t in texts]
    group = slow_groups(prints, 4)
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint & (2**64 - 1), r.component_id) == (prints[r.doc_id], group[r.doc_id])
        else:
            assert r.component_id == 3
    kept = simhash.keep_one_per_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs.columns


def test_one_row_stays_of_rows_without_a_clear_id(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(40)) for w in "abcd")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (5, three), (5, four), (None, three)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, row int, place int")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(1, one), (None, two), (2, three), (5, four)], key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0


def test_components_of_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 201 and {r.root for r in found} == {0}
