import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_tree(leaves, fanout):
    """The root, and per leaf the hashes beside its path, level by level."""
    beside, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            first = node // fanout * fanout
            beside[leaf].append(("".join(nodes[first:node]), "".join(nodes[node + 1 : first + fanout])))
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [node // fanout for node in at]
    return nodes[0], beside


@pytest.mark.parametrize("fanout,levels", [(2, 1), (2, 3), (3, 1), (4, 12)])
def test_blocks_agree_with_one_tree(spark, fanout, levels):
    sizes = {"a": 37, None: 16, "b": 1, "c": 2, "d": 9}
    rows = [(g, i, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    random.Random(0).shuffle(rows)
    frame = spark.createDataFrame(rows, "lang string, doc_id long, leaf string")
    got = manifest.hash_trees(frame, ["lang"], ["doc_id"], fanout, levels)
    got = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("before"), F.col("after"))).collect()
    assert len(got) == len(rows)
    want = {g: slow_tree([digest(f"{g}{i}") for i in range(n)], fanout) for g, n in sizes.items()}
    for r in got:
        root, beside = want[r.lang]
        assert (r.root, r.folded) == (root, root)
        assert list(zip(r.before, r.after, strict=True)) == beside[r.doc_id]


def slow_row_hash(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_documents_with_odd_rows(spark):
    rows = [(3, "s", "en", 2, "é"), (3, "s", "en", 2, "é"), (None, None, None, None, None), (1, "", "de", 0, ""),
            (2, "s", "en", 9, "x" * 100_000), (4, "t", "en", 1, "z")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows],
                                 "doc_id long, source string, lang string, n_chars int, text string, leaf string")
    got = manifest.verified_documents(docs, {"text": F.when(F.col("doc_id") == 4, "y").otherwise(F.col("text"))}).collect()
    trees = {}
    for lang in (None, "de", "en"):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0] or 0)
        trees[lang] = slow_tree([slow_row_hash(r) for r in own], 2)
    root, above = slow_tree([trees[lang][0] for lang in (None, "de", "en")], 2)
    assert sorted(r.leaf for r in got) == sorted(slow_row_hash(r) for r in rows)
    assert {r.root for r in got} == {root}
    assert {r.doc_id for r in got if not r.verified} == {4}
    last = next(r for r in got if r.doc_id == 4)
    beside = trees["en"][1][3] + above[2]
    assert last.subroot == trees["en"][0] and last.proof_sha256 == digest("".join(a + b for a, b in beside))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert manifest.verified_documents(docs).count() == 0
