import random

from pyspark.sql import functions as F

from tidemark.llm.minhash import BINS, add_fingerprint, likeness


def shingles(text, n=5):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def test_likeness_estimates_common_shingles(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(3000)}"
    rows = []
    for i in range(240):
        a = [word() for _ in range(rng.choice([3, 20, 100, 400, 1500]))]
        keep = int(len(a) * rng.random())
        rows.append((i, " ".join(a), " ".join(a[:keep] + [word() for _ in a[keep:]]), 7))
    rows += [(900, None, "", 7), (901, "x y", "x  y\n", 7), (901, "x y", "x  y\n", 7), (902, "a b c d e", "a b c d f", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, fa int")
    docs = add_fingerprint(add_fingerprint(docs, "text", "fa"), "other", "fb")
    got = docs.withColumn("near", likeness(F.col("fa"), F.col("fb"))).collect()
    assert len(got) == len(rows)
    errors = []
    for r in got:
        a, b = shingles(r.text), shingles(r.other)
        true = len(a & b) / len(a | b)
        assert len(r.fa) == len(r.fb) == 2 * BINS
        assert 0 <= r.near <= 1
        errors.append(r.near - true)
        if a == b:
            assert r.near == 1 and r.fa == r.fb
    assert abs(sum(errors)) / len(errors) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.045
    assert max(map(abs, errors)) < 0.2
