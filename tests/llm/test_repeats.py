import random
import re
from collections import Counter

import pytest

from tidemark.llm import repeats
from tidemark.llm.suffixes import suffix_array


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array(seed):
    rng = random.Random(seed)
    for _ in range(20):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def slow_removal(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone, strict=True) if not g)


def made_up_texts(rng, length):
    def letters(n):
        return "".join(rng.choices("abcdé ", k=n))

    passage, long = letters(length * 2), letters(3000)
    big = letters(130_000) + passage + letters(2000)  # taken in two slices
    texts = [None, "", big, "x" * (length - 1), "x" * (length + 9), "ab" * length, long, long, passage]
    for _ in range(60):
        at = rng.randrange(len(long))
        texts.append(long[:at] + letters(rng.randint(0, 2)) + long[at + rng.randint(0, 2):])
        cut = rng.randint(0, length)
        texts.append(letters(rng.randint(0, 300)) + passage[cut : cut + length + rng.randint(-3, 9)] + letters(rng.randint(0, 300)))
    return texts


@pytest.mark.parametrize("length,array_symbols", [(400, 1 << 19), (192, 3000)])
def test_agrees_with_comparing_all_strings(spark, length, array_symbols):
    texts = made_up_texts(random.Random(length), length)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, text_id int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeats.without_repeats(docs.repartition(4), length, array_symbols).collect()}
    want = dict(enumerate(slow_removal(texts, length)))
    assert [i for i in want if got[i] != want[i]] == [] and len(got) == len(want)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_repeats_are_not_shuffled(spark, capsys):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdef ", k=1000)) for _ in range(300)]
    texts += [texts[0][:500] + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = repeats.without_repeats(docs)
        assert {r.doc_id: r.n_removed for r in left.collect() if r.n_removed} == {0: 500, 300: 500}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    capsys.readouterr()
    left.explain("formatted")
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    shuffled = [float(n) for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)]
    assert shuffled and max(shuffled) == 2, plan
