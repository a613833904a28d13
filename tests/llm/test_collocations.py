import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import collocations as co
from tidemark.llm.summaries import merged_summary


def slow_collocations(rows, longest, least, best):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    found = []
    for lang, f in counts.items():
        own = []
        often = {p: c for p, c in f.items() if c >= least}
        for p, a in often.items():
            longer = (q for q, c in often.items() if len(q) > len(p) and c >= a)
            if len(p) < 2 or any(p == q[i : i + len(p)] for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(own)[:best], 1)]
    return found


def made_up_texts(rng):
    words = ["the", "The", "of", "é", " x", "a-b", "#1", *(f"w{i}" for i in range(30))]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ! "]
    fixed = ["new york city hall", "Ad Hoc", "the end of the line of the end"]
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        yield rng.choice(["en", "en", "en", "de", None, "und"]), "".join(p + rng.choice(ends) for p in parts)


@pytest.mark.parametrize("size,best", [(1 << 20, 2000), (150, 25)])
def test_agrees_with_counting_everything(spark, size, best):
    rows = [*made_up_texts(random.Random(best)), ("en", None), ("en", ""), ("fr", " ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    got = [tuple(r) for r in co.collocations(docs, 5, 6, best, size).collect()]
    want = slow_collocations(rows, 5, 6, best)
    assert len(want) > 40 and sorted(got) == sorted(want)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_merged_summaries_keep_frequent_keys():
    rng = np.random.default_rng(0)
    parts = [np.unique(np.r_[rng.integers(0, 5000, 3000), np.repeat([7, 99], 20)].astype(np.uint64), return_counts=True)
             for _ in range(20)]
    true = Counter()
    for keys, counts in parts:
        true.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    least = 300
    capacity = sum(true.values()) // least + 1
    keys, counts, error = merged_summary(parts, capacity)
    assert len(keys) <= capacity and error < least
    assert {k for k, c in true.items() if c >= least} <= set(keys.tolist())
    assert all(c <= true[k] <= c + error for k, c in zip(keys.tolist(), counts.tolist(), strict=True))
