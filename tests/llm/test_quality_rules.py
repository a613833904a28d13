import random
import re

from tidemark.llm import quality_rules as Q


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a b c d e f g h", "a " * 30, "x|y <b>&é #1\r\n" * 3]
    for _ in range(80):
        texts.append("".join(rng.choice(["a", "b", "é,", "$"]) + rng.choice([" ", " ", "\n", "\t\n"]) for _ in range(rng.randint(0, 60))))
    rows = [*enumerate(texts), (3, "again"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Q.text_counts(docs).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(((i, *slow_counts(t)) for i, t in rows), key=str)


def test_estimation_finds_defects_that_one_rule_sees():
    rng = random.Random(1)
    seen, truth = {}, {}
    for _ in range(30_000):
        defect = rng.choice([0, 1, 2, 2]) if rng.random() < 0.12 else None
        found = [rng.random() < (0.9 if k == defect or (k == 3 and defect == 2) else 0.0002) for k in range(4)]
        votes = tuple(-1 if f else (0 if rng.random() < 0.1 else 1) for f in found)
        seen[votes] = seen.get(votes, 0) + 1
        truth.setdefault(votes, []).append(defect is None)
    model = Q.estimate_votes(list(seen.items()))
    assert abs(model.good - 0.88) < 0.06
    wrong = sum((model.evidence(v) > 0) != good for v, all_good in truth.items() for good in all_good)
    assert wrong / 30_000 < 0.015


def test_empty_table(spark):
    counts = Q.text_counts(spark.createDataFrame([], "doc_id long, text string"))
    assert Q.judge_texts(counts).count() == 0


def test_repetition_alone_rejects_a_text(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(100)) for i in range(300)]
    menu = "\n".join(["read more" if k % 5 in (0, 2) else f"headline number {k} of the day" for k in range(50)])
    again = " ".join([*(f"a{k}" for k in range(12)), *(f"b{k}" for k in range(76)), *(f"a{k}" for k in range(12))])
    docs = spark.createDataFrame([*enumerate(good), (1000, menu), (1001, again)], "doc_id long, text string")
    found = {r.doc_id: r for r in Q.judge_texts(Q.text_counts(docs)).collect()}
    assert 0.3 < found[1000].n_dup_lines / found[1000].n_lines < 0.6
    assert 0.2 < found[1001].n_repeat_words / found[1001].n_words < 0.3
    assert {i for i, r in found.items() if r.good_probability < 0.5} == {1000, 1001}
