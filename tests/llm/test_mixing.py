from collections import Counter, defaultdict

import pytest

from tidemark.llm import mixing as M


def slow_targets(sizes):
    """Shares by weight, with what exceeds a source's limit shared out again and again."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(sources)}
    target, left, total = {}, set(sources), sum(sizes.values())
    while left:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        full = {s for s in left if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3 * sizes[s] for s in full}
        left -= full
    return target


def rows(n):
    found = [(i, "big" if i % 3 == 0 else f"s{i % 7}", 1 + (i * 7919) % 400) for i in range(n)]
    return [*found, (n, None, 50), (n + 1, None, None), (n + 2, "tiny", 3), (n + 3, "empty", 0), (None, "tiny", 4)]


@pytest.mark.parametrize("n,fan_in", [(5000, 256), (3000, 8), (1, 256)])
def test_sources_meet_their_targets(spark, monkeypatch, n, fan_in):
    monkeypatch.setattr(M, "FAN_IN", fan_in)
    docs = spark.createDataFrame(rows(n), "doc_id long, source string, size long")
    got = M.mix_sources(docs).collect()
    assert len(got) == len(rows(n))
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, M.mix_sources(docs.repartition(3)).collect()), key=str)
    sizes, taken, most = Counter(), Counter(), defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        most[r.source] = max(most[r.source], r.size)
    want = slow_targets(sizes)
    for r in got:
        assert r.target == pytest.approx(want[r.source])
        assert r.source_size == sizes[r.source]
    for s in sizes:  # off by the one document that was left over, at most
        assert abs(taken[s] - want[s]) <= most[s] + 1e-6


def test_expected_copies_are_kept(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10 + 90 * (i % 4 == 0)) for i in range(60)], "doc_id long, source string, size long")
    runs = [M.mix_sources(docs, seed=s).collect() for s in range(12)]
    share = {r.source: r.target / r.source_size for r in runs[0]}
    for large in (10, 100):
        own = [(r.copies, share[r.source]) for run in runs for r in run if r.size == large]
        assert sum(c for c, _ in own) / len(own) == pytest.approx(sum(e for _, e in own) / len(own), abs=0.12)


def test_repeats_and_odd_rows(spark):
    text = "a b c " * 20
    docs = spark.createDataFrame(
        [(i, text, f"s{i % 2}", 1) for i in range(40)] + [(1, text, "s1", 2), (90, None, None, None), (91, "", "s0", 0)],
        "doc_id long, text string, source string, size int",
    )
    out = M.repeat_to_weights(spark, docs, "")
    assert out.columns == docs.columns
    counts = Counter((r.doc_id, r.source) for r in out.collect())
    assert counts and all(c <= 6 for c in counts.values())
    assert M.mix_sources(docs.limit(0)).count() == 0
