import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing as P

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], P.VOCABULARY)


def odd_texts():
    rng = random.Random(3)
    parts = ["it's", "'this", "word,", "!!", "É", "é", "x́,", "ÀÉ", "İ", "ΟΣ", "12.5", " ", "a\x1cb", "﻿", "日本語",
             "<|endoftext|>", "a<|startoftext|>b", "<|ENDOFTEXT|>", "\x85", " ", "Don'T", "…,", "🙂", "_", "''s", "́"]
    return [" ".join(rng.choices(parts, k=rng.randint(0, 30))) + rng.choice(["", "\n", "\t "]) for _ in range(300)]


def test_words_give_the_ids_of_whole_texts():
    plain = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as f:
        quick = P.WordTokenizer(f.read(), most_words=40)
    texts = odd_texts()
    for lo in range(0, len(texts), 20):
        got = quick.encode([t.encode() for t in texts[lo : lo + 20]])
        for t, ids in zip(texts[lo:], got, strict=False):
            assert ids.tolist() == [*plain.encode(t, add_special_tokens=False).ids, 0], t


def test_plain_words_skip_the_steps_before_the_word_model():
    with open(VOCABULARY, encoding="utf-8") as f:
        quick = P.WordTokenizer(f.read())
    whole, sent = quick.tokenizer, []

    class Recorder:
        def encode(self, text, **options):
            sent.extend(text.split())
            return whole.encode(text, **options)

    quick.tokenizer = Recorder()
    text = "Plain words, éTÉ Straße! it's 12 ?!"
    assert quick.encode([text.encode()])[0].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]
    assert sent == ["it's", "12", "?!"]


@pytest.mark.parametrize("n,spread", [(0, 1.0), (5, 1.0), (700, 1.0), (60_000, 2.0), (60_000, 0.5)])
def test_plans_hold_all_pieces_in_few_sequences(n, spread):
    rng = np.random.default_rng(n)
    counts = np.bincount(1 + (2047 * rng.random(n) ** spread).astype(int), minlength=2049)
    packed, sequences = np.zeros(2049, dtype=np.int64), 0
    for filling, times in P.plan_sequences(counts):
        assert times > 0 and sum(k * v for k, v in filling.items()) <= 2048
        sequences += times
        for k, v in filling.items():
            packed[k] += v * times
    assert (packed == counts).all()
    # no packing needs fewer than the tokens fill, nor than there are pieces over half a sequence
    least = max(-(-int(counts @ np.arange(2049)) // 2048), int(counts[1025:].sum()))
    assert sequences <= least * 1.01 + 2


def check_packing(rows):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    return len(by)


def test_documents_are_packed_whole(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", *odd_texts()[:40], *(" ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 5000))) for _ in range(60))]
    rows = [*enumerate(texts), (7, "again"), (7, "again"), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = P.packed_documents(spark, str(tmp_path), VOCABULARY).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    want = []
    for i, t in rows:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        for k, s in enumerate(range(0, len(ids), 2048)):
            piece = np.array(ids[s : s + 2048], dtype="<u4")
            want.append((i, k, s, len(piece), zlib.crc32(piece.tobytes())))
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, want))
    assert check_packing(found) <= 1.02 * sum(r.length for r in found) / 2048 + 1
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    whole = P.pack_into_sequences(spark, docs, "", VOCABULARY).collect()
    check_packing(whole)
    assert sorted(str((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids))) for r in whole) == sorted(map(str, want))
    assert P.pack_into_sequences(spark, docs.limit(0), "", VOCABULARY).count() == 0
